"""Keyed, time-windowed and stateful analytics over event tables and streams.

Functions take and return Spark DataFrames. ``tideline.plans`` holds the
end-to-end jobs, ``tideline.operators`` the reusable building blocks
(bucketed running aggregates, sessions, as-of lookups, top-N, partitioning),
``tideline.functions`` column expressions, ``tideline.sources`` the readers
and writers, and ``tideline.streaming`` the Structured Streaming forms.
"""
