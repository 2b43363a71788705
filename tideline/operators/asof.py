"""As-of lookups: the version of a changing setting in force at a row's time.

A versions table holds ``(entity?, time, tie, payload...)``. The version in
force at time ``t`` is the one with the latest ``time <= t``, ties broken by
the higher ``tie``. Two physical strategies, picked by the size of the
versions table:

* **broadcast ranges** (versions up to ``max_broadcast_rows``, checked with a
  bounded count): versions become ``[from, to)`` ranges, cut into a bounded
  number of time buckets; facts join them with a broadcast hash join on the
  bucket plus a range predicate. The facts are never shuffled.
* **merged scan** (larger versions tables, no entity column): facts and
  versions are unioned and ordered by time; a bucketed running maximum of
  ``(time, tie, payload)`` over version rows hands each fact the latest
  version before it. Work is spread over time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.scan import Measure, running

# Upper bound on the versions table for the broadcast strategy.
MAX_BROADCAST_ROWS = 100_000
# Number of time buckets the broadcast ranges are cut into.
RANGE_BUCKETS = 1024


def latest_versions(
    versions: DataFrame, *, entity: list[str], time_col: str, tie: str, payload: list[str]
) -> DataFrame:
    """One row per entity and time: the version with the highest ``tie``."""
    if not payload:
        return versions.select(*entity, time_col).distinct()
    best = versions.groupBy(*entity, time_col).agg(
        F.max_by(F.struct(*payload), F.col(tie)).alias("_v")
    )
    return best.select(*entity, time_col, *[F.col(f"_v.{p}").alias(p) for p in payload])


def version_ranges(
    versions: DataFrame, *, entity: list[str], time_col: str, tie: str, payload: list[str]
) -> DataFrame:
    """Versions as ``[_from, _to)`` ranges per entity; the last has ``_to`` null."""
    best = latest_versions(versions, entity=entity, time_col=time_col, tie=tie, payload=payload)
    w = Window.partitionBy(*entity).orderBy(time_col)
    return best.select(
        *entity,
        F.col(time_col).alias("_from"),
        F.lead(time_col).over(w).alias("_to"),
        *payload,
    )


def _bounded_stats(versions: DataFrame, time_col: str, limit: int):
    """Row count (stopping past ``limit``) and time span of the versions, in one job.

    When the count is within ``limit`` no row was cut off, so the span is exact.
    """
    row = versions.limit(limit + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min(time_col).alias("lo"), F.max(time_col).alias("hi")
    ).first()
    return int(row["n"]), row["lo"], row["hi"]


def asof_lookup(
    facts: DataFrame,
    versions: DataFrame,
    *,
    fact_time: str,
    version_time: str,
    tie: str,
    payload: list[str],
    entity: list[str] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Facts with the payload of the version in force at ``fact_time``.

    Without ``entity`` every fact is kept once, with null payload when no
    version is in force. With ``entity`` (several independently versioned
    settings, e.g. rules by name) a fact gets one row per entity whose
    version is in force at its time, with the entity columns added.
    """
    if entity:
        ranges = version_ranges(
            versions, entity=entity, time_col=version_time, tie=tie, payload=payload
        )
        return range_join(
            facts, ranges, fact_time=fact_time, max_broadcast_rows=max_broadcast_rows
        )
    n_versions, lo, hi = _bounded_stats(versions, version_time, max_broadcast_rows)
    if n_versions > max_broadcast_rows:
        return _merged_scan(facts, versions, fact_time, version_time, tie, payload)
    ranges = version_ranges(versions, entity=[], time_col=version_time, tie=tie, payload=payload)
    # One setting's ranges do not overlap, so cutting adds at most one row per bucket.
    width = _bucket_width(lo, hi)
    return _join_cut(facts, _cut(ranges, lo, hi, width), fact_time, [], lo, hi, width, "left", True)


def range_join(
    facts: DataFrame,
    ranges: DataFrame,
    *,
    fact_time: str,
    on: list[str] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row per fact and range ``[_from, _to)`` that holds at ``fact_time``.

    ``on`` names columns of both sides that must be equal. The ranges (from
    ``version_ranges``) are cut into time buckets. They are sent to the facts
    if at most ``max_broadcast_rows`` pieces come out, and otherwise shuffled
    with them by bucket and ``on``.
    """
    lo, hi = ranges.agg(F.min("_from"), F.max("_from")).first()
    width = _bucket_width(lo, hi)
    cut = _cut(ranges, lo, hi, width)
    small = cut.count() <= max_broadcast_rows
    return _join_cut(facts, cut, fact_time, on or [], lo, hi, width, "inner", small)


def _bucket_width(lo, hi) -> int:
    return (int(hi or 0) - int(lo or 0)) // RANGE_BUCKETS + 1


def _bucket(time: Column, lo, hi, width: int) -> Column:
    """The time bucket of ``time``; times outside the span fall into the end ones."""
    lo, hi = int(lo or 0), int(hi or 0)
    inside = F.least(F.greatest(time, F.lit(lo)), F.lit(hi))
    return F.when(time.isNotNull(), F.floor((inside - F.lit(lo)) / F.lit(width)).cast("long"))


def _cut(ranges: DataFrame, lo, hi, width: int) -> DataFrame:
    """``ranges`` with one row per time bucket ``_b`` that they touch."""
    last = F.coalesce(F.col("_to") - F.lit(1), F.lit(int(hi or 0)))
    first_bucket, last_bucket = (_bucket(t, lo, hi, width) for t in (F.col("_from"), last))
    return ranges.select("*", F.explode(F.sequence(first_bucket, last_bucket)).alias("_b"))


def _join_cut(facts, cut, fact_time, on, lo, hi, width, how, small) -> DataFrame:
    keyed = facts.withColumn("_b", _bucket(F.col(fact_time), lo, hi, width))
    cond = [
        *(keyed[c] == cut[c] for c in ["_b", *on]),
        keyed[fact_time] >= cut["_from"],
        cut["_to"].isNull() | (keyed[fact_time] < cut["_to"]),
    ]
    joined = keyed.join(F.broadcast(cut) if small else cut, cond, how)
    for c in on:
        joined = joined.drop(cut[c])
    return joined.drop(keyed["_b"]).drop(cut["_b"]).drop("_from", "_to")


def _orderable(data_type) -> bool:
    """Whether values of ``data_type`` can be compared (maps cannot)."""
    if isinstance(data_type, T.MapType):
        return False
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    return True


def _merged_scan(facts, versions, fact_time, version_time, tie, payload):
    v = latest_versions(versions, entity=[], time_col=version_time, tie=tie, payload=payload)
    packed = F.struct(*payload)
    payload_type = v.select(packed.alias("p")).schema["p"].dataType
    # the running maximum compares whole versions; a payload holding a map is
    # carried as its JSON text, which compares, and read back afterwards
    as_text = not _orderable(payload_type)
    v_rows = v.select(
        F.col(version_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(
            F.col(version_time).alias("t"), (F.to_json(packed) if as_text else packed).alias("p")
        ).alias("_version"),
    )
    f_rows = facts.withColumn("_t", F.col(fact_time)).withColumn("_kind", F.lit(1))
    merged = f_rows.unionByName(v_rows, allowMissingColumns=True)
    scanned = running(
        merged,
        keys=[],
        order=["_t", "_kind"],
        bucket=F.floor(F.col("_t") / F.lit(60_000)).cast("long"),
        measures=[Measure("_in_force", "max", F.col("_version"))],
    )
    out = scanned.where(F.col("_kind") == 1)
    found = F.col("_in_force.p")
    if as_text:
        found = F.from_json(found, payload_type)
    out = out.withColumn("_found", found)
    for p in payload:
        out = out.withColumn(p, F.col(f"_found.{p}"))
    return out.drop("_t", "_kind", "_version", "_in_force", "_found")
