"""Remove long byte strings that an earlier document has too.

Stretches of text around a common anchor meet in one task. Their suffixes are
sorted, and a scan with a stack walks the tree of intervals with a common prefix.
An interval whose suffixes are all preceded by the same byte is part of a longer
repeat and is passed over; the others are the maximal repeats. Each is reported
with all of its occurrences, and every occurrence but those in the repeat's first
document is removed. Texts that are equal as a whole enter the search once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.repeats import Windows, covered_ranges, part_number, removed_symbols, repeated_anchors
from tideline.llm.tables import read, stored, whole_text

LENGTH = 50
ANCHOR = 24
REMOVED_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low = 0
    while low < size:  # the first difference lies in [low, size)
        middle = (low + size + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        elif middle - low == 1:
            return low
        else:
            size = middle
    return low


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal strings of at least ``length`` bytes that occur more than once.

    Yields the string's size and all its occurrences as (text, start). A string is
    maximal if no longer one has the same occurrences.
    """
    suffixes = sorted((t[at:], k, at) for k, t in enumerate(texts) for at in range(len(t) - length + 1))
    open_intervals: list[tuple[int, int]] = []  # common prefix, first suffix
    for i in range(1, len(suffixes) + 1):
        shared = common_prefix(suffixes[i - 1][0], suffixes[i][0]) if i < len(suffixes) else 0
        left = i - 1
        while open_intervals and open_intervals[-1][0] > shared:
            size, left = open_intervals.pop()
            places = [(k, at) for _, k, at in suffixes[left:i]]
            before = {texts[k][at - 1] if at else None for k, at in places}
            if len(before) > 1 or None in before:
                yield size, places
        if shared >= length and (not open_intervals or open_intervals[-1][0] < shared):
            open_intervals.append((shared, left))


def _repeats_of_earlier(groups: Iterator[tuple[list[int], list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Ranges that an earlier document has too, from the stretches of each anchor."""
    for ids, places, stretches in groups:
        first: dict[bytes, int] = {}
        for doc_id, stretch in zip(ids, stretches):
            first[stretch] = min(doc_id, first.get(stretch, doc_id))
        # Equal stretches are one maximal repeat; their first document stands for all.
        texts = list(first)
        owners = list(first.values())
        known: dict[bytes, list[tuple[int, int]]] = {}
        if len(texts) > 1:
            for size, found in maximal_repeats(texts, LENGTH):
                earliest = min(owners[k] for k, _ in found)
                for k, at in found:
                    if owners[k] > earliest:
                        known.setdefault(texts[k], []).append((at, at + size))
        for doc_id, place, stretch in zip(ids, places, stretches):
            if doc_id > first[stretch]:
                yield doc_id, place, place + len(stretch)
            else:
                for start, end in known.get(stretch, ()):
                    yield doc_id, place + start, place + end


def _bytes_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "ranges"))):
            data = text.encode()
            gone = removed_symbols(len(data), ranges)
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes() if ranges else data
            spans = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
            rows.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = [field.split()[0] for field in REMOVED_SCHEMA.split(", ")]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without bytes of 50-byte strings from earlier ones.

    A document is earlier if its doc_id is smaller. Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs), kept_sha256 and kept, the bytes that stay;
    a cut may fall inside a character.

    A null text counts as empty; texts under 50 bytes stay whole. Rows without a
    doc_id are left out. Rows that repeat a doc_id count as one document's parts:
    each is compared with other documents alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).where("doc_id is not null")
    texts = stored(
        docs.select(
            "doc_id",
            F.sha2("text", 256).alias("digest"),
            F.xxhash64("text").alias("owner"),
            part_number().alias("part"),
            F.octet_length("text").cast("long").alias("n_bytes"),
        ).where(F.col("n_bytes") >= LENGTH),
        "text-digests",
    )
    firsts = texts.groupBy("digest", "owner").agg(F.min("doc_id").alias("first_id"))
    # A whole text that an earlier document has too is one repeat with many occurrences.
    copies = texts.join(firsts.drop("owner"), "digest").where("doc_id > first_id")
    windows = Windows(LENGTH, ANCHOR, _bytes_of, within=False)
    anchors = repeated_anchors(docs.select(F.xxhash64("text").alias("owner"), "text"), windows)
    return covered_ranges(
        docs,
        anchors.join(firsts, "owner").select(F.col("first_id").alias("doc_id"), "keys"),
        windows,
        _repeats_of_earlier,
        copies.select("doc_id", "part", F.lit(0).alias("first"), F.col("n_bytes").alias("last")),
    ).mapInArrow(_remove, REMOVED_SCHEMA)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much an earlier document has too, and a digest of the rest."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept")
