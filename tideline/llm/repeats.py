"""Bring together the places where documents share long runs of symbols.

Symbols are bytes or words. Every window of ``length`` symbols has an anchor: the
run of ``gram`` symbols in it with the smallest hash. Equal windows have equal
anchors, so it is enough to compare windows with the same anchor. Neighbouring
windows mostly share theirs and travel together, as one stretch of symbols.

First, only the anchors' hashes are shuffled, packed, to find those that occur more
than once. Then the stretches around these, a small part of the corpus, meet in one
task per anchor. What the tasks find goes back to the documents as covered ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.symbols import mixed, run_hashes, slices, task_rows
from tideline.llm.tables import stored

KEY_BITS = np.uint64(48)

#: Places in a text count from a multiple of 2 to this power, its part number, so
#: that texts under one doc_id don't mix. No text has as many symbols.
PART_BITS = 32


class Windows(NamedTuple):
    """What is compared: windows of ``length`` symbols with anchors of ``gram``.

    ``symbols_of`` gives the symbols of a slice of texts, and where each text's
    symbols begin. ``within`` says whether repeats within one document count.
    """

    length: int
    gram: int
    symbols_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    within: bool


def anchored_stretches(
    symbols: np.ndarray, bounds: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last window start, and key of each stretch with one anchor."""
    none = np.empty(0, dtype=np.int64)
    if len(symbols) < length:
        return none, none, none, none.astype(np.uint64)
    grams = run_hashes(symbols, gram)
    places = np.uint64((1 << len(symbols).bit_length()) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (least & places).astype(np.int64)
    # Windows that start less than a length before the end of a text reach into the next.
    reach = np.zeros(len(symbols) + 1, dtype=np.int32)
    np.add.at(reach, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(reach, bounds[1:], -1)
    valid = np.cumsum(reach)[: len(anchor)] == 0
    joined = valid[1:] & valid[:-1] & (anchor[1:] == anchor[:-1])
    first = np.flatnonzero(valid & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(valid & ~np.concatenate([joined, [False]]))
    keys = mixed(grams[anchor[first]]) >> np.uint64(64 - int(KEY_BITS))
    return np.searchsorted(bounds, first, side="right") - 1, first, last, keys


def _packed(keys: np.ndarray) -> np.ndarray:
    """48-bit keys as six bytes each."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def _unpacked(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    keys[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return keys.view("<u8").ravel()


def part_number() -> Column:
    """A number that differs between different texts, as good as always."""
    return F.xxhash64("text").bitwiseAND(0x3FFFFFFF)


def repeated_anchors(texts: DataFrame, windows: Windows) -> DataFrame:
    """Per owner, the packed keys of its anchors that occur elsewhere too.

    ``texts`` has owner and text. If repeats within one owner don't count, all texts
    of an owner must be equal; of those that a task reads together, one is searched.
    """
    parts = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"]
            ids = batch["owner"].to_numpy(zero_copy_only=False)
            if not windows.within:
                _, single = np.unique(ids, return_index=True)
                ids, text = ids[single], text.take(pa.array(single))
            for start, data, offsets in slices(text):
                rows, _, _, keys = anchored_stretches(*windows.symbols_of(data, offsets), windows.length, windows.gram)
                part = (keys % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                rows, keys, part = rows[order], keys[order], part[order]
                cuts = np.searchsorted(part, np.arange(parts + 1))
                out = []
                for k in np.flatnonzero(np.diff(cuts)):
                    inside = slice(cuts[k], cuts[k + 1])
                    owners, number = np.unique(rows[inside], return_inverse=True)
                    out.append((int(k), _packed(keys[inside]).tobytes(), number.astype("<u2").tobytes(), ids[start + owners].tobytes()))
                columns = list(zip(*out)) or [()] * 4
                kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["task", "keys", "numbers", "owners"]
                )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task_rows(batches):
            keys = np.concatenate([_unpacked(k) for k in rows["keys"].to_pylist()])
            owners = np.concatenate(
                [
                    np.frombuffer(o, dtype=np.int64)[np.frombuffer(n, dtype="<u2")]
                    for o, n in zip(rows["owners"].to_pylist(), rows["numbers"].to_pylist())
                ]
            )
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(starts[1:], len(keys))
            again = ends - starts > 1 if windows.within else owners[starts] != owners[ends - 1]
            kept = np.repeat(again, ends - starts)
            keys, owners = keys[kept], owners[kept]
            order = np.argsort(owners, kind="stable")
            keys, owners = _packed(keys[order]), owners[order]
            starts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])) if len(owners) else owners
            ends = np.append(starts[1:], len(owners))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(owners[starts]),
                    pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ],
                ["owner", "keys"],
            )

    return (
        texts.select("owner", "text")
        .mapInArrow(collect, "task long, keys binary, numbers binary, owners binary")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(match, "owner long, keys binary")
        .groupBy("owner")
        .agg(F.collect_list("keys").alias("keys"))
    )


def covered_ranges(
    docs: DataFrame,
    anchors: DataFrame,
    windows: Windows,
    find: Callable[[Iterator[tuple[list[int], list[int], list[bytes]]]], Iterator[tuple[int, int, int]]],
    known: DataFrame | None = None,
) -> DataFrame:
    """``docs`` (doc_id, text) with the ranges of symbols that ``find`` reports.

    ``anchors`` has the packed keys to search in each doc_id. ``known`` may list more
    ranges: doc_id, part (the text's part number), first and last.

    ``find`` gets, for each anchor that repeats, the doc_ids, the places of the
    first symbols and the stretches of symbols, as bytes. It yields doc_id, start and
    end of ranges. Returns doc_id, text and ranges, an array of (first, last) or null.
    """
    keys = stored(anchors.select("doc_id", "keys"), "repeated-anchors")
    by_doc = docs.select("doc_id", "text", part_number().alias("part")).repartition("doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            bases = batch["part"].to_numpy(zero_copy_only=False) << PART_BITS
            wanted = batch["keys"].to_pylist()
            for start, data, offsets in slices(batch["text"]):
                symbols, bounds = windows.symbols_of(data, offsets)
                rows, first, last, found = anchored_stretches(symbols, bounds, windows.length, windows.gram)
                here = [_unpacked(b"".join(k)) for k in wanted[start : start + len(offsets) - 1]]
                owner = np.repeat(np.arange(len(here), dtype=np.uint64), [len(k) for k in here])
                listed = np.concatenate(here) | (owner << KEY_BITS)
                hit = np.isin(found | (rows.astype(np.uint64) << KEY_BITS), listed)
                rows, first, last, found = rows[hit], first[hit], last[hit], found[hit]
                size = last - first + windows.length
                ends = np.cumsum(size)
                where = np.arange(int(size.sum())) + np.repeat(first - (ends - size), size)
                held = np.ascontiguousarray(symbols[where])
                places = np.concatenate([[0], ends]).astype(np.int32) * held.itemsize
                stretches = pa.Array.from_buffers(
                    pa.binary(), len(size), [None, pa.py_buffer(places), pa.py_buffer(held.view(np.uint8))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.astype(np.int64)),
                        pa.array(ids[start + rows]),
                        pa.array(bases[start + rows] + first - bounds[rows]),
                        stretches,
                    ],
                    ["task", "doc_id", "place", "stretch"],
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (
            (rows["doc_id"].to_pylist(), rows["place"].to_pylist(), rows["stretch"].to_pylist())
            for rows in task_rows(batches)
        )
        rows: list[tuple[int, int, int]] = []
        for found in find(groups):
            rows.append(found)
            if len(rows) == 50_000:
                yield _ranges(rows)
                rows = []
        yield _ranges(rows)

    ranges = (
        by_doc.join(keys, "doc_id")
        .mapInArrow(cut, "task long, doc_id long, place long, stretch binary")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(meet, "doc_id long, first long, last long")
    )
    base = F.shiftleft("part", PART_BITS)
    if known is not None:
        ranges = ranges.unionByName(
            known.select("doc_id", (base + F.col("first")).alias("first"), (base + F.col("last")).alias("last"))
        )
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    own = F.filter("ranges", lambda r: F.shiftright(r["first"], PART_BITS) == F.col("part"))
    return by_doc.join(ranges, "doc_id", "left").select(
        "doc_id",
        "text",
        F.transform(
            own, lambda r: F.struct((r["first"] - base).alias("first"), (r["last"] - base).alias("last"))
        ).alias("ranges"),
    )


def _ranges(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "first", "last"])


def removed_symbols(size: int, ranges: list | None) -> np.ndarray:
    """A mask of the ``size`` symbols of a text that lie in any of the ranges."""
    steps = np.zeros(size + 1, dtype=np.int64)
    if ranges is not None and len(ranges):
        np.add.at(steps, [r["first"] for r in ranges], 1)
        np.add.at(steps, [r["last"] for r in ranges], -1)
    return np.cumsum(steps[:-1]) > 0
