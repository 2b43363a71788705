"""Remove repeated passages of 20 words, found by phrase automata.

Stretches of words around a common anchor meet in one shard. The windows that occur
there more than once are confirmed as recurring passages and compiled into an
Aho-Corasick automaton, with one character per distinct word. Every stretch then
streams through it, which locates each occurrence; all but the first are removed.
If an anchor has more stretches than a shard holds, its windows are dealt to shards.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.repeats import Windows, covered_ranges, removed_symbols, repeated_anchors
from tideline.llm.symbols import SPACE, run_hashes, stretch_hashes, words
from tideline.llm.tables import read, whole_text

LENGTH = 20
ANCHOR = 8
#: Words in the stretches of one automaton, at most. Bounds its memory, and its distinct
#: words, as there are 2**20 characters for them.
SHARD_WORDS = 100_000
#: Characters from here on number the words; none of them is a surrogate.
FIRST_CHARACTER = 0x10000
#: The document and place of each occurrence of a stretch of word hashes.
Shard = dict[bytes, list[tuple[int, int]]]
REMOVED_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = words(data, offsets, ~SPACE)
    return stretch_hashes(data, starts, ends), bounds


def later_occurrences(stretches: dict[str, list[tuple[int, int]]], length: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of passages that occur earlier, in order of document and place.

    ``stretches`` has, for each distinct text of one character per word, the
    document and place of all of its occurrences.
    """
    uses: Counter[str] = Counter()
    for text, places in stretches.items():
        for at in range(len(text) - length + 1):
            uses[text[at : at + length]] += len(places)
    automaton = ahocorasick.Automaton()
    for passage, count in uses.items():
        if count > 1:
            automaton.add_word(passage, passage)
    if not len(automaton):
        return
    automaton.make_automaton()
    first: dict[str, tuple[int, int]] = {}
    found = []
    for text, places in stretches.items():
        doc_id, place = min(places)
        for end, passage in automaton.iter(text):
            at = end - length + 1
            found.append((text, at, passage))
            here = (doc_id, place + at)
            if here < first.get(passage, (here[0] + 1,)):
                first[passage] = here
    for text, at, passage in found:
        for doc_id, place in stretches[text]:
            if (doc_id, place + at) != first[passage]:
                yield doc_id, place + at, place + at + length


def _merged(ranges: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Ranges of a document that overlap or touch, joined."""
    last = None
    for now in sorted(ranges):
        if last and last[0] == now[0] and now[1] <= last[2]:
            last = (last[0], last[1], max(last[2], now[2]))
        else:
            if last:
                yield last
            last = now
    if last:
        yield last


def _search(shard: Shard) -> Iterator[tuple[int, int, int]]:
    hashes = np.frombuffer(b"".join(shard), dtype=np.uint64)
    _, numbers = np.unique(hashes, return_inverse=True)
    text = (numbers.astype("<u4") + np.uint32(FIRST_CHARACTER)).tobytes().decode("utf-32-le")
    ends = np.cumsum([len(s) // 8 for s in shard]).tolist()
    texts = {text[a:b]: places for a, b, places in zip([0, *ends], ends, shard.values())}
    return _merged(later_occurrences(texts, LENGTH))


def _split(group: Shard) -> Iterator[Shard]:
    """The windows of a large group, dealt to shards by their hashes.

    Equal windows have equal hashes and stay together. Windows whose hash occurs
    once can't repeat and are left out.
    """
    symbols = np.frombuffer(b"".join(group), dtype=np.uint64)
    places = list(group.values())
    sizes = np.array([len(s) // 8 for s in group])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes - LENGTH + 1)
    offset = np.arange(len(owner)) - np.searchsorted(owner, owner)
    starts = begins[owner] + offset
    hashes = run_hashes(symbols, LENGTH)[starts]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    lasts = np.append(firsts[1:], len(hashes))
    again = np.add.reduceat(np.array([len(p) for p in places])[owner[order]], firsts) > 1
    firsts, lasts = firsts[again], lasts[again]
    shard: Shard = {}
    for first, last in zip(firsts.tolist(), lasts.tolist()):
        for k in order[first:last].tolist():
            window = symbols[starts[k] : starts[k] + LENGTH].tobytes()
            at = int(offset[k])
            shard.setdefault(window, []).extend((doc_id, place + at) for doc_id, place in places[owner[k]])
        if (len(shard) + 1) * LENGTH > SHARD_WORDS:
            yield shard
            shard = {}
    if shard:
        yield shard


def _repeats_of_earlier(groups: Iterator[tuple[list[int], list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    shard: Shard = {}
    size = 0
    for ids, places, stretches in groups:
        group: Shard = {}
        for doc_id, place, stretch in zip(ids, places, stretches):
            group.setdefault(stretch, []).append((doc_id, place))
        more = sum(map(len, group)) // 8
        if more > SHARD_WORDS:
            for part in _split(group):
                yield from _search(part)
            continue
        if size + more > SHARD_WORDS:
            yield from _search(shard)
            shard, size = {}, 0
        for stretch, found in group.items():
            shard.setdefault(stretch, []).extend(found)
        size += more
    if shard:
        yield from _search(shard)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "ranges"))):
            found = text.encode().split()
            gone = removed_symbols(len(found), ranges)
            kept = b" ".join(w for w, out in zip(found, gone.tolist()) if not out) if ranges else b" ".join(found)
            rows.append((doc_id, len(found), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        names = [field.split()[0] for field in REMOVED_SCHEMA.split(", ")]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def remove_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without passages of 20 words that occur earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    White space separates words, which are compared unchanged. Returns doc_id,
    n_words, n_removed, kept_sha256 and kept, the words that stay, joined by spaces.

    A null text has no words; texts of under 20 words stay whole. Rows without a
    doc_id are left out. Rows that repeat a doc_id count as one document's parts;
    rows that repeat the text too are one part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).where("doc_id is not null")
    windows = Windows(LENGTH, ANCHOR, _words_of, within=True)
    anchors = repeated_anchors(docs.withColumnRenamed("doc_id", "owner"), windows).withColumnRenamed("owner", "doc_id")
    return covered_ranges(docs, anchors, windows, _repeats_of_earlier).mapInArrow(_remove, REMOVED_SCHEMA)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words in repeated passages, and a digest of the rest."""
    return remove_passages(read(spark, folder, "documents")).drop("kept")
