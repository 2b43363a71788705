"""Find benchmark items in training documents.

The items are indexed once: postings per word with BM25 weights, and the largest
weight of a word in each block of items. Every passage of every document is a
query. Words that many items share add no more to a block than its items hold of
them; that much is granted to every passage. The largest weights of its other words
are summed per block, and only blocks whose bound reaches the threshold are scored.
No item above the threshold is missed.

A hit is reported when the passage holds most of the item's five-word shingles,
of its question and of its answer. The last sentence of an item is its answer.

The index of at most ``ITEMS_AT_ONCE`` items goes to every task; a larger
benchmark is searched in several passes over the documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.symbols import LETTER, LOWER, slices, stretch_hashes, words
from tideline.llm.tables import read, whole_text

ITEMS_AT_ONCE = 1_000
BLOCK = 4
#: Words in a larger share of the items than this are granted to every passage.
SHARED = 0.05
K1, B = 1.2, 0.75
SHINGLE = 5
LAST_SENTENCE = re.compile(rb"(?<=[.!?:])[\x20\x09-\x0D]+(?=[^\x20\x09-\x0D])|\n+")
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def tokens_of(data: bytes) -> list[bytes]:
    """Words in lower case without punctuation, so that a quoted item is the same."""
    return TOKEN.findall(data.lower())


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of the question and of the answer; one sentence is all question."""
    data = text.encode().strip()
    cuts = [m.end() for m in LAST_SENTENCE.finditer(data) if m.end() < len(data)]
    return (tokens_of(data[: cuts[-1]]), tokens_of(data[cuts[-1] :])) if cuts else (tokens_of(data), [])


def shingles(tokens: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of five words; fewer words form one run."""
    size = min(SHINGLE, len(tokens))
    return {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)} if tokens else set()


def share_found(part: list[bytes], passage: list[bytes]) -> float:
    """The share of a part's shingles that stand in the passage; 1 if it has none."""
    wanted = shingles(part)
    size = min(SHINGLE, len(part))
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    return len(wanted & there) / len(wanted) if wanted else 1.0


class ItemIndex:
    """BM25 postings of benchmark items, scaled so that an item scores itself 1."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.items = [(item_id, *split_item(text)) for item_id, text in items]
        tokens = [question + answer for _, question, answer in self.items]
        self.longest = max(map(len, tokens))
        mean = sum(map(len, tokens)) / len(tokens)
        uses: dict[bytes, dict[int, int]] = defaultdict(dict)
        for item, found in enumerate(tokens):
            for token in found:
                uses[token][item] = uses[token].get(item, 0) + 1
        lengths = np.array([len(t) for t in tokens])
        terms = sorted(uses)
        data = np.frombuffer(b"".join(terms), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in terms])
        keys = stretch_hashes(data, ends - [len(t) for t in terms], ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        own = np.zeros(len(tokens))
        self.postings = []
        for term in (terms[i] for i in order):
            found = np.fromiter(uses[term], dtype=np.int64)
            count = np.fromiter(uses[term].values(), dtype=float)
            rarity = np.log(1 + (len(tokens) - len(found) + 0.5) / (len(found) + 0.5))
            weight = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[found] / mean))
            own[found] += weight
            self.postings.append((found, weight))
        self.postings = [(found, weight / own[found]) for found, weight in self.postings]
        blocks = (len(tokens) - 1) // BLOCK + 1
        granted = np.zeros(blocks * BLOCK)
        reached: list[dict[int, float]] = []
        for found, weight in self.postings:
            best: dict[int, float] = {}
            if len(found) > max(1, SHARED * len(tokens)):
                granted[found] += weight
            else:
                for item, value in zip(found.tolist(), weight.tolist()):
                    best[item // BLOCK] = max(value, best.get(item // BLOCK, 0.0))
            reached.append(best)
        self.missing = threshold - granted.reshape(blocks, BLOCK).max(axis=1)
        self.counts = np.array([len(best) for best in reached])
        self.firsts = np.cumsum(self.counts) - self.counts
        self.blocks = np.array([k for best in reached for k in best], dtype=np.int64)
        self.block_max = np.array([v for best in reached for v in best.values()])
        self.slots = np.full(1 << 22, -1, dtype=np.int32)
        self.slots[self.keys >> np.uint64(42)] = np.arange(len(terms))

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """The term number of each word, -1 for words of no item."""
        terms = self.slots[hashes >> np.uint64(42)]
        wrong = np.flatnonzero((terms >= 0) & (self.keys[terms] != hashes))
        at = np.minimum(np.searchsorted(self.keys, hashes[wrong]), len(self.keys) - 1)
        terms[wrong] = np.where(self.keys[at] == hashes[wrong], at, -1)
        return terms

    def bounds(self, terms: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
        """For each part of the texts and block, the most that its words can add."""
        part, terms = part[terms >= 0], terms[terms >= 0]
        counts = self.counts[terms]
        where = np.arange(int(counts.sum())) + np.repeat(self.firsts[terms] - (np.cumsum(counts) - counts), counts)
        cell = np.repeat(part, counts) * len(self.missing) + self.blocks[where]
        sums = np.bincount(cell, self.block_max[where], minlength=parts * len(self.missing))
        return sums.reshape(parts, len(self.missing))

    def search(self, terms: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items of ``blocks`` that score at least the threshold for these terms."""
        scores = np.zeros(len(self.items))
        for term in np.unique(terms[terms >= 0]):
            found, weight = self.postings[term]
            scores[found] += weight
        for item in np.flatnonzero(scores >= self.threshold):
            if item // BLOCK in blocks:
                yield int(item), float(scores[item])


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8
) -> DataFrame:
    """Benchmark items (item_id, text) that documents (doc_id, text) contain.

    Returns one row per document and item: the best score over the document's
    passages, from 0 to 1, and the shares of the question's and the answer's
    shingles found there, both at least ``overlap``.

    A passage has twice as many words as the longest item and starts half-way
    through the one before. Null and blank texts match nothing, and items that
    are null or blank are never found. Rows that repeat an id are searched
    separately and reported once. Without items or documents there are no rows.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where(F.col("text").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]"))
    parts = -(-items.count() // ITEMS_AT_ONCE)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts)))
    found = []
    for number in range(parts):
        rows = [(row.item_id, row.text) for row in items.where(part == number).collect()]
        if rows:
            found.append(_search_documents(docs, rows, threshold, overlap))
    if not found:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def _search_documents(docs: DataFrame, items: list, threshold: float, overlap: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, threshold)
        step = index.longest
        for batch in batches:
            rows = []
            for first, data, offsets in slices(batch["text"]):
                data = LOWER[data]
                starts, ends, bounds = words(data, offsets, LETTER)
                terms = index.terms_of(stretch_hashes(data, starts, ends))
                counts = np.diff(bounds)
                # Parts of ``step`` words; a passage is a part and the next one of its text.
                parts = -(-counts // step)
                row = np.repeat(np.arange(len(counts)), parts)
                begin = bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * step
                end = np.minimum(begin + 2 * step, bounds[row + 1])
                owner = np.repeat(np.arange(len(row)), np.minimum(begin + step, bounds[row + 1]) - begin)
                most = index.bounds(terms, owner, len(row))
                most[:-1] += np.where((row[1:] == row[:-1])[:, None], most[1:], 0)
                near = most >= index.missing - 1e-6
                for p in np.flatnonzero(near.any(axis=1)):
                    passage = None
                    for item, score in index.search(terms[begin[p] : end[p]], np.flatnonzero(near[p])):
                        passage = passage or tokens_of(data[starts[begin[p]] : ends[end[p] - 1]].tobytes())
                        item_id, question, answer = index.items[item]
                        shares = share_found(question, passage), share_found(answer, passage)
                        if min(shares) >= overlap:
                            rows.append((batch["doc_id"][first + int(row[p])].as_py(), item_id, score, *shares))
            names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(search, SCHEMA)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
