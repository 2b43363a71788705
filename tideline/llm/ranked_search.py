"""The documents that match a set of queries best, by a BM25 score in whole numbers.

Documents are reduced to the terms that some query holds, with their counts. A task
puts such vectors into a tree: terms go from frequent to rare, and documents that
begin with the same terms share a path. Every node knows the highest count of each
term below it, and the smallest length norm. Together they bound the score of any
document below, so a query goes depth first into the best branches and leaves out
those that cannot reach its best documents so far. No document that belongs to the
result is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.symbols import LETTER, LOWER, slices, stretch_hashes, words
from tideline.llm.tables import read, stored, whole_text

#: Distinct pairs of query and term that go to every task; more take another pass.
TERMS_AT_ONCE = 1 << 22
#: A branch with at most so many documents isn't divided further.
LEAF = 32


def gain(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What one unit of a term's weight adds; rises with the count, falls with the norm."""
    return (1_000_000_000 * count) // (1_000 * count + 8 * norm)


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, term hashes and offsets of consecutive groups of texts."""
    for first, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets, LETTER)
        yield first, stretch_hashes(data, starts, ends).view(np.int64), bounds


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of every query (item_id, text): item_id, term (a hash)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, terms, bounds in _terms(batch["text"]):
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) + first
                yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(owner)), pa.array(terms)], ["item_id", "term"])

    return queries.mapInArrow(split, "item_id long, term long").distinct()


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Every document's length and its counts of the terms in ``vocabulary``, sorted hashes.

    Returns doc_id, length, terms (places in the vocabulary) and counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, terms, bounds in _terms(batch["text"]):
                lengths = np.diff(bounds)
                place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[place] == terms
                owner = np.repeat(np.arange(len(lengths)), lengths)
                cells, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(lengths) + 1) * len(vocabulary)), pa.int32())
                columns = [(cells % len(vocabulary)).astype(np.int32), counts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(lengths)),
                        pa.array(lengths),
                        *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns),
                    ],
                    ["doc_id", "length", "terms", "counts"],
                )

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


class TopDocuments:
    """The best documents of one query so far; equal scores by doc_id, null last."""

    def __init__(self, top: int):
        self.top = top
        self.found: list[tuple[int, bool, int]] = []

    def least(self) -> int:
        """The score that a further document needs; the same score may do."""
        return -self.found[-1][0] if len(self.found) == self.top else 1

    def add(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        for at in np.flatnonzero(scores >= self.least()).tolist():
            self.found.append((-int(scores[at]), doc_ids[at] is None, doc_ids[at] or 0))
        self.found = sorted(self.found)[: self.top]

    def rows(self) -> list[tuple[int | None, int]]:
        return [(None if no_id else doc_id, -score) for score, no_id, doc_id in self.found]


class DocumentTree:
    """Documents as paths of terms, from frequent to rare, with bounds for every branch.

    ``terms`` are numbered by falling frequency. Document i has those from
    ``starts[i]`` to ``starts[i + 1]``, in order. A node is a range of documents, sorted
    by their paths: ``children`` has the nodes below it, none for a leaf.
    """

    def __init__(
        self, doc_ids: list[int | None], starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray
    ):
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(starts, starts[1:])]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), dtype=np.int64)
        self.doc_ids = [doc_ids[i] for i in order]
        lengths = np.diff(starts)[order]
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        rows = np.arange(self.starts[-1]) + np.repeat(starts[order] - self.starts[:-1], lengths)
        self.terms, self.counts, self.norms = terms[rows], counts[rows], norms[order]
        self.shared = np.zeros(len(paths), dtype=np.int64)
        for i in range(1, len(paths)):
            self.shared[i] = self._common(i - 1, i)
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        found = []
        if len(paths):
            self._grow(0, len(paths), found)
        nodes = np.repeat(np.arange(len(found)), [len(t) for t, _ in found])
        all_terms = np.concatenate([t for t, _ in found] or [self.terms])
        by_term = np.argsort(all_terms, kind="stable")
        self.node_terms, self.nodes = all_terms[by_term], nodes[by_term]
        self.most = np.concatenate([c for _, c in found] or [self.counts])[by_term]
        self.least_norm = np.array([self.norms[a:b].min() for a, b in self.ranges], dtype=np.int64)

    def _common(self, i: int, j: int) -> int:
        """How many terms the paths of two documents share at their start."""
        one, other = self.terms[self.starts[i] : self.starts[i + 1]], self.terms[self.starts[j] : self.starts[j + 1]]
        size = min(len(one), len(other))
        differs = np.flatnonzero(one[:size] != other[:size])
        return int(differs[0]) if len(differs) else size

    def _grow(self, first: int, last: int, found: list) -> None:
        """Add the node of a range and all below it; ``found`` gets each node's highest counts.

        A node divides where its documents' paths part. Documents with equal paths stay together.
        """
        todo = [(first, last, -1)]
        while todo:
            first, last, parent = todo.pop()
            node = len(self.ranges)
            self.ranges.append((first, last))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            inner = self.shared[first + 1 : last]
            if last - first > LEAF and inner.min() < self.starts[last] - self.starts[last - 1]:
                cuts = [first, *(np.flatnonzero(inner == inner.min()) + first + 1).tolist(), last]
                todo += [(a, b, node) for a, b in zip(cuts, cuts[1:])]
        found += [None] * len(self.ranges)
        for node in reversed(range(len(self.ranges))):
            if self.children[node]:
                below = [found[child] for child in self.children[node]]
                terms, counts = (np.concatenate(part) for part in zip(*below))
            else:
                a, b = self.ranges[node]
                terms, counts = (values[self.starts[a] : self.starts[b]] for values in (self.terms, self.counts))
            by_term = np.argsort(terms, kind="stable")
            terms, counts = terms[by_term], counts[by_term]
            firsts = np.flatnonzero(np.diff(terms, prepend=-1))
            found[node] = terms[firsts], np.maximum.reduceat(counts, firsts) if len(firsts) else counts

    def search(self, weights: dict[int, int], best: TopDocuments) -> None:
        """Add the best documents for a query, the weights of its terms, to ``best``."""
        bounds = np.zeros(len(self.ranges), dtype=np.int64)
        for term, weight in weights.items():
            a, b = np.searchsorted(self.node_terms, [term, term + 1])
            nodes = self.nodes[a:b]
            bounds[nodes] += weight * gain(self.most[a:b], self.least_norm[nodes])
        asked, worth = np.array(sorted(weights.items()), dtype=np.int64).T
        todo = [0] if len(bounds) else []
        while todo:
            node = todo.pop()
            if bounds[node] < best.least():
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            first, last = self.ranges[node]
            terms = self.terms[self.starts[first] : self.starts[last]]
            place = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
            known = np.flatnonzero(asked[place] == terms)
            owner = np.repeat(np.arange(last - first), np.diff(self.starts[first : last + 1]))[known]
            scores = np.zeros(last - first, dtype=np.int64)
            counts = self.counts[self.starts[first] : self.starts[last]][known]
            np.add.at(scores, owner, worth[place[known]] * gain(counts, self.norms[first:last][owner]))
            best.add(self.doc_ids[first:last], scores)


def _best_documents(vectors: DataFrame, queries: pa.Table, vocabulary: np.ndarray, top: int) -> DataFrame:
    """The ``top`` documents of each task for every query: item_id, doc_id, score."""
    held, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    used = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    uses = np.zeros(len(vocabulary), dtype=np.int64)
    uses[used["term"].to_numpy()] = used["count"].to_numpy()
    by_use = np.argsort(-uses, kind="stable")
    number = np.argsort(by_use)
    weight = [math.floor(1000 * math.log((2 * held + 2) / (2 * int(n) + 1))) for n in uses[by_use]]
    wanted: dict[int | None, dict[int, int]] = {}
    terms = number[np.searchsorted(vocabulary, queries["term"].to_numpy())].tolist()
    for item, term in zip(queries["item_id"].to_pylist(), terms):
        wanted.setdefault(item, {})[term] = weight[term]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: TopDocuments(top) for item in wanted}
        for batch in batches:
            starts = batch["terms"].offsets.to_numpy().astype(np.int64)
            starts -= starts[0]
            terms, counts = number[batch["terms"].flatten().to_numpy()], batch["counts"].flatten().to_numpy().astype(np.int64)
            rows = np.lexsort((terms, np.repeat(np.arange(len(batch)), np.diff(starts))))
            norms = np.array([10 + 90 * n * held // total for n in batch["length"].to_pylist()] if total else [], dtype=np.int64)
            tree = DocumentTree(batch["doc_id"].to_pylist(), starts, terms[rows], counts[rows], norms)
            for item, weights in wanted.items():
                tree.search(weights, best[item])
        rows = [(item, *row) for item, found in best.items() for row in found.rows()]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest scores for each query (item_id, text).

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z
    made small. Returns item_id, rank (from 1), doc_id and score, highest scores first,
    equal ones by doc_id; documents without a common term are left out.

    Null texts have no terms. Rows that repeat a doc_id are ranked separately, rows
    without a doc_id come last among equal scores. Queries that repeat an item_id are
    one query with the terms of all. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    asked = stored(query_terms(queries.select(F.col("item_id").cast("long"), whole_text().alias("text"))), "query-terms")
    parts = -(-asked.count() // TERMS_AT_ONCE)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, parts)))
    found = []
    for number in range(parts):
        here = asked.where(part == number).toArrow()
        if len(here):
            vocabulary = np.unique(here["term"].to_numpy())
            found.append(_best_documents(stored(term_vectors(docs, vocabulary), "term-vectors"), here, vocabulary, top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
