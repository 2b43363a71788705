"""Near duplicates by the Jaccard similarity of word shingles: a MinHash forest.

A document is the set of its five-word shingles. Each of ``TREES`` prefix tries
holds a label per document, ``LONGEST`` MinHash values one after the other. Two
documents that share a prefix in some trie meet there. The shorter the prefix, the
less similar documents meet. Its length is chosen so that even two documents of the
lowest similarity that counts meet with the target recall. This holds for each pair,
whatever else is in the corpus.

Pairs that meet are compared in full, by all of their shingles. A node with many
members is cut into blocks, and each pair of blocks is a task. Pairs never leave
the tasks: what comes out are link counts, and enough links to connect what
belongs together. Documents with equal shingles are searched as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.components import components
from tideline.llm.symbols import SPACE, mixed, run_hashes, slices, stretch_hashes, task_rows, words
from tideline.llm.tables import read, stored, whole_text

SHINGLE = 5
TREES = 10
LONGEST = 6
BLOCK = 512
#: Columns of the shingle matrix that are multiplied at once.
STRIPE = 4096
_LABEL_BYTES = 4 * LONGEST
_RANDOM = np.random.default_rng(7).integers(1, 1 << 63, TREES * LONGEST, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle."""
    for _, data, offsets in slices(texts):
        starts, ends, bounds = words(data, offsets, ~SPACE)
        tokens = stretch_hashes(data, starts, ends)
        runs = run_hashes(tokens, SHINGLE)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= SHINGLE:
                yield np.unique(runs[first : last - SHINGLE + 1])
            else:
                yield run_hashes(tokens[first:last], last - first)[: int(last > first)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, labels = [], []
        for shingles in shingle_sets(batch["text"]):
            if len(shingles):
                low = [
                    (shingles[at : at + STRIPE, None] * _RANDOM >> np.uint64(32)).min(axis=0)
                    for at in range(0, len(shingles), STRIPE)
                ]
                labels.append(np.min(low, axis=0).astype(">u4").tobytes())
                digests.append(np.array([shingles.sum(), mixed(shingles).sum(), len(shingles)]).tobytes())
            else:
                labels.append(None)
                digests.append(b"")
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(digests, pa.binary()), pa.array(labels, pa.binary())],
            ["doc_id", "digest", "labels"],
        )


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch[c] for c in ("rep_id", "labels", "copies")] + [packed], ["rep_id", "labels", "copies", "shingles"]
        )


def _prefixes(labels: pa.Array, length: int) -> np.ndarray:
    """One number per row and tree for the first ``length`` values of the label."""
    values = np.frombuffer(b"".join(labels.to_pylist()), dtype=">u4").reshape(-1, TREES, LONGEST)
    return (mixed(values[:, :, :length].astype(np.uint64) + np.uint64(1)) * _RANDOM[:length]).sum(axis=2)


def _new_pairs(rows: pa.RecordBatch, length: int) -> np.ndarray:
    """Pairs of a task's rows that meet here first, in no earlier tree.

    ``side`` is 0 in a task of one block, else 1 or 2 for the row's block.
    """
    tree = rows["tree"][0].as_py()
    here = _prefixes(rows["labels"], length)[:, : tree + 1]
    same = here[:, None, :] == here[None, :, :]
    new = same[:, :, tree] & ~same[:, :, :tree].any(axis=2)
    side = rows["side"].to_numpy()
    if side[0]:
        new &= side[:, None] != side[None, :]
    np.fill_diagonal(new, False)
    return new


def _similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every two sets."""
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    keys, at, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(uses > 1) - 1
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = uses[at] > 1
    owner, place = owner[shared], column[at[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, STRIPE):
        a, b = np.searchsorted(place, [first, first + STRIPE])
        stripe = np.zeros((len(sets), STRIPE), dtype=np.float32)
        stripe[owner[a:b], place[a:b] - first] = 1
        common += stripe @ stripe.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected to."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root[None, :], len(linked)).min(axis=1)
        now = np.minimum(root, near)
        now = np.minimum(now, now[now])
        if (now == root).all():
            return root
        root = now


def chance_found(similarity: np.ndarray | float, length: int) -> np.ndarray | float:
    """How likely two documents share a prefix of ``length`` in some tree."""
    return 1 - (1 - similarity**length) ** TREES


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix by which pairs of this similarity meet with this recall.

    It is 1, where most pairs meet, if no length reaches the recall.
    """
    return next((n for n in range(LONGEST, 1, -1) if chance_found(similarity, n) >= recall), 1)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.998) -> DataFrame:
    """Groups of documents that are connected by links of at least ``similarity``.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, class_id (the
    smallest doc_id of its group), links (how many other documents are as similar
    to it) and rep_id (the smallest doc_id with the same set of shingles).

    White space separates words, which are compared unchanged. A text of one to
    four words is one shingle. A null or blank text has no links and is a group
    of its own. Rows that repeat a doc_id count as copies.

    A link of the lowest similarity is found with a chance of at least ``recall``,
    closer ones with a higher chance.
    """
    length = prefix_length(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    signed = stored(docs.mapInArrow(_sign, "doc_id long, digest binary, labels binary"), "near-signatures")
    classes = stored(
        signed.where("labels is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "labels")).alias("first"), F.count("*").alias("copies"))
        .select("digest", F.col("first.doc_id").alias("rep_id"), "first.labels", "copies"),
        "near-classes",
    )

    met = _placed(classes, length).select("rep_id", "tree", "prefix")
    nodes = stored(met.groupBy("tree", "prefix").agg(F.count("*").alias("size")).where("size > 1"), "near-nodes")
    wanted = classes.join(met.join(nodes, ["tree", "prefix"]).select("rep_id").distinct(), "rep_id")
    near = stored(
        wanted.select("rep_id", "labels", "copies")
        .join(docs.withColumnRenamed("doc_id", "rep_id").dropDuplicates(["rep_id"]), "rep_id")
        .mapInArrow(_list_shingles, "rep_id long, labels binary, copies long, shingles binary"),
        "near-shingles",
    )

    linked = stored(_links(near, nodes, length, similarity), "near-links")
    counted = linked.groupBy("rep_id").agg(F.sum("links").alias("links"))
    heads = components(linked.where("rep_id > root").select(F.col("rep_id").alias("high"), F.col("root").alias("low")).distinct())
    found = (
        classes.select("digest", "rep_id", "copies")
        .join(counted, "rep_id", "left")
        .join(heads.withColumnRenamed("member", "rep_id"), "rep_id", "left")
        .select(
            "digest",
            "rep_id",
            F.coalesce("head", "rep_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return signed.select("doc_id", "digest").join(found, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("rep_id", "doc_id").alias("rep_id"),
    )


def _placed(table: DataFrame, length: int) -> DataFrame:
    """``table`` (rep_id, labels) once per tree, with the prefix of its label there."""
    prefix = F.expr(f"substring(labels, tree * {_LABEL_BYTES} + 1, {4 * length})")
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    return table.select("rep_id", "labels", trees.alias("tree")).withColumn("prefix", prefix)


def _links(near: DataFrame, nodes: DataFrame, length: int, similarity: float) -> DataFrame:
    """Links between documents that share a prefix of this length.

    Returns, per document and task: links (documents linked, with their copies) and
    root, a connected document with the smallest id.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (
        _placed(near, length)
        .join(nodes, ["tree", "prefix"])
        .withColumn("mine", F.pmod(F.xxhash64("rep_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.xxhash64("tree", "prefix", F.least("mine", "other"), F.greatest("mine", "other")).alias("task"),
            "tree",
            F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("side"),
            "rep_id",
            "labels",
        )
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task_rows(batches):
            kept = _new_pairs(rows, length).any(axis=1)
            if kept.any():
                yield rows.select(["task", "tree", "side", "rep_id"]).filter(pa.array(kept))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task_rows(batches):
            rows = rows.sort_by("rep_id")
            sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"].to_pylist()]
            alike = _similarities(sets)
            linked = _new_pairs(rows, length) & (alike >= np.float32(similarity) - 1e-6)
            some = linked.any(axis=1)
            if some.any():
                ids = rows["rep_id"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[some]),
                        pa.array((linked @ rows["copies"].to_numpy())[some]),
                        pa.array(ids[_roots(linked)][some]),
                    ],
                    ["rep_id", "links", "root"],
                )

    met = (
        members.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(meet, "task long, tree int, side int, rep_id long")
    )
    return (
        met.join(near, "rep_id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(verify, "rep_id long, links long, root long")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near duplicates and its number of links."""
    return near_duplicates(read(spark, folder, "documents"))
