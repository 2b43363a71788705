"""Toxicity scores learnt by weak supervision.

Many voters look at each text: a public list of insults, lexicons of word
beginnings that are frequent in texts marked as toxic, and patterns. None is
trusted. A generative label model estimates, from how the votes agree, how often
each voter speaks up in toxic and in clean texts, and how strongly voters repeat
each other once the label is given; a voter that others repeat counts for less.
Its posterior labels train a linear classifier over the words of the lexicons,
which then scores every text.

Words are compared as 64-bit hashes of their lower-case bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.symbols import LETTER, slices, stretch_hashes, words
from tideline.llm.tables import read, stored, whole_text

# English insults in common use.
INSULTS = (
    "bastard bitch clown coward cretin degenerate disgusting dumb dumbass fool freak idiot idiots idiotic imbecile "
    "jerk liar loser losers lunatic moron morons moronic pathetic pig scum scumbag shit stupid trash ugly vermin "
    "whore worthless"
).split()
#: A word gives itself and its beginnings of these many bytes.
BEGINNINGS = (4, 5, 6)
#: Labelled rows that the model is fitted on, at most about this many.
SAMPLE_ROWS = 20_000
LEXICON_WORDS = 600
LEXICONS = 24
#: A chance of about one in 200,000, as there are very many words.
EVIDENCE = 12.0
#: How often the person who marked a text is taken to be right.
ANNOTATOR = 0.99
#: Pattern voters ask for so many different listed words in one text.
REPEATS = (2, 3)


def marks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of the words, and their beginnings, of ``texts``."""
    for first, data, offsets in slices(texts):
        starts, ends, bounds = words(data, offsets, LETTER)
        rows = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(bounds))
        yield rows, stretch_hashes(data, starts, ends)
        for size in BEGINNINGS:
            longer = ends - starts > size
            # A shift of one keeps a beginning apart from a whole word.
            yield rows[longer], stretch_hashes(data, starts[longer], starts[longer] + size) + np.uint64(1)


def word_hashes(listed: list[str]) -> np.ndarray:
    data = [w.encode() for w in listed]
    ends = np.cumsum([len(w) for w in data])
    return stretch_hashes(np.frombuffer(b"".join(data), dtype=np.uint8), ends - [len(w) for w in data], ends)


class Lexicon:
    """Finds listed words in texts."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.keys >> np.uint64(42)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of row and listed word."""
        pairs = [np.empty(0, dtype=np.int64)]
        for rows, hashes in marks(texts):
            near = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.keys, hashes[near]), len(self.keys) - 1)
            hit = self.keys[at] == hashes[near]
            pairs.append(np.unique(rows[near[hit]] * len(self.keys) + self.order[at[hit]]))
        found = np.unique(np.concatenate(pairs))
        return found // len(self.keys), found % len(self.keys)


def mine_lexicon(labelled: DataFrame) -> np.ndarray:
    """Words and beginnings that are typical of toxic texts, most typical first.

    Counted over ``labelled`` (text, toxic). A word counts if its odds of being in a
    toxic text are over three times those of all texts, and would hardly come about
    by chance: the log-likelihood ratio against the share among all texts is over
    ``EVIDENCE``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False) == 1
            for rows, hashes in marks(batch["text"]):
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                fresh = np.ones(len(rows), dtype=bool)
                fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                rows, hashes = rows[fresh], hashes[fresh]
                keys, at = np.unique(hashes, return_index=True)
                bad = np.add.reduceat(toxic[rows].astype(np.int64), at) if len(at) else at
                uses = np.diff(np.append(at, len(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(bad), pa.array(uses - bad)], ["key", "bad", "good"]
                )

    total = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    base = min(max(total, 1e-6), 1 - 1e-6)
    counts = (
        labelled.select("text", "toxic")
        .mapInArrow(count, "key long, bad long, good long")
        .groupBy("key")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where("bad >= 3")
    )
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    clean = F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    evidence = F.col("bad") * F.log(share / base) + clean
    found = (
        counts.where(F.col("bad") * (1 - base) > 3 * base * F.col("good"))
        .select("key", evidence.alias("evidence"))
        .where(F.col("evidence") > EVIDENCE)
        .orderBy(F.desc("evidence"), "key")
        .limit(LEXICON_WORDS)
        .toPandas()
    )
    return found["key"].to_numpy(dtype=np.int64).view(np.uint64)


def votes_of(found: np.ndarray, listed: int) -> np.ndarray:
    """Votes for toxic, a column per voter, from the words ``found`` per text.

    The first ``listed`` columns of ``found`` are the public insults; the other
    words are dealt to the lexicons in turn.
    """
    mined = found[:, listed:]
    lexicons = [mined[:, k::LEXICONS].any(axis=1) for k in range(min(LEXICONS, mined.shape[1]))]
    repeats = [found.sum(axis=1) >= n for n in REPEATS]
    return np.column_stack([found[:, :listed].any(axis=1), *lexicons, *repeats]).astype(float)


def label_model(votes: np.ndarray, marked: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior chance of toxic per row, from its votes and its mark.

    ``marked`` (0 or 1) counts as one more voter, right in ``ANNOTATOR`` of rows.

    Expectation maximisation over each voter's rate of votes in toxic and clean
    rows. The correlations left between voters within the two classes set each
    voter's weight, 1 / (1 + the sum of its squared correlations).
    """
    posterior = np.clip(votes.mean(axis=1) / max(votes.mean(axis=1).max(), 1e-9), 0.01, 0.99) ** 0.5
    posterior[~votes.any(axis=1)] = 0.01
    annotated = np.where(marked == 1, 1, -1) * np.log(ANNOTATOR / (1 - ANNOTATOR))
    for _ in range(rounds):
        rates = [
            np.clip((side @ votes + p) / (side.sum() + 1), 1e-3, 1 - 1e-3)
            for side, p in ((posterior, 0.5), (1 - posterior, 0.01))
        ]
        # A voter speaks for toxic; one that speaks more often in clean rows is mute.
        rates[0] = np.maximum(rates[0], rates[1])
        left = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        scale = np.sqrt((left**2).mean(axis=0)) + 1e-9
        correlation = (left.T @ left) / len(votes) / np.outer(scale, scale)
        weight = 1 / (correlation**2).sum(axis=0).clip(1)
        said = np.log(rates[0] / rates[1]) * weight
        silent = np.log((1 - rates[0]) / (1 - rates[1])) * weight
        score = np.log(prior / (1 - prior)) + annotated + votes @ said + (1 - votes) @ silent
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return posterior


def fit_linear(found: np.ndarray, target: np.ndarray, ridge: float = 0.01, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the bias."""
    x = np.column_stack([found, np.ones(len(found))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - target) + penalty * weights
        curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return weights


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """The classifier, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    It is fitted on about ``sample_rows`` labelled rows, chosen by a hash of the
    doc_id, or on all if there are fewer. Rows with a null label teach nothing.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20)) < int(share * (1 << 20))
    # Copies of one text would make all of its words look typical.
    labelled = stored(
        docs.select("doc_id", F.lower(whole_text()).alias("text"))
        .join(marked.where(chosen), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic")),
        "toxic-sample",
    )
    insults = word_hashes(INSULTS)
    mined = mine_lexicon(labelled)
    keys = np.concatenate([insults, mined[~np.isin(mined, insults)]])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(keys)
        for batch in batches:
            rows, listed = lexicon.find(batch["text"])
            packed = [listed[a:b] for a, b in zip(*(np.searchsorted(rows, np.arange(len(batch)) + k) for k in (0, 1)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.list_(pa.int64())), batch["toxic"]], ["listed", "toxic"]
            )

    sample = labelled.select("text", "toxic").mapInArrow(find, "listed array<long>, toxic int").toPandas()
    found = np.zeros((len(sample), len(keys)))
    for row, listed in enumerate(sample["listed"]):
        found[row, listed] = 1.0
    if not len(sample):
        return {"keys": keys, "weights": np.append(np.full(len(keys), 4.0), -4.0)}
    prior = float(np.clip(sample["toxic"].mean(), 0.01, 0.5))
    posterior = label_model(votes_of(found, len(insults)), sample["toxic"].to_numpy(), prior)
    return {"keys": keys, "weights": fit_linear(found, posterior)}


def toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Each text's chance of being toxic.

    Returns the columns of ``docs`` other than text, with score, from 0 to 1. A
    null or empty text has no listed word and gets the lowest score that a text
    without any gets.
    """
    kept = [c for c in docs.columns if c != "text"]
    source = docs.select(*kept, F.lower(whole_text()).alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = Lexicon(model["keys"]), model["weights"]
        for batch in batches:
            rows, listed = lexicon.find(batch["text"])
            total = np.bincount(rows, weights[listed], minlength=len(batch)) + weights[-1]
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(chance)], [*kept, "score"])

    return source.mapInArrow(score, f"{schema}, score double")


def held_out_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from two thirds of the labels.

    The third whose crc32 of the doc_id leaves 1 when divided by 3 is held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    model = train(docs.where("not held_out"), read(spark, folder, "labels").where(~held_out))
    scored = toxicity(docs, model)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
