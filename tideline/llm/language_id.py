"""Language identification with segmentation-marginalised unigrams.

A language is a unigram distribution over the pieces of a fixed public
vocabulary. The probability of a word is the sum, over every way to cut it into
pieces, of the product of the pieces' probabilities; a forward pass gives this
sum without listing the cuts. A text's score is the product over its words.

Training counts pieces in labelled texts, per language, as the expected number
of uses over all segmentations. Only sums per piece reach the driver: at most the
vocabulary's size times the number of languages. Most words of a text are
frequent ones, so each task scores a word once and remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.tables import read, stored, whole_text

VOCABULARY = "piece_bpe_32k.model"
BOUNDARY = "▁"
#: Longer pieces are left out, and longer words are scored in parts of this size.
LONGEST_PIECE = 8
LONGEST_WORD = 32
UNKNOWN = 1e-7
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Words whose scores a task keeps for the texts to come.
REMEMBERED = 200_000
#: Rows are drawn by a number from 0 to below this.
DRAWS = 1 << 40


def vocabulary(path: str | None = None) -> list[str]:
    """The letter pieces of a sentencepiece model, in a fixed order.

    ``path`` is the model file; by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if 0 < len(p) <= LONGEST_PIECE and p.replace(BOUNDARY, "").isalpha())


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, cut where they are very long."""
    words = LETTERS.findall(text.lower())
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


class PieceLattice:
    """The pieces found in a set of words, and sums over all segmentations.

    The pieces form a tree. ``steps`` has node and letter of each step in one
    number, in order, ``child`` where it leads, and ``piece`` what ends at a node.
    """

    def __init__(self, pieces: list[str]):
        nodes: dict[str, int] = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self.piece = np.full(len(nodes), -1, dtype=np.int32)
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), node) for p, node in nodes.items() if p)
        self.steps = np.array([key for key, _ in steps], dtype=np.int64)
        self.child = np.array([node for _, node in steps], dtype=np.int64)
        for number, piece in enumerate(pieces):
            self.piece[nodes[piece]] = number

    def edges(self, words: list[str]) -> tuple[np.ndarray, list[list[tuple]]]:
        """Word lengths, and per start position lists of (words, length, pieces).

        A single character that is no piece counts as the unknown piece, -1.
        """
        marked = [BOUNDARY + w for w in words]
        lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        width = int(lengths.max())
        codes = np.array(marked, dtype=f"<U{width}").view(np.uint32).reshape(len(marked), width)
        letters = np.ascontiguousarray(codes.T).astype(np.int64)
        found = []
        for start in range(width):
            rows = np.flatnonzero(lengths > start)
            nodes = np.zeros(len(rows), dtype=np.int64)
            here = []
            for length in range(1, min(LONGEST_PIECE, width - start) + 1):
                step = nodes << 21 | letters[start + length - 1, rows]
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                nodes = np.where(self.steps[at] == step, self.child[at], 0)
                if length == 1:
                    here.append((rows, 1, np.where(nodes > 0, self.piece[nodes], -1)))
                alive = nodes > 0
                rows, nodes = rows[alive], nodes[alive]
                if not len(rows):
                    break
                pieces = self.piece[nodes]
                hit = pieces >= 0
                if length > 1 and hit.any():
                    here.append((rows[hit], length, pieces[hit]))
            found.append(here)
        return lengths, found

    def forward(self, lengths: np.ndarray, edges: list[list[tuple]], chances: np.ndarray) -> np.ndarray:
        """Sums over the segmentations of every prefix: (position, word, language).

        ``chances`` has a row per piece and a last row for unknown characters.
        """
        total = np.zeros((len(edges) + 1, len(lengths), chances.shape[1]))
        total[0] = 1.0
        for start, here in enumerate(edges):
            for rows, length, pieces in here:
                total[start + length, rows] += total[start, rows] * chances[pieces]
        return total

    def expected(
        self, lengths: np.ndarray, edges: list[list[tuple]], chances: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Expected uses of each piece, for words used ``uses`` times a language."""
        total = self.forward(lengths, edges, chances)
        rest = np.zeros_like(total)
        each = np.arange(len(lengths))
        whole = total[lengths, each]
        rest[lengths, each] = 1.0
        counts = np.zeros_like(chances)
        for start in range(len(edges) - 1, -1, -1):
            for rows, length, pieces in edges[start]:
                after = rest[start + length, rows] * chances[pieces]
                rest[start, rows] += after
                np.add.at(counts, pieces, total[start, rows] * after / whole[rows] * uses[rows])
        return counts


def _smoothed(counts: np.ndarray) -> np.ndarray:
    """Piece probabilities per language; the last row is for unknown characters."""
    known = counts[:-1] + 0.01
    return np.vstack([known / known.sum(axis=0) * (1 - UNKNOWN), np.full((1, counts.shape[1]), UNKNOWN)])


def equal_share(sizes: list[int], total: int) -> float:
    """How many rows each group gives, if smaller groups give all, for ``total`` in sum."""
    share = 0.0
    for done, size in enumerate(sorted(sizes)):
        share = total / (len(sizes) - done)
        if size > share:
            return share
        total -= size
    return max(sizes, default=0)


def train(docs: DataFrame, path: str | None = None, rounds: int = 2, sample_rows: int = 10_000) -> dict:
    """Piece probabilities per language from ``docs`` (doc_id, text, lang).

    The model is fitted on about ``sample_rows`` rows that have a text and a
    lang, or on all if there are fewer. Every language gives equally many, chosen
    by a hash of the doc_id, or all of its rows if it has fewer, and at least one.
    Each round sums the expected piece uses of all words under the last round's
    probabilities, starting from equal ones. Without a labelled word the model
    has no languages.
    """
    pieces = vocabulary(path)
    docs = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    docs = docs.withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(DRAWS)))
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size"), F.min("draw").alias("least")).collect()
    each = equal_share([row["size"] for row in sizes], sample_rows)
    limits = docs.sparkSession.createDataFrame(
        [(row["lang"], max(row["least"] + 1, int(min(1.0, each / row["size"]) * DRAWS))) for row in sizes],
        "lang string, below long",
    )

    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                words = pd.Series([w for t in texts for w in words_of(t)], dtype=object).value_counts()
                yield pd.DataFrame({"lang": lang, "word": words.index, "uses": words.to_numpy()})

    words = stored(
        docs.join(F.broadcast(limits), "lang")
        .where("draw < below")
        .select("text", "lang")
        .mapInPandas(count_words, "lang string, word string, uses long")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses")),
        "language-words",
    )
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    chances = _smoothed(np.zeros((len(pieces) + 1, len(languages)))) if languages else None
    for _ in range(rounds if languages else 0):
        now = chances

        def count_pieces(frames: Iterator[pd.DataFrame], now=now) -> Iterator[pd.DataFrame]:
            lattice, sums = PieceLattice(pieces), np.zeros_like(now)
            for frame in frames:
                uses = np.zeros((len(frame), len(languages)))
                uses[np.arange(len(frame)), np.searchsorted(languages, frame["lang"])] = frame["uses"]
                lengths, edges = lattice.edges(frame["word"].tolist())
                sums += lattice.expected(lengths, edges, now, uses)
            piece, lang = np.nonzero(sums)
            yield pd.DataFrame({"piece": piece, "lang": lang, "uses": sums[piece, lang]})

        summed = (
            words.mapInPandas(count_pieces, "piece int, lang int, uses double")
            .groupBy("piece", "lang")
            .agg(F.sum("uses").alias("uses"))
            .toPandas()
        )
        counts = np.zeros_like(chances)
        counts[summed["piece"], summed["lang"]] = summed["uses"]
        chances = _smoothed(counts)
    return {"pieces": pieces, "languages": languages, "chances": chances}


class WordScores(dict):
    """Numbers of the words met so far, with their log probabilities."""

    def __init__(self, model: dict):
        super().__init__()
        self.lattice, self.chances = PieceLattice(model["pieces"]), model["chances"]
        self.logs = np.empty((0, self.chances.shape[1]))
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def means(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have letters, and the mean log probability of their words."""
        if len(self) > REMEMBERED:
            self.clear()
            self.logs = self.logs[:0]
        numbers = [np.fromiter(map(self.__getitem__, ws), dtype=np.int64, count=len(ws)) for ws in map(words_of, texts)]
        for at in range(0, len(self.fresh), 10_000):
            words = self.fresh[at : at + 10_000]
            lengths, edges = self.lattice.edges(words)
            sums = self.lattice.forward(lengths, edges, self.chances)[lengths, np.arange(len(words))]
            sums[[not any(map(str.isalpha, w)) for w in words]] = np.nan
            self.logs = np.vstack([self.logs, np.log(sums)])
        self.fresh.clear()
        means = np.full((len(texts), self.chances.shape[1]), np.nan)
        for row, words in enumerate(numbers):
            if len(words):
                logs = self.logs[words]
                means[row] = logs.mean(axis=0)
                if np.isnan(means[row, 0]) and not np.isnan(logs).all():
                    means[row] = np.nanmean(logs, axis=0)
        found = ~np.isnan(means[:, 0])
        return found, means[found]


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """The likeliest language of each text of ``docs``.

    Returns the columns of ``docs`` other than text, with lang_pred and score,
    the language's posterior per word (the geometric mean), from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. Equal scores go to the first language in
    alphabetical order.
    """
    kept = [c for c in docs.columns if c != "text"]
    source = docs.select(*kept, whole_text().alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text")
    names = np.array([*model["languages"], UNDETERMINED], dtype=object)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordScores(model) if model["languages"] else None
        for frame in frames:
            best = np.full(len(frame), len(names) - 1)
            chance = np.zeros(len(frame))
            for at in range(0, len(frame) if known is not None else 0, 500):
                found, means = known.means(frame["text"].iloc[at : at + 500].tolist())
                rows = at + np.flatnonzero(found)
                best[rows] = means.argmax(axis=1)
                chance[rows] = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
            yield frame[kept].assign(lang_pred=names[best], score=chance)

    return source.mapInPandas(score, f"{schema}, lang_pred string, score double")


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, learnt from three quarters of them.

    The quarter whose crc32 of the doc_id leaves 2 when divided by 4 is held out.
    """
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    model = train(docs.where("not held_out"))
    return predict(docs.select("doc_id", "held_out", "text"), model)
