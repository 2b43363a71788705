"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes. Where both have a token that ends at the same
byte, the text is cut into groups: the smallest stretches that are whole tokens on
both sides. Within a group, tokens are linked when their bytes overlap. Counted over
the corpus, the links say which token of one vocabulary stands for which of the other.

No token of either vocabulary goes from a word on into the space after it, so each
word, with the space before it, is aligned by itself. A Python worker remembers the
words that it has aligned; texts are looked up word by word.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm.symbols import slices
from tideline.llm.tables import read, stored, whole_text

#: A space and all that follows it, up to a space after something else than white space.
WORD = re.compile(r" (?:[^ ]+|(?<=\s) )*")
#: How a byte-level BPE cuts text before it merges bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words of so many characters are rare, and encoded one by one.
LONG_WORD = 50_000
#: A worker forgets its words when it holds more than this many.
WORDS_HELD = 130_000
#: Bytes of text looked up at once. The words of one look-up are held beyond that limit, so it has to be small.
TEXT_AT_ONCE = 1 << 18
#: Words that are aligned at once, which bounds the memory that both tokenizers' results take.
WORDS_AT_ONCE = 5_000
#: Counts of linked ids go to the tasks in tables of up to so many rows (17 bytes each).
PAIRS_AT_ONCE = 1 << 22
SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a piece, whose spaces are U+2581 and whose rare bytes are ``<0xHH>``."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def cut(a_sizes: Iterable[int], b_sizes: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the bytes of two lists of tokens wherever a token of either list ends.

    The lists hold the tokens' lengths in bytes, none of them 0. Returns the end of each
    stretch; the places of the two tokens that it belongs to, in one row per list; and
    the stretches at whose ends both tokens end. Two tokens that overlap share one stretch.
    """
    a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    ended = np.zeros((2, max([0, *a_ends[-1:], *b_ends[-1:]]) + 1), dtype=bool)
    ended[0, a_ends] = ended[1, b_ends] = True
    ends = np.flatnonzero(ended.any(axis=0))
    ended = ended[:, ends]
    return ends, np.cumsum(ended, axis=1) - ended, np.flatnonzero(ended.all(axis=0))


def align(a_sizes: Iterable[int], b_sizes: Iterable[int]) -> Iterator[tuple[int, slice, slice]]:
    """Cut two lists of tokens into groups, given the tokens' lengths in bytes, none of them 0.

    Yields the byte at which each group ends, and its tokens in both lists.
    """
    ends, places, whole = cut(a_sizes, b_sizes)
    i = j = 0
    for end, to_i, to_j in zip(ends[whole], *places[:, whole] + 1):
        yield end, slice(i, to_i), slice(j, to_j)
        i, j = to_i, to_j


def overlaps(a_sizes: list[int], b_sizes: list[int]) -> Iterator[tuple[int, int]]:
    """The places of all pairs of tokens in one group whose bytes overlap."""
    return zip(*cut(a_sizes, b_sizes)[1])


def joined(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """An array that joins the first ``counts[0]`` of ``parts`` to one value, the next ``counts[1]`` to another, and so on."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(parts))]).astype(np.int64)
    cuts = pa.py_buffer(ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)])
    return pa.Array.from_buffers(parts.type, len(counts), [None, cuts, parts.buffers()[2] or pa.py_buffer(b"")])


class WordAligner:
    """Two tokenizers, and the alignment of the words seen so far.

    Row 0 stands for words that a tokenizer does not give back byte for byte.
    """

    def __init__(self, a_file: str, b_file: str):
        self.a_file = a_file
        with open(a_file, encoding="utf-8") as file:
            parts = json.load(file)
        special = {token["content"] for token in parts["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.get, t)): number for t, number in parts["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        self.b_bytes = [piece_bytes(self.b.id_to_piece(n)) for n in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        self.most_ids = max(len(self.a_bytes), len(self.b_bytes))
        self.tokens = [pa.array(side, pa.large_binary()) for side in (self.a_bytes, self.b_bytes)]
        # An id is followed by a comma, or by the end of the first or second half of its group.
        self.names = pa.array([f"{n}{end}" for end in ",|;" for n in range(self.most_ids)], pa.large_string())
        if any(re.search(r"\S ", token.decode(errors="replace")) for token in self.a_bytes + self.b_bytes):
            raise ValueError("a vocabulary has tokens that go on from a word into the next space")
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.groups = pa.array([""], pa.large_string())
        self.sizes = array("q", [0, 0, 0])
        self.links = array("q")
        self.link_ends = array("q", [0])

    def long_word(self, word: str) -> list[int]:
        """The first tokenizer's ids of a very long word, whose white space may overflow the faster encoder."""
        tokenizer = Tokenizer.from_file(self.a_file)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(word, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, all of them as one text."""
        # White space at the end of a text would run on into the next word.
        alone = [word for word in words if len(word) >= LONG_WORD or word[-1].isspace()]
        together = list(set(words).difference(alone))
        words = together + alone
        texts = pa.array(words, pa.large_string()).cast(pa.large_binary())
        sizes = pc.binary_length(texts).to_numpy()
        a_ids = np.array(self.a.encode_ordinary("".join(together)), np.int64)
        a_counts = np.diff(np.searchsorted(np.cumsum(self.a_lengths[a_ids]), np.cumsum(sizes[: len(together)]), side="right"), prepend=0)
        a_alone = [self.a.encode_ordinary(word) if len(word) < LONG_WORD else self.long_word(word) for word in alone]
        # An empty text would get no space before it, so a lone space at the end of a text is looked up by name.
        b_found = self.b.encode([word[1:] for word in words], num_threads=1)
        b_found = [b or [self.b.piece_to_id("▁")] for b in b_found]
        sides = [
            (np.concatenate([a_ids, *a_alone]).astype(np.int64), np.concatenate([a_counts, [*map(len, a_alone)]]).astype(np.int64)),
            (np.fromiter(chain.from_iterable(b_found), np.int64), np.fromiter(map(len, b_found), np.int64)),
        ]
        kept = np.ones(len(words), dtype=bool)
        for (ids, counts), tokens in zip(sides, self.tokens):
            kept &= pc.equal(joined(tokens.take(pa.array(ids)), counts), texts).to_numpy(zero_copy_only=False)
        self.rows.update(zip(words, np.where(kept, len(self.groups) + np.cumsum(kept) - 1, 0).tolist()))
        (a_ids, a_counts), (b_ids, b_counts) = ((ids[np.repeat(kept, counts)], counts[kept]) for ids, counts in sides)
        ends, places, whole = cut(self.a_lengths[a_ids], self.b_lengths[b_ids])
        # Every word ends where a group ends.
        word_ends = np.cumsum(sizes[kept])
        group_counts = np.diff(np.searchsorted(ends[whole], word_ends, side="right"), prepend=0)
        self.sizes.frombytes(np.stack([a_counts, b_counts, group_counts], axis=1).tobytes())
        self.link_ends.frombytes((len(self.links) + np.searchsorted(ends, word_ends, side="right")).tobytes())
        self.links.frombytes((a_ids[places[0]] * len(self.b_bytes) + b_ids[places[1]]).tobytes())
        groups = joined(self.written(a_ids, b_ids, places[:, whole]), a_counts + b_counts)
        self.groups = pa.concat_arrays([self.groups, groups])

    def written(self, a_ids: np.ndarray, b_ids: np.ndarray, last: np.ndarray) -> pa.Array:
        """The ids of all groups in the order of ``a1,a2|b1;``, each with the sign after it.

        ``last`` has the places of each group's last tokens.
        """
        names, turns = [], []
        for side, ids in enumerate((a_ids, b_ids)):
            names.append(ids.copy())
            names[side][last[side]] += (side + 1) * self.most_ids
            turns.append(np.repeat(np.arange(last.shape[1]) * 2 + side, np.diff(last[side], prepend=-1)))
        order = np.argsort(np.concatenate(turns), kind="stable")
        return self.names.take(pa.array(np.concatenate(names)[order]))

    def find(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all texts' words, and how many each text has; none for texts that have no tokens."""
        words = [WORD.findall(f" {text}") if text else [] for text in texts]
        new = list(set().union(*words) - self.rows.keys())
        for first in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[first : first + WORDS_AT_ONCE])
        counts = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        text = np.repeat(np.arange(len(words)), counts)
        lost = np.zeros(len(words), dtype=bool)
        lost[text[rows == 0]] = True
        return rows[~lost[text]], np.where(lost, 0, counts)


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> WordAligner:
    """One aligner for all tasks of a worker."""
    return WordAligner(a_file, b_file)


def word_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The tokens of every text: doc_id, n_a, n_b, n_groups, links (coded pairs of ids) and groups."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(a_file, b_file)
        cuts = ((batch, cut) for batch in batches for cut in slices(batch["text"], TEXT_AT_ONCE))
        parts = (batch.slice(first, len(offsets) - 1) for batch, (first, _, offsets) in cuts)
        for part in parts:
            if len(words.rows) > WORDS_HELD:
                words.forget()
            rows, counts = words.find(part["text"].to_pylist())
            texts = np.concatenate([[0], np.cumsum(counts)])
            sizes = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(np.array(words.sizes).reshape(-1, 3)[rows], axis=0)])
            ends = np.array(words.link_ends)
            lengths = np.diff(ends, prepend=0)[rows]
            link_ends = np.concatenate([[0], np.cumsum(lengths)])
            at = np.arange(link_ends[-1]) + np.repeat(ends[rows] - link_ends[1:], lengths)
            links = pa.ListArray.from_arrays(pa.array(link_ends[texts], pa.int32()), pa.array(np.array(words.links)[at]))
            groups = pc.ascii_rtrim(joined(words.groups.take(pa.array(rows)), counts), ";")
            columns = [part["doc_id"], *map(pa.array, np.diff(sizes[texts], axis=0).T.copy()), links, groups]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *SUMS[:3], "links", "groups"])

    return docs.mapInArrow(look_up, "doc_id long, n_a long, n_b long, n_groups long, links array<long>, groups string")


def link_counts(tokens: DataFrame, width: int) -> DataFrame:
    """How often each link occurs in all texts: link, uses, and whether no link of its second token has more."""
    counts = tokens.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("uses"))
    return counts.withColumn("best", F.col("uses") == F.max("uses").over(Window.partitionBy(F.col("link") % width)))


def _counted(counts: pa.Table) -> Callable[[Column], Column]:
    """For an array of links, how many of those in ``counts`` are best, and their uses in sum."""
    order = np.argsort(counts["link"].to_numpy())
    known, uses, best = (counts[name].to_numpy()[order] for name in ("link", "uses", "best"))

    @F.arrow_udf("n_best long, count_sum long")
    def add(links: pa.Array) -> pa.Array:
        offsets = links.offsets.to_numpy()
        values = links.flatten().to_numpy()
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        here = known[at] == values
        totals = []
        for column in (best, uses):
            total = np.concatenate([[0], np.cumsum(np.where(here, column[at], 0))])[offsets - offsets[0]]
            totals.append(pa.array(np.diff(total).astype(np.int64)))
        return pa.StructArray.from_arrays(totals, SUMS[4:])

    return add


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The aligned tokens of every text of ``docs`` (doc_id, text).

    ``a_file`` is a byte-level BPE in JSON whose ids follow the order of its merges, ``b_file`` a sentencepiece model that puts
    a space before the text; the first tokenizer gets one too. Special tokens are
    never added, and their names inside a text are ordinary text.

    Returns one row per row of ``docs``: doc_id; n_a and n_b, its tokens; n_groups;
    n_links, the overlapping pairs of tokens; n_best, the links that are the most
    frequent one of their second token in all texts, ties included; count_sum, the
    links' frequencies in sum; and groups, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens: zeros and no groups. Repeated rows count each time. Other
    columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    found = stored(word_tokens(docs, a_file, b_file), "aligned-words", "zstd")
    counts = stored(link_counts(found, len(aligner(a_file, b_file).b_bytes)), "link-counts")
    tables = -(-counts.count() // PAIRS_AT_ONCE)
    found = found.withColumns({name: F.lit(0).cast("long") for name in SUMS[4:]})
    for number in range(tables):
        found = stored(found, "partly-counted", "zstd") if number else found
        table = counts.where(F.pmod(F.xxhash64("link"), F.lit(tables)) == number).toArrow()
        if len(table):
            found = found.withColumn("here", _counted(table)("links"))
            found = found.withColumns({name: F.col(name) + F.col("here")[name] for name in SUMS[4:]}).drop("here")
    return found.withColumn("n_links", F.size("links").cast("long")).select("doc_id", *SUMS, "groups")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how a byte-level and a piece vocabulary align, with a digest of the groups.

    ``tokenizers`` is the folder with their files, by default the one that the
    environment variable TOKENIZER_DIR names. Every worker reads it.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_tokens(read(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", *SUMS, digest.alias("groups_sha256"))
