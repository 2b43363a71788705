"""Aligned tokens against an alignment of whole texts, token by token."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tideline.llm import token_alignment
from tideline.llm.token_alignment import align, align_tokens, aligner, overlaps

# Made-up texts with odd spacing, scripts, markers of special tokens and control characters.
TEXTS = [
    (1, "Two plain words, and  two   spaces."),
    (2, "Two plain words, and  two   spaces."),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "\n tabs\tand   wide　 spaces \n\n end  "),
    (7, "中文 без пробелов ñandú 😀 é"),
    (8, "<s> </s> <|endoftext|> [INST] <0x41> <unk>"),
    (9, "the ▁ sign is lost"),
    (10, "\x1f \x85 \x00 control"),
    (11, "long " * 3000 + "x" * 5000),
    (12, " " * 60_000 + "after a gap"),
    (13, "one space at the end "),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, token_bytes):
    ends = [0]
    for i in ids:
        ends.append(ends[-1] + len(token_bytes[i]))
    return list(zip(ids, ends, ends[1:]))


def whole_text_tokens(text, words, byte_level):
    """Both token lists of a text with their byte ranges; empty if a tokenizer changes it."""
    if not text:
        return [], []
    a = spans(byte_level.encode(f" {text}", add_special_tokens=False).ids, words.a_bytes)
    b = spans(words.b.encode(text), words.b_bytes)
    wanted = f" {text}".encode()
    same = b"".join(words.a_bytes[i] for i, *_ in a) == b"".join(words.b_bytes[i] for i, *_ in b) == wanted
    return (a, b) if same else ([], [])


def plain_alignment(texts, words, a_file):
    byte_level = Tokenizer.from_file(a_file)
    byte_level.encode_special_tokens = True
    tokens = [whole_text_tokens(text, words, byte_level) for _, text in texts]
    links = [[(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] for a, b in tokens]
    uses = Counter(link for text in links for link in text)
    most: dict[int, int] = {}
    for (_, y), n in uses.items():
        most[y] = max(n, most.get(y, 0))
    for (doc_id, _), (a, b), here in zip(texts, tokens, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = []
        for start, end in zip([0, *ends], ends):
            sides = (",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
            groups.append("|".join(sides))
        best = sum(uses[link] == most[link[1]] for link in here)
        total = sum(uses[link] for link in here)
        yield doc_id, len(a), len(b), len(groups), len(here), best, total, ";".join(groups)


@pytest.mark.parametrize("held", [500_000, 5])
@pytest.mark.parametrize("pairs", [1 << 22, 40])
def test_alignment_equals_that_of_whole_texts(spark, files, monkeypatch, held, pairs):
    monkeypatch.setattr(token_alignment, "WORDS_HELD", held)
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", pairs)
    texts = [row for row in TEXTS if row[0] not in (11, 12)] if pairs == 40 else TEXTS
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, n_a int, groups string")
    got = [tuple(row) for row in align_tokens(docs, *files).collect()]
    assert sorted(got, key=repr) == sorted(plain_alignment(texts, aligner(*files), files[0]), key=repr)


def test_a_worker_holds_few_words_beyond_its_limit(files, monkeypatch):
    class OneBatch:
        """Stands for a table whose rows reach a worker in one batch."""

        def mapInArrow(self, look_up, schema):
            # Made-up texts, all of different words.
            texts = [" ".join(f"w{row}x{n}" for n in range(1000)) for row in range(200)]
            return look_up(iter([pa.RecordBatch.from_pydict({"doc_id": range(200), "text": texts})]))

    monkeypatch.setattr(token_alignment, "WORDS_HELD", 10_000)
    held = [len(aligner(*files).rows) for _ in token_alignment.word_tokens(OneBatch(), *files)]
    assert max(held) < 60_000


def test_new_words_are_encoded_together(files, monkeypatch):
    words = token_alignment.WordAligner(*files)
    calls = []
    encode = words.a.encode_ordinary
    monkeypatch.setattr(words.a, "encode_ordinary", lambda text: calls.append(text) or encode(text))
    # A made-up text of different words.
    words.find([" ".join(f"w{n}" for n in range(2000))])
    assert len(calls) == 1


def test_texts_without_tokens_may_come_alone(files):
    rows, counts = token_alignment.WordAligner(*files).find(["▁", None, ""])
    assert rows.tolist() == [] and counts.tolist() == [0, 0, 0]


def test_no_texts_give_no_rows(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_a_group_links_only_tokens_that_overlap():
    groups = list(align([2, 2, 3, 1], [1, 2, 4, 1]))
    assert groups == [(7, slice(0, 3), slice(0, 3)), (8, slice(3, 4), slice(3, 4))]
    assert list(overlaps([2, 2, 3], [1, 2, 4])) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)]
