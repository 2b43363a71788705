"""Fingerprints against the exact similarity of shingle sets and a plain edit of the texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tideline.llm import document_fingerprints as fingerprints


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def similarity(one, other):
    one, other = shingles(one), shingles(other)
    return len(one & other) / len(one | other)


def made_up_texts():
    pick = random.Random(1)
    words = [f"w{i}é" for i in range(3000)]
    return [(3 * i, " ".join(pick.choices(words, k=pick.choice((1, 4, 30, 200, 900))))) for i in range(150)]


def fingerprinted(spark, rows):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, bucket int, key string")
    return fingerprints.fingerprint_documents(docs).collect()


def test_edited_texts_take_their_second_half_from_the_next_document(spark, monkeypatch):
    rows = [*made_up_texts(), (1, None), (10**15, ""), (-4, "alone " * 3), (10**15 + 1, "far   off")]
    ordered = sorted(rows, reverse=True)
    wanted = {}
    for (doc_id, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]]):
        text, after = text or "", after or ""
        half = len(text) // 2
        wanted[doc_id] = (text, text[: len(text) - half] + after[:half], after)
    for size in (1_000, 7):
        monkeypatch.setattr(fingerprints, "BUCKET_ROWS", size)
        found = fingerprinted(spark, rows)
        assert {r.doc_id: (r.n_chars, r.edited) for r in found} == {i: (len(t), e) for i, (t, e, _) in wanted.items()}
        errors = [
            (r.near_edited - similarity(*wanted[r.doc_id][:2]), r.near_next - similarity(wanted[r.doc_id][0], wanted[r.doc_id][2]))
            for r in found
        ]
        for kind in zip(*errors):
            assert abs(sum(kind) / len(kind)) < 0.01 and max(map(abs, kind)) < 0.15


def test_likeness_has_no_bias(spark):
    pick = random.Random(2)
    pairs = []
    for at in range(200):
        words = [f"{at}-{i}" for i in range(pick.choice((40, 120, 600)))]
        cut = pick.randrange(len(words) - 10)
        pairs.append((" ".join(words), " ".join(words[cut:])))
    made = spark.createDataFrame(pairs, "one string, other string")
    found = made.select(
        "one", "other", fingerprints.likeness(*(fingerprints.fingerprint(F.col(c)) for c in ("one", "other"))).alias("near")
    ).collect()
    errors = [r.near - similarity(r.one, r.other) for r in found]
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.15


def test_odd_tables(spark):
    assert fingerprinted(spark, []) == []
    (alone,) = fingerprinted(spark, [(1, "abcd efg")])
    assert (alone.edited, alone.near_next) == ("abcdabcd", 1.0)
    found = fingerprinted(spark, [(None, "a b"), (None, "a b"), (2, "a b"), (2, "a  b "), (3, None)])
    prints = {r.fingerprint for r in found if r.n_chars}
    assert len(found) == 5 and len(prints) == 1 and len(prints.pop()) == 512
