"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tideline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def plain_ranking(docs, queries, top=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    uses = Counter(t for _, c in counted for t in c)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scored = []
        for doc_id, c in counted:
            norm = 10 + (90 * sum(c.values()) * held // total if total else 0)
            score = sum(
                math.floor(1000 * math.log((2 * held + 2) / (2 * uses[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in wanted & c.keys()
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return rows


def ranked(spark, docs, queries, **options):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, terms int, score int")
    queries = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    return [tuple(row) for row in ranked_search.rank_documents(docs, queries, **options).collect()]


def test_ranking_equals_a_plain_scoring(spark):
    pick = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Wort", "mot", "слово", "語") for b in range(40)]
    # Made-up documents whose words are shared unevenly, with copies, and odd ones.
    docs = [(i, " ".join(pick.choices(vocabulary, range(160, 0, -1), k=pick.randrange(1, 60)))) for i in range(600)]
    docs += [(1000 + i, docs[5][1]) for i in range(50)]
    docs += [(700, None), (701, ""), (702, "?! ..."), (None, docs[5][1]), (5, docs[5][1]), (703, "WORT1, wort1\twort2 " * 4000)]
    queries = [(i, " ".join(pick.choices(vocabulary, k=8))) for i in range(20)]
    queries += [(20, docs[5][1]), (21, None), (22, "nowhere"), (23, "wort1"), (23, "mot2 mot2")]
    for top in (3, 10):
        assert sorted(ranked(spark, docs, queries, top=top)) == sorted(plain_ranking(docs, queries, top))


def test_no_documents_or_no_queries_give_no_rows(spark):
    assert ranked(spark, [], [(1, "word")]) == []
    assert ranked(spark, [(1, "word")], []) == []


def test_queries_may_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 3)
    docs = [(i, f"a b{i} c{i % 3} d") for i in range(30)]
    queries = [(i, f"b{i} c{i % 3} d") for i in range(9)]
    assert sorted(ranked(spark, docs, queries)) == sorted(plain_ranking(docs, queries))
