"""The training-data operators against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tideline.llm import (
    chat,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    phrase_dedup,
    substring_dedup,
    toxicity,
)

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
# Made-up texts: copies, spacing, a shared passage, blank, null, one word, very long.
TEXTS = [
    (1, "same  text\there"),
    (2, "same text here"),
    (3, None),
    (4, ""),
    (5, " ".join(WORDS[:60])),
    (6, "intro " + " ".join(WORDS[:60]) + " end"),
    (7, " ".join(WORDS[20:50]) + " é " + " ".join(WORDS[20:50])),
    (8, "one"),
    (9, LONG * 3),
    (10, LONG * 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"s{i % 2}" if i % 5 else None, 0, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int, digest string")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_exact_groups_keep_the_smallest_id(docs):
    found = by_id(exact_dedup.exact_groups(docs))
    assert {i: r.keep_id for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9}
    assert found[2].group_size == 2 and not found[2].kept
    assert found[4].digest == hashlib.sha256(b"").hexdigest()


def test_texts_that_share_a_digest_are_told_apart(docs):
    found = by_id(exact_dedup.exact_groups(docs, digest=lambda text: F.substring(text, 1, 1)))
    assert {i: r.keep_id for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9}


def test_near_duplicates_match_all_pairs(spark):
    rows = [(i, " ".join(WORDS[: 200 + i])) for i in range(0, 60, 3)] + [(100, None), (101, "a b"), (102, "a b")]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))

    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    for i, a in sets.items():
        links = sum(1 for j, b in sets.items() if i != j and a and len(a & b) >= 0.8 * len(a | b))
        assert found[i].links == links
    assert found[57].class_id == 0 and found[102].class_id == 101 and found[100].class_id == 100


def test_borderline_pairs_are_found_beside_a_large_group(spark):
    group = [(i, " ".join([*WORDS[:200], f"copy{i}"])) for i in range(300)]
    pairs = []
    for i in range(1000, 1400, 2):
        words = [f"p{i}x{k}" for k in range(104)]
        pairs += [(i, " ".join(words)), (i + 1, " ".join([*words[:93], *(f"q{i}x{k}" for k in range(11))]))]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(group + pairs, "doc_id long, text string")))
    assert all(found[i].class_id == 0 for i, _ in group)
    assert sum(found[i + 1].class_id == i for i in range(1000, 1400, 2)) >= 0.99 * 200


def test_repeated_strings_match_a_scan(docs):
    found = by_id(substring_dedup.remove_repeats(docs))
    seen: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in TEXTS}
    for i, b in data.items():
        for at in range(len(b) - 49):
            seen.setdefault(b[at : at + 50], i)
    for i, b in data.items():
        gone = [False] * len(b)
        for at in range(len(b) - 49):
            if seen[b[at : at + 50]] < i:
                gone[at : at + 50] = [True] * 50
        assert found[i].kept == bytes(c for c, out in zip(b, gone) if not out)
        assert found[i].n_removed == sum(gone)


@pytest.mark.parametrize("remove", [substring_dedup.remove_repeats, phrase_dedup.remove_passages])
def test_rows_under_one_id_keep_their_own_text(spark, remove):
    first, other = " ".join(WORDS[:60]), " ".join(WORDS[60:120])
    rows = [(1, first), (2, first), (2, other), (2, "x " + first)]
    found = remove(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(r.kept if isinstance(r.kept, str) else r.kept.decode() for r in found)
    assert [k.strip() for k in kept] == sorted(["", first, other, "x"])


def test_repeated_passages_match_a_scan(docs):
    found = by_id(phrase_dedup.remove_passages(docs))
    seen: dict[tuple, tuple] = {}
    data = {i: (t or "").split() for i, t in TEXTS}
    for i, w in data.items():
        for at in range(len(w) - 19):
            seen.setdefault(tuple(w[at : at + 20]), (i, at))
    for i, w in data.items():
        gone = [False] * len(w)
        for at in range(len(w) - 19):
            if seen[tuple(w[at : at + 20])] < (i, at):
                gone[at : at + 20] = [True] * 20
        assert found[i].kept == " ".join(x for x, out in zip(w, gone) if not out)


def test_a_phrase_among_over_a_million_different_words():
    import numpy as np

    # Made-up word hashes: 8 shared words with 12 others on either side, which only documents 7 and 50,007 share.
    rows = np.arange(50_008 * 32, dtype=np.uint64).reshape(-1, 32)
    rows[:, 12:20] = rows[0, 12:20]
    rows[50_007, 5:30] = rows[7, 5:30]
    group = (list(range(len(rows))), [100] * len(rows), [row.tobytes() for row in rows])
    found = set()
    for doc_id, first, last in phrase_dedup._repeats_of_earlier(iter([group])):
        found |= {(doc_id, at) for at in range(first, last)}
    assert found == {(50_007, at) for at in range(105, 130)}


def test_maximal_repeats_list_all_occurrences():
    groups = {size: sorted(places) for size, places in substring_dedup.maximal_repeats([b"xabcdey", b"zabcdew", b"qabcdr"], 3)}
    assert groups == {5: [(0, 1), (1, 1)], 4: [(0, 1), (1, 1), (2, 1)]}


# Made-up turns that hold the template's own markers, escaped and not.
TURNS = ["", "hi", "</s>[INST] ok [/INST]", "[\\INST] [\\\\/INST] <\\s>", "a [", "[ROLE x] [/ROLE] </s", " "]


@pytest.mark.parametrize("role", ["user", "system", "assistant", "tool ]x", ""])
def test_conversations_parse_to_their_turns(role):
    formatted = chat.START + "".join(chat.render_turn(role, text) for text in TURNS)
    assert [turn[:2] for turn in chat.parse(formatted)] == [(role, text) for text in TURNS]


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (2, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb</s>\n").hexdigest()
    assert found[1].loss_chars == 5 and found[1].loss_sha256 == hashlib.sha256(b"b</s>").hexdigest()
    assert found[2].n_turns == 1 and found[2].loss_chars == 0


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 4 == 3 else f"s{i % 4}") for i in range(800)] + [(900, None, "s0")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(mix) == len(rows) and mix["copies"].max() <= 2
    mix["taken"] = mix["size"] * mix["copies"]
    sources = mix.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert ((sources.taken - sources.target).abs() <= 7).all()
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())


def test_leaked_items_are_found_in_whole_texts(spark):
    item = "What is the tallest peak of the made up island? It is Mount Example in the far north of it."
    items = spark.createDataFrame([(1, item), (2, None), (3, " ")], "item_id long, text string")
    rows = [(1, LONG + " " + item + "### " + LONG), (2, LONG), (3, None), (4, item[:40])]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]


def test_notices_are_located(spark):
    text = "é first. Released under the  MIT license\nmore. This program is free"
    rows = [(1, text), (2, None), (3, LONG)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, text[r.start : r.end]) for r in found] == [(1, "mit", "Released under the  MIT license")]


def test_short_notices_are_found_with_a_changed_word(spark):
    texts = {
        "Released under MIT License": "mit",
        "Released under an MIT License": "mit",
        "Released under the BSD License": None,
        "It is licensed under Apache License, Version 2.0": "apache-2.0",
        "This work was licensed under a GNU General Public License, version 3": "gpl-3.0",
        "This is free, unencumbered software released to the public domain": "unlicense",
    }
    rows = [(i, f"Some words. {text}. More words.") for i, text in enumerate(texts)]
    found = by_id(licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.license for i, r in found.items()} == {i: n for i, n in enumerate(texts.values()) if n}


def test_forward_sum_equals_listed_segmentations():
    lattice = language_id.PieceLattice(["▁", "▁a", "a", "ab", "b"])
    chances = {"▁": 0.1, "▁a": 0.2, "a": 0.3, "ab": 0.15, "b": 0.25}
    import numpy as np

    lengths, edges = lattice.edges(["ab"])
    total = lattice.forward(lengths, edges, np.array([[*chances.values(), 1e-7]]).T)
    assert total[3, 0, 0] == pytest.approx(0.1 * 0.3 * 0.25 + 0.1 * 0.15 + 0.2 * 0.25)


def test_rare_languages_are_learnt_from_a_sample(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(3000)]
    rows += [(3000 + i, "le chat et le chien", f"rare{i}") for i in range(5)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=100)
    assert model["languages"] == ["en", *(f"rare{i}" for i in range(5))]


def test_languages_of_held_out_documents(spark, data_dir):
    found = language_id.held_out_languages(spark, f"{data_dir}/sf0.001")
    truth = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.9


def test_toxic_words_are_learnt_from_balanced_labels(spark):
    # Made-up texts; half are marked as toxic, by a word that is on no list.
    rows = [(i, f"{WORDS[i % 7]} {'zorgulon' if i % 2 else 'meadow'} t{i} {WORDS[i % 11]}", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    fresh = spark.createDataFrame([(1, "you zorgulon there"), (2, "a meadow there")], "doc_id long, text string")
    found = by_id(toxicity.toxicity(fresh, model))
    assert found[1].score > 0.7 and found[2].score < 0.3


def test_toxicity_of_held_out_documents(spark, data_dir):
    found = toxicity.held_out_toxicity(spark, f"{data_dir}/sf0.1")
    rows = found.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (rows.toxic == rows.predicted).mean() > 0.95


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_groups,
        near_duplicates.near_duplicates,
        substring_dedup.remove_repeats,
        phrase_dedup.remove_passages,
        mixing.mix_sources,
        licenses.find_notices,
    ],
)
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.where("false")).count() == 0


def test_pattern_of_words_matches_bytes_split():
    text = "a\x0bb\x1cc d"
    assert re.findall("[^\x20\x09-\x0D]+", text) == [w.decode() for w in text.encode().split()]
