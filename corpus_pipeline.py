"""Prepare a training corpus from raw documents, stage by stage.

Each stage gets the documents that the one before it kept and returns documents
with the same columns. ``run`` writes every stage's result to the shared checkpoint
folder and reads it back, so that a stage is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.decontamination import find_leaks
from tideline.llm.exact_dedup import exact_groups
from tideline.llm.language_id import UNDETERMINED, predict, train
from tideline.llm.mixing import mix_sources
from tideline.llm.near_duplicates import near_duplicates
from tideline.llm.tables import read, stored

#: A text whose best language has a lower posterior than this is no clear language.
CLEAR_LANGUAGE = 0.5


def without(docs: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    """``docs`` whose doc_id is not in ``dropped``.

    The list is written first, so that Spark knows its size and sends a short one
    to the documents instead of shuffling them. Rows without a doc_id stay.
    """
    dropped = stored(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), job)
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language; those without letters or of no clear language go.

    The languages are learnt from the documents' own labels. If there are none, all
    documents stay.
    """
    model = train(docs)
    if not model["languages"]:
        return docs
    found = predict(docs.select("doc_id", "text"), model)
    unclear = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < CLEAR_LANGUAGE)
    return without(docs, found.where(unclear), "unclear-language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts, and one row of repeated rows."""
    groups = stored(exact_groups(docs), "exact-groups")
    kept = without(docs, groups.where("not kept"), "exact-copies")
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated, "repeated-rows").unionByName(once)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id <> class_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")), "benchmark-leaks")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as many times as its source's target asks."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    taken = copies.select(F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.join(taken, docs["doc_id"] == taken["taken_id"]).select(*(docs[c] for c in docs.columns))


STAGES = [
    ("language", keep_clear_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
