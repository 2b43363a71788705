"""Exact deduplication with streaming state on disk.

Documents arrive as a stream of fingerprints. The stream's state lives in
RocksDB, is saved to the checkpoint folder and never expires. Per digest of a
normalised text it holds the smallest doc_id, the file that this document came
from, and a row count; never the text. Partial counts are made before the
shuffle, so a text with very many copies costs no more than any other.

A digest that was seen before is a hit. For hits alone the texts are read again
and compared in full; texts that differ under one digest form separate groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.tables import SPACES, read, whole_text
from tideline.session import job_folder

# State is on disk; small stores neither reserve disk space nor hold much memory.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def normalised(column: str = "text") -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(whole_text(column), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def first_seen(spark: SparkSession, arrivals: str, state: str, batch_bytes: int = 1 << 36) -> DataFrame:
    """Feed the fingerprints under ``arrivals`` to the state kept in ``state``.

    Only files that the state has not seen are read, ``batch_bytes`` at a time;
    a stopped run goes on from its checkpoint. Returns the state: digest,
    first (doc_id and file of the document that stays) and copies.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_OPTIONS}
    for key, value in STATE_OPTIONS.items():
        spark.conf.set(key, value)
    try:
        (
            spark.readStream.schema("doc_id long, digest string, file string")
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(arrivals)
            .groupBy("digest")
            .agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "file"))).alias("first"), F.count("*").alias("copies"))
            .writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        kept = spark.read.format("statestore").load(state)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    first, copies = (f"value.`{name}`" for name in kept.schema["value"].dataType.names[:2])
    return kept.select(
        F.col("key.digest").alias("digest"), F.col(first).alias("first"), F.col(copies).alias("copies")
    )


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups of documents whose normalised texts are equal, byte for byte.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, keep_id (the
    smallest doc_id of its group), group_size, kept and digest.

    A null text counts as empty, and empty texts are copies of each other. Rows
    that repeat both doc_id and text are all marked as kept. A row without a
    doc_id never stands for others. Other columns are
    not read. No rows in, no rows out.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "exact-dedup")
    docs.select(
        F.col("doc_id").cast("long"), digest(normalised()).alias("digest"), F.input_file_name().alias("file")
    ).write.parquet(f"{folder}/arrivals")
    seen = spark.read.schema("doc_id long, digest string, file string").parquet(f"{folder}/arrivals")
    state = first_seen(spark, f"{folder}/arrivals", f"{folder}/state")
    state.where("copies > 1").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    members = seen.join(hits.select("digest"), "digest").select("doc_id", "digest").distinct()
    contents = docs.select(F.col("doc_id").cast("long"), normalised().alias("content")).join(members, "doc_id")
    contents = contents.where(digest(F.col("content")) == F.col("digest"))
    contents.groupBy("digest").agg(
        (F.min("content") == F.max("content")).alias("equal")
    ).where("not equal").write.parquet(f"{folder}/clashes")
    clashes = spark.read.parquet(f"{folder}/clashes")

    groups = (
        seen.join(hits, "digest", "left")
        .select(
            "doc_id",
            F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
            "digest",
        )
    )
    if not clashes.isEmpty():
        texts = contents.join(clashes.select("digest"), "digest")
        owners = texts.groupBy("digest", "content").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        apart = texts.join(owners, ["digest", "content"]).select("doc_id", "keep_id", "group_size", "digest")
        groups = groups.join(clashes.select("digest"), "digest", "left_anti").unionByName(apart)
    return groups.withColumn("kept", F.col("keep_id").eqNullSafe(F.col("doc_id")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the equal document that stays and the size of its group."""
    groups = exact_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
