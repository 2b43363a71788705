"""Mix sources to target weights by capped water-filling.

Every source has a weight and a cap: the number of times that its documents may
be repeated. The mix gives each source words in proportion to its weight. A
source whose share is above its cap is held at the cap, and what it leaves is
shared out again by weight until no source is above its cap.

A target of 1.4 times a source's size takes every document once and a seeded
0.4 of the source once more. The part is chosen by a running sum of sizes in
the order of a seeded hash, so that it ends within one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.tables import WORD, read, stored, whole_text

#: The hash order of a source is cut into this many runs, each summed apart.
RUNS = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Per source of ``sizes`` (source, source_size): the words it should give.

    Sources in code-point order, null last, take ``weights`` in turn. The
    targets add up to ``share`` times all words, or to ``max_epochs`` times all
    words if that is less. The input has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    every = Window.partitionBy()
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last())
    upto = filled.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("open_weight", F.sum("weight").over(every) - F.sum("weight").over(upto))
        .withColumn(
            "capped",
            F.sum("cap").over(upto) + F.col("fill") * F.col("open_weight") <= F.col("total"),
        )
    )
    held = F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(every)
    free = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(every)
    return level.select(
        "source",
        "source_size",
        F.when(F.col("capped"), F.col("cap"))
        .otherwise((F.col("total") - held) * F.col("weight") / free)
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (the source's
    words in the mix) and copies (0 or more, at most ``max_epochs`` rounded up).

    A null text has no words; documents without words get copies like others
    but add nothing. A null source is a source of its own. Rows that repeat a
    doc_id count as separate documents. No rows in, no rows out.
    """
    slots = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
            F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
            slots.alias("draw"),
            F.pmod(slots, F.lit(RUNS)).alias("run"),
        ),
        "mixing",
    )
    runs = sized.groupBy("key", "source", "run").agg(F.sum("size").alias("run_size"))
    sources = runs.groupBy("source").agg(F.sum("run_size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_epochs).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target"
    )
    before = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
    ).otherwise(F.lit(0))
    planned = (
        runs.select("key", "run", F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("before"))
        .join(targets, "key")
        .withColumn("whole", whole)
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    inside = (
        Window.partitionBy("key", "run")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    return sized.join(planned, ["key", "run"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + (middle < F.col("extra")).cast("long")).alias("copies"),
    )


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' mix at half as many words again: words taken per document."""
    mix = mix_sources(read(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
