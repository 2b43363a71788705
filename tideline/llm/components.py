"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import stored


def _starred(links: DataFrame, small: bool) -> DataFrame:
    """Hang every node's neighbours below (or, unless ``small``, above) it on the smallest one."""
    both = links if small else links.union(links.select("low", "high"))
    heads = both.groupBy("high").agg(F.min("low").alias("head"))
    hung = both.join(heads.withColumn("head", F.least("head", "high")), "high")
    if small:
        hung = hung.select(F.explode(F.array("high", "low")).alias("high"), F.col("head").alias("low"))
    else:
        hung = hung.where("low > high").select(F.col("low").alias("high"), F.col("head").alias("low"))
    return hung.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, for ``links`` (high, low).

    ``high`` is larger than ``low`` in every row. Returns member and head for every
    node but the heads themselves. Each round hangs nodes on smaller neighbours and
    is written before the next; the rounds grow with the logarithm of the longest
    chain.
    """
    state = None
    while True:
        links = stored(_starred(_starred(links, small=False), small=True), "components")
        now = links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if now == state:
            return links.select(F.col("high").alias("member"), F.col("low").alias("head"))
        state = now
