"""Changing pairing rules applied to the behaviour log.

A pairing rule names a ``first`` and a ``second`` behaviour; a later row of
the same name replaces it, and a version with a null ``first`` or ``second``
switches it off. Every version becomes one time range for each behaviour it
names, so the table of ranges grows in line with the rules. Behaviour rows
join it on their behaviour and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.asof import range_join, version_ranges
from tideline.operators.scan import Measure, range_bucket, running
from tideline.sources.tables import read_table

SEQ_BUCKET = 1 << 16


def role_ranges(rules: DataFrame) -> DataFrame:
    """Per rule version and behaviour it names, its time range and role.

    Columns: ``rule_name``, ``behavior``, ``is_first``, ``is_second``, ``_from``
    and ``_to`` (ms). Versions that switch a rule off are left out.
    """
    ranges = version_ranges(
        rules, entity=["rule_name"], time_col="updated_ms", tie="seq", payload=["first", "second"]
    )
    named = ranges.where(F.col("first").isNotNull() & F.col("second").isNotNull()).select(
        "*", F.explode(F.array_distinct(F.array("first", "second"))).alias("behavior")
    )
    return named.select(
        "rule_name",
        "behavior",
        (F.col("behavior") == F.col("first")).alias("is_first"),
        (F.col("behavior") == F.col("second")).alias("is_second"),
        "_from",
        "_to",
    )


def with_roles(rows: DataFrame, rules: DataFrame, time_ms: Column) -> DataFrame:
    """Each row once per rule that names its behaviour at its time, with its role."""
    staged = rows.withColumn("_t", time_ms)
    return range_join(staged, role_ranges(rules), fact_time="_t", on=["behavior"]).drop("_t")


def _behavior_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log").where(
        F.col("ts_s").isNotNull() & F.col("behavior").isNotNull()
    )


def _pair_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pair_rules")


def latest_rule_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with the names of the rules in force whose ``first`` is their behaviour."""
    rows = read_table(spark, base_dir, "behavior_log").where(F.col("ts_s").isNotNull())
    tagged = with_roles(rows.select("seq", "behavior", "ts_s"), _pair_rules(spark, base_dir), F.col("ts_s") * F.lit(1000))
    return tagged.where("is_first").groupBy("seq").agg(
        F.sort_array(F.collect_list("rule_name")).alias("rule_names")
    )


def match_pairs(tagged: DataFrame, seq_bucket: Column) -> DataFrame:
    """Pairs of each waiting ``first`` row with the next ``second`` row.

    Walking a user's rows under one rule, a ``second`` row pairs with every
    waiting row and clears the list, then a ``first`` row joins it. So a
    ``first`` row pairs exactly with the nearest *later* ``second`` row. That
    is a running minimum in reverse arrival order, computed with the bucketed
    scan so that one very active user is still cut into bounded tasks.
    ``seq_bucket`` is a bucket of ``seq`` ranges (``range_bucket``), taken
    from the source rows so that sizing it does not rerun the rule lookup.
    """
    roles = tagged.select("user_id", "seq", "rule_name", "is_first", "is_second")
    reversed_order = roles.withColumn("_neg_seq", -F.col("seq"))
    nxt = running(
        reversed_order,
        keys=["user_id", "rule_name"],
        order=["_neg_seq"],
        bucket=-seq_bucket,
        measures=[Measure("second_seq", "min", F.when(F.col("is_second"), F.col("seq")))],
        inclusive=False,
    )
    pairs = nxt.where(F.col("is_first") & F.col("second_seq").isNotNull())
    return pairs.select("rule_name", "user_id", F.col("seq").alias("first_seq"), "second_seq")


def behavior_pair_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and pairing rule, each waiting first behaviour with the next second."""
    rows = _behavior_rows(spark, base_dir).select("seq", "user_id", "behavior", "ts_s")
    tagged = with_roles(rows, _pair_rules(spark, base_dir), F.col("ts_s") * F.lit(1000))
    bucket = range_bucket(rows, "seq", SEQ_BUCKET)
    return match_pairs(tagged, bucket)


# DuckDB statements of the same results, used to check the Spark ones.
_RULES_IN_FORCE = """
v AS (SELECT b.seq, b.user_id, b.behavior, p.rule_name, p.first, p.second
      FROM behavior_log b
      JOIN pair_rules p ON p.updated_ms <= b.ts_s * 1000
      WHERE b.ts_s IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY b.seq, p.rule_name
                                 ORDER BY p.updated_ms DESC, p.seq DESC) = 1)
"""

LATEST_RULE_LOOKUP_CHECK_SQL = "WITH " + _RULES_IN_FORCE + """
SELECT seq, list_sort(list(rule_name)) AS rule_names FROM v
WHERE first IS NOT NULL AND second IS NOT NULL AND first = behavior
GROUP BY seq
"""

BEHAVIOR_PAIR_MATCH_CHECK_SQL = "WITH " + _RULES_IN_FORCE + """,
m AS (SELECT seq, user_id, rule_name,
             first IS NOT NULL AND second IS NOT NULL AND behavior = first AS is_first,
             first IS NOT NULL AND second IS NOT NULL AND behavior = second AS is_second
      FROM v WHERE behavior IS NOT NULL),
n AS (SELECT *, min(CASE WHEN is_second THEN seq END)
                  OVER (PARTITION BY user_id, rule_name ORDER BY seq
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS second_seq
      FROM m)
SELECT rule_name, user_id, seq AS first_seq, second_seq FROM n
WHERE is_first AND second_seq IS NOT NULL
"""
