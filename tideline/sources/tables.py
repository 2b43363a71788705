"""Fixed schemas and readers for the shop's event tables.

Schemas are declared, never inferred: a reader that guesses types from data
would change a job's meaning when a file happens to hold only nulls or only
small numbers. Each reader selects only the table; column pruning and filter
pushdown into the Parquet scan are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import configure

BEHAVIOR_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]
)

PAGE_ACCESS = T.StructType(
    [
        T.StructField("access_ms", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)

CODE_LINES = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BIZ_LOGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("biz_name", T.StringType()),
        T.StructField("biz_id", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("attr", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]
)

CONFIG_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("effective_ms", T.LongType()),
        T.StructField("config", T.StringType()),
    ]
)

CALL_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PAIR_RULES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("updated_ms", T.LongType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("first", T.StringType()),
        T.StructField("second", T.StringType()),
    ]
)

METRIC_RULES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("updated_ms", T.LongType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("interface", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period_min", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
    ]
)

DOC_MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("target_index", T.StringType()),
    ]
)

DOC_ACTIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("body", T.MapType(T.StringType(), T.StringType())),
    ]
)

MODEL_SAMPLES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": BEHAVIOR_LOG,
    "page_access": PAGE_ACCESS,
    "code_lines": CODE_LINES,
    "text_lines": TEXT_LINES,
    "biz_logs": BIZ_LOGS,
    "config_updates": CONFIG_UPDATES,
    "call_records": CALL_RECORDS,
    "pair_rules": PAIR_RULES,
    "metric_rules": METRIC_RULES,
    "doc_messages": DOC_MESSAGES,
    "doc_actions": DOC_ACTIONS,
    "model_samples": MODEL_SAMPLES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one event table from ``base_dir`` with its declared schema."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read one event table as a file stream with its declared schema."""
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(base_dir, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy per-row work.

    A scan of a few large files can give fewer partitions than there are
    cores (one Parquet row group is never split). Only then the rows are
    redistributed round-robin; a scan that already has enough partitions, as
    on a cluster reading many files, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


# CSV options that keep strings exactly: no trimming, and nulls written as
# \N so that an empty string (written as "") is not read back as a null.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header line, strings kept exactly."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files of table ``name`` with its declared schema.

    Columns are taken in the declared order; a line whose fields do not
    parse as the declared types fails the read instead of becoming nulls.
    """
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``line`` string per line of text (empty lines kept)."""
    configure(spark)
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv_fields(
    spark: SparkSession, path: str, fields: dict[int, tuple[str, str]], width: int
) -> DataFrame:
    """Chosen positions of headerless CSV lines, named and typed.

    ``fields`` maps a 0-based position to ``(name, type)``; ``width`` is the
    number of fields per line. Every field is read as text with an explicit
    schema and only the chosen ones are cast, so a bad value in an unused
    position never fails the read.
    """
    configure(spark)
    raw = ", ".join(f"_c{i} string" for i in range(width))
    lines = spark.read.schema(raw).options(**CSV_OPTIONS).option("header", False).csv(path)
    return lines.select(
        *[F.col(f"_c{pos}").cast(kind).alias(name) for pos, (name, kind) in sorted(fields.items())]
    )
