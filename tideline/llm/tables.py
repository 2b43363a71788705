"""Reading documents and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import configure, job_folder

#: A run of the six ASCII white-space characters, and a run of anything else.
SPACES = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"
BATCH_BYTES = 8 << 20


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of a few megabytes, whatever their length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, a Parquet file or a folder of them."""
    limit_batches(spark)
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, codec: str | None = None) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    ``codec`` compresses its files, by default the session's Parquet codec.

    Later steps reread the files, so a lost executor repeats no earlier work.
    """
    limit_batches(df.sparkSession)
    path = f"{job_folder(df.sparkSession, job)}/table"
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
