"""Keyed documents built from action logs: index, upsert, replay and reroute.

A document is addressed by ``(index_name, doc_type, doc_id)`` (or
``(index_name, doc_id)`` for message indexing) and its body is a
``map<string,string>``. Every job reduces the action log per document with
mergeable aggregates (``max_by`` on ``seq``), so a document that receives a
large share of all actions is combined map-side instead of gathered in one
task. Bodies are merged field by field: the log is exploded into
``(document, field, value, seq)`` rows and the winning value per field is
again a ``max_by``; only the final per-document field list, bounded by the
number of distinct fields, is gathered into a map.
"""

from __future__ import annotations

import json
import os
import time
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.sources.tables import read_table

DOC_KEY = ["index_name", "doc_type", "doc_id"]
OPS = ["index", "update", "upsert", "delete"]
def empty_body() -> Column:
    return F.create_map().cast("map<string,string>")


# A valid index name: non-empty; lower-case letters, digits, '-', '_' and '.';
# not starting with '-', '_' or '.'.
VALID_INDEX = r"^[a-z0-9][a-z0-9._-]*\z"
FALLBACK_INDEX = "docs-main"


def normalized_op() -> Column:
    return F.lower(F.trim(F.col("op")))


def has_id(col: str = "doc_id") -> Column:
    """The id is present and not only white space."""
    return F.col(col).isNotNull() & ~F.col(col).rlike(r"^\s*$")


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "doc_actions")


def last_write(actions: DataFrame) -> DataFrame:
    """Per document, the body of the index action with the highest seq."""
    idx = actions.where(has_id() & (normalized_op() == "index"))
    g = idx.groupBy(*DOC_KEY).agg(
        F.max_by("body", "seq").alias("body"), F.max("seq").alias("last_seq")
    )
    return g.select(*DOC_KEY, F.coalesce("body", empty_body()).alias("body"), "last_seq")


def doc_last_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live documents from index actions alone (whole-document replacement)."""
    return last_write(_actions(spark, base_dir))


def join_on_doc(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the document key, with null index or type names matching."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in DOC_KEY else F.col(c) for c in right.columns]
    )
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in DOC_KEY]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in DOC_KEY])


def _given_fields(actions: DataFrame) -> DataFrame:
    """One row per (document, field) given with a non-null value: value and seq."""
    exploded = actions.select(*DOC_KEY, "seq", F.explode("body").alias("field", "value"))
    return exploded.where(F.col("value").isNotNull())


def _fields_to_body(fields: DataFrame) -> DataFrame:
    """Latest value per (document, field), gathered into one map per document."""
    latest = fields.groupBy(*DOC_KEY, "field").agg(F.max_by("value", "seq").alias("value"))
    return latest.groupBy(*DOC_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("body")
    )


def field_upsert(actions: DataFrame) -> DataFrame:
    """Per document, each field's value from the latest update or upsert giving it."""
    ups = actions.where(has_id() & normalized_op().isin("update", "upsert"))
    docs = ups.groupBy(*DOC_KEY).agg(F.max("seq").alias("last_seq"))
    bodies = _fields_to_body(_given_fields(ups))
    joined = join_on_doc(docs, bodies, "left")
    return joined.select(*DOC_KEY, F.coalesce("body", empty_body()).alias("body"), "last_seq")


def doc_field_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents from partial updates that insert when missing."""
    return field_upsert(_actions(spark, base_dir))


def replay_actions(actions: DataFrame) -> DataFrame:
    """Apply a mixed action log and return the documents that exist at the end.

    Only the last index or delete of a document matters: it resets the body
    (to its body, or to nothing). Updates after it set fields, and create the
    document when it was deleted or never indexed. So per document: find the
    last reset, keep its body if it is an index, and overlay the fields given
    by later updates. The document exists unless its last action is a delete.
    """
    valid = actions.where(has_id()).withColumn("_op", normalized_op()).where(
        F.col("_op").isin(OPS)
    )
    reset_seq = F.when(F.col("_op").isin("index", "delete"), F.col("seq"))
    summary = valid.groupBy(*DOC_KEY).agg(
        F.max("seq").alias("last_seq"),
        F.max(reset_seq).alias("_reset_seq"),
        F.max_by(F.struct("_op", "body"), reset_seq).alias("_reset"),
    )
    alive = summary.where(
        F.col("_reset_seq").isNull()
        | (F.col("last_seq") > F.col("_reset_seq"))
        | (F.col("_reset._op") == "index")
    )
    # fields of the resetting index body, at the reset's seq
    base = alive.where(F.col("_reset._op") == "index").select(
        *DOC_KEY,
        F.col("_reset_seq").alias("seq"),
        F.explode("_reset.body").alias("field", "value"),
    )
    # fields given by updates after the reset
    marks = alive.select(*DOC_KEY, "_reset_seq")
    updates = valid.where(F.col("_op").isin("update", "upsert"))
    later = join_on_doc(updates, marks).where(
        F.col("_reset_seq").isNull() | (F.col("seq") > F.col("_reset_seq"))
    )
    overlay = _given_fields(later.select(*DOC_KEY, "seq", "body"))
    bodies = _fields_to_body(base.unionByName(overlay))
    joined = join_on_doc(alive.select(*DOC_KEY, "last_seq"), bodies, "left")
    return joined.select(*DOC_KEY, F.coalesce("body", empty_body()).alias("body"), "last_seq")


def rejected_actions(actions: DataFrame) -> DataFrame:
    """Actions that are not applied: blank ids and unknown operations."""
    ok = has_id() & F.coalesce(normalized_op().isin(OPS), F.lit(False))
    return actions.where(~ok)


def doc_action_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live documents after applying index, update, upsert and delete actions."""
    return replay_actions(_actions(spark, base_dir))


def apply_batch(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The next document snapshot: a batch of actions applied to the last one.

    The snapshot re-enters the log as one index action per document at its
    ``last_seq``, ahead of the batch, whose actions arrive later. A streaming
    job writes snapshot ``k`` from snapshot ``k - 1`` and batch ``k``, so a
    replayed batch recomputes the same snapshot ``k`` and changes nothing.
    """
    if snapshot is None:
        return replay_actions(batch)
    as_actions = snapshot.select(
        F.col("last_seq").alias("seq"),
        F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit("index").alias("op"),
        *DOC_KEY,
        "body",
    )
    return replay_actions(as_actions.unionByName(batch.select(*as_actions.columns)))


# --- index actions with invalid targets ---------------------------------


def data_body(value: Column) -> Column:
    """``{"data": value}`` as a JSON object."""
    return F.to_json(F.struct(value.alias("data")))


def rerouted_body(value: Column) -> Column:
    """``{"data": {"data": value}}``: a failed action's body nested under data."""
    return F.to_json(F.struct(F.struct(value.alias("data")).alias("data")))


def valid_index(col: str) -> Column:
    return F.coalesce(F.col(col).rlike(VALID_INDEX), F.lit(False))


def index_actions(messages: DataFrame) -> DataFrame:
    """Each message as an index action, rerouted when its target is invalid."""
    ok = valid_index("target_index")
    return messages.select(
        "seq",
        F.when(ok, F.col("target_index")).otherwise(F.lit(FALLBACK_INDEX)).alias("index_name"),
        F.col("message").alias("doc_id"),
        F.when(ok, data_body(F.col("message")))
        .otherwise(rerouted_body(F.col("message")))
        .alias("body_json"),
        (~ok).alias("rerouted"),
    )


def doc_invalid_reroute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index actions with invalid targets go to the fallback index, body nested."""
    return index_actions(read_table(spark, base_dir, "doc_messages"))


def message_actions(messages: DataFrame) -> DataFrame:
    """Two actions per message: the index action, then an upsert under its key.

    ``sub`` orders the two actions of one message (index 0, upsert 1).
    """
    idx = index_actions(messages).withColumn("sub", F.lit(0))
    ups = messages.where(has_id("key")).select(
        "seq",
        F.lit(FALLBACK_INDEX).alias("index_name"),
        F.col("key").alias("doc_id"),
        data_body(F.col("message")).alias("body_json"),
        F.lit(False).alias("rerouted"),
        F.lit(1).alias("sub"),
    )
    return idx.unionByName(ups)


def message_doc_indexing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents after indexing each message and upserting it under its key.

    Both bodies hold only the ``data`` field, so an upsert onto an existing
    document gives the same body as a replacement: the later action wins.
    """
    actions = message_actions(read_table(spark, base_dir, "doc_messages"))
    latest = actions.groupBy("index_name", "doc_id").agg(
        F.max_by(F.struct("body_json", "rerouted"), F.struct("seq", "sub")).alias("w")
    )
    return latest.select(
        "index_name", "doc_id", F.col("w.body_json").alias("body_json"), F.col("w.rerouted").alias("rerouted")
    )


# --- bulk writes to an external store --------------------------------------

BULK_RESULT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)


def ndjson_writer(folder: str):
    """A writer that stores one bulk request per group as an NDJSON file.

    The file name is derived from the group's first and last ``seq``, so a
    retried or replayed group overwrites its own file instead of adding a
    second copy: delivery is at least once, the stored result exactly once.
    The writer is a plain closure, so executors need nothing but the standard
    library to run it.
    """

    def write(group: pd.DataFrame) -> str:
        first, last = int(group["seq"].iloc[0]), int(group["seq"].iloc[-1])
        name = f"bulk-{first:020d}-{last:020d}"
        os.makedirs(folder, exist_ok=True)
        tmp = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
        with open(tmp, "w", encoding="utf-8") as out:
            for row in group.itertuples(index=False):
                meta = {"_index": row.index_name, "_type": row.doc_type, "_id": row.doc_id}
                out.write(json.dumps({row.op: meta}) + "\n")
                if row.op != "delete":
                    body = dict(row.body) if row.body is not None else {}
                    out.write(json.dumps(body) + "\n")
        os.replace(tmp, os.path.join(folder, name + ".ndjson"))
        return name

    return write


def bulk_write(
    actions: DataFrame,
    writer,
    *,
    max_actions: int = 500,
    max_retries: int = 3,
    backoff_s: float = 0.0,
) -> DataFrame:
    """Send valid actions to ``writer`` in groups of at most ``max_actions``.

    All actions on a document go to one task, in ``seq`` order, so the last one
    lands last. Each task cuts its actions into groups and calls
    ``writer(group)`` on the executors (``mapInPandas``), retrying a
    group that raises ``OSError`` up to ``max_retries`` times with
    exponential backoff. ``writer`` returns the request's name, or the name
    and the set of ``seq`` of actions the store rejected. The result has one
    status row per action (``ok`` or ``failed``); a task that is lost is
    rerun by Spark and rewrites the same groups.
    """
    if max_actions <= 0:
        raise ValueError("max_actions must be positive")
    valid = actions.where(has_id() & F.coalesce(normalized_op().isin(OPS), F.lit(False)))
    staged = valid.select("seq", normalized_op().alias("op"), *DOC_KEY, "body")

    def groups(batches):
        rest = None
        for pdf in batches:
            rest = pdf if rest is None else pd.concat([rest, pdf])
            full = len(rest) - len(rest) % max_actions
            for start in range(0, full, max_actions):
                yield rest.iloc[start : start + max_actions]
            rest = rest.iloc[full:]
        if rest is not None and len(rest):
            yield rest

    def send(batches):
        for group in groups(batches):
            attempts, name, rejected = 0, "", None
            while attempts <= max_retries:
                attempts += 1
                try:
                    answer = writer(group)
                    name, rejected = answer if isinstance(answer, tuple) else (answer, set())
                    break
                except OSError:
                    if backoff_s:
                        time.sleep(backoff_s * (2 ** (attempts - 1)))
            if rejected is None:
                status = ["failed"] * len(group)
            else:
                status = ["failed" if q in rejected else "ok" for q in group["seq"]]
            yield pd.DataFrame(
                {
                    "seq": group["seq"].astype("int64"),
                    "op": group["op"],
                    "batch": name,
                    "attempts": attempts,
                    "status": status,
                }
            )

    return staged.repartition(*DOC_KEY).sortWithinPartitions("seq").mapInPandas(send, BULK_RESULT)


def reroute_failed(actions: DataFrame, status: DataFrame) -> DataFrame:
    """Failed index actions rewritten for the fallback index, ready to resend.

    The document keeps its id; its whole body becomes the JSON text of one
    ``data`` field.
    """
    failed = status.where((F.col("status") == "failed") & (F.col("op") == "index")).select("seq")
    staged = actions.where(has_id()).select(
        "seq", "ts_ms", normalized_op().alias("op"), *DOC_KEY, "body"
    )
    again = staged.join(failed, "seq")
    return again.select(
        "seq",
        "ts_ms",
        "op",
        F.lit(FALLBACK_INDEX).alias("index_name"),
        "doc_type",
        "doc_id",
        F.create_map(F.lit("data"), F.to_json(F.coalesce("body", empty_body()))).alias("body"),
    )


def check_failures(status: DataFrame) -> None:
    """Stop with an error if any action other than an index action failed."""
    fatal = status.where((F.col("status") == "failed") & (F.col("op") != "index"))
    if not fatal.isEmpty():
        first = fatal.orderBy("seq").first()
        raise RuntimeError(f"{first['op']} action {first['seq']} failed and cannot be rerouted")


def doc_bulk_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-write the document action log as NDJSON requests; status per action.

    The requests go to a new folder under the session's checkpoint root.
    """
    from tideline.session import job_folder

    folder = job_folder(spark, "doc-bulk")
    return bulk_write(_actions(spark, base_dir), ndjson_writer(folder.removeprefix("file:")))
