"""Catalog commits as a stream: exactly-once clean copy, live current state, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import CHANGE_TYPES, STATE_COLUMNS, STATE_OP_FIELDS, flatten_operations
from strata.session import checkpoint_root, run_folder
from strata.sources.raw import stream_raw
from strata.sources.tables import read_table
from strata.streaming.sinks import KeyedTable, keep_table

STATE_TABLE = "catalog_current_state"
HOURLY_TABLE = "catalog_commits_per_branch_hour"


def dedup_commits(stream: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Drop redelivered copies: the first row of each commit_id passes.

    By default every commit id seen is remembered (the state holds ids only), so a copy
    arriving any time later, or commits arriving out of order, never cause a loss or a
    repeat. With ``redelivery_window`` the ids are forgotten once the watermark on
    ``committed_at`` passes them; use it only when copies and late commits are known to
    arrive within that window.
    """
    if redelivery_window is None:
        return stream.dropDuplicates(["commit_id"])
    return (stream.withWatermark("committed_at", redelivery_window)
            .dropDuplicatesWithinWatermark(["commit_id"]))


def run_commit_dedup(stream: DataFrame, output_path: str, checkpoint: str,
                     redelivery_window: str | None = None) -> None:
    """Append each commit once to a Parquet folder (the file sink commits exactly once)."""
    query = (dedup_commits(stream, redelivery_window).writeStream.format("parquet")
             .option("path", output_path).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def current_state_updates(stream: DataFrame) -> DataFrame:
    """Latest PUT or DELETE per (branch, table_key), kept as streaming aggregate state.

    The maximum of (committed_at, commit_id, position) is order-independent, so commits
    arriving out of order and redelivered copies give the same state.
    """
    ops = flatten_operations(stream, fields=STATE_OP_FIELDS).where(F.col("op_type").isin(*CHANGE_TYPES))
    last = ops.groupBy("branch", "table_key").agg(F.max(F.struct(
        "committed_at", "commit_id", "op_index", "op_type", "content_type", "metadata_location",
        "snapshot_id")).alias("last"))
    return last.select("branch", "table_key", F.col("last.op_type").alias("op_type"),
                       *[F.col(f"last.{c}").alias(c) for c in STATE_COLUMNS[2:]])


def run_current_state(stream: DataFrame, checkpoint: str, table: str = STATE_TABLE, database: str | None = None) -> None:
    """Upsert changed keys into ``table``; keys whose last change is a DELETE are removed."""
    updates = current_state_updates(stream)
    keep_table(updates, KeyedTable(table, updates.select(*STATE_COLUMNS).schema, ("branch", "table_key"), checkpoint, database),
               deleted=lambda: F.col("op_type") == "DELETE")


def hourly_counts(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct commits and their operations per branch and UTC hour of author time.

    By default every commit counts, however late it arrives; the state holds the ids and the
    hours seen so far. With ``lateness`` both are forgotten once the watermark on author time
    passes them, and later commits are dropped. A single author time in the future moves that
    watermark past punctual commits, so use it only where clients' clocks can be trusted.
    """
    timed = stream.where(F.col("author_time").isNotNull())
    if lateness is None:
        unique = timed.dropDuplicates(["commit_id"])
    else:
        unique = timed.withWatermark("author_time", lateness).dropDuplicatesWithinWatermark(["commit_id"])
    counts = unique.groupBy("branch", F.window("author_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("commits"), F.sum(F.size("operations")).cast("bigint").alias("operations"))
    return counts.select("branch", F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "commits", "operations")


def run_hourly_counts(stream: DataFrame, checkpoint: str, table: str = HOURLY_TABLE,
                      database: str | None = None, lateness: str | None = None) -> None:
    updates = hourly_counts(stream, lateness)
    keep_table(updates, KeyedTable(table, updates.schema, ("branch", "window_start"), checkpoint, database))


# ---------------------------------------------------------------------------------------
# Jobs over the landed commits, each a fresh stream with its own checkpoint folder.


def commit_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed commits streamed into a clean folder, each commit once."""
    run = run_folder(spark, "commit_stream_dedup")
    run_commit_dedup(stream_raw(spark, source_dir, "catalog_commits"), f"{run}/clean", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/clean")


def commit_stream_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog's current state kept up to date from the streamed commits."""
    checkpoint_root(spark)
    run = run_folder(spark, "commit_stream_current_state")
    run_current_state(stream_raw(spark, source_dir, "catalog_commits"), f"{run}/checkpoint")
    return read_table(spark, STATE_TABLE).select(*STATE_COLUMNS)


def commits_per_branch_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits and operations per branch and UTC hour of author time, from the stream."""
    checkpoint_root(spark)
    run = run_folder(spark, "commits_per_branch_hour")
    run_hourly_counts(stream_raw(spark, source_dir, "catalog_commits"), f"{run}/checkpoint")
    return read_table(spark, HOURLY_TABLE)


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed table, computed in one batch.

COMMIT_STREAM_DEDUP_SQL = "SELECT DISTINCT ON (commit_id) * FROM catalog_commits"

COMMITS_PER_BRANCH_HOUR_SQL = """
WITH commits AS (SELECT DISTINCT ON (commit_id) * FROM catalog_commits WHERE author_time IS NOT NULL)
SELECT branch, date_trunc('hour', author_time) AS window_start,
       date_trunc('hour', author_time) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS commits, CAST(sum(len(operations)) AS BIGINT) AS operations
FROM commits GROUP BY 1, 2, 3"""
