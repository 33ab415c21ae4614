"""The catalog-commit log: flattening received commits, serializing commit bodies, and
deriving the catalog state and publication history the commits imply.

Commits arrive at least once; copies share a ``commit_id`` and are identical. State is
computed with aggregates over ``max(struct(order..., payload...))`` rather than windows,
so a table key that receives a large share of all operations is pre-aggregated on the
map side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.clean import drop_duplicate_rows as drop_equal_rows
from strata.functions.time import seconds_between, utc_day, utc_iso_text
from strata.sources.raw import read_raw
from strata.sources.tables import append_table, open_log

COMMITS = "catalog_commits"
COMMIT_LOG_TABLE = "commit_log"
CHANGE_TYPES = ("PUT", "DELETE")

STATE_COLUMNS = ("branch", "table_key", "commit_id", "committed_at", "content_type",
                 "metadata_location", "snapshot_id")


def read_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, COMMITS)


def unique_commits(commits: DataFrame) -> DataFrame:
    """One row per commit_id (redelivered copies are identical, so any copy will do)."""
    return commits.dropDuplicates(["commit_id"])


_OP_FIELDS = {
    "op_type": "operations.type",
    "table_key": "operations.key.elements",
    "content_type": "operations.content.type",
    "metadata_location": "operations.content.metadataLocation",
    "snapshot_id": "operations.content.snapshotId",
    "schema_id": "operations.content.schemaId",
    "spec_id": "operations.content.specId",
    "sort_order_id": "operations.content.sortOrderId",
}
STATE_OP_FIELDS = ("op_type", "table_key", "content_type", "metadata_location", "snapshot_id")


def flatten_operations(commits: DataFrame, extra: tuple[str, ...] = (),
                       fields: tuple[str, ...] = tuple(_OP_FIELDS)) -> DataFrame:
    """One row per operation: commit columns, ``op_index`` (0-based) and operation fields.

    Only the requested operation fields are read: they are taken as parallel arrays
    (``operations.type``, ``operations.content.snapshotId``, ...) so the Parquet scan
    prunes the nested columns it does not need, then zipped and exploded with positions.
    """
    base = ["commit_id", "branch", "committed_at", *extra]
    zipped = F.arrays_zip(*[F.col(_OP_FIELDS[f]).alias(f) for f in fields])
    exploded = commits.select(*base, F.posexplode(zipped).alias("op_index", "op"))
    return exploded.select(*base, F.col("op_index").cast("int").alias("op_index"),
                           *[F.col(f"op.{f}").alias(f) for f in fields])


def build_current_state(commits: DataFrame) -> DataFrame:
    """Latest PUT of every (branch, table_key) whose last change is not a DELETE.

    Order is committed_at, then commit_id, then position; UNCHANGED operations are
    ignored. Redelivered copies produce the same maximum, so no dedup pass is needed.
    """
    ops = flatten_operations(commits, fields=STATE_OP_FIELDS).where(F.col("op_type").isin(*CHANGE_TYPES))
    last = ops.groupBy("branch", "table_key").agg(F.max(F.struct(
        "committed_at", "commit_id", "op_index", "op_type", "content_type", "metadata_location",
        "snapshot_id")).alias("last"))
    return (last.where(F.col("last.op_type") == "PUT")
            .select("branch", "table_key", *[F.col(f"last.{c}").alias(c) for c in STATE_COLUMNS[2:]]))


COMMIT_LOG_COLUMNS = ("commit_id", "op_index", "branch", "author", "signed_off_by", "author_time",
                      "committed_at", "message", "op_type", "table_key", "content_type",
                      "metadata_location", "snapshot_id", "schema_id", "spec_id", "sort_order_id")


def build_commit_log(commits: DataFrame) -> DataFrame:
    ops = flatten_operations(unique_commits(commits),
                             extra=("author", "signed_off_by", "author_time", "message"))
    return ops.select(*COMMIT_LOG_COLUMNS)


def append_new(df: DataFrame, table: str, keys: list[str], root: str | None = None,
               database: str | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows of ``df`` whose ``keys`` the table does not hold yet.

    Rerunning after a stop, also in a new session, appends nothing twice, and earlier rows
    are never rewritten. If the partition columns are among the keys, Spark prunes the log
    to the partitions of the new rows.
    """
    existing = open_log(df.sparkSession, df.schema, table, root, database, partition_by)
    append_table(df.join(existing.select(*keys).distinct(), keys, "left_anti"), table, root, database, partition_by)


# ---------------------------------------------------------------------------------------
# Jobs


def commit_log_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Flatten received commits to one row per operation and append them to the log.

    The log table is partitioned by UTC day of receipt; a rerun appends nothing twice.
    """
    log = build_commit_log(read_commits(spark, source_dir))
    stored = log.withColumn("day", utc_day("committed_at"))
    append_new(stored, COMMIT_LOG_TABLE, ["day", "commit_id", "op_index"], root, database,
               partition_by=("day",))
    return log


def build_payloads(commits: DataFrame) -> DataFrame:
    """Each commit's JSON body ``{commitMeta, operations}``; null fields are omitted."""
    meta = F.struct(F.col("author").alias("author"),
                    utc_iso_text("author_time").alias("authorTime"),
                    F.col("message").alias("message"),
                    F.col("properties").alias("properties"),
                    F.col("signed_off_by").alias("signedOffBy"))
    body = F.struct(meta.alias("commitMeta"), F.col("operations").alias("operations"))
    return unique_commits(commits).select(
        "commit_id", "branch", F.to_json(body, {"ignoreNullFields": "true"}).alias("payload"))


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Received commits with rows equal in every column (maps and lists included) kept once."""
    return drop_equal_rows(read_commits(spark, source_dir))


def commit_payload_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each received commit once, with its branch and its JSON commit body."""
    return build_payloads(read_commits(spark, source_dir))


def publish_log_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current catalog state: the latest content of every table key on every branch."""
    return build_current_state(read_commits(spark, source_dir))


def table_publish_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Puts, deletes, first and last put, and distinct authors per branch and table key."""
    commits = read_commits(spark, source_dir).select("commit_id", "branch", "committed_at", "author",
                                                      "operations")
    ops = (flatten_operations(unique_commits(commits), extra=("author",), fields=("op_type", "table_key"))
           .where(F.col("op_type").isin(*CHANGE_TYPES)))
    is_put = F.col("op_type") == "PUT"
    return ops.groupBy("branch", "table_key").agg(
        F.count_if(is_put).alias("puts"), F.count_if(~is_put).alias("deletes"),
        F.min(F.when(is_put, F.col("committed_at"))).alias("first_put"),
        F.max(F.when(is_put, F.col("committed_at"))).alias("last_put"),
        F.count_distinct("author").alias("authors"))


def stale_tables(spark: SparkSession, source_dir: str, days: int = 30,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Current contents not replaced for more than ``days`` days before ``as_of``.

    ``as_of`` (a time-zone-aware datetime) defaults to the latest commit time of the
    input: a single scalar aggregate, taken in epoch microseconds so that no time zone
    is involved.
    """
    commits = read_commits(spark, source_dir)
    if as_of is None:
        as_of_micros = commits.agg(F.max(F.unix_micros("committed_at"))).first()[0]
    else:
        as_of_micros = int(as_of.timestamp() * 1_000_000)
    current = build_current_state(commits)
    age_micros = F.lit(as_of_micros) - F.unix_micros("committed_at")
    return (current.where(age_micros > F.lit(days * 86_400_000_000))
            .select("branch", "table_key", F.col("committed_at").alias("last_put"),
                    F.floor(age_micros / F.lit(86_400_000_000)).cast("int").alias("age_days")))


def released_files(commits: DataFrame) -> DataFrame:
    """Each metadata location that a branch had in use for a table key, with the end of that use.

    One row per PUT with a location: ``metadata_location`` and ``released_at``, the time of the
    next PUT or DELETE of the key on the branch, or null while there is none. The next change is
    sought within each UTC day first, then among the first changes of the days, so a key with a
    great share of all operations is spread over as many tasks as it has days.
    """
    key = ["branch", "table_key", "day"]
    events = (flatten_operations(unique_commits(commits.select("commit_id", "branch", "committed_at", "operations")),
                                 fields=("op_type", "table_key", "metadata_location"))
              .where(F.col("op_type").isin(*CHANGE_TYPES)).withColumn("day", utc_day("committed_at")))
    in_day = Window.partitionBy(*key).orderBy("committed_at", "commit_id", "op_index")
    events = events.withColumn("next_at", F.lead("committed_at").over(in_day))
    days = (events.groupBy(*key).agg(F.min("committed_at").alias("first_at"))
            .select(*key, F.lead("first_at").over(Window.partitionBy("branch", "table_key").orderBy("day")).alias("later_at")))
    puts = events.where((F.col("op_type") == "PUT") & F.col("metadata_location").isNotNull())
    same_day = [puts[c].eqNullSafe(days[c]) for c in key]
    return puts.join(days, same_day, "left").select("metadata_location", F.coalesce("next_at", "later_at").alias("released_at"))


def expired_metadata_files(spark: SparkSession, source_dir: str, days: int = 30,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Metadata files that no branch uses any more and that were replaced over ``days`` days ago.

    A file may serve several branches and keys, also one after another; what counts is its last
    release. ``as_of`` (a time-zone-aware datetime) defaults to the latest commit time.
    """
    commits = read_commits(spark, source_dir)
    as_of_micros = (commits.agg(F.max(F.unix_micros("committed_at"))).first()[0] if as_of is None
                    else int(as_of.timestamp() * 1_000_000))
    files = released_files(commits).groupBy("metadata_location").agg(
        F.count_if(F.col("released_at").isNull()).alias("uses"), F.max("released_at").alias("released_at"))
    age = F.lit(as_of_micros) - F.unix_micros("released_at")
    return (files.where((F.col("uses") == 0) & (age > F.lit(days * 86_400_000_000)))
            .select("metadata_location", "released_at"))


def branch_diff(spark: SparkSession, source_dir: str, left: str = "main",
                right: str = "dev") -> DataFrame:
    """Table keys present on one branch only, or pointing at different content."""
    current = build_current_state(read_commits(spark, source_dir).where(
        F.col("branch").isin(left, right)))

    def side(name: str, prefix: str) -> DataFrame:
        return current.where(F.col("branch") == name).select(
            "table_key", F.lit(True).alias(f"{prefix}_present"),
            F.col("snapshot_id").alias(f"{prefix}_snapshot_id"),
            F.col("metadata_location").alias(f"{prefix}_location"))

    joined = side(left, "left").join(side(right, "right"), "table_key", "full_outer")
    same = (F.col("left_snapshot_id").eqNullSafe(F.col("right_snapshot_id"))
            & F.col("left_location").eqNullSafe(F.col("right_location")))
    status = (F.when(F.col("right_present").isNull(), "only_left")
              .when(F.col("left_present").isNull(), "only_right")
              .when(~same, "different"))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("table_key", "status", "left_snapshot_id", "right_snapshot_id",
                    "left_location", "right_location"))


def late_commit_report(spark: SparkSession, source_dir: str, lag_seconds: float = 3600) -> DataFrame:
    """Commits that reached the catalog more than ``lag_seconds`` after their author time."""
    commits = unique_commits(read_commits(spark, source_dir).select(
        "commit_id", "branch", "author", "author_time", "committed_at"))
    lag = seconds_between("committed_at", "author_time")
    return (commits.where(F.col("author_time").isNotNull()).withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > F.lit(float(lag_seconds))))


def commits_per_author_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct commits and their operations per author and UTC day of receipt."""
    commits = unique_commits(read_commits(spark, source_dir).select(
        "commit_id", "author", "committed_at", F.size("operations").alias("__ops")))
    return commits.groupBy("author", utc_day("committed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("commits"), F.sum("__ops").cast("bigint").alias("operations"))


def approx_top_table_keys(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Table keys receiving at least ``share`` of all operations, with their counts.

    Every operation counts, redeliveries included. Counting per key is a partial
    aggregation (one row per key and task crosses the shuffle), which is already as
    cheap as a sketch here and gives exact counts; keys at or above the share are kept.
    """
    commits = read_commits(spark, source_dir)
    total = commits.agg(F.sum(F.size("operations"))).first()[0] or 0
    ops = commits.select(F.explode("operations.key.elements").alias("table_key"))
    per_key = ops.groupBy("table_key").agg(F.count(F.lit(1)).alias("operations"))
    return (per_key.where(F.col("operations") >= F.lit(total * share))
            .select("table_key", F.col("operations").cast("double").alias("operations")))


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed table.

_UNIQUE_COMMITS = "commits AS (SELECT DISTINCT ON (commit_id) * FROM catalog_commits)"
_OPS = """ops AS (
  SELECT commit_id, branch, author, committed_at, CAST(i - 1 AS INTEGER) AS op_index,
         operations[i].type AS op_type, operations[i].key.elements AS table_key,
         operations[i].content AS content
  FROM commits, range(1, len(operations) + 1) r(i))"""

_CURRENT_CTE = f"""{_UNIQUE_COMMITS}, {_OPS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY branch, table_key
                                        ORDER BY committed_at DESC, commit_id DESC, op_index DESC) AS rn
           FROM ops WHERE op_type IN ('PUT', 'DELETE')),
current AS (SELECT branch, table_key, commit_id, committed_at, content.type AS content_type,
                   content.metadataLocation AS metadata_location, content.snapshotId AS snapshot_id
            FROM ranked WHERE rn = 1 AND op_type = 'PUT')"""

PUBLISH_LOG_CURRENT_SQL = f"WITH {_CURRENT_CTE}\nSELECT * FROM current"

TABLE_PUBLISH_HISTORY_SQL = f"""WITH {_UNIQUE_COMMITS}, {_OPS}
SELECT branch, table_key, CAST(count(*) FILTER (WHERE op_type = 'PUT') AS BIGINT) AS puts,
       CAST(count(*) FILTER (WHERE op_type = 'DELETE') AS BIGINT) AS deletes,
       min(committed_at) FILTER (WHERE op_type = 'PUT') AS first_put,
       max(committed_at) FILTER (WHERE op_type = 'PUT') AS last_put,
       CAST(count(DISTINCT author) AS BIGINT) AS authors
FROM ops WHERE op_type IN ('PUT', 'DELETE') GROUP BY branch, table_key"""

STALE_TABLES_SQL = f"""WITH {_CURRENT_CTE},
as_of AS (SELECT max(committed_at) AS t FROM catalog_commits)
SELECT branch, table_key, committed_at AS last_put,
       CAST(floor((epoch_us(as_of.t) - epoch_us(committed_at)) / 86400000000.0) AS INTEGER) AS age_days
FROM current, as_of
WHERE epoch_us(as_of.t) - epoch_us(committed_at) > CAST(30 AS BIGINT) * 86400 * 1000000"""

EXPIRED_METADATA_FILES_SQL = f"""WITH {_UNIQUE_COMMITS}, {_OPS},
uses AS (SELECT op_type, content.metadataLocation AS metadata_location,
                lead(committed_at) OVER (PARTITION BY branch, table_key
                                         ORDER BY committed_at, commit_id, op_index) AS released_at
         FROM ops WHERE op_type IN ('PUT', 'DELETE'))
SELECT metadata_location, max(released_at) AS released_at FROM uses
WHERE op_type = 'PUT' AND metadata_location IS NOT NULL GROUP BY metadata_location
HAVING count(*) = count(released_at)
   AND max(epoch_us(released_at)) < (SELECT max(epoch_us(committed_at)) FROM catalog_commits)
                                    - CAST(30 AS BIGINT) * 86400 * 1000000"""

BRANCH_DIFF_SQL = f"""WITH {_CURRENT_CTE},
l AS (SELECT * FROM current WHERE branch = 'main'), r AS (SELECT * FROM current WHERE branch = 'dev')
SELECT coalesce(l.table_key, r.table_key) AS table_key,
       CASE WHEN r.branch IS NULL THEN 'only_left' WHEN l.branch IS NULL THEN 'only_right'
            ELSE 'different' END AS status,
       l.snapshot_id AS left_snapshot_id, r.snapshot_id AS right_snapshot_id,
       l.metadata_location AS left_location, r.metadata_location AS right_location
FROM l FULL OUTER JOIN r ON l.table_key = r.table_key
WHERE l.branch IS NULL OR r.branch IS NULL
   OR l.snapshot_id IS DISTINCT FROM r.snapshot_id
   OR l.metadata_location IS DISTINCT FROM r.metadata_location"""

LATE_COMMIT_REPORT_SQL = f"""WITH {_UNIQUE_COMMITS}
SELECT commit_id, branch, author, author_time, committed_at,
       (epoch_us(committed_at) - epoch_us(author_time)) / 1000000.0 AS lag_seconds
FROM commits WHERE author_time IS NOT NULL
  AND (epoch_us(committed_at) - epoch_us(author_time)) / 1000000.0 > 3600"""

COMMITS_PER_AUTHOR_DAY_SQL = f"""WITH {_UNIQUE_COMMITS}
SELECT author, CAST(timezone('UTC', committed_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS commits,
       CAST(sum(len(operations)) AS BIGINT) AS operations
FROM commits GROUP BY 1, 2"""

COMMIT_LOG_INGEST_SQL = f"""WITH {_UNIQUE_COMMITS}
SELECT commit_id, CAST(i - 1 AS INTEGER) AS op_index, branch, author, signed_off_by, author_time,
       committed_at, message, operations[i].type AS op_type, operations[i].key.elements AS table_key,
       operations[i].content.type AS content_type,
       operations[i].content.metadataLocation AS metadata_location,
       operations[i].content.snapshotId AS snapshot_id, operations[i].content.schemaId AS schema_id,
       operations[i].content.specId AS spec_id, operations[i].content.sortOrderId AS sort_order_id
FROM commits, range(1, len(operations) + 1) r(i)"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM catalog_commits"

APPROX_TOP_TABLE_KEYS_SQL = """
WITH ops AS (SELECT unnest(operations).key.elements AS table_key FROM catalog_commits),
per_key AS (SELECT table_key, count(*) AS n FROM ops GROUP BY table_key)
SELECT table_key, CAST(n AS DOUBLE) AS operations FROM per_key
WHERE n >= 0.01 * (SELECT count(*) FROM ops)"""
