"""Ranking without funnelling a large group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, numbered 1..k.

    ``order_cols`` must order rows totally (end with a unique tie-breaker). Ranking runs in
    two rounds: first within ``(group, salt)`` slices, which spreads a hot group over
    ``salt_buckets`` tasks, then over the at most ``salt_buckets * k`` survivors of each
    group. Both rounds return the same rows a single window over the group would.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    sliced = Window.partitionBy(*group_cols, "__salt").orderBy(*order_cols)
    survivors = (df.withColumn("__salt", salt)
                 .withColumn("__local", F.row_number().over(sliced))
                 .where(F.col("__local") <= k).drop("__local", "__salt"))
    whole = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (survivors.withColumn(rank_col, F.row_number().over(whole))
            .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order_cols: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in the order of ``order_cols`` without a single-task window.

    Rows are range-partitioned and sorted within each partition; a row's rank is its
    position inside its partition plus the row count of all earlier partitions. Only the
    per-partition counts (one row per partition) meet in one place. Rows with equal
    order keys are interchangeable, so a per-row tiebreaker (fixed by the input's
    position) is appended to the order: many equal keys spread over several range
    partitions instead of one. The sorted data is checkpointed so both passes see the
    same partitions.
    """
    spark = df.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    n_parts = partitions or (int(configured) if configured.isdigit()
                             else spark.sparkContext.defaultParallelism)
    keyed = df.withColumn("__tie", F.monotonically_increasing_id())
    order_cols = [*order_cols, F.col("__tie")]
    ordered = (keyed.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    checkpoint_root(spark)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (ordered.join(F.broadcast(offsets), "__pid")
            .withColumn(rank_col, F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__pos") + 1)
            .drop("__pid", "__pos", "__offset", "__tie"))


def dense_rank_per_group(df: DataFrame, group_cols: list[str], value_col: str,
                         descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """Dense rank of ``value_col`` within each group, without a per-group window.

    Distinct (group, value) pairs are numbered in one global order (group, then value);
    a value's dense rank is its number minus the first number of its group, plus one.
    Group keys and values must be non-null.
    """
    values = df.select(*group_cols, value_col).distinct()
    value_order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    numbered = global_rank(values, [*[F.col(g).asc() for g in group_cols], value_order], "__n")
    first = numbered.groupBy(*group_cols).agg(F.min("__n").alias("__first"))
    ranks = numbered.join(first, group_cols).select(
        *group_cols, value_col, (F.col("__n") - F.col("__first") + 1).cast("int").alias(rank_col))
    return df.join(ranks, [*group_cols, value_col])
