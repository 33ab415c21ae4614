"""Bringing rows that belong together into one task, in tasks that stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: About how many rows of a large table one task holds.
ROWS_PER_TASK = 500_000


def gather(df: DataFrame, columns: list[str] | tuple[str, ...], rows: int) -> DataFrame:
    """Send rows that agree in ``columns`` to one task, for a grouping by these and maybe more columns.

    ``rows`` is about how many rows ``df`` has. What a task keeps in memory for its groups grows
    with its rows, so a larger table gets more tasks, not larger ones. Up to one task for each
    core, Spark divides the rows well by itself.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    return df.repartition(tasks, *columns)
