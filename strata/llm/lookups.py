"""Joining many rows with one value for each key, when a few keys stand on very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys on at least one in so many rows are looked up in a broadcast table. As each takes up that
#: share of the rows, there can't be more of them than this.
MOST_HOT_KEYS = 100_000


def with_values(rows: DataFrame, values: DataFrame, keys: list[str], found: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each of their ``keys``.

    ``found`` names the column of ``values`` that tells on how many of ``rows`` its key stands.
    Frequent keys are broadcast, so none of them lands whole in one task; the others are
    shuffled. Keys are not null. Both tables are read several times, so give stored ones.
    """
    total = values.agg(F.sum(found)).first()[0] or 0
    is_hot = F.col(found) * MOST_HOT_KEYS >= total
    hot = F.broadcast(values.where(is_hot))
    rest = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(values.where(~is_hot), keys))
