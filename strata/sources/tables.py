"""Catalog tables that are replaced whole, optionally partitioned, and the layer inventory.

A replacement writes the new rows to a fresh folder first and only then points the
table name at it, so a failed job leaves the previous table readable and unchanged, and
a rerun never appends. Spark's built-in file sources have no atomic create-or-replace, so
the new table is declared under a passing name and then takes the place of the old one. If
that fails, the old definition is restored. Only a driver killed between dropping the old
name and renaming leaves no table of the name; its rows stay in their folder, and the next
run replaces it as usual. Older folders stay for readers that are still scanning them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import lake_root

LAYERS = ("bronze", "silver", "gold")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _qualified(name: str, database: str | None) -> str:
    return f"{_quote(database)}.{_quote(name)}" if database else _quote(name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _declare(spark: SparkSession, qualified: str, schema: T.StructType, location: str,
             partition_by: tuple[str, ...] | list[str]) -> None:
    """Declare a Parquet table over the files of a folder, if there is none of that name."""
    partition_clause = (f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})"
                        if partition_by else "")
    location_literal = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl(schema)}) USING parquet"
              f"{partition_clause} LOCATION '{location_literal}'")
    if partition_by:
        spark.catalog.recoverPartitions(qualified)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")


def replace_table(df: DataFrame, name: str, root: str | None = None,
                  partition_by: tuple[str, ...] | list[str] = (),
                  database: str | None = None,
                  observe: tuple[Observation, list[Column]] | None = None,
                  provider: str = "parquet") -> DataFrame:
    """Create or wholly replace table ``name`` with the rows and schema of ``df``.

    Returns the table as read back, columns in ``df``'s order. With ``partition_by`` the
    files are laid out one folder per value (a null forms its own partition) and a filter
    on the partition column reads only the matching folders. ``observe`` attaches
    aggregate metrics (such as a row count and fingerprint) that are computed during the
    write itself, in its final stage, instead of by a second scan.

    With a ``provider`` other than ``parquet`` (a table format configured in the session's
    catalog that supports atomic replacement, such as ``iceberg`` or ``delta``), the table
    is replaced in one ``createOrReplace`` commit instead.
    """
    spark = df.sparkSession
    if provider != "parquet":
        staged = df.observe(observe[0], *observe[1]) if observe is not None else df
        writer = staged.writeTo(_qualified(name, database)).using(provider)
        if partition_by:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        writer.createOrReplace()
        return read_table(spark, name, database).select(*[F.col(_quote(c)) for c in df.columns])
    base = (root or lake_root(spark)).rstrip("/")
    location = f"{base}/{name}/{uuid.uuid4().hex}"
    columns = df.columns
    if partition_by:
        # One shuffle by the partition columns lets AQE write few, well-sized files per
        # partition value while still splitting an oversized value over several tasks.
        df = df.hint("rebalance", *partition_by)
    if observe is not None:
        df = df.observe(observe[0], *observe[1])
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)

    qualified = _qualified(name, database)
    passing = _qualified(f"{name}_{uuid.uuid4().hex}", database)
    _declare(spark, passing, df.schema, location, partition_by)
    before = (spark.sql(f"SHOW CREATE TABLE {qualified}").first()[0]
              if table_exists(spark, name, database) else None)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    try:
        _rename(spark, passing, qualified)
    except Exception:
        if before:
            spark.sql(before)
            if "PARTITIONED BY" in before:
                spark.catalog.recoverPartitions(qualified)
        spark.sql(f"DROP TABLE IF EXISTS {passing}")
        raise
    return read_table(spark, name, database).select(*[F.col(_quote(c)) for c in columns])


def read_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Current state of a table by name, also if another session has just replaced it."""
    spark.catalog.refreshTable(_qualified(name, database))
    return spark.table(_qualified(name, database))


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(name, database)


def open_log(spark: SparkSession, schema: T.StructType, name: str, root: str | None = None,
             database: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """An append-only table with all rows that this and earlier sessions appended.

    A session that doesn't know the table yet declares it over the table's folder.
    """
    if not table_exists(spark, name, database):
        location = f"{(root or lake_root(spark)).rstrip('/')}/{name}/log"
        # Appending no rows makes the folder on first use and leaves an existing one as it is.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(location)
        _declare(spark, _qualified(name, database), schema, location, partition_by)
    return read_table(spark, name, database)


def append_table(df: DataFrame, name: str, root: str | None = None,
                 database: str | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows to an append-only table, creating it on first use.

    Earlier rows are never rewritten: new files are added under the table's folder
    (under new partition folders when ``partition_by`` is given).
    """
    log = open_log(df.sparkSession, df.schema, name, root, database, partition_by)
    df.select(*[F.col(_quote(c)) for c in log.columns]).write.insertInto(_qualified(name, database))


def layer_inventory(spark: SparkSession, database: str | None = None,
                    layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """``(layer, table_name, row_count)`` for every catalog table named ``<layer>_…``.

    Temporary views are left out. Only table metadata is listed on the driver; the
    counts run as Spark jobs.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if not t.isTemporary and t.name.split("_", 1)[0] in layers)
    schema = "layer string, table_name string, row_count bigint"
    if not names:
        return spark.createDataFrame([], schema)
    parts = [read_table(spark, n, database).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n.split("_", 1)[0]).alias("layer"), F.lit(n).alias("table_name"),
                     "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
