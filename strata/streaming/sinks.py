"""Tables of one row per key that a stream keeps up to date, whole sessions apart.

A table lies beside its stream's checkpoint, in buckets by the hash of its keys. A micro-batch
writes new files for the buckets that it touches, and only then notes in a small list of versions
where they are. So a batch that stops half-way changes nothing, one that runs twice gives the same
table, and a new session finds everything by the checkpoint alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 16
_VERSIONS = "batch_id long, bucket int, location string"


class LostStateError(RuntimeError):
    """A checkpoint goes on from earlier batches whose table is gone."""


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class KeyedTable:
    """``name`` is a view of the current rows, with the columns of ``schema``; ``keys`` tell rows apart."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    checkpoint: str
    database: str | None = None
    buckets: int = BUCKETS

    @property
    def folder(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/tables/{self.name}"

    def _places(self, spark: SparkSession, before: int | None = None) -> dict[int, str | None]:
        """Where the rows of each bucket are after the batches ``before`` one; None for an emptied bucket."""
        # Appending no rows makes the list on first use and leaves an existing one as it is.
        spark.createDataFrame([], _VERSIONS).write.mode("append").parquet(f"{self.folder}/versions")
        versions = spark.read.schema(_VERSIONS).parquet(f"{self.folder}/versions")
        if before is not None:
            versions = versions.where(F.col("batch_id") < before)
        latest = versions.groupBy("bucket").agg(F.max(F.struct("batch_id", "location")).alias("last"))
        return {row["bucket"]: row["last"]["location"] for row in latest.collect()}

    def _rows(self, spark: SparkSession, places: list[str | None]) -> DataFrame:
        found = [place for place in places if place]
        return spark.read.schema(self.schema).parquet(*found) if found else spark.createDataFrame([], self.schema)

    def merge(self, updates: DataFrame, batch_id: int, deleted: Column | None = None) -> list[int]:
        """Replace the rows of the keys in ``updates``, drop those flagged ``deleted``; returns the buckets written.

        ``updates`` carries the complete new value of each key that it names, as a streaming
        aggregate in update mode does.
        """
        spark = updates.sparkSession
        places = self._places(spark, batch_id)
        if batch_id and not places:
            raise LostStateError(f"{self.folder} lacks the rows of the batches before {batch_id}")
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        updates = updates.withColumn("bucket", bucket).persist()
        try:
            touched = sorted(row[0] for row in updates.select("bucket").distinct().collect())
            current = self._rows(spark, [places.get(b) for b in touched])
            renewed = updates.select(*[F.col(k).alias(f"new_{k}") for k in self.keys])
            kept = current.join(renewed, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in self.keys], "left_anti")
            live = updates if deleted is None else updates.where(~deleted)
            merged = kept.unionByName(live.select(*self.schema.names)).withColumn("bucket", bucket)
            location = f"{self.folder}/data/{uuid.uuid4().hex}"
            merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(location)
            written = spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(location)
            filled = {row[0] for row in written.select("bucket").distinct().collect()}
        finally:
            updates.unpersist()
        # A batch without updates leaves a note too, so that its successors know the table is whole.
        notes = [(batch_id, b, f"{location}/bucket={b}" if b in filled else None) for b in touched] or [(batch_id, -1, None)]
        spark.createDataFrame(notes, _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
        self.declare(spark, batch_id)
        return touched

    def declare(self, spark: SparkSession, turn: int = 0) -> None:
        """Point the view at the current files. Two names take turns, so readers always find one of them."""
        prefix = f"`{self.database}`." if self.database else ""
        files = f"{prefix}`{self.name}_files_{turn % 2}`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        spark.sql(f"DROP TABLE IF EXISTS {files}")
        spark.sql(f"CREATE TABLE {files} ({columns}, bucket int) USING parquet PARTITIONED BY (bucket) "
                  f"LOCATION {_literal(f'{self.folder}/data')}")
        places = "".join(f" PARTITION (bucket={b}) LOCATION {_literal(place)}" for b, place in self._places(spark).items() if place)
        if places:
            spark.sql(f"ALTER TABLE {files} ADD{places}")
        names = ", ".join(f"`{name}`" for name in self.schema.names)
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}`{self.name}` AS SELECT {names} FROM {files}")


def keep_table(updates: DataFrame, table: KeyedTable, deleted: Callable[[], Column] | None = None) -> None:
    """Merge what a streaming aggregate has to update into ``table`` until its input is used up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, deleted() if deleted else None)

    query = (updates.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", table.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    # A new session that finds no new input still needs the view.
    table.declare(updates.sparkSession)
