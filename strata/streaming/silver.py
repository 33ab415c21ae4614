"""The silver panel and deaths tables maintained incrementally from a stream of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import (drop_duplicate_rows, not_null_condition, rejected_rows, rename_columns,
                                    sanitize_columns)
from strata.operators.gather import gather
from strata.plans.specs import DEATHS, PANEL, DatasetSpec
from strata.session import run_folder
from strata.sources.raw import landed_schema, stream_raw


def run_silver_stream(stream: DataFrame, spec: DatasetSpec, output_path: str,
                      quarantine_path: str, checkpoint: str) -> None:
    """Two queries over the same raw stream: clean rows and quarantined rows.

    Clean rows are renamed, filtered for required values and appended to a Parquet folder
    (partitioned as the spec says) unless it has an equal row, so a repeat arriving any time
    later adds nothing. The folder itself tells which rows are known: nothing else grows with
    them, and a micro-batch that runs again after a stop adds only what it had not written.
    Each micro-batch reads the folder once, so few large ones cost less than many small ones.
    Rows missing a required value go to the quarantine folder with their reasons.
    """
    clean = rename_columns(stream, spec.renames).where(not_null_condition(spec.required))

    def add(rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy(*spec.partition_by).parquet(output_path)

    def add_new(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.schema(batch.schema).parquet(output_path).select(*[F.col(f"`{c}`") for c in batch.columns])
        if spec.neighbours:
            batch = gather(batch, spec.neighbours, batch.count())
        add(drop_duplicate_rows(batch) if known.isEmpty() else batch.subtract(known))

    # Appending no rows makes the folder on first use and leaves an existing one as it is.
    add(stream.sparkSession.createDataFrame([], clean.schema))
    writer = clean.writeStream.foreachBatch(add_new).option("checkpointLocation", f"{checkpoint}/clean")
    rejected = (rejected_rows(stream, spec).writeStream.format("parquet")
                .option("path", quarantine_path)
                .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"))
    queries = [writer.trigger(availableNow=True).start(), rejected.trigger(availableNow=True).start()]
    for q in queries:
        q.awaitTermination()


def _silver_job(spark: SparkSession, source_dir: str, spec: DatasetSpec, name: str) -> DataFrame:
    run = run_folder(spark, name)
    schema = landed_schema(spark, source_dir, spec.raw_table)
    stream = sanitize_columns(stream_raw(spark, source_dir, spec.raw_table, schema=schema))
    run_silver_stream(stream, spec, f"{run}/silver", f"{run}/quarantine", f"{run}/checkpoint")
    columns = rename_columns(spark.createDataFrame([], stream.schema), spec.renames).columns
    return spark.read.parquet(f"{run}/silver").select(*[F.col(f"`{c}`") for c in columns])


def streaming_silver_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver panel maintained from a stream of raw panel rows."""
    return _silver_job(spark, source_dir, PANEL, "streaming_silver_panel")


def streaming_silver_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver deaths table maintained from a stream of raw deaths rows."""
    return _silver_job(spark, source_dir, DEATHS, "streaming_silver_deaths")
