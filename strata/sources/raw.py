"""Declared schemas of the landed inputs, and a reader that applies them.

Declared types hold whatever a file's own say, and the Parquet scan still prunes columns and
pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.plans.specs import RAW_BANDS

PANEL_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("alcohol_per_capita_15plus", T.DoubleType()),
    T.StructField("gdp_per_capita_ppp_2017", T.DoubleType()),
    T.StructField("population_estimate", T.LongType()),
    T.StructField("continent", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("Country", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("Hemisphere", T.StringType()),
    T.StructField("HappinessScore", T.DoubleType()),
    T.StructField("HDI", T.IntegerType()),
    T.StructField("GDP_PerCapita", T.DoubleType()),
    T.StructField("Beer_PerCapita", T.IntegerType()),
    T.StructField("Spirit_PerCapita", T.IntegerType()),
    T.StructField("Wine_PerCapita", T.IntegerType()),
])

DEATHS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in
     ("registration_year", "sex", "area_code", "area_name", "icd10_code", "cause_description")]
    + [T.StructField(name, T.IntegerType()) for name in (*RAW_BANDS, "all_ages")]
)

CONTENT_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("metadataLocation", T.StringType()),
    T.StructField("snapshotId", T.LongType()),
    T.StructField("schemaId", T.IntegerType()),
    T.StructField("specId", T.IntegerType()),
    T.StructField("sortOrderId", T.IntegerType()),
])
OPERATION_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("key", T.StructType([T.StructField("elements", T.ArrayType(T.StringType()))])),
    T.StructField("content", CONTENT_TYPE),
])
COMMITS_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("branch", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("signed_off_by", T.StringType()),
    T.StructField("author_time", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("operations", T.ArrayType(OPERATION_TYPE)),
])

AREAS_SCHEMA = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

PUBLICATIONS_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("branch", T.StringType()),
    T.StructField("author_time", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
])

RAW_SCHEMAS = {
    "consumption_panel": PANEL_SCHEMA,
    "happiness_snapshot": SNAPSHOT_SCHEMA,
    "specific_deaths": DEATHS_SCHEMA,
    "catalog_commits": COMMITS_SCHEMA,
    "registration_areas": AREAS_SCHEMA,
    "publish_log": PUBLICATIONS_SCHEMA,
}


class MissingColumnError(ValueError):
    """A landed table lacks columns that its schema declares."""


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def landed_schema(spark: SparkSession, source_dir: str, table: str) -> T.StructType:
    """Schema of a landed table: its declared columns, then the others with the types they have in the files.

    A declared column that the files lack is an error, as it would read as nulls otherwise.
    """
    path, declared = raw_path(source_dir, table), RAW_SCHEMAS[table]
    found = {field.name.lower(): field for field in spark.read.parquet(path).schema}
    known = {name.lower() for name in declared.names}
    missing = [name for name in declared.names if name.lower() not in found]
    if missing:
        raise MissingColumnError(f"{path} lacks {', '.join(missing)}")
    return T.StructType([*declared.fields, *[field for name, field in found.items() if name not in known]])


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one landed table from ``source_dir``, with all columns of :func:`landed_schema`."""
    return spark.read.schema(landed_schema(spark, source_dir, table)).parquet(raw_path(source_dir, table))


def stream_raw(spark: SparkSession, source_dir: str, table: str,
               max_files_per_trigger: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed table, a file or a folder of part files, as a stream in arrival order.

    It has the declared columns, or those of ``schema``.
    """
    reader = spark.readStream.schema(schema or RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a folder or a pattern, but no single file; the brackets make a pattern
    # that only this table's path fits.
    return reader.parquet(raw_path(source_dir, f"[{table[0]}]{table[1:]}"))
