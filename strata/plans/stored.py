"""Silver tables that are built once and read again for as long as their input files stay the same.

Analyses of a few columns would otherwise repeat the cleaning of whole rows each time. A log
beside the tables says which state of which files each build came from.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import __version__
from strata.plans.medallion import silver_frame
from strata.plans.specs import DatasetSpec
from strata.session import lake_root
from strata.sources.raw import raw_path
from strata.sources.tables import append_table, open_log

BUILD_LOG_TABLE = "stored_builds"
BUILD_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("inputs", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("built_at", T.TimestampType()),
    T.StructField("location", T.StringType()),
])


def input_state(spark: SparkSession, path: str) -> str:
    """A text that changes with the name, size or time of change of any file under ``path``.

    Files are listed, not opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(file)).first()
    return f"{count}:{total}"


def stored_silver(spark: SparkSession, source_dir: str, spec: DatasetSpec, root: str | None = None) -> DataFrame:
    """The silver table of ``source_dir``, from an earlier build if its files are still the same.

    A changed, added or removed input file, another release of this library or a build whose
    files are gone leads to a new build. Earlier ones stay for their readers.
    """
    inputs = input_state(spark, raw_path(source_dir, spec.raw_table))
    log = open_log(spark, BUILD_LOG_SCHEMA, BUILD_LOG_TABLE, root)
    same = ((F.col("table_name") == spec.silver_table) & (F.col("inputs") == inputs)
            & (F.col("version") == __version__))
    last = log.where(same).agg(F.max_by("location", "built_at")).first()[0]
    if last:
        try:
            return spark.read.parquet(last)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    location = f"{(root or lake_root(spark)).rstrip('/')}/{BUILD_LOG_TABLE}/{spec.silver_table}/{uuid.uuid4().hex}"
    silver_frame(spark, source_dir, spec).write.parquet(location)
    built = (spec.silver_table, inputs, __version__, dt.datetime.now(dt.timezone.utc), location)
    append_table(spark.createDataFrame([built], BUILD_LOG_SCHEMA), BUILD_LOG_TABLE, root)
    return spark.read.parquet(location)
