"""Reading the corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_folder

#: Folders that :func:`stored` made within the innermost running :func:`stored_alone`.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder of part files) of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread files that survive the loss of any executor.
    """
    folder = run_folder(df.sparkSession, purpose)
    if (made := _on_the_way.get()) is not None:
        made.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_alone(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store what ``build`` returns, then delete the tables that it stored on its way there.

    Tables stored before the call stay. If ``build`` fails, its tables stay too.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        result = build()
    finally:
        _on_the_way.reset(outer)
    result = stored(result, purpose)
    spark = result.sparkSession
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result


def as_rows(df: DataFrame) -> DataFrame:
    """``df`` with each row as one struct, ``doc``, so that its columns can't clash with new ones."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc"))


def columns_of(df: DataFrame, *without: str) -> list[Column]:
    """The columns of ``df`` again, from the struct that :func:`as_rows` made."""
    return [F.col("doc").getField(c).alias(c) for c in df.columns if c not in without]
