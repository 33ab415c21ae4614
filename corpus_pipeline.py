"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, line_duplicates, near_duplicates, packing, quality
from strata.llm.tables import read_table, stored_alone
from strata.llm.text_columns import words


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null, empty and short texts go, copies stay."""
    return quality.keep_good_documents(docs)


def without_frequent_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that ten or more share; such a line stays only where it first occurs.

    A document that loses lines and has fewer than ``quality.MIN_WORDS`` words left goes. One that
    loses none stays as it is, also if it is null or empty.
    """
    cleaned = line_duplicates.drop_frequent_lines(docs, keep_first=True)
    depleted = (F.col("n_dropped") > 0) & (F.size(words(F.col("text"))) < quality.MIN_WORDS)
    return (cleaned.where(~depleted)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words; texts without words stay."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that cover no benchmark item; null and empty texts cover none."""
    return decontamination.without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in sequences of 1024 tokens; repeated rows each get one."""
    return packing.pack_with_ids(docs, packing.read_ranks())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_frequent_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored_alone(partial(stage, spark, docs, source_dir), name.replace(" ", "_"))
    return docs
