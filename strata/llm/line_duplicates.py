"""Removal of lines that many documents share, by DataFrame functions only.

Only hashes of lines are shuffled. They are range-partitioned by line, document and position,
so a very frequent line spreads over several tasks, and each task reads a document's
occurrences one after the other. What comes back for each document is a bitmap of the lines
to keep: one number for every 64 lines that lose any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import as_rows, columns_of, read_table, stored, stored_alone
from strata.llm.text_columns import lines, lower_ascii, stripped

MIN_DOCUMENTS = 10


def kept_line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """For each of ``docs(doc_id, text)`` that loses lines, a map of bitmaps of those it keeps.

    Entry ``i`` of ``keep`` covers lines ``64 * i`` to ``64 * i + 63``; no entry means that
    all stay. ``text_key`` tells rows with the same ``doc_id`` apart.
    """
    keys = F.transform(lines(lower_ascii(F.coalesce("text", F.lit("")))), stripped)
    found = (docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), keys.alias("keys"))
             .select("doc_id", "text_key", F.posexplode("keys").alias("at", "line"))
             .where("line != ''").withColumn("line", F.xxhash64("line")))
    found = stored(found, "lines")
    ordered = (found.repartitionByRange("line", "doc_id", "text_key")
               .sortWithinPartitions("line", "doc_id", "text_key", "at"))
    in_document = ordered.groupBy("line", "doc_id", "text_key").agg(F.min("at").alias("at"))
    frequent = (in_document.groupBy("line")
                .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "text_key", "at")).alias("first"))
                .where(F.col("documents") >= min_documents))
    dropped = found.join(stored(frequent.select("line", "first"), "frequent_lines"), "line")
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "text_key", "at").eqNullSafe(F.col("first")))
    bit = F.expr("shiftleft(1L, cast(at % 64 as int))")
    return (dropped.groupBy("doc_id", "text_key", F.expr("cast(at div 64 as int)").alias("word"))
            .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """``docs``, with all its columns, without the lines found in ``min_documents`` or more.

    Lines are compared without white space at their ends and with A-Z in lower case; blank
    lines always stay. With ``keep_first``, the first occurrence of a line in the corpus stays,
    by ``doc_id`` and position. A null text becomes one empty line. Rows equal in ``doc_id`` and
    text count as one document. Adds ``n_lines`` and ``n_dropped``; a column of such a name
    that was there is replaced.
    """
    bitmaps = stored_alone(lambda: kept_line_bitmaps(docs, min_documents, keep_first), "line_bitmaps")
    text = F.coalesce("doc.text", F.lit(""))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_key"))

    def stays(line: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("keep", F.floor(i / 64).cast("int")), F.lit(-1))
        return F.call_function("getbit", bits, i % 64) == 1

    split = as_rows(docs).join(bitmaps, same, "left").select("doc", "keep", lines(text).alias("lines"))
    split = split.withColumn("kept", F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)))
    columns = [F.array_join("kept", "\n").alias("text") if name == "text" else column
               for name, column in zip(docs.columns, columns_of(docs)) if name not in ("n_lines", "n_dropped")]
    return split.select(*columns, F.size("lines").cast("long").alias("n_lines"),
                        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def documents_without_frequent_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts and a digest of every document without lines that ten or more share."""
    cleaned = drop_frequent_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
