"""Rejection of documents with little content of their own, by DataFrame functions only.

Two kinds of rules apply. Some look at a text alone: its length in words, and how many of its
words lie in repeated three-word windows. Others need the whole corpus: a line found in many
different texts of one host is page furniture, and a document that consists mostly of such
lines has nothing left without them. The first text with a line keeps it, so of an article with
many near copies one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import as_rows, columns_of, read_table, stored, stored_alone
from strata.llm.text_columns import lines, stripped, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is furniture if at least so many different texts of a host have it, however large the host.
FURNITURE_TEXTS = 20
MAX_FURNITURE_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, from the word ``hashes`` of each text, which go.

    It counts the words in three-word windows that occur twice or more in the text. Most texts
    have none, which a count of distinct window hashes tells. In the others, sorted hashes put
    equal windows side by side. Of the repeated windows, in order of start, each covers three
    words or as many as there are to the next one.
    """
    docs = docs.withColumn("hashes", F.when(F.size("hashes") >= 3, F.transform(
        F.slice("hashes", F.lit(1), F.size("hashes") - 2),
        lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))))
    docs = docs.withColumn("hashes", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))

    def same(i: Column, j: Column) -> Column:
        return F.coalesce(F.get("hashes", i)["h"] == F.get("hashes", j)["h"], F.lit(False))

    docs = docs.withColumn("hashes", F.sort_array(F.transform(
        F.filter("hashes", lambda w, i: same(i, i + 1) | (same(i, F.greatest(i - 1, F.lit(0))) & (i > 0))),
        lambda w: w["at"])))
    covered = F.aggregate(
        F.transform("hashes", lambda at, i: F.least(F.coalesce(F.get("hashes", i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("hashes")


def text_statistics(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``host``, ``text_key`` and the counts that the rules need, one row per document.

    The ``others`` are columns of ``docs`` to keep beside them.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *others, "doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), words(text).alias("words"),
        F.filter(lines(text), lambda line: stripped(line) != "").alias("lines"))
    # The texts end here; from now on rows hold only counts, hashes and what was asked for.
    return _with_repeated_words(split.select(
        *others, "doc_id", "host", "text_key", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(F.xxhash64(stripped(x)).alias("key"),
                                                F.length(x).alias("chars"))).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")))


def _furniture_chars(statistics: DataFrame) -> DataFrame:
    """``n_furniture_chars`` of each text (``host``, ``text_key``) that has any.

    Copies of a text count once, so that a document is not rejected for having been copied.
    """
    texts = statistics.groupBy("host", "text_key").agg(F.first("lines").alias("lines"), F.min("doc_id").alias("doc_id"))
    texts = stored(texts, "host_texts")
    furniture = stored(texts.select("host", "doc_id", "text_key", F.explode(F.array_distinct("lines.key")).alias("key"))
                       .groupBy("host", "key").agg(F.count(F.lit(1)).alias("texts"),
                                                   F.min(F.struct("doc_id", "text_key")).alias("first"))
                       .where(F.col("texts") >= FURNITURE_TEXTS).select("host", "key", "first.text_key"), "furniture_lines")
    return (texts.select("host", "text_key", F.explode("lines").alias("line"))
            .select("host", "text_key", F.col("line.key").alias("key"), F.col("line.chars").alias("chars"))
            .join(furniture.withColumnRenamed("text_key", "first"), ["host", "key"])
            .where(F.col("text_key") != F.col("first"))
            .groupBy("host", "text_key").agg(F.sum("chars").alias("n_furniture_chars")))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document of ``docs(doc_id, text, source)``.

    ``base_failed`` holds for fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept`` is false then, and for a document of which more than half the
    characters stand in furniture lines of its host (``source``) that an earlier text has. A null text has no words and
    fails; a null source is a host of its own. Repeated rows are judged alike. Other columns
    are ignored.
    """
    return _judged(stored(text_statistics(docs), "text_statistics"))


def _fails_alone() -> Column:
    """Whether a text is rejected for what it is by itself, from its statistics."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))


def _judged(statistics: DataFrame) -> DataFrame:
    """What :func:`judge_quality` returns, from stored statistics."""
    failed = _fails_alone()
    furniture = F.coalesce("n_furniture_chars", F.lit(0).cast("long"))
    line_chars = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda total, n: total + n)
    return (statistics.withColumn("line_chars", line_chars).drop("lines").join(stored(_furniture_chars(statistics), "furniture_words"), ["host", "text_key"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (furniture * 100 <= F.col("line_chars") * MAX_FURNITURE_PERCENT)).alias("kept"),
                    furniture.alias("n_furniture_chars"), "text_key"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs``, with all its columns, less the documents that :func:`judge_quality` rejects.

    Most of these fail alone. The documents are stored beside their statistics, which tell; only the
    few rejected for page furniture are looked up in a list.
    """
    rows = as_rows(docs).select("doc", "doc.doc_id", "doc.text", "doc.source")
    statistics = stored(text_statistics(rows, "doc"), "documents_with_statistics")
    rejected = stored_alone(
        lambda: _judged(statistics.drop("doc")).where(~F.col("kept") & ~F.col("base_failed"))
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct(), "rejected")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return statistics.where(~_fails_alone()).join(rejected, same, "left_anti").select(columns_of(docs))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, source_dir, "documents")).drop("text_key")
