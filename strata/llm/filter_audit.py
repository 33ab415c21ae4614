"""What each filter of a chain removes in any order, and which share of the removals is its own.

Documents are first counted by the set of filters that they fail. From these few counts follows
how many documents any coalition of filters removes. That is a cooperative game, and its
Hart-Mas-Colell potential is computed by recursion over the coalitions: a filter's Shapley value
is the potential of all filters less that of all others. What a filter removes at some step of
some order is the difference between two coalitions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored
from strata.llm.text_columns import words

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_UPPER_PERCENT = 2
SYMBOLS = "[#$%&*|]"


def failed_filters(docs: DataFrame) -> DataFrame:
    """For each of ``docs(doc_id, text, source)`` the set of filters that it fails, as bits of ``failed``.

    In order: under 200 words; under half of them distinct; over 2 % of the characters in A-Z; a
    symbol of ``#$%&*|``; the same text as a document of a smaller ``doc_id``. A null text is
    empty. A row without ``doc_id`` comes after all others. Copies with the least ``doc_id`` of
    their text pass, also if that is repeated. ``part`` is the source, empty for a null one.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"),
        F.length(text).cast("long").alias("chars"), F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("upper"),
        text.rlike(SYMBOLS).alias("symbols"), words(text).alias("words"))
    counted = split.select("doc_id", "part", "text_key", "chars", "upper", "symbols", F.size("words").alias("n_words"),
                           F.size(F.array_distinct("words")).alias("n_distinct"))
    failures = [F.col("n_words") < MIN_WORDS, F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT,
                F.col("upper") * 100 > F.col("chars") * MAX_UPPER_PERCENT, F.col("symbols")]
    own = stored(counted.select("doc_id", "part", "text_key", _bits(failures).alias("own")), "failed_filters")
    first = own.groupBy("text_key").agg(F.min("doc_id").alias("first_id")).withColumn("is_first", F.lit(True))
    # Joined by text and id together, so the copies of one text spread over all tasks.
    same = (own["text_key"] == first["text_key"]) & own["doc_id"].eqNullSafe(first["first_id"])
    repeated = F.when(F.col("is_first"), 0).otherwise(1 << len(failures))
    return own.join(first, same, "left").select("doc_id", "part", F.col("own").bitwiseOR(repeated).alias("failed"))


def _bits(conditions: list[Column]) -> Column:
    return sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)), F.lit(0))


def removal_potentials(removed: Column, players: int) -> Column:
    """Potential of every coalition, times the number of orders, from what each removes.

    Coalitions are numbered by their bits, so those without one player come before the whole.
    """
    def potential(earlier: Column, coalition: Column) -> Column:
        without = [F.when(coalition.bitwiseAND(1 << i) != 0, F.get(earlier, coalition - (1 << i))).otherwise(0)
                   for i in range(players)]
        total = sum(without, F.get(removed, coalition) * factorial(players))
        return F.concat(earlier, F.array(F.call_function("div", total, F.bit_count(coalition))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << players) - 1)), F.array(F.lit(0).cast("long")), potential)


def audit_filters(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every step of every order, for each ``part`` of ``judged``.

    ``judged`` has one row per document: ``part``, ``failed`` (bit ``i`` for the filter named by
    letter ``i`` of ``filters``) and the flags ``good`` and ``toxic``, where null means no. Returns
    ``part``, ``filter_order``, ``step`` and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``, the filter's removals
    summed over all orders. No documents give no rows.
    """
    everyone = (1 << len(filters)) - 1
    counts = judged.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def removed_by_coalition(measure: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(coalition) != 0, F.col(measure)).otherwise(0))
                         for coalition in range(everyone + 1)])

    game = counts.groupBy("part").agg(F.sum("all").alias("documents"), *[
        removed_by_coalition(measure).alias(measure) for measure in ("all", "good", "toxic")])
    game = game.withColumn("potential", removal_potentials(F.col("all"), len(filters)))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (game.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))

    def members(text: Column) -> Column:
        return _bits([F.contains(text, F.lit(name)) for name in filters])

    steps = (steps.withColumn("before", members(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
             .withColumn("own", members(F.substring("filter_order", F.col("step"), F.lit(1)))))

    def of(measure: str) -> Callable[[Column], Column]:
        return lambda coalition: F.get(F.col(measure), coalition)

    before, own = F.col("before"), F.col("own")
    removes = of("all")

    def added(measure: str) -> Column:
        return of(measure)(before + own) - of(measure)(before)

    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - removes(before + own)).alias("kept"),
        added("all").alias("removed"), (removes(own) - added("all")).alias("redundant"),
        (removes(F.lit(everyone)) - removes(everyone - own)).alias("unique_fails"),
        added("good").alias("good_lost"), added("toxic").alias("toxic_lost"),
        (of("potential")(F.lit(everyone)) - of("potential")(everyone - own)).alias("shapley"))


def with_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """``judged`` with the flags ``good`` and ``toxic``; a repeated label holds if any row has it."""
    flags = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(flags, "doc_id", "left")


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interaction of the five filters on all documents, for each source."""
    judged = failed_filters(read_table(spark, source_dir, "documents"))
    return audit_filters(with_labels(judged, read_table(spark, source_dir, "labels")))
