"""Approximate string matching by edit distance without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _delete_each(text: Column, start: Column | None = None) -> Column:
    """Array of ``text`` with one character removed, for every position from ``start``."""
    length = F.length(text)
    first = start if start is not None else F.lit(1)
    positions = F.when(length >= first, F.sequence(first, length)).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda i: F.struct(
        i.alias("pos"), F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, length)).alias("text")))


def deletion_variants(df: DataFrame, key: str, text: str, max_deletions: int = 2) -> DataFrame:
    """``(key, variant)`` for every string obtained by deleting up to two characters.

    Two strings within Levenshtein distance ``d <= max_deletions`` always share a
    variant, so an equi-join on variants finds every such pair (no false negatives);
    candidates are then checked with the exact distance. All variants of a string are
    built in one array expression and exploded once.
    """
    if max_deletions not in (0, 1, 2):
        raise ValueError("max_deletions must be 0, 1 or 2")
    source = F.col(text)
    variants = F.array(source)
    if max_deletions >= 1:
        ones = _delete_each(source)
        variants = F.concat(variants, F.transform(ones, lambda d: d["text"]))
        if max_deletions == 2:
            # Deleting position j >= i from the once-shortened text enumerates each pair once.
            twos = F.flatten(F.transform(ones, lambda d: F.transform(
                _delete_each(d["text"], d["pos"]), lambda e: e["text"])))
            variants = F.concat(variants, twos)
    return df.select(F.col(key).alias("key"), F.explode(F.array_distinct(variants)).alias("variant"))


def edit_distance_pairs(left: DataFrame, right: DataFrame, key: str, text: str,
                        max_distance: int = 2) -> DataFrame:
    """Pairs ``(left_key, right_key, distance)`` with ``0 < distance <= max_distance``.

    ``left`` and ``right`` each hold distinct ``(key, text)`` rows. Distance is counted in
    Unicode code points on ``text``.
    """
    # Strings whose lengths differ by more than max_distance cannot match: keep only right
    # rows whose length is within reach of some left length (one row per length).
    reach = (left.select(F.length(text).alias("__len")).distinct()
             .select(F.explode(F.sequence(F.col("__len") - max_distance,
                                          F.col("__len") + max_distance)).alias("__len")).distinct())
    right = right.join(reach, F.length(right[text]) == reach["__len"], "left_semi")
    lv = deletion_variants(left, key, text, max_distance).withColumnRenamed("key", "left_key")
    rv = deletion_variants(right, key, text, max_distance).withColumnRenamed("key", "right_key")
    candidates = lv.join(rv, "variant").select("left_key", "right_key").distinct()
    texts_l = left.select(F.col(key).alias("left_key"), F.col(text).alias("left_text"))
    texts_r = right.select(F.col(key).alias("right_key"), F.col(text).alias("right_text"))
    scored = (candidates.join(texts_l, "left_key").join(texts_r, "right_key")
              .withColumn("distance", F.levenshtein("left_text", "right_text", max_distance)))
    return (scored.where((F.col("distance") > 0) & (F.col("distance") <= max_distance))
            .select("left_key", "right_key", "distance"))
