"""Allow and block rules for URLs, as a sorted sweep over reversed host names.

With its labels reversed, a host stands right before all of its subdomains: ``example.org``
becomes ``org.example.``, the start of ``org.example.blog.``. So a rule covers an interval of
keys, and intervals are nested or apart. URLs and rules are dealt by ranges of keys and
sorted. One pass over each range then keeps a stack of the rules that are open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.main_text import host_of
from strata.llm.tables import read_table

#: Page rules: verdict, host (with its subdomains) and start of the path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
NO_RULE = "allow"


def path_of(url: Column) -> Column:
    """The part after the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


class _OpenRules:
    """A stack of nested host intervals, each with its rules by start of path."""

    def __init__(self):
        self.levels: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.levels and not key.startswith(self.levels[-1][0]):
            self.levels.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.levels or self.levels[-1][0] != key:
            self.levels.append((key, {}))
        # Of the same rule with both verdicts, block counts.
        self.levels[-1][1][path] = max(self.levels[-1][1].get(path, ("", "")), (verdict, rule))

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best, size = (None, None), -1
        for key, rules in reversed(self.levels):  # of equally long rules, the longer host counts
            for end in sorted({len(start) for start in rules if len(start) <= len(path)}, reverse=True):
                if path[:end] in rules:
                    if len(key) + end > size:
                        best, size = rules[path[:end]][::-1], len(key) + end
                    break
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = NO_RULE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every ``pages(page_id, url)``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule fits URLs of its host
    and all subdomains whose path starts with its own; the longest fitting one decides. Where
    none fits, ``rule`` is null and ``verdict`` is ``default``. A null URL, or one without
    ``://``, has an empty host and path and fits no rule; rules with a null part or without host
    are void. Repeated rows are judged alike. Other columns are ignored.
    """
    host = host_of(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path_of(F.col("url")).alias("path"), _key(host).alias("key"))
    rules = (rules.where("verdict is not null and path is not null and host != ''")
             .select("verdict", F.lower("host").alias("host"), "path").distinct())
    rules = rules.withColumn("key", _key(F.col("host")))

    # The hash lets a very frequent host spread over several ranges.
    urls = urls.withColumn("spread", F.xxhash64("page_id", "path"))
    marks = _marks(urls)

    def deal_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column("key").to_pylist(), batch.column("spread").to_pylist())
            yield _with_part(batch, [max(0, bisect_right(marks, place) - 1) for place in places])

    def deal_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each rule goes to every range that its interval meets."""
        for batch in batches:
            rows, parts = [], []
            for row, key in enumerate(batch.column("key").to_pylist()):
                first = max(0, bisect_left(marks, (key,)) - 1)
                last = bisect_left(marks, (key + chr(0x10FFFF),))
                rows += [row] * (max(last, first + 1) - first)
                parts += range(first, max(last, first + 1))
            yield _with_part(batch.take(pa.array(rows, pa.int64())), parts)

    columns = "page_id long, key string, spread long, host string, path string, verdict string"
    urls = urls.select(F.col("page_id").cast("long"), "key", "spread", "host", "path", F.lit(None).cast("string").alias("verdict"))
    rules = rules.select(F.lit(None).cast("long").alias("page_id"), "key", F.lit(0).cast("long").alias("spread"),
                         "host", "path", "verdict")
    dealt = (urls.mapInArrow(deal_urls, f"{columns}, part int")
             .unionByName(rules.mapInArrow(deal_rules, f"{columns}, part int")))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_rules = None, _OpenRules()
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, open_rules = row["part"], _OpenRules()
                if row["verdict"] is not None:
                    open_rules.add(row["key"], row["path"], row["host"] + row["path"], row["verdict"])
                    continue
                open_rules.move_to(row["key"])
                rule, verdict = open_rules.longest(row["path"])
                found.append((row["page_id"], row["host"], row["path"], rule, verdict or default))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate([pa.int64()] + [pa.string()] * 4)],
                names=["page_id", "host", "path", "rule", "verdict"])

    return (dealt.repartition("part").sortWithinPartitions("part", "key", F.col("verdict").isNull())
            .mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string"))


def _marks(urls: DataFrame) -> list[tuple[str, int]]:
    """Where each of Spark's own ranges of keys begins: one place per task."""
    ranges = urls.select("key", "spread").repartitionByRange("key", "spread")
    firsts = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct("key", "spread")).alias("first"))
    return sorted((row.first.key, row.first.spread) for row in firsts.select("first").collect())


def _with_part(batch: pa.RecordBatch, parts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.int32())], names=[*batch.schema.names, "part"])


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the page rules on every page's URL."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)
