"""Data-quality audits and corrected dimensions over the silver layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.casts import lenient_int
from strata.operators.clean import rejected_rows as rejected_rows_of
from strata.operators.model import as_int
from strata.plans.medallion import (SILVER_DEATHS_CTE, SILVER_PANEL_CTE, SILVER_SNAPSHOT_CTE,
                                    silver_frame)
from strata.plans.publish import GOLD_CTES, gold_from_raw
from strata.plans.specs import DATASETS, DEATHS, PANEL, SNAPSHOT, SNAPSHOT_YEAR
from strata.sources.raw import read_raw
from strata.sources.tables import replace_table

QUARANTINE_TABLE = "quarantine_rejected_rows"

_SILVER_QUERY_NAMES = {PANEL.key: "silver_panel", SNAPSHOT.key: "silver_snapshot",
                       DEATHS.key: "silver_deaths"}


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by two or more rows of each silver table, with the row count."""
    parts = []
    for spec in (PANEL, SNAPSHOT, DEATHS):
        silver = silver_frame(spark, source_dir, spec)
        counted = (silver.groupBy(*spec.natural_key).agg(F.count(F.lit(1)).alias("rows"))
                   .where(F.col("rows") >= 2))
        parts.append(counted.select(
            F.lit(_SILVER_QUERY_NAMES[spec.key]).alias("table_name"),
            F.array(*[F.col(c).cast("string") for c in spec.natural_key]).alias("key_values"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country names found on only one side of the silver snapshot and panel."""
    snap = silver_frame(spark, source_dir, SNAPSHOT).select("country_name").distinct()
    panel = silver_frame(spark, source_dir, PANEL).select("country_name").distinct()
    snapshot_only = snap.join(panel, "country_name", "left_anti").select(
        F.lit("snapshot_only").alias("side"), "country_name")
    panel_only = panel.join(snap, "country_name", "left_anti").select(
        F.lit("panel_only").alias("side"), "country_name")
    return snapshot_only.unionByName(panel_only)


#: Which column of each gold fact refers to which dimension's column of the same name.
REFERENCES = (
    ("gold_fact_alcohol_consumption_gdp", "country_code", "gold_dim_country"),
    ("gold_fact_alcohol_consumption_gdp", "year", "gold_dim_year"),
    ("gold_fact_happiness_alcohol_consumption", "country_code", "gold_dim_country"),
    ("gold_fact_happiness_alcohol_consumption", "year", "gold_dim_year"),
    ("gold_fact_alcohol_specific_deaths", "year", "gold_dim_year"),
    ("gold_fact_alcohol_specific_deaths", "cause_of_death_description", "gold_dim_death_cause"),
)


def reference_counts(fact: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """How many rows of ``fact`` find no, one or several rows of ``dimension`` by ``column``: one row.

    Both sides are counted by key before they meet, so a key moves as one row however often it
    occurs. A text key is read as a number where the dimension has numbers, and matches nothing if
    it is none. ``null_keys``, ``unmatched``, ``matched_once`` and ``matched_many`` add up to ``fact_rows``.
    """
    numeric = not isinstance(dimension.schema[column].dataType, T.StringType)
    keys = fact.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = keys.select(F.col(column).isNull().alias("is_null"), "rows",
                       (as_int(keys, column) if numeric else F.col(column)).alias("key"))
    found = dimension.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("matches"))

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")

    matches = F.coalesce("matches", F.lit(0))
    return keys.join(found, "key", "left").agg(
        rows(F.lit(True)).alias("fact_rows"), rows(F.col("is_null")).alias("null_keys"),
        rows(~F.col("is_null") & (matches == 0)).alias("unmatched"), rows(matches == 1).alias("matched_once"),
        rows(matches > 1).alias("matched_many"))


def star_schema_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the rows of each gold fact find exactly one row in every dimension they refer to."""
    gold = gold_from_raw(spark, source_dir)
    parts = [reference_counts(gold[fact], column, gold[dimension])
             .select(F.lit(fact).alias("fact_table"), F.lit(column).alias("column_name"),
                     F.lit(dimension).alias("dim_table"), "*") for fact, column, dimension in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def dim_country_one_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per country code: its latest name and latest known continent."""
    silver = silver_frame(spark, source_dir, PANEL).where(F.col("country_code").isNotNull())
    latest = silver.groupBy("country_code").agg(
        F.max(F.struct("year", "country_name")).alias("__name"),
        F.max(F.when(F.col("continent").isNotNull(), F.struct("year", "continent"))).alias("__cont"))
    return latest.select("country_code", F.col("__name.country_name").alias("country_name"),
                         F.col("__cont.continent").alias("continent"))


def dim_year_all_facts(spark: SparkSession, source_dir: str,
                       snapshot_year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Every year any fact refers to: panel years, the snapshot date and deaths years."""
    panel_years = silver_frame(spark, source_dir, PANEL).select(F.col("year").cast("int").alias("year"))
    deaths_years = (silver_frame(spark, source_dir, DEATHS).select("year").distinct()
                    .select(lenient_int("year").alias("year")))
    snapshot = spark.range(1).select(F.lit(snapshot_year).cast("int").alias("year"))
    return (panel_years.unionByName(deaths_years).unionByName(snapshot)
            .where(F.col("year").isNotNull()).distinct())


def build_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [rejected_rows_of(read_raw(spark, source_dir, spec.raw_table), spec) for spec in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_rows(spark: SparkSession, source_dir: str, root: str | None = None,
                  database: str | None = None) -> DataFrame:
    """Raw rows silver cleaning drops for missing values, written to a quarantine table."""
    return replace_table(build_rejected_rows(spark, source_dir), QUARANTINE_TABLE, root,
                         database=database)


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed tables.

DUPLICATE_KEY_AUDIT_SQL = f"""WITH {SILVER_PANEL_CTE}, {SILVER_SNAPSHOT_CTE}, {SILVER_DEATHS_CTE}
SELECT 'silver_panel' AS table_name, [country_name, CAST(year AS VARCHAR)] AS key_values,
       CAST(count(*) AS BIGINT) AS rows
FROM silver_panel GROUP BY country_name, year HAVING count(*) >= 2
UNION ALL
SELECT 'silver_snapshot', [country_name], CAST(count(*) AS BIGINT)
FROM silver_snapshot GROUP BY country_name HAVING count(*) >= 2
UNION ALL
SELECT 'silver_deaths', [year, sex, area_code, icd_10_code], CAST(count(*) AS BIGINT)
FROM silver_deaths GROUP BY year, sex, area_code, icd_10_code HAVING count(*) >= 2"""

ORPHAN_KEY_AUDIT_SQL = f"""WITH {SILVER_PANEL_CTE}, {SILVER_SNAPSHOT_CTE}
SELECT 'snapshot_only' AS side, country_name FROM
  (SELECT country_name FROM silver_snapshot EXCEPT SELECT country_name FROM silver_panel) a
UNION ALL
SELECT 'panel_only' AS side, country_name FROM
  (SELECT country_name FROM silver_panel EXCEPT SELECT country_name FROM silver_snapshot) b"""

DIM_COUNTRY_ONE_ROW_SQL = f"""WITH {SILVER_PANEL_CTE},
codes AS (SELECT DISTINCT country_code FROM silver_panel WHERE country_code IS NOT NULL),
names AS (SELECT country_code, country_name FROM (
  SELECT country_code, country_name, row_number() OVER (
    PARTITION BY country_code ORDER BY year DESC NULLS LAST, country_name DESC) AS rn
  FROM silver_panel WHERE country_code IS NOT NULL) t WHERE rn = 1),
conts AS (SELECT country_code, continent FROM (
  SELECT country_code, continent, row_number() OVER (
    PARTITION BY country_code ORDER BY year DESC NULLS LAST, continent DESC) AS rn
  FROM silver_panel WHERE country_code IS NOT NULL AND continent IS NOT NULL) t WHERE rn = 1)
SELECT c.country_code, n.country_name, k.continent FROM codes c
JOIN names n ON n.country_code = c.country_code
LEFT JOIN conts k ON k.country_code = c.country_code"""

DIM_YEAR_ALL_FACTS_SQL = f"""WITH {SILVER_PANEL_CTE}, {SILVER_DEATHS_CTE}
SELECT DISTINCT year FROM (
  SELECT CAST(year AS INTEGER) AS year FROM silver_panel
  UNION ALL SELECT CAST({SNAPSHOT_YEAR} AS INTEGER)
  UNION ALL SELECT TRY_CAST(trunc(TRY_CAST(trim(year, ' \t\n\r') AS DOUBLE)) AS INTEGER) FROM silver_deaths
) t WHERE year IS NOT NULL"""

_YEAR_AS_INT = "TRY_CAST(trunc(TRY_CAST(trim(CAST(year AS VARCHAR), ' \t\n\r') AS DOUBLE)) AS INTEGER)"
STAR_SCHEMA_INTEGRITY_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{fact}' AS fact_table, '{column}' AS column_name, '{dimension}' AS dim_table,
       CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(*) FILTER ({column} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER ({column} IS NOT NULL AND n = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (n = 1) AS BIGINT) AS matched_once, CAST(count(*) FILTER (n > 1) AS BIGINT) AS matched_many
FROM (SELECT f.{column}, coalesce(d.n, 0) AS n FROM {fact} f
      LEFT JOIN (SELECT {column} AS k, count(*) AS n FROM {dimension} GROUP BY ALL) d
      ON d.k = {_YEAR_AS_INT if column == "year" else column})"""
    for fact, column, dimension in REFERENCES)
