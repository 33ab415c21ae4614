"""The bronze, silver and gold jobs of the alcohol lakehouse.

Each ``build_*`` function maps DataFrames to a DataFrame and can be reused on any data of
the same shape. Each job function takes ``(spark, source_dir)``, where ``source_dir``
holds the landed Parquet inputs, writes the table its layer calls for (replacing the old
one) and returns the table as read back.

The ``*_SQL`` constants state the same results in plain SQL over the landed tables, as a
cross-check that runs in another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import conform, sanitize_columns
from strata.operators.model import as_int, dimension, lookup_values, repeat_per_match
from strata.plans.specs import (BANDS, DEATHS, DIM_COUNTRY_COLUMNS, FACT_CONSUMPTION_COLUMNS,
                                FACT_DEATHS_COLUMNS, FACT_HAPPINESS_COLUMNS, PANEL, RAW_BANDS,
                                SNAPSHOT, SNAPSHOT_YEAR, DatasetSpec)
from strata.sources.raw import read_raw
from strata.sources.tables import layer_inventory, replace_table

# ---------------------------------------------------------------------------------------
# Builders


def build_bronze(raw: DataFrame) -> DataFrame:
    """Bronze: the landed rows untouched, column names made safe for storage."""
    return sanitize_columns(raw)


def build_silver(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Silver: business names, required values present, exact repeats removed."""
    return conform(bronze, spec)


def build_fact_consumption(silver_panel: DataFrame, silver_snapshot: DataFrame) -> DataFrame:
    """Country-year consumption fact.

    Each panel row is repeated once per snapshot row of the same country name (at least
    once); the snapshot contributes only that multiplicity.
    """
    repeated = repeat_per_match(silver_panel, silver_snapshot.select("country_name"), "country_name")
    return repeated.select("country_code", as_int(repeated, "year").alias("year"),
                           *FACT_CONSUMPTION_COLUMNS[2:])


def build_fact_happiness(silver_snapshot: DataFrame, silver_panel: DataFrame,
                         year: int = SNAPSHOT_YEAR, distinct_lookup: bool = False) -> DataFrame:
    """Happiness fact dated ``year``, country codes looked up in the panel by exact name.

    Without ``distinct_lookup`` a snapshot row repeats once per matching panel row; with
    it, once per distinct (name, code) pair.
    """
    looked_up = lookup_values(silver_snapshot, silver_panel.select("country_name", "country_code"),
                              "country_name", ["country_code"], distinct_lookup=distinct_lookup)
    return looked_up.select("country_code", F.lit(year).cast("int").alias("year"),
                            *FACT_HAPPINESS_COLUMNS[2:])


def build_fact_deaths(silver_deaths: DataFrame) -> DataFrame:
    """Wide deaths fact: silver rows without code and area, not re-aggregated."""
    return silver_deaths.select(*FACT_DEATHS_COLUMNS)


def build_dim_country(silver_panel: DataFrame) -> DataFrame:
    return dimension(silver_panel, DIM_COUNTRY_COLUMNS)


def build_dim_year(silver_panel: DataFrame) -> DataFrame:
    return dimension(silver_panel.select(as_int(silver_panel, "year").alias("year")), ["year"])


def build_dim_death_cause(silver_deaths: DataFrame) -> DataFrame:
    return dimension(silver_deaths, ["cause_of_death_description"])


# ---------------------------------------------------------------------------------------
# Frames computed from the landed inputs


def bronze_frame(spark: SparkSession, source_dir: str, spec: DatasetSpec) -> DataFrame:
    return build_bronze(read_raw(spark, source_dir, spec.raw_table))


def silver_frame(spark: SparkSession, source_dir: str, spec: DatasetSpec) -> DataFrame:
    return build_silver(bronze_frame(spark, source_dir, spec), spec)


def gold_frames(panel: DataFrame, snapshot: DataFrame, deaths: DataFrame) -> dict[str, DataFrame]:
    """The six gold tables, facts first, keyed by table name."""
    return {
        "gold_fact_alcohol_consumption_gdp": build_fact_consumption(panel, snapshot),
        "gold_fact_happiness_alcohol_consumption": build_fact_happiness(snapshot, panel),
        "gold_fact_alcohol_specific_deaths": build_fact_deaths(deaths),
        "gold_dim_country": build_dim_country(panel),
        "gold_dim_year": build_dim_year(panel),
        "gold_dim_death_cause": build_dim_death_cause(deaths),
    }


# ---------------------------------------------------------------------------------------
# Jobs


def bronze_load(spark: SparkSession, source_dir: str, root: str | None = None,
                database: str | None = None) -> DataFrame:
    """Land the three raw inputs as bronze tables, then list the namespace's bronze tables.

    One row per landed table with its column count and full row count.
    """
    columns = {}
    for spec in (PANEL, SNAPSHOT, DEATHS):
        written = replace_table(bronze_frame(spark, source_dir, spec), spec.bronze_table, root,
                                database=database)
        columns[spec.bronze_table] = len(written.columns)
    landed = layer_inventory(spark, database, layers=("bronze",)).where(
        F.col("table_name").isin(*columns))
    column_count = F.create_map(*[F.lit(x) for kv in columns.items() for x in kv])
    return landed.select("table_name", column_count[F.col("table_name")].cast("int").alias("column_count"),
                         "row_count")


def _silver_job(spark: SparkSession, source_dir: str, spec: DatasetSpec, root: str | None,
                database: str | None) -> DataFrame:
    return replace_table(silver_frame(spark, source_dir, spec), spec.silver_table, root,
                         partition_by=spec.partition_by, database=database)


def silver_panel(spark: SparkSession, source_dir: str, root: str | None = None,
                 database: str | None = None) -> DataFrame:
    """Clean panel, written partitioned by year."""
    return _silver_job(spark, source_dir, PANEL, root, database)


def silver_snapshot(spark: SparkSession, source_dir: str, root: str | None = None,
                    database: str | None = None) -> DataFrame:
    """Clean snapshot: six required values present, exact repeats removed."""
    return _silver_job(spark, source_dir, SNAPSHOT, root, database)


def silver_deaths(spark: SparkSession, source_dir: str, root: str | None = None,
                  database: str | None = None) -> DataFrame:
    """Clean deaths sheet: year and cause present, exact repeats removed, year kept as text."""
    return _silver_job(spark, source_dir, DEATHS, root, database)


def _gold_job(df: DataFrame, name: str, root: str | None, database: str | None) -> DataFrame:
    return replace_table(df, name, root, database=database)


def fact_alcohol_consumption_gdp(spark: SparkSession, source_dir: str, root: str | None = None,
                                 database: str | None = None) -> DataFrame:
    """Country-year consumption fact, replacing ``gold_fact_alcohol_consumption_gdp``."""
    df = build_fact_consumption(silver_frame(spark, source_dir, PANEL),
                                silver_frame(spark, source_dir, SNAPSHOT))
    return _gold_job(df, "gold_fact_alcohol_consumption_gdp", root, database)


def fact_happiness_alcohol_consumption(spark: SparkSession, source_dir: str,
                                       root: str | None = None, database: str | None = None,
                                       year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Happiness fact dated ``year``, replacing ``gold_fact_happiness_alcohol_consumption``."""
    df = build_fact_happiness(silver_frame(spark, source_dir, SNAPSHOT),
                              silver_frame(spark, source_dir, PANEL), year=year)
    return _gold_job(df, "gold_fact_happiness_alcohol_consumption", root, database)


def fact_happiness_distinct_lookup(spark: SparkSession, source_dir: str,
                                   year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Happiness fact whose code lookup uses distinct (name, code) pairs of the panel."""
    return build_fact_happiness(silver_frame(spark, source_dir, SNAPSHOT),
                                silver_frame(spark, source_dir, PANEL), year=year,
                                distinct_lookup=True)


def fact_alcohol_specific_deaths(spark: SparkSession, source_dir: str, root: str | None = None,
                                 database: str | None = None) -> DataFrame:
    """Wide deaths fact, replacing ``gold_fact_alcohol_specific_deaths``."""
    df = build_fact_deaths(silver_frame(spark, source_dir, DEATHS))
    return _gold_job(df, "gold_fact_alcohol_specific_deaths", root, database)


def dim_country(spark: SparkSession, source_dir: str, root: str | None = None,
                database: str | None = None) -> DataFrame:
    """Distinct (code, name, continent) tuples of the silver panel, replacing ``gold_dim_country``."""
    df = build_dim_country(silver_frame(spark, source_dir, PANEL))
    return _gold_job(df, "gold_dim_country", root, database)


def dim_year(spark: SparkSession, source_dir: str, root: str | None = None,
             database: str | None = None) -> DataFrame:
    """Distinct years of the silver panel, replacing ``gold_dim_year``."""
    df = build_dim_year(silver_frame(spark, source_dir, PANEL))
    return _gold_job(df, "gold_dim_year", root, database)


def dim_death_cause(spark: SparkSession, source_dir: str, root: str | None = None,
                    database: str | None = None) -> DataFrame:
    """Distinct cause descriptions of the silver deaths, replacing ``gold_dim_death_cause``."""
    df = build_dim_death_cause(silver_frame(spark, source_dir, DEATHS))
    return _gold_job(df, "gold_dim_death_cause", root, database)


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed tables.

SILVER_PANEL_CTE = """silver_panel AS (
  SELECT DISTINCT entity AS country_name, code AS country_code, year,
         alcohol_per_capita_15plus AS total_alcohol_consumption_per_capita,
         gdp_per_capita_ppp_2017 AS gdp_per_capita_ppp,
         population_estimate AS population, continent
  FROM consumption_panel
  WHERE alcohol_per_capita_15plus IS NOT NULL AND gdp_per_capita_ppp_2017 IS NOT NULL
    AND population_estimate IS NOT NULL AND entity IS NOT NULL)"""

SILVER_SNAPSHOT_CTE = """silver_snapshot AS (
  SELECT DISTINCT Country AS country_name, Region AS region_name, Hemisphere AS hemisphere,
         HappinessScore AS happiness_score, HDI AS human_development_index,
         GDP_PerCapita AS gdp_per_capita, Beer_PerCapita AS beer_consumption_per_capita,
         Spirit_PerCapita AS spirit_consumption_per_capita,
         Wine_PerCapita AS wine_consumption_per_capita
  FROM happiness_snapshot
  WHERE HappinessScore IS NOT NULL AND GDP_PerCapita IS NOT NULL AND Beer_PerCapita IS NOT NULL
    AND Spirit_PerCapita IS NOT NULL AND Wine_PerCapita IS NOT NULL AND Country IS NOT NULL)"""

SILVER_DEATHS_CTE = (
    "silver_deaths AS (\n  SELECT DISTINCT registration_year AS year, sex, area_code, area_name,\n"
    "         icd10_code AS icd_10_code, cause_description AS cause_of_death_description,\n         "
    + ", ".join(f"{r} AS {s}" for r, s in zip(RAW_BANDS, BANDS))
    + ", all_ages\n  FROM specific_deaths\n"
    "  WHERE registration_year IS NOT NULL AND cause_description IS NOT NULL)")

SILVER_PANEL_SQL = f"WITH {SILVER_PANEL_CTE}\nSELECT * FROM silver_panel"
SILVER_SNAPSHOT_SQL = f"WITH {SILVER_SNAPSHOT_CTE}\nSELECT * FROM silver_snapshot"
SILVER_DEATHS_SQL = f"WITH {SILVER_DEATHS_CTE}\nSELECT * FROM silver_deaths"

FACT_CONSUMPTION_SQL = f"""WITH {SILVER_PANEL_CTE}, {SILVER_SNAPSHOT_CTE}
SELECT p.country_code, CAST(p.year AS INTEGER) AS year, p.total_alcohol_consumption_per_capita,
       p.gdp_per_capita_ppp, p.population
FROM silver_panel p LEFT JOIN silver_snapshot s ON p.country_name = s.country_name"""

FACT_HAPPINESS_SQL = f"""WITH {SILVER_PANEL_CTE}, {SILVER_SNAPSHOT_CTE}
SELECT p.country_code, CAST({SNAPSHOT_YEAR} AS INTEGER) AS year, s.happiness_score,
       s.beer_consumption_per_capita, s.spirit_consumption_per_capita,
       s.wine_consumption_per_capita
FROM silver_snapshot s LEFT JOIN silver_panel p ON s.country_name = p.country_name"""

FACT_HAPPINESS_DISTINCT_LOOKUP_SQL = f"""WITH {SILVER_PANEL_CTE}, {SILVER_SNAPSHOT_CTE},
pairs AS (SELECT DISTINCT country_name, country_code FROM silver_panel)
SELECT p.country_code, CAST({SNAPSHOT_YEAR} AS INTEGER) AS year, s.happiness_score,
       s.beer_consumption_per_capita, s.spirit_consumption_per_capita,
       s.wine_consumption_per_capita
FROM silver_snapshot s LEFT JOIN pairs p ON s.country_name = p.country_name"""

FACT_DEATHS_SQL = (f"WITH {SILVER_DEATHS_CTE}\nSELECT year, sex, cause_of_death_description, "
                   + ", ".join(BANDS) + ", all_ages FROM silver_deaths")

DIM_COUNTRY_SQL = (f"WITH {SILVER_PANEL_CTE}\n"
                   "SELECT DISTINCT country_code, country_name, continent FROM silver_panel")
DIM_YEAR_SQL = f"WITH {SILVER_PANEL_CTE}\nSELECT DISTINCT CAST(year AS INTEGER) AS year FROM silver_panel"
DIM_DEATH_CAUSE_SQL = (f"WITH {SILVER_DEATHS_CTE}\n"
                       "SELECT DISTINCT cause_of_death_description FROM silver_deaths")

BRONZE_LOAD_SQL = """
SELECT 'bronze_alcohol_consumption_gdp' AS table_name, CAST(7 AS INTEGER) AS column_count,
       CAST(count(*) AS BIGINT) AS row_count FROM consumption_panel
UNION ALL SELECT 'bronze_happiness_alcohol_consumption', 9, count(*) FROM happiness_snapshot
UNION ALL SELECT 'bronze_alcohol_specific_deaths', 27, count(*) FROM specific_deaths"""
