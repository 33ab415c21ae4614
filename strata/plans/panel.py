"""Analyses of the consumption panel and the happiness snapshot: continent backfill,
year-on-year change, gaps, rankings, correlations, quantiles, coverage and summaries.

Every job reads the landed inputs from ``source_dir`` and returns a DataFrame. Series
jobs first reduce the panel to one value per (country code, year), so windows and joins
work on at most one row per year of a country whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.medallion import SILVER_PANEL_CTE, SILVER_SNAPSHOT_CTE, silver_frame
from strata.plans.specs import PANEL, SNAPSHOT
from strata.operators.rank import dense_rank_per_group, global_rank, top_k_per_group
from strata.sources.raw import read_raw


def build_continent_backfill(silver_panel: DataFrame) -> DataFrame:
    """Every silver row, its continent replaced by its code's continent where known.

    A code's continent is the non-null continent of its greatest year having one (ties:
    greatest text). One aggregate per code, joined back on the code. Rows without a code
    match nothing; a hash of name and year stands in for it, so that they spread over all tasks.
    """
    known = (silver_panel.where(F.col("country_code").isNotNull() & F.col("continent").isNotNull())
             .groupBy("country_code")
             .agg(F.max(F.struct("year", "continent")).getField("continent").alias("__code_continent")))
    known = known.withColumnRenamed("country_code", "__code")
    spread = F.coalesce("country_code", F.xxhash64("country_name", "year").cast("string"))
    joined = silver_panel.join(known, (spread == F.col("__code")) & F.col("country_code").isNotNull(), "left")
    return joined.select(*[F.coalesce("__code_continent", "continent").alias("continent")
                           if c == "continent" else F.col(c) for c in silver_panel.columns])


def yearly_consumption(silver_panel: DataFrame) -> DataFrame:
    """Mean consumption per (country_code, year), rows with a null code or year left out."""
    return (silver_panel.where(F.col("country_code").isNotNull() & F.col("year").isNotNull())
            .groupBy("country_code", "year")
            .agg(F.avg("total_alcohol_consumption_per_capita").alias("consumption")))


def build_yoy_change(yearly: DataFrame) -> DataFrame:
    """Each (code, year) value beside the value of year - 1 (null when that year is absent)."""
    prev = yearly.select("country_code", (F.col("year") + 1).alias("year"),
                         F.col("consumption").alias("prev_consumption"))
    return (yearly.join(prev, ["country_code", "year"], "left")
            .select("country_code", "year", "consumption", "prev_consumption",
                    (F.col("consumption") - F.col("prev_consumption")).alias("change")))


def _next_year(yearly: DataFrame) -> DataFrame:
    w = Window.partitionBy("country_code").orderBy("year")
    return (yearly.withColumn("__next_year", F.lead("year").over(w))
            .withColumn("__next_value", F.lead("consumption").over(w)))


# ---------------------------------------------------------------------------------------


def continent_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver panel rows with each code's latest known continent carried onto all its rows."""
    return build_continent_backfill(silver_frame(spark, source_dir, PANEL))


def continent_year_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population-weighted consumption per continent and year."""
    rows = build_continent_backfill(silver_frame(spark, source_dir, PANEL)).where(
        F.col("country_code").isNotNull() & F.col("continent").isNotNull())
    return (rows.groupBy("continent", "year")
            .agg(F.count_distinct("country_code").alias("countries"),
                 F.sum("population").alias("population"),
                 F.try_divide(F.sum(F.col("total_alcohol_consumption_per_capita") * F.col("population")),
                              F.sum("population")).alias("consumption")))


def latest_year_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each code's greatest year and its mean consumption that year."""
    latest = (yearly_consumption(silver_frame(spark, source_dir, PANEL))
              .groupBy("country_code").agg(F.max(F.struct("year", "consumption")).alias("__l")))
    return latest.select("country_code", F.col("__l.year").alias("year"),
                         F.col("__l.consumption").alias("consumption"))


def consumption_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean consumption per code and year beside the previous year's value and the change."""
    return build_yoy_change(yearly_consumption(silver_frame(spark, source_dir, PANEL)))


def consumption_jump_outliers(spark: SparkSession, source_dir: str,
                              threshold: float = 3.0) -> DataFrame:
    """Country-years whose consumption moved by more than ``threshold`` litres in a year."""
    yoy = consumption_yoy_change(spark, source_dir)
    return yoy.where(F.col("change").isNotNull() & (F.abs("change") > F.lit(threshold)))


def panel_year_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years missing inside each code's series (between its first and last year)."""
    years = yearly_consumption(silver_frame(spark, source_dir, PANEL))
    nxt = _next_year(years).where(F.col("__next_year") - F.col("year") > 1)
    return nxt.select("country_code", F.explode(F.sequence(F.col("year") + 1,
                                                           F.col("__next_year") - 1)).alias("missing_year"))


def consumption_interpolate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap years filled by straight-line interpolation between neighbouring years."""
    years = yearly_consumption(silver_frame(spark, source_dir, PANEL))
    nxt = _next_year(years).where(F.col("__next_year") - F.col("year") > 1)
    filled = nxt.withColumn("__y", F.explode(F.sequence(F.col("year") + 1, F.col("__next_year") - 1)))
    value = (F.col("consumption") + (F.col("__next_value") - F.col("consumption"))
             * (F.col("__y") - F.col("year")) / (F.col("__next_year") - F.col("year")))
    return filled.select("country_code", F.col("__y").alias("year"), value.alias("consumption"))


def top_countries_by_consumption(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` codes with the highest mean consumption in each year."""
    yearly = yearly_consumption(silver_frame(spark, source_dir, PANEL))
    top = top_k_per_group(yearly, ["year"], [F.col("consumption").desc(), F.col("country_code").asc()], k)
    return top.select("year", F.col("rank").cast("int").alias("rank"), "country_code", "consumption")


def gdp_rank_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of every code by its greatest GDP per head within each year."""
    silver = silver_frame(spark, source_dir, PANEL)
    gdp = (silver.where(F.col("country_code").isNotNull() & F.col("year").isNotNull()
                        & ~F.isnan("gdp_per_capita_ppp"))
           .groupBy("year", "country_code").agg(F.max("gdp_per_capita_ppp").alias("gdp")))
    return dense_rank_per_group(gdp, ["year"], "gdp").select("year", "country_code", "gdp", "rank")


def consumption_gdp_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of consumption and GDP per head within each continent."""
    rows = build_continent_backfill(silver_frame(spark, source_dir, PANEL)).where(
        F.col("continent").isNotNull() & ~F.isnan("gdp_per_capita_ppp"))
    x, y = F.col("total_alcohol_consumption_per_capita"), F.col("gdp_per_capita_ppp")
    stats = rows.groupBy("continent").agg(
        F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("__r"),
        F.var_pop(x).alias("__vx"), F.var_pop(y).alias("__vy"))
    defined = (F.col("n") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return stats.select("continent", "n", F.when(defined, F.col("__r")).alias("correlation"))


def happiness_by_consumption_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean happiness in ten equal-sized groups of snapshot rows ranked by total servings."""
    snapshot = silver_frame(spark, source_dir, SNAPSHOT)
    servings = (F.col("beer_consumption_per_capita") + F.col("spirit_consumption_per_capita")
                + F.col("wine_consumption_per_capita"))
    rows = snapshot.select(servings.alias("servings"), "happiness_score", "country_name")
    ranked = global_rank(rows, [F.col("servings"), F.col("happiness_score"), F.col("country_name")])
    n = rows.count()
    decile = (F.floor((F.col("rank") - 1) * 10 / F.lit(n)) + 1).cast("int")
    return (ranked.groupBy(decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("happiness_score").alias("avg_happiness"),
                 F.min("servings").alias("min_servings"), F.max("servings").alias("max_servings")))


def region_happiness_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot region: countries, mean happiness, mean servings by drink and mean GDP.

    Every silver snapshot row counts once; a null region forms its own group.
    """
    snapshot = silver_frame(spark, source_dir, SNAPSHOT)
    return snapshot.groupBy("region_name").agg(
        F.count_distinct("country_name").alias("countries"), F.count(F.lit(1)).alias("rows"),
        F.avg("happiness_score").alias("avg_happiness"),
        F.avg("beer_consumption_per_capita").alias("avg_beer_servings"),
        F.avg("spirit_consumption_per_capita").alias("avg_spirit_servings"),
        F.avg("wine_consumption_per_capita").alias("avg_wine_servings"),
        F.avg("gdp_per_capita").alias("avg_gdp_per_capita"))


def country_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year range of each code in the raw panel and in how many years each measure exists."""
    raw = read_raw(spark, source_dir, PANEL.raw_table).where(F.col("code").isNotNull())
    complete = (F.col("alcohol_per_capita_15plus").isNotNull()
                & F.col("gdp_per_capita_ppp_2017").isNotNull()
                & ~F.isnan("gdp_per_capita_ppp_2017") & F.col("population_estimate").isNotNull())
    per_year = raw.groupBy("code", "year").agg(
        F.max(F.col("alcohol_per_capita_15plus").isNotNull().cast("int")).alias("__c"),
        F.max(F.coalesce(complete, F.lit(False)).cast("int")).alias("__k"))
    return per_year.groupBy(F.col("code").alias("country_code")).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count("year").alias("years"), F.sum("__c").cast("bigint").alias("years_with_consumption"),
        F.sum("__k").cast("bigint").alias("years_complete"))


def world_aggregate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published World population per year against the sum over coded entities."""
    raw = read_raw(spark, source_dir, PANEL.raw_table)
    world = raw.groupBy("year").agg(
        F.max(F.when(F.col("entity") == "World", F.col("population_estimate"))).alias("world_population"))
    coded = (raw.where(F.col("code").isNotNull()).groupBy("code", "year")
             .agg(F.max("population_estimate").alias("__p"))
             .groupBy("year").agg(F.sum("__p").alias("coded_population"),
                                  F.count(F.lit(1)).alias("entities")))
    out = world.join(coded, "year", "left")
    ratio = F.when(F.col("world_population") != 0,
                   F.col("coded_population") / F.col("world_population"))
    return out.select("year", "world_population", "coded_population",
                      F.coalesce("entities", F.lit(0)).alias("entities"), ratio.alias("ratio"))


def approx_distinct_entities_per_year(spark: SparkSession, source_dir: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entity names per year (1% standard error)."""
    raw = read_raw(spark, source_dir, PANEL.raw_table)
    return raw.groupBy("year").agg(
        F.approx_count_distinct("entity", relative_error).cast("double").alias("entities"))


def approx_consumption_quantiles(spark: SparkSession, source_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of consumption per continent and year (rank error 1/accuracy)."""
    rows = build_continent_backfill(silver_frame(spark, source_dir, PANEL)).where(
        F.col("continent").isNotNull())
    q = F.percentile_approx("total_alcohol_consumption_per_capita", [0.5, 0.9], accuracy)
    return (rows.groupBy("continent", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("continent", "year", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed tables.

_BACKFILL_CTE = f"""{SILVER_PANEL_CTE},
code_continent AS (
  SELECT country_code, continent AS code_continent FROM (
    SELECT country_code, continent, row_number() OVER (
      PARTITION BY country_code ORDER BY year DESC, continent DESC) AS rn
    FROM silver_panel WHERE country_code IS NOT NULL AND continent IS NOT NULL) t WHERE rn = 1),
backfill AS (
  SELECT p.country_name, p.country_code, p.year, p.total_alcohol_consumption_per_capita,
         p.gdp_per_capita_ppp, p.population, coalesce(c.code_continent, p.continent) AS continent
  FROM silver_panel p LEFT JOIN code_continent c ON p.country_code = c.country_code)"""

_YEARLY_CTE = f"""{SILVER_PANEL_CTE},
yearly AS (
  SELECT country_code, year, avg(total_alcohol_consumption_per_capita) AS consumption
  FROM silver_panel WHERE country_code IS NOT NULL AND year IS NOT NULL
  GROUP BY country_code, year)"""

CONTINENT_BACKFILL_SQL = f"WITH {_BACKFILL_CTE}\nSELECT * FROM backfill"

CONTINENT_YEAR_CONSUMPTION_SQL = f"""WITH {_BACKFILL_CTE}
SELECT continent, year, CAST(count(DISTINCT country_code) AS BIGINT) AS countries,
       CAST(sum(population) AS BIGINT) AS population,
       CASE WHEN sum(population) <> 0
            THEN sum(total_alcohol_consumption_per_capita * population) / sum(population) END AS consumption
FROM backfill WHERE country_code IS NOT NULL AND continent IS NOT NULL
GROUP BY continent, year"""

LATEST_YEAR_PER_COUNTRY_SQL = f"""WITH {_YEARLY_CTE}
SELECT country_code, year, consumption FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY year DESC) AS rn FROM yearly) t
WHERE rn = 1"""

CONSUMPTION_YOY_CHANGE_SQL = f"""WITH {_YEARLY_CTE}
SELECT a.country_code, a.year, a.consumption, b.consumption AS prev_consumption,
       a.consumption - b.consumption AS change
FROM yearly a LEFT JOIN yearly b ON a.country_code = b.country_code AND b.year = a.year - 1"""

CONSUMPTION_JUMP_OUTLIERS_SQL = f"""WITH {_YEARLY_CTE}
SELECT a.country_code, a.year, a.consumption, b.consumption AS prev_consumption,
       a.consumption - b.consumption AS change
FROM yearly a JOIN yearly b ON a.country_code = b.country_code AND b.year = a.year - 1
WHERE abs(a.consumption - b.consumption) > 3.0"""

PANEL_YEAR_GAPS_SQL = f"""WITH {_YEARLY_CTE},
span AS (SELECT country_code, min(year) AS lo, max(year) AS hi FROM yearly GROUP BY country_code),
grid AS (SELECT country_code, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS missing_year FROM span)
SELECT g.country_code, g.missing_year FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM yearly y WHERE y.country_code = g.country_code AND y.year = g.missing_year)"""

CONSUMPTION_INTERPOLATE_GAPS_SQL = f"""WITH {_YEARLY_CTE},
span AS (SELECT country_code, min(year) AS lo, max(year) AS hi FROM yearly GROUP BY country_code),
grid AS (SELECT country_code, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS y FROM span),
gaps AS (SELECT g.* FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM yearly t WHERE t.country_code = g.country_code AND t.year = g.y)),
bounds AS (
  SELECT g.country_code, g.y,
         (SELECT max(year) FROM yearly t WHERE t.country_code = g.country_code AND t.year < g.y) AS a,
         (SELECT min(year) FROM yearly t WHERE t.country_code = g.country_code AND t.year > g.y) AS b
  FROM gaps g)
SELECT s.country_code, s.y AS year,
       va.consumption + (vb.consumption - va.consumption) * (s.y - s.a) / (s.b - s.a) AS consumption
FROM bounds s
JOIN yearly va ON va.country_code = s.country_code AND va.year = s.a
JOIN yearly vb ON vb.country_code = s.country_code AND vb.year = s.b"""

TOP_COUNTRIES_BY_CONSUMPTION_SQL = f"""WITH {_YEARLY_CTE}
SELECT year, CAST(rank AS INTEGER) AS rank, country_code, consumption FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY consumption DESC, country_code) AS rank
  FROM yearly) t WHERE rank <= 10"""

GDP_RANK_PER_YEAR_SQL = f"""WITH {SILVER_PANEL_CTE},
gdp AS (SELECT year, country_code, max(gdp_per_capita_ppp) AS gdp FROM silver_panel
        WHERE country_code IS NOT NULL AND year IS NOT NULL AND NOT isnan(gdp_per_capita_ppp)
        GROUP BY year, country_code)
SELECT year, country_code, gdp,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY gdp DESC) AS INTEGER) AS rank FROM gdp"""

CONSUMPTION_GDP_CORRELATION_SQL = f"""WITH {_BACKFILL_CTE}
SELECT continent, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(total_alcohol_consumption_per_capita) > 0
                 AND var_pop(gdp_per_capita_ppp) > 0
            THEN corr(total_alcohol_consumption_per_capita, gdp_per_capita_ppp) END AS correlation
FROM backfill WHERE continent IS NOT NULL AND NOT isnan(gdp_per_capita_ppp)
GROUP BY continent"""

HAPPINESS_BY_CONSUMPTION_DECILE_SQL = f"""WITH {SILVER_SNAPSHOT_CTE},
ranked AS (
  SELECT beer_consumption_per_capita + spirit_consumption_per_capita
         + wine_consumption_per_capita AS servings, happiness_score,
         row_number() OVER (ORDER BY beer_consumption_per_capita + spirit_consumption_per_capita
                            + wine_consumption_per_capita, happiness_score, country_name) AS r,
         count(*) OVER () AS n
  FROM silver_snapshot)
SELECT CAST(floor((r - 1) * 10 / n) + 1 AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS rows,
       avg(happiness_score) AS avg_happiness, CAST(min(servings) AS INTEGER) AS min_servings,
       CAST(max(servings) AS INTEGER) AS max_servings
FROM ranked GROUP BY 1"""

REGION_HAPPINESS_SUMMARY_SQL = f"""WITH {SILVER_SNAPSHOT_CTE}
SELECT region_name, CAST(count(DISTINCT country_name) AS BIGINT) AS countries, CAST(count(*) AS BIGINT) AS rows,
       avg(happiness_score) AS avg_happiness, avg(beer_consumption_per_capita) AS avg_beer_servings,
       avg(spirit_consumption_per_capita) AS avg_spirit_servings,
       avg(wine_consumption_per_capita) AS avg_wine_servings, avg(gdp_per_capita) AS avg_gdp_per_capita
FROM silver_snapshot GROUP BY region_name"""

COUNTRY_COVERAGE_SQL = """
SELECT code AS country_code, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT year) AS BIGINT) AS years,
       CAST(count(DISTINCT CASE WHEN alcohol_per_capita_15plus IS NOT NULL THEN year END) AS BIGINT)
         AS years_with_consumption,
       CAST(count(DISTINCT CASE WHEN alcohol_per_capita_15plus IS NOT NULL
                                 AND gdp_per_capita_ppp_2017 IS NOT NULL
                                 AND NOT isnan(gdp_per_capita_ppp_2017)
                                 AND population_estimate IS NOT NULL THEN year END) AS BIGINT)
         AS years_complete
FROM consumption_panel WHERE code IS NOT NULL GROUP BY code"""

WORLD_AGGREGATE_CHECK_SQL = """
WITH years AS (SELECT year, max(CASE WHEN entity = 'World' THEN population_estimate END) AS world_population
               FROM consumption_panel GROUP BY year),
pairs AS (SELECT code, year, max(population_estimate) AS p FROM consumption_panel
          WHERE code IS NOT NULL GROUP BY code, year),
coded AS (SELECT year, CAST(sum(p) AS BIGINT) AS coded_population, CAST(count(*) AS BIGINT) AS entities
          FROM pairs GROUP BY year)
SELECT y.year, y.world_population, c.coded_population, CAST(coalesce(c.entities, 0) AS BIGINT) AS entities,
       CASE WHEN y.world_population <> 0 THEN c.coded_population / y.world_population END AS ratio
FROM years y LEFT JOIN coded c ON y.year = c.year"""
