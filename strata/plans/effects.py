"""Alcohol-specific deaths set against alcohol consumption, by country and year.

The deaths sheet knows registration areas, the panel knows countries. A table of the country of
each area connects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.deaths import with_year_int
from strata.plans.medallion import SILVER_DEATHS_CTE, SILVER_PANEL_CTE, silver_frame
from strata.plans.specs import DEATHS, PANEL
from strata.plans.stored import stored_silver
from strata.sources.raw import read_raw

BOTH_SEXES = "Persons"
GREATEST_LAG = 10


def yearly_consumption(silver_panel: DataFrame) -> DataFrame:
    """Greatest population and mean consumption of each country code and year."""
    return silver_panel.where(F.col("country_code").isNotNull()).groupBy("country_code", "year").agg(
        F.max("population").alias("population"), F.avg("total_alcohol_consumption_per_capita").alias("consumption"))


def country_deaths(silver_deaths: DataFrame, areas: DataFrame) -> DataFrame:
    """Deaths of both sexes together per ``country_code`` and ``year``.

    Areas that ``areas(area_code, country_code)`` lacks, or has no country for, share the null
    code, so no death is lost. Rows are summed by area before the country is looked up.
    """
    rows = with_year_int(silver_deaths.where(F.col("sex") == BOTH_SEXES))
    by_area = rows.groupBy("area_code", F.col("yr").alias("year")).agg(F.sum("all_ages").alias("deaths"))
    one_each = areas.groupBy("area_code").agg(F.max("country_code").alias("country_code"))
    return by_area.join(one_each, "area_code", "left").groupBy("country_code", "year").agg(
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"))


def deaths_vs_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's yearly deaths, as a number and per 100,000 people, beside its consumption."""
    deaths = country_deaths(stored_silver(spark, source_dir, DEATHS), read_raw(spark, source_dir, "registration_areas"))
    panel = yearly_consumption(silver_frame(spark, source_dir, PANEL))
    rate = F.when(F.col("population") != 0, F.col("deaths") * F.lit(100_000.0) / F.col("population"))
    return deaths.join(panel, ["country_code", "year"], "left").select(
        "country_code", "year", "deaths", "population", "consumption", rate.alias("deaths_per_100k"))


def lagged_effect(rates: DataFrame, consumption: DataFrame, greatest_lag: int = GREATEST_LAG) -> DataFrame:
    """Regression, within countries, of death rates on the consumption of 0 to ``greatest_lag`` years before.

    ``rates`` has ``country_code``, ``year`` and ``deaths_per_100k``, ``consumption`` has ``consumption``
    instead. Null and NaN values give no pair. Sums of squares about each country's own means are
    added up over the countries, so that lasting differences between them play no part.
    """
    def present(df: DataFrame, value: str) -> DataFrame:
        return df.where(F.col("country_code").isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))

    lags = F.explode(F.sequence(F.lit(0), F.lit(greatest_lag)))
    earlier = (present(consumption, "consumption").select("country_code", "year", "consumption", lags.alias("lag"))
               .withColumn("year", F.col("year") + F.col("lag")))
    pairs = present(rates, "deaths_per_100k").join(earlier, ["country_code", "year"])
    within = pairs.groupBy("lag", "country_code").agg(
        F.count(F.lit(1)).alias("pairs"), F.regr_sxx("deaths_per_100k", "consumption").alias("xx"),
        F.regr_syy("deaths_per_100k", "consumption").alias("dd"), F.regr_sxy("deaths_per_100k", "consumption").alias("xd"))
    sums = within.groupBy("lag").agg(F.count(F.lit(1)).alias("countries"), *[F.sum(c).alias(c) for c in ("pairs", "xx", "dd", "xd")])
    every_lag = rates.sparkSession.range(greatest_lag + 1).select(F.col("id").cast("int").alias("lag"))
    return every_lag.join(sums, "lag", "left").select(
        "lag", F.coalesce("countries", F.lit(0)).alias("countries"), F.coalesce("pairs", F.lit(0)).alias("pairs"),
        F.when(F.col("xx") != 0, F.col("xd") / F.col("xx")).alias("slope"),
        F.when(F.col("xx") * F.col("dd") != 0, F.col("xd") / F.sqrt(F.col("xx") * F.col("dd"))).alias("correlation"))


def consumption_death_lag(spark: SparkSession, source_dir: str, greatest_lag: int = GREATEST_LAG) -> DataFrame:
    """After how many years a change in a country's consumption shows in its death rate."""
    return lagged_effect(deaths_vs_consumption(spark, source_dir).select("country_code", "year", "deaths_per_100k"),
                         yearly_consumption(silver_frame(spark, source_dir, PANEL)), greatest_lag)


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed tables.

_COUNTRY_YEARS_CTE = f"""{SILVER_DEATHS_CTE}, {SILVER_PANEL_CTE},
persons AS (SELECT *, TRY_CAST(trunc(TRY_CAST(trim(year, ' \t\n\r') AS DOUBLE)) AS INTEGER) AS yr
            FROM silver_deaths WHERE sex = 'Persons'),
deaths AS (SELECT a.country_code, yr AS year, CAST(coalesce(sum(all_ages), 0) AS BIGINT) AS deaths
           FROM persons LEFT JOIN registration_areas a USING (area_code) WHERE yr IS NOT NULL GROUP BY ALL),
panel AS (SELECT country_code, year, max(population) AS population,
                 avg(total_alcohol_consumption_per_capita) AS consumption FROM silver_panel GROUP BY ALL),
country_years AS (SELECT d.country_code, d.year, deaths, population, consumption,
                         deaths * 100000.0 / nullif(population, 0) AS deaths_per_100k
                  FROM deaths d LEFT JOIN panel p ON d.country_code = p.country_code AND d.year = p.year)"""

DEATHS_VS_CONSUMPTION_SQL = f"""WITH {_COUNTRY_YEARS_CTE}
SELECT country_code, year, deaths, population, consumption, CAST(deaths_per_100k AS DOUBLE) AS deaths_per_100k
FROM country_years"""

CONSUMPTION_DEATH_LAG_SQL = f"""WITH {_COUNTRY_YEARS_CTE},
pairs AS (SELECT CAST(k AS INTEGER) AS lag, r.country_code, p.consumption AS c, CAST(r.deaths_per_100k AS DOUBLE) AS r
          FROM range(0, {GREATEST_LAG + 1}) lags(k), country_years r JOIN panel p ON r.country_code = p.country_code
          WHERE p.year = r.year - k AND NOT isnan(p.consumption) AND r.deaths_per_100k IS NOT NULL),
centred AS (SELECT lag, country_code, c - avg(c) OVER w AS x, r - avg(r) OVER w AS d FROM pairs
            WINDOW w AS (PARTITION BY lag, country_code))
SELECT CAST(k AS INTEGER) AS lag, count(DISTINCT country_code) AS countries, count(lag) AS pairs,
       sum(x * d) / nullif(sum(x * x), 0) AS slope, sum(x * d) / nullif(sqrt(sum(x * x) * sum(d * d)), 0) AS correlation
FROM range(0, {GREATEST_LAG + 1}) lags(k) LEFT JOIN centred ON lag = k GROUP BY k"""
