"""Analyses of the deaths sheet: lenient year reading, yearly facts by cause, sex and area,
age profiles, long-form bands, consistency checks and a trend forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.casts import lenient_int
from strata.operators.gather import gather
from strata.operators.rank import top_k_per_group
from strata.plans.medallion import SILVER_DEATHS_CTE
from strata.plans.specs import BANDS, DEATHS
from strata.plans.stored import stored_silver
from strata.session import checkpoint_root
from strata.sources.raw import read_raw

SEXES = ("Males", "Females", "Persons")


def with_year_int(silver_deaths: DataFrame) -> DataFrame:
    """Silver deaths rows whose text year reads leniently as an int, with that int as ``yr``."""
    return silver_deaths.withColumn("yr", lenient_int("year")).where(F.col("yr").isNotNull())


def _deaths_sum(col: str = "all_ages"):
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def cast_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct registration-year text, its row count and its lenient int reading.

    The cast runs once per distinct text, after a partial aggregation.
    """
    raw = read_raw(spark, source_dir, DEATHS.raw_table)
    counts = raw.groupBy(F.col("registration_year").alias("year_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("year_text", "rows", lenient_int("year_text").alias("year"))


def distinct_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area dimension: distinct (area_code, area_name) pairs of the deaths sheet."""
    return read_raw(spark, source_dir, DEATHS.raw_table).select("area_code", "area_name").distinct()


def deaths_by_cause_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths and rows per year, sex and cause, summed over areas and codes."""
    rows = with_year_int(stored_silver(spark, source_dir, DEATHS))
    return (rows.groupBy(F.col("yr").alias("year"), "sex", "cause_of_death_description")
            .agg(_deaths_sum().alias("deaths"), F.count(F.lit(1)).alias("rows")))


def deaths_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths and rows per registration area and year, all causes and sexes together."""
    rows = with_year_int(stored_silver(spark, source_dir, DEATHS))
    return (rows.groupBy("area_code", F.col("yr").alias("year"))
            .agg(F.max("area_name").alias("area_name"), _deaths_sum().alias("deaths"),
                 F.count(F.lit(1)).alias("rows")))


def deaths_cause_share_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cause's deaths in a registration area and year, and its share of the area's deaths.

    The totals are sums over the few causes of an area and year, so the sheet is read once; the
    share is null when the area's total is 0.
    """
    silver = stored_silver(spark, source_dir, DEATHS)
    rows = with_year_int(silver).where("area_code is not null").select(
        "area_code", "yr", "cause_of_death_description", "all_ages")
    rows = gather(rows.withColumnRenamed("yr", "year"), ["area_code", "year"], silver.count())
    per_cause = rows.groupBy("area_code", "year", "cause_of_death_description").agg(
        _deaths_sum().alias("deaths"))
    totals = per_cause.withColumn("area_deaths", F.sum("deaths").over(Window.partitionBy("area_code", "year")))
    return totals.select("area_code", "year", "cause_of_death_description", "deaths", "area_deaths",
                         F.when(F.col("area_deaths") != 0, F.col("deaths") / F.col("area_deaths"))
                         .alias("share"))


def top_areas_by_deaths(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the most deaths in each year (ties: smaller area code)."""
    by_area = deaths_by_area_year(spark, source_dir)
    top = top_k_per_group(by_area, ["year"], [F.col("deaths").desc(), F.col("area_code").asc()], k)
    return top.select("year", F.col("rank").cast("int").alias("rank"), "area_code", "deaths")


def deaths_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per cause and year beside the previous year's deaths and the change."""
    rows = with_year_int(stored_silver(spark, source_dir, DEATHS))
    yearly = rows.groupBy("cause_of_death_description", F.col("yr").alias("year")).agg(
        _deaths_sum().alias("deaths"))
    # One row per year of a cause: the row before is last year's, or that year is absent.
    by_year = Window.partitionBy("cause_of_death_description").orderBy("year")
    prev = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("deaths").over(by_year))
    return (yearly.withColumn("prev_deaths", prev)
            .select("cause_of_death_description", "year", "deaths", "prev_deaths",
                    (F.col("deaths") - F.col("prev_deaths")).alias("change")))


def _band_rows():
    return F.array(*[F.struct(F.lit(b).alias("band"), F.lit(i).alias("band_order"),
                              F.col(b).alias("deaths")) for i, b in enumerate(BANDS, start=1)])


def build_long_bands(silver_deaths: DataFrame) -> DataFrame:
    """One row per silver row and age band, band_order 1 (youngest) to 20."""
    return silver_deaths.select("year", "sex", "area_code", "icd_10_code",
                                "cause_of_death_description", F.inline(_band_rows()))


def deaths_long_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty age-band columns of silver deaths as one row per band."""
    return build_long_bands(stored_silver(spark, source_dir, DEATHS))


def deaths_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per cause and band, and the band's share of the cause's deaths.

    The twenty band sums are one wide aggregate per cause (partial on the map side); the
    long form is produced afterwards from that one row per cause.
    """
    silver = stored_silver(spark, source_dir, DEATHS)
    sums = silver.groupBy("cause_of_death_description").agg(
        *[F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias(b) for b in BANDS])
    total = reduce(lambda a, b: a + b, [F.col(b) for b in BANDS])
    long = sums.select("cause_of_death_description", total.alias("__total"), F.inline(_band_rows()))
    share = F.when(F.col("__total") != 0, F.col("deaths") / F.col("__total"))
    return long.select("cause_of_death_description", "band", "band_order",
                       F.col("deaths").cast("bigint").alias("deaths"), share.alias("share"))


def deaths_band_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose all-ages total is missing, disagrees with complete bands, or is exceeded."""
    silver = stored_silver(spark, source_dir, DEATHS)
    band_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(b).cast("bigint"), F.lit(0)) for b in BANDS])
    any_null = reduce(lambda a, b: a | b, [F.col(b).isNull() for b in BANDS])
    status = (F.when(F.col("all_ages").isNull(), "missing_total")
              .when(~F.col("__any_null") & (F.col("band_sum") != F.col("all_ages")), "mismatch")
              .when(F.col("__any_null") & (F.col("band_sum") > F.col("all_ages")), "exceeds"))
    return (silver.select("year", "sex", "area_code", "icd_10_code", band_sum.alias("band_sum"),
                          "all_ages", any_null.alias("__any_null"))
            .withColumn("status", status).where(F.col("status").isNotNull()).drop("__any_null"))


def sex_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose Persons total differs from Males plus Females, or where a side is missing.

    There are about a third as many keys as rows, so adding up before the shuffle would save little
    and need much memory.
    """
    silver = stored_silver(spark, source_dir, DEATHS)
    rows = with_year_int(silver).where(F.col("sex").isin(*SEXES)).select("yr", "area_code", "icd_10_code", "sex", "all_ages")
    rows = gather(rows, ["yr", "area_code"], silver.count())

    def total(sex: str):
        has = F.max(F.col("sex") == sex)
        value = F.coalesce(F.sum(F.when(F.col("sex") == sex, F.col("all_ages"))), F.lit(0))
        return F.when(has, value).cast("bigint").alias(sex.lower())

    per_key = rows.groupBy("yr", "area_code", "icd_10_code").agg(*[total(s) for s in SEXES])
    m, f, p = F.col("males"), F.col("females"), F.col("persons")
    relevant = p.isNotNull() | (m.isNotNull() & f.isNotNull())
    wrong = p.isNull() | m.isNull() | f.isNull() | (p != m + f)
    return per_key.where(relevant & wrong).select(F.col("yr").alias("year"), "area_code", "icd_10_code",
                                                  "males", "females", "persons")


def yearly_deaths_by_cause_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per (cause, sex, year): all_ages summed over areas and codes, nulls ignored."""
    rows = with_year_int(stored_silver(spark, source_dir, DEATHS))
    return rows.groupBy("cause_of_death_description", "sex", F.col("yr").alias("year")).agg(
        _deaths_sum().alias("deaths"))


def linear_trend(yearly: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares ``deaths = intercept + slope * year`` per series, from one aggregate.

    Adds ``years``, ``slope``, ``intercept`` and ``last`` (the latest year with its
    deaths). A single-year series gets slope 0 and its own value as intercept.
    """
    fit = yearly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("years"), F.regr_slope("deaths", "year").alias("slope"),
        F.regr_intercept("deaths", "year").alias("intercept"), F.avg("deaths").alias("mean"),
        F.max(F.struct("year", "deaths")).alias("last"))
    return (fit.withColumn("slope", F.coalesce("slope", F.lit(0.0)))
            .withColumn("intercept", F.coalesce("intercept", "mean")).drop("mean"))


def deaths_forecast(spark: SparkSession, source_dir: str, horizon: int = 1) -> DataFrame:
    """Next year's deaths per cause and sex from a least-squares linear trend.

    Each (cause, sex) series of yearly totals is fitted with ``deaths = a + b * year`` and
    extrapolated to one year for all: ``horizon`` years past the last year of the whole table,
    also for a series that ended earlier. A single-year series forecasts its own value.
    """
    keys = ["cause_of_death_description", "sex"]
    # One row per cause, sex and year, read twice below: materialize it once.
    checkpoint_root(spark)
    yearly = yearly_deaths_by_cause_sex(spark, source_dir).checkpoint(eager=True)
    fit = linear_trend(yearly, keys)
    last_year = yearly.agg(F.max("year")).first()[0]
    target = F.lit(last_year).cast("int") + F.lit(horizon)
    return fit.select(*keys, "years", F.col("last.year").alias("last_year"),
                      F.col("last.deaths").alias("last_deaths"),
                      target.cast("int").alias("forecast_year"), "slope",
                      F.greatest(F.col("intercept") + F.col("slope") * target, F.lit(0.0))
                      .alias("forecast_deaths"))


def deaths_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the trend forecast predicts each series' last year when that year is held out.

    Every (cause, sex) series is fitted on its years before its last one and the fit is
    compared with the deaths actually recorded in the last year. Series with a single
    year have nothing to fit on and get a null forecast.
    """
    keys = ["cause_of_death_description", "sex"]
    # One row per cause, sex and year, read three times below: materialize it once.
    checkpoint_root(spark)
    yearly = yearly_deaths_by_cause_sex(spark, source_dir).checkpoint(eager=True)
    last = yearly.groupBy(*keys).agg(F.max("year").alias("holdout_year"))
    with_last = yearly.join(last, [yearly[k].eqNullSafe(last[k]) for k in keys]).select(
        yearly["*"], "holdout_year")
    train = with_last.where(F.col("year") < F.col("holdout_year"))
    actual = with_last.where(F.col("year") == F.col("holdout_year")).select(
        *keys, "holdout_year", F.col("deaths").alias("actual_deaths"))
    fit = linear_trend(train, keys)
    joined = actual.join(fit, [actual[k].eqNullSafe(fit[k]) for k in keys], "left").select(
        *[actual[k] for k in keys], "holdout_year", "actual_deaths",
        F.coalesce(fit["years"], F.lit(0)).alias("train_years"), fit["slope"], fit["intercept"])
    forecast = F.when(F.col("intercept").isNotNull(), F.greatest(
        F.col("intercept") + F.col("slope") * F.col("holdout_year"), F.lit(0.0)))
    return joined.select(*keys, "train_years", "holdout_year", "actual_deaths",
                         forecast.alias("forecast_deaths"),
                         F.abs(forecast - F.col("actual_deaths")).alias("abs_error"))


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed tables. ``year_int`` is the lenient int reading.

_DEATHS_YR_CTE = f"""{SILVER_DEATHS_CTE},
deaths_yr AS (SELECT *, TRY_CAST(trunc(TRY_CAST(trim(year, ' \t\n\r') AS DOUBLE)) AS INTEGER) AS yr
              FROM silver_deaths)"""

CAST_COLUMN_SQL = """
SELECT registration_year AS year_text, CAST(count(*) AS BIGINT) AS rows,
       TRY_CAST(trunc(TRY_CAST(trim(registration_year, ' \t\n\r') AS DOUBLE)) AS INTEGER) AS year
FROM specific_deaths GROUP BY registration_year"""

DISTINCT_DIMENSION_SQL = "SELECT DISTINCT area_code, area_name FROM specific_deaths"

DEATHS_BY_CAUSE_YEAR_SQL = f"""WITH {_DEATHS_YR_CTE}
SELECT yr AS year, sex, cause_of_death_description, CAST(coalesce(sum(all_ages), 0) AS BIGINT) AS deaths,
       CAST(count(*) AS BIGINT) AS rows
FROM deaths_yr WHERE yr IS NOT NULL GROUP BY yr, sex, cause_of_death_description"""

DEATHS_BY_AREA_YEAR_SQL = f"""WITH {_DEATHS_YR_CTE}
SELECT area_code, yr AS year, max(area_name) AS area_name,
       CAST(coalesce(sum(all_ages), 0) AS BIGINT) AS deaths, CAST(count(*) AS BIGINT) AS rows
FROM deaths_yr WHERE yr IS NOT NULL GROUP BY area_code, yr"""

DEATHS_CAUSE_SHARE_BY_AREA_SQL = f"""WITH {_DEATHS_YR_CTE},
c AS (SELECT area_code, yr AS year, cause_of_death_description,
             CAST(coalesce(sum(all_ages), 0) AS BIGINT) AS deaths
      FROM deaths_yr WHERE yr IS NOT NULL GROUP BY area_code, yr, cause_of_death_description),
a AS (SELECT area_code, year, CAST(sum(deaths) AS BIGINT) AS area_deaths FROM c GROUP BY area_code, year)
SELECT c.area_code, c.year, c.cause_of_death_description, c.deaths, a.area_deaths,
       CASE WHEN a.area_deaths <> 0 THEN c.deaths / a.area_deaths END AS share
FROM c JOIN a ON c.area_code = a.area_code AND c.year = a.year"""

TOP_AREAS_BY_DEATHS_SQL = f"""WITH {_DEATHS_YR_CTE},
by_area AS (SELECT area_code, yr AS year, CAST(coalesce(sum(all_ages), 0) AS BIGINT) AS deaths
            FROM deaths_yr WHERE yr IS NOT NULL GROUP BY area_code, yr)
SELECT year, CAST(rank AS INTEGER) AS rank, area_code, deaths FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY deaths DESC, area_code) AS rank
  FROM by_area) t WHERE rank <= 10"""

DEATHS_YOY_CHANGE_SQL = f"""WITH {_DEATHS_YR_CTE},
yearly AS (SELECT cause_of_death_description, yr AS year,
                  CAST(coalesce(sum(all_ages), 0) AS BIGINT) AS deaths
           FROM deaths_yr WHERE yr IS NOT NULL GROUP BY cause_of_death_description, yr)
SELECT a.cause_of_death_description, a.year, a.deaths, b.deaths AS prev_deaths,
       a.deaths - b.deaths AS change
FROM yearly a LEFT JOIN yearly b
  ON a.cause_of_death_description = b.cause_of_death_description AND b.year = a.year - 1"""

DEATHS_LONG_BANDS_SQL = (f"WITH {SILVER_DEATHS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT year, sex, area_code, icd_10_code, cause_of_death_description, '{b}' AS band, "
    f"CAST({i} AS INTEGER) AS band_order, {b} AS deaths FROM silver_deaths"
    for i, b in enumerate(BANDS, start=1)))

DEATHS_AGE_PROFILE_SQL = (f"WITH {SILVER_DEATHS_CTE},\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT cause_of_death_description, '{b}' AS band, {i} AS band_order, {b} AS deaths "
    f"FROM silver_deaths" for i, b in enumerate(BANDS, start=1)) + """),
sums AS (SELECT cause_of_death_description, band, band_order,
                CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
         FROM long GROUP BY cause_of_death_description, band, band_order)
SELECT cause_of_death_description, band, CAST(band_order AS INTEGER) AS band_order, deaths,
       CASE WHEN sum(deaths) OVER (PARTITION BY cause_of_death_description) <> 0
            THEN deaths / sum(deaths) OVER (PARTITION BY cause_of_death_description) END AS share
FROM sums""")

DEATHS_BAND_TOTAL_CHECK_SQL = (
    f"WITH {SILVER_DEATHS_CTE},\nb AS (SELECT year, sex, area_code, icd_10_code, all_ages, CAST("
    + " + ".join(f"coalesce({b}, 0)" for b in BANDS) + " AS BIGINT) AS band_sum, ("
    + " OR ".join(f"{b} IS NULL" for b in BANDS) + """) AS any_null FROM silver_deaths),
s AS (SELECT *, CASE WHEN all_ages IS NULL THEN 'missing_total'
                     WHEN NOT any_null AND band_sum <> all_ages THEN 'mismatch'
                     WHEN any_null AND band_sum > all_ages THEN 'exceeds' END AS status FROM b)
SELECT year, sex, area_code, icd_10_code, band_sum, all_ages, status FROM s WHERE status IS NOT NULL""")

SEX_TOTAL_CHECK_SQL = f"""WITH {_DEATHS_YR_CTE},
k AS (SELECT yr AS year, area_code, icd_10_code,
        CAST(CASE WHEN bool_or(sex = 'Males') THEN coalesce(sum(CASE WHEN sex = 'Males' THEN all_ages END), 0) END AS BIGINT) AS males,
        CAST(CASE WHEN bool_or(sex = 'Females') THEN coalesce(sum(CASE WHEN sex = 'Females' THEN all_ages END), 0) END AS BIGINT) AS females,
        CAST(CASE WHEN bool_or(sex = 'Persons') THEN coalesce(sum(CASE WHEN sex = 'Persons' THEN all_ages END), 0) END AS BIGINT) AS persons
      FROM deaths_yr WHERE yr IS NOT NULL AND sex IN ('Males', 'Females', 'Persons')
      GROUP BY yr, area_code, icd_10_code)
SELECT year, area_code, icd_10_code, males, females, persons FROM k
WHERE (persons IS NOT NULL OR (males IS NOT NULL AND females IS NOT NULL))
  AND (persons IS NULL OR males IS NULL OR females IS NULL OR persons <> males + females)"""
