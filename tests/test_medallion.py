"""Silver and gold jobs against their SQL statement, on the dirty copy and at sf0.001."""

from __future__ import annotations

import json

import pytest
from conftest import assert_same_as_sql
from pyspark.sql import functions as F

from strata.plans import audits
from strata.plans import medallion as m
from strata.plans.specs import PANEL
from strata.sources.raw import PANEL_SCHEMA, MissingColumnError, read_raw

CASES = [
    (m.silver_panel, m.SILVER_PANEL_SQL),
    (m.silver_snapshot, m.SILVER_SNAPSHOT_SQL),
    (m.silver_deaths, m.SILVER_DEATHS_SQL),
    (m.fact_alcohol_consumption_gdp, m.FACT_CONSUMPTION_SQL),
    (m.fact_happiness_alcohol_consumption, m.FACT_HAPPINESS_SQL),
    (m.fact_happiness_distinct_lookup, m.FACT_HAPPINESS_DISTINCT_LOOKUP_SQL),
    (m.fact_alcohol_specific_deaths, m.FACT_DEATHS_SQL),
    (m.dim_country, m.DIM_COUNTRY_SQL),
    (m.dim_year, m.DIM_YEAR_SQL),
    (m.dim_death_cause, m.DIM_DEATH_CAUSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_dirty_data(spark, odd, job, sql):
    assert_same_as_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_at_small_scale(spark, sf001, job, sql):
    assert_same_as_sql(job(spark, sf001), sql, sf001)


def test_bronze_load_counts_every_row(spark, odd):
    rows = {r.table_name: (r.column_count, r.row_count) for r in m.bronze_load(spark, odd).collect()}
    raw = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in
           ("consumption_panel", "happiness_snapshot", "specific_deaths")}
    assert rows["bronze_alcohol_consumption_gdp"] == (7, raw["consumption_panel"].count())
    assert rows["bronze_happiness_alcohol_consumption"] == (9, raw["happiness_snapshot"].count())
    assert rows["bronze_alcohol_specific_deaths"] == (27, raw["specific_deaths"].count())
    again = {r.table_name: r.row_count for r in m.bronze_load(spark, odd).collect()}
    assert again == {k: v[1] for k, v in rows.items()}


def test_silver_panel_is_partitioned_and_prunes(spark, sf001):
    m.silver_panel(spark, sf001)
    parts = spark.sql(f"SHOW PARTITIONS {m.PANEL.silver_table}").count()
    years = spark.table(m.PANEL.silver_table).select("year").distinct().count()
    assert parts == years
    plan = spark.table(m.PANEL.silver_table).where("year = 2015")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2015" in plan


def test_columns_that_no_schema_declares_reach_silver(spark, sf001, scratch_dir):
    raw = read_raw(spark, sf001, "consumption_panel").withColumn("survey wave", F.col("year") % 3)
    raw.write.parquet(f"{scratch_dir}/consumption_panel.parquet")
    silver = m.silver_frame(spark, scratch_dir, PANEL)
    assert silver.columns == [*m.silver_frame(spark, sf001, PANEL).columns, "survey_wave"]
    assert silver.where("survey_wave = year % 3").count() == m.silver_frame(spark, sf001, PANEL).count()


def test_a_missing_column_is_an_error(spark, sf001, scratch_dir):
    raw = read_raw(spark, sf001, "consumption_panel").drop("continent")
    raw.write.parquet(f"{scratch_dir}/consumption_panel.parquet")
    with pytest.raises(MissingColumnError, match="continent"):
        m.silver_frame(spark, scratch_dir, PANEL)


def test_rejected_rows_carry_reasons_and_record(spark, scratch_dir):
    """Made-up panel rows: a complete one, one without values and one with NaN beside a null."""
    rows = [("Arland", "ARL", 2010, 5.0, 900.0, 10, None), (None, "BRL", 2011, None, 800.0, None, "Europe"),
            ("Corland", None, 2012, None, float("nan"), 30, None)]
    raw = spark.createDataFrame(rows, PANEL_SCHEMA)
    got = {tuple(r.reasons): json.loads(r.record) for r in audits.rejected_rows_of(raw, PANEL).collect()}
    assert got == {
        ("total_alcohol_consumption_per_capita", "population", "country_name"):
            {"code": "BRL", "year": 2011, "gdp_per_capita_ppp_2017": 800.0, "continent": "Europe"},
        ("total_alcohol_consumption_per_capita",):
            {"entity": "Corland", "year": 2012, "gdp_per_capita_ppp_2017": "NaN", "population_estimate": 30},
    }
