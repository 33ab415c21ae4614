"""Physical plans: filters reach the scan, unused columns are not read, and Python runs only
where Spark has no built-in (Unicode normal forms, workbook decoding)."""

from __future__ import annotations

import pytest
from conftest import rows_of_spark
from pyspark.sql.classic.dataframe import DataFrame

from strata.operators import gather
from strata.plans import catalog, deaths, medallion, panel
from strata.plans.specs import DEATHS, PANEL

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_filters_reach_the_scan(spark, sf001):
    plan = _plan(medallion.silver_frame(spark, sf001, PANEL))
    assert "PushedFilters: [IsNotNull(alcohol_per_capita_15plus), IsNotNull(gdp_per_capita_ppp_2017)" in plan


def test_year_dimension_reads_only_needed_columns(spark, sf001):
    plan = _plan(medallion.build_dim_year(medallion.silver_frame(spark, sf001, PANEL)))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "continent" not in read_schema and "code" not in read_schema


def test_commit_state_prunes_nested_fields(spark, sf001):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(catalog.publish_log_current(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "snapshotId" in read_schema and "schemaId" not in read_schema and "message" not in read_schema
    assert "Window" not in plan


@pytest.mark.parametrize("job", [
    medallion.fact_happiness_distinct_lookup, panel.continent_year_consumption,
    panel.top_countries_by_consumption, panel.consumption_interpolate_gaps, deaths.deaths_age_profile,
    deaths.sex_total_check, catalog.table_publish_history, catalog.commit_payload_json,
], ids=lambda f: f.__name__)
def test_no_python_on_the_row_path(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_hot_keys_are_combined_before_the_shuffle(spark, sf001):
    # Latest state per table key: a partial max runs on the map side, so a key holding a
    # large share of all operations crosses the shuffle as one row per task.
    state = _plan(catalog.publish_log_current(spark, sf001))
    assert "partial_max" in state
    # Exact dedup: partial aggregation before the exchange collapses groups of copies.
    dedup = _plan(medallion.silver_frame(spark, sf001, PANEL))
    assert dedup.count("HashAggregate") >= 2


def test_repeated_deaths_rows_are_found_after_one_shuffle(spark, sf001):
    # Rows of one area and year meet in a task before any of them is held in memory.
    plan = _plan(medallion.silver_frame(spark, sf001, DEATHS))
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


@pytest.mark.parametrize("rows", [medallion.silver_deaths, deaths.sex_total_check, deaths.deaths_cause_share_by_area],
                         ids=lambda f: f.__name__)
def test_larger_tables_get_more_tasks_instead_of_larger_ones(spark, sf001, monkeypatch, rows):
    expected, sizes = rows_of_spark(rows(spark, sf001)), []
    monkeypatch.setattr(gather, "ROWS_PER_TASK", 100)
    repartition = DataFrame.repartition
    monkeypatch.setattr(DataFrame, "repartition", lambda df, *to: sizes.append((df.count(), to[0])) or repartition(df, *to))
    assert rows_of_spark(rows(spark, sf001)) == expected
    assert sizes and all(count <= 100 * tasks for count, tasks in sizes)


@pytest.mark.parametrize("job", [deaths.deaths_yoy_change, deaths.deaths_cause_share_by_area], ids=lambda f: f.__name__)
def test_deaths_are_read_once(spark, sf001, job):
    assert _plan(job(spark, sf001)).count("FileScan parquet") == 1


def test_lookup_reduces_the_right_side_before_joining(spark, sf001):
    from strata.plans.specs import SNAPSHOT
    fact = medallion.build_fact_consumption(medallion.silver_frame(spark, sf001, PANEL),
                                            medallion.silver_frame(spark, sf001, SNAPSHOT))
    plan = _plan(fact)
    assert "partial_count" in plan and "Generate explode" in plan
