"""Stored silver follows its input files, and analyses read only what they need of it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import rows_of_spark

from strata import __version__
from strata.plans import deaths, medallion
from strata.plans.specs import DEATHS, PANEL
from strata.plans.stored import BUILD_LOG_SCHEMA, BUILD_LOG_TABLE, input_state, stored_silver
from strata.sources.raw import raw_path
from strata.sources.tables import append_table
from strata.streaming.silver import streaming_silver_panel


@pytest.fixture()
def landed(odd, scratch_dir):
    """A folder with a copy of the deaths sheet that a test may change."""
    pq.write_table(pq.read_table(f"{odd}/specific_deaths.parquet"), f"{scratch_dir}/specific_deaths.parquet")
    return scratch_dir


def test_unchanged_inputs_are_built_once(spark, landed):
    first = stored_silver(spark, landed, DEATHS)
    assert rows_of_spark(first) == rows_of_spark(medallion.silver_frame(spark, landed, DEATHS))
    assert set(stored_silver(spark, landed, DEATHS).inputFiles()) == set(first.inputFiles())


def test_changed_inputs_give_the_new_result(spark, landed):
    path = f"{landed}/specific_deaths.parquet"
    before = deaths.deaths_by_area_year(spark, landed)
    assert before.count()
    rows = pq.read_table(path)
    name = rows.schema.get_field_index("area_code")
    pq.write_table(rows.set_column(name, "area_code", pa.array(["elsewhere"] * rows.num_rows)), path)
    after = deaths.deaths_by_area_year(spark, landed)
    assert {row.area_code for row in after.collect()} == {"elsewhere"}


def test_a_build_without_files_is_replaced(spark, landed):
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=1)
    gone = (DEATHS.silver_table, input_state(spark, raw_path(landed, DEATHS.raw_table)), __version__, later, f"{landed}/gone")
    append_table(spark.createDataFrame([gone], BUILD_LOG_SCHEMA), BUILD_LOG_TABLE)
    assert rows_of_spark(stored_silver(spark, landed, DEATHS)) == rows_of_spark(medallion.silver_frame(spark, landed, DEATHS))


def test_analyses_read_only_their_columns(spark, landed):
    plan = deaths.deaths_by_cause_year(spark, landed)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "all_ages" in read and "area_code" not in read and "aged" not in read


def test_streamed_silver_carries_columns_that_are_not_declared(spark, odd, scratch_dir):
    rows = pq.read_table(f"{odd}/consumption_panel.parquet")
    rows = rows.append_column("survey wave", pa.array([i % 2 for i in range(rows.num_rows)]))
    pq.write_table(rows, f"{scratch_dir}/consumption_panel.parquet")
    streamed = streaming_silver_panel(spark, scratch_dir)
    batch = medallion.silver_frame(spark, scratch_dir, PANEL)
    assert streamed.columns == batch.columns and len(streamed.columns) == rows.num_columns
    assert rows_of_spark(streamed) == rows_of_spark(batch) != Counter()
