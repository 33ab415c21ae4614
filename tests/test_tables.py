"""Whole-table replacement, partitioning, append-only logs and the layer inventory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.plans.catalog import append_new
from strata.sources import tables
from strata.sources.tables import layer_inventory, read_table, replace_table


def test_replace_changes_schema_and_never_appends(spark):
    first = spark.createDataFrame([("a", 1.5)], "name string, score double")
    replace_table(first, "t_replace")
    second = spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "id int, label string, n bigint")
    out = replace_table(second, "t_replace")
    assert out.columns == ["id", "label", "n"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", 10), (2, "y", 20)]
    again = replace_table(second, "t_replace")
    assert again.count() == 2


def test_failed_replacement_keeps_previous_table(spark):
    good = spark.createDataFrame([(1,), (2,)], "v int")
    replace_table(good, "t_failing")
    boom = spark.createDataFrame([("1",), ("x",)], "s string").select(
        F.col("s").cast("int").alias("v"))  # the cast fails at run time under ANSI rules
    with pytest.raises(Exception):
        replace_table(boom, "t_failing")
    assert sorted(r.v for r in read_table(spark, "t_failing").collect()) == [1, 2]


def test_empty_input_gives_empty_table_with_new_schema(spark):
    replace_table(spark.createDataFrame([(1,)], "a int"), "t_empty")
    out = replace_table(spark.createDataFrame([], "b string, c double"), "t_empty")
    assert out.count() == 0 and out.columns == ["b", "c"]


def test_replace_from_itself(spark):
    replace_table(spark.createDataFrame([(1,), (2,)], "v int"), "t_self")
    doubled = read_table(spark, "t_self").select((F.col("v") * 2).alias("v"))
    assert sorted(r.v for r in replace_table(doubled, "t_self").collect()) == [2, 4]


def test_partitioned_table_keeps_rows_order_and_prunes(spark):
    rows = [(f"c{i}", 2000 + i % 3 if i % 5 else None, float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "name string, year int, value double")
    out = replace_table(df, "t_parts", partition_by=("year",))
    assert out.columns == ["name", "year", "value"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows, key=str)
    assert spark.sql("SHOW PARTITIONS t_parts").count() == 4
    plan = read_table(spark, "t_parts").where("year = 2001")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2001" in plan
    assert read_table(spark, "t_parts").where("year = 2001").count() == sum(1 for r in rows if r[1] == 2001)


def test_append_new_is_idempotent(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    append_new(rows, "t_log", ["id"])
    append_new(rows, "t_log", ["id"])
    append_new(spark.createDataFrame([(3, "c")], "id bigint, v string"), "t_log", ["id"])
    assert sorted(r.id for r in read_table(spark, "t_log").collect()) == [1, 2, 3]


def test_layer_inventory_lists_only_layer_tables(spark):
    replace_table(spark.createDataFrame([(1,), (2,)], "v int"), "bronze_inventory_probe")
    spark.createDataFrame([(1,)], "v int").createOrReplaceTempView("silver_temp_view")
    rows = {r.table_name: (r.layer, r.row_count) for r in layer_inventory(spark).collect()}
    assert rows["bronze_inventory_probe"] == ("bronze", 2)
    assert "silver_temp_view" not in rows and "t_log" not in rows


@pytest.mark.parametrize("partition_by", [(), ("id",)])
def test_a_failed_rename_restores_the_old_table(spark, monkeypatch, partition_by):
    name = f"t_restored_{len(partition_by)}"
    tables.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), name, partition_by=partition_by)

    def fail(*_):
        raise RuntimeError("no rename")

    monkeypatch.setattr(tables, "_rename", fail)
    with pytest.raises(RuntimeError):
        tables.replace_table(spark.createDataFrame([(3,)], "id int"), name)
    assert {(r.id, r.v) for r in tables.read_table(spark, name).collect()} == {(1, "a"), (2, "b")}


def test_a_new_session_knows_the_rows_of_earlier_ones(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    append_new(rows, "t_old_log", ["id"])
    spark.sql("DROP TABLE t_old_log")  # as if this session had never seen it
    append_new(rows, "t_old_log", ["id"])
    assert spark.table("t_old_log").count() == 2
