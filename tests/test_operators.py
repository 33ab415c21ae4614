"""Operators on small frames built here, including odd rows, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from conftest import rows_of_spark
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.casts import lenient_int
from strata.functions.names import find_collisions, normal_form_text, sanitize_name
from strata.functions.time import utc_day, utc_iso_text
from strata.operators.clean import (ColumnCollisionError, drop_duplicate_rows, rename_columns,
                                    require_not_null, sanitize_columns)
from strata.operators.fuzzy import edit_distance_pairs
from strata.operators.graph import bipartite_components
from strata.operators.rank import global_rank, top_k_per_group


@pytest.mark.parametrize("raw,clean", [("a b,(c)", "a_b__c_"), ("x=$+", "x_$+"), ("90+", "90+"),
                                       ("per capita", "per_capita"), ("{a;b}\n\t", "_a_b___"),
                                       ("HappinessScore", "HappinessScore")])
def test_sanitize_name(raw, clean):
    assert sanitize_name(raw) == clean


@given(st.text(max_size=30))
def test_sanitize_keeps_length_and_is_idempotent(name):
    once = sanitize_name(name)
    assert len(once) == len(name)
    assert sanitize_name(once) == once


def test_sanitize_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["a b", "A,b"])
    with pytest.raises(ColumnCollisionError, match="'a b' and 'A,b'"):
        sanitize_columns(df)
    assert find_collisions(["x", "y"]) == []
    assert sanitize_columns(spark.createDataFrame([(1,)], ["a (b)"])).columns == ["a__b_"]


def test_rename_ignores_unknown_and_matches_case(spark):
    df = spark.createDataFrame([(1, 2)], ["Entity", "other"])
    out = rename_columns(df, {"entity": "country_name", "missing": "nothing"})
    assert out.columns == ["country_name", "other"]


def test_require_not_null_keeps_nan_and_empty_text(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (1.0, ""), (None, "b"), (2.0, None)], "x double, s string")
    out = sorted(require_not_null(df, ["x", "s"]).collect(), key=lambda r: r.s)
    assert [r.s for r in out] == ["", "a"]
    assert math.isnan(out[1].x)


def test_drop_duplicate_rows_nan_null_and_signed_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (None,), (0.0,), (-0.0,)], "x double")
    values = [r.x for r in drop_duplicate_rows(df).collect()]
    assert len(values) == 3
    assert sum(1 for v in values if v is None) == 1
    assert sum(1 for v in values if v is not None and math.isnan(v)) == 1


def test_drop_duplicate_rows_of_gathered_rows(spark):
    rows = [(1, "a", None, math.nan), (1, "a", None, math.nan), (1, "a", 0, 0.0), (1, "a", 0, -0.0),
            (None, "a", None, None), (None, "a", None, None), (2, None, 1, 1.0), (3, None, 1, 1.0)]
    df = spark.createDataFrame(rows, "area int, `a.b` string, n int, x double").select("x", "area", F.col("`a.b`"), "n")
    out = drop_duplicate_rows(df.repartition("area"), ("area",))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert out.schema == df.schema and out.count() == 5
    assert rows_of_spark(out) == rows_of_spark(drop_duplicate_rows(df))


def test_drop_duplicate_rows_with_maps_and_lists(spark):
    # Made-up commit-like rows: equal maps in a different insertion order are equal rows.
    rows = [(1, {"a": "1", "b": "2"}, ["x", "y"]), (1, {"b": "2", "a": "1"}, ["x", "y"]),
            (1, {"a": "1"}, ["x", "y"]), (1, None, ["x", "y"]), (1, {}, ["x", "y"]),
            (1, {"a": "1", "b": "2"}, ["y", "x"])]
    df = spark.createDataFrame(rows, "id int, m map<string,string>, l array<string>")
    out = drop_duplicate_rows(df)
    assert out.columns == df.columns
    assert out.count() == 5


@pytest.mark.parametrize("text,expected", [
    ("2018.9", 2018), (" 2018 ", 2018), ("2018.0", 2018), ("n/a", None), ("2019 [note 5]", None),
    ("[x]", None), (None, None), ("\t2015\n", 2015), ("-3.7", -3), ("1e3", 1000),
    ("99999999999", None), ("2147483647", 2147483647), ("", None), ("NaN", None),
    ("2018d", None), ("2018f", None), ("2018.99999999999", 2018)])
def test_lenient_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_int("t").alias("y")).first().y == expected


def _multiset(rows):
    from collections import Counter
    return Counter(tuple(r) for r in rows)


def test_top_k_per_group_with_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", f"c{i:04d}", rnd.randint(0, 50)) for i in range(3000)]
    rows += [(f"g{g}", f"c{i:04d}", rnd.randint(0, 50)) for g in range(5) for i in range(7)]
    df = spark.createDataFrame(rows, "grp string, code string, value int")
    got = top_k_per_group(df, ["grp"], [F.col("value").desc(), F.col("code").asc()], 10).collect()
    expected = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, r[1], r[2], i + 1) for i, r in enumerate(ranked)]
    assert sorted((r.grp, r.code, r.value, r["rank"]) for r in got) == sorted(expected)


def test_global_rank_numbers_rows_in_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 20), f"n{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, name string").repartition(7)
    ranked = global_rank(df, [F.col("v"), F.col("name")], partitions=5).collect()
    expected = {name: i + 1 for i, (v, name) in enumerate(sorted(rows))}
    assert {r.name: r["rank"] for r in ranked} == expected


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_pairs_equal_brute_force(spark):
    # Made-up country names, with accents, short names and near misses.
    left = ["arland", "borvia", "cestia", "dunmar", "ab", "zürich", "ile", "x"]
    right = ["arlnd", "arland s", "borvía", "borvia", "cestai", "dunmore", "a", "abc", "zurich",
             "île", "xy", "", "nothing alike"]
    lf = spark.createDataFrame([(s, s) for s in left], "name string, text string")
    rf = spark.createDataFrame([(s, s) for s in right], "name string, text string")
    got = {(r.left_key, r.right_key, r.distance) for r in edit_distance_pairs(lf, rf, "name", "text").collect()}
    expected = {(a, b, d) for a in left for b in right if 0 < (d := _levenshtein(a, b)) <= 2}
    assert got == expected


def test_bipartite_components_match_union_find(spark):
    # A long chain name0-code0-name1-code1-... plus small separate clusters.
    edges = [(f"name{i}", f"code{i:03d}") for i in range(40)] + [(f"name{i + 1}", f"code{i:03d}") for i in range(39)]
    edges += [("solo", "Z1"), ("solo", "A9"), ("pair", "M5")]
    df = spark.createDataFrame(edges, "name string, code string")
    names, codes = bipartite_components(df, "name", "code")
    got = {("n", r.node): r.label for r in names.collect()} | {("c", r.node): r.label for r in codes.collect()}
    assert got[("n", "name0")] == "code000" and got[("c", "code038")] == "code000"
    assert got[("n", "name39")] == "code000"
    assert got[("n", "solo")] == "A9" and got[("c", "Z1")] == "A9"
    assert got[("n", "pair")] == "M5"
    assert len(got) == 40 + 40 + 1 + 2 + 1 + 1


def test_utc_text_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = dt.datetime(2024, 3, 1, 23, 30, 5, 120, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
        rows = df.select(utc_iso_text("t").alias("s"), utc_day("t").alias("d")).collect()
        assert rows[0].s == "2024-03-01T23:30:05.000120Z"
        assert rows[0].d == dt.date(2024, 3, 1)
        assert rows[1].s is None and rows[1].d is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_normal_form():
    assert normal_form_text("  Cóte   d'Ivoire ") == "cóte d'ivoire"
    assert normal_form_text("ARLAND") == normal_form_text("arland ")
    assert normal_form_text(None) is None


def test_window_free_latest_equals_window(spark):
    rows = [("c1", 2001, "A"), ("c1", 2003, "B"), ("c1", 2003, "C"), ("c2", 1999, None)]
    df = spark.createDataFrame(rows, "code string, year int, v string")
    latest = df.groupBy("code").agg(F.max(F.struct("year", "v")).getField("v").alias("v"))
    w = Window.partitionBy("code").orderBy(F.col("year").desc(), F.col("v").desc())
    by_window = df.withColumn("r", F.row_number().over(w)).where("r = 1").select("code", "v")
    assert sorted(latest.collect()) == sorted(by_window.collect())


def test_dense_rank_per_group_equals_window(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([2000, 2001, 2002]), f"c{i}", float(rnd.randint(0, 30))) for i in range(1500)]
    df = spark.createDataFrame(rows, "year int, code string, gdp double")
    from strata.operators.rank import dense_rank_per_group
    got = dense_rank_per_group(df, ["year"], "gdp").select("year", "code", "gdp", "rank")
    w = Window.partitionBy("year").orderBy(F.col("gdp").desc())
    expected = df.select("year", "code", "gdp", F.dense_rank().over(w).cast("int").alias("rank"))
    assert sorted(got.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_results_do_not_depend_on_input_partitioning(spark, odd, partitions):
    from strata.plans import medallion as m
    from strata.plans.specs import PANEL, SNAPSHOT
    panel = m.silver_frame(spark, odd, PANEL)
    snapshot = m.silver_frame(spark, odd, SNAPSHOT)
    baseline = rows_of_spark(m.build_fact_happiness(snapshot, panel))
    shuffled = rows_of_spark(m.build_fact_happiness(snapshot.repartition(partitions),
                                                    panel.repartition(partitions)))
    assert shuffled == baseline
    once = drop_duplicate_rows(panel.repartition(partitions))
    assert rows_of_spark(drop_duplicate_rows(once)) == rows_of_spark(once)
    assert rows_of_spark(once) == rows_of_spark(panel)
    ranked = global_rank(snapshot.select("country_name", "happiness_score").repartition(partitions),
                         [F.col("happiness_score"), F.col("country_name")], partitions=4)
    order = [r.country_name for r in ranked.orderBy("rank").collect()]
    expected = [r.country_name for r in snapshot.orderBy("happiness_score", "country_name").collect()]
    assert order == expected


def test_current_state_later_put_wins_and_branches_stay_separate(spark):
    from strata.plans.catalog import build_current_state
    from strata.sources.raw import COMMITS_SCHEMA

    # Made-up commits: two PUTs of one key on main, one on dev, and a key deleted on main.
    def op(kind, key, snapshot):
        content = None if kind != "PUT" else ("ICEBERG_TABLE", f"/made/up/{snapshot}.json", snapshot, 1, 0, 0)
        return (kind, (key,), content)

    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "main", "a <a@example.com>", None, t, t, "first", {}, [op("PUT", ["db", "t1"], 10), op("PUT", ["db", "t2"], 20)]),
        (2, "main", "a <a@example.com>", None, t + dt.timedelta(hours=1), t + dt.timedelta(hours=1), "second", {},
         [op("PUT", ["db", "t1"], 11), op("DELETE", ["db", "t2"], None), op("UNCHANGED", ["db", "t1"], None)]),
        (3, "dev", "b <b@example.com>", None, t, t, "dev", None, [op("PUT", ["db", "t1"], 30)]),
        (2, "main", "a <a@example.com>", None, t + dt.timedelta(hours=1), t + dt.timedelta(hours=1), "second", {},
         [op("PUT", ["db", "t1"], 11), op("DELETE", ["db", "t2"], None), op("UNCHANGED", ["db", "t1"], None)]),
    ]
    state = {(r.branch, tuple(r.table_key)): r.snapshot_id
             for r in build_current_state(spark.createDataFrame(rows, COMMITS_SCHEMA)).collect()}
    assert state == {("main", ("db", "t1")): 11, ("dev", ("db", "t1")): 30}


def _lenient_reference(text):
    from decimal import Decimal, InvalidOperation
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    whole = int(value)
    return whole if -2 ** 31 <= whole < 2 ** 31 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(
    st.integers(-3_000_000_000, 3_000_000_000).map(str),
    st.decimals(-1e6, 1e6, allow_nan=False, places=3).map(str),
    st.tuples(st.integers(1990, 2030), st.sampled_from([" ", "  ", "\t", ""])).map(lambda t: f"{t[1]}{t[0]}{t[1]}"),
    st.sampled_from(["2019 [note 5]", "[x]", "", "n/a", "2017.0", "-0.5", "+12"]),
), min_size=1, max_size=25))
def test_lenient_int_matches_decimal_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.y for r in df.select(lenient_int("t").alias("y")).collect()]
    assert got == [_lenient_reference(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)),
                min_size=1, max_size=20))
def test_utc_iso_text_matches_python(spark, moments):
    aware = [m.replace(tzinfo=dt.timezone.utc) for m in moments]
    df = spark.createDataFrame([(m,) for m in aware], "t timestamp")
    got = [r.s for r in df.select(utc_iso_text("t").alias("s")).collect()]
    assert got == [m.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for m in aware]


def test_global_rank_spreads_one_repeated_key(spark):
    rows = [(7, "same")] * 3000 + [(i % 50, f"n{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "v int, name string")
    ranked = global_rank(df, [F.col("v"), F.col("name")], partitions=6)
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, len(rows) + 1))
    per_partition = ranked.where("name = 'same'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_partition) > 1
    expected = sorted(rows)
    got = [(r.v, r.name) for r in ranked.orderBy("rank").collect()]
    assert got == expected
