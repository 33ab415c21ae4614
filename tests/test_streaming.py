"""Streams over several files arriving out of order, with a stop and restart mid-way."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import duck_rows, rows_of_spark
from pyspark.sql import functions as F

from strata.plans import catalog, medallion
from strata.sources.raw import COMMITS_SCHEMA, DEATHS_SCHEMA, PANEL_SCHEMA
from strata.sources.tables import read_table
from strata.streaming import commits as streams
from strata.streaming.silver import run_silver_stream
from strata.streaming.sinks import KeyedTable, LostStateError


def _write_chunks(table: pa.Table, folder: str, prefix: str, order: list[int], chunks: int) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for n, i in enumerate(order):
        path = os.path.join(folder, f"{prefix}-{n:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stream(spark, folder, schema, prefix):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("pathGlobFilter", f"{prefix}-*.parquet").parquet(folder))


def test_current_state_survives_out_of_order_files_and_restart(spark, odd, scratch_dir):
    table = pq.read_table(f"{odd}/catalog_commits.parquet")
    order = list(range(6))
    random.Random(1).shuffle(order)   # older commits arrive after newer ones
    source = os.path.join(scratch_dir, "commits")
    _write_chunks(table, source, "part", order[:3], 6)
    checkpoint = os.path.join(scratch_dir, "ckpt")
    streams.run_current_state(_stream(spark, source, COMMITS_SCHEMA, "part"), checkpoint, table="state_t")
    # Restart on the same checkpoint after the rest (including redelivered files) arrive.
    rest = [(n + 3, i) for n, i in enumerate(order[3:])]
    size = -(-table.num_rows // 6)
    for n, i in rest:
        pq.write_table(table.slice(i * size, size), os.path.join(source, f"part-{n:03d}.parquet"))
    pq.write_table(table.slice(0, 50), os.path.join(source, "part-900.parquet"))
    streams.run_current_state(_stream(spark, source, COMMITS_SCHEMA, "part"), checkpoint, table="state_t")
    got = rows_of_spark(read_table(spark, "state_t").select(*catalog.STATE_COLUMNS))
    _, expected = duck_rows(catalog.PUBLISH_LOG_CURRENT_SQL, odd)
    assert got == expected


def test_a_new_session_goes_on_from_the_checkpoint(spark, odd, scratch_dir):
    """Another session has a catalog that knows no table; dropping the views stands for that."""
    table = pq.read_table(f"{odd}/catalog_commits.parquet")
    source, size = os.path.join(scratch_dir, "commits"), -(-table.num_rows // 2)
    os.makedirs(source)
    for n in range(2):
        pq.write_table(table.slice(n * size, size), os.path.join(source, f"part-{n}.parquet"))
        streams.run_current_state(_stream(spark, source, COMMITS_SCHEMA, "part"), os.path.join(scratch_dir, "state"), table="state_n")
        streams.run_hourly_counts(_stream(spark, source, COMMITS_SCHEMA, "part"), os.path.join(scratch_dir, "hours"), table="hours_n")
        if not n:
            for name in ("state_n", "hours_n"):
                spark.sql(f"DROP VIEW {name}")
                for turn in (0, 1):
                    spark.sql(f"DROP TABLE IF EXISTS {name}_files_{turn}")
    for name, sql in (("state_n", catalog.PUBLISH_LOG_CURRENT_SQL), ("hours_n", streams.COMMITS_PER_BRANCH_HOUR_SQL)):
        assert rows_of_spark(read_table(spark, name)) == duck_rows(sql, odd)[1]


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table = KeyedTable("bucketed", rows.schema, ("k",), scratch_dir, buckets=8)
    assert len(table.merge(rows, 0)) == 8
    one = spark.createDataFrame([(7, "new", False), (7_000, "gone", True)], "k long, v string, deleted boolean")
    for _ in range(2):  # a batch that runs again after a stop changes nothing more
        assert len(table.merge(one.where("k = 7"), 1)) == 1
    table.merge(one.where("k = 7000"), 2, F.col("deleted"))
    assert {r.k: r.v for r in read_table(spark, "bucketed").collect()} == {k: "new" if k == 7 else "old" for k in range(200)}
    table.merge(rows.withColumn("deleted", F.lit(True)), 3, F.col("deleted"))
    assert read_table(spark, "bucketed").count() == 0
    with pytest.raises(LostStateError):
        KeyedTable("bucketed", rows.schema, ("k",), f"{scratch_dir}/other").merge(rows, 4)


def test_dedup_stream_appends_each_commit_once(spark, odd, scratch_dir):
    table = pq.read_table(f"{odd}/catalog_commits.parquet")
    source = os.path.join(scratch_dir, "commits")
    _write_chunks(table, source, "part", list(range(4)), 4)
    out, checkpoint = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ckpt")
    streams.run_commit_dedup(_stream(spark, source, COMMITS_SCHEMA, "part"), out, checkpoint)
    streams.run_commit_dedup(_stream(spark, source, COMMITS_SCHEMA, "part"), out, checkpoint)
    ids = Counter(r.commit_id for r in spark.read.parquet(out).select("commit_id").collect())
    assert set(ids.values()) == {1}
    assert len(ids) == len(set(table.column("commit_id").to_pylist()))


def test_hourly_counts_keep_very_late_commits_and_survive_a_wrong_clock(spark, scratch_dir):
    """Made-up commits: one dated far in the future, then one that arrives a year late."""
    times = [datetime(2025, 6, 1, 10), datetime(2099, 1, 1), datetime(2024, 6, 1, 10), datetime(2025, 6, 1, 10, 30)]
    for i, time in enumerate(times):
        row = (i, "main", None, None, time, datetime(2025, 6, 1, 11), "", None, [])
        folder = os.path.join(scratch_dir, f"part-{i}")
        spark.createDataFrame([row], COMMITS_SCHEMA).coalesce(1).write.parquet(folder)
        streams.run_hourly_counts(
            spark.readStream.schema(COMMITS_SCHEMA).parquet(os.path.join(scratch_dir, "part-*")),
            os.path.join(scratch_dir, "ckpt"), table="hourly_late")
    counts = {r.window_start: r.commits for r in read_table(spark, "hourly_late").collect()}
    assert counts == {times[0]: 2, times[1]: 1, times[2]: 1}


def test_hourly_counts_equal_batch_counts(spark, sf01, scratch_dir):
    # Commits in receiving order: first deliveries are at most three days late.
    odd = sf01
    table = pq.read_table(f"{odd}/catalog_commits.parquet")
    source = os.path.join(scratch_dir, "commits")
    _write_chunks(table, source, "part", list(range(5)), 5)
    streams.run_hourly_counts(_stream(spark, source, COMMITS_SCHEMA, "part"),
                              os.path.join(scratch_dir, "ckpt"), table="hourly_t")
    got = rows_of_spark(read_table(spark, "hourly_t"))
    _, expected = duck_rows(streams.COMMITS_PER_BRANCH_HOUR_SQL, odd)
    assert got == expected


def test_streaming_silver_panel_ignores_late_repeats(spark, odd, scratch_dir):
    table = pq.read_table(f"{odd}/consumption_panel.parquet")
    source = os.path.join(scratch_dir, "panel")
    _write_chunks(table, source, "part", list(range(4)), 4)
    # A repeat of early rows arriving much later adds nothing.
    pq.write_table(table.slice(0, 300), os.path.join(source, "part-999.parquet"))
    out, quarantine = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "quarantine")
    run_silver_stream(_stream(spark, source, PANEL_SCHEMA, "part"), medallion.PANEL, out, quarantine,
                      os.path.join(scratch_dir, "ckpt"))
    got = rows_of_spark(spark.read.parquet(out).select(*medallion.silver_frame(spark, odd, medallion.PANEL).columns))
    _, expected = duck_rows(medallion.SILVER_PANEL_SQL, odd)
    assert got == expected
    raw_rows = table.num_rows + 300
    kept_before_dedup = medallion.silver_frame(spark, odd, medallion.PANEL).count()
    rejected = spark.read.parquet(quarantine).count()
    assert rejected > 0 and rejected + kept_before_dedup <= raw_rows


def test_streaming_silver_restart_neither_loses_nor_repeats(spark, odd, scratch_dir):
    table = pq.read_table(f"{odd}/specific_deaths.parquet")
    source = os.path.join(scratch_dir, "deaths")
    size = -(-table.num_rows // 4)
    _write_chunks(table, source, "part", [0, 1], 4)
    out, quarantine = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "quarantine")
    checkpoint = os.path.join(scratch_dir, "ckpt")
    run_silver_stream(_stream(spark, source, DEATHS_SCHEMA, "part"), medallion.DEATHS, out, quarantine, checkpoint)
    for n, i in ((2, 2), (3, 3)):
        pq.write_table(table.slice(i * size, size), os.path.join(source, f"part-{n:03d}.parquet"))
    pq.write_table(table.slice(0, 500), os.path.join(source, "part-900.parquet"))  # late repeats
    run_silver_stream(_stream(spark, source, DEATHS_SCHEMA, "part"), medallion.DEATHS, out, quarantine, checkpoint)
    columns = medallion.silver_frame(spark, odd, medallion.DEATHS).columns
    got = rows_of_spark(spark.read.parquet(out).select(*columns))
    _, expected = duck_rows(medallion.SILVER_DEATHS_SQL, odd)
    assert got == expected


def test_streaming_silver_keeps_no_state_beside_its_table(spark, scratch_dir):
    """Without its checkpoint the stream reads everything again, and still adds only what the table lacks."""
    source, out = os.path.join(scratch_dir, "deaths"), os.path.join(scratch_dir, "silver")
    # Made-up registrations: one comes twice, one has no cause.
    rows = [("2001", "Males", "A1", "Area", None, cause, *[0] * 21) for cause in ("a", "a", "b", None)]
    for run in range(2):
        more = [("2002", *rows[0][1:])] if run else rows
        spark.createDataFrame(more, DEATHS_SCHEMA).write.mode("append").parquet(source)
        checkpoint = os.path.join(scratch_dir, f"ckpt-{run}")
        run_silver_stream(spark.readStream.schema(DEATHS_SCHEMA).parquet(source), medallion.DEATHS, out,
                          os.path.join(scratch_dir, f"quarantine-{run}"), checkpoint)
        assert not os.path.exists(os.path.join(checkpoint, "clean", "state"))
    found = spark.read.parquet(out).select("year", "cause_of_death_description").collect()
    assert sorted(map(tuple, found)) == [("2001", "a"), ("2001", "b"), ("2002", "a")]


def test_streams_follow_their_input_in_one_session(spark, sf001, scratch_dir):
    """A table may be a folder of part files, and a second call must not return the first one's rows."""
    part = spark.read.parquet(f"{sf001}/catalog_commits.parquet").where("commit_id % 2 = 0")
    part.repartition(3).write.parquet(f"{scratch_dir}/catalog_commits.parquet")
    for source in (sf001, scratch_dir):
        state = streams.commit_stream_current_state(spark, source)
        assert sorted(map(str, state.collect())) == sorted(map(str, catalog.publish_log_current(spark, source).collect()))
        clean = streams.commit_stream_dedup(spark, source)
        assert clean.count() == spark.read.parquet(f"{source}/catalog_commits.parquet").select("commit_id").distinct().count()
