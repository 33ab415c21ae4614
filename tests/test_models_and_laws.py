"""Queries without an SQL statement: brute force, held-out accuracy, error bounds and laws."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from strata.operators.clean import rename_columns, require_not_null
from strata.plans import audits, catalog, deaths, names, panel
from strata.plans.specs import DEATHS, PANEL, SNAPSHOT


def test_deaths_forecast_equals_per_series_fit(spark, odd):
    got = {(r.cause_of_death_description, r.sex): r for r in deaths.deaths_forecast(spark, odd).collect()}
    yearly = deaths.deaths_by_cause_year(spark, odd).toPandas()
    for (cause, sex), series in yearly.groupby(["cause_of_death_description", "sex"], dropna=False):
        key = (cause, None if pd.isna(sex) else sex)
        series = series.sort_values("year")
        x, y = series.year.to_numpy(float), series.deaths.to_numpy(float)
        if len(x) >= 2 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
        else:
            slope, intercept = 0.0, y.mean()
        target = yearly.year.max() + 1
        assert got[key].forecast_year == int(target)
        assert math.isclose(got[key].forecast_deaths, max(intercept + slope * target, 0.0), rel_tol=1e-6, abs_tol=1e-6)


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r.year: r.entities for r in panel.approx_distinct_entities_per_year(spark, sf01).collect()}
    raw = pd.read_parquet(f"{sf01}/consumption_panel.parquet")
    exact = raw.dropna(subset=["entity"]).groupby("year").entity.nunique()
    assert set(got) == set(raw.year.unique())
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf01):
    got = panel.approx_consumption_quantiles(spark, sf01).toPandas()
    rows = panel.continent_backfill(spark, sf01).where("continent IS NOT NULL").toPandas()
    for r in got.itertuples():
        values = np.sort(rows[(rows.continent == r.continent) & (rows.year == r.year)]
                         .total_alcohol_consumption_per_capita.to_numpy())
        assert len(values) == r.n
        tolerance = max(1, 0.01 * r.n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * r.n)) <= tolerance + 1


def test_identity_clusters_equal_union_find(spark, odd):
    raw = pd.read_parquet(f"{odd}/consumption_panel.parquet").dropna(subset=["entity", "code"])
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, code in raw[["entity", "code"]].drop_duplicates().itertuples(index=False):
        a, b = find(("name", name)), find(("code", code))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {(k, v, min(v2 for k2, v2 in members if k2 == "code"))
                for members in groups.values() for k, v in members}
    got = {tuple(r) for r in names.country_identity_clusters(spark, odd).collect()}
    assert got == expected


def test_payloads_equal_python_rendering(spark, odd):
    def drop_none(o):
        if isinstance(o, dict):
            return {k: drop_none(v) for k, v in o.items() if v is not None}
        if isinstance(o, list):
            return [drop_none(v) for v in o]
        return o

    expected = {}
    for r in pq.read_table(f"{odd}/catalog_commits.parquet").to_pylist():
        at = r["author_time"]
        meta = {"author": r["author"], "message": r["message"], "signedOffBy": r["signed_off_by"],
                "authorTime": at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ") if at else None,
                "properties": dict(r["properties"]) if r["properties"] is not None else None}
        expected[r["commit_id"]] = (r["branch"], drop_none({"commitMeta": meta, "operations": r["operations"]}))
    got = {r.commit_id: (r.branch, json.loads(r.payload))
           for r in catalog.commit_payload_json(spark, odd).collect()}
    assert got == expected


def test_silver_and_rejected_rows_account_for_every_raw_row(spark, odd):
    rejected = Counter(r.source for r in audits.build_rejected_rows(spark, odd).collect())
    for spec in (PANEL, SNAPSHOT, DEATHS):
        raw = spark.read.parquet(f"{odd}/{spec.raw_table}.parquet")
        kept = require_not_null(rename_columns(raw, spec.renames), spec.required).count()
        assert kept + rejected[spec.raw_table] == raw.count()


def test_forecast_backtest_equals_per_series_fit_without_last_year(spark, odd):
    got = {(r.cause_of_death_description, r.sex): r for r in deaths.deaths_forecast_backtest(spark, odd).collect()}
    yearly = deaths.deaths_by_cause_year(spark, odd).toPandas()
    assert len(got) == yearly.groupby(["cause_of_death_description", "sex"], dropna=False).ngroups
    for (cause, sex), series in yearly.groupby(["cause_of_death_description", "sex"], dropna=False):
        key = (cause, None if pd.isna(sex) else sex)
        series = series.sort_values("year")
        held, train = series.iloc[-1], series.iloc[:-1]
        assert got[key].holdout_year == held.year and got[key].actual_deaths == held.deaths
        if train.empty:
            assert got[key].forecast_deaths is None and got[key].train_years == 0
            continue
        x, y = train.year.to_numpy(float), train.deaths.to_numpy(float)
        slope, intercept = np.polyfit(x, y, 1) if len(x) >= 2 else (0.0, y.mean())
        expected = max(intercept + slope * held.year, 0.0)
        assert math.isclose(got[key].forecast_deaths, expected, rel_tol=1e-6, abs_tol=1e-6)
