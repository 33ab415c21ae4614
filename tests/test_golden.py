"""Hand-made rows that pin the deliberate row multiplicities of the gold layer.

All names, codes and figures are invented for the test.
"""

from __future__ import annotations

from collections import Counter

import pytest

from strata.plans import medallion as m
from strata.plans.specs import DEATHS, PANEL, SNAPSHOT
from strata.sources.raw import DEATHS_SCHEMA, PANEL_SCHEMA, SNAPSHOT_SCHEMA

PANEL_ROWS = [
    ("Arland", "ARL", 2015, 9.5, 40000.5, 1000, "Europe"),
    ("Arland", "ARL", 2018, 9.0, 42000.0, 1100, None),
    ("Arland", "ARL", 2018, 9.0, 42000.0, 1100, None),
    ("Borvia", "BOR", 2018, 2.5, 8000.0, 500, None),
    ("Borvia", "BOR", 2010, None, 7000.0, 450, None),
    ("World", None, 2018, 6.0, 17000.0, 7600000000, None),
    (None, "XXX", 2018, 1.0, 1.0, 1, None),
]
SNAPSHOT_ROWS = [
    ("Arland", "West", "north", 7.5, 930, 53.5, 220, 80, 270),
    ("Borvia", "East", "south", 5.0, 700, 8.1, 40, 20, 5),
    ("Borvia", "East", "south", 5.0, 701, 8.1, 40, 20, 5),
    ("Cestia", "East", None, 4.0, None, 2.0, 10, 5, 1),
    ("Cestia", "East", None, 4.0, None, 2.0, 10, 5, 1),
    ("Dunmar", "West", "north", 6.0, 800, 20.0, 100, None, 30),
]
BANDS_A = [0, 0, 0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 3, 3, 2, 1, 1, 0, 0]
DEATHS_ROWS = [
    ("2001", "Males", "E1", "Area", "X1", "Cause A", *BANDS_A, 30),
    ("2001", "Males", "E1", "Area", "X1", "Cause A", *BANDS_A, 30),
    ("2001", "Males", "E1", "Area", "X2", "Cause A", *([0] * 8 + [1] * 5 + [0] * 7), 5),
    ("2018", None, "E1", "Area", "X3", "Cause B", *([0] * 10 + [2] * 3 + [0] * 6 + [1]), 7),
    (None, "Females", "E1", "Area", "X1", "Cause A", *([0] * 10 + [1] + [0] * 9), 1),
    ("2018", "Females", "E1", "Area", "X4", None, *([0] * 11 + [1] + [0] * 8), 1),
]


@pytest.fixture()
def silver(spark):
    panel = m.build_silver(m.build_bronze(spark.createDataFrame(PANEL_ROWS, PANEL_SCHEMA)), PANEL)
    snapshot = m.build_silver(m.build_bronze(spark.createDataFrame(SNAPSHOT_ROWS, SNAPSHOT_SCHEMA)), SNAPSHOT)
    deaths = m.build_silver(m.build_bronze(spark.createDataFrame(DEATHS_ROWS, DEATHS_SCHEMA)), DEATHS)
    return panel, snapshot, deaths


def _bag(df, *cols):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_silver_counts(silver):
    panel, snapshot, deaths = silver
    assert (panel.count(), snapshot.count(), deaths.count()) == (4, 4, 3)


def test_consumption_fact_repeats_per_snapshot_match(silver):
    panel, snapshot, _ = silver
    fact = m.build_fact_consumption(panel, snapshot)
    assert _bag(fact, "country_code", "year") == Counter(
        {("ARL", 2015): 1, ("ARL", 2018): 1, ("BOR", 2018): 2, (None, 2018): 1})


def test_happiness_fact_repeats_per_panel_row(silver):
    panel, snapshot, _ = silver
    fact = m.build_fact_happiness(snapshot, panel)
    assert _bag(fact, "country_code", "year") == Counter(
        {("ARL", 2018): 2, ("BOR", 2018): 2, (None, 2018): 1})
    distinct = m.build_fact_happiness(snapshot, panel, distinct_lookup=True)
    assert _bag(distinct, "country_code") == Counter({("ARL",): 1, ("BOR",): 2, (None,): 1})


def test_deaths_fact_and_dimensions(silver):
    panel, _, deaths = silver
    fact = m.build_fact_deaths(deaths)
    assert _bag(fact, "year", "sex", "cause_of_death_description", "all_ages") == Counter(
        {("2001", "Males", "Cause A", 30): 1, ("2001", "Males", "Cause A", 5): 1, ("2018", None, "Cause B", 7): 1})
    assert _bag(m.build_dim_country(panel)) == Counter(
        {("ARL", "Arland", "Europe"): 1, ("ARL", "Arland", None): 1, ("BOR", "Borvia", None): 1,
         (None, "World", None): 1})
    assert _bag(m.build_dim_year(panel)) == Counter({(2015,): 1, (2018,): 1})
    assert _bag(m.build_dim_death_cause(deaths)) == Counter({("Cause A",): 1, ("Cause B",): 1})
