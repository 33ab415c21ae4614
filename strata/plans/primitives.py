"""The single steps the bronze/silver/gold jobs are built from, each runnable on its own
over the landed inputs: scanning a stored table, renaming, projecting, requiring values,
the two lookups, stamping a constant, and listing the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import rename_columns as rename, require_not_null as require
from strata.operators.model import lookup_values
from strata.plans import medallion
from strata.plans.specs import FACT_CONSUMPTION_COLUMNS, PANEL, SNAPSHOT, SNAPSHOT_YEAR
from strata.sources.raw import read_raw
from strata.sources.tables import layer_inventory as list_layers
from strata.sources.tables import read_table, replace_table


def table_scan(spark: SparkSession, source_dir: str, database: str = "default") -> DataFrame:
    """Store the bronze panel, then read its current state back by qualified name."""
    replace_table(medallion.bronze_frame(spark, source_dir, PANEL), PANEL.bronze_table,
                  database=database)
    return read_table(spark, PANEL.bronze_table, database)


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw panel under its business column names, every row kept."""
    return rename(read_raw(spark, source_dir, PANEL.raw_table), PANEL.renames)


def require_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renamed panel rows whose four required values are present (NaN counts as present)."""
    return require(rename_columns(spark, source_dir), PANEL.required)


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact columns of the silver panel, in order, duplicates kept."""
    return medallion.silver_frame(spark, source_dir, PANEL).select(*FACT_CONSUMPTION_COLUMNS)


def left_join_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver panel rows with the snapshot's GDP per head attached by exact country name."""
    panel = medallion.silver_frame(spark, source_dir, PANEL)
    snapshot = medallion.silver_frame(spark, source_dir, SNAPSHOT).select("country_name", "gdp_per_capita")
    return lookup_values(panel, snapshot, "country_name", ["gdp_per_capita"]).select(
        *panel.columns, "gdp_per_capita")


def left_join_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver snapshot rows with country codes looked up in the silver panel, once per match."""
    snapshot = medallion.silver_frame(spark, source_dir, SNAPSHOT)
    panel = medallion.silver_frame(spark, source_dir, PANEL).select("country_name", "country_code")
    return lookup_values(snapshot, panel, "country_name", ["country_code"]).select(
        *snapshot.columns, "country_code")


def constant_column(spark: SparkSession, source_dir: str, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """The undated silver snapshot stamped with its survey year."""
    return medallion.silver_frame(spark, source_dir, SNAPSHOT).withColumn("year", F.lit(year).cast("int"))


def layer_inventory(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Bronze tables landed from the inputs, then ``(layer, table_name, row_count)`` of
    every bronze, silver and gold table in the namespace."""
    medallion.bronze_load(spark, source_dir, database=database)
    return list_layers(spark, database)


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed tables.

_RENAMED = """SELECT entity AS country_name, code AS country_code, year,
       alcohol_per_capita_15plus AS total_alcohol_consumption_per_capita,
       gdp_per_capita_ppp_2017 AS gdp_per_capita_ppp, population_estimate AS population, continent
FROM consumption_panel"""

TABLE_SCAN_SQL = "SELECT * FROM consumption_panel"
RENAME_COLUMNS_SQL = _RENAMED
REQUIRE_NOT_NULL_SQL = (f"SELECT * FROM ({_RENAMED}) t WHERE total_alcohol_consumption_per_capita IS NOT NULL"
                        " AND gdp_per_capita_ppp IS NOT NULL AND population IS NOT NULL"
                        " AND country_name IS NOT NULL")
SELECT_COLUMNS_SQL = (f"WITH {medallion.SILVER_PANEL_CTE}\nSELECT country_code, year, "
                      "total_alcohol_consumption_per_capita, gdp_per_capita_ppp, population FROM silver_panel")
LEFT_JOIN_ENRICH_SQL = f"""WITH {medallion.SILVER_PANEL_CTE}, {medallion.SILVER_SNAPSHOT_CTE}
SELECT p.*, s.gdp_per_capita FROM silver_panel p LEFT JOIN silver_snapshot s ON p.country_name = s.country_name"""
LEFT_JOIN_KEY_LOOKUP_SQL = f"""WITH {medallion.SILVER_PANEL_CTE}, {medallion.SILVER_SNAPSHOT_CTE}
SELECT s.*, p.country_code FROM silver_snapshot s LEFT JOIN silver_panel p ON s.country_name = p.country_name"""
CONSTANT_COLUMN_SQL = (f"WITH {medallion.SILVER_SNAPSHOT_CTE}\n"
                       f"SELECT *, CAST({SNAPSHOT_YEAR} AS INTEGER) AS year FROM silver_snapshot")
