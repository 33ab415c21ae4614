"""Country-name reconciliation between the panel and the snapshot: exact and normalized
matches, edit-distance suggestions, name/code conflicts and identity clusters.

A name's normal form is Unicode NFC, outer white space removed, inner runs of white
space made one space, lower-cased. It is computed once per distinct name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import name_normal_form
from strata.operators.fuzzy import edit_distance_pairs
from strata.operators.graph import bipartite_components
from strata.operators.model import lookup_values
from strata.plans.medallion import SILVER_PANEL_CTE, SILVER_SNAPSHOT_CTE, silver_frame
from strata.plans.specs import FACT_HAPPINESS_COLUMNS, PANEL, SNAPSHOT, SNAPSHOT_YEAR
from strata.session import checkpoint_root
from strata.sources.raw import read_raw


def _panel_names(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, PANEL.raw_table)
    names = raw.where(F.col("entity").isNotNull()).select(F.col("entity").alias("name")).distinct()
    return names.withColumn("normal", name_normal_form("name"))


def _snapshot_names(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, SNAPSHOT.raw_table)
    names = raw.where(F.col("Country").isNotNull()).select(F.col("Country").alias("name")).distinct()
    return names.withColumn("normal", name_normal_form("name"))


def build_match_report(snapshot_names: DataFrame, panel_names: DataFrame) -> DataFrame:
    """Status of each snapshot name: ``exact``, ``normalized`` or ``none``, with the panel name."""
    exact = panel_names.select(F.col("name"), F.col("name").alias("__exact"))
    by_normal = panel_names.groupBy("normal").agg(F.min("name").alias("__normalized"))
    joined = snapshot_names.join(exact, "name", "left").join(by_normal, "normal", "left")
    status = (F.when(F.col("__exact").isNotNull(), "exact")
              .when(F.col("__normalized").isNotNull(), "normalized").otherwise("none"))
    return joined.select(F.col("name").alias("country_name"), status.alias("status"),
                         F.coalesce("__exact", "__normalized").alias("panel_name"))


def snapshot_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each snapshot country name matches the panel: exactly, after normalizing, or not at all."""
    return build_match_report(_snapshot_names(spark, source_dir), _panel_names(spark, source_dir))


def fuzzy_country_match(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """Panel names within a small edit distance of each unmatched snapshot name.

    The distinct panel names and their normal forms are materialized once (checkpoint)
    because both the match report and the candidate search read them.
    """
    checkpoint_root(spark)
    panel = _panel_names(spark, source_dir).checkpoint(eager=True)
    report = build_match_report(_snapshot_names(spark, source_dir), panel)
    unmatched = (report.where(F.col("status") == "none").select(F.col("country_name").alias("name"))
                 .withColumn("normal", name_normal_form("name")))
    pairs = edit_distance_pairs(unmatched, panel, "name", "normal", max_distance)
    return pairs.select(F.col("left_key").alias("snapshot_name"), F.col("right_key").alias("panel_name"),
                        F.col("distance").cast("int").alias("distance"))


def normalized_country_join(spark: SparkSession, source_dir: str,
                            year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Happiness fact whose codes come from distinct (normal name, code) pairs of the panel."""
    snapshot = silver_frame(spark, source_dir, SNAPSHOT)
    panel_pairs = (silver_frame(spark, source_dir, PANEL)
                   .where(F.col("country_code").isNotNull())
                   .select("country_name", "country_code").distinct()
                   .withColumn("__normal", name_normal_form("country_name"))
                   .select("__normal", "country_code"))
    snapshot_names = (snapshot.select("country_name").distinct()
                      .withColumn("__normal", name_normal_form("country_name")))
    keyed = snapshot.join(snapshot_names, "country_name", "left")
    looked_up = lookup_values(keyed, panel_pairs, "__normal", ["country_code"], distinct_lookup=True)
    return looked_up.select("country_code", F.lit(year).cast("int").alias("year"),
                            *FACT_HAPPINESS_COLUMNS[2:])


def name_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes carrying several names and names carrying several codes in the raw panel.

    Pairs are made distinct first, so each list holds distinct partners only.
    """
    raw = read_raw(spark, source_dir, PANEL.raw_table)
    pairs = (raw.where(F.col("entity").isNotNull() & F.col("code").isNotNull())
             .select("entity", "code").distinct())
    by_code = (pairs.groupBy(F.col("code").alias("value"))
               .agg(F.array_sort(F.collect_list("entity")).alias("variants"))
               .where(F.size("variants") >= 2).select(F.lit("code").alias("kind"), "value", "variants"))
    by_name = (pairs.groupBy(F.col("entity").alias("value"))
               .agg(F.array_sort(F.collect_list("code")).alias("variants"))
               .where(F.size("variants") >= 2).select(F.lit("name").alias("kind"), "value", "variants"))
    return by_code.unionByName(by_name)


def country_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and codes linked through shared rows, transitively; cluster = least code."""
    raw = read_raw(spark, source_dir, PANEL.raw_table)
    edges = raw.where(F.col("entity").isNotNull() & F.col("code").isNotNull()).select("entity", "code")
    names, codes = bipartite_components(edges, "entity", "code")
    return (names.select(F.lit("name").alias("kind"), F.col("node").alias("value"),
                         F.col("label").alias("cluster"))
            .unionByName(codes.select(F.lit("code").alias("kind"), F.col("node").alias("value"),
                                      F.col("label").alias("cluster"))))


# ---------------------------------------------------------------------------------------
# The same results in SQL over the landed tables.

_NORMAL = "lower(regexp_replace(regexp_replace(nfc_normalize({x}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

SNAPSHOT_MATCH_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT Country AS name FROM happiness_snapshot WHERE Country IS NOT NULL),
p AS (SELECT DISTINCT entity AS name FROM consumption_panel WHERE entity IS NOT NULL),
pn AS (SELECT {_NORMAL.format(x='name')} AS normal, min(name) AS panel_name FROM p GROUP BY 1)
SELECT s.name AS country_name,
       CASE WHEN e.name IS NOT NULL THEN 'exact' WHEN pn.panel_name IS NOT NULL THEN 'normalized'
            ELSE 'none' END AS status,
       coalesce(e.name, pn.panel_name) AS panel_name
FROM s LEFT JOIN p e ON e.name = s.name
LEFT JOIN pn ON pn.normal = {_NORMAL.format(x='s.name')}"""

NORMALIZED_COUNTRY_JOIN_SQL = f"""WITH {SILVER_PANEL_CTE}, {SILVER_SNAPSHOT_CTE},
r AS (SELECT DISTINCT {_NORMAL.format(x='country_name')} AS normal, country_code
      FROM silver_panel WHERE country_code IS NOT NULL)
SELECT r.country_code, CAST({SNAPSHOT_YEAR} AS INTEGER) AS year, s.happiness_score,
       s.beer_consumption_per_capita, s.spirit_consumption_per_capita, s.wine_consumption_per_capita
FROM silver_snapshot s LEFT JOIN r ON r.normal = {_NORMAL.format(x='s.country_name')}"""

NAME_CODE_CONFLICTS_SQL = """
WITH pairs AS (SELECT DISTINCT entity, code FROM consumption_panel
               WHERE entity IS NOT NULL AND code IS NOT NULL)
SELECT 'code' AS kind, code AS value, list_sort(list(entity)) AS variants FROM pairs
GROUP BY code HAVING count(*) >= 2
UNION ALL
SELECT 'name' AS kind, entity AS value, list_sort(list(code)) AS variants FROM pairs
GROUP BY entity HAVING count(*) >= 2"""

COUNTRY_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT entity, code FROM consumption_panel WHERE entity IS NOT NULL AND code IS NOT NULL),
hops AS (SELECT DISTINCT a.code AS src, b.code AS dst FROM edges a JOIN edges b ON a.entity = b.entity),
reach(src, dst) AS (
  SELECT src, dst FROM hops
  UNION
  SELECT r.src, h.dst FROM reach r JOIN hops h ON h.src = r.dst),
code_cluster AS (SELECT src AS code, min(dst) AS cluster FROM reach GROUP BY src)
SELECT 'code' AS kind, code AS value, cluster FROM code_cluster
UNION ALL
SELECT 'name' AS kind, e.entity AS value, min(c.cluster) AS cluster
FROM edges e JOIN code_cluster c ON c.code = e.code GROUP BY e.entity"""
