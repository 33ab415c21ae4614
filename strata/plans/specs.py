"""Dataset specifications of the alcohol lakehouse: table names, renames and required values.

Each raw input becomes one bronze table (names sanitized, rows untouched) and one silver
table (business names, rows missing a required value dropped, exact repeats removed).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSpec:
    key: str                       # short name used by the jobs: panel, snapshot, deaths
    raw_table: str                 # name of the landed input
    bronze_table: str
    silver_table: str
    renames: dict[str, str]        # bronze name -> silver name, applied in order
    required: tuple[str, ...]      # silver names that must be non-null, in reporting order
    natural_key: tuple[str, ...]   # silver names that are meant to identify a row
    partition_by: tuple[str, ...] = field(default=())
    # Silver names that rows standing together have in common, in many groups of moderate size.
    neighbours: tuple[str, ...] = field(default=())


# Age bands of the deaths sheet: raw column names and silver column names, youngest first.
RAW_BANDS = (
    "under_1", "aged_01_04", "aged_05_09", "aged_10_14", "aged_15_19", "aged_20_24",
    "aged_25_29", "aged_30_34", "aged_35_39", "aged_40_44", "aged_45_49", "aged_50_54",
    "aged_55_59", "aged_60_64", "aged_65_69", "aged_70_74", "aged_75_79", "aged_80_84",
    "aged_85_89", "aged_90_plus",
)
BANDS = (
    "age_0_1", "age_1_4", "age_5_9", "age_10_14", "age_15_19", "age_20_24",
    "age_25_29", "age_30_34", "age_35_39", "age_40_44", "age_45_49", "age_50_54",
    "age_55_59", "age_60_64", "age_65_69", "age_70_74", "age_75_79", "age_80_84",
    "age_85_89", "age_90_plus",
)

PANEL = DatasetSpec(
    key="panel",
    raw_table="consumption_panel",
    bronze_table="bronze_alcohol_consumption_gdp",
    silver_table="silver_alcohol_consumption_gdp",
    renames={
        "entity": "country_name",
        "code": "country_code",
        "alcohol_per_capita_15plus": "total_alcohol_consumption_per_capita",
        "gdp_per_capita_ppp_2017": "gdp_per_capita_ppp",
        "population_estimate": "population",
    },
    required=("total_alcohol_consumption_per_capita", "gdp_per_capita_ppp", "population",
              "country_name"),
    natural_key=("country_name", "year"),
    partition_by=("year",),
)

SNAPSHOT = DatasetSpec(
    key="snapshot",
    raw_table="happiness_snapshot",
    bronze_table="bronze_happiness_alcohol_consumption",
    silver_table="silver_happiness_alcohol_consumption",
    renames={
        "Country": "country_name",
        "Region": "region_name",
        "Hemisphere": "hemisphere",
        "HappinessScore": "happiness_score",
        "HDI": "human_development_index",
        "GDP_PerCapita": "gdp_per_capita",
        "Beer_PerCapita": "beer_consumption_per_capita",
        "Spirit_PerCapita": "spirit_consumption_per_capita",
        "Wine_PerCapita": "wine_consumption_per_capita",
    },
    required=("happiness_score", "gdp_per_capita", "beer_consumption_per_capita",
              "spirit_consumption_per_capita", "wine_consumption_per_capita", "country_name"),
    natural_key=("country_name",),
)

DEATHS = DatasetSpec(
    key="deaths",
    raw_table="specific_deaths",
    bronze_table="bronze_alcohol_specific_deaths",
    silver_table="silver_alcohol_specific_deaths",
    renames={
        "registration_year": "year",
        "icd10_code": "icd_10_code",
        "cause_description": "cause_of_death_description",
        **dict(zip(RAW_BANDS, BANDS)),
    },
    required=("year", "cause_of_death_description"),
    natural_key=("year", "sex", "area_code", "icd_10_code"),
    neighbours=("year", "area_code"),
)

DATASETS = (PANEL, SNAPSHOT, DEATHS)

# Gold star schema: output columns of each fact and dimension, in order.
FACT_CONSUMPTION_COLUMNS = ("country_code", "year", "total_alcohol_consumption_per_capita",
                            "gdp_per_capita_ppp", "population")
FACT_HAPPINESS_COLUMNS = ("country_code", "year", "happiness_score", "beer_consumption_per_capita",
                          "spirit_consumption_per_capita", "wine_consumption_per_capita")
FACT_DEATHS_COLUMNS = ("year", "sex", "cause_of_death_description", *BANDS, "all_ages")
DIM_COUNTRY_COLUMNS = ("country_code", "country_name", "continent")

# The undated snapshot describes this survey year.
SNAPSHOT_YEAR = 2018
