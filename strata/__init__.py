"""strata: bronze/silver/gold lakehouse jobs expressed as Spark DataFrame operators.

The package turns raw landed tables (a consumption panel, a happiness snapshot, a
deaths-by-age-band sheet and a stream of catalog commits) into a cleaned silver layer
and a gold star schema, and keeps an auditable log of what was published.

Layout:
    sources/    readers and writers: raw tables, CSV and workbook folders, replaceable tables
    functions/  column expressions: lenient casts, name normal forms, UTC formatting, hashing
    operators/  reusable DataFrame -> DataFrame steps: cleaning, lookups, ranking, graphs, fuzzy match
    plans/      the jobs themselves, each a function of (spark, source_dir) returning a DataFrame
    streaming/  Structured Streaming versions of the silver and catalog jobs
"""

__version__ = "0.1.0"
