"""Cleaning steps of the bronze and silver layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.names import find_collisions, sanitize_name
from strata.operators.gather import gather
from strata.plans.specs import DatasetSpec


class ColumnCollisionError(ValueError):
    """Two column names become equal (ignoring case) once sanitized."""


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Make every column name safe for table storage, one character for one.

    Fails early, naming both columns, when two sanitized names would be equal ignoring
    case; table storage would otherwise reject the write much later.
    """
    clashes = find_collisions(df.columns)
    if clashes:
        detail = "; ".join(f"{a!r} and {b!r}" for a, b in clashes)
        raise ColumnCollisionError(f"columns collide once sanitized: {detail}")
    return df.toDF(*[sanitize_name(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in one projection; unknown source names are ignored."""
    present = {c.lower() for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k.lower() in present})


def not_null_condition(columns: tuple[str, ...] | list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in columns])


def require_not_null(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep rows whose required columns are all non-null. NaN is a value and stays."""
    return df.where(not_null_condition(columns))


def drop_duplicate_rows(df: DataFrame, gathered_by: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row of each group of rows equal in every column.

    Nulls equal nulls and NaN equals NaN. Map columns cannot be grouping keys, so each is
    compared through its entries sorted by key; the map itself rides along unchanged. The
    aggregate is partial on the map side, so a group of many copies collapses before the
    shuffle. Rows that are ``gathered_by`` some columns stay in their tasks; their other columns
    are compared as one struct, which takes less time than many keys.
    """
    map_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not map_columns and gathered_by:
        others = [c for c in df.columns if c not in gathered_by]
        rows = df.select(*gathered_by, F.struct(*[F.col(f"`{c}`") for c in others]).alias("__others")).distinct()
        return rows.select(*[F.col(c) if c in gathered_by else F.col("__others").getField(c).alias(c)
                             for c in df.columns])
    if not map_columns:
        return df.dropDuplicates()
    helpers = {f"__entries_{i}": F.array_sort(F.map_entries(F.col(f"`{c}`")))
               for i, c in enumerate(map_columns)}
    keys = [c for c in df.columns if c not in map_columns] + list(helpers)
    return df.withColumns(helpers).dropDuplicates(keys).select(*[F.col(f"`{c}`") for c in df.columns])


def conform(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Silver cleaning: business names, required values present, exact repeats removed.

    Where the spec names columns that neighbouring rows share, rows that agree in them go to
    one task before repeats are looked for. Rows that stood together then stay together, which
    compresses well, and no task has to hold the distinct rows of a large part of the table in
    memory. For this the rows of ``df`` are counted at once.
    """
    complete = require_not_null(rename_columns(df, spec.renames), spec.required)
    if spec.neighbours:
        complete = gather(complete, spec.neighbours, df.count())
    return drop_duplicate_rows(complete, spec.neighbours)


def rejected_rows(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Raw rows that silver cleaning drops for a missing required value, with reasons.

    ``reasons`` lists the silver names of the null required columns in the spec's order;
    ``record`` is the raw row as JSON keyed by raw names, null fields omitted.
    """
    silver_to_raw = {v: k for k, v in spec.renames.items()}
    raw_required = [silver_to_raw.get(c, c) for c in spec.required]
    reasons = F.array_compact(F.array(*[
        F.when(F.col(f"`{r}`").isNull(), F.lit(s)) for r, s in zip(raw_required, spec.required)]))
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw.columns]))
    return (raw.where(~not_null_condition(raw_required))
            .select(F.lit(spec.raw_table).alias("source"), reasons.alias("reasons"),
                    record.alias("record")))
