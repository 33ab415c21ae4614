"""UTC renderings of timestamps that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, computed from epoch microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_iso_text(col: Column | str) -> Column:
    """ISO-8601 UTC text with six fraction digits and a ``Z``: ``2024-05-01T09:30:00.000000Z``."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    day_micros = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - day_micros * F.lit(_MICROS_PER_DAY)
    date = F.date_from_unix_date(day_micros.cast("int"))
    hours = F.floor(rest / F.lit(3_600_000_000))
    minutes = F.floor(rest / F.lit(60_000_000)) % 60
    seconds = F.floor(rest / F.lit(1_000_000)) % 60
    fraction = rest % 1_000_000
    return F.when(c.isNotNull(), F.concat(
        F.date_format(date, "yyyy-MM-dd"), F.lit("T"),
        F.lpad(hours.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(minutes.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(seconds.cast("string"), 2, "0"), F.lit("."),
        F.lpad(fraction.cast("string"), 6, "0"), F.lit("Z")))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(1_000_000.0)
