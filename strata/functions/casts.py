"""Lenient numeric reading of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_int(col: Column | str) -> Column:
    """Text to a 32-bit int: trimmed, read as a decimal number, truncated toward zero.

    ``' 2015 '`` gives 2015, ``'2017.0'`` 2017, ``'2018.9'`` 2018; text that is not a
    number, or whose value lies outside the int range, gives null. Decimal (not double)
    is the intermediate type so that large values do not round before the range check.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    # Casts also take forms such as 2018d, and round what doesn't fit.
    text = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text)
    as_decimal = F.regexp_replace(text, r"^([^eE.]*\.[0-9]{10})[0-9]+$", "$1").try_cast("decimal(38,10)")
    # Exponent forms (1e3) are not decimal literals; read them through double.
    as_double = text.try_cast("double")
    value = F.coalesce(as_decimal, as_double.try_cast("decimal(38,10)"))
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    # Plain digits, as most cells have, need none of the above.
    return F.when(c.rlike("^[0-9]{1,9}$"), c.try_cast("int")).otherwise(truncated.try_cast("int"))
