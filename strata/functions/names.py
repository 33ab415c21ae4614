"""Column-name sanitizing and the normal form used to compare country names."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's functions to Python workers by value, so executors need no
# installed copy of the package to run the normal-form helper.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that table storage rejects in a column name; each becomes one underscore.
UNSAFE_NAME_CHARACTERS = " ,;{}()\n\t="
_UNSAFE = re.compile(r"[ ,;{}()\n\t=]")


def sanitize_name(name: str) -> str:
    """Replace each unsafe character by ``_``, one for one: no trimming or case change."""
    return _UNSAFE.sub("_", name)


def find_collisions(names: list[str]) -> list[tuple[str, str]]:
    """Pairs of raw names whose sanitized forms are equal ignoring case."""
    seen: dict[str, str] = {}
    clashes = []
    for raw in names:
        folded = sanitize_name(raw).lower()
        if folded in seen:
            clashes.append((seen[folded], raw))
        else:
            seen[folded] = raw
    return clashes


def normal_form_text(name: str | None) -> str | None:
    """Unicode NFC, outer white space removed, inner runs made one space, lower-cased."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@pandas_udf(T.StringType())
def _normal_form(names: pd.Series) -> pd.Series:
    return names.map(normal_form_text, na_action="ignore")


def name_normal_form(col: Column | str) -> Column:
    """Normal form of a name column, computed in Arrow batches.

    Spark has no built-in Unicode normalization, so this is the one Python step on the
    row path; it runs on distinct names only wherever the callers can arrange that.
    """
    return _normal_form(F.col(col) if isinstance(col, str) else col)
