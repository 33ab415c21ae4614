"""Made-up rows with the oddities that every corpus job must bear."""

from __future__ import annotations

import re
import string

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Columns that no job asked for, named like ones that jobs use inside.
EXTRA = ("lang string, source string, n_chars int, node long, label long, size int, lines string, keep int, "
         "key string, host string, words int, row int, _id string, doc string")


def documents(spark, texts):
    """``(doc_id, text)`` rows with extra columns of clashing names."""
    rows = [(doc_id, text, "en", "s", 0, 1, 2, 3, "x", 4, "y", "z", 5, 6, "u", "v") for doc_id, text in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")


def words(text):
    return WORD.findall(text or "")
