"""Column expressions over whole texts that several corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that end a word, as a regular expression class and as plain text.
BREAKS = r"[\x20\x09-\x0D]"
BREAK_CHARS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """All words of a text, in order; none for a blank one."""
    return F.array_remove(F.split(text, f"{BREAKS}+"), "")


def lines(text: Column) -> Column:
    """The parts between line feeds; one empty line for an empty text."""
    return F.split(text, "\n", -1)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else unchanged."""
    return F.translate(text, UPPER, LOWER)


def stripped(line: Column) -> Column:
    """A line without the word breaks at its ends."""
    return F.btrim(line, F.lit(BREAK_CHARS))
