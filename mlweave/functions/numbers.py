"""Validation and parsing of decimal numbers written in landed text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional point and fraction (or a
# point and digits), and an optional exponent.  NaN, Infinity, hex and
# suffixed forms are not numbers.
NUMBER_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# ``\\z`` is the very end: ``$`` would also match before a final line terminator.
NUMBER_PATTERN = "^" + NUMBER_BODY + r"\z"

# Spaces and tabs: the separators of landed point files.
BLANKS = "[ \\t]"
# The six characters Java's \s class matches: space, tab, LF, VT, FF, CR.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def strip_blanks(col: Column) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.regexp_replace(col, f"^{BLANKS}+|{BLANKS}+\\z", "")


def to_number(tok: Column) -> Column:
    """The token's double when it is a finite number, else null."""
    val = tok.try_cast("double")
    return F.when(tok.rlike(NUMBER_PATTERN) & (F.abs(val) < F.lit(float("inf"))), val)
