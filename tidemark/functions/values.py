"""Coercion of the value texts that collectors send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number form: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, inf, 'n/a' and decimal commas fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MAX_DOUBLE = 1.7976931348623157e308


# The white space trimmed from names and values: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_finite(col: Column) -> Column:
    """True for a double that is neither NaN nor infinite (NULL stays NULL)."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def parse_number(text: Column) -> Column:
    """The finite double written in ``text``, or NULL when it is not a number
    of the accepted form (after trimming) or overflows to infinity."""
    trimmed = trim_space(text)
    number = trimmed.try_cast("double")
    # The pattern admits no NaN or infinity text; only an overflow such as
    # 1e400 reads as infinite, and the range check drops it.  Spark works out
    # conditional parts once per mention, so the slow pattern is named once.
    return F.when(trimmed.rlike(NUMBER_PATTERN) & (F.abs(number) <= MAX_DOUBLE), number)
