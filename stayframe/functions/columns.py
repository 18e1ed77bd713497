"""Scalar column expressions.

Text rules used by several jobs:

- white space is any run of space, tab, newline, carriage return, form feed
  or vertical tab at either end of the text;
- a whole number is one or more digits;
- a decimal number is an optional sign, digits and an optional fraction.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayframe import preset

WHOLE_NUMBER = r"^[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
BLANK = r"^\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Text without white space at either end."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for empty or white-space-only text, null for null."""
    return _col(c).rlike(BLANK)


def is_whole_number_text(c: str | Column) -> Column:
    return strip_ws(c).rlike(WHOLE_NUMBER)


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed text is a decimal number; null for null."""
    return strip_ws(c).rlike(DECIMAL_NUMBER)


def text_to_number(c: str | Column) -> Column:
    """The trimmed text as a double when it is a decimal number, else null."""
    return F.when(is_decimal_text(c), strip_ws(c).try_cast("double"))


def parse_age(c: str | Column) -> Column:
    """Age text to an integer age.

    Exactly the top-coded text gives the top-coded age; null, empty or
    white-space-only text gives the default age; whole-number text gives its
    value (white space at the ends ignored); any other text gives null.
    """
    c = _col(c)
    return (
        F.when(c == preset.TOP_CODED_AGE_TEXT, F.lit(preset.TOP_CODED_AGE))
        .when(c.isNull() | is_blank(c), F.lit(preset.DEFAULT_AGE))
        .when(is_whole_number_text(c), strip_ws(c).try_cast("int"))
        .cast("int")
    )


def any_not_null(cols: Iterable[str]) -> Column:
    """True when at least one of the columns is non-null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def indicator(c: str | Column, value: str) -> Column:
    """1 when the column equals the value exactly, else 0 (null gives 0)."""
    return F.coalesce((_col(c) == F.lit(value)).cast("int"), F.lit(0))


def latest_key(offset: str = preset.OFFSET, row_id: str = preset.ROW_ID) -> Column:
    """Ordering struct whose maximum is the latest row of a group.

    Any offset beats a null one, the greatest offset wins, and ties (or a
    group whose offsets are all null) go to the smallest row id.
    """
    return F.struct(
        F.col(offset).isNotNull().alias("has_offset"),
        F.col(offset).alias("offset"),
        (-F.col(row_id)).alias("neg_row_id"),
    )


def earliest_key(offset: str = preset.OFFSET, row_id: str = preset.ROW_ID) -> Column:
    """Ordering struct whose maximum is the earliest row of a group.

    The smallest non-null offset wins, ties to the smallest row id; rows
    without an offset win only when the whole group has none.
    """
    return F.struct(
        F.col(offset).isNotNull().alias("has_offset"),
        (-F.col(offset)).alias("neg_offset"),
        (-F.col(row_id)).alias("neg_row_id"),
    )
