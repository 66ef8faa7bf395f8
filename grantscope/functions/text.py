"""Text expressions shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one blank, last name, exactly as stored (null if either is null)."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def lower_is(column: str | Column, value: str) -> Column:
    """Case-insensitive equality that keeps accents and blanks."""
    column = F.col(column) if isinstance(column, str) else column
    return F.lower(column) == F.lit(value)
