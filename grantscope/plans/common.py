"""Plumbing shared by the query modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from grantscope.sources.tables import Tables, load_tables


def as_tables(source, root: str | None = None) -> Tables:
    """Accept either a `Tables` bundle or a session plus a dataset root."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, SparkSession):
        if root is None:
            raise ValueError("a dataset root is needed with a SparkSession")
        return load_tables(source, root)
    raise TypeError(f"expected Tables or SparkSession, got {type(source).__name__}")


def date_param(value: dt.date | str | None) -> Column:
    """A date parameter as a literal; None means today, in the session time zone.

    Today is read once, so that all tables of a job that runs past midnight agree.
    """
    if value is None:
        value = SparkSession.active().sql("SELECT current_date()").first()[0]
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
