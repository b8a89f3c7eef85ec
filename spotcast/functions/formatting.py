"""Text rendering of numbers, days and times in the project's line layouts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DAY_TEXT_FORMAT = "yyyyMMdd"
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def double_text(c: Column) -> Column:
    """A double as the JVM prints it: digits that read back to the same value,
    at least one digit after the point, exponent form below 1e-3 and from 1e7,
    ``NaN`` and ``Infinity`` spelled out.  Null stays null."""
    return c.cast("string")


def number_or_null_text(c: Column) -> Column:
    """As :func:`double_text`, with null printed as ``null``."""
    return F.coalesce(double_text(c), F.lit("null"))


def day_text(c: Column) -> Column:
    return F.date_format(c, DAY_TEXT_FORMAT)


def time_text(c: Column) -> Column:
    return F.date_format(c, TIME_TEXT_FORMAT)
