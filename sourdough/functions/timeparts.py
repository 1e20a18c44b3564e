"""Literal timestamps and day boundaries that still reach the Parquet scan.

Filtering ``to_date(ts) <= day`` wraps the column in a function and blocks
predicate pushdown; ``ts < next midnight`` is the same test and is pushed down.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime | date) -> Column:
    """A timestamp-without-time-zone literal."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def day_literal(value: date | datetime) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value)


def on_or_before_day(ts: Column, day: date) -> Column:
    """``to_date(ts) <= day`` written so that it pushes down."""
    return ts < ntz(day + timedelta(days=1))


def before_day(ts: Column, day: date) -> Column:
    """``to_date(ts) < day`` written so that it pushes down."""
    return ts < ntz(day)


def on_day(ts: Column, day: date) -> Column:
    return (ts >= ntz(day)) & (ts < ntz(day + timedelta(days=1)))


def as_date(value: date | datetime) -> date:
    return value.date() if isinstance(value, datetime) else value
