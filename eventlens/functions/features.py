"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Catalyst can.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event window of the models: the pandemic period, both ends inclusive.
EVENT_START = _dt.date(2020, 3, 1)
EVENT_END = _dt.date(2021, 12, 31)

# The four macro indicators the models use, by normalised name.
KNOWN_INDICATORS = ("retail_sales", "policy_rate", "unemployment", "pmi")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_window(c: str | Column, start=EVENT_START, end=EVENT_END) -> Column:
    """True when the value lies in [start, end], both ends inclusive.

    For timestamps the bounds mean midnight, so a time later on the last
    day lies outside.  A null value gives null; see :func:`event_flag`.
    """
    c = col_of(c)
    lo = F.lit(start)
    hi = F.lit(end)
    return (c >= lo) & (c <= hi)


def event_flag(c: str | Column, start=EVENT_START, end=EVENT_END) -> Column:
    """0/1 integer indicator of :func:`in_window`; a null value gives 0."""
    return F.when(in_window(c, start, end), F.lit(1)).otherwise(F.lit(0)).cast("int")


def log_count(c: str | Column) -> Column:
    """ln(1 + count): 0 stays 0; null or a count of -1 or less gives null."""
    c = col_of(c)
    return F.when(c > -1, F.log1p(c.cast("double")))


def strip_ws(c: str | Column) -> Column:
    """Trim white space of any kind (spaces, tabs, new lines) at both ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalise_indicator(c: str | Column) -> Column:
    """Canonical indicator name: trimmed, lower-cased, inner white space runs
    as one underscore (``Retail Sales`` and `` retail_sales`` are one name)."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"\s+", "_")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def month_index(c: str | Column) -> Column:
    """Months since 1970-01 as an integer, for range frames over months."""
    c = F.to_date(col_of(c))
    return ((F.year(c) - 1970) * 12 + F.month(c) - 1).cast("int")

