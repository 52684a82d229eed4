"""Time bounds on business timestamps.

Invoice and load times are local business time without a zone
(``timestamp_ntz``).  Bounds are built as ``timestamp_ntz`` values too, so the
session time zone can never shift a cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeBound = "str | dt.date | dt.datetime | None"

# Default purchase period: the whole invoice span of the data mart.
DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2026-07-01 00:00:00"


def bound_text(value: "str | dt.date | dt.datetime") -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    text = str(value).strip()
    return text if len(text) > 10 else text + " 00:00:00"


def ntz(value: "str | dt.date | dt.datetime") -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    return F.lit(bound_text(value)).cast("timestamp_ntz")


def in_period(ts: Column, start=None, end=None) -> Column:
    """``start <= ts < end``; an omitted bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ntz(start))
    if end is not None:
        cond = cond & (ts < ntz(end))
    return cond


def as_date(value: "str | dt.date | dt.datetime") -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])
