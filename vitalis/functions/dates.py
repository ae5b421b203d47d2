"""Calendar-date helpers that accept timestamps, dates or their text form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DateType


def as_date(c: Column | str) -> Column:
    """Calendar date of a timestamp, date or date text; NULL when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(DateType())


def on_or_before(c: Column, as_of: dt.date | str) -> Column:
    """True when the calendar date of ``c`` is on or before ``as_of``; never NULL."""
    return F.coalesce(as_date(c) <= F.lit(_date(as_of)), F.lit(False))


def _date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_date_value(value: dt.date | str) -> dt.date:
    return _date(value)
