"""Time literals and date arithmetic on timestamp_ntz columns."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime) -> Column:
    """A timestamp_ntz literal (no session time-zone shift)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed 24-hour periods from start to end, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def rfc3339(c: Column, offset: str = "Z") -> Column:
    """Wall-clock time as RFC 3339 text with a fixed offset suffix; fractions of a second only where there are any."""
    return F.concat(F.replace(c.cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T")), F.lit(offset))
