"""UTC calendar parts of an instant, independent of the session time zone.

``year(ts)`` and ``hour(ts)`` read the session zone; these helpers work from
the epoch seconds instead, so a job gives the same dates wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp (null for null)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_date_parts(ts: str | Column) -> dict[str, Column]:
    """Integer year, month and day of the UTC date of a timestamp."""
    d = utc_date(ts)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, as an int."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(_SECONDS_PER_DAY)) / F.lit(_SECONDS_PER_HOUR)).cast("int")
