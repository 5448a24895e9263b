"""Timestamp parsing and day arithmetic.

Inputs hold zone-less text timestamps.  A value is valid only when it is
exactly ``yyyy-MM-dd HH:mm:ss`` and names a real calendar time; anything else
(empty text, ``NaT``, ``0000-00-00 00:00:00``, ``2022-02-30 10:15:00``,
``31/12/2022 23:59``) becomes NULL without failing the job, whatever the
session's ANSI setting.  Parsed values are ``timestamp_ntz``, so no session
time zone takes part.

Two day differences are used, and they differ on purpose:

* :func:`floor_days` floors elapsed seconds / 86400 (23:00 to 01:00 the next
  day is 0 days; one hour early is -1);
* :func:`calendar_days` subtracts calendar dates (23:00 to 01:00 the next day
  is 1 day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_timestamp_text(c: Column | str) -> Column:
    """True when the text is a well-formed, real ``yyyy-MM-dd HH:mm:ss`` time."""
    return parse_timestamp(c).isNotNull()


def parse_timestamp(c: Column | str) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored (negative when early)."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar-date difference ``date(end) - date(start)`` in days."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")
