"""Column expressions over times: page timestamps, newsletter weeks, anchored dates and run names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EASTERN = "America/New_York"
# Run ids are the UTC run time to the second with '-' in place of ':'.
RUN_ID_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"
# Date-time texts of classified pages: ISO local time with an offset such as -0400, -04:00 or Z,
# or without an offset (read as UTC).
PAGE_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ssXX", "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss")
# Naive newsletter dates and date-times.
NAIVE_TIME_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm")


def _first_parse(text: Column, formats) -> Column:
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def page_time(text: Column) -> Column:
    """UTC instant of a classified page's datetime attribute; NULL when unreadable."""
    return _first_parse(F.trim(text), PAGE_TIME_FORMATS)


def anchor_time(text: Column, tz: str = EASTERN, hour: int = 8) -> Column:
    """Read a naive date or date-time in ``tz`` and set its hour to ``hour``, as a UTC instant.

    The offset is the one valid at the naive time as written, and it is kept when
    the hour moves; on a daylight-saving change day a date-only text is therefore
    an hour off true local 08:00 ('2018-03-11' gives 13:00 UTC).
    """
    naive = _first_parse(F.trim(text), NAIVE_TIME_FORMATS)
    utc = F.to_utc_timestamp(naive, tz)
    return utc + F.make_dt_interval(F.lit(0), F.lit(hour) - F.hour(naive), F.lit(0), F.lit(0))


def week_floor(day: Column, weekday: str = "WED") -> Column:
    """The given weekday on or before ``day``."""
    return F.next_day(F.date_sub(day, 7), weekday)


def recent_weeks(run_ts: Column, n: int = 4, tz: str = EASTERN, lag_hours: int = 9) -> Column:
    """The ``n`` latest Wednesdays of ``tz`` wall time minus ``lag_hours``, newest first."""
    local = F.from_utc_timestamp(run_ts, tz) - F.make_dt_interval(F.lit(0), F.lit(lag_hours))
    w0 = week_floor(F.to_date(local))
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.date_sub(w0, k * 7))


def run_id(run_ts: Column) -> Column:
    """Run id of a run time: UTC to the second, '-' for ':'."""
    return F.date_format(run_ts, RUN_ID_FORMAT)


def iso_text(ts: Column) -> Column:
    """ISO 8601 text with offset, e.g. 2024-04-10T10:11:55+00:00 in a UTC session."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")
