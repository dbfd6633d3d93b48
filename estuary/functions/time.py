"""UTC time arithmetic that does not depend on the session time zone.

Spark renders TIMESTAMP values and computes dates in ``spark.sql.session.timeZone``. The jobs
here define days and alert times in UTC, so they go through epoch microseconds instead, which
is exact and stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# The alert workflow's schedule turns over at 14:40 in Asia/Kolkata (UTC+05:30), which is
# 09:10 UTC: 550 minutes after UTC midnight.
KOLKATA = "Asia/Kolkata"
ALERT_DAY_OFFSET = "550 minutes"


def utc_wall_clock(ts: Column) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ holding the same instant's UTC wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def instant_of_utc_wall_clock(ntz: Column) -> Column:
    """TIMESTAMP_NTZ read as a UTC wall-clock time -> the TIMESTAMP instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def local_wall_clock(ts: Column, zone: str) -> Column:
    """TIMESTAMP -> TIMESTAMP_NTZ wall-clock time in ``zone`` (a region id such as Asia/Kolkata)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def format_utc(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss+00:00', the instant in UTC with an explicit offset."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with microsecond precision, as DOUBLE."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_SECOND)


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse an instant given as ISO text or datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def closed_day_bounds(as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """[D - 1 day, D) where D is UTC midnight at or before ``as_of``: the latest finished day."""
    t = as_utc(as_of)
    end = t.replace(hour=0, minute=0, second=0, microsecond=0)
    return end - dt.timedelta(days=1), end
