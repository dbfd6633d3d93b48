"""Event-time intervals: UTC days, days that turn over at a local time, and the latest
finished day. Windows are half-open [start, end) and computed from epoch time, so they do not
depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estuary.functions.time import (
    ALERT_DAY_OFFSET,
    KOLKATA,
    closed_day_bounds,
    instant_of_utc_wall_clock,
    local_wall_clock,
)


def window_counts(
    events: DataFrame,
    ts: str = "event_ts",
    by: str = "status",
    start_offset: str | None = None,
    distinct_key: str = "event_id",
) -> DataFrame:
    """Distinct ``distinct_key`` per one-day window of ``ts`` and ``by``, with the window
    bounds. ``start_offset`` shifts the day boundary from UTC midnight (e.g. '550 minutes' for
    14:40 at UTC+05:30). Copies of a key fall in one group, so counting distinct keys removes
    them without a separate dedupe pass."""
    return daily_window(events, ts, F.count_distinct(distinct_key).alias("events"), by=[by],
                        start_offset=start_offset)


def daily_window(df: DataFrame, ts: str, *aggs: Column, by: Sequence[str] = (),
                 start_offset: str | None = None) -> DataFrame:
    """``aggs`` per half-open one-day window of ``ts`` (UTC days, or days starting
    ``start_offset`` after UTC midnight) and ``by`` columns, with window_start / window_end."""
    w = F.window(ts, "1 day", "1 day", start_offset) if start_offset else F.window(ts, "1 day")
    out = df.groupBy(w.alias("w"), *by).agg(*aggs)
    values = [c for c in out.columns if c not in ("w", *by)]
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by, *values)


def zoned_daily_window(df: DataFrame, ts: str, *aggs: Column, at: str = "14:40", zone: str = KOLKATA,
                       by: Sequence[str] = ()) -> DataFrame:
    """``aggs`` per daily interval that turns over at local time ``at`` (HH:MM) in ``zone``.

    Works through the local date, so zones with daylight saving get intervals of 23 or 25
    hours on change days; window_start and window_end are the UTC instants of the local
    turnover times."""
    hours, minutes = (int(x) for x in at.split(":"))
    offset = hours * 60 + minutes
    local = local_wall_clock(F.col(ts), zone)
    day = F.to_date(F.timestamp_add("MINUTE", F.lit(-offset), local))

    def turnover(d: Column) -> Column:
        local_start = F.timestamp_add("MINUTE", F.lit(offset), d.cast("timestamp_ntz"))
        return instant_of_utc_wall_clock(F.convert_timezone(F.lit(zone), F.lit("UTC"), local_start))

    keyed = df.withColumn("__day", day)
    out = keyed.groupBy("__day", *by).agg(*aggs)
    values = [c for c in out.columns if c not in ("__day", *by)]
    return out.select(
        turnover(F.col("__day")).alias("window_start"),
        turnover(F.date_add(F.col("__day"), 1)).alias("window_end"),
        *by, *values,
    )


def daily_counts(events: DataFrame) -> DataFrame:
    return window_counts(events)


def zoned_daily_counts(events: DataFrame, offset: str = ALERT_DAY_OFFSET) -> DataFrame:
    return window_counts(events, start_offset=offset)


def latest_closed_day(events: DataFrame, as_of: str | dt.datetime, ts: str = "event_ts") -> DataFrame:
    """Rows of the latest finished UTC day as of ``as_of``: [D - 1 day, D) with D the midnight
    at or before ``as_of``. The bounds are literals, so the Parquet scan skips row groups
    outside the day. The clock is never read."""
    start, end = closed_day_bounds(as_of)
    return events.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))
