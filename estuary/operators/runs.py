"""Workflow run history: states per day, durations, quantiles, schedule gaps and queue delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estuary.functions.time import seconds_between, utc_date


def runs_per_day(runs: DataFrame) -> DataFrame:
    return runs.groupBy(utc_date(F.col("logical_date")).alias("day"), "state").agg(
        F.count(F.lit(1)).alias("runs")
    )


def _durations(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "dag_id", seconds_between(F.col("start_date"), F.col("end_date")).alias("d")
    )


def duration_stats(runs: DataFrame) -> DataFrame:
    return _durations(runs).groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("d").alias("mean_s"),
        F.min("d").alias("min_s"),
        F.max("d").alias("max_s"),
    )


def duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile per workflow from a mergeable quantile sketch: each returned
    value is an actual duration whose rank is within n / accuracy of the exact rank."""
    q = F.percentile_approx("d", [0.5, 0.95], accuracy)
    return (
        _durations(runs)
        .groupBy("dag_id")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select("dag_id", "runs", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"))
    )


def schedule_gaps(runs: DataFrame, bucket: str = "day") -> DataFrame:
    """Gaps between consecutive scheduled runs of a workflow (ordered by data_interval_start):
    gap_start = earlier end, gap_end = later start when later start > earlier end, and missed =
    whole intervals of the earlier run's length that fit in the gap.

    A workflow that runs every minute has far more runs than others, so runs are not sorted
    per workflow in one task. They are split into (workflow, ``bucket`` of start) groups; the
    predecessor of each group's first run is the last run of the previous non-empty group,
    found from one summary row per group."""
    sched = runs.where(
        (F.col("run_type") == "scheduled")
        & F.col("data_interval_start").isNotNull()
        & F.col("data_interval_end").isNotNull()
    ).select(
        "dag_id",
        F.col("data_interval_start").alias("s"),
        F.col("data_interval_end").alias("e"),
        F.col("id"),
        F.date_trunc(bucket, F.col("data_interval_start")).alias("b"),
    )
    order = [F.col("s"), F.col("e"), F.col("id")]
    w = Window.partitionBy("dag_id", "b").orderBy(*order)
    within = sched.select(
        "*",
        F.lag(F.struct("s", "e")).over(w).alias("prev"),
    )
    # One row per (workflow, bucket): its last run; then the previous bucket's last run.
    last = sched.groupBy("dag_id", "b").agg(F.max(F.struct("s", "e", "id")).alias("last"))
    wb = Window.partitionBy("dag_id").orderBy("b")
    prev_last = last.select(
        "dag_id", "b", F.lag(F.struct(F.col("last.s").alias("s"), F.col("last.e").alias("e"))).over(wb).alias("prev_b")
    )
    stitched = within.join(prev_last, ["dag_id", "b"], "left").select(
        "dag_id", "s", F.coalesce(F.col("prev"), F.col("prev_b")).alias("p")
    )
    length = F.unix_micros(F.col("p.e")) - F.unix_micros(F.col("p.s"))
    gap = F.unix_micros(F.col("s")) - F.unix_micros(F.col("p.e"))
    return stitched.where(F.col("p").isNotNull() & (F.col("s") > F.col("p.e"))).select(
        "dag_id",
        F.col("p.e").alias("gap_start"),
        F.col("s").alias("gap_end"),
        F.when(length > 0, F.floor(gap / length)).cast("bigint").alias("missed"),
    )


def queue_delay(runs: DataFrame) -> DataFrame:
    sched = runs.where((F.col("run_type") == "scheduled") & F.col("data_interval_end").isNotNull())
    lag_s = seconds_between(F.col("data_interval_end"), F.col("queued_at"))
    start_s = seconds_between(F.col("queued_at"), F.col("start_date"))
    return sched.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(lag_s).alias("mean_schedule_lag_s"),
        F.avg(start_s).alias("mean_start_lag_s"),
        F.max(start_s).alias("max_start_lag_s"),
    )


def sla_misses(runs: DataFrame, allowance_s: float = 3600.0) -> DataFrame:
    """Per workflow and UTC day of logical_date: scheduled runs with an interval end, how many
    ended more than ``allowance_s`` seconds after their interval ended, and the largest such
    lateness in seconds (NULL when none was late)."""
    sched = runs.where((F.col("run_type") == "scheduled") & F.col("data_interval_end").isNotNull())
    lateness = seconds_between(F.col("data_interval_end"), F.col("end_date"))
    late = lateness > F.lit(allowance_s)
    return sched.groupBy("dag_id", utc_date(F.col("logical_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(late).alias("late_runs"),
        F.max(F.when(late, lateness)).alias("max_lateness_s"),
    )
