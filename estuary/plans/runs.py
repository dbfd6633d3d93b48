"""Jobs over the workflow run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estuary.operators import runs as ops
from estuary.sources.tables import read_table


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dag_runs")


def daily_run_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per UTC day of their logical date and final state."""
    return ops.runs_per_day(_runs(spark, tables_dir))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run count and mean, minimum and maximum duration in seconds per workflow."""
    return ops.duration_stats(_runs(spark, tables_dir))


def run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run duration per workflow."""
    return ops.duration_quantiles(_runs(spark, tables_dir))


def schedule_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped data intervals between consecutive scheduled runs of each workflow."""
    return ops.schedule_gaps(_runs(spark, tables_dir))


def run_queue_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long scheduled runs wait to be queued after their interval, then to start."""
    return ops.queue_delay(_runs(spark, tables_dir))


def run_sla_misses(spark: SparkSession, tables_dir: str, allowance_s: float = 3600.0) -> DataFrame:
    """Scheduled runs that ended more than ``allowance_s`` after their interval, per workflow
    and day."""
    return ops.sla_misses(_runs(spark, tables_dir), allowance_s)


# Reference SQL (DuckDB) stating what the exact jobs above return.

RUNS_PER_DAY_SQL = """
SELECT CAST(logical_date AT TIME ZONE 'UTC' AS DATE) AS day, state, count(*) AS runs
FROM dag_runs GROUP BY ALL
"""

DURATION_STATS_SQL = """
WITH d AS (SELECT dag_id, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS s FROM dag_runs
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT dag_id, count(*) AS runs, avg(s) AS mean_s, min(s) AS min_s, max(s) AS max_s
FROM d GROUP BY dag_id
"""

SCHEDULE_GAPS_SQL = """
WITH s AS (SELECT dag_id, data_interval_start AS s, data_interval_end AS e, id FROM dag_runs
           WHERE run_type = 'scheduled' AND data_interval_start IS NOT NULL
             AND data_interval_end IS NOT NULL),
p AS (SELECT dag_id, s,
             lag(s) OVER w AS ps, lag(e) OVER w AS pe
      FROM s WINDOW w AS (PARTITION BY dag_id ORDER BY s, e, id))
SELECT dag_id, pe AS gap_start, s AS gap_end,
       CAST(floor((epoch_us(s) - epoch_us(pe)) / (epoch_us(pe) - epoch_us(ps))) AS BIGINT) AS missed
FROM p WHERE pe IS NOT NULL AND s > pe
"""

QUEUE_DELAY_SQL = """
SELECT dag_id, count(*) AS runs,
       avg((epoch_us(queued_at) - epoch_us(data_interval_end)) / 1e6) AS mean_schedule_lag_s,
       avg((epoch_us(start_date) - epoch_us(queued_at)) / 1e6) AS mean_start_lag_s,
       max((epoch_us(start_date) - epoch_us(queued_at)) / 1e6) AS max_start_lag_s
FROM dag_runs WHERE run_type = 'scheduled' AND data_interval_end IS NOT NULL
GROUP BY dag_id
"""

SLA_MISSES_SQL = """
WITH s AS (SELECT dag_id, CAST(logical_date AT TIME ZONE 'UTC' AS DATE) AS day,
                  (epoch_us(end_date) - epoch_us(data_interval_end)) / 1e6 AS lateness
           FROM dag_runs WHERE run_type = 'scheduled' AND data_interval_end IS NOT NULL)
SELECT dag_id, day, count(*) AS runs, count(*) FILTER (WHERE lateness > 3600) AS late_runs,
       max(lateness) FILTER (WHERE lateness > 3600) AS max_lateness_s
FROM s GROUP BY ALL
"""
