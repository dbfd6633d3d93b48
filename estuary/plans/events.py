"""Jobs over the task event feed and the alert rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.functions.text import WHITESPACE_SQL
from estuary.functions.time import as_utc, utc_date
from estuary.operators import events as ev
from estuary.operators import windows as win
from estuary.runtime import job_dir
from estuary.sources.tables import read_table

DEFAULT_AS_OF = "2025-12-15T12:00:00+00:00"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_events")


def route_task_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that must raise an alert under the rule table; one row per event."""
    return ev.route_alerts(_events(spark, tables_dir), read_table(spark, tables_dir, "alert_rules"))


def format_task_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert text of every routed event."""
    return ev.format_alerts(route_task_alerts(spark, tables_dir))


def localize_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's UTC time next to its Asia/Kolkata wall-clock time."""
    return ev.localize_times(_events(spark, tables_dir))


def dedupe_task_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event feed without redelivered copies."""
    return ev.dedupe_events(_events(spark, tables_dir))


def retried_task_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task instances that were retried, with retry count, attempts and final status."""
    return ev.retried_instances(_events(spark, tables_dir))


def task_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of terminal attempts that failed or were retried, per workflow task."""
    return ev.failure_rates(_events(spark, tables_dir))


def top_failing_tasks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k workflow tasks with most failed events."""
    return ev.top_failing(_events(spark, tables_dir), k)


def late_arriving_events(spark: SparkSession, tables_dir: str, threshold_s: float = 600.0) -> DataFrame:
    """Events delivered more than ``threshold_s`` seconds after they happened."""
    return ev.late_events(_events(spark, tables_dir), threshold_s)


def alert_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed alerts per UTC day and status."""
    return ev.alerts_per_day(route_task_alerts(spark, tables_dir))


def alert_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of each rule per UTC day and how many needed nobody, as a retry succeeded."""
    return ev.alert_noise(
        _events(spark, tables_dir),
        read_table(spark, tables_dir, "alert_rules"),
        read_table(spark, tables_dir, "dag_runs"),
    )


def run_state_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose recorded state disagrees with their task instances' final states."""
    return ev.run_state_mismatches(read_table(spark, tables_dir, "dag_runs"), _events(spark, tables_dir))


def daily_task_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per UTC day and status."""
    return win.daily_counts(_events(spark, tables_dir).select("event_id", "event_ts", "status"))


def zoned_daily_task_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per status and day turning over at 14:40 Asia/Kolkata (09:10 UTC)."""
    return win.zoned_daily_counts(_events(spark, tables_dir).select("event_id", "event_ts", "status"))


def latest_closed_day_events(
    spark: SparkSession, tables_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Events of the latest finished UTC day as of ``as_of`` only, skipping the backlog."""
    day = win.latest_closed_day(_events(spark, tables_dir), as_of)
    return ev.dedupe_events(day.select("event_id", "dag_id", "task_id", "run_id", "status", "event_ts"))


def distinct_task_instances_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct task instances with an event, per UTC day."""
    return ev.distinct_instances_per_day(_events(spark, tables_dir))


def retry_recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of retried task instances that finally succeed, per workflow task."""
    return ev.recovery_rates(_events(spark, tables_dir))


def task_duration_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt durations per worker and UTC day, to spot slow workers."""
    return ev.durations_by_host(_events(spark, tables_dir))


def task_queue_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each task's attempts wait in the queue, per UTC day, to see scheduler pressure."""
    return ev.queue_waits(_events(spark, tables_dir))


def host_failure_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure share of each worker per UTC day next to that day's share over all workers."""
    return ev.host_failure_shares(_events(spark, tables_dir))


def stuck_task_instances(
    spark: SparkSession, tables_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF, min_age_s: float = 3600.0
) -> DataFrame:
    """Task instances still queued or running more than ``min_age_s`` seconds as of ``as_of``."""
    return ev.stuck_instances(_events(spark, tables_dir), as_of, min_age_s)


def curate_task_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event feed without redelivered copies, written once as Parquet partitioned by the
    UTC day of event_ts (``day=YYYY-MM-DD`` folders), and read back.

    Later jobs can read this copy instead of the raw feed: no dedupe pass is needed, and a
    filter on ``day`` prunes whole folders before any file is opened. Rows are range-partitioned
    by (day, event_id) before the write, so each task writes one or two days' files and a day
    that holds a large share of all events is still split across many tasks."""
    out_dir = out_dir or job_dir(spark, "curate_task_events")
    curated = ev.dedupe_events(_events(spark, tables_dir)).withColumn("day", utc_date(F.col("event_ts")))
    curated.repartitionByRange("day", "event_id").write.mode("overwrite").partitionBy("day").parquet(out_dir)
    return spark.read.schema(curated.schema).parquet(out_dir)


def worker_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of attempts running at once on each worker, per UTC hour."""
    return ev.worker_concurrency(_events(spark, tables_dir))


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of failed and retried attempts by cause, to see which fix would prevent the most."""
    return ev.failure_causes(_events(spark, tables_dir))


def explain_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every failed run, which task failed first and why, and how much of the run that blocked."""
    return ev.failed_run_causes(read_table(spark, tables_dir, "dag_runs"), _events(spark, tables_dir))


def delivered_in(events: DataFrame, month: dt.date | None) -> DataFrame:
    """The events received in the UTC month that begins on this date, or at no known time. The bounds
    are literal, so that the scan skips what lies outside them."""
    if month is None:
        return events.where(F.col("received_at").isNull())
    start = as_utc(month.isoformat())
    end = (start + dt.timedelta(days=31)).replace(day=1)
    return events.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))


def load_task_attempts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of task attempts (queued, started, ended, outcome), loaded from the event feed one
    month of delivery at a time.

    Each load is reduced to a row per attempt and written to its own folder of the table, which a
    repeated load replaces; reading merges what the loads say of an attempt. So late events complete
    or correct it, and the result doesn't depend on how the feed was split."""
    out_dir = out_dir or job_dir(spark, "load_task_attempts")
    events = _events(spark, tables_dir)
    month = F.trunc(utc_date(F.col("received_at")), "month").alias("month")
    months = [r["month"] for r in events.select(month).distinct().collect()]
    parts = ev.attempt_times(events)
    for month in months:
        ev.attempt_times(delivered_in(events, month)).write.mode("overwrite").parquet(f"{out_dir}/load={month}")
    if not months:
        return ev.merge_attempt_times(parts)
    return ev.merge_attempt_times(spark.read.schema(parts.schema).parquet(out_dir))


# Reference SQL (DuckDB) stating what each job above returns; tests compare the jobs with it.


ROUTED_ALERTS_SQL = """
SELECT DISTINCT event_id, dag_id, task_id, run_id, map_index, try_number, status, logical_date,
       event_ts, log_url
FROM task_events e
WHERE EXISTS (SELECT 1 FROM alert_rules r
              WHERE r.status = e.status
                AND (r.dag_id IS NULL OR r.dag_id = e.dag_id)
                AND (r.task_id IS NULL OR r.task_id = e.task_id))
"""

ALERT_MESSAGES_SQL = f"""
WITH routed AS ({ROUTED_ALERTS_SQL}),
t AS (SELECT *, strftime(logical_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00' AS tt
      FROM routed)
SELECT event_id,
       CASE WHEN status = 'success' THEN
         'Task success' || chr(10) || 'DAG: ' || dag_id || chr(10) || 'Task: ' || task_id || chr(10)
         || 'Execution Time: ' || tt || chr(10) || 'Status: success' || chr(10)
       ELSE
         'Task failure' || chr(10) || 'DAG: ' || dag_id || chr(10) || 'Task: ' || task_id || chr(10)
         || 'Execution Time: ' || tt || chr(10) || 'Status: ' || status || chr(10)
         || 'Logs: ' || coalesce(log_url, 'None')
       END AS message
FROM t
"""

LOCAL_EVENT_TIMES_SQL = """
SELECT DISTINCT event_id, event_ts AS event_ts_utc,
       (event_ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS event_ts_local
FROM task_events
"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM task_events"

RETRIED_INSTANCES_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_events)
SELECT dag_id, task_id, run_id, map_index,
       count(DISTINCT try_number) FILTER (WHERE status = 'up_for_retry') AS retries,
       max(try_number) AS attempts,
       first(status ORDER BY event_ts DESC, event_id DESC) AS final_status
FROM d GROUP BY dag_id, task_id, run_id, map_index
HAVING count(*) FILTER (WHERE status = 'up_for_retry') > 0
"""

FAILURE_RATES_SQL = """
WITH d AS (SELECT DISTINCT event_id, dag_id, task_id, status FROM task_events
           WHERE status IN ('success', 'failed', 'up_for_retry'))
SELECT dag_id, task_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'up_for_retry') AS retried,
       (count(*) FILTER (WHERE status = 'failed') + count(*) FILTER (WHERE status = 'up_for_retry'))
         / count(*) AS failure_rate
FROM d GROUP BY dag_id, task_id
"""

TOP_FAILING_SQL = """
WITH d AS (SELECT DISTINCT event_id, dag_id, task_id FROM task_events WHERE status = 'failed'),
c AS (SELECT dag_id, task_id, count(*) AS failures FROM d GROUP BY dag_id, task_id)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, dag_id, task_id) AS INTEGER) AS rank,
       dag_id, task_id, failures
FROM c ORDER BY failures DESC, dag_id, task_id LIMIT 10
"""

LATE_EVENTS_SQL = """
SELECT DISTINCT event_id, dag_id, status, event_ts, received_at,
       (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay_s
FROM task_events WHERE epoch_us(received_at) - epoch_us(event_ts) > 600000000
"""

ALERTS_PER_DAY_SQL = f"""
WITH routed AS ({ROUTED_ALERTS_SQL})
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS alerts
FROM routed GROUP BY ALL
"""

ALERT_NOISE_SQL = """
WITH e AS (SELECT DISTINCT event_id, dag_id, task_id, run_id, map_index, try_number, status, event_ts
           FROM task_events)
SELECT r.rule_id, CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alerts,
       count(*) FILTER (
         WHERE EXISTS (SELECT 1 FROM e s
                       WHERE s.dag_id = e.dag_id AND s.task_id = e.task_id AND s.run_id = e.run_id
                         AND s.map_index = e.map_index AND s.status = 'success' AND s.try_number > e.try_number)
           AND EXISTS (SELECT 1 FROM dag_runs d
                       WHERE d.dag_id = e.dag_id AND d.run_id = e.run_id AND d.state = 'success')) AS recovered
FROM e JOIN alert_rules r ON r.status = e.status
  AND (r.dag_id IS NULL OR r.dag_id = e.dag_id) AND (r.task_id IS NULL OR r.task_id = e.task_id)
GROUP BY ALL
"""

RUN_STATE_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_events),
fin AS (SELECT dag_id, task_id, run_id, map_index,
               first(status ORDER BY event_ts DESC, event_id DESC) AS final_status
        FROM d GROUP BY ALL),
bad AS (SELECT dag_id, run_id,
               count(*) FILTER (WHERE final_status IN ('failed', 'upstream_failed')) AS n
        FROM fin GROUP BY ALL)
SELECT r.dag_id, r.run_id, r.state, coalesce(b.n, 0) AS bad_instances
FROM dag_runs r LEFT JOIN bad b ON r.dag_id = b.dag_id AND r.run_id = b.run_id
WHERE (r.state = 'success' AND coalesce(b.n, 0) > 0) OR (r.state = 'failed' AND coalesce(b.n, 0) = 0)
"""

DAILY_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT event_id, status,
                  floor(epoch_us(event_ts) / 86400000000) AS k FROM task_events)
SELECT make_timestamptz(CAST(k * 86400000000 AS BIGINT)) AS window_start,
       make_timestamptz(CAST((k + 1) * 86400000000 AS BIGINT)) AS window_end,
       status, count(*) AS events
FROM d GROUP BY ALL
"""

ZONED_DAILY_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT event_id, status,
                  floor((epoch_us(event_ts) - 33000000000) / 86400000000) AS k FROM task_events)
SELECT make_timestamptz(CAST(k * 86400000000 + 33000000000 AS BIGINT)) AS window_start,
       make_timestamptz(CAST((k + 1) * 86400000000 + 33000000000 AS BIGINT)) AS window_end,
       status, count(*) AS events
FROM d GROUP BY ALL
"""

LATEST_CLOSED_DAY_SQL = """
SELECT DISTINCT event_id, dag_id, task_id, run_id, status, event_ts
FROM task_events
WHERE event_ts >= TIMESTAMPTZ '2025-12-14 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-12-15 00:00:00+00'
"""

RECOVERY_RATES_SQL = f"""
WITH r AS ({RETRIED_INSTANCES_SQL})
SELECT dag_id, task_id, count(*) AS retried_instances,
       count(*) FILTER (WHERE final_status = 'success') AS recovered,
       count(*) FILTER (WHERE final_status = 'success') / count(*) AS recovery_rate
FROM r GROUP BY dag_id, task_id
"""

DURATIONS_BY_HOST_SQL = """
WITH d AS (SELECT DISTINCT event_id, hostname, event_ts, duration_s FROM task_events
           WHERE status IN ('success', 'failed', 'up_for_retry') AND duration_s IS NOT NULL
             AND NOT isnan(duration_s))
SELECT hostname, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
       avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s
FROM d GROUP BY ALL
"""

HOST_FAILURE_SHARES_SQL = """
WITH d AS (SELECT DISTINCT event_id, hostname, event_ts, status FROM task_events
           WHERE status IN ('success', 'failed', 'up_for_retry') AND hostname IS NOT NULL),
h AS (SELECT hostname, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
             count(*) FILTER (WHERE status <> 'success') AS bad
      FROM d GROUP BY ALL),
t AS (SELECT day, sum(bad) / sum(attempts) AS day_failure_share FROM h GROUP BY day)
SELECT h.hostname, h.day, h.attempts, h.bad AS failed_or_retried, h.bad / h.attempts AS failure_share,
       t.day_failure_share
FROM h JOIN t ON h.day = t.day
"""

STUCK_INSTANCES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, run_id, map_index
                                        ORDER BY event_ts DESC, event_id DESC) AS rn
           FROM task_events WHERE event_ts <= TIMESTAMPTZ '2025-12-15 12:00:00+00')
SELECT dag_id, task_id, run_id, map_index, status, event_ts AS since,
       (epoch_us(TIMESTAMPTZ '2025-12-15 12:00:00+00') - epoch_us(event_ts)) / 1e6 AS age_s
FROM r WHERE rn = 1 AND status IN ('queued', 'running')
  AND (epoch_us(TIMESTAMPTZ '2025-12-15 12:00:00+00') - epoch_us(event_ts)) / 1e6 > 3600
"""

CURATED_EVENTS_SQL = """
SELECT DISTINCT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM task_events
"""

WORKER_CONCURRENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_events WHERE status IN ('running', 'success', 'failed', 'up_for_retry')),
a AS (SELECT min(event_ts) FILTER (WHERE status = 'running') AS s,
             arg_min(hostname, event_ts) FILTER (WHERE status = 'running') AS host,
             max(event_ts) FILTER (WHERE status <> 'running') AS e
      FROM d GROUP BY dag_id, task_id, run_id, map_index, try_number),
ok AS (SELECT * FROM a WHERE s IS NOT NULL AND host IS NOT NULL AND e IS NOT NULL AND e >= s),
p AS (SELECT host, s AS ts, 1 AS dlt FROM ok UNION ALL SELECT host, e AS ts, -1 AS dlt FROM ok
      UNION ALL SELECT host, make_timestamptz(h * 3600000000) AS ts, 0 AS dlt
      FROM (SELECT host, unnest(generate_series(CAST(floor(epoch_us(s) / 3600000000) AS BIGINT) + 1,
                                                CAST(floor(epoch_us(e) / 3600000000) AS BIGINT))) AS h FROM ok)),
l AS (SELECT host, ts, dlt,
             sum(dlt) OVER (PARTITION BY host ORDER BY ts, dlt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS lvl
      FROM p)
SELECT host AS hostname,
       make_timestamptz(CAST(floor(epoch_us(ts) / 3600000000) * 3600000000 AS BIGINT)) AS hour_start,
       max(greatest(lvl, lvl - dlt)) AS max_running
FROM l GROUP BY ALL
"""

_REASON_SQL = (
    f"[trim(x, {WHITESPACE_SQL}) FOR x IN string_split(error, chr(10)) IF trim(x, {WHITESPACE_SQL}) <> ''][-1]"
)

FAILURE_CAUSES_SQL = f"""
WITH d AS (SELECT DISTINCT event_id, dag_id, task_id, status, event_ts, error FROM task_events
           WHERE status IN ('failed', 'up_for_retry'))
SELECT regexp_replace({_REASON_SQL}, '[0-9]+', '#', 'g') AS cause, count(*) AS events,
       count(*) FILTER (WHERE status = 'failed') AS final_failures,
       count(DISTINCT (dag_id, task_id)) AS tasks, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM d GROUP BY 1
"""

FAILED_RUN_CAUSES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM task_events),
f AS (SELECT DISTINCT dag_id, run_id FROM dag_runs WHERE state = 'failed'),
root AS (SELECT *, row_number() OVER (PARTITION BY dag_id, run_id ORDER BY event_ts, event_id) AS rn
         FROM d WHERE status = 'failed'),
fin AS (SELECT dag_id, run_id, task_id, map_index,
               first(status ORDER BY event_ts DESC, event_id DESC) AS final_status
        FROM d GROUP BY dag_id, run_id, task_id, map_index),
n AS (SELECT dag_id, run_id, count(*) FILTER (WHERE final_status = 'failed') AS failed,
             count(*) FILTER (WHERE final_status = 'upstream_failed') AS blocked
      FROM fin GROUP BY dag_id, run_id)
SELECT f.dag_id, f.run_id, root.task_id, root.map_index, root.event_ts AS failed_at, {_REASON_SQL} AS reason,
       coalesce(n.failed, 0) AS failed_instances, coalesce(n.blocked, 0) AS blocked_instances
FROM f LEFT JOIN root ON root.dag_id = f.dag_id AND root.run_id = f.run_id AND root.rn = 1
LEFT JOIN n ON n.dag_id = f.dag_id AND n.run_id = f.run_id
"""

TASK_ATTEMPTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_events
           WHERE status IN ('queued', 'running', 'success', 'failed', 'up_for_retry')),
r AS (SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, run_id, map_index, try_number
                                   ORDER BY status IN ('queued', 'running'), event_ts DESC, event_id DESC) = 1
                AND status NOT IN ('queued', 'running') AS is_end FROM d)
SELECT dag_id, task_id, run_id, map_index, try_number,
       min(event_ts) FILTER (WHERE status = 'queued') AS queued_at,
       min(event_ts) FILTER (WHERE status = 'running') AS started_at,
       max(event_ts) FILTER (WHERE is_end) AS ended_at, max(status) FILTER (WHERE is_end) AS outcome,
       max(hostname) FILTER (WHERE is_end) AS hostname, max(duration_s) FILTER (WHERE is_end) AS duration_s
FROM r GROUP BY dag_id, task_id, run_id, map_index, try_number
"""

INCIDENTS_SQL = f"""
WITH a AS (SELECT * FROM ({ROUTED_ALERTS_SQL}) WHERE status <> 'success'),
b AS (SELECT *, coalesce(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 7200000000, true) AS begins
      FROM a WINDOW w AS (PARTITION BY dag_id ORDER BY event_ts, event_id)),
c AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY dag_id ORDER BY event_ts, event_id) AS incident
      FROM b)
SELECT dag_id, min(event_ts) AS started_at, max(event_ts) AS last_alert_at, count(*) AS alerts,
       count(DISTINCT task_id) AS tasks
FROM c GROUP BY dag_id, incident
"""
