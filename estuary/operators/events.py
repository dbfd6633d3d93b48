"""Task status events: redelivered copies, final states, retries, failure rates and alerts.

A task instance is (dag_id, task_id, run_id, map_index). Redelivered events repeat the whole
row, so most figures are computed without a separate dedupe pass: the latest event of an
instance is a ``max(struct(event_ts, event_id, ...))`` aggregate, which copies cannot change,
and counts use distinct event ids. All aggregations pre-aggregate map-side, so a workflow that
holds a large share of the rows (a per-minute, many-shard workflow) does not pile up on one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estuary.functions.text import strip_ws
from estuary.functions.time import KOLKATA, as_utc, format_utc, local_wall_clock, seconds_between, utc_date
from estuary.runtime import BROADCAST_MAX_ROWS, fits_broadcast

INSTANCE_KEYS = ["dag_id", "task_id", "run_id", "map_index"]
TERMINAL_ATTEMPT = ["success", "failed", "up_for_retry"]
BAD_FINAL = ["failed", "upstream_failed"]

ROUTED_COLUMNS = [
    "event_id", "dag_id", "task_id", "run_id", "map_index", "try_number", "status",
    "logical_date", "event_ts", "log_url",
]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id. A redelivered event repeats the whole row, so any copy will do."""
    return events.dropDuplicates(["event_id"])


def latest_event(*cols: str) -> Column:
    """Aggregate: the event with greatest event_ts, ties by greatest event_id, as a struct."""
    return F.max(F.struct(F.col("event_ts"), F.col("event_id"), *[F.col(c) for c in cols]))


def final_states(events: DataFrame) -> DataFrame:
    """Per task instance, the status of its latest event."""
    return events.groupBy(*INSTANCE_KEYS).agg(latest_event("status").status.alias("final_status"))


def route_alerts(events: DataFrame, rules: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Events that some rule selects, one row per event_id however many rules match. The rule
    match runs before the dedupe shuffle, so only alerting events travel."""
    return dedupe_events(match_rules(events, rules, max_broadcast_rows))


def rule_shape() -> Column:
    """What a rule names, as one value to join on: its workflow and task, or that it takes any."""
    return F.struct(
        F.col("dag_id").isNull().alias("any_dag"),
        F.coalesce("dag_id", F.lit("")).alias("dag"),
        F.col("task_id").isNull().alias("any_task"),
        F.coalesce("task_id", F.lit("")).alias("task"),
    )


def rule_shapes(*any_dag_any_task: tuple[bool, bool]) -> Column:
    """The shapes under which rules for an event's workflow and task are looked up."""
    return F.array(
        *[
            F.struct(
                F.lit(any_dag).alias("any_dag"),
                (F.lit("") if any_dag else F.col("dag_id")).alias("dag"),
                F.lit(any_task).alias("any_task"),
                (F.lit("") if any_task else F.col("task_id")).alias("task"),
            )
            for any_dag, any_task in any_dag_any_task
        ]
    )


def match_rules(events: DataFrame, rules: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Events that some rule selects: same status, and dag_id / task_id NULL (any) or equal.
    Stateless (usable on streams): an event may come out more than once, for its redelivered
    copies or when it matches under several rule shapes, so callers dedupe by event_id.

    Every rule is matched by equality on all that it names. An event looks for rules under four
    shapes: for its workflow and task, for one of them, and for neither. Rules that are few enough to
    be broadcast are matched in one pass over the events whose status has any rule. Otherwise, those
    that name neither are matched apart: they are no more than there are statuses, and an equality
    on status alone would send all events of one status to one task.
    """
    ev = events.select(*ROUTED_COLUMNS)
    if fits_broadcast(rules, max_broadcast_rows):
        wanted = F.broadcast(rules.select(rule_shape().alias("shape"), "status").distinct())
        alerting = ev.join(F.broadcast(rules.select("status").distinct()), "status", "left_semi")
        shapes = rule_shapes((True, True), (False, False), (False, True), (True, False))
        return (
            alerting.select("*", F.explode(shapes).alias("shape"))
            .join(wanted, ["shape", "status"], "left_semi")
            .select(*ROUTED_COLUMNS)
        )
    any_any = F.col("dag_id").isNull() & F.col("task_id").isNull()
    status_only = rules.where(any_any).select("status").distinct()
    if fits_broadcast(status_only, max_broadcast_rows):
        status_only = F.broadcast(status_only)
    by_status = ev.join(status_only, "status", "left_semi")

    keyed = ev.select("*", F.explode(rule_shapes((False, False), (False, True), (True, False))).alias("shape"))
    named = rules.where(~any_any).select(rule_shape().alias("shape"), "status").distinct()
    by_shape = keyed.join(named, ["shape", "status"], "left_semi").select(*ROUTED_COLUMNS)
    return by_status.select(*ROUTED_COLUMNS).unionByName(by_shape)


def blank_unrouted(events: DataFrame, rules: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every event, with only its event_id left unless some rule has its status and its task or any
    task. For dedupes that must know all ids: few events raise alerts, so little more than ids is
    shuffled. With more rules than may be broadcast, events stay as they are."""
    ev = events.select(*ROUTED_COLUMNS)
    if not fits_broadcast(rules, max_broadcast_rows):
        return ev
    any_task = rules.where(F.col("task_id").isNull()).select("status", F.lit(True).alias("any_task")).distinct()
    tasks = rules.where(F.col("task_id").isNotNull()).select("status", "task_id", F.lit(True).alias("one_task")).distinct()
    marked = ev.join(F.broadcast(any_task), "status", "left").join(F.broadcast(tasks), ["status", "task_id"], "left")
    kept = F.coalesce("any_task", "one_task")
    return marked.select(*[F.col(c) if c == "event_id" else F.when(kept, F.col(c)).alias(c) for c in ROUTED_COLUMNS])


def alert_message(
    status: Column, dag_id: Column, task_id: Column, logical_date: Column, log_url: Column
) -> Column:
    """Alert text. Success: headline, DAG, Task, Execution Time and Status lines, ending with a
    newline. Anything else: a failure headline, the same lines, then the log link. The time is
    the run's logical date in UTC; missing values print as None."""

    def v(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("None"))

    body = [
        F.concat(F.lit("DAG: "), v(dag_id)),
        F.concat(F.lit("Task: "), v(task_id)),
        F.concat(F.lit("Execution Time: "), F.coalesce(format_utc(logical_date), F.lit("None"))),
        F.concat(F.lit("Status: "), v(status)),
    ]
    success = F.concat_ws("\n", F.lit("Task success"), *body, F.lit(""))
    failure = F.concat_ws("\n", F.lit("Task failure"), *body, F.concat(F.lit("Logs: "), v(log_url)))
    return F.when(status == F.lit("success"), success).otherwise(failure)


def format_alerts(routed: DataFrame) -> DataFrame:
    return routed.select(
        "event_id",
        alert_message(F.col("status"), F.col("dag_id"), F.col("task_id"), F.col("logical_date"),
                      F.col("log_url")).alias("message"),
    )


def localize_times(events: DataFrame, zone: str = KOLKATA) -> DataFrame:
    """event_ts next to its wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    return dedupe_events(events.select("event_id", "event_ts")).select(
        "event_id",
        F.col("event_ts").alias("event_ts_utc"),
        local_wall_clock(F.col("event_ts"), zone).alias("event_ts_local"),
    )


def retried_instances(events: DataFrame) -> DataFrame:
    """Instances with at least one up_for_retry event: retries (distinct retried try numbers),
    attempts (greatest try number) and final_status (status of the latest event).

    Two aggregation levels, both pre-aggregated map-side: first per (instance, try_number),
    then per instance. No distinct-aggregate expansion and no sort."""
    per_try = events.groupBy(*INSTANCE_KEYS, "try_number").agg(
        F.max((F.col("status") == "up_for_retry").cast("int")).alias("retried"),
        latest_event("status").alias("last"),
    )
    per_instance = per_try.groupBy(*INSTANCE_KEYS).agg(
        F.sum("retried").cast("bigint").alias("retries"),
        F.max("try_number").alias("attempts"),
        F.max("last").status.alias("final_status"),
    )
    return per_instance.where(F.col("retries") > 0)


def failure_rates(events: DataFrame) -> DataFrame:
    """Per (dag_id, task_id): terminal attempt events, failed and up_for_retry counts, and
    (failed + retried) / attempts. Copies are removed on the narrow (event_id, dag, task,
    status) projection before counting."""
    term = dedupe_events(
        events.where(F.col("status").isin(TERMINAL_ATTEMPT)).select("event_id", "dag_id", "task_id", "status")
    )
    agg = term.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "up_for_retry").alias("retried"),
    )
    return agg.withColumn("failure_rate", (F.col("failed") + F.col("retried")) / F.col("attempts"))


def top_failing(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (dag_id, task_id) pairs with most failed events, ranked 1..k by failures
    descending, then dag_id and task_id ascending. The top-k is taken per task before a
    single small merge; only k rows are ever ranked."""
    failed = dedupe_events(
        events.where(F.col("status") == "failed").select("event_id", "dag_id", "task_id")
    )
    counts = failed.groupBy("dag_id", "task_id").agg(F.count(F.lit(1)).alias("failures"))
    order = [F.col("failures").desc(), F.col("dag_id").asc(), F.col("task_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "dag_id", "task_id", "failures"
    )


def late_events(events: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    """Events delivered more than ``threshold_s`` seconds after they happened."""
    delay = seconds_between(F.col("event_ts"), F.col("received_at"))
    late = events.where(
        F.unix_micros("received_at") - F.unix_micros("event_ts") > F.lit(int(round(threshold_s * 1_000_000)))
    )
    return dedupe_events(late.select("event_id", "dag_id", "status", "event_ts", "received_at")).select(
        "event_id", "dag_id", "status", "event_ts", "received_at", delay.alias("delay_s")
    )


def alerts_per_day(routed: DataFrame) -> DataFrame:
    return routed.groupBy(utc_date(F.col("event_ts")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def alert_noise(events: DataFrame, rules: DataFrame, runs: DataFrame) -> DataFrame:
    """Per rule and UTC day of event_ts: the alerts it raised, and how many recovered: a later try
    of the same task instance succeeded, and so did the run. An event counts for every rule that
    it matches. Events are counted by task, status and day before they meet the rules, so the
    number of rules never multiplies events."""
    last_success = F.max(F.when(F.col("status") == "success", F.col("try_number"))).over(
        Window.partitionBy(*INSTANCE_KEYS)
    )
    per_run = (
        dedupe_events(events.select("event_id", *INSTANCE_KEYS, "try_number", "status", "event_ts"))
        .withColumn("retried_well", last_success > F.col("try_number"))
        .groupBy("dag_id", "run_id", "task_id", "status", utc_date(F.col("event_ts")).alias("day"))
        .agg(F.count("*").alias("alerts"), F.count_if("retried_well").alias("recovered"))
    )
    succeeded = runs.where(F.col("state") == "success").select("dag_id", "run_id", "state").distinct()
    per_task = (
        per_run.join(succeeded, ["dag_id", "run_id"], "left")
        .groupBy("dag_id", "task_id", "status", "day")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum(F.when(F.col("state").isNotNull(), F.col("recovered")).otherwise(0)).alias("recovered"),
        )
    )
    shapes = rule_shapes((False, False), (False, True), (True, False), (True, True))
    return (
        per_task.select("status", "day", "alerts", "recovered", F.explode(shapes).alias("shape"))
        .groupBy("shape", "status", "day")
        .agg(F.sum("alerts").alias("alerts"), F.sum("recovered").alias("recovered"))
        .join(rules.select("rule_id", rule_shape().alias("shape"), "status"), ["shape", "status"])
        .select("rule_id", "day", "alerts", "recovered")
    )


def run_state_mismatches(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Runs whose recorded state disagrees with their instances' final states: 'success' with
    a failed or upstream_failed instance, or 'failed' with none. Runs without events count as
    having no bad instances."""
    bad = (
        final_states(events.select(*INSTANCE_KEYS, "event_ts", "event_id", "status"))
        .groupBy("dag_id", "run_id")
        .agg(F.count_if(F.col("final_status").isin(BAD_FINAL)).alias("bad_instances"))
    )
    joined = runs.select("dag_id", "run_id", "state").join(bad, ["dag_id", "run_id"], "left")
    n_bad = F.coalesce(F.col("bad_instances"), F.lit(0).cast("bigint"))
    disagree = ((F.col("state") == "success") & (n_bad > 0)) | ((F.col("state") == "failed") & (n_bad == 0))
    return joined.where(disagree).select("dag_id", "run_id", "state", n_bad.alias("bad_instances"))


def distinct_instances_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct task instances per UTC day (HyperLogLog++, relative standard error
    ``rsd``): fixed-size sketches per day instead of shuffling every instance key."""
    key = F.xxhash64(*[F.col(c) for c in INSTANCE_KEYS])
    return events.groupBy(utc_date(F.col("event_ts")).alias("day")).agg(
        F.approx_count_distinct(key, rsd).alias("instances")
    )


def recovery_rates(events: DataFrame) -> DataFrame:
    """Per (dag_id, task_id): instances that were retried, how many of them finally succeeded,
    and that share."""
    return retried_instances(events).groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("retried_instances"),
        F.count_if(F.col("final_status") == "success").alias("recovered"),
    ).withColumn("recovery_rate", F.col("recovered") / F.col("retried_instances"))


def durations_by_host(events: DataFrame) -> DataFrame:
    """Per worker hostname and UTC day of event_ts: terminal attempts with a duration, their
    mean and longest duration in seconds."""
    term = dedupe_events(
        events.where(
            F.col("status").isin(TERMINAL_ATTEMPT) & F.col("duration_s").isNotNull() & ~F.isnan("duration_s")
        ).select("event_id", "hostname", "event_ts", "duration_s")
    )
    return term.groupBy("hostname", utc_date(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )


def host_failure_shares(events: DataFrame) -> DataFrame:
    """Per worker hostname and UTC day: terminal attempts, those that failed or were retried,
    their share, and the same share over all workers that day (the baseline a host is held
    against). One pass over the deduplicated terminal events; the day totals come from the
    per-host rows (a few per day), not from a second scan."""
    term = dedupe_events(
        events.where(F.col("status").isin(TERMINAL_ATTEMPT) & F.col("hostname").isNotNull())
        .select("event_id", "hostname", "event_ts", "status")
    )
    per_host = term.groupBy("hostname", utc_date(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") != "success").alias("bad"),
    )
    per_day = per_host.groupBy("day").agg(
        (F.sum("bad") / F.sum("attempts")).alias("day_failure_share")
    )
    return per_host.join(per_day, "day").select(
        "hostname", "day", "attempts", F.col("bad").alias("failed_or_retried"),
        (F.col("bad") / F.col("attempts")).alias("failure_share"), "day_failure_share",
    )


OPEN_STATES = ["queued", "running"]


def stuck_instances(events: DataFrame, as_of, min_age_s: float = 3600.0) -> DataFrame:
    """Task instances whose latest event as of ``as_of`` is 'queued' or 'running' and
    happened more than ``min_age_s`` seconds before it: work that never finished. Events after
    ``as_of`` are ignored (the bound is a literal, pushed to the scan); the clock is never read."""
    t = as_utc(as_of)
    seen = events.where(F.col("event_ts") <= F.lit(t)).select(*INSTANCE_KEYS, "event_ts", "event_id", "status")
    last = seen.groupBy(*INSTANCE_KEYS).agg(latest_event("status").alias("r"))
    age = (F.lit(int(t.timestamp() * 1_000_000)) - F.unix_micros(F.col("r.event_ts"))) / F.lit(1_000_000)
    return last.where(F.col("r.status").isin(OPEN_STATES) & (age > F.lit(min_age_s))).select(
        *INSTANCE_KEYS, F.col("r.status").alias("status"), F.col("r.event_ts").alias("since"), age.alias("age_s")
    )


def worker_concurrency(events: DataFrame) -> DataFrame:
    """Per worker hostname and UTC hour: the largest number of task attempts running at once.

    An attempt (instance, try_number) runs from its first 'running' event, on that event's
    host, to its last terminal event; attempts without both, or whose first 'running' event
    names no host, are left out. Starts (+1) and ends
    (-1) are swept in time order, ends before starts at the same instant. The sweep runs within
    (host, day) groups, offset by the sum of the host's earlier days (one summary row per day),
    so no host's whole history is sorted in one task. An hour's figure is the highest level
    reached at its points, counting the level just before each point. An attempt also has a point
    that changes nothing at each full hour it runs over, so hours without a start or end count."""
    running = F.col("status") == "running"
    attempts = (
        events.where(F.col("status").isin(["running", *TERMINAL_ATTEMPT]))
        .groupBy(*INSTANCE_KEYS, "try_number")
        .agg(
            F.min(F.when(running, F.struct("event_ts", "hostname"))).alias("first_run"),
            F.max(F.when(~running, F.col("event_ts"))).alias("end"),
        )
        .where(F.col("first_run.hostname").isNotNull() & F.col("end").isNotNull())
        .where(F.col("end") >= F.col("first_run.event_ts"))
        .select(F.col("first_run.hostname").alias("hostname"), F.col("first_run.event_ts").alias("start"), "end")
    )
    first_hour, last_hour = (F.floor(F.unix_seconds(c) / 3600) for c in ("start", "end"))

    def point(ts: Column, d: int) -> Column:
        return F.struct(ts.alias("ts"), F.lit(d).alias("d"))

    full_hours = F.when(
        last_hour > first_hour,
        F.transform(F.sequence(first_hour + 1, last_hour), lambda h: point(F.timestamp_seconds(h * 3600), 0)),
    ).otherwise(F.array().cast("array<struct<ts:timestamp,d:int>>"))
    ends = F.array(point(F.col("start"), 1), point(F.col("end"), -1))
    points = (
        attempts.select("hostname", F.explode(F.concat(ends, full_hours)).alias("p"))
        .select("hostname", "p.*")
        .withColumn("day", utc_date(F.col("ts")))
    )
    per_day = points.groupBy("hostname", "day").agg(F.sum("d").alias("net"))
    earlier = Window.partitionBy("hostname").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(
        "hostname", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carry")
    )
    within = Window.partitionBy("hostname", "day").orderBy("ts", "d").rowsBetween(Window.unboundedPreceding, 0)
    levels = points.join(carry, ["hostname", "day"]).select(
        "hostname", "ts", "d", (F.col("carry") + F.sum("d").over(within)).alias("level")
    )
    hour = F.window("ts", "1 hour").start
    return levels.groupBy("hostname", hour.alias("hour_start")).agg(
        F.max(F.greatest(F.col("level"), F.col("level") - F.col("d"))).cast("bigint").alias("max_running")
    )


def queue_waits(events: DataFrame) -> DataFrame:
    """Per workflow task and UTC day of queueing: attempts that began to run, and how long they had
    been queued, from the first 'queued' to the first 'running' event of the attempt. Where clocks
    disagree a wait can be negative, and is kept. The 95th percentile is exact for days of up to
    10,000 attempts and within 0.01 % of the rank beyond."""

    def first(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("event_ts")))

    wait = (F.unix_micros("started") - F.unix_micros("queued")) / 1e6
    return (
        events.where(F.col("status").isin("queued", "running"))
        .groupBy(*INSTANCE_KEYS, "try_number")
        .agg(first("queued").alias("queued"), first("running").alias("started"))
        .where(F.col("started").isNotNull() & F.col("queued").isNotNull())
        .groupBy("dag_id", "task_id", utc_date(F.col("queued")).alias("day"))
        .agg(
            F.count("*").alias("attempts"),
            F.avg(wait).alias("mean_wait_s"),
            F.percentile_approx(wait, 0.95).alias("p95_wait_s"),
        )
    )


def failure_reason(error: Column) -> Column:
    """The last line of an error text that isn't blank, which names the exception; NULL if none."""
    return F.nullif(strip_ws(F.substring_index(strip_ws(error), "\n", -1)), F.lit(""))


def failure_causes(events: DataFrame) -> DataFrame:
    """Failed and retried attempts by cause, the reason with its numbers replaced by '#', so that
    ids and line numbers don't split a cause. Counted per task first, so a cause that holds most
    failures is added up on every task before its few rows meet."""
    failed = dedupe_events(
        events.where(F.col("status").isin("failed", "up_for_retry")).select(
            "event_id", "dag_id", "task_id", "status", "event_ts",
            F.regexp_replace(failure_reason(F.col("error")), "[0-9]+", "#").alias("cause"),
        )
    )
    per_task = failed.groupBy("cause", "dag_id", "task_id").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("status") == "failed").alias("final_failures"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
    return per_task.groupBy("cause").agg(
        F.sum("events").alias("events"),
        F.sum("final_failures").alias("final_failures"),
        F.count("*").alias("tasks"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def failed_run_causes(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per failed run: its earliest 'failed' event (task, time and reason), and how many of its task
    instances ended failed or blocked by others. A run without such an event has NULLs there."""
    failed = runs.where(F.col("state") == "failed").select("dag_id", "run_id").distinct()
    failure = F.struct(
        "event_ts", "event_id", "task_id", "map_index", failure_reason(F.col("error")).alias("reason")
    )
    per_instance = (
        events.join(failed, ["dag_id", "run_id"], "left_semi")
        .groupBy(*INSTANCE_KEYS)
        .agg(
            latest_event("status").status.alias("final_status"),
            F.min(F.when(F.col("status") == "failed", failure)).alias("failure"),
        )
    )
    per_run = per_instance.groupBy("dag_id", "run_id").agg(
        F.min("failure").alias("root"),
        F.count_if(F.col("final_status") == "failed").alias("failed_instances"),
        F.count_if(F.col("final_status") == "upstream_failed").alias("blocked_instances"),
    )
    return failed.join(per_run, ["dag_id", "run_id"], "left").select(
        "dag_id", "run_id", "root.task_id", "root.map_index", F.col("root.event_ts").alias("failed_at"), "root.reason",
        F.coalesce("failed_instances", F.lit(0)).alias("failed_instances"),
        F.coalesce("blocked_instances", F.lit(0)).alias("blocked_instances"),
    )


def attempt_times(events: DataFrame) -> DataFrame:
    """What some events say of each attempt: its earliest queued and running times, and its latest
    terminal event as ``last``."""

    def first(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("event_ts")))

    ended = F.struct("event_ts", "event_id", "status", "hostname", "duration_s")
    return (
        events.where(F.col("status").isin("queued", "running", *TERMINAL_ATTEMPT))
        .groupBy(*INSTANCE_KEYS, "try_number")
        .agg(
            first("queued").alias("queued_at"),
            first("running").alias("started_at"),
            F.max(F.when(F.col("status").isin(TERMINAL_ATTEMPT), ended)).alias("last"),
        )
    )


def merge_attempt_times(parts: DataFrame) -> DataFrame:
    """One row per attempt from several :func:`attempt_times`, however the events were split."""
    merged = parts.groupBy(*INSTANCE_KEYS, "try_number").agg(
        F.min("queued_at").alias("queued_at"), F.min("started_at").alias("started_at"), F.max("last").alias("last")
    )
    return merged.select(
        *INSTANCE_KEYS, "try_number", "queued_at", "started_at", F.col("last.event_ts").alias("ended_at"),
        F.col("last.status").alias("outcome"), "last.hostname", "last.duration_s",
    )


def incidents(alerts: DataFrame, gap_s: int = 7200) -> DataFrame:
    """Alerts (one row per event) of each workflow grouped into incidents: an alert belongs to the one
    before it if at most ``gap_s`` seconds lie between them.

    A workflow may raise most alerts, so they are not sorted per workflow in one task. Sessions are
    found within workflow and day; those that go on past midnight are joined from one row each."""
    sessions = alerts.groupBy(
        "dag_id", F.date_trunc("day", "event_ts").alias("day"), F.session_window("event_ts", f"{gap_s} seconds")
    ).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("last_alert_at"),
        F.count("*").alias("alerts"),
        F.collect_set("task_id").alias("tasks"),
    )
    in_order = Window.partitionBy("dag_id").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("last_alert_at").over(in_order))
    return (
        sessions.withColumn("begins", F.coalesce(pause > gap_s * 1_000_000, F.lit(True)))
        .withColumn("incident", F.count_if("begins").over(in_order))
        .groupBy("dag_id", "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_alert_at").alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
            F.size(F.array_distinct(F.flatten(F.collect_list("tasks")))).cast("bigint").alias("tasks"),
        )
        .drop("incident")
    )
