"""Streaming jobs over the task events, the message store and the API responses.

Every job reads its table as a file stream with a declared schema, runs until the files
present have been processed (``availableNow``), and returns its keyed result table. Given the
same ``state_dir`` again, a job resumes from its checkpoint and processes only new files; the
result does not depend on batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from estuary.functions.time import ALERT_DAY_OFFSET
from estuary.operators import events as ev
from estuary.operators import relay as rl
from estuary.operators import users
from estuary.plans.events import (
    ALERT_MESSAGES_SQL as _ALERT_MESSAGES_SQL,
    DAILY_OUTCOMES_SQL as DAILY_OUTCOMES_STREAM_SQL,
    INCIDENTS_SQL as INCIDENTS_STREAM_SQL,
    ROUTED_ALERTS_SQL as _ROUTED_ALERTS_SQL,
    ZONED_DAILY_OUTCOMES_SQL as ZONED_OUTCOMES_STREAM_SQL,
)
from estuary.plans.relay import RELAY_MESSAGES_SQL as RELAY_STREAM_SQL
from estuary.plans.users import VALID_RECORDS_SQL as _VALID_RECORDS_SQL
from estuary.runtime import job_dir, outbox_url
from estuary.sinks.files import exists
from estuary.sinks.webhook import RECEIPT_SCHEMA, deliver, receipts_per_message
from estuary.sources.tables import read_table
from estuary.streaming.keyed_table import KeyedTable
from estuary.streaming.sources import API_RESPONSES_SCHEMA, TASK_EVENTS_SCHEMA, XCOM_SCHEMA, stream_table

# Batches between snapshots of each keyed result table.
SNAPSHOT_EVERY = 50

# Files in a batch at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 200

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

COUNTS_SCHEMA = "window_start timestamp, status string, window_end timestamp, events bigint"
STATE_SCHEMA = (
    "dag_id string, task_id string, run_id string, map_index int, event_ts timestamp, "
    "event_id bigint, status string, try_number int, hostname string"
)
RELAY_SCHEMA = "dag_id string, run_id string, pushed_at timestamp, xcom_id bigint, source_data string"
USER_RECORDS_SCHEMA = (
    "response_id bigint, position int, country string, email string, first_name string, "
    "gender string, last_name string"
)
FAILURE_ALERTS_SCHEMA = "event_id bigint, dag_id string, task_id string, event_ts timestamp"
ALERTS_SCHEMA = (
    "event_id bigint, dag_id string, task_id string, run_id string, status string, "
    "logical_date timestamp, message string"
)


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; raise if it failed.

    What the stream has to remember is kept by RocksDB, on disk: the ids of all events ever seen
    needn't fit in memory. A stream takes this setting with it when it starts, so the session gets
    its own back at once."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _events(spark: SparkSession, tables_dir: str, max_files_per_trigger: int) -> DataFrame:
    return stream_table(spark, tables_dir, "task_events", TASK_EVENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def outcome_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    start_offset: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Distinct events per one-day event-time window and status, from the event stream.

    The stream remembers every event id and every count, without a watermark: an event is counted in
    its own window however late it comes, and once however often it is delivered. A batch writes only
    the counts that it changed; the newest per (window, status) wins."""
    state_dir = state_dir or job_dir(spark, "outcome_counts_stream")
    table = KeyedTable(
        f"{state_dir}/table",
        ["window_start", "status"],
        ["batch_id"],
        COUNTS_SCHEMA,
        snapshot_every=SNAPSHOT_EVERY,
    )
    window = F.window("event_ts", "1 day", "1 day", start_offset) if start_offset else F.window("event_ts", "1 day")
    counts = (
        _events(spark, tables_dir, max_files_per_trigger)
        .where(F.col("event_ts").isNotNull())
        .select("event_id", "event_ts", "status")
        .dropDuplicates(["event_id"])
        .groupBy(window.alias("w"), "status")
        .agg(F.count("*").alias("events"))
        .select(F.col("w.start").alias("window_start"), "status", F.col("w.end").alias("window_end"), "events")
    )
    run_available(spark, counts.writeStream.outputMode("update").foreachBatch(table.write_batch), f"{state_dir}/checkpoint")
    return table.read(spark).select("window_start", "window_end", "status", "events")


def daily_outcomes_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per UTC day and status, distinct events from the event stream."""
    return outcome_counts_stream(spark, tables_dir, state_dir)


def zoned_daily_outcomes_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per day turning over at 14:40 Asia/Kolkata (09:10 UTC) and status, distinct events."""
    return outcome_counts_stream(spark, tables_dir, state_dir, start_offset=ALERT_DAY_OFFSET)


def task_state_upsert(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Current state of every task instance, merged batch by batch from the event stream.

    Each batch is reduced to its latest event per instance and written to the state table; on
    read the latest event per instance over all batches wins (greatest event_ts, then
    event_id), so late events never replace newer ones and replayed batches change nothing."""
    state_dir = state_dir or job_dir(spark, "task_state_upsert")
    table = KeyedTable(
        f"{state_dir}/table",
        ev.INSTANCE_KEYS,
        ["event_ts", "event_id"],
        STATE_SCHEMA,
        snapshot_every=SNAPSHOT_EVERY,
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(*ev.INSTANCE_KEYS).agg(
            ev.latest_event("status", "try_number", "hostname").alias("r")
        )
        table.write_batch(latest.select(*ev.INSTANCE_KEYS, "r.*"), batch_id)

    run_available(spark, _events(spark, tables_dir, max_files_per_trigger).writeStream.foreachBatch(merge),
                  f"{state_dir}/checkpoint")
    return table.read(spark).select(
        *ev.INSTANCE_KEYS, "status", "try_number", "event_ts", "hostname", "event_id"
    )


def relay_messages_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """The two-step relay kept per run as source pushes arrive: the latest push (pushed_at,
    then xcom_id) of each run wins, and older retried pushes never replace it."""
    state_dir = state_dir or job_dir(spark, "relay_messages_stream")
    table = KeyedTable(
        f"{state_dir}/table",
        ["dag_id", "run_id"],
        ["pushed_at", "xcom_id"],
        RELAY_SCHEMA,
        snapshot_every=SNAPSHOT_EVERY,
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = (
            batch.where(F.col("key") == rl.SOURCE_KEY)
            .groupBy("dag_id", "run_id")
            .agg(F.max(F.struct("pushed_at", "xcom_id", F.col("value").alias("source_data"))).alias("r"))
            .select("dag_id", "run_id", "r.*")
        )
        table.write_batch(latest, batch_id)

    stream = stream_table(spark, tables_dir, "xcom_entries", XCOM_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_available(spark, stream.writeStream.foreachBatch(merge), f"{state_dir}/checkpoint")
    return rl.relay_steps(table.read(spark).select("dag_id", "run_id", "source_data"))


def ingest_user_api_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Validated, flattened user records appended as API responses land; rejected records go to
    ``quarantine`` with their response_id and absent paths. Keyed by (response_id, position),
    so a replayed batch cannot add a record twice."""
    state_dir = state_dir or job_dir(spark, "ingest_user_api_stream")
    records = KeyedTable(
        f"{state_dir}/records",
        ["response_id", "position"],
        [],
        USER_RECORDS_SCHEMA,
        snapshot_every=SNAPSHOT_EVERY,
    )
    quarantine = f"{state_dir}/quarantine"

    def land(batch: DataFrame, batch_id: int) -> None:
        recs = users.with_validation(users.explode_records(batch)).persist()
        try:
            flat = users.project_fields(recs.where(F.col("valid")))
            records.write_batch(flat.select("response_id", "position", *users.CSV_FIELDS), batch_id)
            recs.where(~F.col("valid")).select(
                "response_id", "position", "missing", F.to_json("record").alias("record")
            ).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            recs.unpersist()

    stream = stream_table(spark, tables_dir, "api_responses", API_RESPONSES_SCHEMA,
                          max_files_per_trigger=max_files_per_trigger)
    run_available(spark, stream.writeStream.foreachBatch(land), f"{state_dir}/checkpoint")
    return records.read(spark)


def alert_stream(
    events: DataFrame, rules: DataFrame, state_dir: str, url: str | None = None, timeout: float = 10.0
) -> DataFrame:
    """Alerts from a stream of task status events, delivered to a webhook once per event.

    The stream remembers every event id, so copies of an event are passed over however late they
    come. Each batch records its alerts (events matching a rule: status equal; dag_id and task_id
    NULL or equal), then posts them
    (``{"text": message}``, ``timeout`` seconds) and keeps a receipt of each post with its HTTP
    status. A run begins with the recorded alerts that have no successful receipt, so what failed
    or was broken off is sent again; only a crash between a post and its receipt repeats one that
    arrived. ``url`` defaults to an outbox folder in ``state_dir``. Returns the alerts table.
    """
    url = url or outbox_url(state_dir)
    spark = events.sparkSession
    table = KeyedTable(f"{state_dir}/alerts", ["event_id"], [], ALERTS_SCHEMA, snapshot_every=SNAPSHOT_EVERY)

    def send(alerts: DataFrame) -> None:
        deliver(alerts.withColumnRenamed("event_id", "alert_id"), url, f"{state_dir}/receipts", timeout=timeout)

    def record(batch: DataFrame, batch_id: int) -> None:
        alerts = ev.route_alerts(batch, rules).select(
            "event_id", "dag_id", "task_id", "run_id", "status", "logical_date",
            ev.alert_message(F.col("status"), F.col("dag_id"), F.col("task_id"), F.col("logical_date"),
                             F.col("log_url")).alias("message"),
        )
        table.write_batch(alerts, batch_id)
        # Post exactly the rows recorded, not another run of the batch's plan.
        send(spark.read.schema(ALERTS_SCHEMA).parquet(f"{table.path}/batch_id={batch_id}"))

    if exists(spark, table.path):
        send(table.read(spark))
    new_events = ev.blank_unrouted(events, rules).dropDuplicates(["event_id"])
    run_available(spark, new_events.writeStream.foreachBatch(record), f"{state_dir}/checkpoint")
    return table.read(spark)


def alert_task_events_stream(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    state_dir: str | None = None,
    timeout: float = 10.0,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """:func:`alert_stream` over the ``task_events`` files of a tables folder and its
    ``alert_rules`` table."""
    state_dir = state_dir or job_dir(spark, "alert_task_events_stream")
    rules = read_table(spark, tables_dir, "alert_rules")
    events = _events(spark, tables_dir, max_files_per_trigger)
    return alert_stream(events, rules, state_dir, url=url, timeout=timeout)


def alert_incidents_stream(
    spark: SparkSession,
    tables_dir: str,
    gap_s: int = 7200,
    state_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Failure alerts of each workflow grouped into incidents, so that an outage is one entry.

    Each batch records its alerts by event id. The incidents are then drawn up from all of them, as a
    late alert may extend one or join two, and written as ``state_dir/incidents``, which each run
    replaces."""
    state_dir = state_dir or job_dir(spark, "alert_incidents_stream")
    rules = read_table(spark, tables_dir, "alert_rules").where(F.col("status") != "success")
    table = KeyedTable(f"{state_dir}/alerts", ["event_id"], [], FAILURE_ALERTS_SCHEMA, snapshot_every=SNAPSHOT_EVERY)

    def record(batch: DataFrame, batch_id: int) -> None:
        alerts = ev.route_alerts(batch, rules)
        table.write_batch(alerts.select("event_id", "dag_id", "task_id", "event_ts"), batch_id)

    run_available(spark, _events(spark, tables_dir, max_files_per_trigger).writeStream.foreachBatch(record),
                  f"{state_dir}/checkpoint")
    ev.incidents(table.read(spark), gap_s).write.mode("overwrite").parquet(f"{state_dir}/incidents")
    return spark.read.parquet(f"{state_dir}/incidents")


def receipts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last delivery receipt of each alert sent by :func:`alert_task_events_stream`."""
    return receipts_per_message(spark.read.schema(RECEIPT_SCHEMA).parquet(f"{state_dir}/receipts"))


# Reference SQL (DuckDB) for the final content of each streaming job's table: once every row
# has been processed it must equal the batch answer, however the stream was cut or restarted.

TASK_STATE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, run_id, map_index
                                        ORDER BY event_ts DESC, event_id DESC) AS rn
           FROM task_events)
SELECT dag_id, task_id, run_id, map_index, status, try_number, event_ts, hostname, event_id
FROM r WHERE rn = 1
"""

INGESTED_RECORDS_SQL = f"""
SELECT response_id, position,
       json_extract_string(record, '$.location.country') AS country,
       json_extract_string(record, '$.email') AS email,
       json_extract_string(record, '$.name.first') AS first_name,
       json_extract_string(record, '$.gender') AS gender,
       json_extract_string(record, '$.name.last') AS last_name
FROM ({_VALID_RECORDS_SQL})
"""

STREAMED_ALERTS_SQL = f"""
SELECT r.event_id, r.dag_id, r.task_id, r.run_id, r.status, r.logical_date, m.message
FROM ({_ROUTED_ALERTS_SQL}) r JOIN ({_ALERT_MESSAGES_SQL}) m ON r.event_id = m.event_id
"""
