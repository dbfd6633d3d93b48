"""Streaming jobs: the final table equals the batch answer however the input is cut into
files and batches, and a restart from the checkpoint neither loses nor repeats rows."""

import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from estuary import transport
from estuary.operators.events import ROUTED_COLUMNS, blank_unrouted, incidents, route_alerts
from estuary.plans import events, relay
from estuary.sinks.webhook import deliver, receipts_per_message
from estuary.streaming import jobs as streams
from estuary.streaming.keyed_table import KeyedTable

from .conftest import data_root
from .oracle import assert_same, duck

TABLES = ("task_events", "alert_rules", "xcom_entries", "api_responses")


def split_tables(src: str, dst: str, parts: int, upto: int) -> None:
    """Copy each table into ``parts`` files cut in table (arrival) order, writing only the
    first ``upto`` of them; alert_rules is copied whole."""
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        if t == "alert_rules":
            path = os.path.join(dst, f"{t}.parquet")
            if not os.path.exists(path):
                pq.write_table(table, path)
            continue
        step = -(-table.num_rows // parts)
        for i in range(upto):
            path = os.path.join(dst, f"{t}-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * step, step), path)


@pytest.fixture(scope="module")
def full_dir():
    return os.path.join(data_root(), "sf0.01")


def _resumed(spark, tmp_path, full_dir, job, **kw):
    """Run ``job`` on the first two of four files, then on all four with the same state."""
    tables = str(tmp_path / "tables")
    state = str(tmp_path / "state")
    split_tables(full_dir, tables, parts=4, upto=2)
    job(spark, tables, state_dir=state, **kw).count()
    split_tables(full_dir, tables, parts=4, upto=4)
    return job(spark, tables, state_dir=state, **kw), state


def test_daily_counts_resume(spark, tmp_path, full_dir):
    out, _ = _resumed(spark, tmp_path, full_dir, streams.outcome_counts_stream, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), streams.DAILY_OUTCOMES_STREAM_SQL)


def test_task_state_resume(spark, tmp_path, full_dir):
    out, _ = _resumed(spark, tmp_path, full_dir, streams.task_state_upsert, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), streams.TASK_STATE_SQL)


def test_relay_resume(spark, tmp_path, full_dir):
    out, _ = _resumed(spark, tmp_path, full_dir, streams.relay_messages_stream, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), relay.RELAY_MESSAGES_SQL)


def test_ingest_resume(spark, tmp_path, full_dir):
    out, _ = _resumed(spark, tmp_path, full_dir, streams.ingest_user_api_stream, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), streams.INGESTED_RECORDS_SQL)


def test_alerts_resume_send_each_alert_once(spark, tmp_path, full_dir):
    out, state = _resumed(spark, tmp_path, full_dir, streams.alert_task_events_stream, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), streams.STREAMED_ALERTS_SQL)
    # A third run over the same files sends nothing more.
    streams.alert_task_events_stream(spark, str(tmp_path / "tables"), state_dir=state).count()
    outbox = os.path.join(state, "outbox")
    texts = []
    for name in os.listdir(outbox):
        with open(os.path.join(outbox, name), encoding="utf-8") as f:
            texts += [json.loads(line)["text"] for line in f if line.strip()]
    expected = events.format_task_alerts(spark, full_dir).collect()
    assert len(texts) == len(expected)
    assert sorted(texts) == sorted(r.message for r in expected)
    receipts = streams.receipts(spark, state)
    assert receipts.count() == len(expected)
    assert receipts.where("http_status = 200").count() == len(expected)


def test_snapshots_do_not_change_results(spark, tmp_path, full_dir, monkeypatch):
    monkeypatch.setattr(streams, "SNAPSHOT_EVERY", 2)
    out, state = _resumed(spark, tmp_path, full_dir, streams.task_state_upsert, max_files_per_trigger=1)
    assert os.listdir(os.path.join(state, "table__snapshots"))
    assert_same(out, duck(full_dir), streams.TASK_STATE_SQL)


def test_snapshots_keep_window_counts(spark, tmp_path, full_dir, monkeypatch):
    monkeypatch.setattr(streams, "SNAPSHOT_EVERY", 1)
    out, _ = _resumed(spark, tmp_path, full_dir, streams.outcome_counts_stream, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), streams.DAILY_OUTCOMES_STREAM_SQL)


@pytest.fixture()
def newest_first(tmp_path, full_dir):
    """The events in six files, the newest of them arriving first, and the alert rules."""
    tables = tmp_path / "tables"
    tables.mkdir()
    table = pq.read_table(os.path.join(full_dir, "task_events.parquet")).sort_by([("event_ts", "descending")])
    step = -(-table.num_rows // 6)
    for i in range(6):
        path = tables / f"task_events-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    pq.write_table(table.slice(0, 9), tables / "task_events_old.parquet")  # another table
    pq.write_table(pq.read_table(os.path.join(full_dir, "alert_rules.parquet")), tables / "alert_rules.parquet")
    return str(tables)


@pytest.mark.parametrize(
    ("offset", "expected"),
    [(None, streams.DAILY_OUTCOMES_STREAM_SQL), (streams.ALERT_DAY_OFFSET, streams.ZONED_OUTCOMES_STREAM_SQL)],
)
def test_counts_hold_when_the_newest_events_come_first(spark, newest_first, full_dir, offset, expected):
    out = streams.outcome_counts_stream(spark, newest_first, start_offset=offset, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), expected)


def test_alerts_hold_when_the_newest_events_come_first(spark, newest_first, full_dir):
    out = streams.alert_task_events_stream(spark, newest_first, max_files_per_trigger=1)
    assert_same(out, duck(full_dir), streams.STREAMED_ALERTS_SQL)


def test_only_ids_are_left_of_events_without_a_rule(spark):
    schema = "event_id long, dag_id string, task_id string, status string"
    rows = [(1, "a", "x", "failed"), (2, "a", None, "failed"), (3, "a", "x", "success"), (3, "a", "x", "success"),
            (4, "a", "y", "success"), (5, None, None, None), (None, "a", "x", "running"), (6, None, "x", "success")]
    others = {c: F.lit(None).cast("string") for c in ROUTED_COLUMNS if c not in schema}
    found = spark.createDataFrame(rows, schema).withColumns(others)
    rules = spark.createDataFrame(
        [(None, None, "failed"), ("a", "x", "success"), ("b", "x", "success"), (None, "z", None)],
        "dag_id string, task_id string, status string",
    )
    blanked = blank_unrouted(found, rules)
    left = [(r["event_id"], r["dag_id"], r["task_id"], r["status"]) for r in blanked.collect()]
    blank = [(4, None, None, None), (5, None, None, None), (None, None, None, None)]
    assert sorted(left, key=str) == sorted([r for r in rows if r[0] in (1, 2, 3, 6)] + blank, key=str)
    routed = [sorted(map(str, route_alerts(df, rules).collect())) for df in (found, blanked)]
    assert routed[0] == routed[1] and len(routed[0]) == 3
    assert blank_unrouted(found, rules, max_broadcast_rows=3).count() == len(rows)


def test_a_new_rule_raises_no_alert_for_copies_of_old_events(spark, newest_first, tmp_path):
    state, rules = str(tmp_path / "state"), f"{newest_first}/alert_rules.parquet"
    before = streams.alert_task_events_stream(spark, newest_first, state_dir=state).count()
    any_running = pa.Table.from_pylist(
        [{"rule_id": 1, "dag_id": None, "task_id": None, "status": "running"}], pq.read_schema(rules)
    )
    pq.write_table(any_running, rules)
    pq.write_table(pq.read_table(f"{newest_first}/task_events-0.parquet"), f"{newest_first}/task_events-9.parquet")
    spark.catalog.refreshByPath(rules)
    assert streams.alert_task_events_stream(spark, newest_first, state_dir=state).count() == before > 0


def test_a_batch_that_broke_off_is_delivered_after_a_restart(spark, newest_first, full_dir, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    with monkeypatch.context() as broken:
        broken.setattr(streams, "deliver", lambda *args, **options: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            streams.alert_task_events_stream(spark, newest_first, state_dir=state, max_files_per_trigger=3)
    out = streams.alert_task_events_stream(spark, newest_first, state_dir=state, max_files_per_trigger=3)
    assert_same(out, duck(full_dir), streams.STREAMED_ALERTS_SQL)
    lines = [
        line for name in os.listdir(f"{state}/outbox")
        for line in open(f"{state}/outbox/{name}", encoding="utf-8") if line.strip()
    ]
    assert len(lines) == out.count() == streams.receipts(spark, state).where("delivered").count()


def test_failed_posts_are_repeated_and_others_are_not(spark, tmp_path):
    log, path = str(tmp_path / "posts"), str(tmp_path / "receipts")
    messages = spark.createDataFrame([(1, "fine"), (2, "refused at first")], "alert_id bigint, message string")

    def client(status):
        """Answers ``status`` to messages that hold "refused"."""

        class Client:
            def __init__(self, timeout):
                pass

            def post(self, url, payload):
                with open(log, "a") as file:
                    file.write(payload + "\n")
                return transport.Response(status if "refused" in payload else 200, "", None, 1)

            def close(self):
                pass

        return Client

    for status in (503, 200, 200):
        deliver(messages, "http://test", path, transport_factory=client(status))
    with open(log) as file:
        sent = [json.loads(line)["text"] for line in file]
    assert sorted(sent) == ["fine", "refused at first", "refused at first"]
    receipts = receipts_per_message(spark.read.parquet(path)).collect()
    assert {r["alert_id"]: r["http_status"] for r in receipts} == {1: 200, 2: 200}


def test_keyed_table_reads_finished_folders_and_stays_bounded(spark, tmp_path):
    path = str(tmp_path / "table")
    table = KeyedTable(path, ["k"], ["v"], "k bigint, v bigint", snapshot_every=4)
    for batch in range(30):
        table.write_batch(spark.createDataFrame([(batch % 2, batch)], "k bigint, v bigint").coalesce(1), batch)
    os.makedirs(f"{path}__snapshots/upto=99/_temporary")  # one that is being written
    os.makedirs(f"{path}/batch_id=99/_temporary")
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 28), (1, 29)]
    assert len(os.listdir(path)) <= 12
    assert len(os.listdir(f"{path}__snapshots")) <= 4


def test_alerts_up_to_the_gap_apart_are_one_incident(spark):
    """Alerts made up for the test, at seconds 0, 7200 and just over 7200 after that."""
    times = [0, 7_200_000_000, 14_400_000_001]
    rows = [(i, "daily", f"task_{i % 2}", t) for i, t in enumerate(times)] + [(9, "hourly", None, 0)]
    alerts = spark.createDataFrame(rows, "event_id long, dag_id string, task_id string, at long").selectExpr(
        "event_id", "dag_id", "task_id", "timestamp_micros(at) AS event_ts"
    )
    found = incidents(alerts).selectExpr("dag_id", "unix_micros(started_at)", "alerts", "tasks").collect()
    assert sorted(map(tuple, found)) == [("daily", 0, 2, 2), ("daily", times[2], 1, 1), ("hourly", 0, 1, 0)]


def test_incidents_go_on_past_midnight_and_are_found_by_day(spark):
    """Alerts made up for the test, every hour for three days, then one a day later."""
    hours = [*range(72), 96]
    alerts = spark.createDataFrame([("daily", f"task_{h % 5}", h * 3600) for h in hours], "dag_id string, task_id string, at long")
    found = incidents(alerts.selectExpr("dag_id", "task_id", "timestamp_seconds(at) AS event_ts"))
    rows = found.selectExpr("unix_seconds(started_at)", "unix_seconds(last_alert_at)", "alerts", "tasks").collect()
    assert sorted(map(tuple, rows)) == [(0, 71 * 3600, 72, 5), (96 * 3600, 96 * 3600, 1, 1)]
    shuffles = re.findall(r"hashpartitioning\(([^)]*)", found._jdf.queryExecution().executedPlan().toString())
    assert len(shuffles[-1].split(", ")) == 3  # alerts are dealt out by workflow and day, to so many tasks
