"""Physical plans keep filters at the scan, broadcast only the rule table and run no Python
in the transforms; approximate jobs stay within their stated error."""

import datetime as dt
import math
import os

import duckdb
import pytest

from estuary.plans import events, records, runs
from estuary.sinks.webhook import post_messages

from .conftest import data_root


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_complete_rows_filter_reaches_the_scan(spark, sf):
    p = plan(records.drop_incomplete_records(spark, sf))
    assert "PushedFilters: [IsNotNull(record_id), IsNotNull(customer_name)" in p


def test_closed_day_bounds_reach_the_scan(spark, sf):
    p = plan(events.latest_closed_day_events(spark, sf))
    assert "GreaterThanOrEqual(event_ts," in p and "LessThan(event_ts," in p


def test_rule_table_is_broadcast(spark, sf):
    p = plan(events.route_task_alerts(spark, sf))
    assert "BroadcastHashJoin" in p or "BroadcastNestedLoopJoin" in p
    assert "LeftSemi" in p


@pytest.mark.parametrize("job", [events.route_task_alerts, events.format_task_alerts, events.retried_task_instances,
                                 events.daily_task_outcomes, runs.schedule_gaps, records.profile_complete_records])
def test_no_python_in_transforms(spark, sf, job):
    p = plan(job(spark, sf))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf):
    p = plan(events.daily_task_outcomes(spark, sf))
    assert "ReadSchema: struct<event_id:bigint,status:string,event_ts:timestamp>" in p


def test_distinct_instances_within_five_percent(spark, sf):
    got = {r.day: r.instances for r in events.distinct_task_instances_per_day(spark, sf).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = dict(con.sql(
        f"SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT (dag_id, task_id, run_id, map_index)) "
        f"FROM read_parquet('{sf}/task_events.parquet') GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_duration_quantiles_rank_error(spark, sf):
    got = {r.dag_id: r for r in runs.run_duration_quantiles(spark, sf).collect()}
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT dag_id, list(d ORDER BY d) FROM (SELECT dag_id, "
        f"(epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS d FROM read_parquet('{sf}/dag_runs.parquet') "
        f"WHERE start_date IS NOT NULL AND end_date IS NOT NULL) GROUP BY 1").fetchall()
    for dag, durations in rows:
        n = len(durations)
        r = got[dag]
        assert r.runs == n
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(durations) if abs(d - v) < 1e-6]
            assert ranks, (dag, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_failed_post_is_recorded_not_raised(spark):
    msgs = spark.createDataFrame([(1, "hello"), (2, "again")], "alert_id bigint, message string")
    receipts = post_messages(msgs, "http://127.0.0.1:9/unreachable", timeout=1).collect()
    assert len(receipts) == 2
    assert all(r.http_status is None and r.error for r in receipts)


def test_shuffle_routing_matches_sql_on_full_tables(spark, sf):
    from estuary.operators.events import route_alerts

    from .oracle import assert_same, duck

    ev = spark.read.parquet(os.path.join(sf, "task_events.parquet"))
    rules = spark.read.parquet(os.path.join(sf, "alert_rules.parquet"))
    routed = route_alerts(ev, rules, max_broadcast_rows=0)
    assert "BroadcastNestedLoopJoin" not in plan(routed)
    assert_same(routed, duck(sf), events.ROUTED_ALERTS_SQL)


def test_curated_events_prune_days(spark, sf, tmp_path):
    from pyspark.sql import functions as F

    curated = events.curate_task_events(spark, sf, out_dir=str(tmp_path / "curated"))
    one_day = curated.where(F.col("day") == F.lit("2025-11-20").cast("date"))
    p = plan(one_day)
    assert "PartitionFilters: [isnotnull(day" in p and "(day#" in p
    raw = spark.read.parquet(os.path.join(sf, "task_events.parquet")).where(
        "to_date(event_ts) = date'2025-11-20'").select("event_id").distinct().count()
    assert one_day.count() == raw


def test_alert_rules_are_matched_in_one_scan_of_the_events(spark, sf):
    assert plan(events.route_task_alerts(spark, sf)).count("ReadSchema: struct<event_id:bigint") == 1


def test_month_of_delivery_reaches_the_scan(spark, sf):
    load = events.delivered_in(spark.read.parquet(f"{sf}/task_events.parquet"), dt.date(2025, 12, 1))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        pushed = plan(load).split("PushedFilters")[1]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(received_at,2025-12-01" in pushed and "LessThan(received_at,2026-01-01" in pushed
