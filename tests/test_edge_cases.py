"""Semantics on small rows built here, including odd ones."""

import csv
import datetime as dt
import glob
import json
import math
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from estuary.functions.text import CSV_MISSING_TOKENS, WHITESPACE, strip_ws, tidy
from estuary.functions.time import closed_day_bounds, format_utc, local_wall_clock, utc_date
from estuary.operators import cleaning, contacts, events, profiling, relay, runs, users, windows
from estuary.sinks.csv import read_csv, read_large_csv, write_csv
from estuary.sinks.files import data_files
from estuary.sinks.xml import check_element_names, read_xml, write_xml

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


# Text tidying

def test_strip_matches_python_strip(spark):
    values = [WHITESPACE + "a b" + WHITESPACE, "　Dallas  ", "\tdallas", "  ", "", None, "x​y"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_ws(F.col("v"))).collect()]
    assert got == [None if v is None else v.strip() for v in values]


def test_tidy_maps_tokens_before_stripping(spark):
    values = ["NA", " NA ", "n/a", "None", "", "   ", "NaN", "nan ", "Dallas"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tidy(F.col("v"))).collect()]
    assert got == [None, "NA", None, None, None, "", None, "nan", "Dallas"]
    assert len(CSV_MISSING_TOKENS) == 19


def test_county_filter_whole_value_and_case_law(spark):
    rows = [("Dallas",), (" Dallas ",), ("DALLAS",), ("\tdallas",), ("　Dallas  ",), ("Dallas County",),
            (None,), ("Harris",)]
    df = spark.createDataFrame(rows, "county string")
    a = sorted(r[0] for r in contacts.county_contacts(df, "dallas").collect())
    b = sorted(r[0] for r in contacts.county_contacts(df, "DaLLaS").collect())
    assert a == b == sorted(["Dallas", "Dallas", "DALLAS", "dallas", "Dallas"])


def test_extract_merges_padding_variants_but_keeps_case_variants(spark):
    rows = [("a", "Dallas"), ("a", " Dallas"), ("a", "DALLAS"), ("a", "NA"), ("NA", "Dallas"), (None, "Dallas")]
    df = spark.createDataFrame(rows, "name string, county string")
    got = sorted(((r.name or "<null>"), r.county) for r in contacts.extract_county(df, "dallas").collect())
    assert got == [("<null>", "Dallas"), ("a", "DALLAS"), ("a", "Dallas")]


def test_duplicate_summary_counts(spark):
    rows = [("a", " x"), ("a", " x"), ("a", "x"), ("NA", "x"), (None, "x")]
    df = spark.createDataFrame(rows, "p string, q string")
    r = contacts.duplicate_summary(df).collect()[0]
    assert (r.rows, r.distinct_rows, r.distinct_tidy_rows, r.duplicate_rows) == (5, 4, 2, 1)


def test_duplicate_summary_of_no_rows(spark):
    df = spark.createDataFrame([], "p string, q string")
    r = contacts.duplicate_summary(df).collect()[0]
    assert (r.rows, r.distinct_rows, r.distinct_tidy_rows, r.duplicate_rows) == (0, 0, 0, 0)


# Missing values and profiles

RECORDS_SCHEMA = "id bigint, name string, amount double, flag boolean"


def test_drop_incomplete_nan_null_empty(spark):
    rows = [(1, "", 1.0, True), (2, "NaN", -3.0, False), (3, None, 1.0, True), (4, "x", float("nan"), True),
            (5, "y", None, True), (6, "z", 0.0, None)]
    df = spark.createDataFrame(rows, RECORDS_SCHEMA)
    kept = cleaning.drop_incomplete(df)
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert sorted(r.id for r in cleaning.drop_incomplete(kept).collect()) == [1, 2]
    q = {r.id: r.missing_columns for r in cleaning.quarantine_incomplete(df, "id").collect()}
    assert q == {3: ["name"], 4: ["amount"], 5: ["amount"], 6: ["flag"]}
    assert len(q) + kept.count() == df.count()


def test_profile_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "b", 2.5, True)], RECORDS_SCHEMA)
    p = {r.column_name: r for r in profiling.describe_columns(one).collect()}
    assert list(p) == ["id", "name", "amount"]
    assert p["amount"].n == 1 and p["amount"].stddev is None and p["amount"].mean == 2.5
    assert p["name"].min_text == "b" and p["name"].mean is None
    none = spark.createDataFrame([], RECORDS_SCHEMA)
    p = {r.column_name: r for r in profiling.describe_columns(none).collect()}
    assert p["id"].n == 0 and p["id"].mean is None and p["name"].max_text is None


def test_profile_text_order_is_code_point(spark):
    df = spark.createDataFrame([(1, "b", 1.0, True), (2, "B", 1.0, True), (3, " a", 1.0, True), (4, "é", 1.0, True)],
                               RECORDS_SCHEMA)
    p = {r.column_name: r for r in profiling.describe_columns(df).collect()}
    assert (p["name"].min_text, p["name"].max_text) == (" a", "é")


def test_null_profile(spark):
    rows = [(1, "", float("nan"), None), (2, None, None, True), (3, " ", 1.0, False)]
    df = spark.createDataFrame(rows, RECORDS_SCHEMA)
    p = {r.column_name: (r.rows, r.nulls, r.nans, r.empties) for r in profiling.null_profile(df).collect()}
    assert p == {"id": (3, 0, 0, 0), "name": (3, 1, 0, 1), "amount": (3, 1, 1, 0), "flag": (3, 1, 0, 0)}


# CSV sink

def test_csv_lossless_round_trip_and_plain_parser(spark, tmp_path):
    rows = [(1, ' pad ', 'say "hi", then\nleave', ts(2025, 1, 2, 3, 4, 5, 123456)),
            (2, '', None, ts(2025, 1, 2, 3, 4, 5, 1)),
            (3, 'a,b', '\\N', None)]
    schema = "id bigint, a string, b string, t timestamp"
    df = spark.createDataFrame(rows, schema).repartition(2)
    path = str(tmp_path / "out")
    assert write_csv(df, path) == 3
    back = sorted(read_csv(spark, path, schema).collect())
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(spark.createDataFrame(rows, schema).collect())]
    parsed = []
    for f in glob.glob(os.path.join(path, "part-*.csv")):
        with open(f, newline="", encoding="utf-8") as fh:
            r = list(csv.reader(fh))
            assert r[0] == ["id", "a", "b", "t"]
            parsed += r[1:]
    by_id = {int(r[0]): r for r in parsed}
    assert by_id[1][1] == " pad " and by_id[1][2] == 'say "hi", then\nleave'
    assert by_id[3][1] == "a,b"


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    path = str(tmp_path / "large")
    # Made up: line breaks, quotes and a copy of the header, wherever a block may end.
    texts = ['two\nlines', 'a "quoted\n\n" word,', '"', None, "", "text", "\r\n ", '"\n"\n']
    rows = [("id" if i == 5 else str(i), texts[i % len(texts)]) for i in range(400)]
    write_csv(spark.createDataFrame(rows, "id string, text string"), path, single_file=True)
    schema = spark.createDataFrame([], "id string, text string").schema
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "97b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = read_large_csv(spark, path, schema)
            assert size == "128m" or len({r.p for r in spark.read.text(path).selectExpr("spark_partition_id() p").collect()}) > 5
            assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_single_file_and_overwrite(spark, tmp_path):
    path = str(tmp_path / "a" / "b" / "out")
    df = spark.range(100).repartition(4)
    write_csv(df, path, single_file=True)
    assert len(data_files(spark, path)) == 1
    write_csv(spark.range(7), path)
    assert read_csv(spark, path, "id bigint").count() == 7


# XML sink

def _parse_records(spark, path):
    out = []
    for f, size in data_files(spark, path):
        assert size > 0
        root = ET.parse(f.replace("file:", "")).getroot()
        assert root.tag == "records"
        for rec in root:
            out.append({child.tag: (child.text or "") for child in rec})
    return out



def test_xml_round_trip_with_python_parser(spark, tmp_path):
    rows = [("a & b <c>", None, " tab\there\nnext "), ("Zoë", "q\"uote'", "x")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string").repartition(4)
    path = str(tmp_path / "xml")
    assert write_xml(df, path) == 2
    parsed = _parse_records(spark, path)
    assert sorted(parsed, key=lambda r: r["c1"]) == [
        {"c1": "Zoë", "c2": "q\"uote'", "c3": "x"},
        {"c1": "a & b <c>", "c2": "", "c3": " tab\there\nnext "},
    ]
    back = sorted(read_xml(spark, path, "c1 string, c2 string, c3 string").collect())
    assert back[1].c2 is None and back[1].c3 == " tab\there\nnext "


def test_xml_empty_result_is_empty_root(spark, tmp_path):
    path = str(tmp_path / "xml0")
    assert write_xml(spark.createDataFrame([], "c1 string"), path) == 0
    assert _parse_records(spark, path) == []


def test_xml_rejects_bad_element_names(spark, tmp_path):
    with pytest.raises(ValueError):
        check_element_names(["ok", "has space"])
    with pytest.raises(ValueError):
        write_xml(spark.createDataFrame([("x",)], "`bad name` string"), str(tmp_path / "bad"))


# JSON records

def _records(spark, bodies):
    rows = [(i, 200, b, ts(2025, 1, 1, 0, 0, i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, status_code int, body string, requested_at timestamp")


def test_absent_versus_null_paths(spark):
    # Made-up user records and response bodies for the test, including deliberately broken JSON.
    recs = [
        {"name": {"first": "A", "last": "B"}, "gender": "f", "location": {"country": "X"}, "email": None},
        {"name": None, "gender": "m", "location": {"country": "X"}, "email": "e"},
        {"name": {"first": "A", "last": "B"}, "gender": "m", "location": "X", "email": "e"},
        {"name": {"first": 5, "last": True}, "gender": "m", "location": {"country": "X"}, "email": "e"},
    ]
    bodies = [json.dumps({"results": recs}), "{broken", '{"error": "x"}', '{"results": []}', '[{"results": []}]']
    df = _records(spark, bodies)
    checked = {r.position: r for r in users.with_validation(users.explode_records(df)).collect()}
    assert checked[0].valid and checked[0].missing == []
    assert checked[1].missing == ["name.first", "name.last"]
    assert checked[2].missing == ["location.country"]
    flat = {r.position: r for r in users.project_fields(users.valid_records(df)).collect()}
    assert flat[0].email is None and flat[3].first_name == "5" and flat[3].last_name == "true"
    parsed = {r.response_id: (r.parsed, r.has_results, r.n_results) for r in users.parse_bodies(df).collect()}
    assert parsed == {0: (True, True, 4), 1: (False, False, None), 2: (True, False, None),
                      3: (True, True, 0), 4: (False, False, None)}


def test_serialized_records_keep_null_fields(spark):
    df = spark.createDataFrame([(1, 0, "a", None, "f", "X", None)],
                               "response_id bigint, position int, first_name string, last_name string, "
                               "gender string, country string, email string")
    text = users.serialize_fields(df).collect()[0].json
    assert json.loads(text) == {"first_name": "a", "last_name": None, "gender": "f", "country": "X", "email": None}


# Time

def test_zoned_window_boundary(spark):
    rows = [(1, ts(2025, 11, 6, 9, 9, 59, 999999), "failed"), (2, ts(2025, 11, 6, 9, 10), "failed"),
            (3, ts(2025, 11, 6, 0, 0), "failed"), (3, ts(2025, 11, 6, 0, 0), "failed")]
    df = spark.createDataFrame(rows, "event_id bigint, event_ts timestamp, status string")
    z = sorted((r.window_start, r.events) for r in windows.zoned_daily_counts(df).collect())
    assert [e for _, e in z] == [2, 1]
    d = sorted((r.window_start, r.window_end, r.events) for r in windows.daily_counts(df).collect())
    assert d[0][2] == 3 and d[0][1] - d[0][0] == dt.timedelta(days=1)


def test_closed_day_bounds():
    assert closed_day_bounds("2025-12-15T12:00:00Z") == (ts(2025, 12, 14), ts(2025, 12, 15))
    assert closed_day_bounds("2025-12-15T00:00:00+00:00") == (ts(2025, 12, 14), ts(2025, 12, 15))
    assert closed_day_bounds(dt.datetime(2025, 12, 15, 3, 0, tzinfo=dt.timezone(dt.timedelta(hours=5)))) == (
        ts(2025, 12, 13), ts(2025, 12, 14))


def test_time_functions_ignore_session_zone(spark):
    df = spark.createDataFrame([(ts(2025, 11, 2, 5, 30),), (ts(2025, 11, 2, 6, 30),), (ts(2025, 11, 2, 23, 30),)],
                               "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(format_utc(F.col("t")).alias("s"), utc_date(F.col("t")).alias("d"),
                        local_wall_clock(F.col("t"), "Asia/Kolkata").cast("string").alias("k")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.s for r in got] == ["2025-11-02 05:30:00+00:00", "2025-11-02 06:30:00+00:00",
                                  "2025-11-02 23:30:00+00:00"]
    assert [str(r.d) for r in got] == ["2025-11-02"] * 3
    assert got[0].k == "2025-11-02 11:00:00"


# Alerts

EVENT_SCHEMA = ("event_id bigint, dag_id string, task_id string, run_id string, map_index int, try_number int, "
                "status string, logical_date timestamp, event_ts timestamp, log_url string")
RULE_SCHEMA = "rule_id int, dag_id string, task_id string, status string"


def _events(spark):
    t = ts(2025, 11, 6, 9, 10)
    rows = [(1, "d", "t1", "r", -1, 1, "failed", t, t, None), (1, "d", "t1", "r", -1, 1, "failed", t, t, None),
            (2, "d", "t3", "r", -1, 1, "success", t, t, "u"), (3, "d", "t2", "r", -1, 1, "success", t, t, "u"),
            (4, "e", "x", "r", 0, 2, "up_for_retry", t, t, "u"), (5, "e", "x", "r", 0, 1, "queued", t, t, None)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_routing_broadcast_and_shuffle_paths_agree(spark):
    rules = spark.createDataFrame([(1, None, None, "failed"), (2, None, "t3", "success"), (3, "d", None, "failed"),
                                   (4, "e", "x", "up_for_retry")], RULE_SCHEMA)
    ev = _events(spark)
    a = sorted(r.event_id for r in events.route_alerts(ev, rules).collect())
    b = sorted(r.event_id for r in events.route_alerts(ev, rules, max_broadcast_rows=0).collect())
    assert a == b == [1, 2, 4]


def test_alert_messages(spark):
    rules = spark.createDataFrame([(1, None, None, "failed"), (2, None, "t3", "success")], RULE_SCHEMA)
    msgs = {r.event_id: r.message for r in events.format_alerts(events.route_alerts(_events(spark), rules)).collect()}
    assert msgs[1] == ("Task failure\nDAG: d\nTask: t1\nExecution Time: 2025-11-06 09:10:00+00:00\n"
                       "Status: failed\nLogs: None")
    assert msgs[2] == "Task success\nDAG: d\nTask: t3\nExecution Time: 2025-11-06 09:10:00+00:00\nStatus: success\n"


# Relay

def test_relay_null_and_empty(spark):
    t = ts(2025, 1, 1)
    rows = [(1, "d", "r1", "task_1", -1, "source_data", None, t), (2, "d", "r2", "task_1", -1, "source_data", "", t),
            (3, "d", "r3", "task_1", -1, "source_data", "old", t), (4, "d", "r3", "task_1", -1, "source_data", " new ", t)]
    df = spark.createDataFrame(rows, "xcom_id bigint, dag_id string, run_id string, task_id string, map_index int, "
                                     "key string, value string, pushed_at timestamp")
    got = {r.run_id: (r.source_data, r.transformed_data, r.final_data) for r in relay.relay_messages(df).collect()}
    assert got["r1"] == (None, None, None)
    assert got["r2"] == ("", " → transformed in task_2", " → transformed in task_2 → enriched in task_3")
    assert got["r3"][0] == " new "
    missing = {r.run_id: r.reason for r in relay.missing_sources(df).collect()}
    assert missing == {"r1": "null", "r2": "blank"}


# Runs

def test_schedule_gap_buckets_do_not_change_result(spark):
    base = dt.datetime(2025, 11, 1, 23, 0, tzinfo=UTC)
    rows = []
    k = 0
    for i in range(0, 200, 1):
        if i % 17 in (3, 4):
            continue
        s = base + dt.timedelta(minutes=15 * i)
        rows.append((k, "d", "scheduled", s, s + dt.timedelta(minutes=15)))
        k += 1
    df = spark.createDataFrame(rows, "id bigint, dag_id string, run_type string, data_interval_start timestamp, "
                                     "data_interval_end timestamp")
    by_hour = sorted(tuple(r) for r in runs.schedule_gaps(df, bucket="hour").collect())
    by_year = sorted(tuple(r) for r in runs.schedule_gaps(df, bucket="year").collect())
    assert by_hour == by_year and len(by_hour) == 12 and all(r[3] == 2 for r in by_hour)


def test_require_fields_fail_mode_raises(spark):
    # Made-up records for the test.
    bodies = [json.dumps({"results": [{"a": 1, "b": {"c": None}}, {"a": 2}]})]
    recs = users.explode_records(_records(spark, bodies))
    from estuary.operators import nested

    ok = nested.require_fields(recs, "record", ["a", "b.c"], on_error="split").collect()
    assert [r.missing for r in sorted(ok, key=lambda r: r.position)] == [[], ["b.c"]]
    with pytest.raises(Exception, match="missing required path: b.c"):
        nested.require_fields(recs, "record", ["a", "b.c"], on_error="fail").collect()
    only_first = recs.where("position = 0")
    assert nested.require_fields(only_first, "record", ["a", "b.c"], on_error="fail").count() == 1


def test_zoned_window_by_local_date_matches_fixed_offset(spark):
    from estuary.operators.windows import daily_window, zoned_daily_window

    rows = [(i, ts(2025, 11, 1) + dt.timedelta(minutes=37 * i), "s") for i in range(400)]
    rows += [(1000, ts(2025, 11, 6, 9, 9, 59, 999999), "s"), (1001, ts(2025, 11, 6, 9, 10), "s")]
    df = spark.createDataFrame(rows, "event_id bigint, event_ts timestamp, status string")
    n = F.count_distinct("event_id").alias("events")
    a = sorted(tuple(r) for r in zoned_daily_window(df, "event_ts", n, by=["status"]).collect())
    b = sorted(tuple(r) for r in daily_window(df, "event_ts", n, by=["status"], start_offset="550 minutes").collect())
    assert a == b


def test_zoned_window_across_daylight_saving(spark):
    from estuary.operators.windows import zoned_daily_window

    # New York leaves daylight saving on 2025-11-02: that local day is 25 hours long.
    rows = [(1, ts(2025, 11, 2, 12, 0)), (2, ts(2025, 11, 3, 12, 0))]
    df = spark.createDataFrame(rows, "event_id bigint, event_ts timestamp")
    got = sorted(tuple(r) for r in zoned_daily_window(
        df, "event_ts", F.count("*").alias("n"), at="00:00", zone="America/New_York").collect())
    (s1, e1, _), (s2, e2, _) = got
    assert e1 - s1 == dt.timedelta(hours=25) and e2 - s2 == dt.timedelta(hours=24)
    assert s1.hour == 4 and s2.hour == 5


def test_fetch_then_ingest_over_file_urls(spark, tmp_path):
    from estuary.plans.exports import ingest_pages_to_csv

    # Made-up API pages for the test, served as files.
    pages = tmp_path / "pages"
    pages.mkdir()
    (pages / "1.json").write_text(json.dumps({"results": [
        {"name": {"first": "Zoë", "last": "X"}, "gender": "f", "location": {"country": "NZ"}, "email": None},
        {"name": {"first": "A"}, "gender": "m", "location": {"country": "NZ"}, "email": "a@x"},
    ]}), encoding="utf-8")
    (pages / "2.json").write_text("<html>busy</html>", encoding="utf-8")
    urls = [(1, f"file://{pages}/1.json"), (2, f"file://{pages}/2.json"), (3, f"file://{pages}/3.json")]
    requests = spark.createDataFrame(urls, "request_id bigint, request_url string")
    out = str(tmp_path / "ingest")
    rows = ingest_pages_to_csv(spark, requests, out, partitions=2).collect()
    assert [tuple(r) for r in rows] == [("NZ", None, "Zoë", "f", "X")]
    logged = {r.response_id: r.status_code for r in spark.read.parquet(f"{out}/responses").collect()}
    assert logged == {1: 200, 2: 200, 3: 404}
    rejected = spark.read.text(f"{out}/records/outcome=rejected").collect()
    assert len(rejected) == 1 and json.loads(rejected[0].value)["missing"] == ["name.last"]


def test_write_overwrite_single_file_and_rows_written(spark, tmp_path):
    from estuary.sinks.output import write_overwrite

    path = str(tmp_path / "x" / "y")
    assert write_overwrite(spark.range(50).repartition(5), path) == 50
    assert write_overwrite(spark.range(10).repartition(5), path, single_file=True) == 10
    assert len(data_files(spark, path)) == 1
    assert spark.read.parquet(path).count() == 10
    assert write_overwrite(spark.range(3), path, fmt="json") == 3
    assert spark.read.json(path).count() == 3


def test_json_parse_with_and_without_schema(spark):
    from estuary.functions.json import json_parse

    df = spark.createDataFrame([('{"a": null}',), ('{"b": 1}',), ("{bad",)], "t string")
    typed = [r[0] for r in df.select(json_parse(F.col("t"), "a int").a).collect()]
    assert typed == [None, None, None]
    v = df.select(json_parse(F.col("t")).alias("v"))
    got = [(r.v is None, r.absent) for r in v.select("v", F.try_variant_get("v", "$.a", "variant").isNull().alias("absent")).collect()]
    assert got == [(False, False), (False, True), (True, True)]


def test_ingest_with_a_custom_field_mapping(spark, tmp_path):
    from estuary.plans.exports import ingest_responses_to_csv

    # Made-up responses for the test.
    body = json.dumps({"results": [{"login": {"uuid": "u1"}, "location": {"city": "Ålesund"}},
                                   {"login": {"uuid": "u2"}}]})
    responses = spark.createDataFrame(
        [(1, "file:///p1", ts(2025, 1, 1), 200, None, body)],
        "response_id bigint, request_url string, requested_at timestamp, status_code int, error string, body string",
    )
    rows = ingest_responses_to_csv(spark, responses, str(tmp_path / "out"),
                                   mapping={"uid": "login.uuid", "city": "location.city"}).collect()
    assert [tuple(r) for r in rows] == [("Ålesund", "u1")]


def test_xml_keeps_whitespace_only_values(spark, tmp_path):
    rows = [("   ", "\t", "x"), (" ", None, "\n")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    path = str(tmp_path / "ws")
    write_xml(df, path, single_file=True)
    parsed = sorted(_parse_records(spark, path), key=lambda r: r["c1"])
    assert parsed == [{"c1": " ", "c2": "", "c3": "\n"}, {"c1": "   ", "c2": "\t", "c3": "x"}]
    back = sorted(tuple(r) for r in read_xml(spark, path, "c1 string, c2 string, c3 string").collect())
    assert back == [(" ", None, "\n"), ("   ", "\t", "x")]


def test_one_xml_document_is_read_by_many_tasks(spark, tmp_path):
    rows = [(f"{i}", "</record>\n    </record> <record>", None if i % 3 else " é\n") for i in range(5000)]
    schema = "id string, record string, note string"
    path = str(tmp_path / "large")
    write_xml(spark.createDataFrame(rows, schema), path, single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = read_xml(spark, path, schema)
        assert back.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_fetch_retries_transport_failures_only(spark, tmp_path):
    from estuary.sources.http import fetch_pages

    (tmp_path / "ok.json").write_text("{}", encoding="utf-8")
    urls = [(1, "http://127.0.0.1:9/down"), (2, f"file://{tmp_path}/ok.json"), (3, f"file://{tmp_path}/none.json")]
    requests = spark.createDataFrame(urls, "request_id bigint, request_url string")
    got = {r.request_id: (r.status_code, r.attempts, r.error is not None)
           for r in fetch_pages(requests, retries=2, backoff_s=0.01, timeout=1).collect()}
    assert got == {1: (None, 3, True), 2: (200, 1, False), 3: (404, 1, False)}


class RecordingTransport:
    """A made-up webhook client for the test: answers 503 to messages that mention 'down'."""

    def __init__(self, timeout):
        self.timeout = timeout

    def post(self, url, payload):
        from estuary.transport import Response

        text = json.loads(payload)["text"]
        return Response(503 if "down" in text else 204, None, None, 1)

    def close(self):
        pass


def test_webhook_with_an_injected_transport(spark):
    from estuary.sinks.webhook import post_messages

    msgs = spark.createDataFrame([(1, "all good"), (2, "service down")], "alert_id bigint, message string")
    got = {r.alert_id: r.http_status for r in
           post_messages(msgs, "https://hooks.invalid/x", transport_factory=RecordingTransport).collect()}
    assert got == {1: 204, 2: 503}


def test_worker_concurrency_across_midnight(spark):
    from estuary.operators.events import worker_concurrency

    # Made-up attempts on one worker: A runs 23:30-01:30 across midnight, B 00:10-00:20,
    # C starts exactly when B ends (ends count first, so they never overlap).
    def ev(i, task, status, h, m, day=2):
        return (i, "d", task, "r", -1, 1, status, ts(2025, 11, day), ts(2025, 11, day, h, m), ts(2025, 11, day, h, m),
                "w1", None, None, None)

    rows = [ev(1, "A", "running", 23, 30, 1), ev(2, "A", "success", 1, 30),
            ev(3, "B", "running", 0, 10), ev(4, "B", "success", 0, 20),
            ev(5, "C", "running", 0, 20), ev(6, "C", "failed", 0, 40)]
    schema = ("event_id bigint, dag_id string, task_id string, run_id string, map_index int, try_number int, "
              "status string, logical_date timestamp, event_ts timestamp, received_at timestamp, hostname string, "
              "duration_s double, log_url string, error string")
    got = {r.hour_start: r.max_running for r in worker_concurrency(spark.createDataFrame(rows, schema)).collect()}
    assert got == {dt.datetime(2025, 11, 1, 23, 0): 1, dt.datetime(2025, 11, 2, 0, 0): 2,
                   dt.datetime(2025, 11, 2, 1, 0): 1}


@pytest.mark.parametrize("rest", [" x", '{"a":1}', "] x", ',{"a":1}', ","])
def test_text_after_a_json_object_makes_it_unparsed(spark, rest):
    from estuary.functions.json import parse_object

    body = '{"results":[]}'
    texts = spark.createDataFrame([(body + rest,), (f" {body} \n",)], "body string")
    assert [r[0] for r in texts.select(parse_object(F.col("body")).isNotNull()).collect()] == [False, True]


def test_xml_keeps_underscored_columns_and_replaces_control_characters(spark, tmp_path):
    from estuary.sinks.xml import read_xml, write_xml

    # Deliberately odd text, made up for the test.
    rows = spark.createDataFrame([("a\x0bb\x1c", 'say "x\ny"')], "_id string, note string")
    assert write_xml(rows, str(tmp_path / "out")) == 1
    back = read_xml(spark, str(tmp_path / "out"), "_id string, note string").collect()
    assert [tuple(r) for r in back] == [("a\ufffdb\ufffd", 'say "x\ny"')]


def test_worker_concurrency_counts_hours_without_a_start_or_end(spark):
    def event(status, hour, minute):
        at = dt.datetime(2025, 11, 3, hour, minute, tzinfo=dt.timezone.utc)
        return ("d", "t", "r", -1, 1, status, at, "w1")

    schema = (
        "dag_id string, task_id string, run_id string, map_index int, try_number int, status string, "
        "event_ts timestamp, hostname string"
    )
    rows = spark.createDataFrame([event("running", 10, 30), event("success", 14, 30)], schema)
    found = events.worker_concurrency(rows).selectExpr("date_format(hour_start, 'HH')", "max_running").collect()
    assert sorted(map(tuple, found)) == [("10", 1), ("11", 1), ("12", 1), ("13", 1), ("14", 1)]


def test_queue_waits_count_attempts_that_began_to_run(spark):
    def event(task, attempt, status, day, second):
        return ("d", task, "r", -1, attempt, status, dt.datetime(2025, 11, day, 0, 0, second, tzinfo=dt.timezone.utc))

    schema = "dag_id string, task_id string, run_id string, map_index int, try_number int, status string, event_ts timestamp"
    rows = [
        event("a", 1, "queued", 3, 0), event("a", 1, "running", 3, 10), event("a", 1, "running", 3, 10),
        event("a", 2, "queued", 3, 20), event("a", 2, "running", 3, 50),
        event("a", 3, "queued", 4, 0), event("b", 1, "running", 4, 0),
        event("c", 1, "queued", 5, 9), event("c", 1, "running", 5, 4),
    ]
    found = events.queue_waits(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("d", "a", dt.date(2025, 11, 3), 2, 20.0, 30.0),
        ("d", "c", dt.date(2025, 11, 5), 1, -5.0, -5.0),
    ]


def test_alerts_recover_when_a_later_try_and_the_run_succeed(spark):
    def event(event_id, run, attempt, status, day=3):
        return (event_id, "d", "t", run, -1, attempt, status, ts(2025, 11, day))

    rows = [
        event(1, "good", 1, "failed"), event(1, "good", 1, "failed"), event(2, "good", 2, "failed", 4),
        event(3, "good", 3, "success", 4), event(4, "bad", 1, "failed"), event(5, "bad", 2, "success"),
        event(6, "alone", 1, "failed"), event(7, "good", 4, "failed", 4),
    ]
    noise = events.alert_noise(
        spark.createDataFrame(rows, "event_id long, dag_id string, task_id string, run_id string, map_index int, "
                                    "try_number int, status string, event_ts timestamp"),
        spark.createDataFrame([(1, None, None, "failed"), (2, "d", "t", "failed"), (3, "x", None, "failed"),
                               (4, None, "t", "success")],
                              "rule_id int, dag_id string, task_id string, status string"),
        spark.createDataFrame([("d", "good", "success"), ("d", "bad", "failed"), ("d", "alone", "success")],
                              "dag_id string, run_id string, state string"),
    )
    third, fourth = dt.date(2025, 11, 3), dt.date(2025, 11, 4)
    assert sorted(tuple(r) for r in noise.collect()) == [
        (1, third, 3, 1), (1, fourth, 2, 1), (2, third, 3, 1), (2, fourth, 2, 1), (4, third, 1, 0), (4, fourth, 1, 0),
    ]
