"""Readers on files written here, and properties of the text functions."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estuary.functions.text import WHITESPACE, strip_ws
from estuary.sinks.jsonl import write_jsonl
from estuary.sources.csv import read_text_csv


def test_text_csv_reader(spark, tmp_path):
    # A made-up contact export for the test: tokens, padding, doubled quotes, a newline inside
    # quotes and ZIP codes with leading zeros.
    text = (
        'name,county,zip,note\r\n'
        '"Ann ""A"" Lee", Dallas ,07030,"line1\nline2"\r\n'
        'NA,N/A,75201-0042,\r\n'
        '"",nan,"",None\r\n'
        '#N/A,"  ",00501,"a, b"\r\n'
    )
    path = tmp_path / "contacts.csv"
    path.write_text(text, encoding="utf-8")
    rows = read_text_csv(spark, str(path), ["name", "county", "zip", "note"]).collect()
    assert [tuple(r) for r in rows] == [
        ('Ann "A" Lee', " Dallas ", "07030", "line1\nline2"),
        (None, None, "75201-0042", None),
        (None, None, None, None),
        (None, "  ", "00501", "a, b"),
    ]


def test_jsonl_lines_hold_every_key(spark, tmp_path):
    df = spark.createDataFrame([("a", None, "ü"), (None, None, None)], "first_name string, email string, note string")
    out = str(tmp_path / "jsonl")
    assert write_jsonl(df, out) == 2
    lines = []
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                lines += [json.loads(line) for line in f if line.strip()]
    assert sorted(lines, key=json.dumps) == sorted(
        [{"first_name": "a", "email": None, "note": "ü"}, {"first_name": None, "email": None, "note": None}],
        key=json.dumps,
    )


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(WHITESPACE) + ["a", "é", "‍", "x", "　"]), max_size=12),
                min_size=1, max_size=20))
def test_strip_equals_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_ws(F.col("v"))).collect()]
    assert got == [v.strip() for v in values]


def test_typed_csv_reader_keeps_leading_zeros_and_nulls_tokens(spark, tmp_path):
    from estuary.sources.csv import read_typed_csv

    # A made-up file for the test.
    (tmp_path / "t.csv").write_text("id,zip,balance\n1,07030,12.5\n2,NA,n/a\n3,00501,oops\n", encoding="utf-8")
    rows = read_typed_csv(spark, str(tmp_path / "t.csv"), "id bigint, zip string, balance double").collect()
    assert [tuple(r) for r in rows] == [(1, "07030", 12.5), (2, None, None), (3, "00501", None)]


def test_command_line_lists_jobs(capsys):
    from estuary.__main__ import main

    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "route_task_alerts" in names and "extract_county_contacts_to_xml" in names
    assert "land_user_records" not in names


def test_command_line_explains_a_job(spark, capsys):
    from estuary.__main__ import main

    assert main(["task_failure_rates", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters: [In(status" in out


EVENT_DDL = "dag_id string, task_id string, run_id string, map_index int, event_ts timestamp, event_id bigint, " \
            "status string, try_number int, hostname string"


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50), st.sampled_from(["queued", "running", "success"])),
             min_size=1, max_size=25),
    st.lists(st.integers(1, 6), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_task_state_does_not_depend_on_batches(spark, tmp_path_factory, events, cuts, snapshot_every):
    import datetime as dt

    from estuary.operators.events import INSTANCE_KEYS, latest_event
    from estuary.streaming.keyed_table import KeyedTable

    # Made-up events: (instance, minute, status); event ids follow arrival order, and every
    # third event is delivered twice.
    base = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, (inst, minute, status) in enumerate(events):
        row = ("d", f"t{inst}", "r", -1, base + dt.timedelta(minutes=minute), i, status, 1, "h")
        rows += [row, row] if i % 3 == 0 else [row]
    table = KeyedTable(str(tmp_path_factory.mktemp("state")), INSTANCE_KEYS, ["event_ts", "event_id"], EVENT_DDL,
                       snapshot_every=snapshot_every)
    start, batch_id = 0, 0
    while start < len(rows):
        size = cuts[batch_id % len(cuts)]
        batch = spark.createDataFrame(rows[start:start + size], EVENT_DDL)
        latest = batch.groupBy(*INSTANCE_KEYS).agg(latest_event("status", "try_number", "hostname").alias("r"))
        table.write_batch(latest.select(*INSTANCE_KEYS, "r.*"), batch_id)
        start, batch_id = start + size, batch_id + 1
    got = {r.task_id: (r.event_id, r.status) for r in table.read(spark).collect()}
    expected = {}
    for row in rows:
        key = row[1]
        if key not in expected or (row[4], row[5]) > expected[key][0]:
            expected[key] = ((row[4], row[5]), row[6])
    assert got == {k: (v[0][1], v[1]) for k, v in expected.items()}
