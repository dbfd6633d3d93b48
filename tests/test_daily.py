"""Cleaning by day replaces the days it is asked for and leaves the others alone."""

import os

from pyspark.sql import functions as F

from estuary.plans import daily
from estuary.sources.tables import read_table

from .conftest import data_root


def files(folder):
    return {
        os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns
        for path, _, names in os.walk(folder)
        for name in names
        if name.startswith("part-")
    }


def test_a_rerun_replaces_one_day_only(spark, scratch_dir):
    records = read_table(spark, f"{data_root()}/odd", "transform_records")
    before = {r["day"]: r for r in daily.clean_days(records, scratch_dir).collect()}
    old = files(scratch_dir)

    day = "2025-12-15"
    is_that_day = F.to_date("updated_at") == day
    fewer = records.where(~is_that_day | (F.col("record_id") % 2 == 0))
    after = {r["day"]: r for r in daily.clean_days(fewer, scratch_dir, day).collect()}
    new = files(scratch_dir)

    changed = {path for path in old.keys() | new.keys() if old.get(path) != new.get(path)}
    assert changed and all(f"day={day}" in path for path in changed)
    assert before.keys() == after.keys()
    assert [str(d) for d in before if before[d] != after[d]] == [day]
    that = next(r for d, r in after.items() if str(d) == day)
    assert that["input_rows"] == fewer.where(is_that_day).count()
    assert {c["n"] for c in that["columns"]} == {that["complete_rows"]}


def test_a_day_without_complete_records_keeps_no_output(spark, scratch_dir):
    records = read_table(spark, f"{data_root()}/odd", "transform_records")
    daily.clean_days(records, scratch_dir)
    day = "2025-12-15"
    broken = records.withColumn("notes", F.when(F.to_date("updated_at") != day, F.col("notes")))
    found = next(r for r in daily.clean_days(broken, scratch_dir, day).collect() if str(r["day"]) == day)
    assert found["complete_rows"] == 0 and found["incomplete_rows"] == found["input_rows"] > 0
    cleaned = spark.read.option("header", "true").csv(f"{scratch_dir}/records/day={day}")
    assert cleaned.count() == 0


def test_no_records(spark, scratch_dir):
    records = read_table(spark, f"{data_root()}/odd", "transform_records").limit(0)
    assert daily.clean_days(records, scratch_dir).collect() == []
