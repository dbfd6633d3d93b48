"""The cleaning job day by day: each day's complete records have a place of their own, and so has
their entry in the report, so that a rerun or a backfill replaces just the days it is asked for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.functions.time import as_utc, utc_date
from estuary.operators import cleaning, profiling
from estuary.plans.records import COMPLETE_RECORDS_SQL
from estuary.runtime import job_dir
from estuary.sinks.csv import LOSSLESS, read_csv, write_csv
from estuary.sinks.files import exists, subfolders
from estuary.sources.tables import read_table

REPORT_SCHEMA = (
    "input_rows bigint, complete_rows bigint, incomplete_rows bigint, "
    f"columns array<struct<{profiling.PROFILE_SCHEMA}>>, day date"
)


def within_days(records: DataFrame, time_col: str, first: str, last: str) -> DataFrame:
    """The records of the UTC days from ``first`` to ``last``, both included; the bounds reach the scan."""
    start, end = as_utc(first), as_utc(last) + dt.timedelta(days=1)
    return records.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))


def clean_days(
    records: DataFrame, out_dir: str, first: str | None = None, last: str | None = None, time_col: str = "updated_at"
) -> DataFrame:
    """Clean the days from ``first`` to ``last`` (ISO dates; by default every day there is) and
    return the report of all days cleaned so far.

    A day's complete records are written as CSV under ``out_dir/records/day=<date>``, its report
    under ``out_dir/report``: input, complete and incomplete rows, and the profile of the complete
    ones (count, mean, sample stddev, min and max per column). Days outside the span keep their
    files untouched. A day that has no complete record left keeps no output. Records without a time
    are counted under a NULL day; only a run over all days counts them."""
    spark = records.sparkSession
    span = records if first is None else within_days(records, time_col, first, last or first)
    day = utc_date(F.col(time_col)).alias("day")
    cleaned, report = f"{out_dir}/records", f"{out_dir}/report"
    earlier = subfolders(spark, cleaned)

    # Rebalancing brings a day's rows together, and spreads a day that is too large over tasks.
    complete = cleaning.drop_incomplete(span).select("*", day).hint("rebalance", "day")
    replacing = {"partitionOverwriteMode": "dynamic"}
    complete.write.mode("overwrite").partitionBy("day").options(**LOSSLESS, **replacing).csv(cleaned)

    counts = span.groupBy(day).agg(
        F.count("*").alias("input_rows"), F.count_if(cleaning.complete_predicate(span)).alias("found")
    ).checkpoint()
    filled = {f"day={r['day']}" for r in counts.where("found > 0").select("day").collect()}
    for name in earlier:
        date = name.removeprefix("day=")
        if name not in filled and (first is None or first <= date <= (last or first)):
            write_csv(records.limit(0), f"{cleaned}/{name}")

    aggregates, rows = profiling.profile_aggregates(records)
    output = _read_cleaned(spark, records, cleaned)
    if first is not None:
        output = output.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last or first).cast("date")))
    profiles = output.groupBy("day").agg(*aggregates)
    entries = counts.join(
        profiles.select("day", F.col("__n").alias("n"), F.array(*profiling.profile_structs(rows)).alias("columns")),
        "day",
        "left",
    ).select(
        "input_rows",
        F.coalesce("n", F.lit(0)).alias("complete_rows"),
        (F.col("input_rows") - F.coalesce("n", F.lit(0))).alias("incomplete_rows"),
        "columns",
        "day",
    )
    entries.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").options(**replacing).parquet(report)
    return spark.read.schema(REPORT_SCHEMA).parquet(report)


def _read_cleaned(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """The complete records as written, with their day; none if no day has any."""
    schema = spark.createDataFrame([], records.schema).withColumn("day", F.lit(None).cast("date")).schema
    if not any(name.startswith("day=") for name in subfolders(spark, folder)) or not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return read_csv(spark, folder, schema)


def clean_records_by_day(
    spark: SparkSession, tables_dir: str, again: str = "2025-12-15", out_dir: str | None = None
) -> DataFrame:
    """Clean every day of ``transform_records``, then the day ``again`` once more; the report."""
    out_dir = out_dir or job_dir(spark, "clean_records_by_day")
    records = read_table(spark, tables_dir, "transform_records")
    clean_days(records, out_dir)
    return clean_days(records, out_dir, again).select("day", "input_rows", "complete_rows", "incomplete_rows")


# Reference SQL (DuckDB) for the report.
DAILY_REPORT_SQL = f"""
WITH complete AS ({COMPLETE_RECORDS_SQL})
SELECT CAST(t.updated_at AS DATE) AS day, count(*) AS input_rows, count(c.record_id) AS complete_rows,
       count(*) - count(c.record_id) AS incomplete_rows
FROM transform_records t LEFT JOIN complete c ON t.record_id = c.record_id
GROUP BY 1
"""
