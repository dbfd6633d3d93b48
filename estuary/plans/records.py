"""Jobs over the Parquet records of the cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estuary.operators import cleaning, profiling
from estuary.runtime import job_dir
from estuary.sinks.files import exists
from estuary.sources.tables import read_table

KEY = "record_id"


def read_transform_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its embedded schema, NULL and NaN included."""
    return read_table(spark, tables_dir, "transform_records")


def drop_incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no NULL and no NaN in any column."""
    return cleaning.drop_incomplete(read_transform_parquet(spark, tables_dir))


def count_complete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records are complete."""
    return profiling.count_rows(drop_incomplete_records(spark, tables_dir))


def profile_complete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of each numeric and text column of the complete
    records."""
    return profiling.describe_columns(drop_incomplete_records(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, NaN and empty-text counts of every column, before cleaning."""
    return profiling.null_profile(read_transform_parquet(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` raw records with the smallest record_id."""
    return profiling.preview(read_transform_parquet(spark, tables_dir), n, order_by=KEY)


def split_complete(records: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write complete and incomplete records in one pass over the input, partitioned by
    outcome: ``out_dir/outcome=complete`` holds the complete rows and
    ``out_dir/outcome=quarantined`` the incomplete ones, each with ``missing_columns``."""
    tagged = cleaning.with_missing_columns(records).withColumn(
        "outcome", F.when(F.size("missing_columns") == 0, F.lit("complete")).otherwise(F.lit("quarantined"))
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=complete", f"{out_dir}/outcome=quarantined"


def quarantine_incomplete_records(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the records into a complete output and a quarantine output that names the missing
    columns of each row; returns the quarantined (record_id, missing_columns)."""
    out_dir = out_dir or job_dir(spark, "quarantine_incomplete_records")
    records = read_transform_parquet(spark, tables_dir)
    _, quarantined = split_complete(records, out_dir)
    schema = records.schema.add("missing_columns", T.ArrayType(T.StringType()))
    if not exists(spark, quarantined):
        return spark.createDataFrame([], schema).select(KEY, "missing_columns")
    return spark.read.schema(schema).parquet(quarantined).select(KEY, "missing_columns")


# Reference SQL (DuckDB) stating what the jobs above return.

RECORD_COLUMNS = (
    "record_id", "customer_name", "segment", "country", "amount", "quantity", "unit_price",
    "discount", "is_active", "signup_date", "updated_at", "notes",
)
_DOUBLE_COLUMNS = ("amount", "unit_price", "discount")


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLUMNS else f"{c} IS NULL"


COMPLETE_RECORDS_SQL = "SELECT * FROM transform_records WHERE " + " AND ".join(
    f"NOT {_missing_sql(c)}" for c in RECORD_COLUMNS
)

ALL_RECORDS_SQL = "SELECT * FROM transform_records"

QUARANTINED_RECORDS_SQL = (
    "SELECT record_id, missing_columns FROM (SELECT record_id, list_filter(["
    + ", ".join(f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in RECORD_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS missing_columns FROM transform_records) WHERE len(missing_columns) > 0"
)

COMPLETE_COUNT_SQL = f"SELECT count(*) AS complete_rows FROM ({COMPLETE_RECORDS_SQL})"

_TEXT_COLUMNS = ("customer_name", "segment", "country", "notes")
_NUMERIC_COLUMNS = ("record_id", "amount", "quantity", "unit_price", "discount")

COMPLETE_PROFILE_SQL = f"WITH c AS ({COMPLETE_RECORDS_SQL})\n" + "\nUNION ALL\n".join(
    (
        f"SELECT '{col}' AS column_name, count(*) AS n, avg(CAST({col} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({col} AS DOUBLE)) AS stddev, CAST(min({col}) AS DOUBLE) AS min_num, "
        f"CAST(max({col}) AS DOUBLE) AS max_num, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM c"
        if col in _NUMERIC_COLUMNS
        else f"SELECT '{col}' AS column_name, count(*) AS n, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
        f"NULL::DOUBLE, min({col}), max({col}) FROM c"
    )
    for col in RECORD_COLUMNS
    if col in _NUMERIC_COLUMNS or col in _TEXT_COLUMNS
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in _DOUBLE_COLUMNS else "CAST(0 AS BIGINT)")
    + " AS nans, "
    + (f"count(*) FILTER (WHERE {c} = '')" if c in _TEXT_COLUMNS else "CAST(0 AS BIGINT)")
    + " AS empties FROM transform_records"
    for c in RECORD_COLUMNS
)

PREVIEW_SQL = "SELECT * FROM transform_records ORDER BY record_id LIMIT 5"
