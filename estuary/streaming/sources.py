"""File-stream sources for the event, message and API tables, with their schemas declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estuary.sinks.files import is_dir

TASK_EVENTS_SCHEMA = (
    "event_id bigint, dag_id string, task_id string, run_id string, map_index int, "
    "try_number int, status string, logical_date timestamp, event_ts timestamp, "
    "received_at timestamp, hostname string, duration_s double, log_url string, error string"
)

XCOM_SCHEMA = (
    "xcom_id bigint, dag_id string, run_id string, task_id string, map_index int, key string, "
    "value string, pushed_at timestamp"
)

API_RESPONSES_SCHEMA = (
    "response_id bigint, request_url string, page int, requested_at timestamp, status_code int, "
    "elapsed_ms int, error string, body string"
)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files arriving in ``folder`` (only names matching ``file_glob``) as a
    stream. Files are taken in modification order; each is processed exactly once per
    checkpoint."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str, **kw) -> DataFrame:
    """The table ``name`` of a tables folder as a stream: either a folder ``<name>.parquet``
    receiving part files, or ``<name>.parquet`` and ``<name>-*.parquet`` files side by side in
    the tables folder. Other tables whose names begin alike are left out."""
    folder = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_dir(spark, folder):
        return stream_parquet(spark, folder, schema, file_glob="*.parquet", **kw)
    return stream_parquet(spark, tables_dir, schema, file_glob=f"{name}{{,-*}}.parquet", **kw)
