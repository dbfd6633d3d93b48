"""Jobs over the message store that tasks push values to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estuary.functions.text import WHITESPACE_SQL
from estuary.operators import relay as ops
from estuary.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xcom_entries")


def latest_xcom_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value each task finally left under each key, and how often it pushed."""
    return ops.latest_values(_messages(spark, tables_dir))


def relay_run_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's source message with the transformed and final messages derived from it."""
    return ops.relay_messages(_messages(spark, tables_dir))


def relay_missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose source message is NULL or blank."""
    return ops.missing_sources(_messages(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.

LATEST_VALUES_SQL = """
SELECT dag_id, run_id, task_id, map_index, key,
       first(value ORDER BY pushed_at DESC, xcom_id DESC) AS value,
       max(pushed_at) AS pushed_at, count(*) AS pushes
FROM xcom_entries GROUP BY dag_id, run_id, task_id, map_index, key
"""

RELAY_MESSAGES_SQL = """
WITH src AS (SELECT dag_id, run_id, first(value ORDER BY pushed_at DESC, xcom_id DESC) AS source_data
             FROM xcom_entries WHERE key = 'source_data' GROUP BY dag_id, run_id)
SELECT dag_id, run_id, source_data,
       source_data || ' → transformed in task_2' AS transformed_data,
       source_data || ' → transformed in task_2' || ' → enriched in task_3' AS final_data
FROM src
"""

MISSING_SOURCES_SQL = f"""
WITH src AS (SELECT dag_id, run_id, first(value ORDER BY pushed_at DESC, xcom_id DESC) AS v
             FROM xcom_entries WHERE key = 'source_data' GROUP BY dag_id, run_id)
SELECT dag_id, run_id, CASE WHEN v IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM src
WHERE v IS NULL OR trim(v, {WHITESPACE_SQL}) = ''
"""
