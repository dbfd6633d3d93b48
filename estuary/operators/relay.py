"""Messages passed between tasks: latest push per key, and the two-step text relay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estuary.functions.text import strip_ws

MESSAGE_KEYS = ["dag_id", "run_id", "task_id", "map_index", "key"]
SOURCE_KEY = "source_data"

# The suffixes the relay's second and third steps append: a space, U+2192, a space, words.
TRANSFORM_SUFFIX = " → transformed in task_2"
ENRICH_SUFFIX = " → enriched in task_3"


def latest_push() -> Column:
    """Aggregate: the push with greatest pushed_at, ties by greatest xcom_id, as a struct."""
    return F.max(F.struct("pushed_at", "xcom_id", "value"))


def latest_values(messages: DataFrame) -> DataFrame:
    """Per (dag_id, run_id, task_id, map_index, key): the latest value (even NULL), when it
    was pushed, and how many pushes there were."""
    return messages.groupBy(*MESSAGE_KEYS).agg(
        latest_push().alias("last"), F.count(F.lit(1)).alias("pushes")
    ).select(*MESSAGE_KEYS, F.col("last.value").alias("value"), F.col("last.pushed_at").alias("pushed_at"), "pushes")


def run_sources(messages: DataFrame) -> DataFrame:
    """Per run, the latest 'source_data' value."""
    return (
        messages.where(F.col("key") == SOURCE_KEY)
        .groupBy("dag_id", "run_id")
        .agg(latest_push().alias("last"))
        .select("dag_id", "run_id", F.col("last.value").alias("source_data"))
    )


def enrich_chain(df: DataFrame, source: str, steps: Sequence[tuple[str, str]]) -> DataFrame:
    """Each step (key, suffix) stores the previous step's value followed by ``suffix`` under a
    new column ``key``, starting from ``source``. A NULL stays NULL down the chain; an empty
    string gets the suffixes. Column expressions only, so the chain folds into one projection."""
    previous = source
    for key, suffix in steps:
        df = df.withColumn(key, F.concat(F.col(previous), F.lit(suffix)))
        previous = key
    return df


RELAY_STEPS = (("transformed_data", TRANSFORM_SUFFIX), ("final_data", ENRICH_SUFFIX))


def relay_steps(df: DataFrame, source: str = "source_data") -> DataFrame:
    """The relay's two steps: transformed_data, then final_data."""
    return enrich_chain(df, source, RELAY_STEPS)


def relay_messages(messages: DataFrame) -> DataFrame:
    return relay_steps(run_sources(messages))


def missing_sources(messages: DataFrame) -> DataFrame:
    """Runs whose latest source message is NULL ('null') or only white space ('blank')."""
    src = run_sources(messages)
    reason = F.when(F.col("source_data").isNull(), F.lit("null")).when(
        strip_ws(F.col("source_data")) == F.lit(""), F.lit("blank")
    )
    return src.select("dag_id", "run_id", reason.alias("reason")).where(F.col("reason").isNotNull())
