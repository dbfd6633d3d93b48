"""Session-level helpers: where jobs keep their outputs and state, and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast. Rule and lookup tables are far below it;
# anything larger goes through a shuffle join instead.
BROADCAST_MAX_ROWS = 100_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder for job outputs"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder; never reused."""
    return f"{shared_dir(spark)}/estuary/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` as Parquet and read again. Like a checkpoint, but
    compressed: for large intermediate tables."""
    folder = job_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within, the session has this setting; then the one it had before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within, Spark removes the shuffle files of each query when it ends, not when the driver next
    collects garbage. For jobs of many steps that write each intermediate table before they read it:
    a DataFrame that is run twice would have to shuffle again."""
    return session_setting(spark, SHUFFLE_CLEANUP, "true")


def small_batches(spark: SparkSession, rows: int = 1000) -> AbstractContextManager[None]:
    """Within, Python tasks get so many rows at once. For rows of many KB: at Spark's usual 10,000,
    a batch may take 100 MB, in the executor and again in Python."""
    return session_setting(spark, ARROW_BATCH_ROWS, str(rows))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    ``take`` scans partitions incrementally (one first, more only if needed) and stops after
    max_rows + 1 rows; only a constant column is fetched, so at most that many tiny rows
    reach the driver, however large ``df`` is."""
    return len(df.select(F.lit(1)).take(max_rows + 1)) <= max_rows


def one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    """A one-row DataFrame for a job's summary figures."""
    return spark.createDataFrame([values], schema)


def outbox_url(folder: str) -> str:
    """A ``file://`` webhook endpoint in ``folder`` (see :mod:`estuary.transport`): posts are
    appended as lines to files there. Only for folders on a mounted file system."""
    if folder.startswith("file:"):
        return "file:///" + folder[len("file:"):].lstrip("/") + "/outbox"
    if folder.startswith("/"):
        return f"file://{folder}/outbox"
    raise ValueError("give the webhook url: the job folder is not on a mounted file system")
