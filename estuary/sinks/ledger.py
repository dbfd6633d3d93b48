"""Delivery of messages to a webhook over repeated runs, so that an outage loses none.

Each run writes one folder with a receipt for every post it made, those of delivered messages
apart from the others. A message that wasn't delivered keeps its text there. So the next run
finds all that is open in one folder of the last run, whatever has been delivered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.sinks.files import exists, subfolders
from estuary.sinks.webhook import RECEIPT_SCHEMA, post_messages

LEDGER_SCHEMA = f"{RECEIPT_SCHEMA}, posts int, message string, run int, delivered boolean"


def finished_runs(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the runs that wrote all their receipts."""
    numbers = [int(name.removeprefix("run=")) for name in subfolders(spark, folder) if name.startswith("run=")]
    return sorted(n for n in numbers if exists(spark, f"{folder}/run={n}/_SUCCESS"))


def receipts_of(spark: SparkSession, folder: str, runs: list[int]) -> DataFrame:
    """The receipts of these runs: alert_id, http_status, error, sent_at, how many posts the message
    has had, its text if it is still open, the run, and whether the message was delivered."""
    if not runs:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    reader = spark.read.schema(LEDGER_SCHEMA).option("basePath", folder)
    return reader.parquet(*[f"{folder}/run={n}" for n in runs])


def deliver_open(
    spark: SparkSession, folder: str, url: str, messages: DataFrame | None = None, **options
) -> None:
    """Post every message that no earlier run delivered, and ``messages`` (alert_id, message), once each.

    A message is delivered once a post was answered with a 2xx status, and isn't posted again. Messages
    that the ledger in ``folder`` knows already are passed over, so the same ones can be given again
    after a run that broke off; what that run posted is then posted once more. Without new messages a run reads
    only what is open. ``options`` are those of :func:`estuary.sinks.webhook.post_messages`."""
    runs = finished_runs(spark, folder)
    still_open = receipts_of(spark, folder, runs[-1:]).where(~F.col("delivered"))
    queue = still_open.select("alert_id", "message", "posts")
    if messages is not None:
        new = messages.select(F.col("alert_id").cast("bigint"), "message", F.lit(0).alias("posts"))
        known = receipts_of(spark, folder, runs).select("alert_id")
        queue = queue.union(new.dropDuplicates(["alert_id"]).join(known, "alert_id", "left_anti"))

    delivered = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    receipts = post_messages(queue, url, text_col="message", keep=["posts", "message"], **options)
    # A run that broke off leaves its folder behind; the next one takes a number of its own.
    taken = [int(name.removeprefix("run=")) for name in subfolders(spark, folder) if name.startswith("run=")]
    (
        receipts.withColumns({"posts": F.col("posts") + 1, "delivered": delivered})
        .withColumn("message", F.when(~F.col("delivered"), F.col("message")))
        .write.partitionBy("delivered")
        .parquet(f"{folder}/run={max(taken, default=0) + 1}")
    )


def delivery_states(spark: SparkSession, folder: str) -> DataFrame:
    """The last receipt of every message: those delivered in any run, and what the last run left open."""
    runs = finished_runs(spark, folder)
    return receipts_of(spark, folder, runs).where(F.col("delivered") | (F.col("run") == (runs or [0])[-1]))
