"""Post messages to a webhook and keep a receipt per message.

Delivery is at least once: Spark may rerun a task, so each message has a stable id, and those
whose receipts show a success are not sent again. A failed post is recorded in a receipt (status
NULL or >= 400, with the error), never fails the job, and is repeated by the next delivery.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estuary import transport
from estuary.sinks.files import exists
from estuary.transport import Transport

# The executor-side code depends only on this module and the standard library; shipping
# it with the task lets the jobs run on executors that do not have the package installed.
register_pickle_by_value(transport)

RECEIPT_SCHEMA = "alert_id bigint, http_status int, error string, sent_at timestamp"


def post_messages(
    messages: DataFrame,
    url: str,
    id_col: str = "alert_id",
    text_col: str = "message",
    timeout: float = 10.0,
    partitions: int | None = None,
    transport_factory: Callable[..., Transport] = Transport,
    keep: Sequence[str] = (),
) -> DataFrame:
    """POST ``{"text": message}`` for every row; returns one receipt row per message, with the
    columns ``keep`` of its message. ``{id}`` in the URL stands for the message's id.
    ``transport_factory(timeout=...)`` builds the client in each task (a ``post(url, payload)``
    returning a :class:`estuary.transport.Response`; ``close()`` is called at the end).

    Lazy like any DataFrame: the posts happen when the receipts are written or counted, once
    per action, so write the receipts exactly once.
    """
    src = messages.select(F.col(id_col).cast("bigint").alias("alert_id"), F.col(text_col).alias("text"), *keep)
    receipt = StructType.fromDDL(RECEIPT_SCHEMA)
    if partitions:
        src = src.repartition(partitions)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log = logging.getLogger("estuary.webhook")
        transport = transport_factory(timeout=timeout)
        try:
            for pdf in batches:
                out = []
                for aid, text in zip(pdf["alert_id"], pdf["text"]):
                    r = transport.post(url.replace("{id}", str(aid)), json.dumps({"text": text}, ensure_ascii=False))
                    if r.error is not None:
                        log.warning("alert %s not delivered: %s", aid, r.error)
                    elif r.status is None or r.status >= 400:
                        log.warning("alert %s not delivered: HTTP status %s", aid, r.status)
                    out.append((aid, r.status, r.error, dt.datetime.now(dt.timezone.utc)))
                receipts = pd.DataFrame(
                    out, columns=["alert_id", "http_status", "error", "sent_at"]
                ).astype({"http_status": "Int32"})
                yield receipts.assign(**{name: pdf[name] for name in keep})
        finally:
            transport.close()

    return src.mapInPandas(post, StructType(receipt.fields + [messages.schema[name] for name in keep]))


def receipts_per_message(receipts: DataFrame) -> DataFrame:
    """The receipt that counts for each message: of its successful posts, else of all, the last."""
    delivered = F.coalesce(F.col("http_status").between(200, 299), F.lit(False)).alias("delivered")
    last = F.max(F.struct(delivered, "sent_at", "http_status", "error")).alias("r")
    return receipts.groupBy("alert_id").agg(last).select("alert_id", "r.*")


def deliver(messages: DataFrame, url: str, receipts_path: str, **options) -> None:
    """Post the messages that no receipt under ``receipts_path`` shows as delivered, and add a
    receipt for each. ``options`` are those of :func:`post_messages`."""
    spark = messages.sparkSession
    if exists(spark, receipts_path):
        known = receipts_per_message(spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path))
        messages = messages.join(known.where("delivered").select("alert_id"), "alert_id", "left_anti")
    post_messages(messages, url, **options).write.mode("append").parquet(receipts_path)
