"""Batch delivery of alert messages to a webhook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estuary.plans.events import ALERT_MESSAGES_SQL, format_task_alerts
from estuary.runtime import job_dir, outbox_url
from estuary.sinks.webhook import RECEIPT_SCHEMA, deliver, receipts_per_message


def deliver_alert_webhooks(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    out_dir: str | None = None,
    timeout: float = 10.0,
    partitions: int | None = None,
) -> DataFrame:
    """Post every formatted alert as ``{"text": message}`` and append one receipt per alert
    (alert_id = event_id, HTTP status, error, time sent) under ``out_dir/receipts``.

    Alerts that an earlier run delivered are not sent again; those whose post failed are.
    ``partitions`` bounds the number of concurrent senders. Returns each alert's last receipt,
    from this run or an earlier one: alert_id, message, http_status, error. The receipts table
    also records when each alert was sent."""
    out_dir = out_dir or job_dir(spark, "deliver_alert_webhooks")
    url = url or outbox_url(out_dir)
    path = f"{out_dir}/receipts"
    alerts = format_task_alerts(spark, tables_dir).withColumnRenamed("event_id", "alert_id")
    deliver(alerts, url, path, timeout=timeout, partitions=partitions)
    sent = receipts_per_message(spark.read.schema(RECEIPT_SCHEMA).parquet(path))
    return sent.join(alerts, "alert_id").select("alert_id", "message", "http_status", "error")


# What a first delivery returns when every post succeeds: each alert with status 200.
DELIVERED_ALERTS_SQL = f"""
SELECT event_id AS alert_id, message, 200 AS http_status, CAST(NULL AS VARCHAR) AS error
FROM ({ALERT_MESSAGES_SQL})
"""
