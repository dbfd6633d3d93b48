"""Fetch a table of URLs on the executors.

Each row of the input names one request. Requests run inside ``mapInPandas`` tasks, so the
number of partitions bounds how many run at once; pass ``partitions`` to set it. The result is
the raw landing of an API ingest: one row per request with status, body and error, to be
written once before anything else reads it (a rerun would fetch again and may get other data).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estuary import transport
from estuary.transport import Transport

# The executor-side code depends only on this module and the standard library; shipping
# it with the task lets the jobs run on executors that do not have the package installed.
register_pickle_by_value(transport)

FETCH_SCHEMA = (
    "request_id bigint, request_url string, status_code int, elapsed_ms int, "
    "error string, body string, fetched_at timestamp, attempts int"
)

# Characters of replies that a task holds at once, before it hands them on.
PORTION_CHARS = 1 << 20


def fetch_pages(
    requests: DataFrame,
    url_col: str = "request_url",
    id_col: str = "request_id",
    partitions: int | None = None,
    timeout: float = 30.0,
    retries: int = 0,
    backoff_s: float = 1.0,
    transport_factory: Callable[..., Transport] = Transport,
) -> DataFrame:
    """GET every URL of ``requests`` (columns ``id_col`` and ``url_col``) on the executors.

    A transport failure, 429 or 5xx answer is tried again up to ``retries`` times, waiting
    ``backoff_s``, then twice that, and so on; the row keeps the last answer and the number of
    attempts. ``transport_factory(timeout=...)`` builds the client in each task; pass your own
    (with a ``get(url)`` returning a :class:`estuary.transport.Response`) for authentication
    headers, proxies or tests. Replies are handed on in portions, so a task's memory doesn't grow
    with the number of its requests."""
    src = requests.select(
        F.col(id_col).cast("bigint").alias("request_id"), F.col(url_col).alias("request_url")
    )
    if partitions:
        src = src.repartition(partitions)
    portion = PORTION_CHARS

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(rows: list) -> pd.DataFrame:
            return pd.DataFrame(
                rows,
                columns=[
                    "request_id", "request_url", "status_code", "elapsed_ms",
                    "error", "body", "fetched_at", "attempts",
                ],
            ).astype({"status_code": "Int32", "elapsed_ms": "Int32", "attempts": "int32"})

        client = transport_factory(timeout=timeout)
        for pdf in batches:
            rows, held = [], 0
            for rid, url in zip(pdf["request_id"], pdf["request_url"]):
                attempt = 0
                while True:
                    attempt += 1
                    at = dt.datetime.now(dt.timezone.utc)
                    r = client.get(url)
                    if attempt > retries or not transport.retryable(r.status):
                        break
                    time.sleep(backoff_s * 2 ** (attempt - 1))
                rows.append((rid, url, r.status, r.elapsed_ms, r.error, r.body, at, attempt))
                held += len(r.body or "")
                if held >= portion:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    return src.mapInPandas(fetch, FETCH_SCHEMA)
