"""The whole ingest of a paged API: fetch every page, ask again for those whose reply was no use,
and turn the replies into validated, flat records in a CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estuary.operators import users
from estuary.sinks.csv import write_csv
from estuary.sinks.jsonl import land_records, write_jsonl
from estuary.sources.http import fetch_pages
from estuary.sources.jsonl import read_jsonl, read_landed_records
from estuary.transport import Transport

log = logging.getLogger(__name__)

REPLY_SCHEMA = (
    "request_id bigint, request_url string, status_code int, error string, body string, usable boolean, round int"
)
CLEANED_SCHEMA = (
    "request_url string, position int, attempts int, country string, email string, first_name string, "
    "gender string, last_name string"
)


def fetch_in_rounds(
    requests: DataFrame,
    out_dir: str,
    rounds: int = 2,
    partitions: int | None = None,
    timeout: float = 30.0,
    transport_factory: Callable[..., Transport] = Transport,
) -> DataFrame:
    """Every reply to ``requests`` (request_id, request_url), with its ``round`` from 1 and whether it
    is ``usable``: status 200 and a JSON object with an array ``results``.

    Each round is landed as a table before the next is planned from it. So the job knows what to ask
    for again from the replies themselves, not only from their status; a page is asked for once a
    round at most, and a run that reads its reply twice doesn't ask twice."""
    spark = requests.sparkSession
    for number in range(1, rounds + 1):
        fetched = fetch_pages(requests, partitions=partitions, timeout=timeout, transport_factory=transport_factory)
        path = f"{out_dir}/replies/round={number}"
        # Told from the reply on its way to the table: what is read back later can't be another one.
        users.usable(fetched).select("request_id", "request_url", "status_code", "error", "body", "usable").write.mode(
            "overwrite"
        ).parquet(path)
        requests = spark.read.schema(REPLY_SCHEMA).parquet(path).where(~F.col("usable")).select("request_id", "request_url")
    return spark.read.schema(REPLY_SCHEMA).option("basePath", f"{out_dir}/replies").parquet(
        *[f"{out_dir}/replies/round={number}" for number in range(1, rounds + 1)]
    )


def fetch_to_csv(requests: DataFrame, out_dir: str, **fetching) -> DataFrame:
    """Fetch ``requests`` (request_id, request_url; each URL once) and write, replacing earlier output:

    - ``replies``: every reply, by round, and ``unusable``: the URLs that never gave a usable one;
    - ``raw``: the user records as JSON Lines, and ``quarantine``: those without a required path;
    - ``cleaned``: the valid ones, flat, as JSON Lines with nulls kept; ``csv``: their five fields.

    Returns the cleaned records with their URL, place in its reply and the number of requests it took.
    ``fetching`` goes to :func:`fetch_in_rounds`."""
    spark = requests.sparkSession
    replies = fetch_in_rounds(requests, out_dir, **fetching)
    outcome = replies.groupBy("request_id", "request_url").agg(
        F.max("round").alias("attempts"), F.bool_or("usable").alias("usable")
    )
    outcome.where(~F.col("usable")).select("request_url", "attempts").write.mode("overwrite").json(f"{out_dir}/unusable")

    answered = replies.where("usable").withColumnRenamed("request_id", "response_id")
    log.info("raw records: %d", land_records(users.explode_records(answered), f"{out_dir}/raw"))
    records = users.with_validation(read_landed_records(spark, f"{out_dir}/raw"))
    records.where(~F.col("valid")).select(
        "response_id", "position", "missing", F.to_json("record").alias("record")
    ).write.mode("overwrite").json(f"{out_dir}/quarantine")
    flat = (
        users.project_fields(records.where("valid"))
        .join(outcome.withColumnRenamed("request_id", "response_id"), "response_id")
        .select("request_url", "position", "attempts", *users.CSV_FIELDS)
    )
    log.info("cleaned records: %d", write_jsonl(flat, f"{out_dir}/cleaned"))
    cleaned = read_jsonl(spark, f"{out_dir}/cleaned", CLEANED_SCHEMA)
    write_csv(cleaned.select(*users.CSV_FIELDS), f"{out_dir}/csv")
    return cleaned
