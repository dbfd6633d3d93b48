"""User-API responses: parse, explode, validate, flatten and deduplicate user records.

Bodies are parsed once into Variant. Paths are then read with ``try_variant_get``, which gives
SQL NULL for an absent key (or a null / non-object parent) and a Variant null for a JSON null
leaf, so validation can tell the two apart before any struct schema is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estuary.functions.json import (
    array_at,
    int_at,
    parse_object,
    string_at,
    text_at,
    to_json_keep_nulls,
)
from estuary.operators import nested

# Required record paths, in the order rejected records list them.
REQUIRED_PATHS = ("name.first", "name.last", "gender", "location.country", "email")

# Output field for each required path.
FIELD_OF_PATH = {
    "name.first": "first_name",
    "name.last": "last_name",
    "gender": "gender",
    "location.country": "country",
    "email": "email",
}

FLAT_FIELDS = ["first_name", "last_name", "gender", "country", "email"]
# Output name -> required path, the default field mapping of the ingest.
DEFAULT_MAPPING = {FIELD_OF_PATH[p]: p for p in REQUIRED_PATHS}
# Field order of the CSV export: JSON inference sorts keys, and the export keeps that order.
CSV_FIELDS = sorted(FLAT_FIELDS)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Per response: parsed (body is one complete JSON object), has_results (it holds an
    array 'results') and n_results (that array's length)."""
    v = parse_object(F.col("body"))
    results = array_at(v, "$.results")
    return responses.select(
        "response_id",
        "status_code",
        v.isNotNull().alias("parsed"),
        results.isNotNull().alias("has_results"),
        F.size(results).alias("n_results").cast("int"),
    ).withColumn("n_results", F.when(F.col("has_results"), F.col("n_results")))


def usable(responses: DataFrame) -> DataFrame:
    """Adds ``usable``: status 200 and a body holding a results array (empty counts)."""
    return responses.withColumn(
        "usable",
        F.coalesce(
            (F.col("status_code") == 200) & array_at(parse_object(F.col("body")), "$.results").isNotNull(),
            F.lit(False),
        ),
    )


def explode_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the results array of each status-200 response: response_id,
    position (0-based) and record (VARIANT), plus ``keep`` columns of the response."""
    ok = responses.where(F.col("status_code") == 200)
    return nested.explode_records(ok, "body", "$.results", keep=("response_id", *keep))


def records_as_json(records: DataFrame) -> DataFrame:
    return records.select("response_id", "position", F.to_json("record").alias("record"))


def with_validation(records: DataFrame) -> DataFrame:
    """Adds ``missing`` (absent required paths, in order) and ``valid`` (none absent)."""
    return nested.require_fields(records, "record", REQUIRED_PATHS, on_error="split")


def project_fields(records: DataFrame, keep: tuple[str, ...] = ("response_id", "position")) -> DataFrame:
    """The five flat fields as text: strings exactly as sent, numbers and booleans as their
    JSON text, JSON null as NULL."""
    mapping = {FIELD_OF_PATH[p]: f"record.{p}" for p in REQUIRED_PATHS}
    return nested.project_nested(records, mapping, keep=keep)


def valid_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    recs = with_validation(explode_records(responses, keep))
    return recs.where(F.col("valid"))


def serialize_fields(flat: DataFrame) -> DataFrame:
    """Each flat record as a JSON object text with all five keys, NULL as JSON null."""
    return flat.select(
        "response_id", "position", to_json_keep_nulls(*[F.col(c) for c in FLAT_FIELDS]).alias("json")
    )


def users_by_uuid(responses: DataFrame) -> DataFrame:
    """One row per distinct login.uuid (a JSON string) among valid records: fields, age and
    first_seen from the record of the earliest response (requested_at, response_id, position),
    and fetches = records carrying the uuid. One aggregation; the earliest record is a
    min(struct) so no sort or window is needed."""
    recs = valid_records(responses, keep=("requested_at",))
    rec = F.col("record")
    keyed = recs.select(
        string_at(rec, "$.login.uuid").alias("uuid"),
        F.struct(
            F.col("requested_at"), F.col("response_id"), F.col("position"),
            *[text_at(rec, f"$.{p}").alias(FIELD_OF_PATH[p]) for p in REQUIRED_PATHS],
            int_at(rec, "$.dob.age").alias("age"),
        ).alias("r"),
    ).where(F.col("uuid").isNotNull())
    agg = keyed.groupBy("uuid").agg(F.min("r").alias("r"), F.count(F.lit(1)).alias("fetches"))
    return agg.select(
        "uuid", *[F.col(f"r.{c}").alias(c) for c in FLAT_FIELDS],
        F.col("r.requested_at").alias("first_seen"), "fetches", F.col("r.age").alias("age"),
    )


def users_per_country(users: DataFrame) -> DataFrame:
    return users.groupBy("country").agg(F.count(F.lit(1)).alias("users"))


def age_profile(users: DataFrame) -> DataFrame:
    return users.groupBy("gender").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("age").alias("aged"),
        F.avg("age").alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def status_summary(responses: DataFrame) -> DataFrame:
    """Per status_code (NULL = transport failure): requests, distinct URLs and mean latency.
    Distinct URLs come from a first aggregation per (status, URL), which avoids a
    distinct-aggregate expansion of every row."""
    per_url = responses.groupBy("status_code", "request_url").agg(
        F.count(F.lit(1)).alias("n"), F.sum("elapsed_ms").alias("ms"), F.count("elapsed_ms").alias("m")
    )
    return per_url.groupBy("status_code").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("pages"),
        (F.sum("ms") / F.sum("m")).cast("double").alias("mean_elapsed_ms"),
    )


def unrecovered(responses: DataFrame) -> DataFrame:
    """URLs never answered with a usable response: attempts, last attempt and its status."""
    u = usable(responses.select("response_id", "request_url", "requested_at", "status_code", "body"))
    agg = u.groupBy("request_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("requested_at", "response_id", "status_code")).alias("last"),
        F.max(F.col("usable").cast("int")).alias("any_usable"),
    )
    return agg.where(F.col("any_usable") == 0).select(
        "request_url", "attempts",
        F.col("last.requested_at").alias("last_attempt"),
        F.col("last.status_code").alias("last_status"),
    )
