"""Jobs over the user-API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.operators import users as ops
from estuary.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def parse_api_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response classified: parseable object, results array, record count."""
    return ops.parse_bodies(_responses(spark, tables_dir))


def explode_user_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user record of each successful response, as JSON text."""
    return ops.records_as_json(ops.explode_records(_responses(spark, tables_dir)))


def require_user_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its absent required paths and whether it is valid."""
    recs = ops.with_validation(ops.explode_records(_responses(spark, tables_dir)))
    return recs.select("response_id", "position", "valid", "missing")


def project_user_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records flattened to five text fields."""
    return ops.project_fields(ops.valid_records(_responses(spark, tables_dir)))


def serialize_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened records encoded as JSON objects that keep null fields."""
    return ops.serialize_fields(project_user_fields(spark, tables_dir))


def dedupe_users_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user (login uuid), taken from its earliest fetch."""
    return ops.users_by_uuid(_responses(spark, tables_dir)).drop("age")


def users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid users per country."""
    return ops.users_per_country(ops.users_by_uuid(_responses(spark, tables_dir)))


def api_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct pages and mean latency per HTTP status."""
    return ops.status_summary(_responses(spark, tables_dir))


def unrecovered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages never answered with usable records, to be fetched again."""
    return ops.unrecovered(_responses(spark, tables_dir))


def user_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of distinct valid users per gender."""
    return ops.age_profile(ops.users_by_uuid(_responses(spark, tables_dir))).select(
        "gender", "users", "aged", "mean_age", F.col("min_age").cast("int"), F.col("max_age").cast("int")
    )


# Reference SQL (DuckDB) stating what the jobs above return.

_OBJECT = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
_HAS_RESULTS = (
    "(CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' "
    "THEN coalesce(json_type(body, '$.results') = 'ARRAY', false) ELSE false END) ELSE false END)"
)

BODY_CLASSES_SQL = f"""
SELECT response_id, status_code,
       coalesce({_OBJECT}, false) AS parsed,
       coalesce({_HAS_RESULTS}, false) AS has_results,
       CASE WHEN {_HAS_RESULTS} THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results
FROM api_responses
"""

USER_RECORDS_SQL = f"""
SELECT response_id, requested_at, CAST(p AS INTEGER) AS position,
       json_extract(body, '$.results[' || p || ']') AS record
FROM (SELECT response_id, requested_at, body,
             unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS p
      FROM api_responses WHERE status_code = 200 AND {_HAS_RESULTS})
"""

EXPLODED_RECORDS_SQL = f"SELECT response_id, position, CAST(record AS VARCHAR) AS record FROM ({USER_RECORDS_SQL})"

_PATHS = ("name.first", "name.last", "gender", "location.country", "email")
_FIELDS = ("first_name", "last_name", "gender", "country", "email")

RECORD_CHECKS_SQL = (
    "SELECT response_id, position, len(missing) = 0 AS valid, missing FROM ("
    "SELECT response_id, position, list_filter(["
    + ", ".join(f"CASE WHEN json_extract(record, '$.{p}') IS NULL THEN '{p}' END" for p in _PATHS)
    + f"], lambda x: x IS NOT NULL) AS missing FROM ({USER_RECORDS_SQL}))"
)

VALID_RECORDS_SQL = (
    f"SELECT * FROM ({USER_RECORDS_SQL}) WHERE "
    + " AND ".join(f"json_extract(record, '$.{p}') IS NOT NULL" for p in _PATHS)
)

FLAT_RECORDS_SQL = "SELECT response_id, position, " + ", ".join(
    f"json_extract_string(record, '$.{p}') AS {f}" for p, f in zip(_PATHS, _FIELDS)
) + f" FROM ({VALID_RECORDS_SQL})"

SERIALIZED_RECORDS_SQL = (
    "SELECT response_id, position, CAST(json_object("
    + ", ".join(f"'{f}', {f}" for f in _FIELDS)
    + f") AS VARCHAR) AS json FROM ({FLAT_RECORDS_SQL})"
)

USERS_BY_UUID_SQL = f"""
WITH v AS (SELECT *, json_extract_string(record, '$.login.uuid') AS uuid,
                  CASE WHEN json_type(record, '$.dob.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN CAST(json_extract(record, '$.dob.age') AS INTEGER) END AS age
           FROM ({VALID_RECORDS_SQL}) WHERE json_type(record, '$.login.uuid') = 'VARCHAR'),
f AS (SELECT *, {", ".join(f"json_extract_string(record, '$.{p}') AS {f}" for p, f in zip(_PATHS, _FIELDS))},
             row_number() OVER (PARTITION BY uuid ORDER BY requested_at, response_id, position) AS rn,
             count(*) OVER (PARTITION BY uuid) AS fetches
      FROM v)
SELECT uuid, first_name, last_name, gender, country, email, requested_at AS first_seen, fetches, age
FROM f WHERE rn = 1
"""

DEDUPED_USERS_SQL = f"""
SELECT uuid, first_name, last_name, gender, country, email, first_seen, fetches
FROM ({USERS_BY_UUID_SQL})
"""

USERS_PER_COUNTRY_SQL = f"SELECT country, count(*) AS users FROM ({USERS_BY_UUID_SQL}) GROUP BY country"

AGE_PROFILE_SQL = f"""
SELECT gender, count(*) AS users, count(age) AS aged, avg(age) AS mean_age,
       min(age) AS min_age, max(age) AS max_age
FROM ({USERS_BY_UUID_SQL}) GROUP BY gender
"""

STATUS_SUMMARY_SQL = """
SELECT status_code, count(*) AS requests, count(DISTINCT request_url) AS pages,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM api_responses GROUP BY status_code
"""

UNRECOVERED_SQL = f"""
WITH u AS (SELECT *, coalesce(status_code = 200 AND {_HAS_RESULTS}, false) AS ok FROM api_responses)
SELECT request_url, count(*) AS attempts, max(requested_at) AS last_attempt,
       first(status_code ORDER BY requested_at DESC, response_id DESC) AS last_status
FROM u GROUP BY request_url HAVING NOT bool_or(ok)
"""
