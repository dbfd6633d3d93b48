"""The export pipelines: cleaned records to CSV, county contacts to XML, API responses through
landed JSON Lines to CSV, and the write/read round trips of each sink.

Each pipeline writes every output once and returns what it wrote, read back, so the caller's
next action starts from files rather than recomputing the plan. Counts and column profiles
are gathered with ``DataFrame.observe`` during the writes, not by extra passes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estuary.functions.json import text_at, to_json_keep_nulls
from estuary.functions.text import CSV_MISSING_TOKENS, WHITESPACE_SQL
from estuary.operators import cleaning, contacts, nested, profiling, users
from estuary.plans.records import COMPLETE_RECORDS_SQL
from estuary.plans.users import USER_RECORDS_SQL, VALID_RECORDS_SQL
from estuary.runtime import job_dir, one_row
from estuary.sinks.csv import read_csv, read_large_csv, write_csv
from estuary.sinks.files import data_files, exists
from estuary.sinks.jsonl import land_records, write_jsonl
from estuary.sinks.xml import read_xml, write_xml, write_xml_by_key
from estuary.sources.csv import CONTACT_COLUMNS, read_text_csv, text_schema
from estuary.sources.http import fetch_pages
from estuary.sources.jsonl import read_jsonl, read_landed_records
from estuary.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

USER_FIELDS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in users.FLAT_FIELDS])


def _show(label: str, df: DataFrame, n: int = 5) -> None:
    rows = df.limit(n).collect()
    log.info("%s (%d shown)\n%s", label, len(rows), "\n".join(str(r) for r in rows))


# Clean: Parquet -> drop incomplete rows -> count and profile -> CSV.

def clean_parquet_to_csv(spark: SparkSession, src: str, dst: str, single_file: bool = False) -> DataFrame:
    """Read Parquet at ``src``, show five rows, drop incomplete rows, write the complete ones as
    CSV with a header to ``dst`` (replacing earlier output) and report their count and
    per-column profile.

    One scan feeds the write; the count and profile are observed on that same pass. Returns
    the complete rows read back from the CSV (lossless, so values are unchanged)."""
    records = spark.read.parquet(src)
    _show("input records", records)
    complete = cleaning.drop_incomplete(records)
    aggs, _ = profiling.profile_aggregates(complete)
    obs = Observation("clean_profile")
    rows = write_csv(complete.observe(obs, *aggs), dst, lossless=True, single_file=single_file)
    profile = profiling.describe_from_metrics(spark, complete, obs.get)
    log.info("complete rows: %d", rows)
    _show("profile of complete rows", profile, n=len(complete.columns))
    return read_csv(spark, dst, records.schema)


def clean_records_to_csv(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """The cleaning job over the ``transform_records`` table of a tables folder."""
    out_dir = out_dir or job_dir(spark, "clean_records_to_csv")
    return clean_parquet_to_csv(spark, table_path(tables_dir, "transform_records"), out_dir, single_file)


# Extract: contact CSV -> strip county -> case-insensitive filter -> dedupe -> XML.

def export_county_contacts(rows: DataFrame, county: str, out_dir: str, single_file: bool = True) -> int:
    """The export step shared by both inputs: ``rows`` are contact rows as text, as read from
    the CSV without token mapping. Returns the number of record elements written."""
    result = contacts.extract_county(rows, county)
    written = write_xml(result, out_dir, root="records", row="record", single_file=single_file)
    log.info("rows written: %d", written)
    return written


def extract_county_contacts_csv_to_xml(
    spark: SparkSession, csv_path: str, out_dir: str, county: str = "dallas", single_file: bool = True
) -> DataFrame:
    """The export from a headed contact CSV file or folder (read as text, quoted fields may span
    lines). Returns the written rows parsed back."""
    rows = read_text_csv(spark, csv_path, CONTACT_COLUMNS, na_tokens=())
    export_county_contacts(rows, county, out_dir, single_file)
    return read_xml(spark, out_dir, text_schema(CONTACT_COLUMNS))


def _county_export(spark, tables_dir, county, out_dir, single_file) -> tuple[int, str]:
    out_dir = out_dir or job_dir(spark, "extract_county_contacts_to_xml")
    rows = read_table(spark, tables_dir, "contact_rows")
    return export_county_contacts(rows, county, out_dir, single_file), out_dir


def extract_county_contacts_to_xml(
    spark: SparkSession,
    tables_dir: str,
    county: str = "dallas",
    out_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Contacts of one county as an XML document: missing tokens -> NULL, county stripped and
    matched ignoring case, exact duplicates removed, written as <records><record>..., and
    the number of rows written reported. Returns the written rows parsed back."""
    _, out_dir = _county_export(spark, tables_dir, county, out_dir, single_file)
    return read_xml(spark, out_dir, text_schema(CONTACT_COLUMNS))


def export_contacts_by_county(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The export of every county at once, from a headed contact CSV file or folder: XML documents
    under ``out_dir/xml/county_key=<county>``, and the rows written for each county under
    ``out_dir/report``. Both replace earlier output, so no county of an earlier run is left.

    Returns the exported rows with their county_key. Contacts without a county have a NULL key and an
    output too. In the documents an empty element stands for NULL, and for a county that was blank."""
    rows = read_text_csv(spark, csv_path, CONTACT_COLUMNS)
    exported = contacts.keyed_by_county(rows).checkpoint()
    write_xml_by_key(exported, f"{out_dir}/xml", "county_key")
    report = exported.groupBy("county_key").agg(F.count(F.lit(1)).alias("rows_written"))
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return exported


def rows_written_report(spark: SparkSession, tables_dir: str, county: str = "dallas") -> DataFrame:
    """The contact export's row count, measured on the write itself."""
    written, _ = _county_export(spark, tables_dir, county, None, True)
    return one_row(spark, "rows_written bigint", (written,))


def write_contacts_xml(spark: SparkSession, tables_dir: str, county: str = "dallas") -> DataFrame:
    """The county contacts written as XML in parallel part files (each a full document) and
    parsed back; NULL reads back as ''."""
    _, out_dir = _county_export(spark, tables_dir, county, None, False)
    return read_xml(spark, out_dir, text_schema(CONTACT_COLUMNS), null_as_empty=True)


# Ingest: API responses -> landed raw records -> validated, flattened records -> CSV.

def land_user_records(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Land the raw side of the ingest of the ``api_responses`` table under ``out_dir``."""
    return land_responses(read_table(spark, tables_dir, "api_responses"), out_dir)


def land_responses(responses: DataFrame, out_dir: str) -> dict:
    """Land the raw side of the ingest under ``out_dir``: ``responses`` (status and error of
    every request; a narrow projection that never reads the bodies) and ``raw`` (every record
    of every status-200 response whose body holds a results array, as JSON Lines; the only
    pass that parses bodies)."""
    responses.select("response_id", "request_url", "requested_at", "status_code", "error").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/responses")
    landed = land_records(users.explode_records(responses), f"{out_dir}/raw")
    return {"raw_records": landed}


def validate_landed(spark: SparkSession, out_dir: str, mapping: dict[str, str] | None = None) -> dict:
    """Read the landed raw records once and write, in one pass, ``records/outcome=valid`` (the
    mapped fields as JSON with nulls kept) and ``records/outcome=rejected`` (response_id,
    position, the absent paths and the raw record). ``mapping`` is output name -> required
    path; by default the five user fields."""
    mapping = mapping or users.DEFAULT_MAPPING
    recs = nested.require_fields(read_landed_records(spark, f"{out_dir}/raw"), "record", list(mapping.values()))
    flat = [text_at(F.col("record"), f"$.{path}").alias(name) for name, path in mapping.items()]
    line = F.when(F.col("valid"), to_json_keep_nulls(*flat)).otherwise(
        F.to_json(F.struct("response_id", "position", "missing", "record"))
    )
    obs = Observation("validation")
    (
        recs.select(F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
                    line.alias("value"))
        .observe(obs, F.count_if(F.col("outcome") == "valid").alias("valid"),
                 F.count_if(F.col("outcome") == "rejected").alias("rejected"))
        .write.mode("overwrite").partitionBy("outcome").text(f"{out_dir}/records")
    )
    counts = {k: int(v) for k, v in obs.get.items()}
    log.info("valid records: %d, rejected records: %d", counts["valid"], counts["rejected"])
    return counts


def _cleaned(spark: SparkSession, out_dir: str, names) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    path = f"{out_dir}/records/outcome=valid"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_jsonl(spark, path, schema)


def ingest_responses_to_csv(
    spark: SparkSession, responses: DataFrame, out_dir: str, mapping: dict[str, str] | None = None
) -> DataFrame:
    """Responses (response_id, requested_at, status_code, error, body, request_url) -> raw
    records landed as JSON Lines -> records missing a required path rejected and counted ->
    flat records landed as JSON Lines -> CSV with header. ``mapping`` is output name ->
    required path (default: first_name, last_name, gender, country, email); CSV columns come
    in name order, as a JSON reader that infers the schema would order them. Returns the CSV
    read back."""
    mapping = mapping or users.DEFAULT_MAPPING
    names = sorted(mapping)
    land_responses(responses, out_dir)
    validate_landed(spark, out_dir, mapping)
    cleaned = _cleaned(spark, out_dir, names).select(*names)
    _show("cleaned records", cleaned)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    write_csv(cleaned, f"{out_dir}/csv", lossless=True)
    return read_csv(spark, f"{out_dir}/csv", schema)


def ingest_user_api_to_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingest over the recorded responses of the ``api_responses`` table."""
    out_dir = out_dir or job_dir(spark, "ingest_user_api_to_csv")
    return ingest_responses_to_csv(spark, read_table(spark, tables_dir, "api_responses"), out_dir)


def ingest_pages_to_csv(
    spark: SparkSession,
    requests: DataFrame,
    out_dir: str,
    mapping: dict[str, str] | None = None,
    partitions: int | None = None,
    retries: int = 0,
) -> DataFrame:
    """Fetch a table of page URLs (request_id, request_url) on the executors, land the
    responses once as Parquet (a rerun would fetch other data), then ingest them to CSV.
    Transport failures, 429 and 5xx answers are tried again up to ``retries`` times."""
    fetched = fetch_pages(requests, partitions=partitions, retries=retries).select(
        F.col("request_id").alias("response_id"), "request_url",
        F.col("fetched_at").alias("requested_at"), "status_code", "error", "body",
    )
    fetched.write.mode("overwrite").parquet(f"{out_dir}/fetched")
    return ingest_responses_to_csv(spark, spark.read.parquet(f"{out_dir}/fetched"), out_dir, mapping)


def read_user_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw records and read them back, telling an absent email from a null one."""
    out_dir = out_dir or job_dir(spark, "read_user_jsonl")
    land_user_records(spark, tables_dir, out_dir)
    recs = read_landed_records(spark, f"{out_dir}/raw")
    email = F.try_variant_get("record", "$.email", "variant")
    state = F.when(email.isNull(), F.lit("absent")).when(F.is_variant_null(email), F.lit("null")).otherwise(
        F.lit("value")
    )
    return recs.select(
        "response_id", "position", state.alias("email_state"),
        text_at(F.col("record"), "$.email").alias("email"),
        text_at(F.col("record"), "$.gender").alias("gender"),
        text_at(F.col("record"), "$.name.first").alias("first_name"),
        text_at(F.col("record"), "$.location.country").alias("country"),
    )


def write_users_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid user records written as JSON Lines with all five keys on every line, read back."""
    out_dir = out_dir or job_dir(spark, "write_users_jsonl")
    flat = users.project_fields(users.valid_records(read_table(spark, tables_dir, "api_responses")), keep=())
    write_jsonl(flat, out_dir)
    return read_jsonl(spark, out_dir, USER_FIELDS_SCHEMA)


# Round trips of the CSV sink.

def write_records_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete records written as lossless CSV in parallel part files and read back."""
    out_dir = out_dir or job_dir(spark, "write_records_csv_roundtrip")
    records = read_table(spark, tables_dir, "transform_records")
    write_csv(cleaning.drop_incomplete(records), out_dir, lossless=True)
    return read_csv(spark, out_dir, records.schema)


def write_single_file_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete records written as exactly one CSV file; returns (data_files, rows_read)."""
    out_dir = out_dir or job_dir(spark, "write_single_file_csv")
    records = read_table(spark, tables_dir, "transform_records")
    # The one task that writes may as well read the table: as Parquet it is smaller than as shuffled rows.
    write_csv(cleaning.drop_incomplete(records).coalesce(1), out_dir, lossless=True)
    files = len(data_files(spark, out_dir))
    rows_read = read_large_csv(spark, out_dir, records.schema).count()
    return one_row(spark, "data_files int, rows_read bigint", (files, rows_read))


def overwrite_output_rerun(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two runs into one path (parents created): all records, then the complete ones. Only
    the second run's rows remain; returns the row counts read back after each run."""
    base = out_dir or job_dir(spark, "overwrite_output_rerun")
    path = f"{base}/exports/records"
    records = read_table(spark, tables_dir, "transform_records")
    write_csv(records, path, lossless=True)
    after_first = read_csv(spark, path, records.schema).count()
    write_csv(cleaning.drop_incomplete(records), path, lossless=True)
    after_second = read_csv(spark, path, records.schema).count()
    return one_row(spark, "rows_after_first bigint, rows_after_second bigint", (after_first, after_second))


# Reference SQL (DuckDB) stating what the pipelines above return.

def _token_null_sql(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_MISSING_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


_COUNTY_TIDY_COLUMNS = ", ".join(
    f"trim({_token_null_sql(c)}, {WHITESPACE_SQL}) AS {c}" if c == "county" else f"{_token_null_sql(c)} AS {c}"
    for c in CONTACT_COLUMNS
)

COUNTY_EXPORT_SQL = (
    f"SELECT DISTINCT * FROM (SELECT {_COUNTY_TIDY_COLUMNS} FROM contact_rows) WHERE lower(county) = 'dallas'"
)

COUNTY_EXPORT_PARSED_SQL = (
    "SELECT " + ", ".join(f"coalesce({c}, '') AS {c}" for c in CONTACT_COLUMNS) + f" FROM ({COUNTY_EXPORT_SQL})"
)

_MISSING_COUNTIES = ", ".join(f"'{token}'" for token in sorted({t.lower() for t in CSV_MISSING_TOKENS}))

COUNTY_EXPORTS_SQL = f"""
SELECT DISTINCT CASE WHEN lower(county) NOT IN ({_MISSING_COUNTIES}) THEN lower(county) END AS county_key, *
FROM (SELECT {_COUNTY_TIDY_COLUMNS} FROM contact_rows)
"""

ROWS_WRITTEN_SQL = f"SELECT count(*) AS rows_written FROM ({COUNTY_EXPORT_SQL})"

_FLAT = (("name.first", "first_name"), ("name.last", "last_name"), ("gender", "gender"),
         ("location.country", "country"), ("email", "email"))

CLEANED_USERS_CSV_SQL = "SELECT " + ", ".join(
    f"json_extract_string(record, '$.{p}') AS {f}" for p, f in sorted(_FLAT, key=lambda x: x[1])
) + f" FROM ({VALID_RECORDS_SQL})"

CLEANED_USERS_JSONL_SQL = "SELECT " + ", ".join(
    f"json_extract_string(record, '$.{p}') AS {f}" for p, f in _FLAT
) + f" FROM ({VALID_RECORDS_SQL})"

LANDED_RECORDS_SQL = f"""
SELECT response_id, position,
       CASE WHEN json_extract(record, '$.email') IS NULL THEN 'absent'
            WHEN json_type(record, '$.email') = 'NULL' THEN 'null' ELSE 'value' END AS email_state,
       json_extract_string(record, '$.email') AS email,
       json_extract_string(record, '$.gender') AS gender,
       json_extract_string(record, '$.name.first') AS first_name,
       json_extract_string(record, '$.location.country') AS country
FROM ({USER_RECORDS_SQL})
"""

SINGLE_FILE_SQL = f"SELECT 1 AS data_files, count(*) AS rows_read FROM ({COMPLETE_RECORDS_SQL})"

RERUN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM transform_records) AS rows_after_first,
       (SELECT count(*) FROM ({COMPLETE_RECORDS_SQL})) AS rows_after_second
"""
