"""Jobs over the contact export (text rows as read from the CSV file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estuary.functions.text import (
    COUNTY_MISSING_TOKENS,
    CSV_MISSING_TOKENS,
    TIDY_MISSING_TOKENS,
    WHITESPACE_SQL,
)
from estuary.operators import contacts as ops
from estuary.operators.cleaning import drop_duplicate_rows, normalize_text
from estuary.operators.people import merge_people
from estuary.sources.csv import CONTACT_COLUMNS
from estuary.sources.tables import read_table


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_rows")


def normalize_contact_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text field tidied: missing tokens -> NULL, surrounding white space removed."""
    return normalize_text(_contacts(spark, tables_dir))


def filter_contacts_county_ci(spark: SparkSession, tables_dir: str, name: str = "dallas") -> DataFrame:
    """Rows whose stripped county equals ``name`` ignoring case."""
    return ops.county_contacts(_contacts(spark, tables_dir), name)


def dedupe_contact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows equal in every stored column kept once."""
    return drop_duplicate_rows(_contacts(spark, tables_dir))


def contacts_per_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows per tidied county key."""
    return ops.per_county(_contacts(spark, tables_dir))


def contact_duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and distinct-after-tidying row counts of the export."""
    return ops.duplicate_summary(_contacts(spark, tables_dir))


def merge_duplicate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best record per person, whose rows share an email, or name and address, or everything."""
    return merge_people(_contacts(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.

def _in_list(tokens) -> str:
    return "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in tokens) + ")"


def _tidy_sql(c: str, tokens) -> str:
    return f"trim(CASE WHEN {c} IN {_in_list(tokens)} THEN NULL ELSE {c} END, {WHITESPACE_SQL})"


TIDY_CONTACTS_SQL = "SELECT " + ", ".join(
    f"{_tidy_sql(c, CSV_MISSING_TOKENS)} AS {c}" for c in CONTACT_COLUMNS
) + " FROM contact_rows"

COUNTY_CONTACTS_SQL = "SELECT " + ", ".join(
    f"trim(county, {WHITESPACE_SQL}) AS county" if c == "county" else c for c in CONTACT_COLUMNS
) + f" FROM contact_rows WHERE lower(trim(county, {WHITESPACE_SQL})) = 'dallas'"

DISTINCT_CONTACTS_SQL = "SELECT DISTINCT * FROM contact_rows"

PER_COUNTY_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM contact_rows GROUP BY ALL)
SELECT lower({_tidy_sql('county', COUNTY_MISSING_TOKENS)}) AS county_key,
       sum(n) AS rows, count(*) AS distinct_rows
FROM d GROUP BY 1
"""

DUPLICATE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM contact_rows) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_rows)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_tidy_sql(c, TIDY_MISSING_TOKENS) for c in CONTACT_COLUMNS)}
                              FROM contact_rows)) AS distinct_tidy_rows,
       (SELECT count(*) FROM contact_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_rows))
         AS duplicate_rows
"""
