"""Contact rows as exported: text columns with untidy missing values, padding and case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estuary.functions.text import (
    COUNTY_MISSING_TOKENS,
    CSV_MISSING_TOKENS,
    TIDY_MISSING_TOKENS,
    fold_key,
    lower_text,
    tidy,
)
from estuary.operators.cleaning import drop_duplicate_rows, filter_equals_ci, strip_column
from estuary.sources.csv import map_missing_tokens


def county_contacts(rows: DataFrame, county: str, column: str = "county") -> DataFrame:
    """Rows whose stripped ``column`` equals ``county`` ignoring case; the column is returned
    stripped, in its stored case. Other columns are untouched and repeats stay."""
    return filter_equals_ci(strip_column(rows, column), column, county)


def extract_county(rows: DataFrame, county: str, column: str = "county") -> DataFrame:
    """The contact export: missing tokens -> NULL in every column, county stripped, whole-value
    case-insensitive match on ``county``, then exact duplicates removed. The filter runs before
    the dedupe shuffle, so only matching rows travel."""
    return drop_duplicate_rows(county_contacts(map_missing_tokens(rows), county, column))


def keyed_by_county(rows: DataFrame) -> DataFrame:
    """The distinct rows with the county stripped, under a ``county_key`` that ignores case: NULL
    where the county is missing, empty or, in any case, a missing-value token."""
    distinct = drop_duplicate_rows(strip_column(rows, "county"))
    key = lower_text(F.col("county"))
    missing = {token.lower() for token in CSV_MISSING_TOKENS}
    return distinct.select(F.when(~key.isin(sorted(missing)), key).alias("county_key"), "*")


def _distinct_with_counts(rows: DataFrame) -> DataFrame:
    """Distinct rows (NULL equal to NULL) with how often each occurs, pre-aggregated map-side."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))


def per_county(rows: DataFrame, column: str = "county") -> DataFrame:
    """Per tidied county key (missing tokens -> NULL, stripped, lower-cased; NULL is a group):
    input rows and distinct stored rows."""
    distinct = _distinct_with_counts(rows)
    return distinct.groupBy(fold_key(F.col(column), COUNTY_MISSING_TOKENS).alias("county_key")).agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def duplicate_summary(rows: DataFrame) -> DataFrame:
    """rows, distinct stored rows, distinct rows after tidying every column (tokens -> NULL,
    stripped, case kept) and rows - distinct rows. Tidying is applied to the already-distinct
    stored rows, so the second distinct works on the smaller set."""
    cols = rows.columns
    stored = _distinct_with_counts(rows)
    tidied = stored.select(
        *[tidy(F.col(c), TIDY_MISSING_TOKENS).alias(c) for c in cols], "__n"
    )
    by_tidy = tidied.groupBy(*cols).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__k"))
    return by_tidy.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum("__k").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_tidy_rows"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("distinct_rows", F.lit(0).cast("bigint")).alias("distinct_rows"),
        "distinct_tidy_rows",
        (F.coalesce("rows", F.lit(0).cast("bigint")) - F.coalesce("distinct_rows", F.lit(0).cast("bigint"))).alias(
            "duplicate_rows"
        ),
    )
