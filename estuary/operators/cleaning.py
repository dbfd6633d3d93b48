"""Missing values, duplicates and text tidying for whole tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estuary.functions.text import CSV_MISSING_TOKENS, strip_ws, tidy

_FLOATING = (T.DoubleType, T.FloatType)


def missing_flags(df: DataFrame) -> list[tuple[str, Column]]:
    """(column name, "value is missing") for every column, in table order. Missing means NULL,
    or NaN for floating-point columns; empty text and the text 'NaN' are values."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        flag = c.isNull()
        if isinstance(f.dataType, _FLOATING):
            flag = flag | F.isnan(c)
        out.append((f.name, flag))
    return out


def complete_predicate(df: DataFrame) -> Column:
    """True when no column is missing. Written as IS NOT NULL terms so that they reach the
    Parquet scan as pushed filters (``dropna()`` does not push down)."""
    terms = []
    for f in df.schema.fields:
        c = F.col(f.name)
        terms.append(c.isNotNull())
        if isinstance(f.dataType, _FLOATING):
            terms.append(~F.isnan(c))
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating-point column. Idempotent."""
    return df.where(complete_predicate(df))


def with_missing_columns(df: DataFrame, name: str = "missing_columns") -> DataFrame:
    """Adds ``name``: the missing columns of each row in table order (empty when complete)."""
    names = F.array(*[F.when(flag, F.lit(col)) for col, flag in missing_flags(df)])
    return df.withColumn(name, F.array_compact(names))


def quarantine_incomplete(df: DataFrame, key: str) -> DataFrame:
    """(key, missing_columns) for every row that has at least one missing column."""
    tagged = with_missing_columns(df)
    return tagged.where(F.size("missing_columns") > 0).select(key, "missing_columns")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once. One shuffle on all columns
    with map-side pre-aggregation, so repeated rows collapse before they travel."""
    return df.dropDuplicates()


def normalize_text(df: DataFrame, columns: Iterable[str] | None = None,
                   tokens: Iterable[str] = CSV_MISSING_TOKENS) -> DataFrame:
    """Missing-value tokens -> NULL, then strip surrounding white space, in the given text
    columns (all string columns by default). Row count and order of columns are unchanged."""
    cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    toks = list(tokens)
    return df.select(*[tidy(F.col(c), toks).alias(c) if c in cols else F.col(c) for c in df.columns])


def strip_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by itself stripped of surrounding white space."""
    return df.withColumn(column, strip_ws(F.col(column)))


def filter_equals_ci(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` as a whole value when case is ignored."""
    return df.where(F.lower(F.col(column)) == F.lower(F.lit(value)))
