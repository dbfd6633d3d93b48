"""CSV input read as text, with missing-value tokens mapped to NULL.

Nothing is inferred: inference would turn ZIP 07030 into 7030 and cost a second pass over the
file. Quoted fields may span lines; that needs ``multiLine``, which reads each file in one task,
so input should arrive as many files rather than one large one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estuary.functions.text import CSV_MISSING_TOKENS, null_if_token

CONTACT_COLUMNS = (
    "first_name", "last_name", "company_name", "address", "city", "county",
    "state", "zip", "phone1", "phone2", "email", "web",
)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    na_tokens: Iterable[str] = CSV_MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed RFC 4180 CSV (quotes doubled inside quoted fields) as text columns.

    Padding, case, quotes and embedded newlines are kept; an empty field and any whole value in
    ``na_tokens`` become NULL.
    """
    raw = (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    tokens = list(na_tokens)
    return raw.select(*[null_if_token(F.col(c), tokens).alias(c) for c in columns])


def map_missing_tokens(df: DataFrame, na_tokens: Iterable[str] = CSV_MISSING_TOKENS) -> DataFrame:
    """Apply the reader's token mapping to text rows that were loaded some other way."""
    tokens = list(na_tokens)
    return df.select(
        *[
            null_if_token(F.col(f.name), tokens).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    na_tokens: Iterable[str] = CSV_MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed CSV into ``schema``: fields are read as text, missing tokens become NULL,
    then each column is converted with ``try_cast`` (a value that does not convert becomes
    NULL instead of failing the job or turning the column into text)."""
    struct = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    text = read_text_csv(spark, path, [f.name for f in struct.fields], na_tokens, multiline)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in struct.fields])
