"""Column statistics computed in a single aggregation pass.

Each profile is one global ``agg`` (partial aggregates per task, one small final merge) whose
single wide row is then turned into one row per column with ``inline``. No per-column jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_FLOATING = (T.DoubleType, T.FloatType)

PROFILE_SCHEMA = (
    "column_name string, n bigint, mean double, stddev double, min_num double, max_num double, "
    "min_text string, max_text string"
)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("complete_rows"))


def profile_aggregates(df: DataFrame) -> tuple[list, list]:
    """(aggregate expressions, per-column struct builders) for :func:`describe_columns`. The
    aggregates can also be attached to a write through ``DataFrame.observe``."""
    aggs, rows = [], []
    aggs.append(F.count(F.lit(1)).alias("__n"))
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, _NUMERIC):
            x = c.cast("double")
            aggs += [
                F.avg(x).alias(f"__mean{i}"),
                F.stddev_samp(x).alias(f"__sd{i}"),
                F.min(x).alias(f"__min{i}"),
                F.max(x).alias(f"__max{i}"),
            ]
            rows.append((f.name, "num", i))
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.min(c).alias(f"__min{i}"), F.max(c).alias(f"__max{i}")]
            rows.append((f.name, "text", i))
    return aggs, rows


def profile_structs(rows):
    structs = []
    for name, kind, i in rows:
        if kind == "num":
            vals = [F.col(f"__mean{i}"), F.col(f"__sd{i}"), F.col(f"__min{i}"), F.col(f"__max{i}"),
                    F.lit(None).cast("string"), F.lit(None).cast("string")]
        else:
            none = F.lit(None).cast("double")
            vals = [none, none, none, none, F.col(f"__min{i}"), F.col(f"__max{i}")]
        structs.append(
            F.struct(
                F.lit(name).alias("column_name"), F.col("__n").alias("n"),
                vals[0].alias("mean"), vals[1].alias("stddev"),
                vals[2].alias("min_num"), vals[3].alias("max_num"),
                vals[4].alias("min_text"), vals[5].alias("max_text"),
            )
        )
    return structs


def describe_columns(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric and text column, one row per
    column in table order. Boolean, date and timestamp columns are skipped. Text columns get
    min/max by code point order (case-sensitive, untrimmed) and no mean or stddev. The stddev
    of one row is NULL; with no rows n is 0 and the rest NULL."""
    aggs, rows = profile_aggregates(df)
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*profile_structs(rows))))


def describe_from_metrics(spark, df_schema_source: DataFrame, metrics: dict) -> DataFrame:
    """The :func:`describe_columns` table built from metrics observed during a write."""
    _, rows = profile_aggregates(df_schema_source)
    out = []
    n = int(metrics["__n"])
    for name, kind, i in rows:
        if kind == "num":
            out.append((name, n, metrics[f"__mean{i}"], metrics[f"__sd{i}"],
                        metrics[f"__min{i}"], metrics[f"__max{i}"], None, None))
        else:
            out.append((name, n, None, None, None, None, metrics[f"__min{i}"], metrics[f"__max{i}"]))
    return spark.createDataFrame(out, PROFILE_SCHEMA)


def null_profile(df: DataFrame) -> DataFrame:
    """For every column: rows, NULL count, NaN count (floating columns only) and count of empty
    strings (text columns only; white space is not empty). NaN is not NULL."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__null{i}"))
        nans = F.count_if(F.isnan(c)) if isinstance(f.dataType, _FLOATING) else F.lit(0).cast("bigint")
        empt = F.count_if(c == F.lit("")) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        aggs += [nans.alias(f"__nan{i}"), empt.alias(f"__empty{i}")]
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"), F.col("__rows").alias("rows"),
                F.col(f"__null{i}").alias("nulls"), F.col(f"__nan{i}").alias("nans"),
                F.col(f"__empty{i}").alias("empties"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def preview(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows: by ``order_by`` when given (a top-k per task, no global sort),
    otherwise whichever rows the scan yields first."""
    return df.orderBy(order_by).limit(n) if order_by else df.limit(n)
