"""JSON Lines read into Variant, so absent keys stay distinguishable from JSON nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jsonl_variant(spark: SparkSession, path: str, column: str = "v") -> DataFrame:
    """One Variant per line. A line that is not valid JSON fails the read (FAILFAST)."""
    return (
        spark.read.option("singleVariantColumn", column)
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Typed read with an explicit schema: no inference pass, malformed lines fail the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Records landed by :func:`estuary.sinks.jsonl.land_records`: response_id, position and
    the record itself as Variant."""
    v = read_jsonl_variant(spark, path)
    return v.select(
        F.variant_get("v", "$.response_id", "bigint").alias("response_id"),
        F.variant_get("v", "$.position", "int").alias("position"),
        F.try_variant_get("v", "$.record", "variant").alias("record"),
    )
