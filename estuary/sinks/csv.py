"""CSV output with a header.

Spark's CSV defaults trim values, escape quotes with a backslash and cut timestamps to
milliseconds. ``LOSSLESS`` keeps every value: quotes are doubled (RFC 4180), padding is kept,
timestamps carry microseconds and their offset, an empty string is written as "" and NULL as
an empty field, and read back as such. Such files are read back with ``multiLine`` because values may hold newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOSSLESS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

SPARK_DEFAULTS = {"header": "true"}

# Reading: an unquoted empty field (how NULL was written) maps to this marker and from there
# to NULL, while a quoted empty field stays ''. Spark's default would read both as NULL.
_NULL_MARKER = "\u0000"


def write_csv(
    df: DataFrame,
    path: str,
    lossless: bool = True,
    single_file: bool = False,
) -> int:
    """Write ``df`` as CSV with a header, replacing earlier output; returns rows written.

    Parallel part files by default. ``single_file`` funnels the rows through one task after all
    upstream work has run in parallel, for consumers that need exactly one file.
    """
    obs = Observation("csv_rows")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**(LOSSLESS if lossless else SPARK_DEFAULTS)).csv(path)
    return int(obs.get["rows"])


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str, lossless: bool = True
) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with an explicit schema."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if lossless:
        reader = reader.options(**LOSSLESS).option("multiLine", "true").option("nullValue", _NULL_MARKER)
    else:
        reader = reader.option("header", "true")
    return reader.csv(path)


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read lossless CSV written by :func:`write_csv` like :func:`read_csv`, but each file by many tasks.

    Values may hold line breaks, so a line needn't be a row. Quotes tell: a row begins at each line with an
    even number of them before it. They are counted for each block of a file first, so that every block
    can be put together on its own; only a row that crosses the end of a block is joined from its parts."""
    lines = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            "value",
            (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
        )
    )
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes")).select(
        "file", "block", F.coalesce(F.sum("quotes").over(earlier_blocks), F.lit(0)).alias("quotes_before")
    )
    in_block = Window.partitionBy("file", "block").orderBy("at")
    inside = (F.col("quotes_before") + F.sum("quotes").over(in_block) - F.col("quotes")) % 2 == 1
    parts = (
        lines.join(F.broadcast(blocks), ["file", "block"])
        .withColumn("begins", F.when(~inside, F.col("at")))
        .withColumn("row", F.last("begins", ignorenulls=True).over(in_block))
        .withColumn("header", (F.col("block") == 0) & F.col("row").eqNullSafe(F.first("at").over(in_block)))
        .groupBy("file", "block", "row", "header")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("lines"), F.sum("quotes").alias("quotes"))
        .withColumn("text", F.array_join("lines.value", "\n"))
    )
    whole = F.col("row").isNotNull() & (F.col("quotes") % 2 == 0)
    # What is left are the first and the last part of a block at most.
    in_file = Window.partitionBy("file").orderBy("block", F.col("row").asc_nulls_first())
    crossing = (
        parts.where(~whole)
        .withColumn("number", F.count("row").over(in_file))
        .groupBy("file", "number")
        .agg(F.sort_array(F.collect_list(F.struct("block", "text"))).alias("parts"), F.max("header").alias("header"))
        .select("header", F.array_join("parts.text", "\n").alias("text"))
    )
    rows = parts.where(whole).select("header", "text").unionByName(crossing)
    return rows.where(~F.col("header")).select(
        F.from_csv("text", schema.simpleString(), LOSSLESS | {"mode": "FAILFAST", "nullValue": _NULL_MARKER}).alias("row")
    ).select("row.*")
