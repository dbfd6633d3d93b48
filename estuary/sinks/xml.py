"""XML output: a root element holding one element per row, a child per column.

Spark writes one document per part file. Two gaps are closed here: a task with no rows leaves
a zero-byte part file, which is not XML, so such files are removed; and a result with no rows
at all gets a document with an empty root.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from estuary.sinks.files import data_files, remove_file

# Characters that XML 1.0 can't carry; U+FFFD stands in for them.
_NOT_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"

# No element name begins with this, so every column is an element and none an attribute.
_ATTRIBUTE_PREFIX = "@"

# What stands before the tags of a row.
_INDENT = "    "

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9._-]*$")


def check_element_names(names) -> None:
    """Raise ValueError unless every name is a valid XML element name."""
    bad = [n for n in names if not _XML_NAME.match(n) or n.lower().startswith("xml")]
    if bad:
        raise ValueError(f"not valid XML element names: {bad}")


def _writer(df: DataFrame, elements: list[str], root: str, row: str) -> DataFrameWriter:
    """A writer of ``df``, ready for XML, with the columns ``elements`` as elements of each row."""
    check_element_names([root, row, *elements])
    texts = {
        name: F.regexp_replace(name, _NOT_XML, "\ufffd")
        for name, kind in df.dtypes
        if kind == "string" and name in elements
    }
    return (
        df.withColumns(texts)
        .write.mode("overwrite")
        .option("rootTag", root)
        .option("rowTag", row)
        .option("nullValue", "")
        .option("attributePrefix", _ATTRIBUTE_PREFIX)
    )


def write_xml_by_key(df: DataFrame, path: str, key: str, root: str = "records", row: str = "record") -> None:
    """Write the rows of each value of ``key`` to a folder of their own, ``path/<key>=<value>``,
    replacing all earlier output, folders of keys that have gone included.

    Every file is a document as :func:`write_xml` writes it, with all columns but the key. A key with few rows
    gets a single one; a key with very many is written by several tasks. The value becomes part of
    a folder's name, so the file system limits its length."""
    elements = [name for name in df.columns if name != key]
    writer = _writer(df.hint("rebalance", key), elements, root, row)
    writer.option("partitionOverwriteMode", "static").partitionBy(key).xml(path)


def write_xml(
    df: DataFrame,
    path: str,
    root: str = "records",
    row: str = "record",
    single_file: bool = False,
) -> int:
    """Write ``df`` as XML documents under ``path``, replacing earlier output; returns rows.

    NULL is written as an empty element. Control characters that XML can't carry are replaced
    with U+FFFD. Every file left in ``path`` is a well-formed document.
    """
    spark = df.sparkSession
    obs = Observation("xml_rows")
    out = df.repartition(1) if single_file else df
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))  # last, as Spark leaves out steps before an empty shuffle
    _writer(out, out.columns, root, row).xml(path)
    rows = int(obs.get["rows"])
    if rows == 0:
        doc = f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}>\n</{root}>'
        spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(path)
    else:
        for file_path, size in data_files(spark, path):
            if size == 0:
                remove_file(spark, file_path)
    return rows


def read_xml(spark, path: str, schema, row: str = "record", null_as_empty: bool = False) -> DataFrame:
    """Parse XML written by :func:`write_xml`, keeping surrounding white space in values.

    An empty element reads as NULL, or as '' with ``null_as_empty``. A document is cut at the ends of
    its rows, which no value can hold, so that many tasks share a large one.
    """
    begin, end = f"<{row}>", f"\n{_INDENT}</{row}>"
    parts = spark.read.option("lineSep", end).text(path)
    at = F.locate(begin, F.col("value"))
    options = {
        "rowTag": row,
        "ignoreSurroundingSpaces": "false",
        "nullValue": "",
        "attributePrefix": _ATTRIBUTE_PREFIX,
        "mode": "FAILFAST",
    }
    record = F.from_xml(F.concat(F.substr("value", at), F.lit(end)), schema, options)
    df = parts.where(at > 0).select(record.alias("row")).select("row.*")
    if null_as_empty:
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])
    return df
