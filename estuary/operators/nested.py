"""Generic operators for nested records: explode an array inside JSON text, require paths,
and project nested paths to flat named columns.

Records may be JSON text, Variant or structs. Validation works on Variant so that an absent
key (or a parent that is null or not an object) is told apart from a JSON null leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estuary.functions.json import array_at, is_absent, parse_object, text_at


def explode_records(
    df: DataFrame, column: str, path: str = "$.results", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per element of the array at ``path`` in the JSON object text of ``column``:
    the ``keep`` columns, ``position`` (0-based) and ``record`` (VARIANT). Rows whose text is
    not a JSON object, or has no array at ``path``, give nothing; an empty array gives nothing."""
    return df.select(*keep, F.posexplode(array_at(parse_object(F.col(column)), path))).select(
        *keep, F.col("pos").cast("int").alias("position"), F.col("col").alias("record")
    )


def missing_paths(record: Column, paths: Sequence[str]) -> Column:
    """array<string> of the ``paths`` (dotted, e.g. 'name.first') absent from the Variant
    ``record``, in the given order; empty when all are present."""
    return F.array_compact(F.array(*[F.when(is_absent(record, f"$.{p}"), F.lit(p)) for p in paths]))


def require_fields(
    df: DataFrame, column: str, paths: Sequence[str], on_error: str = "split"
) -> DataFrame:
    """Check that every path exists in the Variant ``column``.

    ``on_error="split"`` adds ``missing`` (the absent paths) and ``valid`` so valid and rejected
    rows can be routed to different outputs (together they are all the rows).
    ``on_error="fail"`` returns the rows unchanged but fails the job at the first row that
    lacks a path, as a strict loader would.
    """
    missing = missing_paths(F.col(column), paths)
    if on_error == "fail":
        failed = F.raise_error(F.concat(F.lit("missing required path: "), F.array_join(missing, ", ")))
        return df.where(F.when(F.size(missing) > 0, failed.isNull()).otherwise(F.lit(True)))
    if on_error != "split":
        raise ValueError("on_error must be 'split' or 'fail'")
    return df.withColumn("missing", missing).withColumn("valid", F.size("missing") == 0)


def project_nested(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Flat columns ``name = path`` for each entry of ``mapping``.

    On a struct column the path is a dotted column reference (``name.first``); on a Variant
    column named by the first path segment the leaf is read as text (strings exactly, numbers
    and booleans as their JSON text, JSON null as NULL)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, path in mapping.items():
        root, _, rest = path.partition(".")
        if isinstance(types.get(root), T.VariantType):
            cols.append(text_at(F.col(root), f"$.{rest}" if rest else "$").alias(name))
        else:
            cols.append(F.col(path).alias(name))
    return df.select(*keep, *cols)
