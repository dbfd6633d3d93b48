"""JSON Lines output that keeps null fields, and the raw landing of API records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_jsonl(df: DataFrame, path: str) -> int:
    """One JSON object per row with every column present (NULL as JSON null); returns rows."""
    obs = Observation("jsonl_rows")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return int(obs.get["rows"])


def land_records(records: DataFrame, path: str) -> int:
    """Land raw records (response_id, position, record VARIANT) as JSON Lines.

    Each line is ``{"position":..,"record":{..},"response_id":..}`` with the record written
    from Variant, so absent keys stay absent and JSON nulls stay null. Returns lines written.
    """
    obs = Observation("landed_rows")
    (
        records.select(F.to_json(F.struct("response_id", "position", "record")).alias("value"))
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .text(path)
    )
    return int(obs.get["rows"])
