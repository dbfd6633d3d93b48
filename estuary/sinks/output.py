"""Format-independent writing: replace earlier output, optionally as one file, and count the
rows on the write itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def rows_written(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote, counted during that write
    (``DataFrame.observe``), not by a second pass over the data."""
    obs = Observation("rows_written")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False, **options) -> int:
    """Write ``df`` to ``path`` in ``fmt``, creating missing parent folders and replacing
    earlier output so a rerun never appends. ``single_file`` writes exactly one data file
    (through one task, after the upstream work ran in parallel). Returns rows written."""

    def write(d: DataFrame) -> None:
        if single_file:
            d = d.repartition(1)
        d.write.mode("overwrite").format(fmt).options(**options).save(path)

    return rows_written(df, write)
