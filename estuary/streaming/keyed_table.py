"""A keyed table fed one micro-batch at a time, resolved to the newest row per key on read.

Each batch is written to its own folder ``batch_id=<n>`` in overwrite mode, so a batch that
is replayed after a restart replaces its earlier attempt instead of adding to it. Reading
takes, per key, the row with the greatest ``order`` values (merge on read), so the content
does not depend on how the stream was cut into batches or how often it was restarted.

Every batch holds at most one row per key (writers reduce per key first), so a read that
covers a single folder (only a snapshot, or only one batch) returns it without merging.

Every ``snapshot_every`` batches the resolved table is written as a snapshot
``<path>__snapshots/upto=<n>``; a read then starts from the latest snapshot and merges only
the batches after it (a partition filter on batch_id), so reads stay proportional to the live
keys rather than to the whole history. Snapshots are rewritten, never appended, when a batch
is replayed.

Only finished folders are read (Spark marks them with ``_SUCCESS``), so a reader beside the
stream never sees half a snapshot. When a snapshot is done, the batches that the one before it
covers, and older snapshots, are removed if this run wrote them: whoever began to read since
that earlier snapshot needs none of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estuary.sinks.files import exists, remove_folder, subfolders


class KeyedTable:
    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        schema: str | T.StructType,
        snapshot_every: int = 50,
    ):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}__snapshots"
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema
        self.snapshot_every = snapshot_every
        self._written: set[tuple[str, int]] = set()

    def _struct(self, spark: SparkSession) -> T.StructType:
        if isinstance(self.schema, T.StructType):
            return self.schema
        return spark.createDataFrame([], self.schema).schema

    def _with_batch_id(self, spark: SparkSession) -> T.StructType:
        return T.StructType(self._struct(spark).fields + [T.StructField("batch_id", T.LongType())])

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        self._written.add((f"{self.path}/batch_id=", batch_id))
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot(df.sparkSession, batch_id)

    def _finished(self, spark: SparkSession, prefix: str) -> list[int]:
        """The numbers of the finished folders whose path is ``prefix`` and a number."""
        folder, _, name = prefix.rpartition("/")
        return sorted(
            int(found.removeprefix(name))
            for found in subfolders(spark, folder)
            if found.startswith(name) and exists(spark, f"{folder}/{found}/_SUCCESS")
        )

    def _parts(self, spark: SparkSession, upto: int | None = None) -> tuple[int | None, list[int]]:
        """The latest snapshot before ``upto`` (if any), and the batches after it up to ``upto``."""
        marks = [m for m in self._finished(spark, f"{self.snapshots}/upto=") if upto is None or m < upto]
        base = marks[-1] if marks else None
        batches = self._finished(spark, f"{self.path}/batch_id=")
        return base, [b for b in batches if (base is None or b > base) and (upto is None or b <= upto)]

    def rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The rows to resolve: the latest snapshot before ``upto`` (if any) and the batches
        after it, up to and including ``upto``, each with its batch_id."""
        schema = self._with_batch_id(spark)
        base, batches = self._parts(spark, upto)
        out = spark.createDataFrame([], schema)
        if base is not None:
            out = (
                spark.read.schema(self._struct(spark)).parquet(f"{self.snapshots}/upto={base}")
                .withColumn("batch_id", F.lit(base).cast("bigint"))
            )
        if batches:
            newer = spark.read.schema(schema).option("basePath", self.path).parquet(
                *[f"{self.path}/batch_id={b}" for b in batches]
            )
            out = newer if base is None else out.unionByName(newer)
        return out

    def _resolve(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        cols = [f.name for f in self._struct(spark).fields]
        values = [c for c in cols if c not in self.keys and c not in self.order]
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *values)).alias("r"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"r.{c}") for c in cols])

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key: the one with greatest ``order`` values (which may include
        batch_id). One aggregation, pre-aggregated map-side, no window; none at all when the
        rows come from a single folder."""
        base, newer = self._parts(spark)
        cols = [f.name for f in self._struct(spark).fields]
        if base is not None and not newer:
            return spark.read.schema(self._struct(spark)).parquet(f"{self.snapshots}/upto={base}").select(*cols)
        if base is None and len(newer) == 1:
            return spark.read.schema(self._struct(spark)).parquet(f"{self.path}/batch_id={newer[0]}").select(*cols)
        return self._resolve(spark, self.rows(spark))

    def snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Write the table as of ``batch_id`` (inclusive) as a snapshot."""
        resolved = self._resolve(spark, self.rows(spark, upto=batch_id))
        resolved.write.mode("overwrite").parquet(f"{self.snapshots}/upto={batch_id}")
        before = max((n for prefix, n in self._written if prefix == f"{self.snapshots}/upto="), default=-1)
        self._written.add((f"{self.snapshots}/upto=", batch_id))
        for prefix, number in sorted(self._written):
            if number < before or (number == before and prefix.startswith(f"{self.path}/")):
                remove_folder(spark, f"{prefix}{number}")
                self._written.discard((prefix, number))
