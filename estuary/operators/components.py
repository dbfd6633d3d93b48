"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the ``a``, ``b`` edges, root being the smallest node that
    it is connected with. A node without an edge to another one doesn't appear.

    Alternating stars: each node first sends its larger neighbours to the smallest node around
    it, then its smaller ones, until every component is a star around its root. A neighbourhood
    is only ever reduced to its minimum, so no node's edges have to fit in one task, and the
    number of rounds grows with the logarithm of the component's size."""
    pairs = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        pairs = (
            pairs.select(F.col("b").alias("a"), F.col("a").alias("far"))
            .join(lowest, "a")
            .select(F.col("far").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (
            pairs.join(lowest, "a")
            .where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.withColumnRenamed("low", "b"))
            .distinct()
            .checkpoint()
        )
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _signature(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    hashed = F.xxhash64("a", "b")
    return tuple(pairs.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.pmod(hashed, F.lit(1 << 31)))).first())
