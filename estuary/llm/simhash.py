"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles; small edits flip few of them. Two fingerprints are near when few bits differ. That
distance is a metric, so a vantage point splits fingerprints into those inside a radius and
those outside, and the triangle inequality says which side can't hold anything near a query: at
a distance of more than the bound from the edge, only one side has to be searched.

A tree over a bounded sample deals all fingerprints out to shards, each to its home, and as a
query to every shard whose region comes within the bound. Within a shard the same kind of tree
leads to the few fingerprints that are compared bit by bit. Every near pair meets in the home
of either one, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import col, row_key
from estuary.operators.components import connected_components
from estuary.sources.tables import read_table

HASH_SEED = 42
SAMPLE_ROWS = 16_384  # fingerprints that the dealing tree is built on
SHARD_ROWS = 20_000  # fingerprints at home in a shard, about
LEAF_ROWS = 256  # fingerprints compared with every query that reaches them
BLOCK = 1 << 16  # shingles, or links, that are worked on at a time


def simhash(text: str | None, shingle: int) -> int:
    """The unsigned fingerprint of lower-cased (A-Z) words between ASCII white space; 0 without
    words. Texts shorter than a shingle are one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), HASH_SEED)
                for i in range(at, min(count, at + BLOCK))
            ),
            np.dtype("<u8"),
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


@dataclass(frozen=True)
class VantageTree:
    """Inner nodes as (vantage point, radius, inside, outside), where a child below zero is the
    leaf ~child. Inside are the fingerprints at most ``radius`` bits from the vantage point."""

    nodes: tuple[tuple[int, int, int, int], ...]

    @staticmethod
    def build(points: np.ndarray, leaf_rows: int) -> VantageTree:
        nodes: list[tuple[int, int, int, int]] = []
        leaves = 0
        # (points, parent, side): children get their numbers as they are built.
        todo: list[tuple[np.ndarray, int, int]] = [(points, -1, 0)]
        while todo:
            own, parent, side = todo.pop()
            split = _split(own) if len(own) > leaf_rows else None
            if split is None:
                number, leaves = ~leaves, leaves + 1
            else:
                vantage, radius, inside = split
                number = len(nodes)
                nodes.append((vantage, radius, 0, 0))
                todo += [(own[inside], number, 2), (own[~inside], number, 3)]
            if parent >= 0:
                node = list(nodes[parent])
                node[side] = number
                nodes[parent] = tuple(node)
        return VantageTree(tuple(nodes))

    def route(self, points: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, positions of the points that reach it): each point's own leaf, and with
        ``slack`` also every leaf that may hold something within that many bits of it."""
        todo = [(0 if self.nodes else ~0, np.arange(len(points)))]
        while todo:
            number, own = todo.pop()
            if not len(own):
                continue
            if number < 0:
                yield ~number, own
                continue
            vantage, radius, inside, outside = self.nodes[number]
            distance = np.bitwise_count(points[own] ^ np.uint64(vantage)).astype(int)
            todo.append((inside, own[distance <= radius + slack]))
            todo.append((outside, own[distance > radius - slack]))


def _split(points: np.ndarray) -> tuple[int, int, np.ndarray] | None:
    """Of a few vantage points, the one with the widest spread of distances, and the radius that
    halves the points; None if they are all equally far from each."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)]:
        distance = np.bitwise_count(points ^ vantage).astype(int)
        radius = int(np.median(distance))
        if radius == distance.max():
            radius -= 1
        inside = distance <= radius
        if inside.any() and (best is None or distance.std() > best[0]):
            best = (distance.std(), int(vantage), radius, inside)
    return best and best[1:]


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n points the smallest one it is connected with through links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def shard_links(homes: np.ndarray, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among ``queries`` (which hold ``homes``) that connect all who are within
    ``max_bits`` of a home: at most one for each point, however many pairs there are."""
    points = np.unique(queries)
    tree = VantageTree.build(homes, LEAF_ROWS)
    at_home = {leaf: own for leaf, own in tree.route(homes, 0)}
    home_at = np.searchsorted(points, homes)
    root = np.arange(len(points))
    for leaf, visitors in tree.route(points, max_bits):
        own = at_home.get(leaf)
        if own is None:
            continue
        step = max(1, (1 << 21) // len(own))
        for i in range(0, len(visitors), step):
            at = visitors[i : i + step]
            near = np.bitwise_count(points[at][:, None] ^ homes[own][None, :]) <= max_bits
            q, h = np.nonzero(near)
            a, b = at[q], home_at[own[h]]
            if (other := a != b).any():
                # Links so far (each point to its root) and the new ones, reduced at once.
                a, b = root[a[other]], root[b[other]]
                used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                low = lowest_linked(len(used), place[: len(a)], place[len(a) :])
                joined = np.arange(len(points))
                joined[used] = used[low]
                root = joined[root]
    linked = root != np.arange(len(points))
    return points[linked], points[root[linked]]


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root) for every distinct fingerprint that has another within ``max_bits``
    differing bits, root being the same for all that are linked through such steps."""
    total = fingerprints.count()
    sample = [
        r[0] for r in fingerprints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).collect()
    ]
    shards = max(1, total // SHARD_ROWS)
    points = np.array(sample, np.int64).view(np.uint64)
    tree = VantageTree.build(points, max(2, -(-len(points) // shards)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for slack, home in ((0, True), (max_bits, False)):
                for shard, at in tree.route(own, slack):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), shard, np.int32)),
                         pa.array(own[at].view(np.int64)), pa.array(np.full(len(at), home))],
                        names=["shard", "fingerprint", "home"],
                    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        point = rows["fingerprint"].to_numpy().view(np.uint64)
        a, b = shard_links(point[rows["home"].to_numpy()], point, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = fingerprints.mapInArrow(deal, "shard int, fingerprint bigint, home boolean")
    links = dealt.groupBy("shard").applyInPandas(search, "a bigint, b bigint")
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def near_duplicates(
    docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its ``key`` (id and text hash), ``fingerprint``, ``group``, the
    same value for all documents linked with it, and ``component_id``, the smallest id in the
    group. Texts without words have fingerprint 0 and are linked like any other; a group whose
    ids are all null has a null component_id."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    own = docs.select(
        row_key(id_col, text_col).alias("key"),
        fingerprint(col(text_col).cast("string")).alias("fingerprint"),
    ).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("key.id").alias("first_id")).checkpoint()
    linked = link_fingerprints(distinct.select("fingerprint"), max_bits)
    grouped = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
    )
    lowest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = grouped.select("fingerprint", "group").join(lowest, "group")
    return own.join(groups, "fingerprint").select("key", "fingerprint", "group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, all columns, with one of each group of near duplicates: that with the
    smallest id, and of several such rows one."""
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    stay = (
        found.where(F.col("key.id").eqNullSafe(F.col("component_id")))
        .groupBy("group")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    keyed = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"))
    return keyed.join(stay, "key").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents (three-word shingles) and the groups they form at two or
    fewer differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.select(
        F.col("key.id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
