"""Exact search for the vectors with the highest inner products, by trees over shards of the vectors.

The vectors are dealt into shards of bounded size by their ids. A task builds a k-d tree over its
shard: nodes are halved at the median of their widest component and keep the tight box around their
vectors, so that no vector in a node can score higher than the best corner of its box. A search
opens the most promising node first and ends when no open node can still matter.

Each query is first searched in one shard. The k-th score found there holds for all other shards,
which need only look for something better. Queries are taken in blocks: each meets every shard once,
and neither side is ever held whole.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import col, told_apart
from estuary.sources.tables import read_table

SCALE = 1024
TOP = 10
# A row is a query if this divides its id.
QUERY_STEP = 100
# Vectors in a shard, queries in a block and vectors in a leaf.
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
LEAF_ROWS = 128

FOUND = "query_id long, vec_id long, score long"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest number within."""
    largest = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(query.astype(float)).max(initial=0))
    if largest * vectors.shape[-1] < 2**53:
        return (vectors.astype(float) @ query.astype(float)).astype("int64")
    if largest * vectors.shape[-1] < 2**62:
        return vectors @ query
    exact = vectors.astype(object) @ query.astype(object)
    return np.clip(exact, LOWEST, HIGHEST).astype("int64")


class Tree:
    """Vectors in the order of the leaves. Of each node: where its vectors begin and end, its box,
    and its smallest id, which decides between equal scores. The children of node i are in
    ``children[i]``; a leaf has none."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.spans, self.children, lows, highs, first_ids = [], [], [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, end, parent = waiting.pop()
            node, mine = len(self.spans), order[start:end]
            if parent is not None:
                self.children[parent].append(node)
            low, high = vectors[mine].min(axis=0), vectors[mine].max(axis=0)
            self.spans.append((start, end))
            self.children.append([])
            lows.append(low)
            highs.append(high)
            first_ids.append(int(ids[mine].min()))
            if end - start > LEAF_ROWS:
                middle = (end - start) // 2
                width = high.astype(float) - low.astype(float)
                # Equal vectors have no widest component; they stay in the order of their ids.
                if width.any():
                    order[start:end] = mine[np.argpartition(vectors[mine, width.argmax()], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors, self.first_ids = ids[order], vectors[order], first_ids
        self.lows, self.highs = np.array(lows), np.array(highs)

    def best_corners(self, query: np.ndarray) -> list[int]:
        """For each node the highest product that its box allows."""
        corners = np.where(query > 0, self.highs, self.lows)
        return products(corners, query).tolist()

    def search(self, query: np.ndarray, own_id: int, k: int, floor: int) -> list[tuple[int, int]]:
        """The k best (score, -id), the query's own row apart, of those that score ``floor`` or more."""
        bounds = self.best_corners(query)
        best: list[tuple[int, int]] = []
        open_nodes = [(-bounds[0], self.first_ids[0], 0)]
        while open_nodes:
            bound, first_id, node = heapq.heappop(open_nodes)
            if -bound < floor or (len(best) == k and (-bound, -first_id) < best[0]):
                break
            for child in self.children[node]:
                heapq.heappush(open_nodes, (-bounds[child], self.first_ids[child], child))
            if self.children[node]:
                continue
            start, end = self.spans[node]
            scores = products(self.vectors[start:end], query)
            least = max(floor, best[0][0]) if len(best) == k else floor
            for i in np.flatnonzero(scores >= least):
                if (vec_id := int(self.ids[start + i])) != own_id:
                    entry = (int(scores[i]), -vec_id)
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
        return best


def matrix(column: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    return pa.concat_arrays(column.chunks).flatten().to_numpy().reshape(n_rows, -1)


def searcher(k: int):
    def search_shard(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        """The k best vectors of a shard for each query of a block, or fewer."""
        found: list[tuple[int, int, int]] = []
        if len(vectors) and len(queries):
            tree = Tree(vectors["id"].to_numpy(), matrix(vectors["vector"], len(vectors)))
            wanted = zip(
                queries["id"].to_pylist(), matrix(queries["vector"], len(queries)), queries["floor"].to_pylist(),
                strict=True,
            )
            for query_id, query, floor in wanted:
                found += [(query_id, -i, score) for score, i in tree.search(query, query_id, k, floor)]
        columns = np.array(found, dtype="int64").reshape(-1, 3)
        return pa.table({name: columns[:, i] for i, name in enumerate(("query_id", "vec_id", "score"))})

    return search_shard


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, size, vector) with every component in 1024ths, rounded down. Vectors that are null, empty
    or have a null or non-finite component are left out, and so are null ids. Of rows with the same
    id, that with the smallest vector counts."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    vector = col(vector_col).cast("array<double>")
    return (
        rows.select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
        .select("id", F.size("vector").alias("size"), F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector"))
        .groupBy("id")
        .agg(F.min(F.struct("size", "vector")).alias("of"))
        .select("id", "of.*")
    )


def top_products(
    rows: DataFrame, k: int = TOP, query_step: int = QUERY_STEP, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row whose id ``query_step`` divides, the ``k`` other
    rows with the highest inner products, ties to the smaller id; fewer if there are no more.

    Products are of whole numbers (see ``whole_vectors``, which also says what is left out). Vectors
    are compared with those of their own length only. An empty table gives no rows."""
    vectors = whole_vectors(rows, id_col, vector_col).checkpoint()
    n_shards = max(1, -(-vectors.count() // SHARD_ROWS))
    queries = vectors.where(F.col("id") % query_step == 0)
    n_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n_blocks)).cast("int")
    keys = ["size", "shard", "block"]
    dealt = vectors.select("id", "size", "vector", shard.alias("shard"))

    def searched(sharded: DataFrame, asked: DataFrame) -> DataFrame:
        return sharded.groupBy(*keys).cogroup(told_apart(asked).groupBy(*keys)).applyInArrow(searcher(k), FOUND)

    # Its own shard is where a query is searched first.
    at_home = queries.select("id", "size", "vector", shard.alias("shard"), F.lit(0).alias("block"), F.lit(LOWEST).alias("floor"))
    first = searched(dealt.withColumn("block", F.lit(0)), at_home).checkpoint()
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    elsewhere = (
        queries.join(kth.where(F.col("n") == k), F.col("id") == F.col("query_id"), "left")
        .select(
            "id", "size", "vector", shard.alias("home"), block.alias("block"),
            F.coalesce("score", F.lit(LOWEST)).alias("floor"),
            F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"),
        )
        .where(F.col("shard") != F.col("home"))
    )
    rest = searched(
        dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))), elsewhere.drop("home")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(rest)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches in ``embeddings`` for one row in a hundred."""
    return top_products(read_table(spark, tables_dir, "embeddings"))
