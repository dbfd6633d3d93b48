"""One record per person from rows that name people in more than one way.

Rows are linked by alternative keys: equal values in any one of them make two rows the same person,
and so do chains of such links. The rows of the first key are one node of the link graph from the
start, and a value of another key is only part of the graph if it joins different nodes. So a value
that very many rows share costs a few edges, and most rows never enter the graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estuary.functions.text import CSV_MISSING_TOKENS, null_if_token, strip_ws
from estuary.operators.components import connected_components
from estuary.runtime import fits_broadcast

# What identifies a contact, apart from equality in every column.
CONTACT_KEYS = (("email",), ("first_name", "last_name", "address"))


def key_mark(columns: Sequence[str], name: str) -> Column:
    """A digest of the lower-cased values, NULL if one is missing. ``name`` keeps keys apart."""
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return F.when(known, _digest(columns, name))


def _digest(columns: Sequence[str], name: str) -> Column:
    values = F.to_json(F.struct(*[F.lower(c).alias(c) for c in columns]))
    return F.unhex(F.md5(F.concat(F.lit(f"{name} "), values).cast("binary")))


def with_nodes(rows: DataFrame, keys: Sequence[Sequence[str]], beside: Sequence[str] = ()) -> DataFrame:
    """(row, node, links) and the columns ``beside``, which are no part of the row. ``node`` is equal
    for rows with the same first key, or without one and equal in every column but for case; ``links``
    has the marks of the other keys that the row has."""
    first, *others = keys
    marks = [key_mark(key, f"key {i}") for i, key in enumerate(others, 1)]
    columns = [c for c in rows.columns if c not in beside]
    return rows.select(
        F.struct(*columns).alias("row"),
        F.coalesce(key_mark(first, "key 0"), _digest(columns, "row")).alias("node"),
        (F.array_compact(F.array(*marks)) if marks else F.array().cast("array<binary>")).alias("links"),
        *beside,
    )


def link_edges(nodes: DataFrame) -> DataFrame:
    """(a, b): a node and a key value that it shares with another node. Values that only one node
    has join nothing and are left out."""
    held = nodes.select(F.col("node").alias("a"), F.explode("links").alias("b")).distinct()
    joining = held.groupBy("b").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low <> high")
    return held.join(joining.select("b"), "b", "left_semi").select("a", "b")


def merge_people(rows: DataFrame, keys: Sequence[Sequence[str]] = CONTACT_KEYS) -> DataFrame:
    """One row per person: in each column the person's most frequent value (ties: the first in
    code-point order; NULL if all are missing), and ``source_rows``, how many rows the person had.

    All columns are text. Surrounding white space is removed; values that are then empty or a
    missing-value token count as missing, and link nothing. Rows equal in every column are one
    person, whatever they lack. Case is ignored between rows and kept in values.

    Each distinct row learns its person before it is taken apart into values, as these are many times
    more. They are counted by person and value first, so that neither a person with very many rows
    nor a very common value is gathered in one task."""
    columns = rows.columns
    tidy = rows.select(*[null_if_token(strip_ws(F.col(c)), CSV_MISSING_TOKENS).alias(c) for c in columns])
    distinct = tidy.groupBy(*columns).agg(F.count("*").alias("source_rows"))
    counted = with_nodes(distinct, keys, beside=["source_rows"]).checkpoint()

    # Number 0 stands for the row itself, the columns follow.
    values = F.array(
        F.struct(F.lit(0).alias("number"), F.lit("").alias("value")),
        *[F.struct(F.lit(i).alias("number"), F.col("row")[c].alias("value")) for i, c in enumerate(columns, 1)],
    )
    linked = connected_components(link_edges(counted)).checkpoint()
    by_person = (
        counted.select("row", "node", F.col("source_rows").alias("n"))
        .join(F.broadcast(linked) if fits_broadcast(linked) else linked, "node", "left")
        .select(F.coalesce("root", "node").alias("person"), "n", F.explode(values).alias("of"))
        .where(F.col("of.value").isNotNull())
        .groupBy("person", "of.number", "of.value")
        .agg(F.sum("n").alias("n"))
    )

    def chosen(number: int) -> Column:
        """The most frequent value: the least by negative count, then by text."""
        return F.min(F.when(F.col("number") == number, F.struct(-F.col("n"), "value")))["value"]

    best = by_person.groupBy("person").agg(
        F.struct(*[chosen(i).alias(c) for i, c in enumerate(columns, 1)]).alias("best"),
        F.sum(F.when(F.col("number") == 0, F.col("n"))).alias("source_rows"),
    )
    return best.select("best.*", "source_rows")
