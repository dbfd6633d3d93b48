"""How far the vocabulary of each source is from that of the other sources of its language.

Every document becomes a sparse vector of exact term counts, as a count vectorizer builds it. Tasks
sum the vectors by language and source, and only these sums move; then each language keeps the terms
that enough of its documents use, however many there are. The vocabulary is never in one place.

Sources are compared in blocks of sources and terms. A term that neither of two sources uses adds
the same for every such term, and is only counted. Shares are smoothed (every term has two
occurrences more than counted) and held as whole billionths, so results don't depend on the order of
additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import broadcast_if_small, col, in_portions, told_apart
from estuary.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Byte by byte of UTF-8: letters in lower case and non-ASCII characters stay, the rest are blanks.
TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)
# Sources and terms that one task compares at once: two matrices of 16 MB.
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 1 << 16

EXACT = "decimal(38,0)"


def document_vectors(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of these texts, and their counts as (document, term, count), by number."""
    split = pc.ascii_split_whitespace(pa.array([t.translate(TERM_BYTES) for t in texts], pa.large_string()))
    lengths = pc.list_value_length(split).to_numpy()
    words = pc.list_flatten(split).dictionary_encode()
    terms = words.dictionary
    cells = np.repeat(np.arange(len(texts)), lengths) * len(terms) + words.indices.to_numpy()
    # White space at the ends of a text leaves empty terms there.
    blank = pc.index(terms, pa.scalar("", terms.type)).as_py()
    cells, counts = np.unique(cells[words.indices.to_numpy() != blank], return_counts=True)
    return terms, cells // max(len(terms), 1), cells % max(len(terms), 1), counts


def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, documents, count) of each portion: its documents' vectors by source."""
    for batch in in_portions(batches, "text"):
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
        number: dict[tuple, int] = {}
        group = np.array([number.setdefault((g["lang"], g["source"]), len(number)) for g in groups], dtype="int64")
        terms, document, term, count = document_vectors(batch["text"].to_pylist())
        if not len(count):
            continue
        cells, at = np.unique(group[document] * len(terms) + term, return_inverse=True)
        names = list(number)
        of = cells // len(terms)
        yield pa.record_batch({
            "lang": pa.array([n[0] for n in names], pa.string()).take(pa.array(of)),
            "source": pa.array([n[1] for n in names], pa.string()).take(pa.array(of)),
            "term": terms.take(pa.array(cells % len(terms))).cast(pa.string()),
            "documents": np.bincount(at),
            "count": np.bincount(at, weights=count).astype("int64"),
        })


def source_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, count) of the terms that enough documents of the language use."""
    everywhere = Window.partitionBy("lang", "term")
    return (
        texts.mapInArrow(sum_vectors, "lang string, source string, term string, documents long, count long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
        .withColumn("documents", F.sum("documents").over(everywhere))
        .where(F.col("documents") >= MIN_DOCUMENTS)
        .drop("documents")
    )


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term in billionths, one added so that none is zero."""
    of = (total + 2 * n_terms).cast(EXACT)
    return 1 + F.call_function("div", F.lit(10**9).cast(EXACT) * (count + 2).cast(EXACT), of).cast("long")


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_blocks(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences of two blocks' sources over a block of terms, summed for each pair."""
    first, second = key[1].as_py(), key[2].as_py()
    names = sources["source"].to_pylist()
    blocks = np.array(sources["block"].to_numpy())
    words = counts["term"].combine_chunks().dictionary_encode()
    terms, at = words.dictionary, words.indices.to_numpy()
    shares = np.repeat(sources["unused"].to_numpy()[:, None], len(terms), axis=1)
    place = {name: i for i, name in enumerate(names)}
    rows = np.array([place[s] for s in counts["source"].to_pylist()], dtype=int)
    shares[rows, at] = counts["share"].to_numpy()
    a_side, b_side = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
    found = {"a": [], "b": [], "value": []}
    for i in a_side:
        others = b_side[b_side > i] if first == second else b_side
        if len(others):
            apart, both = shares[others] - shares[i], shares[others] + shares[i]
            found["a"] += [names[i]] * len(others)
            found["b"] += [names[j] for j in others]
            found["value"].append((apart * apart // both).sum(axis=1))
    values = np.concatenate([np.empty(0, "int64"), *found["value"]])
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(values), pa.string()),
        "a": pa.array(found["a"], pa.string()),
        "b": pa.array(found["b"], pa.string()),
        "value": values,
        "n_compared": np.full(len(values), len(terms), "int64"),
    })


def source_pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways round.

    ``sources`` (lang, source, n_terms, unused) has each source's share of a term that it doesn't
    use, ``shares`` (lang, source, term, share) those of the others."""
    n_sources, n_terms = sources.groupBy("lang").agg(F.count("*").alias("n"), F.max("n_terms").alias("v")).agg(
        F.max("n"), F.max("v")
    ).first()
    n_blocks, n_parts = -(-(n_sources or 1) // SOURCES_PER_BLOCK), -(-(n_terms or 1) // TERMS_PER_BLOCK)
    block = F.pmod(F.xxhash64("source"), F.lit(n_blocks)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def met(rows: DataFrame) -> DataFrame:
        """Each row once for every block that its own is compared with."""
        return (
            rows.withColumn("block", block)
            .withColumn("other", each)
            .withColumn("first", F.least("block", "other"))
            .withColumn("second", F.greatest("block", "other"))
            .drop("other")
        )

    keys = ["lang", "first", "second", "part"]
    counted = met(shares.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(n_parts)).cast("int")))
    everyone = met(sources).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    compared = (
        counted.groupBy(*keys)
        .cogroup(told_apart(everyone).groupBy(*keys))
        .applyInArrow(compare_blocks, "lang string, a string, b string, value long, n_compared long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"), F.sum("n_compared").alias("n_compared"))
    )
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    compared = compared.select("lang", both_ways.alias("pair"), "value", "n_compared").select(
        "lang", F.col("pair.a").alias("source"), F.col("pair.b").alias("item"), "value", "n_compared"
    )
    others = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("unused_there"))
    rest = F.col("n_terms") - F.coalesce("n_compared", F.lit(0))
    return (
        sources.join(others, "lang")
        .where(F.col("source") != F.col("item"))
        .join(compared, ["lang", "source", "item"], "left")
        .select(
            "lang",
            "source",
            "item",
            F.when(F.col("n_terms") == 0, F.lit(0).cast("long"))
            .otherwise(F.coalesce("value", F.lit(0)) + rest * difference(F.col("unused"), F.col("unused_there")))
            .alias("value"),
        )
    )


def telling_terms(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) of the terms that a source uses more than its language does."""
    everywhere = Window.partitionBy("lang", "term")
    totals = sources.groupBy("lang").agg(F.sum("total").alias("total_there"))
    usual = share(F.sum("count").over(everywhere), F.col("total_there"), F.col("n_terms"))
    return (
        shares.join(broadcast_if_small(totals), "lang")
        .withColumn("usual", usual)
        .where(F.col("share") > F.col("usual"))
        .select("lang", "source", F.col("term").alias("item"), difference(F.col("share"), F.col("usual")).alias("value"))
    )


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """(lang, source, part, item, value, rank): for every source of a language, part ``pair`` ranks
    all other sources by how much their use of terms differs, and part ``term`` the ten terms that
    set the source apart from the whole language.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; those in fewer than ten
    documents of the language don't count. Null texts, languages and sources read as empty text. A
    source without any term takes part with nothing but smoothed shares; where a language keeps no
    term, all values are 0. Repeated rows count each time. No rows give no rows."""

    def named(name: str) -> Column:
        return F.coalesce(col(name).cast("string"), F.lit(""))

    texts = docs.select(
        named(lang_col).alias("lang"), named(source_col).alias("source"), named(text_col).cast("binary").alias("text")
    )
    counts = source_counts(texts).checkpoint()
    n_terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    sources = (
        texts.select("lang", "source")
        .distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(n_terms, "lang", "left")
        .fillna(0, ["total", "n_terms"])
        .withColumn(
            "unused",
            F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(1),
        )
        .checkpoint()
    )
    shares = counts.join(broadcast_if_small(sources.drop("unused")), ["lang", "source"]).withColumn(
        "share", share(F.col("count"), F.col("total"), F.col("n_terms"))
    )

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select(
            "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
        )

    pairs = source_pairs(shares.select("lang", "source", "term", "share"), sources.drop("total"))
    telling = ranked(telling_terms(shares, sources), "term").where(F.col("rank") <= TOP_TERMS)
    return ranked(pairs, "pair").unionByName(telling)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of every source of ``documents``."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
