"""Benchmark text in documents, found by winnowing.

Every run of k words is hashed. Each window of consecutive hashes keeps its smallest as its
fingerprint; neighbouring windows mostly keep the same one, so a text has few. Equal windows
keep equal fingerprints, wherever they stand: any passage as long as a window that a document
shares with a benchmark item gives a fingerprint in common. Such hits are then extended to the
whole windows around them, which are compared by their own hash.

All of it is DataFrame expressions; only fingerprints that a benchmark item has too leave the
task that read the document, as long as the benchmark's fit a checked broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import broadcast_if_small, col, let, lower_ascii, row_key
from estuary.sources.tables import read_table

# Anything but letters and digits of ASCII in lower case, and characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOW_WORDS = 10
GRAM_WORDS = 5


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), NOT_WORD), "")


def count_words(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, NOT_WORD_ANY_CASE), "")), F.lit(0))


def _each(values: Column, width: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of each run of ``width`` consecutive values. Elements are fetched one by one:
    slicing the array at every place takes several times as long."""
    return F.transform(
        F.sequence(F.lit(0), F.size(values) - width),
        lambda i: combine(*[F.get(values, i + k) for k in range(width)]),
    )


def winnow(hashes: Column, span: int, gram: int = GRAM_WORDS) -> Column:
    """(fingerprint, start, windows) for each stretch of windows of ``span`` words that keep
    the same fingerprint: the first one's word number from 0, and the hash of each window. Null
    if there are fewer words."""
    gram = min(gram, span)
    kept_of = span - gram + 1

    def smallest(grams: Column) -> Column:
        return grams if kept_of == 1 else _each(grams, kept_of, F.least)

    def stretches(kept: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(kept) - 1),
            lambda i: (i == 0) | (F.get(kept, i) != F.get(kept, i - 1)),
        )
        return let(starts, lambda s: F.transform(s, lambda start, at: stretch(kept, s, start, at)))

    def stretch(kept: Column, starts: Column, start: Column, at: Column) -> Column:
        last = F.coalesce(F.get(starts, at + 1), F.size(kept)) - 1
        return F.struct(
            F.get(kept, start).alias("fingerprint"),
            start.alias("start"),
            F.transform(
                F.sequence(start, last),
                lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(span)]),
            ).alias("windows"),
        )

    grams = _each(hashes, gram, F.xxhash64)
    return F.when(
        F.size(hashes) >= span, let(grams, lambda g: let(smallest(g), stretches))
    )


def winnowed(texts: DataFrame, spans: list[int]) -> DataFrame:
    """(key, span, fingerprint, start, windows) of (key, text) rows, for windows of each length."""

    def of_span(hashes: Column, span: int) -> Column:
        return F.transform(
            winnow(hashes, span), lambda s: F.struct(F.lit(span).alias("span"), s.alias("stretch"))
        )

    def all_spans(hashes: Column) -> Column:
        return F.flatten(F.array_compact(F.array(*[of_span(hashes, span) for span in spans])))

    hashes = F.transform(word_list(F.col("text")), lambda w: F.xxhash64(w))
    return texts.select("key", F.explode(let(hashes, all_spans)).alias("w")).select(
        "key", "w.span", "w.stretch.*"
    )


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(item, span, fingerprint, window) of every window of the items. An item with fewer words
    than a window is one window of its own length."""
    items = benchmark.select(
        col(id_col).cast("string").alias("key"), col(text_col).cast("string").alias("text")
    ).withColumn("words", F.least(F.size(word_list(F.col("text"))), F.lit(window))).where("words > 0")
    spans = [r[0] for r in items.select("words").distinct().collect()]  # window + 1 values at most
    if not spans:
        spans = [window]
    return (
        winnowed(items.select(F.struct("key", "words").alias("key"), "text"), sorted(spans))
        .where(F.col("span") == F.col("key.words"))
        .select(F.col("key.key").alias("item"), "span", "fingerprint", F.explode("windows").alias("window"))
        .distinct()
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """One row for each document (by its key) with a benchmark passage: ``starts``, the (start,
    span) of every window found, in words from 0, and ``items``, the ids of the items they are
    from as sorted text. Null and empty texts have no words; items without words match nothing,
    and an item without an id counts as a hit but isn't listed."""
    known = benchmark_windows(benchmark, item_id_col, item_text_col, window).checkpoint()
    spans = [r[0] for r in known.select("span").distinct().collect()] or [window]
    texts = docs.select(row_key(id_col, text_col).alias("key"), col(text_col).cast("string").alias("text"))
    prints = known.select("span", "fingerprint").distinct()
    hits = (
        winnowed(texts, sorted(spans))
        .join(broadcast_if_small(prints), ["span", "fingerprint"], "left_semi")
        .select("key", "span", F.posexplode("windows").alias("after", "window"), "start")
        .select("key", "span", "window", (F.col("start") + F.col("after")).alias("start"))
        .join(broadcast_if_small(known.select("span", "window").distinct()), ["span", "window"], "left_semi")
        .checkpoint()
    )
    starts = hits.groupBy("key").agg(F.collect_set(F.struct("start", "span")).alias("starts"))
    items = (
        hits.select("key", "span", "window").distinct()
        .join(broadcast_if_small(known.select("span", "window", "item").distinct()), ["span", "window"])
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return starts.join(items, "key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, all columns, in which no window of a benchmark item occurs."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col).select("key")
    keyed = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"))
    return keyed.join(hits, "key", "left_anti").select("row.*")


def hit_words(starts: Column) -> Column:
    """How many words lie in any of the (start, span) windows."""
    inside = F.transform(starts, lambda s: F.sequence(s["start"], s["start"] + s["span"] - 1))
    return F.size(F.array_distinct(F.flatten(inside)))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in a passage of ten words or more that is
    also in a benchmark item, and which items those are."""
    docs = read_table(spark, tables_dir, "documents")
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    counted = docs.select(
        row_key("doc_id", "text").alias("key"), count_words(F.col("text")).cast("long").alias("n_words")
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, "key", "left").select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        F.coalesce(hit_words(F.col("starts")), F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("starts").isNotNull().alias("contaminated"),
    )
