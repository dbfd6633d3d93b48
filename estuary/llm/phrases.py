"""Phrases of words that stand together more often than their parts would by chance.

Frequent phrases are found length by length from relations of their occurrences. A relation lists, in
the order of the text, the words of every stretch in which phrases of one length are frequent. Two
that start at adjacent positions of a stretch make one that is a word longer: these are counted, and
the frequent ones leave the stretches of the next relation, which is written before it is read again.

Words are known by 64-bit hashes. Which phrases are frequent reaches the tasks as a bitmap of fixed
size. Where phrases share a bit, a rare one may stay in a relation, but not in the counts: these are
of the words themselves. So results are exact however many phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import col, in_portions
from estuary.runtime import job_dir, shuffles_removed, small_batches
from estuary.sources.tables import read_table

LEAST_COUNT = 100
LONGEST = 5
TOP_PHRASES = 2000
# Text or hashes that a task works on at once: each byte takes some twenty more meanwhile.
WORKING_BYTES = 1 << 20
# Bits of the map of frequent phrases: 16 MB.
BITMAP_BITS = 1 << 27
# Spark's bitmap functions number 32,768 bits in each map, from one.
BITS_PER_MAP = 1 << 15

# Byte by byte of UTF-8: A-Z in lower case, and each mark that ends a piece as a full stop.
PIECE_BYTES = bytes(
    ord(".") if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b
    for b in range(256)
)
HASH_SEED = 42  # of Spark's xxhash64
TURN = 23
BREAK = 0  # stands between stretches in a relation

EXACT = "decimal(38,0)"
STRETCHES = "lang string, words array<long>"


def split_pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of these texts; the number of every word in turn, -1 where a piece ends; and how
    many of these each text has."""
    marked = [text.translate(PIECE_BYTES).replace(b".", b" . ") + b" . " for text in texts]
    split = pc.split_pattern(pa.array([m.replace(b"\t", b" ") for m in marked], pa.large_binary()), b" ")
    tokens = pc.list_flatten(split)
    filled = pc.binary_length(tokens).to_numpy() > 0
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[filled]
    encoded = tokens.filter(pa.array(filled)).dictionary_encode()
    numbers = encoded.indices.to_numpy().astype("int64")
    numbers[numbers == pc.index(encoded.dictionary, pa.scalar(b".", pa.large_binary())).as_py()] = -1
    return encoded.dictionary, numbers, np.bincount(row, minlength=len(texts))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, count) of each portion; a null word has the count of all."""
    for batch in in_portions(batches, "text", WORKING_BYTES):
        words, numbers, lengths = split_pieces(batch["text"].to_pylist())
        langs = batch["lang"].dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), lengths)[numbers >= 0]
        cells, counts = np.unique(lang * len(words) + numbers[numbers >= 0], return_counts=True)
        totals = np.bincount(lang, minlength=len(langs.dictionary))
        yield pa.record_batch({
            "lang": pa.concat_arrays([langs.dictionary.take(pa.array(cells // len(words))), langs.dictionary]),
            "word": pa.concat_arrays([
                words.take(pa.array(cells % len(words))).cast(pa.large_string()).cast(pa.string()),
                pa.nulls(len(totals), pa.string()),
            ]),
            "count": np.concatenate([counts, totals]),
        })


def lang_marks(langs: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(x, HASH_SEED) for x in langs.to_pylist()], dtype="uint64")


def phrase_marks(start: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit mark of the phrase of ``length`` words that begins at each position, from the marks
    of the languages there. ``phrase_bit`` computes the same in Spark."""
    n = max(0, len(words) - length + 1)
    mark = start[:n]
    for i in range(length):
        mark = ((mark << np.uint64(TURN)) | (mark >> np.uint64(64 - TURN))) ^ words[i : i + n].view("uint64")
    return mark


def phrase_bit(lang: str, words: str) -> Column:
    turned = lambda m, w: F.shiftleft(m, TURN).bitwiseOR(F.shiftrightunsigned(m, 64 - TURN)).bitwiseXOR(w)
    return F.aggregate(words, F.xxhash64(lang), turned).bitwiseAND(F.lit(BITMAP_BITS - 1))


def bitmap(rows: DataFrame, bit: Column) -> np.ndarray:
    """The bits that occur in ``rows``, eight in a byte; at most BITMAP_BITS."""
    maps = rows.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    # Bit 0 has a map of its own: the others begin at one.
    known = np.zeros(BITMAP_BITS // 8 + BITS_PER_MAP // 8, dtype="uint8")
    for at, bits in maps.collect():  # 4 KB each, BITMAP_BITS in all
        start = at * BITS_PER_MAP // 8
        known[start : start + len(bits)] = np.frombuffer(bits, dtype="uint8")
    return known


def is_known(known: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = (marks & np.uint64(BITMAP_BITS - 1)).astype("int64")
    number = np.where(bit > 0, (bit - 1) // BITS_PER_MAP + 1, 0)
    place = np.where(bit > 0, (bit - 1) % BITS_PER_MAP, 0)
    return (known[number * (BITS_PER_MAP // 8) + place // 8] >> (place % 8).astype("uint8")) & 1 == 1


def whole_phrases(words: np.ndarray, length: int) -> np.ndarray:
    """Whether no stretch ends within the phrase of this length that begins at each position."""
    breaks = np.concatenate([[0], np.cumsum(words == BREAK)])
    return breaks[length:] == breaks[: len(breaks) - length] if len(words) >= length else np.zeros(0, bool)


def stretches(words: np.ndarray, frequent: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of every stretch in which a frequent phrase begins at each position but the last
    ones, and a break behind each; and where each of these was before."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], frequent, [False]]).astype("int8")))
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts + length  # with the break
    offsets = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(offsets - starts, sizes)
    kept = words[np.minimum(at, len(words) - 1)]
    kept[offsets + sizes - 1] = BREAK
    return kept, at


def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of a relation's rows, the number of the language at each, and the languages."""
    langs = batch["lang"].dictionary_encode()
    lengths = pc.list_value_length(batch["words"]).to_numpy()
    return batch["words"].flatten().to_numpy(), np.repeat(langs.indices.to_numpy(), lengths), langs.dictionary


def relation(langs: pa.Array, lang: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """One row for each run of stretches in one language."""
    edges = np.concatenate([[0], np.flatnonzero(np.diff(lang)) + 1, [len(lang)]]) if len(lang) else np.zeros(1, int)
    return pa.record_batch({
        "lang": langs.take(pa.array(lang[edges[:-1]])),
        "words": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(words)),
    })


def read_frequent_words(known):
    """Texts to the first relation: the stretches of frequent words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text", WORKING_BYTES):
            distinct, numbers, lengths = split_pieces(batch["text"].to_pylist())
            hashes = [xxhash.xxh64_intdigest(w, HASH_SEED) for w in distinct.to_pylist()]
            words = np.array([*hashes, BREAK], dtype="uint64").view("int64")[numbers]
            langs = batch["lang"].dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), lengths)
            yield keep_frequent(known.value, langs.dictionary, lang, words, 1)

    return read


def keep_frequent(known: np.ndarray, langs: pa.Array, lang: np.ndarray, words: np.ndarray, length: int) -> pa.RecordBatch:
    marks = phrase_marks(lang_marks(langs)[lang], words, length)
    frequent = whole_phrases(words, length) & is_known(known, marks)
    kept, at = stretches(words, frequent, length)
    # A break may lie behind the last word of a language: it counts to the word before.
    return relation(langs, lang[np.maximum(at - (kept == BREAK), 0)], kept)


def narrow(known, length: int):
    """A relation without the stretches in which no phrase of this length is frequent."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "words", WORKING_BYTES):
            words, lang, langs = flat(batch)
            yield keep_frequent(known.value, langs, lang, words, length)

    return read


def count_marks(length: int):
    """(mark, count) of each batch, for all phrases of this length in its stretches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "words", WORKING_BYTES):
            words, lang, langs = flat(batch)
            marks = phrase_marks(lang_marks(langs)[lang], words, length)[whole_phrases(words, length)]
            marks, counts = np.unique(marks, return_counts=True)
            yield pa.record_batch({"mark": marks.view("int64"), "count": counts})

    return count


def count_phrases(length: int, likely):
    """(lang, words, count) of each batch, for the phrases of this length whose marks are ``likely``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "words", WORKING_BYTES):
            words, lang, langs = flat(batch)
            marks = phrase_marks(lang_marks(langs)[lang], words, length)
            at = np.flatnonzero(whole_phrases(words, length) & is_known(likely.value, marks))
            marks = marks[at]
            _, first, counts = np.unique(marks, return_index=True, return_counts=True)
            first = at[first]
            phrase = words[first[:, None] + np.arange(length)].reshape(-1)
            yield pa.record_batch({
                "lang": langs.take(pa.array(lang[first])),
                "words": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(first) + 1) * length, pa.int32()), pa.array(phrase)
                ),
                "count": counts,
            })

    return count


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """(lang, words, count) of all phrases up to ``longest`` words that occur ``least`` times, and
    (lang, word, count) of those of one word, with the count of all words under a null word."""
    spark = texts.sparkSession
    folder = job_dir(spark, "phrases")
    counted = texts.mapInArrow(count_words, "lang string, word string, count long")
    words = (
        counted.groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .where(F.col("word").isNull() | (F.col("count") >= least))
        .checkpoint()
    )
    found = words.where(F.col("word").isNotNull()).select("lang", F.array(F.xxhash64("word")).alias("words"), "count")
    every, occurrences = found, None
    for length in range(1, longest):
        known = spark.sparkContext.broadcast(bitmap(found, phrase_bit("lang", "words")))
        kept = texts.mapInArrow(read_frequent_words(known), STRETCHES) if length == 1 else occurrences.mapInArrow(
            narrow(known, length), STRETCHES
        )
        kept.write.parquet(f"{folder}/{length}")
        occurrences = spark.read.schema(STRETCHES).parquet(f"{folder}/{length}")
        # Most phrases are rare. Their marks are half as long as their words, so these are counted
        # first; a mark has no fewer occurrences than any of its phrases.
        marks = (
            occurrences.mapInArrow(count_marks(length + 1), "mark long, count long")
            .groupBy("mark")
            .agg(F.sum("count").alias("count"))
            .where(F.col("count") >= least)
        )
        likely = spark.sparkContext.broadcast(bitmap(marks, F.col("mark").bitwiseAND(F.lit(BITMAP_BITS - 1))))
        found = (
            occurrences.mapInArrow(count_phrases(length + 1, likely), f"{STRETCHES}, count long")
            .groupBy("lang", "words")
            .agg(F.sum("count").alias("count"))
            .where(F.col("count") >= least)
            .checkpoint()
        )
        every = every.unionByName(found)
    return every, words


def weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, words, a, score, l, r, n): each phrase of two words or more at the cut where its parts
    belong together least."""
    cut = phrases.where(F.size("words") > 1).select(
        "lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("at")
    )
    first = phrases.select("lang", F.col("words").alias("first"), F.col("count").alias("l"))
    rest = phrases.select("lang", F.col("words").alias("rest"), F.col("count").alias("r"))

    def exact(name: str) -> Column:
        return F.col(name).cast(EXACT)

    score = F.call_function("div", F.lit(1000).cast(EXACT) * exact("a") * exact("n"), exact("l") * exact("r"))
    return (
        cut.withColumn("first", F.slice("words", 1, F.col("at")))
        .withColumn("rest", F.slice("words", F.col("at") + 1, F.size("words")))
        .join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .join(totals, "lang")
        .groupBy("lang", "words", "a")
        .agg(F.min(F.struct(score.cast("long").alias("score"), "at", "l", "r", "n")).alias("cut"))
        .select("lang", "words", "a", "cut.score", "cut.l", "cut.r", "cut.n")
    )


def always_within_longer(phrases: DataFrame) -> DataFrame:
    """(lang, words) of the phrases that never occur outside one longer frequent phrase. If there is
    such a phrase, there is one that is longer by a single word."""
    inner = F.size("words") - 1
    parts = F.array(F.slice("words", 1, inner), F.slice("words", 2, inner))
    within = phrases.where(F.size("words") > 2).select("lang", F.explode(parts).alias("words"), "count")
    return phrases.join(within.distinct(), ["lang", "words", "count"], "left_semi").select("lang", "words")


def collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    longest: int = LONGEST,
    top: int = TOP_PHRASES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two to ``longest``
    words by how much more often they occur than their parts would meet by chance.

    ``a`` counts the phrase, ``l`` and ``r`` the parts before and after its weakest cut, ``n`` all
    words of the language; the score is a * n / (l * r) in thousandths, rounded down. Phrases lie
    within pieces, which end at line breaks and ``. , ; : ! ?``; A-Z count as a-z. Those under
    ``least`` occurrences and those always within one longer phrase are left out. A null text is
    empty, a null language ``und``. Repeated rows count each time. No rows give no rows."""
    texts = docs.select(
        F.coalesce(col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    with shuffles_removed(docs.sparkSession), small_batches(docs.sparkSession):
        phrases, words = frequent_phrases(texts, least, longest)
    totals = words.where(F.col("word").isNull()).select("lang", F.col("count").alias("n"))
    chosen = weakest_cuts(phrases, totals).join(always_within_longer(phrases), ["lang", "words"], "left_anti")

    written = (
        chosen.select("lang", "words", F.posexplode("words").alias("at", "id"))
        .join(words.where(F.col("word").isNotNull()).select("lang", "word", F.xxhash64("word").alias("id")), ["lang", "id"])
        .groupBy("lang", "words")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("each"))
        .select("lang", "words", F.array_join("each.word", " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        chosen.join(written, ["lang", "words"])
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
