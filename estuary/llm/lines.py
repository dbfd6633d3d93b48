"""Removal of lines that repeat, exactly or but for one word in ten, across all documents.

Two lines are near if inserting, deleting or replacing words turns one into the other, one word
for every ten of the longer line at most.

Where that is one word, both have a common deletion variant: leave out the right word of each,
and the same words remain. So each line is entered under the hash of every variant with one word
left out, and under its own; lines that meet under a hash are compared word by word. Few lines
have a near one, and most needn't enter all variants: an edit touches one half of a line only, so
the other half is found at the start or end of the other line too. Lines that share neither half
with a different line are passed over.

Longer lines may differ in more places, but these leave at least six words in a row as they were.
Each line is entered under some of its runs of four words: of any three that follow each other,
the one with the lowest hash. Six equal words hold three such runs, so two near lines have chosen
the same one there; the longer they are, the more of their runs are the same. So a line can leave out
as many of its runs, bar one, and still meets every near line: it leaves out the most common ones.
Lines that meet are compared by their edit distance.

All of it is DataFrame expressions; lines are hashed where they are read and only hashes move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import broadcast_if_small, col, let, row_key
from estuary.runtime import shuffles_removed, stored
from estuary.sources.tables import read_table

# Lines may differ in one word for so many; shorter ones are removed only when equal.
WORDS_PER_EDIT = 10
# Of two lines that may differ in two words or more, the longer one has at least so many.
LONG_WORDS = 2 * WORDS_PER_EDIT
RUN_WORDS = 4


def trimmed(line: Column) -> Column:
    """The line without ASCII white space at its ends; empty if it is blank."""
    return F.btrim(line, F.lit(" \t\r\x0b\f"))


def split_words(line: Column) -> Column:
    return F.split(trimmed(line), r"\s+")


def hash_words(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def halves(words: Column) -> Column:
    """Hashes of the first and the last half of a line of n words, for halves of n // 2 and of
    (n - 1) // 2 words, so that lines whose lengths differ by one have halves of one length."""

    def ends(half: Column) -> Column:
        return F.array(
            F.xxhash64(F.lit("first"), half, F.slice(words, 1, half)),
            F.xxhash64(F.lit("last"), half, F.slice(words, F.size(words) - half + 1, half)),
        )

    n = F.size(words)
    return F.array_distinct(
        F.concat(ends((n / 2).cast("int")), ends(((n - 1) / 2).cast("int")))
    )


def variants(words: Column) -> Column:
    """(left_out, hash) of the line as it is (0) and without its 1st, 2nd, ... word. The hash
    runs on from the words before to those after, so equal remainders have equal hashes."""
    return F.transform(
        F.sequence(F.lit(0), F.size(words)),
        lambda i: F.struct(
            i.alias("left_out"),
            F.when(i == 0, F.xxhash64(words))
            .otherwise(
                F.xxhash64(
                    F.slice(words, 1, F.greatest(i - 1, F.lit(0))),
                    F.slice(words, i + 1, F.size(words)),
                )
            )
            .alias("hash"),
        ),
    )


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether the word sequences differ by at most one word: what they share at the start and
    at the end leaves out one word of the longer one at most."""

    def shared(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda p, q: p.eqNullSafe(q))
        differs = F.array_position(same, F.lit(False))
        return F.when(differs == 0, F.size(same)).otherwise(differs - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= longest - 1


def chosen_runs(words: Column) -> Column:
    """Hashes of the line's runs of four words that are the lowest of three in a row."""
    runs = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, RUN_WORDS)])),
        1,
        F.size(words) - RUN_WORDS + 1,
    )

    def lowest(all_runs: Column) -> Column:
        def chosen(run: Column, i: Column) -> Column:
            before, after = (run <= F.get(all_runs, i - 1)), (run <= F.get(all_runs, i + 1))
            return F.when(before, after | (run <= F.get(all_runs, i - 2))).otherwise(
                after & (run <= F.get(all_runs, i + 2))
            )

        return F.filter(all_runs, chosen)

    return let(runs, lowest)


def within_edits(a: Column, b: Column, most: Column) -> Column:
    """Whether at most ``most`` words inserted, deleted or replaced turn ``a`` into ``b``. Each word
    is written as one character, its number among the words of both, to compare them as strings."""

    def written(words: Column, known: Column) -> Column:
        def character(word: Column) -> Column:
            number = F.pmod(F.array_position(known, word), F.lit(0x100000)) + 0x10000
            return F.lpad(F.hex(number), 8, "0")

        return F.decode(F.unhex(F.array_join(F.transform(words, character), "")), "UTF-32")

    distance = let(
        F.array_distinct(F.concat(a, b)),
        lambda known: F.call_function("levenshtein", written(a, known), written(b, known), most),
    )
    return distance >= 0


def distinct_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(line, place, n_words, halves, runs) of every line that isn't blank, once. ``place`` is where
    it comes first: its document's key and its number, which order lines from earliest to latest.
    ``halves`` is null unless the line may be near to one with a single edit, ``runs`` unless to one
    with more."""
    lines = docs.select(
        row_key(id_col, text_col).alias("key"),
        F.posexplode(F.split(col(text_col).cast("string"), "\n")).alias("at", "text"),
    ).where(trimmed(F.col("text")) != "")
    hashed = let(
        hash_words(split_words(F.col("text"))),
        lambda w: F.struct(
            F.xxhash64(w).alias("line"),
            F.size(w).alias("n_words"),
            F.when(F.size(w).between(WORDS_PER_EDIT, LONG_WORDS - 1), halves(w)).alias("halves"),
            F.when(F.size(w) >= LONG_WORDS - 2, chosen_runs(w)).alias("runs"),
        ),
    )
    return (
        lines.select(F.struct("key.id", "key.text", "at").alias("place"), hashed.alias("hashed"))
        .groupBy("hashed.line")
        .agg(F.min(F.struct("place", "hashed.n_words", "hashed.halves", "hashed.runs")).alias("first"))
        .select("line", "first.*")
    )


def lines_at(docs: DataFrame, places: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The words of the lines at ``places`` (place, line)."""
    wanted = (
        places.groupBy(F.struct("place.id", "place.text").alias("key"))
        .agg(F.collect_list(F.struct("place.at", "line", "place")).alias("wanted"))
        .checkpoint()
    )
    return (
        docs.select(row_key(id_col, text_col).alias("key"), col(text_col).cast("string").alias("text"))
        .join(broadcast_if_small(wanted), "key")
        .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
        .select("w.place", "w.line", F.col("lines")[F.col("w.at")].alias("text"))
        .dropDuplicates(["line"])  # of rows with the same id and text
        .select("place", "line", split_words(F.col("text")).alias("words"))
    )


def shared_marks(lines: DataFrame, marks: str) -> DataFrame:
    """(line, n_words, mark, n) for each of a line's ``marks`` that occurs ``n`` > 1 times in all."""
    entered = lines.where(F.col(marks).isNotNull()).select("line", "n_words", F.explode(marks).alias("mark"))
    common = entered.groupBy("mark").agg(F.count("*").alias("n")).where(F.col("n") > 1).checkpoint()
    return entered.join(broadcast_if_small(common), "mark")


def after_one_edit(texts: DataFrame) -> DataFrame:
    """(line) of the lines under twenty words that come after one within a single edit."""
    entered = texts.where(F.size("words") < LONG_WORDS).select(
        "place",
        "line",
        F.explode(let(hash_words(F.col("words")), variants)).alias("v"),
    ).select("place", "line", "v.*")
    met = (
        entered.groupBy("hash")
        .agg(F.min("line").alias("low"), F.max("line").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("hash")
        .checkpoint()
    )
    entered = entered.join(broadcast_if_small(met), "hash").checkpoint()

    # Lines under one hash are near if they left out the same word, or one of them none. So the
    # earliest near line is the first of those with the same word left out, or the whole one;
    # for a whole line, the first of all.
    entry = F.struct("place", "line")
    alike = entered.groupBy("hash", "left_out").agg(F.min(entry).alias("alike"))
    whole = alike.groupBy("hash").agg(
        F.min("alike").alias("any"), F.min(F.when(F.col("left_out") == 0, F.col("alike"))).alias("whole")
    )
    pairs = (
        entered.join(alike, ["hash", "left_out"])
        .join(whole, "hash")
        .select(
            "line",
            "place",
            F.when(F.col("left_out") == 0, F.col("any"))
            .otherwise(F.least("alike", "whole"))
            .alias("earliest"),
        )
        .where(F.col("earliest.place") < F.col("place"))
        .select("line", F.col("earliest.line").alias("earlier"))
        .distinct()
    )
    return (
        pairs.join(texts.select("line", "words"), "line")
        .join(texts.select(F.col("line").alias("earlier"), F.col("words").alias("before")), "earlier")
        .where(within_one_edit(F.col("words"), F.col("before")))
        .select("line")
        .distinct()
    )


def least_common_runs(n: Column) -> Column:
    """How many chosen runs a line of n words has in common with any near one, at least.

    Of the longer line's n words, e edits leave n - e in e + 1 stretches at most, and a stretch of s
    words has (s - 5) / 3 chosen runs or more. The number falls where a further edit is allowed, so
    a longer line counts if it is near enough to be."""

    def shared(longer: Column) -> Column:
        edits = F.floor(longer / WORDS_PER_EDIT)
        return F.greatest(F.lit(1), F.ceil((longer - 6 * edits - 5) / 3))

    longer = WORDS_PER_EDIT * F.ceil(n / WORDS_PER_EDIT)
    return F.least(shared(n), F.when(longer - n <= longer / WORDS_PER_EDIT, shared(longer)))


def rarest_runs(lines: DataFrame) -> DataFrame:
    """(mark, line, n_words): the runs under which a long line meets every one that may be near.

    In any order of all runs, the first one that two lines have in common is among those that remain
    of either without its last ones, as many as they have in common less one."""
    by_line = Window.partitionBy("line")
    # There are some twenty runs to a line, so they are shuffled once only: counted where they meet.
    return (
        lines.select("line", "n_words", F.explode("runs").alias("mark"))
        .withColumn("n", F.count("*").over(Window.partitionBy("mark")))
        .where(F.col("n") > 1)
        .withColumn("rarity", F.row_number().over(by_line.orderBy("n", "mark")))
        .withColumn("n_shared", F.count("*").over(by_line))
        .where(F.col("rarity") <= F.col("n_shared") - least_common_runs(F.col("n_words")) + 1)
        .select("mark", "line", "n_words")
        .distinct()
    )


def near_earlier_ones(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(line) of the ``pairs`` (line, earlier) that are within one edit for ten words."""
    before = texts.select(F.col("line").alias("earlier"), F.col("words").alias("before"))
    longest = F.greatest(F.size("words"), F.size("before"))
    most = F.floor(longest / WORDS_PER_EDIT).cast("int")
    # An edit takes one word away at most. Most pairs fail this, which is far quicker to tell.
    alike = (F.size(F.array_except("words", "before")) <= most) & (F.size(F.array_except("before", "words")) <= most)
    return (
        pairs.distinct()
        .join(texts.select("line", "words"), "line")
        .join(before, "earlier")
        .where(F.abs(F.size("words") - F.size("before")) <= most)
        .where(alike & within_edits(F.col("words"), F.col("before"), most))
        .select("line")
        .distinct()
    )


def pairs_under_runs(later: DataFrame, met: DataFrame) -> DataFrame:
    """(line, earlier) for every line of ``later`` and those before it that it meets under a run."""
    # Near lines are of one class of lengths or of two that follow each other.
    size_class = F.floor(F.log(1.2, "n_words")).cast("int")
    earlier = met.select(
        "mark",
        F.explode(F.array(size_class - 1, size_class, size_class + 1)).alias("size_class"),
        F.col("line").alias("earlier"),
        F.col("place").alias("before"),
        F.col("n_words").alias("n_before"),
    )
    most = F.floor(F.greatest("n_words", "n_before") / WORDS_PER_EDIT)
    return (
        later.withColumn("size_class", size_class)
        .join(earlier, ["mark", "size_class"])
        .where((F.col("before") < F.col("place")) & (F.abs(F.col("n_words") - F.col("n_before")) <= most))
        .select("line", "earlier")
    )


def after_several_edits(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """(line) of the long lines that come after one they are near to.

    Each line is first compared with the earliest one under each of its runs. That settles most of
    the lines that have many near ones; only the others are compared with all that they meet."""
    met = stored(runs.join(texts.select("line", "place"), "line"), "lines")
    heads = met.groupBy("mark").agg(F.min(F.struct("place", "line")).alias("head"))
    first = met.join(heads, "mark").where(F.col("head.line") != F.col("line"))
    settled = near_earlier_ones(texts, first.select("line", F.col("head.line").alias("earlier"))).checkpoint()
    open_lines = met.join(settled, "line", "left_anti")
    others = stored(pairs_under_runs(open_lines, met).distinct(), "lines")
    return settled.union(near_earlier_ones(texts, others).checkpoint())


def near_repeats(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(line) of every distinct line that comes after one that it is near to."""
    runs = stored(rarest_runs(lines), "lines")
    candidates = shared_marks(lines, "halves").select("line").union(runs.select("line")).distinct()
    places = lines.select("line", "place").join(candidates, "line")
    texts = stored(lines_at(docs, places, id_col, text_col), "lines")
    return after_one_edit(texts).checkpoint().union(after_several_edits(texts, runs))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the texts without lines that an earlier line repeats.

    Lines are ranked by document id (null first), then by their number. A line goes if it has
    the words of an earlier line, white space aside, or if it differs from one by no more than one
    word for every ten of the longer of both; lines under ten words go only if equal. Blank lines
    stay, but a text that has lost every other line becomes empty. Null texts stay null. Rows with the same id and text count as one document
    and are treated alike."""
    with shuffles_removed(docs.sparkSession):
        lines = stored(distinct_lines(docs, id_col, text_col), "lines")
        near = near_repeats(docs, lines, id_col, text_col)
    kept = (
        lines.select("line", "place").join(near, "line", "left_anti")
        .groupBy(F.struct("place.id", "place.text").alias("key"))
        .agg(F.collect_list("place.at").alias("kept"))
    )
    keyed = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"))
    text = F.col("row")[text_col].cast("string")
    return (
        keyed.join(kept, "key", "left")
        .select("row", let(F.split(text, "\n"), lambda parts: _rest(text, parts, F.col("kept"))).alias("rest"))
        .select(*[
            (F.col("rest") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns
        ])
    )


def _rest(text: Column, parts: Column, kept: Column) -> Column:
    """The lines numbered in ``kept`` and the blank ones, in order."""
    blank = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: trimmed(parts[i]) == "")
    return (
        F.when(text.isNull() | (F.size(blank) + F.coalesce(F.size(kept), F.lit(0)) == F.size(parts)), text)
        .when(kept.isNull(), F.lit(""))
        .otherwise(
            F.array_join(F.transform(F.array_sort(F.concat(blank, kept)), lambda i: parts[i]), "\n")
        )
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document has."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
