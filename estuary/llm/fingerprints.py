"""Document fingerprints that tell how two versions differ: invertible Bloom lookup sketches.

A text's paragraphs are hashed sentence by sentence, so that an edit leaves most of them as they
were. Every digest is entered in three cells of a small table. A cell keeps how many digests it has
and the exclusive or of them and of their checksums. Tables subtract cell by cell; what two texts
share cancels out. A cell left with a single digest gives it away, taking that one out of its other
cells uncovers more, and so on until the table is empty and all digests that only one text has are
known.

Too many differences for the table leave cells that nothing uncovers. Then the digests are dealt
out, by another hash, to as many tables of the same size as they need, and so on until every one
comes out empty. All of it is expressions on a document's own row: no row is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import broadcast_if_small, col, let, row_key
from estuary.runtime import shuffles_removed
from estuary.sources.tables import read_table

# A sentence of a paragraph, or what is left of it.
SENTENCE = r"[^\n]+?[.!?](?=\s)|[^\n]+"
TABLES = 3
TABLE_CELLS = 12
ROUNDS = 10  # of uncovering; what takes longer is retried with more cells
PART_DIGESTS = 16  # for each table of a retry, on average
LEAST_PARTS, MOST_PARTS = 4, 64  # tables that one retry deals digests out to
# Two digests share a table for so many retries by a chance of less than 4 ** -60.
RETRIES = 60
DIFFERENCES_DDL = "array<struct<digest:bigint,side:int>>"


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of the sentences in a text's paragraphs."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _entry(digest: Column, count: Column) -> Column:
    """A digest with the number of its cell in each table."""
    cells = [
        F.pmod(F.shiftrightunsigned(digest, 21 * t), F.lit(TABLE_CELLS)).cast("int").alias(f"cell_{t}")
        for t in range(TABLES)
    ]
    return F.struct(digest.alias("digest"), count.alias("count"), *cells)


def _entered(cells: Column, entries: Column) -> Column:
    """A table's cells after these entries."""

    def enter(cell: Column, entry: Column) -> Column:
        return F.struct(
            (cell["count"] + entry["count"]).alias("count"),
            cell["digests"].bitwiseXOR(entry["digest"]).alias("digests"),
            cell["checks"].bitwiseXOR(F.hash(entry["digest"])).alias("checks"),
        )

    def of_table(t: int) -> Column:
        return F.transform(
            F.slice(cells, t * TABLE_CELLS + 1, TABLE_CELLS),
            lambda cell, i: F.aggregate(F.filter(entries, lambda e: e[f"cell_{t}"] == i), cell, enter),
        )

    return F.concat(*[of_table(t) for t in range(TABLES)])


def _minus(a: Column, b: Column) -> Column:
    return F.struct(
        (a["count"] - b["count"]).alias("count"),
        a["digests"].bitwiseXOR(b["digests"]).alias("digests"),
        a["checks"].bitwiseXOR(b["checks"]).alias("checks"),
    )


def _cells(entries: Column) -> Column:
    empty = F.struct(F.lit(0).alias("count"), F.lit(0).cast("bigint").alias("digests"), F.lit(0).alias("checks"))
    return _entered(F.array_repeat(empty, TABLES * TABLE_CELLS), entries)


def sketch(digests: Column) -> Column:
    """The table of distinct digests."""
    return let(F.transform(digests, lambda d: _entry(d, F.lit(1))), _cells)


def uncovered(cells: Column) -> Column:
    """The digests that a table of signed entries holds, as (digest, side) with the count of each as
    its side; null if they are too many to tell."""

    def is_lone(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (F.hash(cell["digests"]) == cell["checks"])

    def uncover(state: Column, _: Column) -> Column:
        lone = F.transform(
            F.filter(state["cells"], is_lone), lambda c: F.struct(c["digests"].alias("digest"), c["count"].alias("side"))
        )
        more = let(
            F.array_distinct(lone),
            lambda known: F.struct(
                let(
                    F.transform(known, lambda d: _entry(d["digest"], -d["side"])),
                    lambda entries: _entered(state["cells"], entries),
                ).alias("cells"),
                F.concat(state["found"], known).alias("found"),
            ),
        )
        return F.when(F.exists(state["cells"], is_lone), more).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast(DIFFERENCES_DDL).alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, uncover)
    return let(
        end,
        lambda e: F.when(
            F.forall(e["cells"], lambda c: (c["count"] == 0) & (c["digests"] == 0) & (c["checks"] == 0)),
            e["found"],
        ),
    )


def differences(a: Column, b: Column) -> Column:
    """The digests that only one of two sketches has, as (digest, side) with side 1 for ``a`` and -1
    for ``b``; null if they are too many to tell."""
    return uncovered(F.zip_with(a, b, _minus))


def sketch_text(cells: Column) -> Column:
    """A sketch as text: 14 bytes a cell, in base64."""

    def digits(value: Column, n: int) -> Column:
        return F.lpad(F.right(F.hex(value), F.lit(n)), n, "0")

    parts = F.transform(
        cells, lambda c: F.concat(digits(c["count"], 4), digits(c["digests"], 16), digits(c["checks"], 8))
    )
    # Spark's base64 breaks lines as mail does.
    return F.replace(F.base64(F.unhex(F.array_join(parts, ""))), F.lit("\r\n"), F.lit(""))


def _dealt(entries: Column, retry: Column) -> Column:
    """Entries in several parts, by a hash that differs for each retry."""
    needed = F.ceil(F.size(entries) / PART_DIGESTS).cast("int")
    return let(
        F.least(F.greatest(needed, F.lit(LEAST_PARTS)), F.lit(MOST_PARTS)),
        lambda parts: F.transform(
            F.sequence(F.lit(0), parts - 1),
            lambda part: F.filter(entries, lambda e: F.pmod(F.xxhash64(e["digest"], retry), parts) == part),
        ),
    )


def retry_larger(pairs: DataFrame) -> DataFrame:
    """(key, differing) of each row (key, a, b) of digest arrays that one table couldn't tell apart, with
    their :func:`differences`. Both enter the same tables, with opposite signs. What a table can't tell
    is dealt out again."""

    def attempt(state: Column, retry: Column) -> Column:
        parts = F.flatten(F.transform(state["open"], lambda entries: _dealt(entries, retry)))
        tried = F.transform(
            parts, lambda part: F.struct(part.alias("entries"), uncovered(_cells(part)).alias("differing"))
        )
        more = let(
            tried,
            lambda t: F.struct(
                F.filter(t, lambda x: x["differing"].isNull())["entries"].alias("open"),
                F.concat(
                    state["found"], F.flatten(F.filter(t, lambda x: x["differing"].isNotNull())["differing"])
                ).alias("found"),
            ),
        )
        return F.when(F.size(state["open"]) == 0, state).otherwise(more)

    signed = F.concat(*[F.transform(side, lambda d: _entry(d, F.lit(sign))) for side, sign in (("a", 1), ("b", -1))])
    start = F.struct(
        F.filter(F.array(signed), lambda entries: F.size(entries) > 0).alias("open"),
        F.array().cast(DIFFERENCES_DDL).alias("found"),
    )
    end = F.aggregate(F.sequence(F.lit(1), F.lit(RETRIES)), start, attempt)
    return pairs.select("key", let(end, lambda e: F.when(F.size(e["open"]) == 0, e["found"])).alias("differing"))


def successors(docs: DataFrame, id_col: str) -> DataFrame:
    """(id, next_id, half) for every id: the next larger one, after the last the first, and half
    the characters of the longest text with this id. Ids are sorted in ranges; only the first
    of each range is looked at by itself."""
    ids = (
        docs.where(col(id_col).isNotNull())
        .groupBy(col(id_col).alias("id"))
        .agg(F.max((F.coalesce(F.char_length("text"), F.lit(0)) / 2).cast("int")).alias("half"))
        .repartitionByRange("id")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    ranges = ids.groupBy("range").agg(F.min("id").alias("first"))
    following = ranges.select(
        "range",
        F.coalesce(
            F.lead("first").over(Window.orderBy("range")),
            F.min("first").over(Window.partitionBy()),
        ).alias("following"),
    )
    within = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return (
        ids.withColumn("next", within)
        .join(F.broadcast(following), "range")  # a row for each range
        .select("id", F.coalesce("next", "following").alias("next_id"), "half")
    )


def with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, n_chars, digests, edited, next_digests): the length and the digests of each text (null as
    empty), the text with its last half replaced by the beginning of the next document's, and the
    digests of that document. Of several texts with the next id the one with the lowest hash is
    used; a document without an id has no next one, and loses its last half."""
    own = docs.select(
        row_key(id_col, text_col).alias("key"),
        F.coalesce(col(text_col).cast("string"), F.lit("")).alias("text"),
    ).withColumn("id", F.col("key.id"))
    following = successors(own, "id").checkpoint()
    digests = paragraph_digests(F.col("text")).alias("digests")
    heads = (
        own.join(broadcast_if_small(following.withColumnRenamed("id", "for_id")), F.col("id") == F.col("next_id"))
        .select("for_id", F.struct("key.text", F.left("text", "half").alias("head"), digests).alias("next"))
        .groupBy(F.col("for_id").alias("id"))
        .agg(F.min("next").alias("next"))
    )
    # Only the half of a text that stays travels to the half that replaces the other.
    n_chars = F.char_length("text")
    half = (n_chars / 2).cast("int")
    halves = own.select(
        "id", "key", n_chars.alias("n_chars"), digests, half.alias("half"), F.left("text", n_chars - half).alias("kept")
    )
    return halves.join(heads, "id", "left").select(
        "key",
        "n_chars",
        "digests",
        F.concat("kept", F.left(F.coalesce("next.head", F.lit("")), F.col("half"))).alias("edited"),
        F.coalesce("next.digests", F.array().cast("array<bigint>")).alias("next_digests"),
    )


def likeness(n_a: Column, n_b: Column, differing: Column) -> Column:
    """Shared digests as a part of all; 1 for two texts without any."""
    total = n_a + n_b
    return F.when(total == 0, F.lit(1.0)).otherwise((total - differing) / (total + differing))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are,
    beside how alike the document and its successor are."""
    with shuffles_removed(spark):
        edits = with_edits(read_table(spark, tables_dir, "documents"))
    digests = edits.select(
        F.col("key.id").alias("doc_id"),
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array("digests", paragraph_digests(F.col("edited")), F.col("next_digests")).alias("digests"),
    )
    compared = digests.select(
        "*",
        let(
            F.transform("digests", sketch),
            lambda s: F.struct(
                sketch_text(s[0]).alias("fingerprint"),
                sketch_text(s[1]).alias("edited_fingerprint"),
                F.array(*[F.array_size(differences(s[0], s[i])) for i in (1, 2)]).alias("differing"),
            ),
        ).alias("s"),
    ).select(*digests.columns, "s.*")

    for i, near in ((1, "near_edited"), (2, "near_next")):
        # A comparison that is clear already has nothing to retry.
        unclear = [
            F.when(F.col("differing")[i - 1].isNull(), F.col("digests")[side]).otherwise(F.array()).alias(name)
            for side, name in ((0, "a"), (i, "b"))
        ]
        retried = retry_larger(compared.select(F.struct("*").alias("key"), *unclear))
        differing = F.coalesce(F.col("key.differing")[i - 1], F.array_size("differing"))
        sizes = [F.size(F.col("key.digests")[side]) for side in (0, i)]
        compared = retried.select("key.*", likeness(*sizes, differing).alias(near))
    return compared.drop("digests", "differing")
