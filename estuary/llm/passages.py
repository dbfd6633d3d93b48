"""Removal of passages that repeat across documents, by hashing units of text.

A unit is a line, cut up further where sentences end, so that a passage is found again wherever
it was pasted. Units are normalised (case, and white space) and hashed; one of a few words recurs
by chance, so it is hashed together with as many before it as it takes. For each digest that
occurs more than once the earliest place is kept, and every other one is cut out of its text.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import broadcast_if_small, col, row_key
from estuary.sources.tables import read_table

UNIT = re.compile(r"[^\s.!?][^\n.!?]*[.!?]*")
MIN_WORDS = 5  # fewer words recur by chance

CUTS_DDL = "array<struct<start:bigint,end:bigint,first_id:{0}>>"


def unit_digests(texts: DataFrame, id_type: str, min_words: int) -> DataFrame:
    """(digest, place, end) of the units of (id, hash, text) rows; ``place`` is the document's
    id, its text's hash and the unit's start, and orders places from earliest to latest."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, end, digest = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                units, n_words = deque(), 0
                for unit in UNIT.finditer(text.as_py() or ""):
                    units.append(unit[0].casefold().split())
                    n_words += len(units[-1])
                    while n_words - len(units[0]) >= min_words:
                        n_words -= len(units.popleft())
                    if n_words >= min_words:
                        words = " ".join(word for own in units for word in own)
                        row.append(i)
                        start.append(unit.start())
                        end.append(unit.end())
                        digest.append(hashlib.blake2b(words.encode(), digest_size=16).digest())
            at = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(digest, pa.binary())],
                names=["id", "hash", "start", "end", "digest"],
            )

    found = texts.mapInArrow(split, f"id {id_type}, hash bigint, start bigint, end bigint, digest binary")
    return found.select("digest", F.struct("id", "hash", "start").alias("place"), "end")


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per input row: the id, ``text`` without the units that an earlier place has, and
    ``removed``, the (start, end) of each in the original text, in code points, with the id of
    the document that keeps it. A unit of under ``min_words`` words goes if those before it are
    repeated with it. Places are ranked by id (null first), then by position. Null
    texts stay null. Rows with the same id and text count as one document, treated alike."""
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(row_key(id_col, text_col).alias("key"), col(text_col).cast("string").alias("text"))
    units = unit_digests(texts.select("key.id", F.col("key.text").alias("hash"), "text"), id_type, min_words)
    repeated = (
        units.groupBy("digest")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("digest", "first")
        .checkpoint()
    )
    removed = (
        units.join(broadcast_if_small(repeated), "digest")
        .where(F.col("place") != F.col("first"))
        .groupBy(F.struct("place.id", F.col("place.hash").alias("text")).alias("key"))
        .agg(
            F.array_sort(
                F.collect_set(F.struct("place.start", "end", F.col("first.id").alias("first_id")))
            ).alias("removed")
        )
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, parts, at = text.as_py(), [], 0
                for span in spans.as_py():
                    parts.append(text[at : span["start"]])
                    at = span["end"]
                left.append("".join([*parts, text[at:]]) if parts else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(left, pa.string()), batch.column(2)],
                names=["id", "text", "removed"],
            )

    cuts = CUTS_DDL.format(id_type)
    return (
        texts.join(removed, "key", "left")
        .select("key.id", "text", F.coalesce("removed", F.array().cast(cuts)).alias("removed"))
        .mapInArrow(cut, f"id {id_type}, text string, removed {cuts}")
        .select(F.col("id").alias(id_col), "text", "removed")
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences and lines that an earlier one has."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents"))
