"""Byte-level BPE: texts to token ids and back.

A text is first cut into pre-tokens by a pattern, and each pre-token is then merged by rank. A
pre-token depends only on the text from its start on, so a long text can be cut up: chunks that
overlap are pre-tokenised in parallel, each from wherever it happens to begin. Where the
boundaries of a chunk meet those of the one before, both go on alike, and the text can be
divided there. The pieces between such points are encoded in parallel and joined.

Decoding looks up each id's bytes and concatenates them; the result need not be valid UTF-8
until all of them are there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import col
from estuary.sources.tables import read_table

# How the vocabulary's texts are cut into pre-tokens before merging.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The furthest that the pattern looks beyond a match's end ("'" against "'re").
LOOKAHEAD = 3

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 11


@lru_cache(maxsize=2)
def load_ranks(name: str) -> dict[bytes, int]:
    """Ranks from a ``.tiktoken`` file that Spark has sent to every executor."""
    with open(SparkFiles.get(name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoding(name: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=load_ranks(name), special_tokens={}
    )


def send_ranks(spark: SparkSession, ranks_path: str) -> str:
    """Ship the rank file with the job; its name on the executors."""
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def _encode(columns: list[str], name: str):
    """Arrow batches whose last column is text -> the same with token ids in its place. Ids stay
    in flat integer arrays, as Python integers take ten times the space."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(name)
        for batch in batches:
            ids = [
                encoding.encode_to_numpy(t.as_py() or "").astype(np.int32)
                for t in batch.column(batch.num_columns - 1)
            ]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.array([], np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, flat)], names=columns
            )

    return encode


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row per input row: the id and ``ids``, the text's token ids. A null or empty text
    has none. Texts over ``chunk_chars`` are encoded in pieces, equal ones once; where a
    pre-token is longer than the overlap, so that no common boundary is found, the text is
    encoded in one go."""
    name = send_ranks(docs.sparkSession, ranks_path)
    id_type = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(col(id_col).alias("id"), col(text_col).cast("string").alias("text"))
    is_long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))

    short = slim.where(~is_long).mapInArrow(
        _encode(["id", "ids"], name), f"id {id_type}, ids array<int>"
    )
    long = slim.where(is_long).withColumn("key", F.sha2("text", 256))
    encoded = encode_long_texts(
        long.select("key", "text").dropDuplicates(["key"]), name, chunk_chars, overlap_chars
    )
    long = long.select("id", "key").join(encoded, "key").select("id", "ids")
    return short.unionByName(long).select(F.col("id").alias(id_col), "ids")


def encode_long_texts(
    texts: DataFrame, name: str, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """(key, ids) of (key, text) rows with a text each, by overlapping chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                for k, start in enumerate(range(0, len(text), chunk_chars)):
                    chunk = text[start : start + chunk_chars + overlap_chars]
                    last = start + chunk_chars >= len(text)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()]), pa.array([k], pa.int32()),
                         pa.array([last]), pa.array([chunk])],
                        names=["key", "k", "last", "chunk"],
                    )

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [chunk_boundaries(t.as_py(), chunk_chars, overlap_chars) for t in batch.column(3)]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([m[0] for m in marks], kind),
                 pa.array([m[1] for m in marks], kind)],
                names=["key", "k", "last", "head", "tail"],
            )

    chunks = texts.mapInArrow(cut, "key string, k int, last boolean, chunk string").repartition("key", "k")
    marks = chunks.mapInArrow(
        boundaries, "key string, k int, last boolean, head array<int>, tail array<int>"
    )
    # The first boundary that a chunk and its successor share ends the one's piece and begins
    # the other's. Both are counted from where the successor starts.
    in_order = Window.partitionBy("key").orderBy("k")
    pieces = (
        marks.withColumn("end", F.array_min(F.array_intersect("tail", F.lead("head").over(in_order))))
        .withColumn("start", F.coalesce(F.lag("end").over(in_order), F.lit(0)))
        .withColumn("whole", F.max(F.col("end").isNull() & ~F.col("last")).over(Window.partitionBy("key")))
        .select("key", "k", "start", "end", "whole")
    )
    stitched = chunks.join(pieces.where(~F.col("whole")), ["key", "k"]).select(
        "key",
        "k",
        F.expr(f"substring(chunk, start + 1, coalesce(end + {chunk_chars}, char_length(chunk)) - start)")
        .alias("text"),
    )
    unsplit = texts.join(pieces.where("whole").select("key").distinct(), "key").select(
        "key", F.lit(0).alias("k"), "text"
    )
    return (
        stitched.unionByName(unsplit)
        .mapInArrow(_encode(["key", "k", "ids"], name), "key string, k int, ids array<int>")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"))
        .select("key", F.flatten("parts.ids").alias("ids"))
    )


@lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(PATTERN)


def chunk_boundaries(chunk: str, chunk_chars: int, overlap_chars: int) -> tuple[list[int], list[int]]:
    """Where a text could be divided, near a chunk's start and from ``chunk_chars`` on: the
    starts of pre-tokens. One that follows white space is left out, as a run of white space is
    cut up by what comes after it; so are those that text beyond the chunk could still move."""
    head, tail = [], []
    for match in _pattern().finditer(chunk):
        at = match.start()
        if at > len(chunk) - LOOKAHEAD:
            break
        if at and chunk[at - 1].isspace():
            continue
        if at < overlap_chars:
            head.append(at)
        if at >= chunk_chars:
            tail.append(at - chunk_chars)
    return head, tail


def decode_ids(
    encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """One row per input row: the id, ``ids`` and ``decoded``, the ids' bytes in a row. Null
    ids decode to no bytes."""
    name = send_ranks(encoded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(name)
        token = [b""] * (max(ranks.values(), default=-1) + 1)
        for part, rank in ranks.items():
            token[rank] = part
        for batch in batches:
            decoded = [
                b"".join(map(token.__getitem__, ids.values.to_pylist() if ids.is_valid else ()))
                for ids in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], names=["id", "ids", "decoded"]
            )

    id_type = encoded.schema[id_col].dataType.simpleString()
    slim = encoded.select(col(id_col).alias("id"), col(ids_col).cast("array<int>").alias("ids"))
    decoded = slim.mapInArrow(decode, f"id {id_type}, ids array<int>, decoded binary")
    return decoded.select(F.col("id").alias(id_col), "ids", "decoded")


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by single spaces."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts of documents, with digests of the ids and of the bytes they decode to."""
    decoded = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(
    spark: SparkSession, tables_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode every document and decode it again. ``ranks_path`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that the variable TOKENIZER_DIR names."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, tables_dir, "documents"), ranks_path)
