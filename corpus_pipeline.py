"""Raw documents to token ids for training, in five steps.

Each step takes the documents that the one before kept, and its result is written as Parquet
before the next one reads it, so a run that breaks off has lost one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm import bpe, decontaminate, lines, simhash, toxicity
from estuary.runtime import job_dir
from estuary.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of ``labels.toxic`` rejects."""
    return toxicity.drop_toxic(docs, toxicity.toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats, exactly or but for a word in ten. Copies of a document
    end up empty here; the next step leaves one empty document of them all."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with near fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with a digest of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the documents of a tables folder; the token table."""
    out = job_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
