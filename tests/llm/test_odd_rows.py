"""Every text operator on rows that are odd in some way, and on none."""

import os

import pytest
from pyspark.sql import functions as F

from estuary.llm import (
    bpe,
    decontaminate,
    fingerprints,
    language,
    lines,
    passages,
    secrets,
    simhash,
    toxicity,
)

# Columns that have the names operators use inside.
CLASHING = ("id", "key", "row", "line", "place", "kept", "label", "score", "fingerprint", "spans", "ids")
LONG = "one very long text goes on and on " * 3000
ROWS = [
    (None, None, None), (None, "a text without an id", "en"), (1, None, "en"), (2, "", "en"),
    (3, "some words, twice the same row", "en"), (3, "some words, twice the same row", "en"),
    (3, "same id but another text", "de"), (4, " \n\t\n ", None), (5, LONG, "en"), (6, LONG, "en"),
    (7, "ünï çödé 😀 \u0000 text", "fr"), (8, "x" * 70_000, "en"), (9, "...!?\n\n", "en"),
]


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def edits(docs):
    return fingerprints.with_edits(docs)


def toxic_scores(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).limit(8)
    return toxicity.score_toxicity(docs, toxicity.toxicity_model(docs, labels))


OPERATORS = {
    "secrets": secrets.scan_secrets,
    "toxicity": toxic_scores,
    "passages": passages.drop_repeated_passages,
    "bpe": lambda docs: bpe.decode_ids(bpe.encode_texts(docs, ranks()), ranks()),
    "edits": edits,
    "simhash": lambda docs: simhash.near_duplicates(docs, 3, 2),
    "lines": lines.drop_repeated_lines,
    "language": lambda docs: language.identify_languages(docs, language.learn_languages(docs)),
    "benchmark": lambda docs: decontaminate.drop_contaminated(
        docs, docs.sparkSession.createDataFrame([(None, None), (1, "")], "item_id long, text string")
    ),
}


@pytest.fixture(params=OPERATORS)
def operator(request):
    return OPERATORS[request.param]


def test_a_row_for_each_odd_row(spark, operator):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(3)
    docs = docs.withColumns({name: F.lit(name) for name in CLASHING})
    assert len(operator(docs).collect()) == len(ROWS)


def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_near_duplicates_leave_one_row_of_each_group(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] is not None, r["doc_id"] or 0) for r in kept.collect())
    # Null, empty and blank texts are one group, kept by the row that has the smallest id.
    assert ids == [(False, 0), (True, 1), (True, 3), (True, 3), (True, 5), (True, 7), (True, 8), (True, 9)]
