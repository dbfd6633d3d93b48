"""Toxicity by multiple-instance learning.

Labels exist for whole documents, but a document is toxic because of some of its sentences. A
document is therefore a bag of sentences: each sentence has a score, and the document's score
is their noisy-or, the chance that at least one of them offends. Sentence weights are fitted
through that formula from document labels alone, so the same model that scores a document also
says which of its sentences are to blame.

A sentence's evidence is its words and their beginnings (so that unseen inflections of a known
insult count), restricted to those that set toxic documents of the sample apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import col, hash_share
from estuary.sources.tables import read_table

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)

# Bounds of the fit: labelled documents of either class, and pieces of evidence kept.
MAX_DOCS_PER_CLASS = 10_000
MAX_EVIDENCE = 5_000

NO_EVIDENCE: frozenset[str] = frozenset()

OFFENCES = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)
OFFENCES_DDL = "array<struct<start:bigint,end:bigint,score:double>>"


def evidence(word: str) -> set[str]:
    """The whole word, and its beginnings marked with a dash."""
    return {word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)}


@dataclass(frozen=True)
class SentenceModel:
    """Weights of evidence and a bias; a sentence without evidence scores 0."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """text -> (document score, offending sentences)."""
        weights, bias, known = self.weights, self.bias, {}

        def of_word(word: str) -> frozenset[str]:
            hits = known.get(word)
            if hits is None:
                if len(known) > 200_000:
                    known.clear()
                # Most words have none: they share one empty set, so that the cache stays small.
                hits = known[word] = frozenset(evidence(word) & weights.keys()) or NO_EVIDENCE
            return hits

        def score(text: str) -> tuple[float, list[dict]]:
            if not any(map(of_word, set(WORD.findall(text.lower())))):
                return 0.0, []
            clean, offences = 0.0, []
            for sentence in SENTENCE.finditer(text):
                if found := set().union(*map(of_word, WORD.findall(sentence[0].lower()))):
                    z = bias + sum(weights[e] for e in found)
                    clean -= _softplus(z)
                    if z >= 0:
                        offences.append(
                            {"start": sentence.start(), "end": sentence.end(), "score": _sigmoid(z)}
                        )
            return -math.expm1(clean), offences

        return score


def _softplus(z: float) -> float:
    return z + math.log1p(math.exp(-z)) if z > 0 else math.log1p(math.exp(z))


def _sigmoid(z: float) -> float:
    return 1 / (1 + math.exp(-z)) if z > 0 else math.exp(z) / (1 + math.exp(z))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int
) -> DataFrame:
    """(label, weight, text) of at most ``per_class`` documents of either class, taken in hash
    order of the id. ``weight`` makes up for a class that was sampled. Rows without an id, a
    text or a label of 0 or 1 are left out; of several labels of one id the highest counts."""
    known = (
        labels.where(col(id_col).isNotNull() & col(label_col).isin(0, 1))
        .groupBy(col(id_col).alias("id"))
        .agg(F.max(col(label_col)).cast("int").alias("label"))
    )
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [
        known.where(F.col("label") == label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(per_class)
        .withColumn("weight", F.lit(max(1.0, totals.get(label, 0) / per_class)))
        for label in (0, 1)
    ]
    sample = F.broadcast(parts[0].unionByName(parts[1]))  # at most 2 * per_class rows
    texts = docs.select(col(id_col).alias("id"), col(text_col).cast("string").alias("text"))
    return texts.where(F.col("text").isNotNull()).join(sample, "id").select("label", "weight", "text")


def fit_sentence_model(
    sample: DataFrame, max_evidence: int = MAX_EVIDENCE, steps: int = 300
) -> SentenceModel:
    """Fit sentence weights to (label, weight, text) rows. Without both classes there is
    nothing to tell apart, and every text then scores 0."""
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not totals.get(0) or not totals.get(1):
        return SentenceModel({}, 0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = set(WORD.findall(text.as_py().lower()))
                for e in set().union(*map(evidence, words)):
                    counts.setdefault(e, [0, 0])[label] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()),
                 pa.array([c[0] for c in counts.values()], pa.int64()),
                 pa.array([c[1] for c in counts.values()], pa.int64())],
                names=["evidence", "clean", "toxic"],
            )

    counted = (
        sample.select("label", "text")
        .mapInArrow(count, "evidence string, clean bigint, toxic bigint")
        .groupBy("evidence")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    # Log odds of occurring in a toxic document, against their standard error.
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    kept = [
        r["evidence"]
        for r in counted.where((odds > 1) & (odds / error > 3))
        .orderBy((odds / error).desc(), "evidence")
        .limit(max_evidence)
        .collect()
    ]
    index = {e: i for i, e in enumerate(kept)}

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for text in batch.column(2):
                bag = []
                for sentence in SENTENCE.findall(text.as_py().lower()):
                    found = set().union(*map(evidence, set(WORD.findall(sentence))))
                    if known := sorted(index[e] for e in found & index.keys()):
                        bag.append(known)
                bags.append(bag)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bags, pa.list_(pa.list_(pa.int32())))],
                names=["label", "weight", "bag"],
            )

    bags = (
        sample.select("label", "weight", "text")
        .mapInArrow(featurise, "label int, weight double, bag array<array<int>>")
        .where(F.size("bag") > 0)
        .collect()
    )
    weights, bias = _fit_noisy_or(bags, len(kept), steps)
    return SentenceModel(dict(zip(kept, weights.tolist())), bias)


def _fit_noisy_or(bags: list, n_evidence: int, steps: int) -> tuple[np.ndarray, float]:
    """Adam on the log loss of the noisy-or of the sentences' logistic scores."""
    if not bags:
        return np.zeros(n_evidence), 0.0
    label = np.array([b["label"] for b in bags], float)
    doc_weight = np.array([b["weight"] for b in bags], float)
    doc = np.repeat(np.arange(len(bags)), [len(b["bag"]) for b in bags])
    sentences = [s for b in bags for s in b["bag"]]
    sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    item = np.fromiter((e for s in sentences for e in s), int)
    params, m, v = np.zeros(n_evidence + 1), 0.0, 0.0
    params[-1] = -2.0
    for step in range(1, steps + 1):
        z = params[-1] + np.bincount(sentence, params[item], len(sentences))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(-np.bincount(doc, np.logaddexp(0, z), len(bags)))
        toxic = np.maximum(1 - clean, 1e-9)
        # d loss / d z of a sentence: its score, times -(1 - P) / P where the document is toxic.
        pull = doc_weight * np.where(label == 1, -clean / toxic, 1.0)
        dz = pull[doc] * p / doc_weight.sum()
        grad = np.append(np.bincount(item, dz[sentence], n_evidence), dz.sum()) + 1e-5 * params
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad**2
        params = params - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return params[:-1], float(params[-1])


def score_toxicity(
    docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, ``score`` (0 to 1) and ``offences``, the sentences that
    score at least one half on their own, in code points. A null or empty text scores 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            scores, offences = zip(*(of(t.as_py() or "") for t in batch.column(1))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(offences, OFFENCES)],
                names=["id", "score", "offences"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(col(id_col).alias("id"), col(text_col).cast("string").alias("text"))
    scored = slim.mapInArrow(score, f"id {id_type}, score double, offences {OFFENCES_DDL}")
    return scored.select(F.col("id").alias(id_col), "score", "offences")


def drop_toxic(docs: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """The documents, all columns, that score less than one half."""

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = model.scorer()
        for texts in batches:  # one text at a time is a Python string, not the whole batch
            yield pa.array([of(t.as_py() or "")[0] < 0.5 for t in texts], pa.bool_())

    return docs.where(is_clean(col(text_col).cast("string")))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """The model for ``documents`` as ``labels.toxic`` marks them. A fifth of the ids, by
    crc32, is never learnt from, so that the model can be judged on it."""
    train = labels.where(hash_share("doc_id", 5) != 0)
    sample = labelled_sample(docs, train, "doc_id", "text", "toxic", MAX_DOCS_PER_CLASS)
    return fit_sentence_model(sample.checkpoint())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, with its offending sentences."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(hash_share("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offences",
    )
