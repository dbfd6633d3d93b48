"""Language identification by a bit-sliced Bloom filter of letter trigrams.

Each trigram that is common in some language is entered under a few hashes. A slot holds one bit
for each language, so the slots' conjunction names at once all languages that have the trigram.
A text's trigrams are looked up together, and each language's bits counted. A filter also says
yes to some trigrams that it was never given, more often for a language that fills more slots;
that share is known and taken off before the languages are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import col, hash_share
from estuary.sources.tables import read_table

UNDETERMINED = "und"

# A trigram belongs to a language if it makes up this share of its trigrams at least (which also
# bounds their number), and this part of its share in the language that uses it most.
LEAST_SHARE = 1e-5
LEAST_PART = 0.2

SLOT_HASHES = 3
SLOTS_PER_TRIGRAM = 16
BLOCK_LETTERS = 1 << 21  # counted at a time
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio: spreads neighbouring values


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it isn't a letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigrams(text: str) -> np.ndarray:
    """One number for each letter of the text, made up of it and what stands on either side:
    the neighbouring letter, or a blank for anything else."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = np.full(len(codes) + 2, 32, np.uint64)
    letters[1:-1] = _letters()[codes]
    grams = letters[:-2] << np.uint64(42) | letters[1:-1] << np.uint64(21) | letters[2:]
    return grams[letters[1:-1] != 32]


@dataclass(frozen=True)
class LanguageFilter:
    """``slots``: a row of language bits, 64 languages to a column, for each slot."""

    languages: tuple[str, ...]
    slots: np.ndarray

    @staticmethod
    def build(members: dict[str, np.ndarray]) -> LanguageFilter:
        languages = tuple(sorted(members))
        most = max((len(own) for own in members.values()), default=0)
        rows = 1 << max(6, (SLOTS_PER_TRIGRAM * most - 1).bit_length()) if most else 64
        slots = np.zeros((rows, -(-len(languages) // 64)), np.uint64)
        for i, language in enumerate(languages):
            for slot in LanguageFilter.slots_of(members[language], rows):
                np.bitwise_or.at(slots[:, i // 64], slot, np.uint64(1) << np.uint64(i % 64))
        return LanguageFilter(languages, slots)

    @staticmethod
    def slots_of(grams: np.ndarray, rows: int) -> list[np.ndarray]:
        mixed = grams * MIX
        mixed ^= mixed >> np.uint64(29)
        mixed *= MIX
        bits = np.uint64(rows.bit_length() - 1)
        return [(mixed >> (np.uint64(64) - bits * np.uint64(k + 1))).astype(np.int64) & (rows - 1)
                for k in range(min(SLOT_HASHES, 64 // int(bits)))]

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """For each language, which part of the trigrams it has, without the false positives
        that its filled slots make likely."""
        found = None
        slots = self.slots_of(grams, len(self.slots))
        for slot in slots:
            bits = self.slots[slot]
            found = bits if found is None else found & bits
        hits, filled = np.zeros(len(self.languages)), np.zeros(len(self.languages))
        for i in range(len(self.languages)):
            bit = np.uint64(1) << np.uint64(i % 64)
            hits[i] = np.count_nonzero(found[:, i // 64] & bit) / len(grams)
            filled[i] = self._filled(i, bit)
        false = filled ** len(slots)
        return np.maximum(0, (hits - false) / np.maximum(1e-9, 1 - false))

    def _filled(self, i: int, bit: np.uint64) -> float:
        known = self.__dict__.setdefault("_known", {})
        if i not in known:
            known[i] = np.count_nonzero(self.slots[:, i // 64] & bit) / len(self.slots)
        return known[i]

    def predict(self, text: str) -> tuple[str, float]:
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        shares = self.shares(grams)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / max(1e-9, shares.sum()))


def count_trigrams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, trigram, n) over all texts with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def counted(lang: str) -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
            sizes.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)],
                names=["lang", "trigram", "n"],
            )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = trigrams(text.as_py())
                held.setdefault(lang, []).append(grams)
                sizes[lang] = sizes.get(lang, 0) + len(grams)
                if sizes[lang] > BLOCK_LETTERS:
                    yield counted(lang)
        for lang in list(held):
            yield counted(lang)

    return (
        docs.select(col(lang_col).cast("string").alias("lang"), col(text_col).cast("string").alias("text"))
        .dropna()
        .mapInArrow(count, "lang string, trigram bigint, n bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
    )


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """A filter from the trigram counts of all ``docs`` that have a text and a language."""
    counts = count_trigrams(docs, text_col, lang_col).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))  # a row for each language
    shares = counts.join(F.broadcast(totals), "lang").select(
        "lang", "trigram", (F.col("n") / F.col("total")).alias("share")
    )
    common = shares.where(F.col("share") >= LEAST_SHARE)  # at most 1 / LEAST_SHARE for a language
    most = common.groupBy("trigram").agg(F.max("share").alias("most"))
    kept = common.join(most, "trigram").where(F.col("share") >= LEAST_PART * F.col("most"))
    members: dict[str, list[int]] = {row["lang"]: [] for row in totals.collect()}
    for row in kept.select("lang", "trigram").toLocalIterator():
        members[row["lang"]].append(row["trigram"])
    return LanguageFilter.build(
        {lang: np.array(own, np.int64).view(np.uint64) for lang, own in members.items()}
    )


def identify_languages(
    docs: DataFrame, languages: LanguageFilter, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score``, the language's part of what
    all languages got (0 to 1). Texts that are null or have no letter are ``und`` with score 0,
    as is everything if no language was learnt. Of languages that tie the first by name wins."""
    sent = docs.sparkSession.sparkContext.broadcast(languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(col(id_col).alias("id"), col(text_col).cast("string").alias("text"))
    found = slim.mapInArrow(identify, f"id {id_type}, lang_pred string, score double")
    return found.select(F.col("id").alias(id_col), "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A quarter of the ids, by crc32, is never learnt from."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(hash_share("doc_id", 4) != 2)))
    held_out = F.coalesce(hash_share("doc_id", 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
