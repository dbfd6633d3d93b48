"""Secret scan: known credential shapes, and strings too random to be words.

Known shapes (assignments to a secret-like name, access key ids, long hexadecimal strings) are
found by pattern. Every other long unbroken string is a candidate: within it, for each
character class, a window slides over the runs of that class and the Shannon entropy of the
window is kept up by adding the count of the character that enters and taking off the one that
leaves. Windows over the class's limit are merged into spans. Candidates that an allow list
names (UUIDs, placeholders, digests of published files) raise nothing; spans found by pattern
are never suppressed.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import col
from estuary.sources.tables import read_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
# Text without any of these in lower case holds no assignment; looking for them first is fast.
ASSIGNED_NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
# Runs of fewer than 16 digits can't match, so the length is part of the pattern.
HEX_STRING = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

BASE_KINDS = ("assign", "access", "hex")


class CharClass(NamedTuple):
    """Windows of ``width`` characters of ``alphabet`` with at least ``bits`` of entropy and
    ``digits`` digits, in runs of ``longest`` characters at most if that is given."""

    kind: str
    alphabet: str
    width: int
    bits: float
    digits: int = 0
    longest: int | None = None


# A random string of 24 characters has about 4.2 bits in the mixed alphabet, 4.0 in capitals
# and digits, and 3.4 in hexadecimal digits; words run together stay under these limits. In small
# letters they don't, so there digits are asked for. Runs too short for these windows have their own.
CLASSES = (
    CharClass("entropy_hex", r"[0-9A-Fa-f]", 24, 3.1),
    CharClass("entropy_upper", r"[A-Z0-9]", 24, 3.7),
    CharClass("entropy_lower", r"[a-z0-9]", 24, 3.7, digits=3),
    CharClass("entropy_mixed", r"[A-Za-z0-9+/_=-]", 24, 4.05),
    CharClass("entropy_hex", r"[0-9A-Fa-f]", 20, 3.0, longest=23),
    CharClass("entropy_upper", r"[A-Z0-9]", 20, 3.5, digits=2, longest=23),
    CharClass("entropy_lower", r"[a-z0-9]", 20, 3.5, digits=3, longest=23),
    CharClass("entropy_mixed", r"[A-Za-z0-9+/_=-]", 20, 3.85, digits=1, longest=23),
)

ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i).*(example|sample|placeholder|changeme|dummy|your[_-]).*",
    r"sha(256|384|512)-.*",
)

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "array<struct<kind:string,start:bigint,end:bigint>>"


def random_spans(run: str, width: int, bits: float, digits: int = 0) -> list[tuple[int, int]]:
    """Spans of ``run`` covered by windows whose character entropy is at least ``bits``,
    and that have at least ``digits`` digits."""
    share = [0.0] + [c * math.log2(c) for c in range(1, width + 2)]
    counts: dict[str, int] = defaultdict(int)
    # Entropy of a window = log2(width) - sum(c * log2(c)) / width over its character counts.
    total, most = 0.0, (math.log2(width) - bits) * width + 1e-9
    spans: list[tuple[int, int]] = []
    for i, ch in enumerate(run):
        n = counts[ch]
        total += share[n + 1] - share[n]
        counts[ch] = n + 1
        if i >= width:
            out = run[i - width]
            n = counts[out]
            total += share[n - 1] - share[n]
            counts[out] = n - 1
        if i >= width - 1 and total <= most and (not digits or sum(counts[d] for d in "0123456789") >= digits):
            start = i - width + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_spans(text: str, classes: Sequence[CharClass], allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Every (kind, start, end) in ``text``, by start, then by kind as declared."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    known = [(start, end) for _, start, end in found]
    for candidate in CANDIDATE.finditer(text):
        if allowed.fullmatch(candidate[0]):
            continue
        for kind, alphabet, width, bits, digits, longest in classes:
            for run in re.finditer(f"{alphabet}{{{width},}}", candidate[0]):
                if longest and len(run[0]) > longest:
                    continue
                at = candidate.start() + run.start()
                for start, end in random_spans(run[0], width, bits, digits):
                    span = (at + start, at + end)
                    if not any(a < span[1] and span[0] < b for a, b in known):
                        known.append(span)
                        found.append((kind, *span))
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, *(c.kind for c in classes)))}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    classes: Sequence[CharClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """One row per input row: the id and ``spans``, an array of (kind, start, end) in code
    points, end exclusive. A null or empty text has none; repeated rows are each scanned. A
    span of high entropy that overlaps one already found is not reported again."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end")
        suppress = re.compile("|".join(f"(?:{p})" for p in _scoped(allowed)) or r"(?!)")
        for batch in batches:
            spans = [
                [dict(zip(names, s)) for s in find_spans(t.as_py() or "", classes, suppress)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, SPANS)], names=["id", "spans"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(col(id_col).alias("id"), col(text_col).cast("string").alias("text"))
    found = slim.mapInArrow(scan, f"id {id_type}, spans {SPANS_DDL}")
    return found.select(F.col("id").alias(id_col), "spans")


def _scoped(patterns: Sequence[str]) -> list[str]:
    """A leading (?i) applies to its own pattern only."""
    return [f"(?i:{p[4:]})" if p.startswith("(?i)") else p for p in patterns]


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, a digest of their spans to
    compare runs by, and all spans as ``kind:start:end`` joined by commas."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
