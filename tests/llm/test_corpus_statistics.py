"""Source divergence, phrases and vector search against plain Python versions of them."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from estuary.llm import divergence, nearest, phrases

LONG = "one very long text goes on and on " * 3000
ODD = [
    (None, None, None), ("", "en", ""), (LONG, "en", "b"), ("ÉÄ écol\x00e K\x1cb   x y", "fr", "a|b"),
    ("\t .,;\n\x0b\x0c\r :!?", None, "a"), ("same row", "en", "a"), ("same row", "en", "a"), ("x" * 70_000, "", "a"),
]


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus(spark, seed, n=400):
    """A few hundred short texts of common and rare words, with the odd ones between."""
    rng = random.Random(seed)
    vocabulary = "The the cat Cat dog écran É1 two-part naïve ran, sat. on; a\tmat x|y".split(" ")
    rows = [
        (" ".join(rng.choice(vocabulary[: rng.randint(2, 15)]) for _ in range(rng.randint(0, 30))),
         rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "d", None]))
        for _ in range(n)
    ]
    rows += ODD
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    return rows, docs.withColumns({name: F.lit(1) for name in ("term", "count", "words", "share", "a", "rank")})


def expected_divergence(rows, least=10, top=10):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)

    def shares(count, kept):
        total = sum(count[t] for t in kept) + 2 * len(kept)
        return [1 + 10**9 * (count[t] + 2) // total for t in kept]

    found = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for of, s in counts if of == lang]
        usual = shares(sum((counts[lang, s] for s in sources), Counter()), kept)
        by_source = {s: shares(counts[lang, s], kept) for s in sources}
        for s, mine in by_source.items():
            apart = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(mine, by_source[o], strict=True)), o) for o in sources if o != s]
            more = [
                (-((p - q) ** 2 // (p + q)), t)
                for p, q, t in zip(mine, usual, kept, strict=True)
                if p > q and counts[lang, s][t]
            ]
            found |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(apart), 1)}
            found |= {(lang, s, "term", t, -v, i) for i, (v, t) in enumerate(sorted(more)[:top], 1)}
    return found


def test_divergence_equals_a_plain_count(spark):
    rows, docs = corpus(spark, 1)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == expected_divergence(rows)


def test_divergence_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 2)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 3)
    rows, docs = corpus(spark, 2)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == expected_divergence(rows)


def test_divergence_without_any_kept_term(spark):
    docs = spark.createDataFrame([("one", "en", "a"), ("two", "en", "b"), (None, "en", None)], "text string, lang string, source string")
    found = {tuple(r) for r in divergence.source_divergence(docs).collect()}
    assert ("en", "a", "pair", "", 0, 1) in found and len(found) == 6
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_shares_are_exact_beyond_64_bits(spark):
    big = 9 * 10**17
    row = spark.range(1).select(divergence.share(F.lit(big), F.lit(big * 3 + 7), F.lit(5)).alias("p")).first()
    assert row["p"] == 1 + 10**9 * (big + 2) // (big * 3 + 7 + 10)


def expected_phrases(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)], strict=False))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {
            p[i:j]
            for p, a in candidates.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and f[p[i:j]] <= a
        }
        ranked = []
        for p in candidates.keys() - within:
            a = f[p]
            score, _, left, right = min(
                (1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
            )
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {
            (lang, i, p.decode(), -a, left, right, n[lang], -score)
            for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)
        }
    return found


@pytest.mark.parametrize(("least", "top"), [(5, 2000), (20, 7)])
def test_phrases_equal_a_plain_count(spark, least, top):
    rows = [(text, lang or None, source) for text, lang, source in corpus(spark, 3)[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    found = {tuple(r) for r in phrases.collocations(docs, least=least, top=top).collect()}
    assert found == expected_phrases(rows, least, top)


def test_a_full_bitmap_changes_no_count(spark, monkeypatch):
    """Rare phrases that share a bit with frequent ones stay in the relations; here all do."""
    bits = phrases.BITMAP_BITS + phrases.BITS_PER_MAP
    monkeypatch.setattr(phrases, "bitmap", lambda rows, bit: np.full(bits // 8, 255, dtype="uint8"))
    rows, _ = corpus(spark, 4, 150)
    rows = [(text, lang or None, source) for text, lang, source in rows]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(r) for r in phrases.collocations(docs, least=8).collect()} == expected_phrases(rows, 8, 2000)


def test_phrases_of_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def expected_neighbours(rows, k, step):
    vectors = {}
    for i, vector in rows:
        if i is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(1024 * x) for x in vector]
            vectors[i] = min(vectors.get(i, whole), whole)
    found = set()
    for q in (i for i in vectors if i % step == 0):
        scores = [
            (-sum(x * y for x, y in zip(vectors[q], v, strict=True)), i)
            for i, v in vectors.items()
            if i != q and len(v) == len(vectors[q])
        ]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    rng = random.Random(6)
    common = [0.5, -0.25, 0.125, 0.0]
    rows = [(i, common if i % 3 == 0 else [rng.choice([-1, 1]) * rng.random() for _ in range(4)]) for i in range(900)]
    rows += [(1000, None), (1001, []), (1010, [1.0, None, 0.0, 0.0]), (1020, [math.nan] * 4), (1030, [math.inf] * 4)]
    rows += [(1040, [1.0, 2.0]), (1041, [3.0, 4.0]), (None, common), (-10, common), (30, common), (31, [9.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {name: F.lit(1) for name in ("id", "shard", "vector", "score")}
    )
    found = {tuple(r) for r in nearest.top_products(table, k=5, query_step=10).collect()}
    assert found == expected_neighbours(rows, 5, 10)
    assert nearest.top_products(table.limit(0)).collect() == []


def test_products_beyond_64_bits_stay_in_range():
    vectors = np.array([[2**62, 2**62], [-(2**62), -(2**62)], [1, 1]])
    assert nearest.products(vectors, np.array([4, 4])).tolist() == [2**63 - 1, -(2**63), 8]


def test_a_deep_tree_finds_what_brute_force_finds(monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 4)
    rng = np.random.default_rng(7)
    vectors = rng.integers(-5, 6, (500, 3))
    vectors[:170] = [1, -2, 3]
    ids = rng.permutation(500)
    tree = nearest.Tree(ids, vectors)
    for query_id, query in zip(ids[100:300], vectors[100:300], strict=True):
        scores = vectors @ query
        ranked = sorted(((int(s), -int(i)) for s, i in zip(scores, ids, strict=True) if i != query_id), reverse=True)
        assert sorted(tree.search(query, query_id, 7, nearest.LOWEST), reverse=True) == ranked[:7]
        floor = ranked[3][0]
        assert set(tree.search(query, query_id, 7, floor)) == {x for x in ranked[:7] if x[0] >= floor}
