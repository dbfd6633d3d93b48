"""Merging the rows of one person, against a plain union-find."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from estuary.functions.text import CSV_MISSING_TOKENS, WHITESPACE
from estuary.operators import people
from estuary.plans import contacts
from estuary.sources.tables import read_table

from .conftest import data_root


def merged(rows, columns, keys=people.CONTACT_KEYS):
    """What ``merge_people`` returns, by union-find over all rows."""
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tidy = []
    for number, row in enumerate(rows):
        values = [None if v is None or v.strip(WHITESPACE) in CSV_MISSING_TOKENS else v.strip(WHITESPACE) for v in row]
        tidy.append(values)
        low = [v and v.lower() for v in values]
        marks = [("all", tuple(low))]
        for i, key in enumerate(keys):
            held = tuple(low[columns.index(c)] for c in key)
            marks += [(i, held)] if None not in held else []
        for mark in marks:
            parent[find(number)] = find(mark)
    persons = defaultdict(list)
    for number, values in enumerate(tidy):
        persons[find(number)].append(values)
    found = Counter()
    for values in persons.values():
        best = []
        for column in zip(*values, strict=True):
            counts = Counter(v for v in column if v is not None)
            best.append(min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None)
        found[*best, len(values)] += 1
    return found


COLUMNS = ["first_name", "last_name", "address", "email", "node"]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def test_chains_of_links_are_one_person(spark):
    rng = random.Random(1)
    some = lambda *values: rng.choice([*values, None, "", " NA ", "nan"])
    rows = [
        (some("Ann", "ann ", "BO"), some("Ek", "ek"), some(*(f"{i} Way" for i in range(12))),
         some(*(f"p{i}@x.org" for i in range(60)), "P1@X.org "), some("a", "A"))
        for _ in range(500)
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert Counter(map(tuple, people.merge_people(table).collect())) == merged(rows, COLUMNS)
    assert people.merge_people(table.limit(0)).collect() == []


def test_a_very_common_email_adds_no_edges(spark):
    """A third of the rows share an email under different names, another third a name and address."""
    i = F.col("id")
    table = spark.range(3000).select(
        F.when(i % 3 == 1, F.lit("Ann")).otherwise(F.concat(F.lit("n"), i)).alias("first_name"),
        F.lit("Ek").alias("last_name"),
        F.lit("1 Way").alias("address"),
        F.when(i % 3 == 0, F.lit("info@x.org")).alias("email"),
        F.lit("x").alias("node"),
    ).drop("node")
    nodes = people.with_nodes(table, people.CONTACT_KEYS)
    assert people.link_edges(nodes).count() == 0
    found = sorted(r["source_rows"] for r in people.merge_people(table).collect())
    assert found == [1] * 1000 + [1000] * 2


def test_contacts_are_merged_like_a_plain_union_find(spark):
    for tables in ("odd", "sf0.01"):
        rows = read_table(spark, f"{data_root()}/{tables}", "contact_rows")
        found = Counter(map(tuple, contacts.merge_duplicate_contacts(spark, f"{data_root()}/{tables}").collect()))
        assert found == merged([tuple(r) for r in rows.collect()], rows.columns)


def test_values_are_shuffled_twice_only(spark):
    """By person and value, then by person: the values are many times more than the rows."""
    table = spark.createDataFrame([("Ann", "Ek", "1 Way", "a@x.org")], "first_name string, last_name string, address string, email string")
    plan = people.merge_people(table)._jdf.queryExecution().sparkPlan().toString()
    assert "Generate" in plan
    assert plan.partition("Generate")[0].count("HashAggregate") + plan.partition("Generate")[0].count("SortAggregate") <= 4
