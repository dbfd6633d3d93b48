"""One job exports every county to documents of its own."""

import csv
import os
from urllib.parse import unquote

from estuary.plans.exports import export_contacts_by_county
from estuary.sinks.xml import read_xml
from estuary.sources.csv import CONTACT_COLUMNS, text_schema


def contact(number, county):
    return {"first_name": f"n{number}", "email": ' "x"\n<y> & z ', "zip": "007", "county": county}


def export(spark, base, contacts):
    with open(f"{base}/contacts.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, CONTACT_COLUMNS, restval="", quoting=csv.QUOTE_ALL)
        writer.writeheader()
        writer.writerows(contacts)
    rows = export_contacts_by_county(spark, f"{base}/contacts.csv", f"{base}/out").collect()
    folders = [name for name in os.listdir(f"{base}/out/xml") if name.startswith("county_key=")]
    documents = {}
    for name in folders:
        path = f"{base}/out/xml/{name}"
        key = unquote(name.removeprefix("county_key="))
        documents[None if key == "__HIVE_DEFAULT_PARTITION__" else key] = sorted(
            tuple(r) for r in read_xml(spark, path, text_schema(CONTACT_COLUMNS)).collect()
        )
    report = {r["county_key"]: r["rows_written"] for r in spark.read.parquet(f"{base}/out/report").collect()}
    assert report == {key: len(found) for key, found in documents.items()}
    return rows, documents


def test_each_county_has_its_own_documents(spark, scratch_dir):
    # Made-up contacts with untidy counties.
    counties = ["Dallas", " DALLAS\t", "dallas", "St. John/the Baptist", "007", "NAN", " null ", "", "  ", "Ørsted"]
    contacts = [contact(i, county) for i, county in enumerate(counties)] + [contact(0, "Dallas ")]
    rows, documents = export(spark, scratch_dir, contacts)
    assert {key: len(found) for key, found in documents.items()} == {
        "dallas": 3, "st. john/the baptist": 1, "007": 1, None: 4, "ørsted": 1
    }
    assert len(rows) == len(counties)
    blank = [tuple(v or None for v in r[1:]) for r in rows]  # an empty element reads as NULL
    assert sorted(map(str, blank)) == sorted(str(r) for found in documents.values() for r in found)

    # A later run leaves no county of an earlier one.
    _, documents = export(spark, scratch_dir, [contact(1, "Cook")])
    assert list(documents) == ["cook"]


def test_no_contacts(spark, scratch_dir):
    assert export(spark, scratch_dir, []) == ([], {})
