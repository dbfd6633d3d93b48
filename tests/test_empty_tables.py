"""Every job runs on tables that have their schemas but no rows."""

import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from estuary.plans import contacts, exports, records
from estuary.sinks.files import data_files

from .conftest import data_root
from .test_schemas import SCHEMAS

TABLES = ("contact_rows", "api_responses", "transform_records", "dag_runs", "task_events", "xcom_entries",
          "alert_rules")


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    out = tmp_path_factory.mktemp("empty")
    src = os.path.join(data_root(), "sf0.001")
    for t in TABLES:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), str(out / f"{t}.parquet"))
    return str(out)


@pytest.mark.parametrize("job", [j for j, _ in SCHEMAS], ids=[j.__name__ for j, _ in SCHEMAS])
def test_job_runs_on_empty_tables(spark, empty_tables, job):
    job(spark, empty_tables).write.format("noop").mode("overwrite").save()


def test_summaries_of_empty_tables(spark, empty_tables):
    assert records.count_complete_records(spark, empty_tables).collect()[0].complete_rows == 0
    assert {r.n for r in records.profile_complete_records(spark, empty_tables).collect()} == {0}
    s = contacts.contact_duplicate_summary(spark, empty_tables).collect()[0]
    assert (s.rows, s.distinct_rows, s.distinct_tidy_rows, s.duplicate_rows) == (0, 0, 0, 0)


def test_empty_export_is_an_empty_document(spark, empty_tables, tmp_path):
    out = str(tmp_path / "xml")
    assert exports.extract_county_contacts_to_xml(spark, empty_tables, out_dir=out).count() == 0
    files = data_files(spark, out)
    assert len(files) == 1
    root = ET.parse(files[0][0].replace("file:", "")).getroot()
    assert root.tag == "records" and len(root) == 0
