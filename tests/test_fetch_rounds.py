"""A second round of requests, planned from the replies of the first."""

import glob
import json
import os
import uuid

from estuary.plans import fetch
from estuary.sources.http import fetch_pages
from estuary.transport import Response


class Flaky:
    """Answers by what the URL says; each GET also leaves a file, as tasks share no memory."""

    def __init__(self, timeout=0):
        pass

    def get(self, url):
        folder, kind = url.split("#")
        seen = len(glob.glob(f"{folder}/{kind}-*"))
        open(f"{folder}/{kind}-{uuid.uuid4().hex}", "w").close()
        # Made up for the test, like all that is served here.
        person = {"name": {"first": "Ann", "last": "Ek"}, "gender": None, "location": {"country": "SE"}, "email": "a@x.org"}
        good = json.dumps({"results": [person, {"name": {}}]})
        replies = {
            "good": [(200, good)], "late": [(200, '{"results": [{"na'), (200, good)], "empty": [(200, '{"results": []}')],
            "down": [(None, None)] * 2, "refused": [(200, '{"error": "busy"}'), (503, "<html>")],
        }[kind]
        status, body = replies[min(seen, len(replies) - 1)]
        return Response(status, body, None if status else "no route", 1)


def test_only_pages_without_a_usable_reply_are_asked_for_again(spark, scratch_dir):
    asked = f"{scratch_dir}/asked"
    os.makedirs(asked)
    kinds = ["good", "late", "empty", "down", "refused"]
    requests = spark.createDataFrame([(i, f"{asked}#{k}") for i, k in enumerate(kinds)], "request_id long, request_url string")
    found = fetch.fetch_to_csv(requests, f"{scratch_dir}/out", partitions=3, transport_factory=Flaky)
    rows = {(r["request_url"].split("#")[1], r["position"], r["attempts"], r["first_name"], r["gender"]) for r in found.collect()}
    assert rows == {("good", 0, 1, "Ann", None), ("late", 0, 2, "Ann", None)}
    gets = [name.split("-")[0] for name in os.listdir(asked)]
    assert {k: gets.count(k) for k in kinds} == {"good": 1, "late": 2, "empty": 1, "down": 2, "refused": 2}
    unusable = {r["request_url"].split("#")[1] for r in spark.read.json(f"{scratch_dir}/out/unusable").collect()}
    assert unusable == {"down", "refused"}
    assert spark.read.json(f"{scratch_dir}/out/quarantine").count() == 2


def test_no_requests(spark, scratch_dir):
    requests = spark.createDataFrame([], "request_id long, request_url string")
    assert fetch.fetch_to_csv(requests, scratch_dir).collect() == []


class Large:
    """A megabyte for every GET, which also leaves a file."""

    def __init__(self, timeout=0):
        pass

    def get(self, url):
        open(f"{url}/{uuid.uuid4().hex}", "w").close()
        return Response(200, "x" * 2**20, None, 1)


def test_replies_are_handed_on_before_all_have_come(spark, scratch_dir):
    requests = spark.range(150).selectExpr("id AS request_id", f"'{scratch_dir}' AS request_url")
    found = fetch_pages(requests, partitions=1, transport_factory=Large)
    assert found.limit(1).collect()[0]["status_code"] == 200
    assert len(os.listdir(scratch_dir)) < 100


class Counted(str):
    """A text that counts how many of its kind the process holds."""

    held = 0

    def __new__(cls, text):
        Counted.held += 1
        return super().__new__(cls, text)

    def __del__(self):
        Counted.held -= 1


class Holding:
    """A megabyte for every GET; the time it says it took is the number of replies held by then."""

    def __init__(self, timeout=0):
        pass

    def get(self, url):
        body = Counted("x" * 2**20)
        return Response(200, body, None, Counted.held)


def test_a_task_holds_few_large_replies_at_once(spark):
    requests = spark.range(20).selectExpr("id AS request_id", "'page' AS request_url")
    found = fetch_pages(requests, partitions=1, transport_factory=Holding)
    most = found.selectExpr("max(elapsed_ms) AS held", "sum(length(body)) AS chars").first()
    assert most["chars"] == 20 * 2**20 and most["held"] <= 4
