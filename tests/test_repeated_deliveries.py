"""Messages are posted until they are delivered, and never again."""

import json
import os

from estuary.sinks.ledger import deliver_open, delivery_states, finished_runs, receipts_of


def webhook(down, log):
    """A made-up endpoint for the test: it is down for texts that hold one of the words ``down``,
    and notes every post in the folder ``log``."""

    class Webhook:
        def __init__(self, timeout):
            assert timeout == 10.0

        def post(self, url, payload):
            from estuary.transport import Response

            text = json.loads(payload)["text"]
            with open(os.path.join(log, url.rsplit("/", 1)[1]), "a") as posts:
                posts.write("x")
            failing = any(word in (text or "") for word in down)
            return Response(None, None, "refused", 0) if failing else Response(204, None, None, 0)

        def close(self):
            pass

    return Webhook


def posts(log):
    return {int(name): os.path.getsize(os.path.join(log, name)) for name in os.listdir(log)}


def run(spark, base, down, messages=None):
    os.makedirs(f"{base}/log", exist_ok=True)
    if messages is not None:
        messages = spark.createDataFrame(messages, "alert_id bigint, message string")
    factory = webhook(down, f"{base}/log")
    deliver_open(spark, f"{base}/ledger", "test://hook/{id}", messages, transport_factory=factory)
    states = delivery_states(spark, f"{base}/ledger").collect()
    assert len({r["alert_id"] for r in states}) == len(states)
    return {r["alert_id"]: (r["posts"], r["http_status"], r["delivered"]) for r in states}


def test_only_open_messages_are_posted_again(spark, scratch_dir):
    first = [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (4, None)]
    assert run(spark, scratch_dir, ["b", "c"], first) == {
        1: (1, 204, True), 2: (1, None, False), 3: (1, None, False), 4: (1, 204, True)
    }
    # The same messages once more and a new one: those that are known aren't queued twice.
    assert run(spark, scratch_dir, ["b"], first + [(5, "b too")]) == {
        1: (1, 204, True), 2: (2, None, False), 3: (2, 204, True), 4: (1, 204, True), 5: (1, None, False)
    }
    assert run(spark, scratch_dir, []) == {
        1: (1, 204, True), 2: (3, 204, True), 3: (2, 204, True), 4: (1, 204, True), 5: (2, 204, True)
    }
    assert posts(f"{scratch_dir}/log") == {1: 1, 2: 3, 3: 2, 4: 1, 5: 2}
    # Nothing is open: a further run posts nothing and forgets nothing.
    assert len(run(spark, scratch_dir, [])) == 5
    assert posts(f"{scratch_dir}/log") == {1: 1, 2: 3, 3: 2, 4: 1, 5: 2}


def test_a_run_reads_only_what_the_last_one_left_open(spark, scratch_dir):
    run(spark, scratch_dir, ["b"], [(1, "a"), (2, "b")])
    run(spark, scratch_dir, ["b"])
    ledger = f"{scratch_dir}/ledger"
    still_open = receipts_of(spark, ledger, finished_runs(spark, ledger)[-1:]).where("not delivered")
    assert still_open.inputFiles() and all("run=2/" in path for path in still_open.inputFiles())
    assert "PartitionFilters: [isnotnull(delivered" in still_open._jdf.queryExecution().toString()


def test_a_run_that_broke_off_counts_for_nothing(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/ledger/run=1/delivered=true")
    assert run(spark, scratch_dir, [], [(1, "a")]) == {1: (1, 204, True)}
    assert finished_runs(spark, f"{scratch_dir}/ledger") == [2]


def test_no_messages(spark, scratch_dir):
    assert run(spark, scratch_dir, []) == {}
    assert run(spark, scratch_dir, [], []) == {}
