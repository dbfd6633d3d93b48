"""Every job with an exact result against its reference SQL, on the sf0.01 tables and on the
small tables with NULLs, repeated rows and repeated keys."""

import os
import random

import pyarrow.parquet as pq
import pytest

from estuary.plans import alerts, contacts, daily, events, exports, records, relay, runs, users
from estuary.streaming import jobs as streams

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (events.route_task_alerts, events.ROUTED_ALERTS_SQL, ()),
    (events.format_task_alerts, events.ALERT_MESSAGES_SQL, ()),
    (events.localize_event_times, events.LOCAL_EVENT_TIMES_SQL, ()),
    (events.dedupe_task_events, events.DISTINCT_EVENTS_SQL, ()),
    (events.retried_task_instances, events.RETRIED_INSTANCES_SQL, ()),
    (events.task_failure_rates, events.FAILURE_RATES_SQL, ()),
    (events.top_failing_tasks, events.TOP_FAILING_SQL, ()),
    (events.late_arriving_events, events.LATE_EVENTS_SQL, ()),
    (events.alert_counts_per_day, events.ALERTS_PER_DAY_SQL, ()),
    (events.alert_noise, events.ALERT_NOISE_SQL, ()),
    (events.run_state_consistency, events.RUN_STATE_MISMATCH_SQL, ()),
    (events.daily_task_outcomes, events.DAILY_OUTCOMES_SQL, ()),
    (events.zoned_daily_task_outcomes, events.ZONED_DAILY_OUTCOMES_SQL, ()),
    (events.latest_closed_day_events, events.LATEST_CLOSED_DAY_SQL, ()),
    (events.retry_recovery_rate, events.RECOVERY_RATES_SQL, ()),
    (events.task_duration_by_host, events.DURATIONS_BY_HOST_SQL, ()),
    (events.host_failure_hotspots, events.HOST_FAILURE_SHARES_SQL, ()),
    (events.stuck_task_instances, events.STUCK_INSTANCES_SQL, ()),
    (events.curate_task_events, events.CURATED_EVENTS_SQL, ()),
    (events.worker_concurrency, events.WORKER_CONCURRENCY_SQL, ()),
    (events.failure_causes, events.FAILURE_CAUSES_SQL, ()),
    (events.explain_failed_runs, events.FAILED_RUN_CAUSES_SQL, ()),
    (events.load_task_attempts, events.TASK_ATTEMPTS_SQL, ()),
    (runs.run_sla_misses, runs.SLA_MISSES_SQL, ()),
    (runs.daily_run_states, runs.RUNS_PER_DAY_SQL, ()),
    (runs.run_duration_stats, runs.DURATION_STATS_SQL, ()),
    (runs.schedule_gaps, runs.SCHEDULE_GAPS_SQL, ()),
    (runs.run_queue_delay, runs.QUEUE_DELAY_SQL, ()),
    (relay.latest_xcom_values, relay.LATEST_VALUES_SQL, ()),
    (relay.relay_run_messages, relay.RELAY_MESSAGES_SQL, ()),
    (relay.relay_missing_sources, relay.MISSING_SOURCES_SQL, ()),
    (records.read_transform_parquet, records.ALL_RECORDS_SQL, ()),
    (records.drop_incomplete_records, records.COMPLETE_RECORDS_SQL, ()),
    (records.quarantine_incomplete_records, records.QUARANTINED_RECORDS_SQL, ()),
    (records.count_complete_records, records.COMPLETE_COUNT_SQL, ()),
    (records.profile_complete_records, records.COMPLETE_PROFILE_SQL, ()),
    (records.column_null_profile, records.NULL_PROFILE_SQL, ()),
    (records.preview_records, records.PREVIEW_SQL, ()),
    (daily.clean_records_by_day, daily.DAILY_REPORT_SQL, ()),
    (contacts.normalize_contact_text, contacts.TIDY_CONTACTS_SQL, ()),
    (contacts.filter_contacts_county_ci, contacts.COUNTY_CONTACTS_SQL, ()),
    (contacts.dedupe_contact_rows, contacts.DISTINCT_CONTACTS_SQL, ()),
    (contacts.contacts_per_county, contacts.PER_COUNTY_SQL, ()),
    (contacts.contact_duplicate_summary, contacts.DUPLICATE_SUMMARY_SQL, ()),
    (users.parse_api_bodies, users.BODY_CLASSES_SQL, ()),
    (users.explode_user_results, users.EXPLODED_RECORDS_SQL, ("record",)),
    (users.require_user_fields, users.RECORD_CHECKS_SQL, ()),
    (users.project_user_fields, users.FLAT_RECORDS_SQL, ()),
    (users.serialize_user_records, users.SERIALIZED_RECORDS_SQL, ("json",)),
    (users.dedupe_users_by_uuid, users.DEDUPED_USERS_SQL, ()),
    (users.users_per_country, users.USERS_PER_COUNTRY_SQL, ()),
    (users.api_status_summary, users.STATUS_SUMMARY_SQL, ()),
    (users.unrecovered_pages, users.UNRECOVERED_SQL, ()),
    (users.user_age_profile, users.AGE_PROFILE_SQL, ()),
    (exports.clean_records_to_csv, records.COMPLETE_RECORDS_SQL, ()),
    (exports.extract_county_contacts_to_xml, exports.COUNTY_EXPORT_SQL, ()),
    (exports.rows_written_report, exports.ROWS_WRITTEN_SQL, ()),
    (exports.write_contacts_xml, exports.COUNTY_EXPORT_PARSED_SQL, ()),
    (exports.ingest_user_api_to_csv, exports.CLEANED_USERS_CSV_SQL, ()),
    (exports.read_user_jsonl, exports.LANDED_RECORDS_SQL, ()),
    (exports.write_users_jsonl, exports.CLEANED_USERS_JSONL_SQL, ()),
    (exports.write_records_csv_roundtrip, records.COMPLETE_RECORDS_SQL, ()),
    (exports.write_single_file_csv, exports.SINGLE_FILE_SQL, ()),
    (exports.overwrite_output_rerun, exports.RERUN_COUNTS_SQL, ()),
    (alerts.deliver_alert_webhooks, alerts.DELIVERED_ALERTS_SQL, ()),
    (streams.daily_outcomes_stream, streams.DAILY_OUTCOMES_STREAM_SQL, ()),
    (streams.zoned_daily_outcomes_stream, streams.ZONED_OUTCOMES_STREAM_SQL, ()),
    (streams.task_state_upsert, streams.TASK_STATE_SQL, ()),
    (streams.relay_messages_stream, streams.RELAY_STREAM_SQL, ()),
    (streams.ingest_user_api_stream, streams.INGESTED_RECORDS_SQL, ()),
    (streams.alert_task_events_stream, streams.STREAMED_ALERTS_SQL, ()),
    (streams.alert_incidents_stream, streams.INCIDENTS_STREAM_SQL, ()),
]

DATASETS = ["sf0.01", "odd", "odd-in-parts"]
TABLES = ("contact_rows", "api_responses", "transform_records", "dag_runs", "task_events", "xcom_entries",
          "alert_rules")


@pytest.fixture(scope="module")
def parted_tables(tmp_path_factory):
    """The odd tables with every table a folder of seven Parquet files, rows shuffled across
    them, so redelivered copies, repeated keys and one workflow's runs sit in different files
    and tasks: partial aggregates, dedupe and window stitching must merge across tasks."""
    out = tmp_path_factory.mktemp("parted")
    src = os.path.join(data_root(), "odd")
    for t in TABLES:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        order = list(range(table.num_rows))
        random.Random(7).shuffle(order)
        shuffled = table.take(order)
        folder = out / f"{t}.parquet"
        folder.mkdir()
        step = max(1, -(-shuffled.num_rows // 7))
        for i in range(7):
            part = shuffled.slice(i * step, step)
            if part.num_rows or i == 0:
                pq.write_table(part, str(folder / f"part-{i:02d}.parquet"))
    return str(out)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql, json_cols, request):
    if dataset == "odd-in-parts":
        tables_dir = request.getfixturevalue("parted_tables")
    else:
        tables_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {dataset} tables")
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, json_cols)
