"""Output schemas of every job: column names, order and types are part of each job's
interface, and downstream readers depend on them."""

import os

import pytest

from estuary.plans import alerts
from estuary.plans import contacts
from estuary.plans import events
from estuary.plans import exports
from estuary.plans import records
from estuary.plans import relay
from estuary.plans import runs
from estuary.plans import users
from estuary.streaming import jobs as streams

from .conftest import data_root

SCHEMAS = [
    (events.failure_causes, "cause string, events bigint, final_failures bigint, tasks bigint, first_seen timestamp, last_seen timestamp"),
    (events.explain_failed_runs, "dag_id string, run_id string, task_id string, map_index int, failed_at timestamp, reason string, failed_instances bigint, blocked_instances bigint"),
    (events.load_task_attempts, "dag_id string, task_id string, run_id string, map_index int, try_number int, queued_at timestamp, started_at timestamp, ended_at timestamp, outcome string, hostname string, duration_s double"),
    (streams.alert_incidents_stream, "dag_id string, started_at timestamp, last_alert_at timestamp, alerts bigint, tasks bigint"),
    (events.worker_concurrency, "hostname string, hour_start timestamp, max_running bigint"),
    (events.curate_task_events, "event_id bigint, dag_id string, task_id string, run_id string, map_index int, try_number int, status string, logical_date timestamp, event_ts timestamp, received_at timestamp, hostname string, duration_s double, log_url string, error string, day date"),
    (events.alert_counts_per_day, "day date, status string, alerts bigint"),
    (events.alert_noise, "rule_id int, day date, alerts bigint, recovered bigint"),
    (events.task_queue_wait, "dag_id string, task_id string, day date, attempts bigint, mean_wait_s double, p95_wait_s double"),
    (streams.alert_task_events_stream, "event_id bigint, dag_id string, task_id string, run_id string, status string, logical_date timestamp, message string"),
    (users.api_status_summary, "status_code int, requests bigint, pages bigint, mean_elapsed_ms double"),
    (exports.clean_records_to_csv, "record_id bigint, customer_name string, segment string, country string, amount double, quantity int, unit_price double, discount double, is_active boolean, signup_date date, updated_at timestamp, notes string"),
    (records.column_null_profile, "column_name string, rows bigint, nulls bigint, nans bigint, empties bigint"),
    (contacts.contact_duplicate_summary, "rows bigint, distinct_rows bigint, distinct_tidy_rows bigint, duplicate_rows bigint"),
    (contacts.contacts_per_county, "county_key string, rows bigint, distinct_rows bigint"),
    (records.count_complete_records, "complete_rows bigint"),
    (streams.daily_outcomes_stream, "window_start timestamp, window_end timestamp, status string, events bigint"),
    (runs.daily_run_states, "day date, state string, runs bigint"),
    (events.daily_task_outcomes, "window_start timestamp, window_end timestamp, status string, events bigint"),
    (contacts.dedupe_contact_rows, "first_name string, last_name string, company_name string, address string, city string, county string, state string, zip string, phone1 string, phone2 string, email string, web string"),
    (events.dedupe_task_events, "event_id bigint, dag_id string, task_id string, run_id string, map_index int, try_number int, status string, logical_date timestamp, event_ts timestamp, received_at timestamp, hostname string, duration_s double, log_url string, error string"),
    (users.dedupe_users_by_uuid, "uuid string, first_name string, last_name string, gender string, country string, email string, first_seen timestamp, fetches bigint"),
    (alerts.deliver_alert_webhooks, "alert_id bigint, message string, http_status int, error string"),
    (events.distinct_task_instances_per_day, "day date, instances bigint"),
    (records.drop_incomplete_records, "record_id bigint, customer_name string, segment string, country string, amount double, quantity int, unit_price double, discount double, is_active boolean, signup_date date, updated_at timestamp, notes string"),
    (users.explode_user_results, "response_id bigint, position int, record string"),
    (exports.extract_county_contacts_to_xml, "first_name string, last_name string, company_name string, address string, city string, county string, state string, zip string, phone1 string, phone2 string, email string, web string"),
    (contacts.filter_contacts_county_ci, "first_name string, last_name string, company_name string, address string, city string, county string, state string, zip string, phone1 string, phone2 string, email string, web string"),
    (events.format_task_alerts, "event_id bigint, message string"),
    (events.host_failure_hotspots, "hostname string, day date, attempts bigint, failed_or_retried bigint, failure_share double, day_failure_share double"),
    (streams.ingest_user_api_stream, "response_id bigint, position int, country string, email string, first_name string, gender string, last_name string"),
    (exports.ingest_user_api_to_csv, "country string, email string, first_name string, gender string, last_name string"),
    (events.late_arriving_events, "event_id bigint, dag_id string, status string, event_ts timestamp, received_at timestamp, delay_s double"),
    (events.latest_closed_day_events, "event_id bigint, dag_id string, task_id string, run_id string, status string, event_ts timestamp"),
    (relay.latest_xcom_values, "dag_id string, run_id string, task_id string, map_index int, key string, value string, pushed_at timestamp, pushes bigint"),
    (events.localize_event_times, "event_id bigint, event_ts_utc timestamp, event_ts_local timestamp_ntz"),
    (contacts.normalize_contact_text, "first_name string, last_name string, company_name string, address string, city string, county string, state string, zip string, phone1 string, phone2 string, email string, web string"),
    (exports.overwrite_output_rerun, "rows_after_first bigint, rows_after_second bigint"),
    (users.parse_api_bodies, "response_id bigint, status_code int, parsed boolean, has_results boolean, n_results int"),
    (records.preview_records, "record_id bigint, customer_name string, segment string, country string, amount double, quantity int, unit_price double, discount double, is_active boolean, signup_date date, updated_at timestamp, notes string"),
    (records.profile_complete_records, "column_name string, n bigint, mean double, stddev double, min_num double, max_num double, min_text string, max_text string"),
    (users.project_user_fields, "response_id bigint, position int, first_name string, last_name string, gender string, country string, email string"),
    (records.quarantine_incomplete_records, "record_id bigint, missing_columns array<string>"),
    (records.read_transform_parquet, "record_id bigint, customer_name string, segment string, country string, amount double, quantity int, unit_price double, discount double, is_active boolean, signup_date date, updated_at timestamp, notes string"),
    (exports.read_user_jsonl, "response_id bigint, position int, email_state string, email string, gender string, first_name string, country string"),
    (streams.relay_messages_stream, "dag_id string, run_id string, source_data string, transformed_data string, final_data string"),
    (relay.relay_missing_sources, "dag_id string, run_id string, reason string"),
    (relay.relay_run_messages, "dag_id string, run_id string, source_data string, transformed_data string, final_data string"),
    (users.require_user_fields, "response_id bigint, position int, valid boolean, missing array<string>"),
    (events.retried_task_instances, "dag_id string, task_id string, run_id string, map_index int, retries bigint, attempts int, final_status string"),
    (events.retry_recovery_rate, "dag_id string, task_id string, retried_instances bigint, recovered bigint, recovery_rate double"),
    (events.route_task_alerts, "event_id bigint, dag_id string, task_id string, run_id string, map_index int, try_number int, status string, logical_date timestamp, event_ts timestamp, log_url string"),
    (exports.rows_written_report, "rows_written bigint"),
    (runs.run_duration_quantiles, "dag_id string, runs bigint, p50_s double, p95_s double"),
    (runs.run_duration_stats, "dag_id string, runs bigint, mean_s double, min_s double, max_s double"),
    (runs.run_queue_delay, "dag_id string, runs bigint, mean_schedule_lag_s double, mean_start_lag_s double, max_start_lag_s double"),
    (runs.run_sla_misses, "dag_id string, day date, runs bigint, late_runs bigint, max_lateness_s double"),
    (events.run_state_consistency, "dag_id string, run_id string, state string, bad_instances bigint"),
    (runs.schedule_gaps, "dag_id string, gap_start timestamp, gap_end timestamp, missed bigint"),
    (users.serialize_user_records, "response_id bigint, position int, json string"),
    (events.stuck_task_instances, "dag_id string, task_id string, run_id string, map_index int, status string, since timestamp, age_s double"),
    (events.task_duration_by_host, "hostname string, day date, attempts bigint, mean_duration_s double, max_duration_s double"),
    (events.task_failure_rates, "dag_id string, task_id string, attempts bigint, failed bigint, retried bigint, failure_rate double"),
    (streams.task_state_upsert, "dag_id string, task_id string, run_id string, map_index int, status string, try_number int, event_ts timestamp, hostname string, event_id bigint"),
    (events.top_failing_tasks, "rank int, dag_id string, task_id string, failures bigint"),
    (users.unrecovered_pages, "request_url string, attempts bigint, last_attempt timestamp, last_status int"),
    (users.user_age_profile, "gender string, users bigint, aged bigint, mean_age double, min_age int, max_age int"),
    (users.users_per_country, "country string, users bigint"),
    (exports.write_contacts_xml, "first_name string, last_name string, company_name string, address string, city string, county string, state string, zip string, phone1 string, phone2 string, email string, web string"),
    (exports.write_records_csv_roundtrip, "record_id bigint, customer_name string, segment string, country string, amount double, quantity int, unit_price double, discount double, is_active boolean, signup_date date, updated_at timestamp, notes string"),
    (exports.write_single_file_csv, "data_files int, rows_read bigint"),
    (exports.write_users_jsonl, "first_name string, last_name string, gender string, country string, email string"),
    (streams.zoned_daily_outcomes_stream, "window_start timestamp, window_end timestamp, status string, events bigint"),
    (events.zoned_daily_task_outcomes, "window_start timestamp, window_end timestamp, status string, events bigint"),
]


@pytest.mark.parametrize("job,ddl", SCHEMAS, ids=[j.__name__ for j, _ in SCHEMAS])
def test_output_schema(spark, job, ddl):
    df = job(spark, os.path.join(data_root(), "sf0.001"))
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == ddl
