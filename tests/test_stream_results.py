"""Tests each streaming job against its expected SQL with incremental input, restarts and a crash."""

import inspect
import random

import pytest

from loamline.streaming import (
    control_loop,
    delivery,
    expected_sql,
    farm_control,
    keyed_decisions,
    live_tables,
    model_rollout,
    monitoring,
    report_tables,
    revisions,
    timeline,
    watchdog,
)
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.tables import append_file, at, delete_last_commits

EXPECTED_SQL_BY_JOB = {
    control_loop.reading_ingest_stream: expected_sql.READING_INGEST_FIXED,
    control_loop.forecast_publish_job: expected_sql.FORECAST_PUBLISH_FIXED,
    control_loop.decision_stream: expected_sql.DECISION_STREAM_FIXED,
    control_loop.irrigation_command_stream: expected_sql.IRRIGATION_COMMAND_FIXED,
    control_loop.sensor_to_irrigation_job: expected_sql.SENSOR_TO_IRRIGATION_JOB,
    farm_control.irrigation_control_stream: expected_sql.IRRIGATION_CONTROL_STREAM,
    timeline.zone_timeline_stream: expected_sql.ZONE_TIMELINE_STREAM,
    revisions.decision_revision_stream: expected_sql.DECISION_REVISION_STREAM,
    watchdog.cycle_watchdog_stream: expected_sql.CYCLE_WATCHDOG_STREAM,
    keyed_decisions.decision_timer_stream: expected_sql.DECISION_STREAM_FIXED,
    model_rollout.decision_model_swap_stream: expected_sql.DECISION_MODEL_SWAP_FIXED,
    report_tables.telemetry_tables_stream: expected_sql.TELEMETRY_TABLES_STREAM,
    report_tables.loop_to_reports_job: expected_sql.LOOP_TO_REPORTS_JOB,
    delivery.event_dedup_stream: expected_sql.EVENT_DEDUP_STREAM,
    delivery.zone_rekey_stream: expected_sql.ZONE_REKEY_FIXED,
    delivery.registered_zone_filter_stream: expected_sql.REGISTERED_ZONE_FILTER_STREAM,
    live_tables.zone_registry_upsert: expected_sql.ZONE_REGISTRY_UPSERT,
    live_tables.latest_forecast_stream: expected_sql.LATEST_FORECAST_STREAM,
    live_tables.zone_state_stream: expected_sql.ZONE_STATE_STREAM,
    live_tables.cycle_ledger_merge: expected_sql.CYCLE_LEDGER_MERGE,
    live_tables.decision_outcome_stream: expected_sql.DECISION_OUTCOME_STREAM,
    monitoring.sla_alert_stream: expected_sql.SLA_ALERT_STREAM,
    monitoring.tumbling_window_stream: expected_sql.TUMBLING_WINDOW_STREAM,
    monitoring.sensor_silence_stream: expected_sql.SENSOR_SILENCE_STREAM,
    monitoring.ingest_metrics_stream: expected_sql.INGEST_METRICS_STREAM,
}

# Arrival time column per table. The two event tables are omitted as their rows arrive in any order.
ARRIVAL_TIME_COLUMNS = {
    "soil_readings": "received_at",
    "sensor_requests": "received_at",
    "telemetry_messages": "received_at",
    "decision_messages": "received_at",
    "forecast_updates": "received_at",
    "forecast_documents": "fetched_at",
    "zone_status_updates": "received_at",
}


def split_into_three_deliveries(table, rows, arrival_columns):
    """Split rows into three batches at tick boundaries, assigning ties to either side at random."""
    rng = random.Random(table)
    boundaries = [at(120), at(180)]
    batches = [[], [], []]
    for row in rows:
        if table in arrival_columns:
            ts = row[arrival_columns[table]]
            batch_index = sum(
                ts > boundary or (ts == boundary and rng.random() < 0.5)
                for boundary in boundaries
            )
        else:
            batch_index = rng.randrange(3)
        batches[batch_index].append(row)
    return batches


@pytest.mark.parametrize(
    "job",
    [
        control_loop.reading_ingest_stream,
        control_loop.forecast_publish_job,
        control_loop.decision_stream,
        control_loop.irrigation_command_stream,
        delivery.zone_rekey_stream,
    ],
)
def test_published_topics_match_expected_sql(spark, sample_dir, job):
    assert_same_rows(
        collect_rows(job(spark, sample_dir)),
        run_query(sample_dir, EXPECTED_SQL_BY_JOB[job]),
    )


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_results_match_expected_sql_after_restarts_and_replays(
    spark, tmp_path, awkward_tables, job
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    checkpoint_dir = tmp_path / "state"
    # Static lookup tables are written in full before the first run.
    lookup_tables = {"zones", "irrigation_labels"}
    lookup_tables |= {"zone_events"} if job is monitoring.sla_alert_stream else set()
    arrival_overrides = (
        {"irrigation_events": "occurred_at"}
        if job is watchdog.cycle_watchdog_stream
        else {}
    )
    batches_by_table = {
        table: split_into_three_deliveries(
            table, rows, ARRIVAL_TIME_COLUMNS | arrival_overrides
        )
        for table, rows in awkward_tables.items()
        if table not in lookup_tables
    }
    for table in lookup_tables:
        append_file(data_dir, table, awkward_tables[table])

    for batch_index in range(3):
        for table, batches in batches_by_table.items():
            append_file(data_dir, table, batches[batch_index])
        options = (
            {"finish": batch_index == 2}
            if "finish" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(
            spark, str(data_dir), str(output_dir), str(checkpoint_dir), **options
        )
        if batch_index == 1:
            delete_last_commits(checkpoint_dir)

    assert_same_rows(
        collect_rows(result_df), run_query(data_dir, EXPECTED_SQL_BY_JOB[job])
    )
