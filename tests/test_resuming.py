"""Tests for resuming streams: open windows, late data, zone updates and long histories."""

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loamline.operators import tables
from loamline.streaming import (
    control_loop,
    expected_sql,
    farm_control,
    live_tables,
    monitoring,
    report_tables,
)
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.streams import read_payloads, make_start_decision
from tests.tables import (
    START,
    append_file,
    at,
    make_envelope,
    event,
    make_forecast_payload,
    message,
    make_reading,
    make_reading_payload,
    status,
    write_tables,
    zone,
)


def append_readings(data_dir, *readings):
    """Append (arrival time, moisture) readings to all three source tables that jobs read."""
    rows = {"soil_readings": [], "sensor_requests": [], "telemetry_messages": []}
    for received_at, moisture in readings:
        row_id = int((received_at - START).total_seconds())
        body = make_reading_payload(moisture)
        rows["soil_readings"].append(make_reading(row_id, received_at, moisture))
        rows["sensor_requests"].append(
            {"request_id": row_id, "received_at": received_at, "body": json.dumps(body)}
        )
        envelope = make_envelope(str(row_id), "SoilReadingRegistered", body)
        rows["telemetry_messages"].append(message(row_id, received_at, envelope))
    for table, table_rows in rows.items():
        append_file(data_dir, table, table_rows)


WINDOWED_JOBS = {
    control_loop.decision_stream: (
        expected_sql.DECISION_STREAM_FIXED,
        "irrigation.decisions.v1",
    ),
    control_loop.sensor_to_irrigation_job: (
        expected_sql.SENSOR_TO_IRRIGATION_JOB,
        "prediction/irrigation.decisions.v1",
    ),
    monitoring.sla_alert_stream: (expected_sql.SLA_ALERT_STREAM, "alerts.sla.v1"),
    monitoring.tumbling_window_stream: (expected_sql.TUMBLING_WINDOW_STREAM, "windows"),
}


@pytest.mark.parametrize("job", WINDOWED_JOBS, ids=lambda job: job.__name__)
def test_job_returns_published_rows_and_resumes_until_sealed(spark, tmp_path, job):
    sql, topic = WINDOWED_JOBS[job]
    limits = {"zone_id": "north", "min_moisture": 30.0, "max_moisture": 40.0}
    sla_event = event("a", "ZoneSlaLimitsUpdated", START, **limits)
    data_dir = write_tables(
        tmp_path / "in", {"zones": [zone("north")], "zone_events": [sla_event]}
    )
    dirs = [data_dir, str(tmp_path / "out")]

    def assert_published(cutoff, **options):
        rows = collect_rows(job(spark, *dirs, **options))
        final_rows = run_query(data_dir, sql)
        expected = [
            row
            for row in final_rows
            if row.get("window_end", row.get("breached_since")) < cutoff
        ]
        assert_same_rows(rows, expected)
        published_df = tables.read_or_empty(spark, "unused int", f"{dirs[1]}/{topic}")
        assert published_df.count() == len(rows)

    append_readings(data_dir, (at(0, 10), 10.0))
    assert_published(at(0, 10))

    append_readings(data_dir, (at(0, 40), 80.0), (at(1, 10), 80.0))
    assert_published(at(1, 10))
    assert_published(at(60), finish=True)

    append_readings(data_dir, (at(2), 10.0))
    with pytest.raises(ValueError, match="sealed"):
        job(spark, *dirs)


def test_open_windows_are_reported_separately_from_published_windows(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    append_readings(data_dir, (at(0, 10), 10.0), (at(4, 10), 80.0))
    control_loop.decision_stream(
        spark, data_dir, f"{tmp_path}/decisions", f"{tmp_path}/state"
    )
    monitoring.tumbling_window_stream(spark, data_dir, f"{tmp_path}/averages")

    pending_rows = collect_rows(
        control_loop.read_pending_decisions(spark, f"{tmp_path}/state")
    )
    open_windows_df = monitoring.get_open_tumbling_windows(
        spark, f"{data_dir}/soil_readings.parquet", f"{tmp_path}/averages"
    )

    assert {row["window_end"]: row["avg_moisture"] for row in pending_rows} == {
        at(5): 45.0,
        **{at(minute): 80.0 for minute in range(6, 10)},
    }
    assert "decision" not in pending_rows[0]
    assert open_windows_df.select("readings", "avg_moisture").collect() == [(2, 45.0)]


def test_late_forecast_is_applied_and_late_reading_is_quarantined(spark, tmp_path):
    dirs = [str(tmp_path / "in"), str(tmp_path / "out")]
    append_readings(dirs[0], (at(0, 30), 10.0), (at(10, 30), 10.0))
    control_loop.decision_stream(spark, *dirs)

    rain_forecast = make_envelope(
        "rain", "WeatherForecastUpdated", make_forecast_payload(90)
    )
    append_file(dirs[0], "telemetry_messages", [message(-1, at(1), rain_forecast)])
    append_readings(dirs[0], (at(6, 30), 20.0), (at(40), 10.0))
    decisions = collect_rows(control_loop.decision_stream(spark, *dirs, finish=True))

    actual = {
        row["window_end"]: (row["avg_moisture"], row["rain_probability"])
        for row in decisions
    }
    assert actual == {
        **{at(minute): (10.0, 0) for minute in range(1, 6)},
        at(11): (15.0, 90),
        **{at(minute): (10.0, 90) for minute in [*range(12, 16), *range(40, 46)]},
    }
    late_rows = collect_rows(
        spark.read.parquet(f"{dirs[1]}/irrigation.decisions.v1.late")
    )
    assert [row["received_at"] for row in late_rows] == [at(6, 30)]


def test_bounded_wall_clock_run_triggers_again_without_new_input(spark, tmp_path):
    append_readings(tmp_path, (START, 10.0), (at(90), 30.0))

    decisions = collect_rows(
        control_loop.decision_wall_clock_stream(
            spark, str(tmp_path), interval_seconds=5
        )
    )

    first_end, second_end = sorted(row["window_end"] for row in decisions)
    assert (second_end - first_end).total_seconds() >= 5
    assert {row["avg_moisture"] for row in decisions} == {20.0}


def test_zone_update_during_run_applies_to_next_decision(spark, tmp_path):
    def overwrite_zones(*zones):
        schema = "zone_id string, is_under_maintenance boolean, has_sufficient_volume boolean"
        spark.createDataFrame(zones, schema).write.mode("overwrite").parquet(
            f"{tmp_path}/zones"
        )

    def ingest_batch(name, *messages):
        append_file(tmp_path / name, "decision_messages", messages)
        (tmp_path / name / "decision_messages.parquet").rename(
            tmp_path / f"landed-{name}"
        )
        query.processAllAvailable()

    overwrite_zones(("north", False, True))
    paths = [f"{tmp_path}/{name}" for name in ("landed-*", "zones", "topics", "state")]
    query = control_loop.start_irrigation_commands(
        spark, *paths, every="100 milliseconds"
    )
    try:
        ingest_batch("first", make_start_decision(1, at(1)))
        overwrite_zones(("north", True, True), ("south", False, True))
        ingest_batch(
            "second",
            make_start_decision(2, at(2)),
            make_start_decision(3, at(2), "south"),
        )
    finally:
        query.stop()

    assert {
        row["chain"]: row.get("reason") for row in read_payloads(spark, paths[2])
    } == {
        "chain-1": None,
        "chain-2": "ZONE_UNDER_MAINTENANCE",
        "chain-3": None,
    }


def test_control_stream_finishes_each_cycle_once_and_populates_ledger(spark, tmp_path):
    dirs = [str(tmp_path / "in"), str(tmp_path / "out")]
    batches = [
        (
            [
                make_start_decision(0, at(0)),
                make_start_decision(1, at(1)),
                message(9, at(1), "{cut off"),
            ],
            [status(1, at(1))],
        ),
        (
            [make_start_decision(2, at(20)), make_start_decision(3, at(25))],
            [status(2, at(25), True)],
        ),
        (
            [make_start_decision(4, at(31))],
            [status(3, at(26), False), status(4, at(45), zone_id="x")],
        ),
    ]
    for messages, statuses in batches:
        append_file(dirs[0], "decision_messages", messages)
        append_file(dirs[0], "zone_status_updates", statuses)
        is_last = statuses is batches[-1][1]
        outcomes_df = farm_control.irrigation_control_stream(
            spark, *dirs, finish=is_last
        )

    assert [
        (r["outcome"], r["cycle_no"])
        for r in collect_rows(outcomes_df.orderBy("decided_at"))
    ] == [
        ("UNKNOWN_ZONE", None),
        ("STARTED", 1),
        ("SUPPRESSED", 1),
        ("ZONE_UNDER_MAINTENANCE", None),
        ("STARTED", 2),
    ]
    topic_dir = f"{dirs[1]}/irrigation.events.v1"
    assert Counter(
        (row["type"], row["chain"]) for row in read_payloads(spark, topic_dir)
    ) == {
        ("IrrigationStarted", "chain-1"): 1,
        ("IrrigationFinished", "chain-1"): 1,
        ("IrrigationRejected", "chain-3"): 1,
        ("IrrigationStarted", "chain-4"): 1,
    }
    quarantined_df = spark.read.parquet(f"{dirs[1]}/set_aside").select(
        "message_id", "cause"
    )
    assert sorted(quarantined_df.collect()) == [(0, "UNKNOWN_ZONE"), (9, "MALFORMED")]

    decoder_dirs = [f"{tmp_path}/tables", f"{tmp_path}/decoding"]
    for query in report_tables.start_irrigation_table(
        spark, f"{topic_dir}/batch_id=*", *decoder_dirs
    ):
        query.awaitTermination()
    ledger_df = live_tables.cycle_ledger_merge(spark, decoder_dirs[0])
    assert sorted(
        ledger_df.select("correlation_id", "status", "duration_seconds").collect()
    ) == [
        ("chain-1", "FINISHED", 1800),
        ("chain-4", "RUNNING", None),
    ]


def test_changelog_auto_compaction_preserves_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    log_path = str(tmp_path / "log")

    def get_latest_versions(changes_df):
        return changes_df.groupBy("key").agg(F.max("version").alias("version"))

    for batch_id in range(12):
        changes_df = spark.range(2).select(
            (F.col("id") * (batch_id + 1)).alias("key"),
            F.lit(batch_id).alias("version"),
        )
        tables.write_changelog(changes_df, log_path, batch_id, get_latest_versions)

    def expected_state_after(last_batch_id):
        return {0: last_batch_id} | {
            batch_id + 1: batch_id for batch_id in range(last_batch_id + 1)
        }

    assert dict(
        get_latest_versions(spark.read.parquet(log_path)).collect()
    ) == expected_state_after(11)
    assert dict(
        get_latest_versions(
            tables.read_changelog_before(changes_df, log_path, 11)
        ).collect()
    ) == expected_state_after(10)
    assert len(list((tmp_path / "log").glob("level=*/slot=*"))) == 5


@pytest.mark.parametrize(
    "job",
    [
        live_tables.decision_outcome_stream,
        live_tables.cycle_ledger_merge,
        live_tables.zone_state_stream,
        live_tables.zone_registry_upsert,
    ],
    ids=lambda job: job.__name__,
)
def test_stream_handles_timestamps_in_years_1_and_9999(spark, tmp_path, job):
    dirs = [
        write_tables(tmp_path / "in", {"zones": [zone("north")]}),
        str(tmp_path / "out"),
    ]
    append_file(dirs[0], "decision_messages", [make_start_decision(1, START)])
    for year in (1, 9999):
        ts = datetime(
            year, *((1, 1) if year == 1 else (12, 31, 23, 59)), tzinfo=timezone.utc
        )
        cycle = {
            "zone_id": "north",
            "cycle_id": "c",
            "started_at": ts,
            "finished_at": ts,
        }
        events = [
            event(f"{kind}-{year}", f"Irrigation{kind}", ts, "chain-1", **cycle)
            for kind in ("Started", "Finished")
        ]
        append_file(dirs[0], "irrigation_events", events)
        registration = event(
            str(year), "ZoneRegistered", ts, zone_id="north", hectares=1.0
        )
        append_file(dirs[0], "zone_events", [registration])

        assert job(spark, *dirs).count() == 1
