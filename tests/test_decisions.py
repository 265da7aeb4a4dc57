"""Tests for the control loop's decision rules and the messages passed between its stages."""

import json
import time
import uuid
from datetime import date

from loamline.plans import decisions
from loamline.streaming import control_loop
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import (
    START,
    append_file,
    at,
    make_decision_payload,
    make_envelope,
    forecast,
    make_forecast_payload,
    delete_last_commits,
    message,
    make_reading,
    make_reading_payload,
    write_tables,
    zone,
)

ENVELOPE_KEYS = [
    "eventId",
    "eventType",
    "eventVersion",
    "occurredAt",
    "producer",
    "correlationId",
    "payload",
]


def read_topic_events(spark, topic_dir):
    """Read non-quarantined messages from a topic directory, adding the parsed JSON as ``event``."""
    rows = collect_rows(spark.read.parquet(str(topic_dir)))
    return [
        row | {"event": json.loads(row["message_value"])}
        for row in rows
        if row.get("topic") != "quarantine"
    ]


def test_window_bounds_are_inclusive(spark, tmp_path):
    rows = [
        make_reading(1, START, 30.0),
        make_reading(2, at(3, 1), 40.0),
        make_reading(3, START, 90.0, "south"),
    ]
    data_dir = write_tables(tmp_path, {"soil_readings": rows})

    windows = collect_rows(decisions.zone_window_avg(spark, data_dir))

    north_averages = {
        row["window_end"]: row["avg_moisture"]
        for row in windows
        if row["zone_id"] == "north"
    }
    assert north_averages == {
        at(n): mean for n, mean in enumerate([30, 30, 30, 30, 35, 35, 40, 40, 40])
    }


def test_decision_rule_checks_moisture_first_with_inclusive_thresholds(spark, tmp_path):
    cases = {
        "moist": (35.0, 85, "SKIP_IRRIGATION", 0.9),
        "moist once rounded": (34.9999996, 0, "SKIP_IRRIGATION", 0.9),
        "rain expected": (20.0, 60, "SKIP_IRRIGATION", 0.7),
        "dry": (34.9, 59, "START_IRRIGATION", 0.8),
        "dry, no forecast": (20.0, None, "START_IRRIGATION", 0.8),
    }
    tables = {
        "soil_readings": [
            make_reading(n, START, case[0], name)
            for n, (name, case) in enumerate(cases.items())
        ],
        "forecast_updates": [
            forecast(n, at(-9000), case[1], name)
            for n, (name, case) in enumerate(cases.items())
        ],
    }

    history = collect_rows(
        decisions.decision_backfill(spark, write_tables(tmp_path, tables))
    )

    assert {
        (row["zone_id"], row["decision"], row["confidence"]) for row in history
    } == {(name, *case[2:]) for name, case in cases.items()}


def test_single_day_backfill_preserves_other_partitions(spark, tmp_path, awkward_dir):
    before = collect_rows(
        decisions.decision_backfill(spark, awkward_dir, str(tmp_path))
    )
    first_day_files = sorted(
        (tmp_path / "decisions" / "decision_date=2024-03-30").iterdir()
    )

    day = date(2024, 3, 31)
    after = collect_rows(
        decisions.decision_backfill(spark, awkward_dir, str(tmp_path), day, day)
    )

    assert_same_rows(after, before)
    assert (
        sorted((tmp_path / "decisions" / "decision_date=2024-03-30").iterdir())
        == first_day_files
    )


def test_stream_matches_batch_with_custom_windows(spark, tmp_path):
    times = [at(seconds=seconds) for seconds in (0, 35, 45, 80, 145, 900)]
    envelopes = [
        make_envelope("a", "SoilReadingRegistered", make_reading_payload(30.0 + 2 * n))
        for n in range(len(times))
    ]
    tables = {
        "soil_readings": [
            make_reading(n, time, 30.0 + 2 * n) for n, time in enumerate(times)
        ],
        "forecast_updates": [forecast(9, times[2], 70)],
        "telemetry_messages": [
            *[
                message(n, time, envelope)
                for n, (time, envelope) in enumerate(zip(times, envelopes))
            ],
            message(
                9,
                times[2],
                make_envelope("b", "WeatherForecastUpdated", make_forecast_payload(70)),
            ),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    window_options = {"window_seconds": 100, "interval_seconds": 45}

    stream_df = control_loop.decision_stream(spark, data_dir, **window_options)
    batch_df = decisions.decision_backfill(spark, data_dir, **window_options).drop(
        "decision_date"
    )

    assert_same_rows(collect_rows(stream_df), collect_rows(batch_df))


def test_commands_apply_zone_rules_and_propagate_correlation_id(spark, tmp_path):
    zones = [
        zone("ready"),
        zone("repair", maintenance=True),
        zone("empty", volume=False),
        zone("both", maintenance=True, volume=False),
    ]
    payloads = [
        make_decision_payload(zone_id=name)
        for name in ("ready", "repair", "empty", "both", "unlisted")
    ]
    payloads += [
        make_decision_payload("SKIP_IRRIGATION", "ready"),
        make_decision_payload(zone_id="ready", confidenceScore=None),
    ]
    messages = [
        message(n, START, make_envelope("a", "Any", payload, f"chain-{n}"))
        for n, payload in enumerate(payloads)
    ]
    data_dir = write_tables(
        tmp_path / "in", {"zones": zones, "decision_messages": messages}
    )

    control_loop.irrigation_command_stream(spark, data_dir, str(tmp_path / "out"))

    events = {
        row["event"]["correlationId"]: row["event"]
        for row in read_topic_events(spark, tmp_path / "out" / "topics")
    }
    assert {
        correlation_id: event["payload"].get("reason")
        for correlation_id, event in events.items()
    } == {
        "chain-0": None,
        "chain-1": "ZONE_UNDER_MAINTENANCE",
        "chain-2": "RESERVOIR_INSUFFICIENT_VOLUME",
        "chain-3": "ZONE_UNDER_MAINTENANCE",
    }
    assert list(events["chain-0"]["payload"]) == ["zoneId", "cycleId", "startedAt"]
    assert list(events["chain-1"]["payload"]) == ["zoneId", "reason", "rejectedAt"]
    assert uuid.UUID(events["chain-0"]["payload"]["cycleId"])
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "topics" / "topic=quarantine")
    )
    assert [row.message_value for row in quarantined_df.collect()] == [
        messages[-1]["message_value"]
    ]


def test_end_to_end_job_publishes_exactly_once(
    spark, tmp_path, awkward_dir, awkward_tables
):
    outcomes = collect_rows(
        control_loop.sensor_to_irrigation_job(
            spark, awkward_dir, str(tmp_path), finish=True
        )
    )
    topic_dirs = ["ingest", "weather", "prediction/irrigation.decisions.v1", "farm"]
    published = {
        topic_dir: read_topic_events(spark, tmp_path / topic_dir)
        for topic_dir in topic_dirs
    }

    control_loop.sensor_to_irrigation_job(spark, awkward_dir, str(tmp_path))

    event_ids = [row["event"]["eventId"] for rows in published.values() for row in rows]
    assert len(set(event_ids)) == len(event_ids)
    for topic_dir, rows in published.items():
        assert len(read_topic_events(spark, tmp_path / topic_dir)) == len(rows) > 0
        key = "sensorId" if topic_dir == "ingest" else "zoneId"
        assert all(list(row["event"]) == ENVELOPE_KEYS for row in rows)
        assert all(row["message_key"] == row["event"]["payload"][key] for row in rows)
    assert spark.read.parquet(str(tmp_path / "ingest")).count() == len(
        awkward_tables["sensor_requests"]
    )
    decision_correlation_ids = {
        row["event"]["correlationId"] for row in published[topic_dirs[2]]
    }
    response_correlation_ids = [
        row["event"]["correlationId"] for row in published["farm"]
    ]
    assert len(decision_correlation_ids) == len(outcomes)
    assert set(response_correlation_ids) <= decision_correlation_ids
    assert len(response_correlation_ids) == sum(
        row["outcome"] not in ("NONE", "UNKNOWN_ZONE") for row in outcomes
    )


def test_stages_run_concurrently(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"zones": [zone("north")]})
    output_dir = f"{tmp_path}/out"
    checkpoint_dir = f"{tmp_path}/state"
    trigger_interval = "200 milliseconds"
    zones_path = f"{data_dir}/zones.parquet"
    requests_path = f"{data_dir}/landing/*"
    # Each stage starts while its input is still empty.
    queries = [
        control_loop.start_reading_ingest(
            spark,
            requests_path,
            f"{output_dir}/readings",
            f"{checkpoint_dir}/gate",
            trigger_interval,
        ),
        control_loop.start_message_routing(
            spark,
            [f"{output_dir}/readings"],
            f"{output_dir}/routed",
            f"{checkpoint_dir}/routing",
            trigger_interval,
        ),
        control_loop.start_decisions(
            spark,
            f"{output_dir}/routed",
            f"{output_dir}/decisions",
            f"{checkpoint_dir}/decisions",
            every=trigger_interval,
        ),
        control_loop.start_irrigation_commands(
            spark,
            f"{output_dir}/decisions/batch_id=*",
            zones_path,
            f"{output_dir}/events",
            f"{checkpoint_dir}/farm",
            trigger_interval,
        ),
    ]
    try:
        body = json.dumps(make_reading_payload())
        requests = [
            {"request_id": n, "received_at": at(n, 1), "body": body} for n in range(4)
        ]
        append_file(tmp_path / "staged", "sensor_requests", requests)
        (tmp_path / "in" / "landing").mkdir()
        (tmp_path / "staged" / "sensor_requests.parquet").rename(
            tmp_path / "in" / "landing" / "first"
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    # The reading at 3:01 closes the windows ending at minutes 1 to 3. Later windows stay open.
    events = read_topic_events(spark, tmp_path / "out" / "events")
    assert sorted(row["received_at"] for row in events) == [at(1), at(2), at(3)]
    assert {row["event"]["eventType"] for row in events} == {"IrrigationStarted"}


def test_batch_replay_preserves_published_decisions(spark, tmp_path):
    envelope = make_envelope("a", "SoilReadingRegistered", make_reading_payload())
    data_dir = write_tables(
        tmp_path / "in", {"telemetry_messages": [message(1, START, envelope)]}
    )
    stream_dirs = [str(tmp_path / "out"), str(tmp_path / "state")]
    original_rows = collect_rows(
        control_loop.decision_stream(spark, data_dir, *stream_dirs, finish=True)
    )

    delete_last_commits(tmp_path / "state")
    replayed_rows = collect_rows(
        control_loop.decision_stream(spark, data_dir, *stream_dirs)
    )

    assert len(original_rows) == 6
    assert_same_rows(replayed_rows, original_rows)


def test_ids_are_unique_across_batches(spark, tmp_path):
    for n in range(3):
        append_file(
            tmp_path,
            "sensor_requests",
            [
                {
                    "request_id": n,
                    "received_at": START,
                    "body": json.dumps(make_reading_payload()),
                }
            ],
        )

    query = control_loop.start_reading_ingest(
        spark,
        str(tmp_path / "sensor_requests.parquet"),
        str(tmp_path / "topics"),
        str(tmp_path / "state"),
        maxFilesPerTrigger=1,
    )
    query.awaitTermination()

    events = [row["event"] for row in read_topic_events(spark, tmp_path / "topics")]
    assert query.lastProgress["batchId"] == 2
    assert (
        len({event[name] for event in events for name in ("eventId", "correlationId")})
        == 6
    )


def test_wall_clock_trigger_fires_without_input_and_retains_forecast_state(
    spark, tmp_path
):
    messages = [
        message(
            1,
            START,
            make_envelope("a", "SoilReadingRegistered", make_reading_payload(10.0)),
        ),
        message(
            2,
            START,
            make_envelope("b", "SoilReadingRegistered", make_reading_payload(30.0)),
        ),
        message(
            4,
            START,
            make_envelope("c", "WeatherForecastUpdated", make_forecast_payload(90)),
        ),
        message(
            3,
            START,
            make_envelope("d", "WeatherForecastUpdated", make_forecast_payload(5)),
        ),
        message(
            5,
            START,
            make_envelope(
                "e", "WeatherForecastUpdated", make_forecast_payload(5, "south")
            ),
        ),
        message(6, START, "{cut off"),
    ]
    for row in messages:
        append_file(tmp_path, "telemetry_messages", [row])
    topic_dir = tmp_path / "topic"
    paths = (str(tmp_path / "telemetry_messages.parquet"),)

    def run_stream(window_seconds, min_triggers):
        query = control_loop.start_wall_clock_decisions(
            spark,
            *paths,
            str(topic_dir),
            str(tmp_path / "state"),
            window_seconds,
            interval_seconds=1,
        )
        while len(query.recentProgress) < min_triggers and not query.awaitTermination(
            0.1
        ):
            pass
        query.stop()
        rows = sorted(
            read_topic_events(spark, topic_dir), key=lambda row: row["batch_id"]
        )
        return [row["event"]["payload"] for row in rows]

    idle_decisions = run_stream(window_seconds=600, min_triggers=3)
    assert len(idle_decisions) >= 3
    assert {
        (
            row["zoneId"],
            row["averageSoilMoisturePercent"],
            row["rainProbabilityPercent"],
        )
        for row in idle_decisions
    } == {("north", 20.0, 90)}

    # After a restart, the old readings have expired from the window but the forecast still applies.
    time.sleep(1.5)
    append_file(
        tmp_path,
        "telemetry_messages",
        [
            message(
                7,
                START,
                make_envelope("f", "SoilReadingRegistered", make_reading_payload(5.0)),
            )
        ],
    )
    latest = run_stream(window_seconds=1, min_triggers=3)[-1]
    assert (
        latest["averageSoilMoisturePercent"],
        latest["decision"],
        latest["confidenceScore"],
    ) == (
        5.0,
        "SKIP_IRRIGATION",
        0.7,
    )
