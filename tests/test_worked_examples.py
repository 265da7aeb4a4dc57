"""Tests for the complex reports, using small synthetic inputs and hand-computed results."""

import json

from loamline.plans import (
    decisions,
    forecasts,
    irrigation,
    replay,
    sensors,
    zone_status,
    zones,
)
from tests.comparison import collect_rows
from tests.tables import (
    CSV_HEADER,
    at,
    make_decision_payload,
    make_envelope,
    event,
    message,
    make_reading,
    status,
    write_tables,
)

MAINTENANCE = "ZONE_UNDER_MAINTENANCE"
NO_VOLUME = "RESERVOIR_INSUFFICIENT_VOLUME"


def collect_job_result(spark, data_dir, job, **tables):
    rows = collect_rows(job(spark, write_tables(data_dir, tables)))
    return sorted((tuple(row.values()) for row in rows), key=lambda row: row[:2])


def make_cycle_events(cycle_id, start_minute, finish_minute=None, zone_id="north"):
    """Build a cycle's start event and optional finish event at the given minute offsets."""
    ids = {"zone_id": zone_id, "cycle_id": cycle_id}
    events = [
        event(
            f"{cycle_id}+",
            "IrrigationStarted",
            at(start_minute),
            started_at=at(start_minute),
            **ids,
        )
    ]
    if finish_minute is not None:
        end = at(finish_minute)
        events.append(
            event(f"{cycle_id}-", "IrrigationFinished", end, finished_at=end, **ids)
        )
    return events


def test_redundant_starts(spark, tmp_path):
    # Cycle b has no finish event, so it runs until minute 35. Cycle c starts exactly when a ends.
    events = (
        make_cycle_events("a", 0, 10)
        + make_cycle_events("b", 5)
        + make_cycle_events("c", 10, 40)
        + make_cycle_events("d", 20, 21)
    )
    events += make_cycle_events("e", 40, 50) + make_cycle_events("f", 5, 6, "south")

    assert collect_job_result(
        spark, tmp_path, irrigation.redundant_starts, irrigation_events=events
    ) == [
        ("north", "b", at(5), 1, "a"),
        ("north", "c", at(10), 1, "b"),
        ("north", "d", at(20), 2, "b"),
    ]


def test_rejection_streaks(spark, tmp_path):
    rejections = [(0, MAINTENANCE), (90, MAINTENANCE), (91, NO_VOLUME), (95, NO_VOLUME)]
    events = [
        event(
            str(minute),
            "IrrigationRejected",
            at(minute),
            zone_id="north",
            reason=reason,
        )
        for minute, reason in rejections * 2
    ]
    events += make_cycle_events("a", 93)

    assert collect_job_result(
        spark, tmp_path, irrigation.rejection_streaks, irrigation_events=events
    ) == [
        ("north", 1, MAINTENANCE, at(0), at(90), 2, at(93)),
        ("north", 2, NO_VOLUME, at(91), at(91), 1, at(93)),
        ("north", 3, NO_VOLUME, at(95), at(95), 1, None),
    ]


def test_concurrent_irrigation_peak(spark, tmp_path):
    # North's two cycles overlap and count once. West starts as south stops. Minute 120 is midnight.
    events = make_cycle_events("a", 10, 130) + make_cycle_events("b", 20, 30)
    events += make_cycle_events("c", 25, 40, "south") + make_cycle_events(
        "d", 40, 60, "west"
    )

    job = irrigation.concurrent_irrigation_peak
    assert collect_job_result(spark, tmp_path, job, irrigation_events=events) == [
        (at(0), 2, at(25), 3),
        (at(60), 1, at(60), 1),
        (at(120), 1, at(120), 1),
    ]


def test_window_size_sweep(spark, tmp_path):
    # The first reading triggers irrigation on its own, but the average of both readings does not.
    readings = [make_reading(1, at(0, 30), 10.0), make_reading(2, at(2, 30), 70.0)]

    assert collect_job_result(
        spark, tmp_path, decisions.window_size_sweep, soil_readings=readings
    ) == [
        ("north", 60, 2, 1, 0),
        ("north", 300, 7, 2, 1),
        ("north", 900, 17, 2, 1),
        ("north", 3600, 62, 2, 1),
    ]


def test_reading_disorder_profile(spark, tmp_path):
    # Lags: none, none (arrived with the first), 60 s, 600 s. The last is future-dated (clock skew).
    times = [(20, 20), (20, 0), (21, 19), (22, 10), (23, 99)]
    readings = [
        make_reading(n, at(received_minute), measured_at=at(measured_minute))
        for n, (received_minute, measured_minute) in enumerate(times)
    ]

    assert collect_job_result(
        spark, tmp_path, sensors.reading_disorder_profile, soil_readings=readings
    ) == [
        ("north", 0, 4, 2, 0.5),
        ("north", 30, 4, 2, 0.5),
        ("north", 60, 4, 1, 0.25),
        ("north", 300, 4, 1, 0.25),
        ("north", 600, 4, 0, 0.0),
        ("north", 3600, 4, 0, 0.0),
    ]


def test_breach_response_time(spark, tmp_path):
    limits = {"zone_id": "north", "min_moisture": 30.0, "max_moisture": 50.0}
    tables = {
        "zone_events": [event("limits", "ZoneSlaLimitsUpdated", at(2), **limits)],
        "soil_readings": [
            make_reading(1, at(0, 30), 20.0),
            make_reading(2, at(20, 30), 25.0),
        ],
        "irrigation_events": make_cycle_events("too early", 1)
        + make_cycle_events("answer", 4)
        + make_cycle_events("between", 10),
    }

    assert collect_job_result(
        spark, tmp_path, zones.breach_response_time, **tables
    ) == [
        ("north", at(2), at(5), 20.0, at(4), 120),
        ("north", at(21), at(25), 25.0, None, None),
    ]


def test_forecast_revision_by_lead(spark, tmp_path):
    def make_forecast_document(fetch_id, minute, rain_probability_by_hour):
        hourly = {
            "time": [
                f"{at(60 * hour):%Y-%m-%dT%H:%M}" for hour in rain_probability_by_hour
            ],
            "temperature_2m": [20.0] * len(rain_probability_by_hour),
            "precipitation_probability": list(rain_probability_by_hour.values()),
        }
        return {
            "fetch_id": fetch_id,
            "zone_id": "north",
            "fetched_at": at(minute),
            "http_status": 200,
            "body": json.dumps({"hourly": hourly}),
        }

    # The final forecasts are 30 for hour 1 and 70 for hour 2. Hour 1 is over by the last fetch.
    documents = [
        make_forecast_document(1, 10, {1: 10, 2: 50}),
        make_forecast_document(2, 70, {1: 30, 2: 60}),
        make_forecast_document(3, 130, {1: 99, 2: 70}),
    ]

    job = forecasts.forecast_revision_by_lead
    assert collect_job_result(spark, tmp_path, job, forecast_documents=documents) == [
        (1, 2, 15.0, 20, 0),
        (2, 1, 20.0, 20, 1),
    ]


def test_zone_state_at_decision(spark, tmp_path):
    messages = [
        message(
            minute,
            at(minute),
            make_envelope(str(minute), "Any", make_decision_payload()),
        )
        for minute in (1, 2, 3, 4)
    ]
    statuses = [
        status(1, at(2)),
        status(3, at(3), True),
        status(2, at(3), False, False),
    ]
    statuses.append(status(4, at(4), False))

    job = zone_status.zone_state_at_decision
    rows = collect_job_result(
        spark, tmp_path, job, decision_messages=messages, zone_status_updates=statuses
    )

    assert [row[4:] for row in rows] == [
        (None, None, None, "UNKNOWN_ZONE"),
        (False, True, at(2), "APPROVED"),
        (True, False, at(3), MAINTENANCE),
        (False, False, at(4), NO_VOLUME),
    ]


def test_blocked_irrigation_audit(spark, tmp_path):
    # Maintenance runs from minute 10 to 20, and the reservoir is low from 15 to 25.
    statuses = [
        status(1, at(10), True),
        status(2, at(15), None, False),
        status(3, at(20), False),
    ]
    statuses.append(status(4, at(25), None, True))
    events = (
        make_cycle_events("a", 0, 10)
        + make_cycle_events("b", 5, 30)
        + make_cycle_events("c", 22, 23)
        + make_cycle_events("d", 25, 40)
    )

    job = zone_status.blocked_irrigation_audit
    assert collect_job_result(
        spark, tmp_path, job, irrigation_events=events, zone_status_updates=statuses
    ) == [
        ("north", "b", at(5), at(30), at(10), 600, 600, 900),
        ("north", "c", at(22), at(23), at(22), 0, 60, 60),
    ]


def test_exported_requests_are_numbered_by_file_and_line(spark, tmp_path):
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id in (7, 3)
        for line_no, text in [
            (3, "p,north,2,3,1"),
            (1, CSV_HEADER),
            (2, "p,north,1,2,0"),
        ]
    ]
    data_dir = write_tables(tmp_path / "in", {"replay_lines": lines})

    replay.replay_request_export(spark, data_dir, str(tmp_path / "out"))

    requests_df = spark.read.parquet(str(tmp_path / "out" / "sensor_requests.parquet"))
    assert sorted(requests_df.select("request_id", "file_id", "line_no").collect()) == [
        (0, 3, 2),
        (1, 3, 3),
        (2, 7, 2),
        (3, 7, 3),
    ]
