"""Tests for strict decoding and exact encoding. All messages, valid or malformed, are synthetic."""

import json
import random
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from loamline.functions.clock import format_rfc3339, parse_rfc3339
from loamline.plans import forecasts, readings, replay
from loamline.streaming import control_loop
from tests.comparison import run_query, collect_rows
from tests.tables import (
    CSV_HEADER,
    START,
    at,
    message,
    make_reading,
    make_reading_payload,
    write_tables,
    zone,
)


def make_request_rows(bodies):
    return [
        {"request_id": n, "received_at": START, "body": body}
        for n, body in enumerate(bodies)
    ]


def test_rfc3339_is_parsed_strictly_and_formatted_in_utc(spark):
    cases = {
        "2025-11-04T01:45:07-04:30": "2025-11-04T06:15:07Z",
        "2025-11-04T06:15:07.999999999Z": "2025-11-04T06:15:07Z",
        "2025-11-05T05:14:07+22:59": "2025-11-04T06:15:07Z",
        "2024-03-31T02:30:00Z": "2024-03-31T02:30:00Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59Z",
        "0001-01-01T00:00:00Z": "0001-01-01T00:00:00Z",
        "2025-11-04": None,
        "2025-11-04 06:15:07Z": None,
        "2025-11-04T06:15:07": None,
        "2025-11-04T06:15Z": None,
        "2025-02-30T06:15:07Z": None,
        "2025-11-04T06:15:60Z": None,
        "2025-11-04T06:15:07+24:00": None,
        "2025-11-04T06:15:07Z\n": None,
        "": None,
    }
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")

    assert (
        dict(
            input_df.select(
                "text", format_rfc3339(parse_rfc3339(F.col("text")))
            ).collect()
        )
        == cases
    )


def test_quarantine_reason_is_first_failed_validation_rule(spark, tmp_path):
    cases = [
        (make_reading_payload(0), None),
        (make_reading_payload(100, soilTemperatureCelsius=-10), None),
        (make_reading_payload(None, soilTemperatureCelsius=60, sensorId=" "), None),
        (make_reading_payload("38.5"), "MALFORMED_JSON"),
        (make_reading_payload(sensorId=7731), "MALFORMED_JSON"),
        (make_reading_payload(float("nan")), "MALFORMED_JSON"),
        ([make_reading_payload()], "MALFORMED_JSON"),
        (
            make_reading_payload(250, "", sensorId="", measuredAt="unsynced"),
            "INVALID_TIMESTAMP",
        ),
        (make_reading_payload(250, "", sensorId=None), "MISSING_SENSOR_ID"),
        (make_reading_payload(250, ""), "MISSING_ZONE_ID"),
        (
            make_reading_payload(100.1, soilTemperatureCelsius=70),
            "MOISTURE_OUT_OF_RANGE",
        ),
        (make_reading_payload(-0.1), "MOISTURE_OUT_OF_RANGE"),
        (make_reading_payload(soilTemperatureCelsius=-15), "TEMPERATURE_IMPLAUSIBLE"),
    ]
    data_dir = write_tables(
        tmp_path,
        {"sensor_requests": make_request_rows(json.dumps(body) for body, _ in cases)},
    )

    rejection_reasons = {
        row["request_id"]: row["reason"]
        for row in collect_rows(readings.request_quarantine(spark, data_dir))
    }

    assert [rejection_reasons.get(n) for n in range(len(cases))] == [
        reason for _, reason in cases
    ]


def test_exported_messages_are_compact_and_sorted_by_sensor_and_reading(
    spark, tmp_path
):
    rows = [
        make_reading(n, at(n // 20), 30.0, sensor_id=f"probe-{n % 20}")
        for n in range(20000)
    ]
    data_dir = write_tables(tmp_path / "in", {"soil_readings": rows[::-1] + rows[:100]})

    assert readings.reading_wire_export(
        spark, data_dir, str(tmp_path / "out")
    ).count() == len(rows)

    files = list((tmp_path / "out").rglob("*.parquet"))
    # On average, a stored message is smaller than its two UUIDs as text (72 bytes).
    assert sum(path.stat().st_size for path in files) < 72 * len(rows)
    for path in files:
        stored_rows = (
            spark.read.parquet(str(path)).select("key", "reading_id").collect()
        )
        assert stored_rows == sorted(stored_rows)


def test_exported_messages_match_wire_format_exactly(spark, tmp_path):
    rng = random.Random(0)
    moisture_values = [41.0, 27.3, 0.0, 100.0, 0.0001, 0.002, 0.1 + 0.2]
    moisture_values += [
        round(rng.uniform(0.001, 100), rng.randrange(1, 18)) for _ in range(2000)
    ]
    sensor_id = 'pró"be\\\n/🌱'
    rows = [
        make_reading(n, at(microseconds=999999), moisture, sensor_id=sensor_id)
        for n, moisture in enumerate(moisture_values)
    ]
    data_dir = write_tables(
        tmp_path, {"soil_readings": [*rows, rows[0], make_reading(-1, START, 101.0)]}
    )

    messages = collect_rows(readings.reading_wire_export(spark, data_dir))

    assert sorted(row["reading_id"] for row in messages) == list(
        range(len(moisture_values))
    )
    ids = set()
    for row in messages:
        moisture = moisture_values[row["reading_id"]]
        payload = make_reading_payload(
            int(moisture) if moisture.is_integer() else moisture,
            sensorId=sensor_id,
            soilTemperatureCelsius=20,
        )
        assert row["message_key"] == sensor_id
        assert row["payload_json"] == json.dumps(
            payload, separators=(",", ":"), ensure_ascii=False
        )
        event = json.loads(row["message_value"])
        ids |= {uuid.UUID(event["eventId"]), uuid.UUID(event["correlationId"])}
        assert list(event.items()) == [
            ("eventId", event["eventId"]),
            ("eventType", "SoilReadingRegistered"),
            ("eventVersion", 1),
            ("occurredAt", event["occurredAt"]),
            ("producer", "telemetry-ingestion"),
            ("correlationId", event["correlationId"]),
            ("payload", payload),
        ]
        occurred_at = datetime.strptime(event["occurredAt"], "%Y-%m-%dT%H:%M:%S%z")
        assert abs((datetime.now(timezone.utc) - occurred_at).total_seconds()) < 3600
    assert len(ids) == 2 * len(messages)


def test_log_line_rounding_matches_python_float_formatting(spark, tmp_path):
    values = [n / 100 for n in range(-1000, 6001, 5)] + [
        -0.04,
        0.049999999999999996,
        1e-9,
    ]
    rows = [
        make_reading(n, START, abs(value), temperature=value)
        for n, value in enumerate(values)
    ]
    data_dir = write_tables(tmp_path / "in", {"soil_readings": rows})

    readings.reading_log_lines(spark, data_dir, str(tmp_path / "out"))

    log_lines = [
        line
        for path in (tmp_path / "out" / "log").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(log_lines) == sorted(
        f"[stub publish] sensor=probe-1 zone=north moisture={abs(value):.1f}% "
        f"temp={value:.1f}C measuredAt=2024-03-30T22:00:00Z"
        for value in values
    )


@pytest.mark.parametrize(
    "temperatures, rain, hours, outlook",
    [
        ([7, 12, 18, 14], [35, 15, 72, 40], 4, (4, 72, 12.75)),
        ([3, 8, 41], [6, 9, 97], 2, (2, 9, 5.5)),
        ([-4, 17, 26], [0, 100, 55], 12, (3, 100, 13.0)),
        ([10, None, 20], [-5], 0, (3, 0, 10.0)),
        ([], [], 12, None),
    ],
)
def test_forecast_horizon_reports_max_rain_probability_and_mean_temperature(
    spark, tmp_path, temperatures, rain, hours, outlook
):
    body = json.dumps(
        {"hourly": {"temperature_2m": temperatures, "precipitation_probability": rain}}
    )
    document = {
        "fetch_id": 1,
        "zone_id": "north",
        "fetched_at": START,
        "http_status": 200,
        "body": body,
    }
    data_dir = write_tables(tmp_path, {"forecast_documents": [document]})

    rows = forecasts.forecast_horizons(spark, data_dir, [hours]).collect()

    assert [tuple(row[3:]) for row in rows] == ([outlook] if outlook else [])


def test_csv_line_numbers_are_sequential_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": [
            CSV_HEADER,
            *[f"probe-{n},north,30,20,{n // 7}" for n in range(900)],
        ],
        "short.csv": [CSV_HEADER, "", "probe,north,30,20,0"],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "csv" / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    replay.ingest_csv_files(
        session, str(tmp_path / "csv"), str(tmp_path / "replay_lines.parquet")
    )

    ingested_rows = run_query(
        tmp_path,
        "SELECT parse_filename(file_path) AS name, line_no, line_text FROM replay_lines",
    )
    assert sorted(tuple(row.values()) for row in ingested_rows) == [
        (name, n + 1, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]


def test_replay_export_round_trips_through_ingestion(spark, tmp_path, awkward_dir):
    accepted_df = replay.replay_csv_load(spark, awkward_dir).filter(F.col("accepted"))

    replay.replay_request_export(spark, awkward_dir, str(tmp_path))
    published_df = control_loop.reading_ingest_stream(spark, str(tmp_path))

    columns = ["sensor_id", "zone_id", "moisture", "temperature"]
    expected = accepted_df.select(*columns, format_rfc3339("measured_at")).collect()
    assert expected
    assert sorted(published_df.select(*columns, "measured_at").collect()) == sorted(
        expected
    )
