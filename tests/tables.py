"""Builders for synthetic test rows and tables."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", tz="UTC")
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
BOOL = pa.bool_()
EVENT_COLUMNS = {
    "event_id": TEXT,
    "event_type": TEXT,
    "event_version": INT,
    "occurred_at": TIMESTAMP,
    "producer": TEXT,
    "correlation_id": TEXT,
}
MESSAGE_COLUMNS = {
    "message_id": LONG,
    "message_key": TEXT,
    "message_value": TEXT,
    "received_at": TIMESTAMP,
}
IRRIGATION_PAYLOAD_FIELDS = {
    "zone_id": TEXT,
    "cycle_id": TEXT,
    "started_at": TIMESTAMP,
    "finished_at": TIMESTAMP,
    "duration_seconds": INT,
    "reason": TEXT,
    "rejected_at": TIMESTAMP,
}
ZONE_PAYLOAD_FIELDS = {
    "zone_id": TEXT,
    "name": TEXT,
    "hectares": DOUBLE,
    "crop_type": TEXT,
    "soil_type": TEXT,
    "min_moisture": DOUBLE,
    "max_moisture": DOUBLE,
}
TABLE_COLUMNS = {
    "soil_readings": {
        "reading_id": LONG,
        "sensor_id": TEXT,
        "zone_id": TEXT,
        "moisture": DOUBLE,
        "temperature": DOUBLE,
        "measured_at": TIMESTAMP,
        "received_at": TIMESTAMP,
    },
    "sensor_requests": {"request_id": LONG, "received_at": TIMESTAMP, "body": TEXT},
    "telemetry_messages": {**MESSAGE_COLUMNS, "topic": TEXT},
    "decision_messages": MESSAGE_COLUMNS,
    "forecast_documents": {
        "fetch_id": LONG,
        "zone_id": TEXT,
        "fetched_at": TIMESTAMP,
        "http_status": INT,
        "body": TEXT,
    },
    "forecast_updates": {
        "update_id": LONG,
        "zone_id": TEXT,
        "rain_probability": INT,
        "forecast_temperature": DOUBLE,
        "window_hours": INT,
        "source_name": TEXT,
        "received_at": TIMESTAMP,
    },
    "irrigation_events": {
        **EVENT_COLUMNS,
        "payload": pa.struct(IRRIGATION_PAYLOAD_FIELDS),
    },
    "zone_events": {**EVENT_COLUMNS, "payload": pa.struct(ZONE_PAYLOAD_FIELDS)},
    "zones": {
        "zone_id": TEXT,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "is_under_maintenance": BOOL,
        "has_sufficient_volume": BOOL,
    },
    "replay_lines": {"file_id": LONG, "line_no": LONG, "line_text": TEXT},
    "irrigation_labels": {
        "label_id": LONG,
        "zone_id": TEXT,
        "judged_at": TIMESTAMP,
        "needs_water": BOOL,
    },
    "zone_status_updates": {
        "status_id": LONG,
        "zone_id": TEXT,
        "received_at": TIMESTAMP,
        "is_under_maintenance": BOOL,
        "has_sufficient_volume": BOOL,
    },
    "sensor_checks": {
        "check_id": LONG,
        "sensor_id": TEXT,
        "checked_at": TIMESTAMP,
        "probe_moisture": DOUBLE,
    },
}

# Two hours before midnight UTC and three hours before the Central European DST transition.
START = datetime(2024, 3, 30, 22, tzinfo=timezone.utc)
CSV_HEADER = "sensorId,zoneId,soilMoisturePercent,soilTemperatureCelsius,_passoSimulado"


def at(minutes=0, seconds=0, microseconds=0):
    return START + timedelta(
        minutes=minutes, seconds=seconds, microseconds=microseconds
    )


def format_rfc3339(time):
    return f"{time:%Y-%m-%dT%H:%M:%SZ}"


def append_file(data_dir, table, rows):
    """Append one Parquet file to a table, simulating an ingestion job."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(TABLE_COLUMNS[table])), path
    )


def write_tables(data_dir, tables):
    """Write all tables, using an empty file for any table missing from ``tables``."""
    for table in TABLE_COLUMNS:
        append_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def delete_last_commits(checkpoint_dir):
    """Delete each query's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        batch_ids = [
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        ]
        if batch_ids:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


def make_reading(reading_id, received_at, moisture=30.0, zone_id="north", **overrides):
    return {
        "reading_id": reading_id,
        "sensor_id": "probe-1",
        "zone_id": zone_id,
        "moisture": moisture,
        "temperature": 20.0,
        "measured_at": received_at,
        "received_at": received_at,
        **overrides,
    }


def make_sensor_check(check_id, checked_at, probe_moisture=30.0, sensor_id="probe-1"):
    return {
        "check_id": check_id,
        "sensor_id": sensor_id,
        "checked_at": checked_at,
        "probe_moisture": probe_moisture,
    }


def forecast(update_id, received_at, rain_probability, zone_id="north"):
    return {
        "update_id": update_id,
        "zone_id": zone_id,
        "rain_probability": rain_probability,
        "forecast_temperature": 25.0,
        "window_hours": 12,
        "source_name": "feed",
        "received_at": received_at,
    }


def zone(zone_id, latitude=0.0, longitude=0.0, maintenance=False, volume=True):
    return {
        "zone_id": zone_id,
        "latitude": latitude,
        "longitude": longitude,
        "is_under_maintenance": maintenance,
        "has_sufficient_volume": volume,
    }


def status(status_id, received_at, maintenance=None, volume=None, zone_id="north"):
    return {
        "status_id": status_id,
        "zone_id": zone_id,
        "received_at": received_at,
        "is_under_maintenance": maintenance,
        "has_sufficient_volume": volume,
    }


def event(event_id, event_type, occurred_at, correlation_id="chain", **payload):
    return {
        "event_id": event_id,
        "event_type": event_type,
        "event_version": 1,
        "occurred_at": occurred_at,
        "producer": "farm",
        "correlation_id": correlation_id,
        "payload": payload,
    }


def make_envelope(event_id, event_type, payload, correlation_id="chain"):
    return {
        "eventId": event_id,
        "eventType": event_type,
        "eventVersion": 1,
        "occurredAt": format_rfc3339(START),
        "producer": "test",
        "correlationId": correlation_id,
        "payload": payload,
    }


def message(message_id, received_at, value):
    return {
        "message_id": message_id,
        "topic": "telemetry.readings.v1",
        "message_key": None,
        "message_value": json.dumps(value) if isinstance(value, dict) else value,
        "received_at": received_at,
    }


def make_reading_payload(moisture=30.0, zone_id="north", **overrides):
    return {
        "sensorId": "probe-1",
        "zoneId": zone_id,
        "soilMoisturePercent": moisture,
        "soilTemperatureCelsius": 20.0,
        "measuredAt": format_rfc3339(START),
        **overrides,
    }


def make_forecast_payload(rain_probability, zone_id="north"):
    return {
        "zoneId": zone_id,
        "rainProbabilityPercent": rain_probability,
        "forecastTemperatureCelsius": 25.5,
        "forecastWindowHours": 12,
        "source": "feed",
    }


def make_decision_payload(decision="START_IRRIGATION", zone_id="north", **overrides):
    return {
        "zoneId": zone_id,
        "decision": decision,
        "windowStart": format_rfc3339(at(-5)),
        "windowEnd": format_rfc3339(START),
        "averageSoilMoisturePercent": 30.0,
        "rainProbabilityPercent": 10,
        "confidenceScore": 0.8,
        "modelVersion": "v1",
        **overrides,
    }
