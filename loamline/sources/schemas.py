"""Explicit schemas for the input tables and their JSON columns. Schema inference is never used."""

SOIL_READINGS_SCHEMA = """
    reading_id bigint, sensor_id string, zone_id string, moisture double, temperature double,
    measured_at timestamp, received_at timestamp
"""

SENSOR_CHECKS_SCHEMA = (
    "check_id bigint, sensor_id string, checked_at timestamp, probe_moisture double"
)

SENSOR_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, body string"

# ``topic`` must come last because it is the partition column. A stream that starts on an empty
# directory matches later batches to this schema by position.
TELEMETRY_MESSAGES_SCHEMA = """
    message_id bigint, message_key string, message_value string, received_at timestamp,
    topic string
"""

DECISION_MESSAGES_SCHEMA = """
    message_id bigint, message_key string, message_value string, received_at timestamp
"""

FORECAST_DOCUMENTS_SCHEMA = """
    fetch_id bigint, zone_id string, fetched_at timestamp, http_status int, body string
"""

FORECAST_UPDATES_SCHEMA = """
    update_id bigint, zone_id string, rain_probability int, forecast_temperature double,
    window_hours int, source_name string, received_at timestamp
"""

IRRIGATION_EVENTS_SCHEMA = """
    event_id string, event_type string, event_version int, occurred_at timestamp,
    producer string, correlation_id string,
    payload struct<
        zone_id: string, cycle_id: string, started_at: timestamp, finished_at: timestamp,
        duration_seconds: int, reason: string, rejected_at: timestamp
    >
"""

ZONE_EVENTS_SCHEMA = """
    event_id string, event_type string, event_version int, occurred_at timestamp,
    producer string, correlation_id string,
    payload struct<
        zone_id: string, name: string, hectares: double, crop_type: string, soil_type: string,
        min_moisture: double, max_moisture: double
    >
"""

ZONES_SCHEMA = """
    zone_id string, latitude double, longitude double, is_under_maintenance boolean,
    has_sufficient_volume boolean
"""

ZONE_STATUS_UPDATES_SCHEMA = """
    status_id bigint, zone_id string, received_at timestamp, is_under_maintenance boolean,
    has_sufficient_volume boolean
"""

REPLAY_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

IRRIGATION_LABELS_SCHEMA = (
    "label_id bigint, zone_id string, judged_at timestamp, needs_water boolean"
)

# Field names and types of each published JSON object, in serialization order.
ENVELOPE_FIELDS = {
    "eventId": "string",
    "eventType": "string",
    "eventVersion": "int",
    "occurredAt": "string",
    "producer": "string",
    "correlationId": "string",
}
READING_FIELDS = {
    "sensorId": "string",
    "zoneId": "string",
    "soilMoisturePercent": "double",
    "soilTemperatureCelsius": "double",
    "measuredAt": "string",
}
FORECAST_FIELDS = {
    "zoneId": "string",
    "rainProbabilityPercent": "int",
    "forecastTemperatureCelsius": "double",
    "forecastWindowHours": "int",
    "source": "string",
}
DECISION_FIELDS = {
    "zoneId": "string",
    "decision": "string",
    "windowStart": "string",
    "windowEnd": "string",
    "averageSoilMoisturePercent": "double",
    "rainProbabilityPercent": "int",
    "confidenceScore": "double",
    "modelVersion": "string",
}
IRRIGATION_FIELDS = {
    "zoneId": "string",
    "cycleId": "string",
    "startedAt": "string",
    "finishedAt": "string",
    "durationSeconds": "int",
    "reason": "string",
    "rejectedAt": "string",
}
ALERT_FIELDS = {
    "zoneId": "string",
    "metric": "string",
    "observedValue": "double",
    "thresholdValue": "double",
    "breachedSince": "string",
}


def message_schema(payload_fields: dict[str, str]) -> str:
    """Build the ``from_json`` schema for parsing messages written by this library."""
    envelope_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in ENVELOPE_FIELDS.items()
    )
    payload_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in payload_fields.items()
    )
    return f"{envelope_ddl}, payload struct<{payload_ddl}>"
