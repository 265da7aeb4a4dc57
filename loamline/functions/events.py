"""Wire format of published events: topic names, the shared envelope and the payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamline.functions.clock import format_rfc3339

# Topic and producer names that external consumers rely on.
READINGS_TOPIC = "telemetry.readings.v1"
FORECASTS_TOPIC = "weather.forecasts.v1"
DECISIONS_TOPIC = "irrigation.decisions.v1"
IRRIGATION_TOPIC = "irrigation.events.v1"
ZONES_TOPIC = "zone.events.v1"
ALERTS_TOPIC = "alerts.sla.v1"
INGESTION_PRODUCER = "telemetry-ingestion"
PREDICTION_PRODUCER = "irrigation-prediction"
FARM_PRODUCER = "farm-management"
FORECAST_SOURCE = "open-meteo"

# Topic for watchdog alerts about overdue pump cycles.
OVERDUE_TOPIC = "alerts.irrigation.v1"

# Dead-letter topic for input rejected by a publishing job.
QUARANTINE_TOPIC = "quarantine"


def build_event_envelope(
    event_type: str,
    producer: str,
    payload: Column,
    correlation_id: Column | None = None,
) -> Column:
    """Wrap a payload in a version 1 event envelope and serialise it as JSON.

    For an event triggered by another, pass the upstream event's ``correlation_id``. If omitted,
    a new correlation id is generated.
    """
    return F.to_json(
        F.struct(
            F.uuid().alias("eventId"),
            F.lit(event_type).alias("eventType"),
            F.lit(1).alias("eventVersion"),
            format_rfc3339(F.current_timestamp()).alias("occurredAt"),
            F.lit(producer).alias("producer"),
            (F.uuid() if correlation_id is None else correlation_id).alias(
                "correlationId"
            ),
            payload.alias("payload"),
        )
    )


def build_reading_payload() -> Column:
    """Build the ``SoilReadingRegistered`` payload from the columns of a reading."""

    def to_compact_number(number: Column) -> Column:
        # As doubles, 41 and 0.0001 would be serialised as 41.0 and 1.0E-4.
        fits_decimal = (number == 0) | F.abs(number).between(1e-18, 999)
        as_decimal = number.cast("decimal(38,35)").cast("variant")
        return F.when(fits_decimal, as_decimal).otherwise(number.cast("variant"))

    return F.struct(
        F.col("sensor_id").alias("sensorId"),
        F.col("zone_id").alias("zoneId"),
        to_compact_number(F.col("moisture")).alias("soilMoisturePercent"),
        to_compact_number(F.col("temperature")).alias("soilTemperatureCelsius"),
        format_rfc3339("measured_at").alias("measuredAt"),
    )


def build_decision_payload() -> Column:
    """Build the ``IrrigationDecisionCalculated`` payload shared by all decision models."""
    return F.struct(
        F.col("zone_id").alias("zoneId"),
        F.col("decision"),
        format_rfc3339("window_start").alias("windowStart"),
        format_rfc3339("window_end").alias("windowEnd"),
        F.col("avg_moisture").alias("averageSoilMoisturePercent"),
        F.col("rain_probability").alias("rainProbabilityPercent"),
        F.col("confidence").alias("confidenceScore"),
        F.col("model_version").alias("modelVersion"),
    )
