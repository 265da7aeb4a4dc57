"""Strict JSON decoders for sensor requests, topic messages and weather documents.

The decoders support batch and streaming DataFrames, never raise on bad input and never shuffle.

Each decoder parses its JSON once per row. Catalyst copies an expression into every filter that
uses its result, so decoded columns are projected through ``inline`` over a one-element array,
which blocks predicate pushdown.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.functions.clock import floor_time, parse_rfc3339
from loamline.functions.rules import reading_rejection_reason
from loamline.sources.schemas import ENVELOPE_FIELDS, FORECAST_FIELDS, READING_FIELDS

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The subset of the weather service response that is used. ``time`` is read as a variant so that
# malformed timestamps do not invalidate a document whose numeric values are valid.
FORECAST_BODY_SCHEMA = """
    hourly struct<
        time: variant, temperature_2m: array<double>, precipitation_probability: array<int>
    >,
    unreadable string
"""


def decode_json(
    df: DataFrame,
    json_col: str,
    fields: dict[str, str],
    payload_fields: dict[str, str] | None = None,
) -> DataFrame:
    """Add a column for each declared field of a JSON object, without coercing types.

    ``from_json`` alone would coerce 7731 to the string "7731" and cannot distinguish a missing
    field from a type mismatch, so fields are read as variants and their JSON type is checked.
    A field's column is null unless the value has the declared type. With ``payload_fields``,
    the object must also contain a nested ``payload`` object, whose fields become columns too.

    Three flags are added: ``is_object``; ``has_wrong_type``, if a non-null field does not match
    its declared type; and ``has_null_number``, if a numeric field is an explicit null.
    """
    schema = "".join(f"{name} variant, " for name in fields) + "unreadable string"
    variants = {name: F.col(f"_json.{name}") for name in fields}
    is_object = F.col("_json").isNotNull() & F.col("_json.unreadable").isNull()
    if payload_fields is not None:
        payload_ddl = ", ".join(f"{name}: variant" for name in payload_fields)
        schema += f", payload struct<{payload_ddl}>"
        variants |= {name: F.col(f"_json.payload.{name}") for name in payload_fields}
        is_object &= F.col("_json.payload").isNotNull()

    # The JSON type of each field: null if it is missing, VOID if it is an explicit null.
    json_types = {
        f"_{name}": F.when(F.col("is_object"), F.schema_of_variant(variant))
        for name, variant in variants.items()
    }
    field_cols = []
    wrong_type_checks = []
    null_number_checks = [F.lit(False)]
    for name, data_type in (fields | (payload_fields or {})).items():
        json_type = F.col(f"_{name}")
        value = variants[name].try_cast(data_type)
        if data_type == "string":
            type_matches = json_type == "STRING"
        elif data_type == "int":
            type_matches = (json_type == "BIGINT") & value.isNotNull()
        else:
            type_matches = json_type.startswith("DECIMAL") | json_type.isin(
                "BIGINT", "DOUBLE"
            )
        field_cols.append(F.when(type_matches, value).alias(name))
        wrong_type_checks.append(~type_matches & (json_type != "VOID"))
        if data_type != "string":
            null_number_checks.append(json_type == "VOID")

    return (
        df.withColumn("_json", F.from_json(json_col, schema, STRICT_JSON_OPTIONS))
        .withColumn("is_object", is_object)
        .withColumns(json_types)
        .select(
            *df.columns,
            "is_object",
            F.inline(F.array(F.struct(*field_cols))),
            reduce(operator.or_, wrong_type_checks)
            .eqNullSafe(True)
            .alias("has_wrong_type"),
            reduce(operator.or_, null_number_checks)
            .eqNullSafe(True)
            .alias("has_null_number"),
        )
    )


def has_required_fields(fields: dict[str, str]) -> Column:
    """Check that ``decode_json`` found all of ``fields`` with their declared types."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in fields])


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode and validate each sensor request, adding its reading columns and ``reject_reason``.

    Sensors omit fields that are empty or zero, so missing strings default to "" and missing
    numbers to 0. Measurement timestamps are truncated to the second.
    """
    reading = F.struct(
        F.coalesce("sensorId", F.lit("")).alias("sensor_id"),
        F.coalesce("zoneId", F.lit("")).alias("zone_id"),
        F.coalesce("soilMoisturePercent", F.lit(0.0)).alias("moisture"),
        F.coalesce("soilTemperatureCelsius", F.lit(0.0)).alias("temperature"),
        floor_time("measured_at", 1).alias("measured_at"),
    )
    is_well_formed = F.col("is_object") & ~F.col("has_wrong_type")
    return (
        decode_json(requests, "body", READING_FIELDS)
        .withColumn("measured_at", parse_rfc3339(F.col("measuredAt")))
        .select(*requests.columns, F.inline(F.array(F.when(is_well_formed, reading))))
        .withColumn(
            "reject_reason",
            F.when(F.col("sensor_id").isNull(), "MALFORMED_JSON").otherwise(
                reading_rejection_reason()
            ),
        )
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Add each telemetry message's ``route`` and its decoded reading or forecast columns.

    Only the message schema is checked, because the producer has already validated the values.
    """
    decoded = decode_json(
        messages, "message_value", ENVELOPE_FIELDS, READING_FIELDS | FORECAST_FIELDS
    )
    has_reading_type = F.col("eventType") == "SoilReadingRegistered"
    has_forecast_type = F.col("eventType") == "WeatherForecastUpdated"
    route = (
        F.when(~has_required_fields(ENVELOPE_FIELDS), "BAD_ENVELOPE")
        .when(has_reading_type & has_required_fields(READING_FIELDS), "READING")
        .when(has_forecast_type & has_required_fields(FORECAST_FIELDS), "FORECAST")
        .when(has_reading_type | has_forecast_type, "BAD_PAYLOAD")
        .otherwise("UNKNOWN_TYPE")
    )
    is_reading = F.col("route") == "READING"
    is_forecast = F.col("route") == "FORECAST"
    return decoded.withColumn("route", route).select(
        *messages.columns,
        "route",
        F.when(is_reading | is_forecast, F.col("zoneId")).alias("zone_id"),
        F.when(is_reading, F.col("sensorId")).alias("sensor_id"),
        F.when(is_reading, F.col("soilMoisturePercent")).alias("moisture"),
        F.when(is_reading, F.col("soilTemperatureCelsius"))
        .when(is_forecast, F.col("forecastTemperatureCelsius"))
        .alias("temperature"),
        F.when(is_reading, F.col("measuredAt")).alias("measured_at"),
        F.when(is_forecast, F.col("rainProbabilityPercent")).alias("rain_probability"),
        F.when(is_forecast, F.col("forecastWindowHours")).alias("window_hours"),
        F.when(is_forecast, F.col("source")).alias("source_name"),
    )


def decode_decisions(messages: DataFrame, **extra_payload_fields: str) -> DataFrame:
    """Decode decision messages, keeping those with event, correlation and zone IDs and a decision.

    Any ``extra_payload_fields`` are also decoded and keep their JSON names.
    """
    envelope_fields = {"eventId": "string", "correlationId": "string"}
    payload_fields = {"zoneId": "string", "decision": "string"}
    return (
        decode_json(
            messages,
            "message_value",
            envelope_fields,
            payload_fields | extra_payload_fields,
        )
        .filter(has_required_fields(envelope_fields | payload_fields))
        .select(
            F.col("eventId").alias("event_id"),
            "received_at",
            "message_id",
            F.col("correlationId").alias("correlation_id"),
            F.col("zoneId").alias("zone_id"),
            "decision",
            *extra_payload_fields,
        )
    )


def decode_forecasts(documents: DataFrame) -> DataFrame:
    """Add each weather document's hourly arrays, and a ``failure`` reason if it is unusable."""
    hourly = F.col("_json.hourly")
    has_hourly_data = (F.size(hourly.temperature_2m) > 0) & (
        F.size(hourly.precipitation_probability) > 0
    )
    failure_reason = (
        F.when(~F.col("http_status").eqNullSafe(200), "HTTP_FAILURE")
        .when(
            F.col("_json").isNull() | F.col("_json.unreadable").isNotNull(),
            "MALFORMED_JSON",
        )
        .when(~has_hourly_data.eqNullSafe(True), "NO_HOURLY_DATA")
    )
    decoded = F.struct(
        failure_reason.alias("failure"),
        hourly.time.alias("times"),
        hourly.temperature_2m.alias("temperatures"),
        hourly.precipitation_probability.alias("probabilities"),
    )
    return documents.withColumn(
        "_json", F.from_json("body", FORECAST_BODY_SCHEMA, STRICT_JSON_OPTIONS)
    ).select(*documents.columns, F.inline(F.array(decoded)))


def forecast_outlook_columns(requested_hours: Column) -> dict[str, Column]:
    """Return columns for the maximum rain probability and mean temperature over a forecast horizon.

    The horizon is the first ``requested_hours`` of a decoded forecast, or the whole forecast if
    that value is not positive or exceeds the available hours. Null hourly values count as 0.
    """
    available_hours = F.size("temperatures")
    window_hours = F.when(
        requested_hours.between(1, available_hours), requested_hours
    ).otherwise(available_hours)
    temperature_sum = F.aggregate(
        F.slice("temperatures", 1, window_hours),
        F.lit(0.0),
        lambda total, value: total + F.coalesce(value, F.lit(0.0)),
    )
    return {
        "window_hours": window_hours,
        "rain_probability": F.greatest(
            F.array_max(F.slice("probabilities", 1, window_hours)), F.lit(0)
        ),
        "forecast_temperature": temperature_sum / window_hours,
    }
