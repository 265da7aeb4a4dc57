"""Business rules for data validation and irrigation decisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physically plausible ranges for soil probe readings. Bounds are inclusive.
MOISTURE_RANGE = (0.0, 100.0)
TEMPERATURE_RANGE = (-10.0, 60.0)

# Threshold rule: evaluate a five-minute sliding window every minute, and irrigate when moisture
# is below 35 % unless the rain probability is at least 60 %.
WINDOW_SECONDS = 300
INTERVAL_SECONDS = 60
MOISTURE_THRESHOLD = 35.0
RAIN_THRESHOLD = 60
RULE_VERSION = "v1"
CONFIDENCE_WHEN_MOIST = 0.9
CONFIDENCE_WHEN_RAIN_EXPECTED = 0.7
CONFIDENCE_WHEN_DRY = 0.8

# Round means before comparing them to a threshold, so summation order cannot change the result.
MEAN_DECIMALS = 6

START = "START_IRRIGATION"
SKIP = "SKIP_IRRIGATION"

# Duration of one pump cycle.
CYCLE_SECONDS = 1800


def is_valid_reading() -> Column:
    """Check that a reading is valid, using predicates that can be pushed down to Parquet."""
    return (
        F.col("measured_at").isNotNull()
        & (F.col("sensor_id") != "")
        & (F.col("zone_id") != "")
        & F.col("moisture").between(*MOISTURE_RANGE)
        & F.col("temperature").between(*TEMPERATURE_RANGE)
    )


def is_valid_check() -> Column:
    """Check that a manual probe measurement has a sensor id and an in-range moisture value."""
    return (F.col("sensor_id") != "") & F.col("probe_moisture").between(*MOISTURE_RANGE)


def reading_rejection_reason() -> Column:
    """Return the first validation rule that a reading fails, or null if it is valid."""
    moisture_ok = F.col("moisture").between(*MOISTURE_RANGE).eqNullSafe(True)
    temperature_ok = F.col("temperature").between(*TEMPERATURE_RANGE).eqNullSafe(True)
    return (
        F.when(F.col("measured_at").isNull(), "INVALID_TIMESTAMP")
        .when(F.coalesce("sensor_id", F.lit("")) == "", "MISSING_SENSOR_ID")
        .when(F.coalesce("zone_id", F.lit("")) == "", "MISSING_ZONE_ID")
        .when(~moisture_ok, "MOISTURE_OUT_OF_RANGE")
        .when(~temperature_ok, "TEMPERATURE_IMPLAUSIBLE")
    )


def is_complete_forecast() -> Column:
    """Check that a forecast update has no nulls. Range validation is left to the provider."""
    return (
        F.col("zone_id").isNotNull()
        & F.col("rain_probability").isNotNull()
        & F.col("forecast_temperature").isNotNull()
        & F.col("window_hours").isNotNull()
        & F.col("source_name").isNotNull()
    )


def decision(
    avg_moisture: Column | str,
    rain_probability: Column,
    moisture_threshold: float = MOISTURE_THRESHOLD,
    rain_threshold: int = RAIN_THRESHOLD,
) -> Column:
    """Return START if the soil is dry and rain is unlikely, else SKIP; null if the mean is null."""
    moisture = F.round(avg_moisture, MEAN_DECIMALS)
    return (
        F.when(moisture >= moisture_threshold, SKIP)
        .when(moisture.isNull(), None)
        .when(rain_probability >= rain_threshold, SKIP)
        .otherwise(START)
    )


def confidence(avg_moisture: Column | str, rain_probability: Column) -> Column:
    """Return the threshold rule's confidence, which is higher for measurements than forecasts."""
    return (
        F.when(
            F.round(avg_moisture, MEAN_DECIMALS) >= MOISTURE_THRESHOLD,
            CONFIDENCE_WHEN_MOIST,
        )
        .when(rain_probability >= RAIN_THRESHOLD, CONFIDENCE_WHEN_RAIN_EXPECTED)
        .otherwise(CONFIDENCE_WHEN_DRY)
    )


def irrigation_rejection_reason() -> Column:
    """Return the reason a zone cannot irrigate, or null if it can. Maintenance takes precedence."""
    return F.when(F.col("is_under_maintenance"), "ZONE_UNDER_MAINTENANCE").when(
        ~F.col("has_sufficient_volume"), "RESERVOIR_INSUFFICIENT_VOLUME"
    )


def has_coordinates() -> Column:
    """Check that a zone has coordinates, which makes it eligible for weather forecasts."""
    coordinate_sum = F.col("latitude") + F.col("longitude")
    return coordinate_sum.isNotNull() & ~F.isnan(coordinate_sum)


def is_valid_registration() -> Column:
    """Check that a zone event is a registration with a positive area."""
    hectares = F.col("payload.hectares")
    # Spark treats NaN as greater than any number.
    return (
        (F.col("event_type") == "ZoneRegistered") & (hectares > 0) & ~F.isnan(hectares)
    )


def is_valid_limits() -> Column:
    """Check that a zone event is an SLA limits update with a valid moisture range."""
    low = F.col("payload.min_moisture")
    high = F.col("payload.max_moisture")
    return (
        (F.col("event_type") == "ZoneSlaLimitsUpdated")
        & low.between(*MOISTURE_RANGE)
        & high.between(*MOISTURE_RANGE)
        & (low < high)
    )


def zone_event_violation() -> Column:
    """Return the first zone model invariant that an event violates, or null if there is none."""
    is_registration = F.col("event_type") == "ZoneRegistered"
    is_limits_update = F.col("event_type") == "ZoneSlaLimitsUpdated"
    low = F.col("payload.min_moisture")
    high = F.col("payload.max_moisture")
    in_range = (
        low.between(*MOISTURE_RANGE) & high.between(*MOISTURE_RANGE)
    ).eqNullSafe(True)
    missing_zone_id = F.coalesce("payload.zone_id", F.lit("")) == ""
    return (
        F.when(
            (is_registration | is_limits_update) & missing_zone_id, "MISSING_ZONE_ID"
        )
        .when(
            is_registration & ~is_valid_registration().eqNullSafe(True),
            "HECTARES_NOT_POSITIVE",
        )
        .when(is_limits_update & ~in_range, "LIMIT_OUT_OF_RANGE")
        .when(is_limits_update & (low >= high), "MIN_NOT_BELOW_MAX")
    )
