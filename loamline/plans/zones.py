"""Zone jobs: event validation, moisture SLA limit history, current state and SLA breaches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import (
    SECONDS_PER_MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from loamline.functions.rules import (
    MEAN_DECIMALS,
    WINDOW_SECONDS,
    is_complete_forecast,
    is_valid_limits,
    is_valid_reading,
    is_valid_registration,
    irrigation_rejection_reason,
    zone_event_violation,
)
from loamline.operators.ordering import with_run_number
from loamline.operators.tables import new_output_dir
from loamline.operators.windows import aggregate_trailing_windows, with_moisture_limits
from loamline.sources.schemas import (
    FORECAST_UPDATES_SCHEMA,
    IRRIGATION_EVENTS_SCHEMA,
    SOIL_READINGS_SCHEMA,
    ZONE_EVENTS_SCHEMA,
    ZONES_SCHEMA,
)


def zone_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that violate a zone model invariant, with the first violation of each."""
    zone_events = spark.read.schema(ZONE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/zone_events.parquet"
    )

    return (
        zone_events.select(
            "event_id",
            "event_type",
            "occurred_at",
            "payload.zone_id",
            zone_event_violation().alias("violation"),
        )
        .filter(F.col("violation").isNotNull())
        .distinct()
    )


def sla_limit_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each zone's moisture limits for point-in-time lookups.

    Each version covers ``[valid_from, valid_to)``; the current version has a null ``valid_to``.
    An event that leaves the limits unchanged does not create a new version.
    """
    output_dir = output_dir or new_output_dir(spark, "sla_limit_history")
    zone_events = spark.read.schema(ZONE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/zone_events.parquet"
    )

    limits = F.struct("payload.min_moisture", "payload.max_moisture")
    limit_updates = (
        zone_events.filter(is_valid_limits() & (F.col("payload.zone_id") != ""))
        .groupBy("payload.zone_id", "occurred_at")
        .agg(F.max_by(limits, "event_id").alias("band"))
    )
    versions = (
        with_run_number(limit_updates, ["zone_id"], ["occurred_at"], F.col("band"))
        .groupBy(
            "zone_id",
            F.col("run_no").alias("version_no"),
            "band.min_moisture",
            "band.max_moisture",
        )
        .agg(F.min("occurred_at").alias("valid_from"))
    )
    version_ends = versions.select(
        "zone_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    history = versions.join(version_ends, ["zone_id", "version_no"], "left")

    history.write.mode("overwrite").parquet(f"{output_dir}/limit_history")
    return spark.read.schema(history.schema).parquet(f"{output_dir}/limit_history")


def zone_dashboard_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the farm map snapshot with each zone's profile, moisture, forecast and limits.

    Moisture is averaged over the five minutes up to the zone's latest reading, regardless of
    that reading's age; ``last_reading_at`` indicates freshness.
    """
    output_dir = output_dir or new_output_dir(spark, "zone_dashboard_snapshot")
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    zone_events = spark.read.schema(ZONE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/zone_events.parquet"
    )
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    forecast_updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    valid_readings = readings.filter(is_valid_reading())
    # Checkpointing makes this aggregate a plain join input, so Spark can split skewed zones.
    last_reading_times = valid_readings.groupBy("zone_id").agg(
        F.max("received_at").alias("last_reading_at")
    )
    latest_moisture = (
        valid_readings.join(last_reading_times.checkpoint(), "zone_id")
        .filter(
            F.col("received_at")
            >= F.col("last_reading_at") - timedelta(seconds=WINDOW_SECONDS)
        )
        .groupBy("zone_id", "last_reading_at")
        .agg(F.avg("moisture").alias("avg_moisture"))
    )
    profile = F.struct("occurred_at", "event_id", "payload.name", "payload.crop_type")
    limits = F.struct(
        "occurred_at", "event_id", "payload.min_moisture", "payload.max_moisture"
    )
    latest_settings = zone_events.groupBy("payload.zone_id").agg(
        F.max(F.when(is_valid_registration(), profile)).alias("profile"),
        F.max(F.when(is_valid_limits(), limits)).alias("limits"),
    )
    latest_forecasts = (
        forecast_updates.filter(is_complete_forecast())
        .groupBy("zone_id")
        .agg(
            F.max_by("rain_probability", F.struct("received_at", "update_id")).alias(
                "rain"
            )
        )
    )

    avg_moisture = F.round("avg_moisture", MEAN_DECIMALS)
    sla_position = (
        F.when(avg_moisture.isNull(), "NO_DATA")
        .when(F.col("limits").isNull(), "NO_LIMITS")
        .when(avg_moisture < F.col("limits.min_moisture"), "BELOW")
        .when(avg_moisture > F.col("limits.max_moisture"), "ABOVE")
        .otherwise("WITHIN")
    )
    snapshot = (
        zones.join(latest_settings, "zone_id", "left")
        .join(latest_moisture, "zone_id", "left")
        .join(latest_forecasts, "zone_id", "left")
        .select(
            "zone_id",
            "latitude",
            "longitude",
            irrigation_rejection_reason().isNull().alias("can_irrigate"),
            "profile.name",
            "profile.crop_type",
            "last_reading_at",
            "avg_moisture",
            F.coalesce("rain", F.lit(0)).alias("rain_probability"),
            "limits.min_moisture",
            "limits.max_moisture",
            sla_position.alias("sla_position"),
        )
    )

    snapshot.write.mode("overwrite").parquet(f"{output_dir}/zone_snapshot")
    return spark.read.schema(snapshot.schema).parquet(f"{output_dir}/zone_snapshot")


def sla_compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of minutes within limits at zone, crop and farm level.

    Each minute's trailing-window mean is compared with the limits in effect at that time.
    Minutes without readings or without limits are excluded.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    zone_events = spark.read.schema(ZONE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/zone_events.parquet"
    )

    windows = with_moisture_limits(
        aggregate_trailing_windows(readings.filter(is_valid_reading())), zone_events
    )
    avg_moisture = F.round("avg_moisture", MEAN_DECIMALS)
    daily_zone_counts = (
        windows.filter(F.col("min_moisture").isNotNull())
        .groupBy("zone_id", utc_date("window_end").alias("report_date"))
        .agg(
            F.count("*").alias("minutes"),
            F.count_if(avg_moisture < F.col("min_moisture")).alias("minutes_low"),
            F.count_if(avg_moisture > F.col("max_moisture")).alias("minutes_high"),
        )
    )
    zone_crops = (
        zone_events.filter(is_valid_registration())
        .groupBy("payload.zone_id")
        .agg(
            F.max_by("payload.crop_type", F.struct("occurred_at", "event_id")).alias(
                "crop_type"
            )
        )
    )

    grouping_sets = [
        ["report_date", "crop_type", "zone_id"],
        ["report_date", "crop_type"],
        ["report_date"],
    ]
    level = (
        F.when(F.col("zone_id").isNotNull(), "ZONE")
        .when(F.col("crop_type").isNotNull(), "CROP")
        .otherwise("FARM")
    )
    count_cols = ["minutes", "minutes_low", "minutes_high"]
    compliant_minutes = F.col("minutes") - F.col("minutes_low") - F.col("minutes_high")
    return (
        daily_zone_counts.join(zone_crops, "zone_id", "left")
        .fillna({"crop_type": "UNKNOWN"})
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            "report_date",
            level.alias("level"),
            F.coalesce("crop_type", F.lit("ALL")).alias("crop_type"),
            F.coalesce("zone_id", F.lit("ALL")).alias("zone_id"),
            *count_cols,
            (compliant_minutes / F.col("minutes")).alias("compliance"),
        )
    )


def breach_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive minutes below a zone's minimum and their irrigation response times."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    zone_events = spark.read.schema(ZONE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/zone_events.parquet"
    )
    irrigation_events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )

    # Gaps and islands: the minute minus the row number is constant across consecutive minutes.
    row_number = F.row_number().over(
        Window.partitionBy("zone_id").orderBy("window_end")
    )
    breach_windows = (
        with_moisture_limits(
            aggregate_trailing_windows(readings.filter(is_valid_reading())), zone_events
        )
        .filter(F.round("avg_moisture", MEAN_DECIMALS) < F.col("min_moisture"))
        .withColumn(
            "episode",
            F.unix_seconds("window_end") - row_number.cast("long") * SECONDS_PER_MINUTE,
        )
    )
    first_starts = (
        irrigation_events.filter(F.col("event_type") == "IrrigationStarted")
        .groupBy(
            "payload.zone_id",
            floor_time("payload.started_at", SECONDS_PER_MINUTE).alias("window_end"),
        )
        .agg(F.min("payload.started_at").alias("started_at"))
    )

    # A start in the minute after the episode's last window_end joins, but is not a response.
    responded_at = F.when(
        F.col("first_start") <= F.col("breached_until"), F.col("first_start")
    )
    return (
        breach_windows.join(first_starts, ["zone_id", "window_end"], "left")
        .groupBy("zone_id", "episode")
        .agg(
            F.min("window_end").alias("breached_since"),
            F.max("window_end").alias("breached_until"),
            F.min("avg_moisture").alias("lowest_moisture"),
            F.min("started_at").alias("first_start"),
        )
        .select(
            "zone_id",
            "breached_since",
            "breached_until",
            "lowest_moisture",
            responded_at.alias("responded_at"),
            F.floor(seconds_between("breached_since", responded_at)).alias(
                "response_seconds"
            ),
        )
    )
