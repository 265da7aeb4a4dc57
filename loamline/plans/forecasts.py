"""Hourly weather forecast processing, with fetch health and forecast revision metrics."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import (
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
    utc_date,
)
from loamline.functions.rules import RAIN_THRESHOLD, has_coordinates
from loamline.operators.tables import new_output_dir, read_affected_partitions
from loamline.sources.decoding import decode_forecasts, forecast_outlook_columns
from loamline.sources.schemas import FORECAST_DOCUMENTS_SCHEMA, ZONES_SCHEMA

# The weather service returns UTC timestamps without seconds or a time zone offset.
HOUR_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"

HOURLY_FORECASTS_SCHEMA = """
    zone_id string, forecast_hour timestamp, temperature double, rain_probability int,
    fetch_id bigint, fetched_at timestamp, forecast_date date
"""


def explode_hourly_forecasts(documents: DataFrame) -> DataFrame:
    """Explode valid documents into one row per forecast hour, matching values by array index."""
    forecast_hour = F.when(
        F.col("time").rlike(HOUR_PATTERN),
        F.concat("time", F.lit(":00Z")).try_cast("timestamp"),
    )
    return (
        decode_forecasts(documents)
        .filter(F.col("failure").isNull())
        .select(
            "*",
            F.posexplode(F.col("times").try_cast("array<string>")).alias(
                "position", "time"
            ),
        )
        .select(
            "zone_id",
            forecast_hour.alias("forecast_hour"),
            F.get("temperatures", "position").alias("temperature"),
            F.get("probabilities", "position").alias("rain_probability"),
            "fetch_id",
            "fetched_at",
            "position",
        )
        .filter(F.col("forecast_hour").isNotNull())
    )


def forecast_horizons(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (0, 2, 12, 24)
) -> DataFrame:
    """Compute peak rain probability and mean temperature per valid document and horizon.

    Horizons are in hours; 0 covers the whole document.
    """
    documents = spark.read.schema(FORECAST_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/forecast_documents.parquet"
    )

    outlook_cols = forecast_outlook_columns(F.col("requested_hours"))
    return (
        decode_forecasts(documents)
        .filter(F.col("failure").isNull())
        .withColumn("requested_hours", F.explode(F.lit(list(horizons))))
        .withColumns(outlook_cols)
        .select("fetch_id", "requested_hours", "zone_id", *outlook_cols)
    )


def merge_forecast_day(
    spark: SparkSession, documents_path: str, table_path: str, day: date
) -> None:
    """Upsert the documents fetched on one UTC day into the hourly forecasts table.

    Existing and incoming rows are deduplicated together, keeping the latest fetch. An older
    fetch never overwrites a newer one, regardless of the order in which days are merged.
    """
    day_start = datetime.combine(day, time.min, timezone.utc)
    documents = (
        spark.read.schema(FORECAST_DOCUMENTS_SCHEMA)
        .parquet(documents_path)
        .filter(F.col("fetched_at") >= day_start)
        .filter(F.col("fetched_at") < day_start + timedelta(days=1))
    )

    record = F.struct(
        "fetched_at", "fetch_id", "position", "temperature", "rain_probability"
    )
    updates = (
        explode_hourly_forecasts(documents)
        .groupBy("zone_id", "forecast_hour")
        .agg(F.max(record).alias("newest"))
        .select("zone_id", "forecast_hour", "newest.*")
        .withColumn("forecast_date", utc_date("forecast_hour"))
        .persist()
    )
    (
        read_affected_partitions(table_path, updates, "forecast_date")
        .unionByName(updates)
        .groupBy("forecast_date", "zone_id", "forecast_hour")
        .agg(F.max(record).alias("newest"))
        .select("zone_id", "forecast_hour", "newest.*", "forecast_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("forecast_date")
        .parquet(table_path)
    )
    updates.unpersist()


def forecast_hourly_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert the latest forecast per zone and hour from the given fetch ``days`` (default: all)."""
    output_dir = output_dir or new_output_dir(spark, "forecast_hourly_merge")
    documents_path = f"{data_dir}/forecast_documents.parquet"
    table_path = f"{output_dir}/hourly_forecasts"
    if days is None:
        documents = spark.read.schema(FORECAST_DOCUMENTS_SCHEMA).parquet(documents_path)
        days = sorted(
            row[0]
            for row in documents.select(utc_date("fetched_at")).distinct().collect()
        )
    if not days:
        empty_df = spark.createDataFrame([], HOURLY_FORECASTS_SCHEMA)
        empty_df.write.mode("ignore").partitionBy("forecast_date").parquet(table_path)

    for day in days:
        merge_forecast_day(spark, documents_path, table_path, day)

    return (
        spark.read.schema(HOURLY_FORECASTS_SCHEMA)
        .parquet(table_path)
        .drop("forecast_date")
    )


def forecast_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts and the longest gap between usable fetches per zone with coordinates.

    Decisions use a zone's latest forecast regardless of its age, so a long gap means the zone
    was irrigated based on stale weather data.
    """
    documents = spark.read.schema(FORECAST_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/forecast_documents.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")

    # Gaps are reported in whole seconds, so sub-second gaps are 0. Pre-aggregating by second
    # preserves the result and bounds the window partition size for zones polled in a tight loop.
    usable_at = F.when(F.col("failure").isNull(), F.col("fetched_at"))
    per_second_stats = (
        decode_forecasts(documents)
        .groupBy("zone_id", floor_time("fetched_at", 1).alias("second"))
        .agg(
            F.count("*").alias("fetches"),
            F.count(usable_at).alias("usable"),
            F.count_if(F.col("failure") == "HTTP_FAILURE").alias("http_failures"),
            F.min(usable_at).alias("first_usable_at"),
            F.max(usable_at).alias("last_usable_at"),
        )
    )
    zone_window = Window.partitionBy("zone_id").orderBy("second")
    prev_usable_at = F.max("last_usable_at").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    zone_stats = (
        per_second_stats.withColumn(
            "gap", F.floor(seconds_between(prev_usable_at, "first_usable_at"))
        )
        .groupBy("zone_id")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum("usable").alias("usable"),
            F.sum("http_failures").alias("http_failures"),
            F.max("last_usable_at").alias("last_usable_at"),
            F.max("gap").alias("gap"),
        )
    )
    return (
        zones.filter(has_coordinates())
        .join(zone_stats, "zone_id", "left")
        .fillna(0, ["fetches", "usable", "http_failures"])
        .select(
            "zone_id",
            "fetches",
            "usable",
            "http_failures",
            (F.col("fetches") - F.col("usable") - F.col("http_failures")).alias(
                "bad_documents"
            ),
            "last_usable_at",
            F.when(F.col("usable") >= 2, F.coalesce("gap", F.lit(0))).alias(
                "longest_gap_seconds"
            ),
        )
    )


def forecast_revision_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rain forecasts with the final forecast for the same zone and hour, by lead time.

    A flip is a revision that crosses the rain threshold and so would have changed a decision.
    """
    documents = spark.read.schema(FORECAST_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/forecast_documents.parquet"
    )

    # Pre-aggregate entries with the same lead time and rain probability to bound the row count
    # per zone and hour, regardless of polling frequency.
    lead_hours = F.floor(
        seconds_between(floor_time("fetched_at", SECONDS_PER_HOUR), "forecast_hour")
        / SECONDS_PER_HOUR
    )
    forecast_counts = (
        explode_hourly_forecasts(documents)
        .withColumn("lead_hours", lead_hours.cast("int"))
        .filter(F.col("rain_probability").isNotNull() & (F.col("lead_hours") >= 0))
        .groupBy("zone_id", "forecast_hour", "lead_hours", "rain_probability")
        .agg(
            F.count("*").alias("entries"),
            F.max(F.struct("fetched_at", "fetch_id", "position")).alias("newest"),
        )
    )

    newest_first = Window.partitionBy("zone_id", "forecast_hour").orderBy(
        F.desc("newest")
    )
    contains_final = F.row_number().over(newest_first) == 1
    rain_prob = F.col("rain_probability")
    final_prob = F.col("final")
    abs_change = F.abs(rain_prob.cast("long") - final_prob)
    crosses_threshold = (rain_prob >= RAIN_THRESHOLD) != (final_prob >= RAIN_THRESHOLD)
    return (
        forecast_counts.withColumns(
            {
                "final": F.first("rain_probability").over(newest_first),
                "compared": F.col("entries") - contains_final.cast("long"),
            }
        )
        .filter(F.col("compared") > 0)
        .groupBy("lead_hours")
        .agg(
            F.sum("compared").alias("comparisons"),
            (F.sum(abs_change * F.col("compared")) / F.sum("compared")).alias(
                "mean_abs_change"
            ),
            F.max(abs_change).try_cast("int").alias("max_abs_change"),
            F.sum(F.when(crosses_threshold, F.col("compared")).otherwise(0)).alias(
                "flips"
            ),
        )
    )
