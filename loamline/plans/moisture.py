"""Soil moisture reports for agronomists: trends, rankings and quantiles."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import SECONDS_PER_HOUR, floor_time, utc_date
from loamline.functions.rules import (
    MEAN_DECIMALS,
    is_valid_reading,
    irrigation_rejection_reason,
)
from loamline.operators.tables import new_output_dir, read_affected_partitions
from loamline.sources.schemas import SOIL_READINGS_SCHEMA, ZONES_SCHEMA

ZONE_TREND_SCHEMA = """
    zone_id string, hour_start timestamp, readings bigint, min_moisture double,
    avg_moisture double, max_moisture double, avg_temperature double, trend_date date
"""


def load_trend_day(
    spark: SparkSession, readings_path: str, output_dir: str, day: date
) -> None:
    """Merge the readings received on one UTC day into the hourly trend.

    Adding sums directly to the trend would double-count on a rerun. To stay idempotent, each load
    overwrites its own hourly partial aggregates in ``trend_parts``, then recomputes the affected
    date partitions of the trend from all their partial aggregates.
    """
    day_start = datetime.combine(day, time.min, timezone.utc)
    partial_aggregates = (
        spark.read.schema(SOIL_READINGS_SCHEMA)
        .parquet(readings_path)
        .filter(F.col("received_at") >= day_start)
        .filter(F.col("received_at") < day_start + timedelta(days=1))
        .filter(is_valid_reading())
        .groupBy(
            "zone_id", floor_time("measured_at", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("readings"),
            F.min("moisture").alias("min_moisture"),
            F.max("moisture").alias("max_moisture"),
            F.sum("moisture").alias("moisture_sum"),
            F.sum("temperature").alias("temperature_sum"),
        )
        .withColumns({"trend_date": utc_date("hour_start"), "load_date": F.lit(day)})
        .persist()
    )
    partials_path = f"{output_dir}/trend_parts"
    (
        partial_aggregates.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trend_date", "load_date")
        .parquet(partials_path)
    )

    (
        read_affected_partitions(partials_path, partial_aggregates, "trend_date")
        .groupBy("trend_date", "zone_id", "hour_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_moisture").alias("min_moisture"),
            (F.sum("moisture_sum") / F.sum("readings")).alias("avg_moisture"),
            F.max("max_moisture").alias("max_moisture"),
            (F.sum("temperature_sum") / F.sum("readings")).alias("avg_temperature"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trend_date")
        .parquet(f"{output_dir}/trend")
    )
    partial_aggregates.unpersist()


def zone_trend_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Incrementally update each zone's hourly moisture and temperature aggregates by event time.

    Late-arriving readings update the hour they were measured in. If ``days`` is omitted, all days
    are loaded and the last is reloaded, as the next daily run would do to pick up new arrivals.
    """
    output_dir = output_dir or new_output_dir(spark, "zone_trend_incremental")
    readings_path = f"{data_dir}/soil_readings.parquet"
    if days is None:
        readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(readings_path)
        days = sorted(
            row[0]
            for row in readings.select(utc_date("received_at")).distinct().collect()
        )
        days += days[-1:]
    if not days:
        empty = spark.createDataFrame([], ZONE_TREND_SCHEMA)
        empty.write.mode("ignore").partitionBy("trend_date").parquet(
            f"{output_dir}/trend"
        )

    for day in days:
        load_trend_day(spark, readings_path, output_dir, day)

    return (
        spark.read.schema(ZONE_TREND_SCHEMA)
        .parquet(f"{output_dir}/trend")
        .drop("trend_date")
    )


def zone_trend_gap_fill(
    spark: SparkSession,
    data_dir: str,
    bucket_seconds: int = 300,
    max_gap_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Resample each zone's moisture to a fixed interval between its first and last readings.

    Gaps of up to ``max_gap_seconds`` are linearly interpolated. Longer gaps stay null so that
    charts show them as missing data.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    zone_window = Window.partitionBy("zone_id").orderBy("start")
    observed = (
        readings.filter(is_valid_reading())
        .groupBy(
            "zone_id",
            F.unix_seconds(floor_time("received_at", bucket_seconds)).alias("start"),
        )
        .agg(F.avg("moisture").alias("mean"))
        .withColumn("span", F.lead("start").over(zone_window) - F.col("start"))
        .withColumn("rise", F.lead("mean").over(zone_window) - F.col("mean"))
    )

    # Explode each observed bucket into itself plus the empty buckets before the next observation.
    offset, span = F.col("offset"), F.col("span")
    offsets = F.sequence(
        F.lit(0), F.coalesce(span - bucket_seconds, F.lit(0)), F.lit(bucket_seconds)
    )
    can_interpolate = span <= max_gap_seconds
    return observed.withColumn("offset", F.explode(offsets)).select(
        "zone_id",
        F.timestamp_seconds(F.col("start") + offset).alias("bucket_start"),
        F.when(offset == 0, F.col("mean"))
        .when(can_interpolate, F.col("mean") + F.col("rise") * offset / span)
        .alias("moisture"),
        F.when(offset == 0, "OBSERVED")
        .when(can_interpolate, "INTERPOLATED")
        .otherwise("MISSING")
        .alias("origin"),
    )


def driest_zones_hourly(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` driest registered zones per hour and whether each is irrigable now."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")

    # Spark applies the rank limit in every task before the shuffle by hour.
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.round("avg_moisture", MEAN_DECIMALS), "zone_id"
    )
    return (
        readings.filter(is_valid_reading())
        .groupBy(
            "zone_id", floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(F.avg("moisture").alias("avg_moisture"), F.count("*").alias("readings"))
        .join(zones, "zone_id")
        .select(
            "hour_start",
            F.row_number().over(rank_window).alias("dry_rank"),
            "zone_id",
            "avg_moisture",
            "readings",
            irrigation_rejection_reason().isNull().alias("can_irrigate"),
        )
        .filter(F.col("dry_rank") <= top_n)
    )


def moisture_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p10, p50 and p90 moisture per zone, as a guide for setting its limits.

    The rank error is at most 0.1%. The count, minimum and maximum are exact.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    quantiles = F.col("quantiles")
    return (
        readings.filter(is_valid_reading())
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("moisture").alias("min_moisture"),
            F.percentile_approx("moisture", [0.1, 0.5, 0.9], 1000).alias("quantiles"),
            F.max("moisture").alias("max_moisture"),
        )
        .select(
            "zone_id",
            "readings",
            "min_moisture",
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
            "max_moisture",
        )
    )
