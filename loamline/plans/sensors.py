"""Health metrics for the sensor fleet and its network links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from loamline.functions.rules import MEAN_DECIMALS, is_valid_reading
from loamline.operators.ordering import with_run_number, with_running_aggregates
from loamline.operators.tables import new_output_dir, estimate_num_partitions
from loamline.sources.schemas import SOIL_READINGS_SCHEMA

# Sensors are expected to report twice a minute.
REPORTING_SECONDS = 30


def sensor_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received, rejected and resent counts and the longest gap per sensor and day.

    ``coverage`` is the fraction of the day's 30-second slots that contain a valid reading.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    keys = ["sensor_id", "report_date"]
    dated_readings = readings.filter(F.col("sensor_id") != "").withColumn(
        "report_date", utc_date("received_at")
    )
    measurement_counts = (
        dated_readings.filter(is_valid_reading())
        .groupBy(*keys)
        .agg(F.count_distinct("measured_at").alias("measurements"))
    )

    # Gaps are reported in whole seconds, so gaps within a second are 0. Pre-aggregating by second
    # is lossless and caps each sensor at 86,400 rows per day, however often it reports.
    valid_at = F.when(is_valid_reading(), F.col("received_at"))
    per_second_stats = dated_readings.groupBy(
        *keys, F.unix_seconds("received_at").alias("second")
    ).agg(
        F.count("*").alias("received"),
        F.count(valid_at).alias("valid"),
        F.min(valid_at).alias("first_at"),
        F.max(valid_at).alias("last_at"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot = floor_time("first_at", REPORTING_SECONDS)
    is_new_slot = slot.isNotNull() & (
        F.col("previous_at").isNull() | (F.col("previous_at") < slot)
    )
    daily_stats = (
        per_second_stats.withColumn(
            "previous_at", F.max("last_at").over(preceding_window)
        )
        .groupBy(*keys)
        .agg(
            F.sum("received").alias("received"),
            F.sum("valid").alias("valid"),
            F.count_if(is_new_slot).alias("slots"),
            F.max(F.floor(seconds_between("previous_at", "first_at"))).alias("gap"),
        )
    )

    return (
        daily_stats.join(measurement_counts, keys, "left")
        .fillna(0, ["measurements", "gap"])
        .select(
            *keys,
            "received",
            (F.col("received") - F.col("valid")).alias("rejected"),
            "measurements",
            (F.col("valid") - F.col("measurements")).alias("resends"),
            (F.col("slots") / (SECONDS_PER_DAY // REPORTING_SECONDS)).alias("coverage"),
            F.when(F.col("valid") >= 2, F.col("gap")).alias("longest_gap_seconds"),
        )
    )


def compute_hourly_runs(readings: DataFrame, column: str) -> DataFrame:
    """Group consecutive measurements with the same ``column`` into runs per sensor and hour.

    Resent measurements are deduplicated to the first arrival. That leaves one row per sensor and
    timestamp, so an hour of even the busiest sensor fits in a task. A run with ``at_edge`` set
    is the first or last of its hour and may continue in another hour.

    Rows are repartitioned to a fixed target size before any sort. Duplicates are first dropped
    per input split, so that a heavily duplicated measurement does not cause skew.
    """
    num_partitions = estimate_num_partitions(readings)
    arrival = F.struct("received_at", "reading_id", "zone_id", "moisture")
    measurements = (
        readings.filter(is_valid_reading())
        .withColumn("split", F.spark_partition_id())
        .repartition(num_partitions, "measured_at", "sensor_id", "split")
        .groupBy("measured_at", "sensor_id", "split")
        .agg(F.min(arrival).alias("first"))
        .withColumn("hour", floor_time("measured_at", SECONDS_PER_HOUR))
        .repartition(num_partitions, "hour", "sensor_id")
        .groupBy("hour", "sensor_id", "measured_at")
        .agg(F.min("first").alias("first"))
        .select("hour", "sensor_id", "measured_at", "first.zone_id", "first.moisture")
        .withColumn("value", F.col(column))
    )
    hour_window = Window.partitionBy("hour", "sensor_id").orderBy("measured_at")
    prev_value = F.lag("value").over(hour_window)
    next_value = F.lead("value").over(hour_window)
    return (
        measurements.withColumns(
            {
                "changed": ~F.col("value").eqNullSafe(prev_value),
                "at_edge": prev_value.isNull() | next_value.isNull(),
            }
        )
        .withColumn("run", F.count_if("changed").over(hour_window))
        .groupBy("hour", "sensor_id", "run")
        .agg(
            F.first("value").alias("value"),
            F.min("measured_at").alias("first_measured_at"),
            F.max("measured_at").alias("last_measured_at"),
            F.min_by("zone_id", "measured_at").alias("zone_id"),
            F.count("*").alias("readings"),
            F.bool_or("at_edge").alias("at_edge"),
        )
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Find runs in which a sensor reported identical moisture at least ``min_readings`` times.

    These readings pass validation, but real soil moisture always fluctuates.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    # An hour's interior runs are complete: short ones are dropped, and the rest each get their own
    # window partition. Only the first and last runs of each hour share a partition per sensor.
    # For sparse sensors every reading is such a run, so size the partition count from the readings.
    hourly_runs = (
        compute_hourly_runs(readings, "moisture")
        .filter(F.col("at_edge") | (F.col("readings") >= min_readings))
        .withColumn("alone", F.when(~F.col("at_edge"), F.col("first_measured_at")))
        .repartition(estimate_num_partitions(readings), "sensor_id", "alone")
    )
    run_window = Window.partitionBy("sensor_id", "alone").orderBy("first_measured_at")
    is_continuation = (F.col("value") == F.lag("value").over(run_window)) & (
        F.col("hour") > F.lag("hour").over(run_window)
    )
    return (
        hourly_runs.withColumn("opens", ~is_continuation.eqNullSafe(True))
        .withColumn("run", F.count_if("opens").over(run_window))
        .groupBy("sensor_id", "alone", "run")
        .agg(
            F.min("first_measured_at").alias("first_measured_at"),
            F.max("last_measured_at").alias("last_measured_at"),
            F.min_by("zone_id", "first_measured_at").alias("zone_id"),
            F.first("value").alias("moisture"),
            F.sum("readings").alias("readings"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("alone", "run")
    )


def sensor_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an SCD Type 2 history of each sensor's zone assignments from its readings."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    # There are few hourly runs. Checkpoint them to avoid computing them twice during numbering.
    hourly_runs = (
        compute_hourly_runs(readings, "zone_id")
        .select("sensor_id", "zone_id", "first_measured_at", "readings")
        .checkpoint()
    )
    assignments = (
        with_run_number(
            hourly_runs, ["sensor_id"], ["first_measured_at"], F.col("zone_id")
        )
        .groupBy("sensor_id", F.col("run_no").alias("stay_no"), "zone_id")
        .agg(
            F.min("first_measured_at").alias("valid_from"),
            F.sum("readings").alias("readings"),
        )
    )
    end_times = assignments.select(
        "sensor_id",
        (F.col("stay_no") - 1).alias("stay_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return assignments.join(end_times, ["sensor_id", "stay_no"], "left").select(
        "sensor_id", "stay_no", "zone_id", "valid_from", "valid_to", "readings"
    )


def sensor_peer_outliers(
    spark: SparkSession, data_dir: str, tolerance: float = 10.0, min_sensors: int = 3
) -> DataFrame:
    """Find sensors whose hourly mean is more than ``tolerance`` points from their zone's median.

    Spark's exact median would collect all sensors of a zone in one task, so the sensors are
    ranked across range partitions instead and the middle ranks are looked up.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    keys = ["zone_id", "hour_start"]
    # A mean recomputed after executor loss can differ in its last digit and land in another
    # range partition. Checkpoint the means before partitioning by them.
    hourly_means = (
        readings.filter(is_valid_reading())
        .groupBy(
            "zone_id",
            floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start"),
            "sensor_id",
        )
        .agg(F.avg("moisture").alias("sensor_avg"))
        .checkpoint()
    )
    ranked = with_running_aggregates(
        hourly_means, keys, ["sensor_avg", "sensor_id"], rank=(F.sum, F.lit(1))
    )

    sensor_count = F.col("sensors")
    middle_ranks = (
        ranked.groupBy(*keys)
        .agg(F.count("*").alias("sensors"))
        .filter(sensor_count >= min_sensors)
        .withColumn(
            "rank",
            F.explode(
                F.array(F.floor((sensor_count - 1) / 2), F.floor(sensor_count / 2))
            ),
        )
    )
    medians = (
        middle_ranks.join(ranked, [*keys, "rank"])
        .groupBy(*keys, "sensors")
        .agg(F.avg("sensor_avg").alias("zone_median"))
    )

    deviation = F.col("sensor_avg") - F.col("zone_median")
    return (
        ranked.join(medians, keys)
        .filter(F.round(F.abs(deviation), MEAN_DECIMALS) > tolerance)
        .select(
            *keys,
            "sensor_id",
            "sensor_avg",
            "zone_median",
            "sensors",
            F.when(deviation < 0, "LOW").otherwise("HIGH").alias("side"),
        )
    )


def reading_disorder_profile(
    spark: SparkSession,
    data_dir: str,
    waits: Sequence[int] = (0, 30, 60, 300, 600, 3600),
) -> DataFrame:
    """Return each zone's fraction of late readings for each watermark delay in ``waits`` (seconds).

    A reading's lag is how far its ``measured_at`` is behind the latest one already received for
    its zone. Readings timestamped after their arrival indicate clock skew and are excluded.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    arrivals = (
        readings.filter(
            is_valid_reading() & (F.col("measured_at") <= F.col("received_at"))
        )
        .groupBy("zone_id", "received_at", "measured_at")
        .agg(F.count("*").alias("copies"))
    )
    # Order simultaneous arrivals by event time so that they do not make each other late.
    lags = with_running_aggregates(
        arrivals,
        ["zone_id"],
        ["received_at", "measured_at"],
        newest=(F.max, F.col("measured_at")),
    ).withColumn("lag", seconds_between("measured_at", "newest"))

    delay_stats = [
        F.struct(
            F.lit(delay).alias("wait_seconds"),
            F.sum("copies").alias("readings"),
            F.sum(F.when(F.col("lag") > delay, F.col("copies")).otherwise(0)).alias(
                "too_late"
            ),
        )
        for delay in waits
    ]
    return (
        lags.groupBy("zone_id")
        .agg(F.array(*delay_stats).alias("waits"))
        .select("zone_id", F.inline("waits"))
        .withColumn("late_share", F.col("too_late") / F.col("readings"))
    )


def sensor_clock_faults(
    spark: SparkSession,
    data_dir: str,
    max_lead_seconds: int = SECONDS_PER_MINUTE,
    max_age_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Find sensors with clock skew, with their fault counts and largest error.

    A reading is ``ahead`` if it is timestamped more than ``max_lead_seconds`` after its arrival. It
    is ``behind`` if it is too old to be a backlog (``max_age_seconds``), e.g. after a clock reset.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    clock_skew = seconds_between("received_at", "measured_at")
    is_ahead = clock_skew > max_lead_seconds
    is_behind = clock_skew < -max_age_seconds
    return (
        readings.filter(is_valid_reading())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_ahead).alias("ahead"),
            F.count_if(is_behind).alias("behind"),
            F.max(F.when(is_ahead | is_behind, F.abs(clock_skew))).alias(
                "worst_error_seconds"
            ),
            F.max(F.when(is_ahead | is_behind, F.col("received_at"))).alias(
                "last_fault_at"
            ),
        )
        .filter(F.col("ahead") + F.col("behind") > 0)
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of measurement-to-arrival latency, in seconds.

    The rank error is at most 0.05%. The count and the maximum are exact.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    latency = seconds_between("measured_at", "received_at")
    percentiles = F.col("percentiles")
    return (
        readings.filter(is_valid_reading())
        .groupBy(floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(latency, [0.5, 0.95, 0.99], 2000).alias("percentiles"),
            F.max(latency).alias("max_latency"),
        )
        .select(
            "hour_start",
            "readings",
            percentiles[0].alias("p50"),
            percentiles[1].alias("p95"),
            percentiles[2].alias("p99"),
            "max_latency",
        )
    )


def active_sensors_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate hourly, rolling 24-hour and cumulative distinct sensor counts.

    One HyperLogLog sketch of at most 16 KB is stored per hour, with a standard error of 0.8%.
    The longer periods are unions of stored sketches and do not rescan the readings.
    """
    output_dir = output_dir or new_output_dir(spark, "active_sensors_approx")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    hourly_sketches = (
        readings.filter(is_valid_reading())
        .groupBy(floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("sensor_id", 14).alias("sketch"),
        )
    )
    hourly_sketches.write.mode("overwrite").parquet(f"{output_dir}/hourly_sketches")
    stored_sketches = spark.read.schema(hourly_sketches.schema).parquet(
        f"{output_dir}/hourly_sketches"
    )

    # The table has one row per hour regardless of fleet size, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy(F.unix_seconds("hour_start"))
    rolling_window = cumulative_window.rangeBetween(
        SECONDS_PER_HOUR - SECONDS_PER_DAY, 0
    )
    return stored_sketches.select(
        "hour_start",
        "readings",
        F.hll_sketch_estimate("sketch").alias("sensors_hour"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "sensors_24h"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "sensors_to_date"
        ),
    )


def hot_zones_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that sent about 1% or more of a day's readings, including invalid ones.

    A frequent-items sketch of 6,000 zones per day avoids shuffling all zones. Its error is under
    0.05% of the daily total, so a 0.75% threshold keeps every zone above 1% and none below 0.5%.
    No more than 200 zones can meet that threshold.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    top_zones = F.call_function(
        "approx_top_k", F.col("zone_id"), F.lit(200), F.lit(6000)
    )
    return (
        readings.filter(F.col("zone_id") != "")
        .groupBy(utc_date("received_at").alias("report_date"))
        .agg(top_zones.alias("busiest"), F.count("*").alias("day_readings"))
        .select(
            "report_date",
            F.inline("busiest").alias("zone_id", "estimated_readings"),
            "day_readings",
        )
        .filter(F.col("estimated_readings") >= 0.0075 * F.col("day_readings"))
    )
