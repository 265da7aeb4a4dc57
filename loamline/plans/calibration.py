"""Validate and calibrate sensors against technicians' hand probe measurements.

A visit groups all checks of one sensor in one minute. Its error is the sensor's average over the
five minutes ending with that minute, minus the probe value. A sensor's offset is the median error
of its most recent visits. It takes effect the next minute, so a correction never uses data later
than the reading it corrects, and historical results match what a live job would have published.

Readings are pre-aggregated by minute before being joined to checks. Window functions partitioned
by sensor run over visits, so they see at most one row per minute regardless of input volume.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    utc_date,
)
from loamline.functions.rules import (
    MEAN_DECIMALS,
    MOISTURE_RANGE,
    decision,
    is_valid_check,
    is_valid_reading,
)
from loamline.operators.ordering import as_of_join
from loamline.operators.tables import get_shared_dir
from loamline.operators.windows import (
    explode_pane_ticks,
    aggregate_panes,
    with_latest_forecast,
)
from loamline.plans.models import sensor_fault_model
from loamline.sources.schemas import (
    FORECAST_UPDATES_SCHEMA,
    SENSOR_CHECKS_SCHEMA,
    SOIL_READINGS_SCHEMA,
)

COMPARISON_WINDOW_MINUTES = 5
RECENT_VISITS = 5
# A single visit's error may be probe noise, so it is not enough to correct or flag a sensor.
MIN_VISITS = 2
# A sensor that is off by this many moisture percentage points needs a repair, not just an offset.
FAULT_THRESHOLD_POINTS = 5.0


def sum_readings_by_minute(readings: DataFrame) -> DataFrame:
    """Count ``readings`` and sum ``moisture`` per sensor and ``minute``."""
    return readings.groupBy(
        "sensor_id", floor_time("received_at", SECONDS_PER_MINUTE).alias("minute")
    ).agg(F.count("*").alias("readings"), F.sum("moisture").alias("moisture"))


def compute_visit_errors(checks: DataFrame, minute_sums: DataFrame) -> DataFrame:
    """Compare probe and sensor moisture per visit. ``error`` is null if there are no readings.

    Checks are deduplicated, and those with no sensor or an invalid moisture value are dropped.
    """
    visits = (
        checks.filter(is_valid_check())
        .select("check_id", "sensor_id", "checked_at", "probe_moisture")
        .distinct()
        .groupBy(
            "sensor_id",
            floor_time("checked_at", SECONDS_PER_MINUTE).alias("visited_at"),
        )
        .agg(
            F.count("*").alias("checks"),
            F.avg("probe_moisture").alias("probe_moisture"),
        )
    )
    minutes = [
        F.col("visited_at") - timedelta(minutes=lag)
        for lag in range(COMPARISON_WINDOW_MINUTES)
    ]
    return (
        visits.withColumn("minute", F.explode(F.array(*minutes)))
        .join(minute_sums, ["sensor_id", "minute"], "left")
        .groupBy("sensor_id", "visited_at")
        .agg(
            F.max("checks").alias("checks"),
            F.max("probe_moisture").alias("probe_moisture"),
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            (F.sum("moisture") / F.sum("readings")).alias("sensor_moisture"),
        )
        .withColumn("error", F.col("sensor_moisture") - F.col("probe_moisture"))
    )


def build_calibration_versions(
    errors: DataFrame, recent_visits: int = RECENT_VISITS
) -> DataFrame:
    """Build one sensor calibration version for each visit with a non-null error.

    ``moisture_offset`` is the median of the last ``recent_visits`` errors, so it tracks drift and
    is robust to a single outlier. It is 0 while there are fewer than ``MIN_VISITS`` errors.
    """
    sensor_spec = Window.partitionBy("sensor_id").orderBy("visited_at")
    rolling_spec = sensor_spec.rowsBetween(1 - recent_visits, Window.currentRow)
    visit_count = F.count("*").over(rolling_spec)
    one_minute = timedelta(minutes=1)
    offset = F.when(
        visit_count >= MIN_VISITS, F.percentile("error", 0.5).over(rolling_spec)
    ).otherwise(0.0)
    return errors.filter(F.col("error").isNotNull()).select(
        "sensor_id",
        (F.col("visited_at") + one_minute).alias("valid_from"),
        (F.lead("visited_at").over(sensor_spec) + one_minute).alias("valid_to"),
        visit_count.alias("visits"),
        F.col("error").alias("last_error"),
        offset.alias("moisture_offset"),
    )


def calibrate_readings(
    readings: DataFrame, versions: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Add the ``moisture_offset`` as of arrival and subtract it to get ``calibrated_moisture``.

    Before a sensor's first version, the offset is 0 and ``calibrated_at`` is null. The result is
    clamped to the sensor's range. To avoid sorting readings, each one looks up its version in an
    array per sensor and hour: the version in effect when the hour began and up to 60 later ones.
    """
    hour = floor_time("received_at", SECONDS_PER_HOUR).alias("hour")
    version = F.struct("valid_from", "moisture_offset").alias("version")
    versions = versions.select("sensor_id", F.col("valid_from").alias("hour"), version)
    sensor_hours = readings.select("sensor_id", hour).distinct()
    versions_by_hour = (
        as_of_join(sensor_hours, versions, "sensor_id", "hour", work_dir=work_dir)
        .unionByName(versions.withColumn("hour", floor_time("hour", SECONDS_PER_HOUR)))
        .groupBy("sensor_id", "hour")
        .agg(F.collect_list("version").alias("versions"))
    )
    eligible_versions = F.filter(
        "versions", lambda v: v["valid_from"] <= F.col("received_at")
    )
    offset = F.coalesce("in_force.moisture_offset", F.lit(0.0))
    min_moisture, max_moisture = map(F.lit, MOISTURE_RANGE)
    return (
        readings.withColumn("hour", hour)
        .join(versions_by_hour, ["sensor_id", "hour"], "left")
        .withColumn("in_force", F.array_max(eligible_versions))
        .select(
            *readings.columns,
            F.col("in_force.valid_from").alias("calibrated_at"),
            offset.alias("moisture_offset"),
            F.least(
                F.greatest(F.col("moisture") - offset, min_moisture), max_moisture
            ).alias("calibrated_moisture"),
        )
    )


def sensor_check_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's error against the hand probe per visit, or null without readings."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    checks = spark.read.schema(SENSOR_CHECKS_SCHEMA).parquet(
        f"{data_dir}/sensor_checks.parquet"
    )

    return compute_visit_errors(
        checks, sum_readings_by_minute(readings.filter(is_valid_reading()))
    )


def sensor_calibration_history(
    spark: SparkSession, data_dir: str, recent_visits: int = RECENT_VISITS
) -> DataFrame:
    """Return each sensor's offsets with validity periods; the current ``valid_to`` is null."""
    return build_calibration_versions(
        sensor_check_errors(spark, data_dir), recent_visits
    )


def calibration_backtest(
    spark: SparkSession, data_dir: str, recent_visits: int = RECENT_VISITS
) -> DataFrame:
    """Compare the daily mean absolute error at visits with and without calibration.

    Each visit is evaluated with the previous offset to avoid data leakage. Only visits to sensors
    with enough prior visits to be calibrated are included.
    """
    sensor_spec = Window.partitionBy("sensor_id").orderBy("valid_from")
    error = F.col("last_error")
    return (
        sensor_calibration_history(spark, data_dir, recent_visits)
        .withColumns(
            {
                "earlier_visits": F.lag("visits").over(sensor_spec),
                "remainder": error - F.lag("moisture_offset").over(sensor_spec),
            }
        )
        .filter(F.col("earlier_visits") >= MIN_VISITS)
        .groupBy(
            utc_date(F.col("valid_from") - timedelta(minutes=1)).alias("visit_date")
        )
        .agg(
            F.count("*").alias("visits"),
            F.avg(F.abs(error)).alias("raw_error"),
            F.avg(F.abs("remainder")).alias("calibrated_error"),
        )
    )


def calibrated_decision_diff(
    spark: SparkSession, data_dir: str, recent_visits: int = RECENT_VISITS
) -> DataFrame:
    """Return the decisions that would change if point-in-time sensor offsets were applied."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    get_shared_dir(spark)
    versions = sensor_calibration_history(spark, data_dir, recent_visits).checkpoint()
    calibrated = calibrate_readings(readings.filter(is_valid_reading()), versions)
    panes = aggregate_panes(calibrated, summed=["moisture", "calibrated_moisture"])
    windows = (
        explode_pane_ticks(panes.repartition("zone_id"))
        .groupBy("zone_id", "window_end")
        .agg(
            (F.sum("moisture") / F.sum("readings")).alias("raw_avg"),
            (F.sum("calibrated_moisture") / F.sum("readings")).alias("calibrated_avg"),
        )
    )
    # Filter before the join: decisions can only differ if they differ at zero rain probability.
    no_rain = F.lit(0)
    rain = F.col("rain_probability")
    candidates = windows.filter(
        decision("raw_avg", no_rain) != decision("calibrated_avg", no_rain)
    )
    return (
        with_latest_forecast(candidates, updates)
        .select(
            *windows.columns,
            decision("raw_avg", rain).alias("raw_decision"),
            decision("calibrated_avg", rain).alias("calibrated_decision"),
        )
        .filter(F.col("raw_decision") != F.col("calibrated_decision"))
    )


def audit_ranking(
    ranking: DataFrame, errors: DataFrame, percents: Sequence[int], fault_points: float
) -> DataFrame:
    """Compute precision and recall for each ``top_percent`` of sensors by ``fault_rank``.

    A sensor is ``judged`` if it has readings for at least ``MIN_VISITS`` visits, and ``confirmed``
    if its absolute error reaches ``fault_points`` on that many. Precision and recall cover only
    judged sensors, and are null if there are none.
    """
    is_out_of_tolerance = F.round(F.abs("error"), MEAN_DECIMALS) >= fault_points
    labels = errors.groupBy("sensor_id").agg(
        (F.count("error") >= MIN_VISITS).alias("is_judged"),
        (F.count_if(is_out_of_tolerance) >= MIN_VISITS).alias("is_faulty"),
    )
    sensor_count = ranking.count()
    cutoffs = [
        F.struct(
            F.lit(n).alias("top_percent"),
            F.lit(math.ceil(n * sensor_count / 100)).alias("budget"),
        )
        for n in sorted(set(percents))
    ]
    is_top_k = F.col("fault_rank") <= F.col("budget")
    return (
        ranking.join(labels, "sensor_id", "left")
        .select("fault_rank", "is_judged", "is_faulty", F.inline(F.array(*cutoffs)))
        .groupBy("top_percent")
        .agg(
            F.count_if(is_top_k).alias("sensors"),
            F.count_if(is_top_k & F.col("is_judged")).alias("judged"),
            F.count_if(is_top_k & F.col("is_faulty")).alias("confirmed"),
            F.count_if(~is_top_k & F.col("is_faulty")).alias("missed"),
        )
        .withColumns(
            {
                "precision": F.try_divide("confirmed", "judged"),
                "recall": F.try_divide(
                    "confirmed", F.col("confirmed") + F.col("missed")
                ),
            }
        )
    )


def sensor_fault_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percents: Sequence[int] = (1, 2, 5, 10, 25, 100),
    fault_points: float = FAULT_THRESHOLD_POINTS,
) -> DataFrame:
    """Evaluate the fault ranking, which uses no probe data, against probe-confirmed faults.

    Routine visits miss transient faults, so the precision estimate is conservative. At 100 percent
    it equals the random selection baseline.
    """
    get_shared_dir(spark)
    ranking = sensor_fault_model(spark, data_dir, output_dir).select(
        "sensor_id", "fault_rank"
    )
    return audit_ranking(
        ranking, sensor_check_errors(spark, data_dir), percents, fault_points
    )
