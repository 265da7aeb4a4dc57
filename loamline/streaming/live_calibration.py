"""Streaming calibration of readings, using per-sensor offsets from incoming hand-probe checks.

Readings and checks are merged in whole minutes, so a visit is never split across batches and the
result does not depend on which input lags. Between batches the job keeps only the recent per-minute
sums and the last few errors of each sensor, so the state that a batch reads stays bounded.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import SECONDS_PER_MINUTE, floor_time
from loamline.functions.rules import is_valid_check, is_valid_reading
from loamline.operators.merging import Merged, Stages, catch_up, start_merge
from loamline.operators.ordering import materialise
from loamline.operators.tables import (
    write_changelog,
    read_changelog_before,
    new_output_dir,
    publish_once,
    read_or_empty,
)
from loamline.plans.calibration import (
    COMPARISON_WINDOW_MINUTES,
    RECENT_VISITS,
    calibrate_readings,
    build_calibration_versions,
    sum_readings_by_minute,
    compute_visit_errors,
)
from loamline.sources.schemas import SENSOR_CHECKS_SCHEMA, SOIL_READINGS_SCHEMA

MINUTE_SUMS_SCHEMA = (
    "sensor_id string, minute timestamp, readings bigint, moisture double"
)
CALIBRATED_READINGS_SCHEMA = f"""
    {SOIL_READINGS_SCHEMA}, calibrated_at timestamp, moisture_offset double, calibrated_moisture double
"""


def last_errors(errors: DataFrame, count: int) -> DataFrame:
    """Return the errors from each sensor's latest ``count`` visits, deduplicated by visit."""
    newest_first = Window.partitionBy("sensor_id").orderBy(F.desc("visited_at"))
    return (
        errors.dropDuplicates(["sensor_id", "visited_at"])
        .withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") <= count)
        .drop("age")
    )


def start_calibration(
    spark: SparkSession,
    readings_path: str,
    checks_path: str,
    output_dir: str,
    checkpoint_dir: str,
    recent_visits: int = RECENT_VISITS,
    idle_seconds: float | None = None,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Publish each valid reading to ``readings`` with its offset, and each visit to ``visits``.

    Both inputs must arrive in time order. Readings are buffered until the checks stream catches up
    or has been idle for ``idle_seconds``, as happens at night. Rows that arrive for an already
    published minute go to ``late`` uncalibrated and do not affect any offset.
    """
    reader = spark.readStream.options(**source_options)
    readings = reader.schema(SOIL_READINGS_SCHEMA).parquet(readings_path)
    checks = reader.schema(SENSOR_CHECKS_SCHEMA).parquet(checks_path)
    work_dir = f"{checkpoint_dir}/scratch"
    changelog_path = f"{checkpoint_dir}/errors"
    keep_recent_errors = partial(last_errors, count=recent_visits)

    def filter_valid_rows(df: DataFrame, _: int) -> DataFrame:
        return df.filter(is_valid_reading() | is_valid_check())

    def calibrate_batch(merged: Merged) -> None:
        def publish(df: DataFrame, table: str) -> None:
            publish_once(df, f"{output_dir}/{table}", merged.number)

        settled, late = (
            df.withColumn("received_at", F.col("arrived_at")).drop("arrived_at", "due")
            for df in (merged.settled, merged.late)
        )
        new_readings = settled.filter(F.col("source") == "readings").select(
            readings.columns
        )
        sums_dir = f"{checkpoint_dir}/sums"
        prev_sums = read_or_empty(
            spark, MINUTE_SUMS_SCHEMA, f"{sums_dir}/{(merged.number - 1) % 2}"
        )
        comparison_end = F.col("minute") + timedelta(minutes=COMPARISON_WINDOW_MINUTES)
        prev_sums = prev_sums.filter(
            F.unix_micros(comparison_end) >= merged.before.clock
        )
        sums = materialise(
            sum_readings_by_minute(new_readings).unionByName(prev_sums),
            sums_dir,
            str(merged.number % 2),
        )

        visits = materialise(compute_visit_errors(settled, sums), work_dir, "visits")
        errors = visits.filter(F.col("error").isNotNull()).select(
            "sensor_id", "visited_at", "error"
        )
        # Of the earlier versions, only the latest has its full history here, but no other still applies.
        history = keep_recent_errors(
            read_changelog_before(errors, changelog_path, merged.number)
        ).unionByName(errors)
        versions = materialise(
            build_calibration_versions(history, recent_visits), work_dir, "versions"
        )
        publish(calibrate_readings(new_readings, versions, work_dir), "readings")
        publish(visits, "visits")
        publish(late, "late")
        write_changelog(errors, changelog_path, merged.number, keep_recent_errors)

    sources = {
        "readings": readings.withColumns(
            {
                "arrived_at": F.col("received_at"),
                "received_at": floor_time("received_at", SECONDS_PER_MINUTE),
            }
        ),
        "checks": checks.withColumn(
            "received_at", floor_time("checked_at", SECONDS_PER_MINUTE)
        ),
    }
    merge = partial(
        start_merge, sources, checkpoint_dir, calibrate_batch, filter_valid_rows
    )
    return Stages(every, lambda: merge(idle_seconds=idle_seconds, every=every))


def calibrated_reading_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    recent_visits: int = RECENT_VISITS,
    idle_seconds: float | None = None,
    finish: bool = False,
    **source_options: str | int,
) -> DataFrame:
    """Republish valid readings, calibrated with the hand-probe offset in effect at the time.

    Minutes that the slower input has not yet passed are buffered for the next call. They are
    flushed if ``finish`` is set, or if there is no output or checkpoint directory to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "calibrated_reading_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_job = partial(
        start_calibration,
        spark,
        f"{data_dir}/soil_readings.parquet*",
        f"{data_dir}/sensor_checks.parquet*",
        output_dir,
        checkpoint_dir,
        recent_visits,
        idle_seconds,
    )
    catch_up(spark, start_job, checkpoint_dir, finish, **source_options)
    return read_or_empty(spark, CALIBRATED_READINGS_SCHEMA, f"{output_dir}/readings")
