"""Irrigation cycle analytics: pump runtime, unnecessary cycles and effect on soil moisture.

Each cycle is built from its start and finish events, either of which may be missing,
duplicated or late. A cycle covers the half-open interval ``[started_at, finished_at)``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    seconds_between,
    utc_date,
)
from loamline.functions.rules import (
    CYCLE_SECONDS,
    MEAN_DECIMALS,
    MOISTURE_THRESHOLD,
    RAIN_THRESHOLD,
    WINDOW_SECONDS,
    is_complete_forecast,
    is_valid_reading,
    is_valid_registration,
)
from loamline.operators.ordering import (
    as_of_join,
    with_run_number,
    with_running_aggregates,
)
from loamline.operators.windows import aggregate_windows_ending_at
from loamline.sources.schemas import (
    FORECAST_UPDATES_SCHEMA,
    IRRIGATION_EVENTS_SCHEMA,
    SOIL_READINGS_SCHEMA,
    ZONE_EVENTS_SCHEMA,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def build_irrigation_cycles(events: DataFrame) -> DataFrame:
    """Return one row per cycle with its earliest reported ``started_at`` and ``finished_at``.

    ``runs_until`` is the finish time, falling back to the start plus the default cycle duration.
    ``reported_seconds`` is the duration the pump reported with the earliest finish.
    """
    event_type = F.col("event_type")
    started_at = F.when(event_type == "IrrigationStarted", F.col("payload.started_at"))
    finished_at = F.when(
        event_type == "IrrigationFinished", F.col("payload.finished_at")
    )
    finish_sort_key = F.when(finished_at.isNotNull(), F.struct(finished_at, "event_id"))
    return (
        events.filter(
            event_type.isin("IrrigationStarted", "IrrigationFinished")
            & F.col("payload.zone_id").isNotNull()
            & F.col("payload.cycle_id").isNotNull()
        )
        .groupBy("payload.zone_id", "payload.cycle_id")
        .agg(
            F.min(started_at).alias("started_at"),
            F.min(finished_at).alias("finished_at"),
            F.min_by("payload.duration_seconds", finish_sort_key).alias(
                "reported_seconds"
            ),
        )
        .withColumn(
            "runs_until",
            F.coalesce(
                "finished_at", F.col("started_at") + timedelta(seconds=CYCLE_SECONDS)
            ),
        )
    )


def get_non_overlapping_cycles(events: DataFrame) -> DataFrame:
    """Return completed cycles with ``new_from``, the start time clipped to exclude earlier cycles.

    A zone's ``[new_from, finished_at)`` intervals are disjoint and cover exactly the time it was
    irrigating. A cycle fully covered by earlier cycles has an empty interval.
    """
    cycles = build_irrigation_cycles(events).filter(
        F.col("finished_at") > F.col("started_at")
    )
    return with_running_aggregates(
        cycles.drop("runs_until", "reported_seconds"),
        ["zone_id"],
        ["started_at", "cycle_id"],
        covered_until=(F.max, F.col("finished_at")),
    ).withColumn("new_from", F.greatest("started_at", "covered_until"))


def overlapping_period_starts(start_col: str, end_col: str, seconds: int) -> Column:
    """Return the start, in epoch seconds, of each fixed period overlapping ``[start_col, end_col)``."""
    first = floor_time(start_col, seconds)
    last = floor_time(F.col(end_col) - ONE_MICROSECOND, seconds)
    return F.sequence(F.unix_seconds(first), F.unix_seconds(last), F.lit(seconds))


def irrigation_runtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute irrigation runtime and hectare-hours per zone and UTC day.

    Overlapping time is counted once, so the results can be used to estimate water and energy use.
    """
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )
    zone_events = spark.read.schema(ZONE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/zone_events.parquet"
    )

    day_start = F.col("day") * MICROS_PER_SECOND
    day_end = day_start + SECONDS_PER_DAY * MICROS_PER_SECOND
    clipped_start = F.greatest(F.unix_micros("new_from"), day_start)
    clipped_end = F.least(F.unix_micros("finished_at"), day_end)
    runtime_micros = F.greatest(clipped_end - clipped_start, F.lit(0))
    runtimes = (
        get_non_overlapping_cycles(events)
        .withColumn(
            "day",
            F.explode(
                overlapping_period_starts("started_at", "finished_at", SECONDS_PER_DAY)
            ),
        )
        .groupBy("zone_id", utc_date(F.timestamp_seconds("day")).alias("run_date"))
        .agg(
            F.count("*").alias("cycles"),
            (F.sum(runtime_micros) / MICROS_PER_SECOND).alias("runtime_seconds"),
        )
    )
    zone_areas = (
        zone_events.filter(is_valid_registration())
        .groupBy("payload.zone_id")
        .agg(
            F.max_by("payload.hectares", F.struct("occurred_at", "event_id")).alias(
                "hectares"
            )
        )
    )
    return (
        runtimes.join(zone_areas, "zone_id", "left")
        .withColumn(
            "hectare_hours",
            F.col("runtime_seconds") / SECONDS_PER_HOUR * F.col("hectares"),
        )
        .drop("hectares")
    )


def concurrent_irrigation_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak of concurrently irrigating zones, which drives pump and reservoir load.

    Each zone's irrigation intervals are split at hour boundaries. Within each hour, a sweep line
    adds 1 at each interval start and subtracts 1 at each end; the running sum is the concurrency.
    """
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )

    # Explode by day first, so a finish in the year 9999 cannot create an array of millions of hours.
    day_start = F.timestamp_seconds("day")
    day_end = F.timestamp_seconds(F.col("day") + SECONDS_PER_DAY)
    hourly_intervals = (
        get_non_overlapping_cycles(events)
        .filter(F.col("new_from") < F.col("finished_at"))
        .withColumn(
            "day",
            F.explode(
                overlapping_period_starts("new_from", "finished_at", SECONDS_PER_DAY)
            ),
        )
        .withColumn("since", F.greatest("new_from", day_start))
        .withColumn("until", F.least("finished_at", day_end))
        .withColumn(
            "hour",
            F.explode(overlapping_period_starts("since", "until", SECONDS_PER_HOUR)),
        )
        .withColumn("hour_start", F.timestamp_seconds("hour"))
    )
    zone_counts = hourly_intervals.groupBy("hour_start").agg(
        F.count_distinct("zone_id").alias("zones_irrigated")
    )

    boundary_events = F.array(
        F.struct(
            F.greatest("new_from", "hour_start").alias("at"), F.lit(1).alias("step")
        ),
        F.struct(F.col("finished_at").alias("at"), F.lit(-1).alias("step")),
    )
    deltas = (
        hourly_intervals.select("hour_start", F.inline(boundary_events))
        .filter(F.col("at") < F.col("hour_start") + timedelta(seconds=SECONDS_PER_HOUR))
        .groupBy("hour_start", "at")
        .agg(F.sum("step").alias("change"))
    )
    concurrency = F.col("before") + F.col("change")
    return (
        with_running_aggregates(
            deltas, ["hour_start"], ["at"], before=(F.sum, F.col("change"))
        )
        .groupBy("hour_start")
        .agg(
            F.max(concurrency).alias("peak_zones"),
            F.min_by("at", F.struct(-concurrency, "at")).alias("peak_at"),
        )
        .join(zone_counts, "hour_start")
    )


def redundant_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles that started while their zone was already irrigating.

    A dry zone requests a start every minute, so hundreds of its cycles can overlap. Overlaps are
    counted with a sweep line over start and end times to avoid pairwise comparisons.
    """
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )

    # A cycle with zero or negative duration is never active, but its start can still be redundant.
    cycles = build_irrigation_cycles(events).filter(F.col("started_at").isNotNull())
    has_positive_duration = F.col("runs_until") > F.col("started_at")
    boundary_events = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(True).alias("is_start")),
        F.struct(
            F.when(has_positive_duration, F.col("runs_until")).alias("at"),
            F.lit(False).alias("is_start"),
        ),
    )
    is_start = F.col("is_start")
    timeline = cycles.select(
        "zone_id",
        "cycle_id",
        F.when(has_positive_duration, F.col("runs_until")).alias("runs_until"),
        F.inline(boundary_events),
    ).filter(F.col("at").isNotNull())
    starts = with_running_aggregates(
        timeline,
        ["zone_id"],
        ["at", "is_start", "cycle_id"],
        running_cycles=(
            F.sum,
            F.when(~is_start, -1).when(F.col("runs_until").isNotNull(), 1),
        ),
        busy_until=(F.max, F.col("runs_until")),
    ).filter(is_start)

    # A cycle becomes the oldest active cycle once all earlier ones end, if it is still running.
    oldest_active = starts.select(
        "zone_id",
        F.greatest("at", "busy_until").alias("at"),
        F.col("cycle_id").alias("oldest_cycle_id"),
        "runs_until",
    ).filter(F.col("runs_until") > F.col("at"))
    redundant_cycles = starts.filter(F.col("running_cycles") > 0).select(
        "zone_id", "cycle_id", "at", "running_cycles"
    )
    return as_of_join(
        redundant_cycles, oldest_active.drop("runs_until"), "zone_id", "at"
    ).withColumnRenamed("at", "started_at")


def rejection_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's consecutive rejections with the same reason, and when irrigation resumed."""
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )

    # After filtering, a null reason identifies a start event.
    reason = F.when(
        F.col("event_type") == "IrrigationRejected", F.col("payload.reason")
    )
    outcomes = (
        events.filter(F.col("payload.zone_id").isNotNull())
        .filter((F.col("event_type") == "IrrigationStarted") | reason.isNotNull())
        .select("payload.zone_id", "occurred_at", "event_id", reason.alias("reason"))
        .distinct()
    )
    runs = (
        with_run_number(
            outcomes, ["zone_id"], ["occurred_at", "event_id"], F.col("reason")
        )
        .groupBy("zone_id", "run_no", "reason")
        .agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            F.count("*").alias("rejections"),
        )
    )

    # Join on the count of preceding start runs, which a streak shares with the next run of starts.
    is_start = F.col("reason").isNull()
    runs_with_counts = with_running_aggregates(
        runs, ["zone_id"], ["run_no"], start_runs=(F.sum, is_start.cast("long"))
    )
    resume_times = runs_with_counts.filter(is_start).select(
        "zone_id", "start_runs", F.col("first_at").alias("resumed_at")
    )
    return (
        runs_with_counts.filter(~is_start)
        .join(resume_times, ["zone_id", "start_runs"], "left")
        .select(
            "zone_id",
            (F.col("run_no") - F.col("start_runs")).alias("streak_no"),
            "reason",
            "first_at",
            "last_at",
            "rejections",
            "resumed_at",
        )
    )


def cycle_duration_audit(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Find cycles whose reported and elapsed durations differ by more than ``tolerance_seconds``.

    Water use is estimated from start and finish times, so a mismatch means the pump's clock or
    meter needs checking. ``excess_seconds`` is negative if the pump under-reported.
    """
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )

    elapsed = F.floor(seconds_between("started_at", "finished_at"))
    return (
        build_irrigation_cycles(events)
        .filter(F.col("finished_at") >= F.col("started_at"))
        .select(
            "zone_id",
            "cycle_id",
            "started_at",
            elapsed.alias("elapsed_seconds"),
            "reported_seconds",
            (F.col("reported_seconds") - elapsed).alias("excess_seconds"),
        )
        .filter(F.abs("excess_seconds") > tolerance_seconds)
    )


def audit_unnecessary_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each started cycle against the threshold rule, using data as of its start time."""
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    starts = (
        build_irrigation_cycles(events)
        .filter(F.col("started_at").isNotNull())
        .select("zone_id", "cycle_id", F.col("started_at").alias("window_end"))
    )
    forecasts = (
        updates.filter(is_complete_forecast())
        .groupBy("zone_id", F.col("received_at").alias("window_end"))
        .agg(F.max_by("rain_probability", "update_id").alias("rain_probability"))
    )
    starts = as_of_join(starts, forecasts, "zone_id", "window_end").fillna(
        {"rain_probability": 0}
    )
    window_stats = aggregate_windows_ending_at(
        starts, readings.filter(is_valid_reading())
    )

    verdict = (
        F.when(F.col("readings") == 0, "NO_DATA")
        .when(
            F.round("avg_moisture", MEAN_DECIMALS) >= MOISTURE_THRESHOLD,
            "ALREADY_MOIST",
        )
        .when(F.col("rain_probability") >= RAIN_THRESHOLD, "RAIN_EXPECTED")
        .otherwise("NEEDED")
    )
    return starts.join(window_stats, ["zone_id", "window_end"]).select(
        "zone_id",
        "cycle_id",
        F.col("window_end").alias("started_at"),
        "avg_moisture",
        "rain_probability",
        verdict.alias("verdict"),
    )


def irrigation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean soil moisture in the five minutes before and after each completed cycle.

    A cycle that did not increase moisture suggests a leak, a blocked line or a misplaced probe.
    """
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    after_window_end = F.col("finished_at") + timedelta(seconds=WINDOW_SECONDS)
    window_ends = F.array(
        F.struct(
            F.col("started_at").alias("window_end"), F.lit(False).alias("is_after")
        ),
        F.struct(after_window_end.alias("window_end"), F.lit(True).alias("is_after")),
    )
    cycle_windows = (
        build_irrigation_cycles(events)
        .filter(F.col("finished_at") > F.col("started_at"))
        .select("zone_id", "cycle_id", F.inline(window_ends))
    )
    window_stats = aggregate_windows_ending_at(
        cycle_windows, readings.filter(is_valid_reading()), time="measured_at"
    )

    is_after = F.col("is_after")
    before, after = [
        F.round(f"moisture_{phase}", MEAN_DECIMALS) for phase in ("before", "after")
    ]
    return (
        cycle_windows.join(window_stats, ["zone_id", "window_end"])
        .groupBy("zone_id", "cycle_id")
        .agg(
            F.max(F.when(~is_after, F.col("readings"))).alias("readings_before"),
            F.max(F.when(~is_after, F.col("avg_moisture"))).alias("moisture_before"),
            F.max(F.when(is_after, F.col("readings"))).alias("readings_after"),
            F.max(F.when(is_after, F.col("avg_moisture"))).alias("moisture_after"),
        )
        .withColumn("raised", after > before)
    )


def zone_drying_rate(
    spark: SparkSession, data_dir: str, min_timestamps: int = 20
) -> DataFrame:
    """Estimate each zone's rate of moisture change without irrigation, in points per hour.

    Fits a linear regression to each hour with no irrigation and at least ``min_timestamps``
    distinct measurement times. Taking the median slope limits the effect of rain showers.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )

    hour_fraction = seconds_between("hour_start", "measured_at") / SECONDS_PER_HOUR
    hourly_slopes = (
        readings.filter(is_valid_reading())
        .withColumn("hour_start", floor_time("measured_at", SECONDS_PER_HOUR))
        .groupBy("zone_id", "hour_start")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("measured_at").alias("instants"),
            F.regr_slope("moisture", hour_fraction).alias("slope"),
        )
        .filter(F.col("instants") >= min_timestamps)
    )
    irrigated_hours = (
        build_irrigation_cycles(events)
        .filter(F.col("runs_until") > F.col("started_at"))
        .groupBy(
            "zone_id", floor_time("started_at", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(F.max("runs_until").alias("runs_until"))
    )

    # Both sides have one row per zone and hour, bounding the input to the window and exact median.
    # The default range frame includes cycles that start within the current hour.
    irrigated_until = F.max("runs_until").over(
        Window.partitionBy("zone_id").orderBy("hour_start")
    )
    return (
        hourly_slopes.unionByName(irrigated_hours, allowMissingColumns=True)
        .withColumn(
            "irrigated", (irrigated_until > F.col("hour_start")).eqNullSafe(True)
        )
        .filter(F.col("readings").isNotNull() & ~F.col("irrigated"))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("quiet_hours"),
            F.sum("readings").alias("readings"),
            F.round(F.median("slope"), 9).alias("median_slope"),
        )
    )
