"""Zone window aggregates and irrigation decisions: history, backtests and what-if analyses.

Windows slide every minute and cover the valid readings a zone received in the last five minutes.
The threshold rule starts irrigation if both the mean moisture and the latest forecast's rain
probability are below their thresholds.

All window functions partitioned by zone in this module run over ticks rather than raw readings,
so a task holds at most one row per minute of history for a zone, regardless of reading volume.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    ceil_time,
    seconds_between,
    utc_date,
)
from loamline.functions.rules import (
    INTERVAL_SECONDS,
    MEAN_DECIMALS,
    MOISTURE_THRESHOLD,
    RAIN_THRESHOLD,
    RULE_VERSION,
    START,
    WINDOW_SECONDS,
    confidence,
    decision,
    is_valid_reading,
)
from loamline.operators.tables import new_output_dir
from loamline.operators.windows import aggregate_trailing_windows, with_latest_forecast
from loamline.sources.schemas import FORECAST_UPDATES_SCHEMA, SOIL_READINGS_SCHEMA

DECISION_HISTORY = """
    zone_id string, window_start timestamp, window_end timestamp, avg_moisture double,
    rain_probability int, decision string, confidence double, model_version string,
    decision_date date
"""


def zone_window_avg(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    time_col: str = "received_at",
) -> DataFrame:
    """Return each zone's trailing mean moisture for every tick with readings in its window.

    Readings are windowed by arrival time, or by event time with ``time_col="measured_at"``.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    valid_readings = readings.filter(is_valid_reading())
    windows = aggregate_trailing_windows(
        valid_readings, window_seconds, interval_seconds, time_col
    )
    return windows.select(
        "zone_id", "window_start", "window_end", "readings", "avg_moisture"
    )


def window_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's latest forecast, its age, and whether that age exceeds its horizon."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    windows = with_latest_forecast(
        aggregate_trailing_windows(readings.filter(is_valid_reading())), updates
    )
    age_seconds = F.floor(seconds_between("forecast.received_at", "window_end"))
    return windows.select(
        "zone_id",
        "window_end",
        "forecast.update_id",
        "rain_probability",
        "forecast.forecast_temperature",
        age_seconds.alias("age_seconds"),
        (
            age_seconds > F.col("forecast.window_hours").cast("long") * SECONDS_PER_HOUR
        ).alias("outdated"),
    )


def known_zones_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, newly active and newly inactive zones for each minute.

    A zone is active while it has recent readings. Many zones becoming inactive at once suggests
    a gateway outage rather than sensor failures.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    one_minute = timedelta(seconds=SECONDS_PER_MINUTE)
    tick = F.col("window_end")
    window_spec = Window.partitionBy("zone_id").orderBy("window_end")
    windows = aggregate_trailing_windows(readings.filter(is_valid_reading())).select(
        "window_end",
        (~F.lag(tick).over(window_spec).eqNullSafe(tick - one_minute)).alias(
            "is_first"
        ),
        (~F.lead(tick).over(window_spec).eqNullSafe(tick + one_minute)).alias(
            "is_last"
        ),
    )

    # The last window of a consecutive run emits an extra row to mark the zone inactive a minute later.
    ticks = F.when(F.col("is_last"), F.array(tick, tick + one_minute)).otherwise(
        F.array(tick)
    )
    is_active = F.col("tick") == tick
    return (
        windows.withColumn("tick", F.explode(ticks))
        .groupBy("tick")
        .agg(
            F.count_if(is_active).alias("known_zones"),
            F.count_if(is_active & F.col("is_first")).alias("appeared"),
            F.count_if(~is_active).alias("vanished"),
        )
    )


def backfill_decisions(
    spark: SparkSession,
    readings_path: str,
    updates_path: str,
    table_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
) -> None:
    """Recompute decisions for a UTC date range and overwrite only the affected partitions.

    Either bound may be omitted. A day's first windows need readings from before midnight, and
    the latest forecast may come from any earlier day.
    """
    readings = (
        spark.read.schema(SOIL_READINGS_SCHEMA)
        .parquet(readings_path)
        .filter(is_valid_reading())
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(updates_path)
    in_range = F.lit(True)
    if first_day is not None:
        start = datetime.combine(first_day, time.min, timezone.utc)
        readings = readings.filter(
            F.col("received_at") >= start - timedelta(seconds=window_seconds)
        )
        in_range &= F.col("window_end") >= start
    if last_day is not None:
        end = datetime.combine(last_day + timedelta(days=1), time.min, timezone.utc)
        readings = readings.filter(F.col("received_at") < end)
        updates = updates.filter(F.col("received_at") < end)
        in_range &= F.col("window_end") < end

    windows = aggregate_trailing_windows(
        readings, window_seconds, interval_seconds
    ).filter(in_range)
    rain_probability = F.col("rain_probability")
    decisions = with_latest_forecast(windows, updates, interval_seconds).select(
        "zone_id",
        "window_start",
        "window_end",
        "avg_moisture",
        "rain_probability",
        decision("avg_moisture", rain_probability).alias("decision"),
        confidence("avg_moisture", rain_probability).alias("confidence"),
        F.lit(RULE_VERSION).alias("model_version"),
        utc_date("window_end").alias("decision_date"),
    )

    (
        decisions.hint("rebalance", "decision_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("decision_date")
        .parquet(table_path)
    )


def decision_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Rebuild the per-minute decision history in a table partitioned by date.

    The latest partition is then recomputed separately, because that day is still receiving
    readings while a long backfill runs.
    """
    output_dir = output_dir or new_output_dir(spark, "decision_backfill")
    table_path = f"{output_dir}/decisions"
    paths = (
        f"{data_dir}/soil_readings.parquet",
        f"{data_dir}/forecast_updates.parquet",
        table_path,
    )

    backfill_decisions(
        spark, *paths, first_day, last_day, window_seconds, interval_seconds
    )
    history = spark.read.schema(DECISION_HISTORY).parquet(table_path)
    latest_day = last_day or history.agg(F.max("decision_date")).first()[0]
    if latest_day not in (None, first_day):
        backfill_decisions(
            spark, *paths, latest_day, latest_day, window_seconds, interval_seconds
        )

    return (
        spark.read.schema(DECISION_HISTORY)
        .parquet(table_path)
        .select(
            "zone_id",
            "window_start",
            "window_end",
            "decision_date",
            "avg_moisture",
            "rain_probability",
            "decision",
            "confidence",
            "model_version",
        )
    )


def decision_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    moisture_thresholds: Sequence[int] = (25, 30, 35, 40, 45),
    rain_thresholds: Sequence[int] = (40, 50, 60, 70, 80),
) -> DataFrame:
    """Count irrigation starts and changes from the current rule for each threshold pair.

    A window's outcome depends only on the lowest moisture and rain thresholds that trigger a start.
    Windows are pre-aggregated by those values, so only the counts are exploded for each pair.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    moisture = F.col("moisture")
    rain_probability = F.col("rain_probability")
    min_moisture_threshold = F.coalesce(
        *[F.when(moisture < t, t) for t in sorted(moisture_thresholds)]
    )
    min_rain_threshold = F.coalesce(
        *[F.when(rain_probability < t, t) for t in sorted(rain_thresholds)]
    )
    counts = (
        with_latest_forecast(
            aggregate_trailing_windows(readings.filter(is_valid_reading())), updates
        )
        .withColumn("moisture", F.round("avg_moisture", MEAN_DECIMALS))
        .groupBy(
            "zone_id",
            min_moisture_threshold.alias("dry_from"),
            min_rain_threshold.alias("clear_from"),
            (
                (moisture < MOISTURE_THRESHOLD) & (rain_probability < RAIN_THRESHOLD)
            ).alias("starts_today"),
        )
        .agg(F.count("*").alias("windows"))
    )
    # A zero-count placeholder ensures every threshold pair gets a row even if there are no windows.
    placeholder = spark.range(1).select(F.lit(0).alias("windows"))

    window_count = F.col("windows")
    would_start = (
        (F.col("dry_from") <= F.col("moisture_threshold"))
        & (F.col("clear_from") <= F.col("rain_threshold"))
    ).eqNullSafe(True)
    differs_from_baseline = would_start != F.col("starts_today")
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("moisture_threshold", F.explode(F.lit(list(moisture_thresholds))))
        .withColumn("rain_threshold", F.explode(F.lit(list(rain_thresholds))))
        .groupBy("moisture_threshold", "rain_threshold")
        .agg(
            F.sum(window_count).alias("windows"),
            F.sum(F.when(would_start, window_count).otherwise(0)).alias("starts"),
            F.count_distinct(F.when(would_start, F.col("zone_id"))).alias(
                "zones_started"
            ),
            F.sum(F.when(differs_from_baseline, window_count).otherwise(0)).alias(
                "changed"
            ),
        )
    )


def window_size_sweep(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (60, 300, 900, 3600)
) -> DataFrame:
    """Count irrigation starts and decision switches for each zone and window size.

    ``sizes`` are in seconds and must be whole minutes. Exploding each minute into every window
    containing it would multiply the row count by 81 with the default sizes. Instead, each zone
    gets one row per minute, and each size is computed as a rolling sum over those rows.
    """
    if any(size <= 0 or size % SECONDS_PER_MINUTE for size in sizes):
        raise ValueError("window sizes must be whole minutes")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    # Each bucket covers (minute - 60 s, minute]. Readings exactly on the minute boundary are also
    # aggregated separately, because only they belong to the window that starts at that minute.
    is_on_boundary = F.col("received_at") == ceil_time(
        "received_at", SECONDS_PER_MINUTE
    )
    agg_exprs = {
        "moisture": F.sum("moisture"),
        "readings": F.count("*"),
        "edge_moisture": F.sum(F.when(is_on_boundary, F.col("moisture"))),
        "edge_readings": F.count_if(is_on_boundary),
    }
    minute_totals = (
        readings.filter(is_valid_reading())
        .groupBy(
            "zone_id",
            F.unix_seconds(ceil_time("received_at", SECONDS_PER_MINUTE)).alias(
                "minute"
            ),
        )
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )

    # Fill the gap after each row with empty minutes, up to the largest window size.
    next_minute = F.lead("minute").over(Window.partitionBy("zone_id").orderBy("minute"))
    ticks = (
        minute_totals.withColumn(
            "until",
            F.least(next_minute - SECONDS_PER_MINUTE, F.col("minute") + max(sizes)),
        )
        .withColumn(
            "tick", F.explode(F.sequence("minute", "until", F.lit(SECONDS_PER_MINUTE)))
        )
        .select(
            "zone_id",
            F.timestamp_seconds("tick").alias("window_end"),
            *[
                F.when(F.col("tick") == F.col("minute"), F.col(name)).alias(name)
                for name in agg_exprs
            ],
        )
    )
    ticks = with_latest_forecast(ticks, updates).withColumn(
        "tick", F.unix_seconds("window_end")
    )

    window_spec = Window.partitionBy("zone_id").orderBy("tick")
    decision_exprs, outcome_structs = {}, []
    for size in sizes:
        main_frame, edge_frame = window_spec.rangeBetween(
            SECONDS_PER_MINUTE - size, 0
        ), window_spec.rangeBetween(-size, -size)
        moisture_sum, reading_count = [
            F.coalesce(F.sum(name).over(main_frame), F.lit(0))
            + F.coalesce(F.sum(f"edge_{name}").over(edge_frame), F.lit(0))
            for name in ("moisture", "readings")
        ]
        decision_col = f"decision_{size}"
        decision_exprs[decision_col] = decision(
            F.try_divide(moisture_sum, reading_count), F.col("rain_probability")
        )
        is_consecutive = (
            F.lag("tick").over(window_spec) == F.col("tick") - SECONDS_PER_MINUTE
        )
        outcome_structs.append(
            F.struct(
                F.lit(size).alias("window_seconds"),
                F.col(decision_col).alias("decision"),
                (
                    is_consecutive
                    & (F.col(decision_col) != F.lag(decision_col).over(window_spec))
                ).alias("switched"),
            )
        )
    return (
        ticks.withColumns(decision_exprs)
        .withColumn("outcomes", F.array(*outcome_structs))
        .select("zone_id", F.inline("outcomes"))
        .groupBy("zone_id", "window_seconds")
        .agg(
            F.count("decision").alias("windows"),
            F.count_if(F.col("decision") == START).alias("starts"),
            F.count_if("switched").alias("switches"),
        )
    )


def decision_clock_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions that differ between arrival-time and event-time windows.

    This shows the impact of late-arriving data and sensor clock skew. If only one of the two
    windows has readings, the other's mean and decision are null.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    valid_readings = readings.filter(is_valid_reading())
    arrival_time_windows = aggregate_trailing_windows(
        valid_readings, time="received_at"
    ).select("zone_id", "window_end", F.col("avg_moisture").alias("received_avg"))
    event_time_windows = aggregate_trailing_windows(
        valid_readings, time="measured_at"
    ).select("zone_id", "window_end", F.col("avg_moisture").alias("measured_avg"))
    windows = (
        arrival_time_windows.unionByName(event_time_windows, allowMissingColumns=True)
        .groupBy("zone_id", "window_end")
        .agg(
            F.max("received_avg").alias("received_avg"),
            F.max("measured_avg").alias("measured_avg"),
        )
    )

    rain_probability = F.col("rain_probability")
    return (
        with_latest_forecast(windows, updates)
        .select(
            "zone_id",
            "window_end",
            "received_avg",
            decision("received_avg", rain_probability).alias("received_decision"),
            "measured_avg",
            decision("measured_avg", rain_probability).alias("measured_decision"),
        )
        .filter(~F.col("received_decision").eqNullSafe(F.col("measured_decision")))
    )


def decision_sensor_weight_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions that change when sensors are weighted equally, not by reading count."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    sensor_avg = F.col("avg_moisture")
    reading_count = F.col("readings")
    windows = (
        aggregate_trailing_windows(
            readings.filter(is_valid_reading()), keys=["zone_id", "sensor_id"]
        )
        .groupBy("zone_id", "window_end")
        .agg(
            F.count("*").alias("sensors"),
            (F.sum(sensor_avg * reading_count) / F.sum(reading_count)).alias(
                "plain_avg"
            ),
            F.avg(sensor_avg).alias("balanced_avg"),
        )
    )
    # The decision can only change if the two means are on opposite sides of the threshold.
    candidate_windows = windows.filter(
        (F.col("sensors") > 1)
        & (
            (F.round("plain_avg", MEAN_DECIMALS) < MOISTURE_THRESHOLD)
            != (F.round("balanced_avg", MEAN_DECIMALS) < MOISTURE_THRESHOLD)
        )
    )

    rain_probability = F.col("rain_probability")
    return (
        with_latest_forecast(candidate_windows, updates)
        .select(
            *windows.columns,
            decision("plain_avg", rain_probability).alias("plain_decision"),
            decision("balanced_avg", rain_probability).alias("balanced_decision"),
        )
        .filter(F.col("plain_decision") != F.col("balanced_decision"))
    )


def rain_skip_outcomes(
    spark: SparkSession, data_dir: str, follow_up_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Count how often each dry zone recovered or got drier after skipping irrigation for forecast rain.

    Moisture is checked ``follow_up_seconds`` after each skip (two hours by default).
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    windows = with_latest_forecast(
        aggregate_trailing_windows(readings.filter(is_valid_reading())), updates
    )
    follow_up_frame = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_seconds("window_end"))
        .rangeBetween(follow_up_seconds, follow_up_seconds)
    )
    current_moisture = F.col("now")
    follow_up_moisture = F.col("later")
    return (
        windows.withColumn("now", F.round("avg_moisture", MEAN_DECIMALS))
        .withColumn("later", F.max(current_moisture).over(follow_up_frame))
        .filter(
            (current_moisture < MOISTURE_THRESHOLD)
            & (F.col("rain_probability") >= RAIN_THRESHOLD)
        )
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("rain_skips"),
            F.count(follow_up_moisture).alias("followed"),
            F.count_if(follow_up_moisture >= MOISTURE_THRESHOLD).alias("recovered"),
            F.count_if(follow_up_moisture < current_moisture).alias("drier"),
        )
    )


def stale_forecast_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's decisions made with a missing or stale forecast.

    A forecast is used until the next one arrives, even past its horizon. ``outdated_skips``
    counts the minutes in which a dry zone skipped irrigation because of a stale forecast.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    windows = with_latest_forecast(
        aggregate_trailing_windows(readings.filter(is_valid_reading())), updates
    )
    age_seconds = F.floor(seconds_between("forecast.received_at", "window_end"))
    is_stale = (
        age_seconds > F.col("forecast.window_hours").cast("long") * SECONDS_PER_HOUR
    )
    is_rain_skip = (F.col("rain_probability") >= RAIN_THRESHOLD) & (
        F.round("avg_moisture", MEAN_DECIMALS) < MOISTURE_THRESHOLD
    )
    return windows.groupBy("zone_id").agg(
        F.count("*").alias("windows"),
        F.count_if(age_seconds.isNull()).alias("without_forecast"),
        F.count_if(is_stale).alias("outdated"),
        F.count_if(is_stale & is_rain_skip).alias("outdated_skips"),
        F.max(age_seconds).alias("max_age_seconds"),
    )
