"""Trailing window aggregations over soil readings, and as-of joins on the window end.

The data is skewed: one zone may send a third of all readings. These operators therefore
pre-aggregate readings before partitioning by zone, so the number of rows a task holds for a zone
depends on the length of the history, not on the zone's traffic.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import MICROS_PER_SECOND, ceil_time, floor_time
from loamline.functions.rules import (
    INTERVAL_SECONDS,
    WINDOW_SECONDS,
    is_complete_forecast,
    is_valid_limits,
)
from loamline.operators.tables import path_exists, estimate_num_partitions

OPEN_PANES_SCHEMA = """
    zone_id string, first_tick timestamp, last_tick timestamp, readings bigint, moisture double,
    temperature double, newest timestamp, batch_id bigint
"""


def aggregate_panes(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    time: str = "received_at",
    keys: Sequence[str] = ("zone_id",),
    summed: Sequence[str] = ("moisture", "temperature"),
) -> DataFrame:
    """Sum readings into panes that share the same windows, ``first_tick`` through ``last_tick``."""
    return readings.groupBy(
        *keys,
        ceil_time(time, interval_seconds).alias("first_tick"),
        floor_time(
            F.col(time) + timedelta(seconds=window_seconds), interval_seconds
        ).alias("last_tick"),
    ).agg(
        F.count("*").alias("readings"),
        *[F.sum(name).alias(name) for name in summed],
        F.max(time).alias("newest"),
    )


def explode_pane_ticks(
    panes: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Explode each pane into one row per tick it contributes to, with the tick as ``window_end``."""
    ticks = F.sequence(
        F.unix_seconds("first_tick"),
        F.unix_seconds("last_tick"),
        F.lit(interval_seconds),
    )
    return (
        panes.filter(F.col("first_tick") <= F.col("last_tick"))
        .withColumn("window_end", F.explode(ticks))
        .withColumn("window_end", F.timestamp_seconds("window_end"))
    )


def merge_panes_into_windows(
    panes: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    keys: Sequence[str] = ("zone_id",),
) -> DataFrame:
    """Combine panes into a reading count and averages for each key and tick."""
    # This aggregation and any downstream window function over the key reuse this partitioning.
    return (
        explode_pane_ticks(panes.repartition(*keys), interval_seconds)
        .groupBy(*keys, "window_end")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("moisture") / F.sum("readings")).alias("avg_moisture"),
            (F.sum("temperature") / F.sum("readings")).alias("avg_temperature"),
        )
        .withColumn(
            "window_start", F.col("window_end") - timedelta(seconds=window_seconds)
        )
    )


def aggregate_trailing_windows(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    time: str = "received_at",
    keys: Sequence[str] = ("zone_id",),
) -> DataFrame:
    """Count and average the readings in ``[tick - window_seconds, tick]`` at every tick.

    Ticks are integer multiples of ``interval_seconds``. Both window bounds are inclusive, and
    empty windows produce no row. Readings are pre-aggregated, so only panes, not raw readings,
    are replicated across overlapping windows.
    """
    panes = aggregate_panes(readings, window_seconds, interval_seconds, time, keys)
    return merge_panes_into_windows(panes, window_seconds, interval_seconds, keys)


@contextmanager
def closing_windows(
    batch: DataFrame,
    batch_id: int,
    checkpoint_dir: str,
    late_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    lateness_seconds: int = 0,
) -> Iterator[tuple[DataFrame, Column]]:
    """Process a micro-batch of readings and yield the windows it closes and the first open tick.

    A tick closes when a reading arrives more than ``lateness_seconds`` after it; rows with a null
    zone only advance the clock. Panes of open ticks are carried over between batches. Unlike a
    watermark, this never drops data silently: a reading that is late for a tick is written to
    ``late_dir`` and still counts in open windows.
    """
    spark = batch.sparkSession
    panes = aggregate_panes(batch, window_seconds, interval_seconds).withColumn(
        "is_new", F.lit(True)
    )
    if batch_id > 0:
        previous_panes = spark.read.schema(OPEN_PANES_SCHEMA).parquet(
            f"{checkpoint_dir}/panes/slot={(batch_id - 1) % 2}"
        )
        panes = panes.unionByName(
            previous_panes.drop("batch_id").withColumn("is_new", F.lit(False))
        )
    panes.persist()

    previous_max_ts, max_ts, earliest_new_tick = panes.agg(
        F.unix_micros(F.max(F.when(~F.col("is_new"), F.col("newest")))),
        F.unix_micros(F.max("newest")),
        F.unix_micros(F.min(F.when(F.col("is_new"), F.col("first_tick")))),
    ).first()
    interval_micros = interval_seconds * MICROS_PER_SECOND

    def get_first_open_tick(clock: int) -> int:
        return (
            -((lateness_seconds * MICROS_PER_SECOND - clock) // interval_micros)
            * interval_micros
        )

    first_tick = F.col("first_tick")
    if previous_max_ts is not None:
        previous_open_tick = F.timestamp_micros(
            F.lit(get_first_open_tick(previous_max_ts))
        )
        first_tick = F.greatest(first_tick, previous_open_tick)
        if earliest_new_tick is not None and earliest_new_tick < get_first_open_tick(
            previous_max_ts
        ):
            is_late = ceil_time("received_at", interval_seconds) < previous_open_tick
            batch.filter(is_late & F.col("zone_id").isNotNull()).write.mode(
                "overwrite"
            ).parquet(f"{late_dir}/batch_id={batch_id}")
    first_open_tick = F.timestamp_micros(F.lit(get_first_open_tick(max_ts or 0)))

    batch_id_col = F.lit(batch_id).cast("bigint")
    # Retain the latest pane even if it has no open tick, because the clock is restored from it.
    (
        panes.filter(
            (F.col("last_tick") >= first_open_tick)
            | (F.unix_micros("newest") == F.lit(max_ts))
        )
        .withColumns(
            {
                "first_tick": F.greatest(first_tick, first_open_tick),
                "batch_id": batch_id_col,
            }
        )
        .drop("is_new")
        .write.mode("overwrite")
        .parquet(f"{checkpoint_dir}/panes/slot={batch_id % 2}")
    )
    last_tick = F.least(
        "last_tick", first_open_tick - timedelta(seconds=interval_seconds)
    )
    closed_panes = panes.filter(F.col("zone_id").isNotNull()).withColumns(
        {"first_tick": first_tick, "last_tick": last_tick}
    )
    try:
        yield merge_panes_into_windows(
            closed_panes, window_seconds, interval_seconds
        ), first_open_tick
    finally:
        panes.unpersist()


def open_windows(
    spark: SparkSession,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Return the windows left open by ``closing_windows``, aggregated over the input so far."""
    if path_exists(spark, f"{checkpoint_dir}/panes"):
        panes = spark.read.schema(OPEN_PANES_SCHEMA).parquet(f"{checkpoint_dir}/panes")
    else:
        panes = spark.createDataFrame([], OPEN_PANES_SCHEMA)
    is_latest_batch = F.col("batch_id") == F.lit(
        panes.agg(F.max("batch_id")).first()[0]
    )
    return merge_panes_into_windows(
        panes.filter(is_latest_batch & F.col("zone_id").isNotNull()),
        window_seconds,
        interval_seconds,
    )


def last_forecasts(updates: DataFrame, *periods: Column) -> DataFrame:
    """Return the latest forecast update per zone, or per zone and period."""
    forecast = F.struct(
        "received_at",
        "update_id",
        "rain_probability",
        "forecast_temperature",
        "window_hours",
        "source_name",
    )
    return (
        updates.groupBy("zone_id", *periods)
        .agg(F.max(forecast).alias("last"))
        .select("zone_id", "last.*")
    )


def with_latest_forecast(
    windows: DataFrame, updates: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Add the zone's latest complete ``forecast`` as of each window's end.

    Forecasts never expire. Also adds ``rain_probability``, which is 0 if there is no forecast.
    """
    forecasts = updates.filter(is_complete_forecast()).select(
        "zone_id",
        F.col("received_at").alias("since"),
        F.struct(
            "received_at",
            "update_id",
            "rain_probability",
            "forecast_temperature",
            "window_hours",
        ).alias("forecast"),
    )
    return _join_as_of(windows, forecasts, "forecast", interval_seconds).withColumn(
        "rain_probability", F.coalesce("forecast.rain_probability", F.lit(0))
    )


def with_moisture_limits(windows: DataFrame, zone_events: DataFrame) -> DataFrame:
    """Add the zone's ``min_moisture`` and ``max_moisture`` as of each window's end."""
    limits = zone_events.filter(is_valid_limits()).select(
        "payload.zone_id",
        F.col("occurred_at").alias("since"),
        F.struct(
            "occurred_at", "event_id", "payload.min_moisture", "payload.max_moisture"
        ).alias("limits"),
    )
    return _join_as_of(windows, limits, "limits", INTERVAL_SECONDS).select(
        *windows.columns, "limits.min_moisture", "limits.max_moisture"
    )


def _join_as_of(
    windows: DataFrame, versions: DataFrame, value_col: str, interval_seconds: int
) -> DataFrame:
    """Add the maximum ``value_col`` among the zone's versions as of each window's end.

    Only the latest version before each tick is relevant, so the ordered scan sees at most two rows
    per zone and tick. The versions are partitioned like the output of
    ``aggregate_trailing_windows`` to avoid reshuffling the windows.
    """
    latest_per_tick = (
        versions.groupBy(
            "zone_id", ceil_time("since", interval_seconds).alias("window_end")
        )
        .agg(F.max(value_col).alias(value_col))
        .repartition("zone_id")
        .withColumn("is_window", F.lit(False))
    )
    forward_fill_spec = (
        Window.partitionBy("zone_id")
        .orderBy("window_end", "is_window")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        windows.withColumn("is_window", F.lit(True))
        .unionByName(latest_per_tick, allowMissingColumns=True)
        .withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(forward_fill_spec)
        )
        .filter(F.col("is_window"))
        .drop("is_window")
    )


def aggregate_windows_ending_at(
    window_ends: DataFrame,
    readings: DataFrame,
    time: str = "received_at",
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count and average readings in ``[window_end - window_seconds, window_end]``.

    ``window_ends`` holds the ``zone_id`` and ``window_end`` of the requested windows, which need
    not be aligned. Each distinct window gets a row, with 0 readings and null averages if empty.

    A range join would pair every window of a skewed zone with each of its readings. Instead, time
    is bucketed into blocks of one window length, making a window the tail of one block plus the
    head of the next. Each part is a running sum over the block's whole seconds, plus another over
    the timestamps in its boundary second. Only readings in the required blocks pass the first
    join, and no task sorts more than one second of a zone's raw readings. Larger inputs produce
    more tasks rather than larger ones, and each task holds only its own partition of the windows.
    """
    window_duration = timedelta(seconds=window_seconds)
    bounds = F.array(
        F.struct(
            (F.col("window_end") - window_duration).alias("at"),
            F.lit(False).alias("is_head"),
        ),
        F.struct(F.col("window_end").alias("at"), F.lit(True).alias("is_head")),
    )
    bucket_cols = {
        "block": floor_time("at", window_seconds),
        "second": F.unix_seconds(floor_time("at", 1)),
    }
    boundaries = (
        window_ends.select("zone_id", "window_end")
        .distinct()
        .select("zone_id", "window_end", F.inline(bounds))
        .withColumns(bucket_cols)
        .checkpoint()
    )
    num_partitions = estimate_num_partitions(readings, boundaries)

    def repartition_by_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.repartition(num_partitions, "zone_id", bucket_col)

    def join_on_bucket(
        df: DataFrame, buckets: DataFrame, bucket_col: str, how: str
    ) -> DataFrame:
        distinct_buckets = (
            repartition_by_bucket(buckets, bucket_col).distinct().hint("shuffle_hash")
        )
        return repartition_by_bucket(df, bucket_col).join(
            distinct_buckets, ["zone_id", bucket_col], how
        )

    timestamped = readings.select(
        "zone_id", F.col(time).alias("at"), "moisture", "temperature"
    )
    blocks = boundaries.select("zone_id", "block")
    block_readings = join_on_bucket(
        timestamped.withColumns(bucket_cols), blocks, "block", "left_semi"
    )
    sum_cols = ("readings", "moisture", "temperature")

    def compute_running_sums(
        df: DataFrame, bucket_col: str, order_col: str, upper_bound: int
    ) -> DataFrame:
        head_spec, tail_spec = [
            Window.partitionBy(bucket_col, "zone_id")
            .orderBy(direction(order_col))
            .rangeBetween(Window.unboundedPreceding, upper_bound)
            for direction in (F.asc, F.desc)
        ]
        return (
            repartition_by_bucket(
                boundaries.unionByName(df, allowMissingColumns=True), bucket_col
            )
            .groupBy("zone_id", bucket_col, order_col, "window_end", "is_head")
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
            .withColumns(
                {
                    name: F.when(
                        F.col("is_head"), F.sum(name).over(head_spec)
                    ).otherwise(F.sum(name).over(tail_spec))
                    for name in sum_cols
                }
            )
            .filter(F.col("is_head").isNotNull())
            .select("zone_id", "window_end", *sum_cols)
        )

    # Aggregate by second in one pass. Only boundary seconds keep per-timestamp granularity.
    boundary_seconds = boundaries.select(
        "zone_id", "second", F.lit(True).alias("is_edge")
    )
    panes = (
        join_on_bucket(block_readings, boundary_seconds, "second", "left")
        .groupBy(
            "zone_id",
            "block",
            "second",
            F.when(F.col("is_edge"), F.col("at")).alias("at"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum("moisture").alias("moisture"),
            F.sum("temperature").alias("temperature"),
        )
        .checkpoint()
    )
    boundary_panes = panes.filter(F.col("at").isNotNull())
    # Per-second sums exclude the boundary second. Per-timestamp sums include both window bounds.
    return (
        compute_running_sums(panes, "block", "second", -1)
        .unionByName(
            compute_running_sums(boundary_panes, "second", "at", Window.currentRow)
        )
        .groupBy("zone_id", "window_end")
        .agg(
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            (F.sum("moisture") / F.sum("readings")).alias("avg_moisture"),
            (F.sum("temperature") / F.sum("readings")).alias("avg_temperature"),
        )
    )
