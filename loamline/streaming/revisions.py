"""Event-time decisions that are published immediately and revised as late readings arrive.

Any window can be revised regardless of age, so the state store keeps totals for every zone and
tick. A batch reads and writes only the keys that its readings affect.

Forecasts are stored in the same state rows, so an old window's rain probability can be looked up
without scanning the forecast history. A forecast is indexed at its tick rounded up to a multiple of
each power of two, and a window looks up its tick rounded down in the same way. The tick between
the two with the most trailing zero bits appears in both sets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.clock import SECONDS_PER_DAY, ceil_time
from loamline.functions.rules import (
    INTERVAL_SECONDS,
    WINDOW_SECONDS,
    decision,
    is_complete_forecast,
    is_valid_reading,
)
from loamline.operators.merging import Merged, Stages, catch_up, start_merge
from loamline.operators.tables import (
    write_changelog,
    new_output_dir,
    publish_once,
    read_or_empty,
    session_settings,
)
from loamline.operators.timers import start_stateful_query
from loamline.operators.windows import explode_pane_ticks, aggregate_panes
from loamline.sources.schemas import FORECAST_UPDATES_SCHEMA, SOIL_READINGS_SCHEMA

# Use decimals so that subtracting a revision's delta from a sum gives exactly the previous sum.
EXACT_SUM_TYPE = "decimal(38, 15)"
ALL_TIME_SECONDS = 10_000 * 366 * SECONDS_PER_DAY
# Tracking the row count would cost the state store an extra key lookup on every write.
NO_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

TICK_CHANGES_SCHEMA = f"""
    zone_id string, tick bigint, revised_at timestamp, readings bigint, moisture {EXACT_SUM_TYPE},
    forecast struct<received_at: timestamp, update_id: bigint, rain_probability: int>
"""
REVISION_KEY = ["zone_id", "window_end", "revision_no"]
REVISIONS_SCHEMA = """
    zone_id string, window_end timestamp, revision_no int, revised_at timestamp, readings bigint,
    avg_moisture double, rain_probability int, decision string
"""


def tick_number(time: str, interval_seconds: int) -> Column:
    """Return the index of the first tick at or after ``time``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ceil_time(time, interval_seconds)) / interval_seconds)


def compute_window_deltas(
    readings: DataFrame, not_before: Column, window_seconds: int, interval_seconds: int
) -> DataFrame:
    """Aggregate readings into count and moisture deltas per event-time window and ``revised_at``.

    ``revised_at`` is the first tick at or after both the arrival time and ``not_before``, and is
    never earlier than the window end.
    """
    known_at = ceil_time(F.greatest("received_at", not_before), interval_seconds)
    panes = aggregate_panes(
        readings.withColumn("known_at", known_at),
        window_seconds,
        interval_seconds,
        time="measured_at",
        keys=("zone_id", "known_at"),
    )
    return (
        explode_pane_ticks(panes.repartition("zone_id"), interval_seconds)
        .groupBy(
            "zone_id",
            tick_number("window_end", interval_seconds).alias("tick"),
            F.greatest("window_end", "known_at").alias("revised_at"),
        )
        .agg(F.sum("readings").alias("readings"), F.sum("moisture").alias("moisture"))
        .withColumn("moisture", F.col("moisture").cast(EXACT_SUM_TYPE))
    )


def build_tick_changes(
    deltas: DataFrame, updates: DataFrame, interval_seconds: int
) -> DataFrame:
    """Build the state store's input: window deltas, forecasts, and empty forecast lookup rows.

    Forecasts are forward-filled within a batch, so a window only looks back to the previous one.
    Likewise, a forecast is only indexed up to the next forecast, which supersedes it.
    """
    tick = F.col("tick")
    tick_window = Window.partitionBy("zone_id").orderBy("tick")
    original_tick = F.col("own")
    adjacent_tick = F.col("neighbour")

    def explode_floor_ticks(tick_col: Column) -> Column:
        shifts = range((ALL_TIME_SECONDS // interval_seconds).bit_length() + 1)
        floor_ticks = F.array(
            [F.shiftleft(F.shiftright(tick_col, shift), shift) for shift in shifts]
        )
        return F.explode(F.array_distinct(floor_ticks))

    lookups = (
        deltas.withColumns({"own": tick, "neighbour": F.lag(tick).over(tick_window)})
        .filter(adjacent_tick.isNull() | (adjacent_tick < original_tick - 1))
        .withColumn("tick", explode_floor_ticks(original_tick))
        .filter(
            (tick < original_tick) & (adjacent_tick.isNull() | (tick > adjacent_tick))
        )
        .select("zone_id", "tick")
    )
    forecasts = (
        updates.filter(is_complete_forecast())
        .groupBy("zone_id", tick_number("received_at", interval_seconds).alias("tick"))
        .agg(
            F.max(F.struct("received_at", "update_id", "rain_probability")).alias(
                "forecast"
            )
        )
        .withColumn("neighbour", F.lead(tick).over(tick_window))
        .withColumn("negated", explode_floor_ticks(-tick))
        .withColumn("tick", -F.col("negated"))
        .filter(adjacent_tick.isNull() | (tick < adjacent_tick))
        .select("zone_id", "tick", "forecast")
    )
    return deltas.unionByName(lookups, allowMissingColumns=True).unionByName(
        forecasts, allowMissingColumns=True
    )


def build_revisions(batch_df: DataFrame, interval_seconds: int) -> DataFrame:
    """Convert a batch's deltas to revisions by subtracting later deltas from each window's totals.

    Rows with a null ``revised_at`` hold the updated totals and the forecasts indexed at their ticks.
    """
    tick_window = Window.partitionBy("zone_id").orderBy("tick")
    later_rows_window = (
        Window.partitionBy("zone_id", "tick")
        .orderBy(F.desc_nulls_first("revised_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_total(value: Column) -> Column:
        return F.sum(
            F.when(F.col("revised_at").isNull(), value).otherwise(-value)
        ).over(later_rows_window)

    reading_count = running_total(F.col("readings"))
    moisture_sum = running_total(F.col("moisture")).cast("double")
    rain_probability = F.coalesce(
        F.max("forecast").over(tick_window)["rain_probability"], F.lit(0)
    )
    return (
        batch_df.repartition("zone_id")
        .select(
            "zone_id",
            F.timestamp_seconds(F.col("tick") * interval_seconds).alias("window_end"),
            running_total(F.coalesce("revisions", F.lit(1)))
            .cast("int")
            .alias("revision_no"),
            "revised_at",
            reading_count.alias("readings"),
            (moisture_sum / reading_count).alias("avg_moisture"),
            rain_probability.alias("rain_probability"),
        )
        .filter(F.col("revised_at").isNotNull())
        .withColumn("decision", decision("avg_moisture", F.col("rain_probability")))
    )


def with_retractions(revisions: DataFrame) -> DataFrame:
    """Return each revision plus a retraction of the previous one with the same ``revised_at``."""
    retractions = revisions.filter(F.col("revision_no") > 1).select(
        "zone_id",
        "window_end",
        (F.col("revision_no") - 1).alias("revision_no"),
        "revised_at",
        F.lit("RETRACTION").alias("change"),
    )
    return revisions.withColumn("change", F.lit("REVISION")).unionByName(
        retractions, allowMissingColumns=True
    )


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each window. Used to resolve the changelog in ``current``."""
    value_columns = [name for name in revisions.columns if name not in REVISION_KEY]
    return (
        revisions.groupBy("zone_id", "window_end")
        .agg(F.max(F.struct("revision_no", *value_columns)).alias("newest"))
        .select("zone_id", "window_end", "newest.*")
    )


def read_current_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest published decision for each window."""
    return newest_revisions(
        read_or_empty(spark, REVISIONS_SCHEMA, f"{output_dir}/current")
    )


def start_decision_revisions(
    spark: SparkSession,
    readings_path: str,
    updates_path: str,
    output_dir: str,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Append numbered revisions and retractions to ``log``, and maintain the ``current`` table.

    A revision is published once a later reading advances the watermark past its tick. No readings
    are lost to timing: those future-dated by clock skew are buffered until their window ends, and
    those in an out-of-order file are counted at the next tick. Forecasts do not hold back the
    watermark: a revision uses the rain probability as of its window end, based on the forecasts
    received so far.
    """
    readings = (
        spark.readStream.schema(SOIL_READINGS_SCHEMA)
        .options(**source_options)
        .parquet(readings_path)
    )
    updates = spark.readStream.schema(FORECAST_UPDATES_SCHEMA).parquet(updates_path)
    settled_dir = f"{checkpoint_dir}/settled"

    def pre_aggregate(df: DataFrame, watermark_micros: int) -> DataFrame:
        valid_df = df.filter(is_valid_reading())
        not_before = F.timestamp_micros(F.lit(watermark_micros))
        deltas = compute_window_deltas(
            valid_df, not_before, window_seconds, interval_seconds
        )
        return deltas.withColumn("due", F.unix_micros("revised_at"))

    def write_tick_changes(merged: Merged) -> None:
        # Re-aggregate, since the readings for one revision may span several batches.
        deltas = merged.settled.groupBy("zone_id", "tick", "revised_at").agg(
            F.sum("readings").alias("readings"), F.sum("moisture").alias("moisture")
        )
        changes = build_tick_changes(deltas, merged.arrived, interval_seconds)
        publish_once(changes, settled_dir, merged.number)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        revisions = build_revisions(batch_df, interval_seconds).persist()
        publish_once(with_retractions(revisions), f"{output_dir}/log", batch_id)
        write_changelog(revisions, f"{output_dir}/current", batch_id, newest_revisions)
        revisions.unpersist()

    changes = spark.readStream.schema(TICK_CHANGES_SCHEMA).parquet(
        f"{settled_dir}/batch_id=*"
    )
    totals = changes.groupBy("zone_id", "tick").agg(
        F.count("revised_at").alias("revisions"),
        F.sum("readings").alias("readings"),
        F.sum("moisture").alias("moisture"),
        F.max("forecast").alias("forecast"),
    )
    deltas = changes.filter(F.col("revised_at").isNotNull())
    totals_and_deltas = totals.unionByName(deltas, allowMissingColumns=True)
    sources = {"readings": readings, "forecasts": updates}
    merge = partial(
        start_merge,
        sources,
        checkpoint_dir,
        write_tick_changes,
        pre_aggregate,
        ["forecasts"],
    )

    def start_totals_query() -> StreamingQuery:
        with session_settings(spark, NO_STATE_ROW_TRACKING_CONF):
            return start_stateful_query(
                totals_and_deltas, checkpoint_dir, publish_batch, every
            )

    return Stages(
        every, lambda: merge(every=every, cache_input=False), start_totals_query
    )


def decision_revision_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    finish: bool = False,
    **source_options: str | int,
) -> DataFrame:
    """Compute event-time decisions from all readings and return the published revisions.

    Revisions that are not yet due are buffered until the next call. They are flushed if ``finish``
    is set, or if no output or checkpoint directory is given to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "decision_revision_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_stages = partial(
        start_decision_revisions,
        spark,
        f"{data_dir}/soil_readings.parquet*",
        f"{data_dir}/forecast_updates.parquet*",
        output_dir,
        checkpoint_dir,
        window_seconds,
        interval_seconds,
    )
    catch_up(spark, start_stages, checkpoint_dir, finish, **source_options)

    revision_log = read_or_empty(
        spark, f"{REVISIONS_SCHEMA}, change string", f"{output_dir}/log"
    )
    # Sort order: a revision, its retraction (if any), then the next revision.
    log_window = Window.partitionBy("zone_id", "window_end").orderBy(
        "revision_no", F.desc("change")
    )
    return (
        revision_log.withColumns(
            {
                "previous_decision": F.lag("decision", 2).over(log_window),
                "retracted": F.lead("change").over(log_window).eqNullSafe("RETRACTION"),
            }
        )
        .filter(F.col("change") == "REVISION")
        .drop("change")
    )
