"""Trailing windows stored per zone in Spark's state store and closed by per-zone timers.

The merge stage pre-aggregates each batch's readings by zone and tick in the JVM. Only those sums
reach the stateful stage, so a skewed zone with a third of all readings costs no more there than any
other. Each batch processes only the zones with new sums or an expired timer; an idle zone's
forecast or limits are not read from the store.

A version is a JSON-encoded value that applies to a zone's windows from a given time onward.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from loamline.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND, ceil_time
from loamline.functions.rules import (
    INTERVAL_SECONDS,
    WINDOW_SECONDS,
    is_complete_forecast,
)
from loamline.operators.merging import BEGINNING, Merged
from loamline.operators.tables import (
    publish_once,
    session_settings,
    create_single_row_df,
)
from loamline.operators.windows import explode_pane_ticks, aggregate_panes

# Pickle the processor by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unlike the default state store, RocksDB reads single keys from disk and checkpoints only changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A change either adds readings to the window ending at tick ``at``, or is a version effective then.
CHANGE_FIELD_TYPES = {
    "at": "bigint",
    "readings": "bigint",
    "moisture": "double",
    "temperature": "double",
    "tie": "string",
    "version": "string",
}
CHANGE_FIELDS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in CHANGE_FIELD_TYPES.items()
)
ZONE_CHANGES_SCHEMA = f"zone_id string, {CHANGE_FIELDS_DDL}"
SUM_COLUMNS = ["readings", "moisture", "temperature"]
# Per-row overhead dominates serialization between the JVM and Python, so a zone's changes and
# windows are bundled by day.
BUNDLE_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND

ZONE_STATE_SCHEMA = f"""
    pending array<struct<{CHANGE_FIELDS_DDL}>>, clock bigint, timer bigint,
    last_closed struct<at: bigint, moisture: double, version: string>
"""
CLOSED_WINDOWS_SCHEMA = """
    zone_id string, windows array<struct<
        at bigint, avg_moisture double, avg_temperature double, version string,
        previous_at bigint, previous_moisture double, previous_version string
    >>
"""


def with_timer_watermark(stream: DataFrame, watermark_micros: Column) -> DataFrame:
    """Add a watermark that fires timers up to ``watermark_micros``, which must never decrease.

    Spark drops rows exactly on its watermark, a whole millisecond, so rows are placed at 0.5 ms.
    """
    micros = F.greatest(watermark_micros, F.lit(0))
    timestamped = stream.withColumn(
        "timer_clock", F.timestamp_micros(micros - micros % 1000 + 500)
    )
    return timestamped.withWatermark("timer_clock", "0 seconds")


def start_stateful_query(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start the keyed stateful query that runs downstream of a merge."""
    with session_settings(stream.sparkSession, STATE_STORE_CONF):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{checkpoint_dir}/keyed")
            .trigger(processingTime=every, availableNow=None if every else True)
            .start()
        )


def forecast_versions(updates: DataFrame) -> DataFrame:
    """Convert complete forecast updates to versions, encoding ids as order-preserving strings."""
    unsigned_id = F.col("update_id").bitwiseXOR(F.lit(-(1 << 63)))
    return updates.filter(is_complete_forecast()).select(
        "zone_id",
        F.unix_micros("received_at").alias("at"),
        F.lpad(F.hex(unsigned_id), 16, "0").alias("tie"),
        F.to_json(F.struct("rain_probability")).alias("version"),
    )


def forecast_rain_probability() -> Column:
    """Extract the rain probability from a forecast ``version``, defaulting to 0."""
    return F.coalesce(
        F.from_json("version", "rain_probability int")["rain_probability"], F.lit(0)
    )


def presummed(rows: DataFrame, clock: int, is_reading: Column) -> DataFrame:
    """Pre-aggregate a merge batch for ``write_zone_changes`` to buffer sums, not raw readings.

    Readings in the same default windows are combined into one row, with their count as ``weight``.
    The row is due at its latest reading's time, before any of those windows can close. Late
    readings and all other rows pass through unchanged.
    """
    is_on_time = (is_reading & (F.col("due") >= clock)).eqNullSafe(True)
    panes = aggregate_panes(rows.filter(is_on_time)).select(
        "zone_id",
        "moisture",
        "temperature",
        F.col("readings").alias("weight"),
        F.col("newest").alias("received_at"),
        F.unix_micros("newest").alias("due"),
    )
    return rows.filter(~is_on_time).unionByName(panes, allowMissingColumns=True)


def bundle_changes(changes: DataFrame) -> DataFrame:
    """Collect changes into one ``bundle`` array per zone and day."""
    return (
        changes.groupBy("zone_id", F.floor(F.col("at") / BUNDLE_MICROS))
        .agg(F.collect_list(F.struct(*CHANGE_FIELD_TYPES)).alias("bundle"))
        .select("zone_id", "bundle")
    )


def write_zone_changes(
    merged: Merged,
    is_reading: Column,
    extract_versions: Callable[[DataFrame], DataFrame],
    checkpoint_dir: str,
    late_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
) -> None:
    """Write a merge batch for ``stream_closed_windows``, as at most two changes per zone and tick.

    A reading that is late for a tick is written to ``late_dir`` and still counts in open windows.
    """
    rows = merged.settled.unionByName(merged.late)
    first_open_tick = ceil_time(
        F.timestamp_micros(F.lit(merged.before.clock)), interval_seconds
    )
    if merged.before.clock > BEGINNING:
        is_late = is_reading & (
            ceil_time("received_at", interval_seconds) < first_open_tick
        )
        late_readings = merged.late.filter(is_late).drop("source", "due", "weight")
        publish_once(late_readings, late_dir, merged.number)

    weight = F.when(is_reading, 1)
    if "weight" in rows.columns:
        weight = weight.otherwise(F.col("weight"))
    weighted = rows.withColumn("weight", weight).filter(F.col("weight") > 0)
    sum_cols = ["weight", "moisture", "temperature"]
    panes = aggregate_panes(
        weighted, window_seconds, interval_seconds, summed=sum_cols
    ).withColumns(
        {
            "readings": F.col("weight"),
            "first_tick": F.greatest("first_tick", first_open_tick),
        }
    )
    window_sums = (
        explode_pane_ticks(panes.repartition("zone_id"), interval_seconds)
        .groupBy("zone_id", F.unix_micros("window_end").alias("at"))
        .agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
    )
    versions = (
        extract_versions(rows)
        .groupBy("zone_id", ceil_time(F.timestamp_micros("at"), interval_seconds))
        .agg(F.max(F.struct("at", "tie", "version")).alias("last"))
        .select("zone_id", "last.*")
    )
    # A heartbeat row propagates the clock even when no zone has changes.
    heartbeat = create_single_row_df(rows.sparkSession, "zone_id string", "")
    changes = (
        window_sums.unionByName(versions, allowMissingColumns=True)
        .unionByName(heartbeat, allowMissingColumns=True)
        .fillna(0, ["at", "readings"])
    )
    bundles = bundle_changes(changes).withColumn(
        "clock", F.lit(merged.after.clock).cast("bigint")
    )
    publish_once(bundles, f"{checkpoint_dir}/settled", merged.number)


class ZoneWindowProcessor(StatefulProcessor):
    """Stores a zone's open windows and applicable versions, with a timer for the earliest window."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.zone = handle, handle.getValueState("zone", ZONE_STATE_SCHEMA)

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        self.advance(key, [initialState], BEGINNING)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        if bundles := list(rows):
            yield from self.advance(
                key, bundles, max(bundle["clock"] for bundle in bundles)
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        yield from self.advance(
            key, [], 1000 * timerValues.getCurrentWatermarkInMs() + 1
        )

    def advance(self, key: tuple, bundles: list[Row], clock: int) -> list[Row]:
        """Apply bundled changes and return the windows ending before ``clock``, grouped by day."""
        default_state = ([], BEGINNING, None, (BEGINNING, None, None))
        stored_changes, previous_clock, timer, last_closed = (
            self.zone.get() or default_state
        )
        clock = max(clock, previous_clock)
        pending = list(stored_changes)
        for bundle in bundles:
            pending += zip(*[bundle[name] for name in CHANGE_FIELD_TYPES])
        if not pending:
            return []
        sums, versions = {}, []
        for ts, readings, moisture, temperature, tiebreaker, version in pending:
            if version is not None:
                versions.append((ts, 0, None, None, tiebreaker, version))
            if readings > 0:
                acc = sums.get(ts, (0, 0.0, 0.0))
                sums[ts] = (acc[0] + readings, acc[1] + moisture, acc[2] + temperature)
        versions.sort(key=itemgetter(0, 4))
        ticks = sorted(sums)
        version_times = [version[0] for version in versions]
        first_open_idx = bisect_left(ticks, clock)

        next_timer = (
            ticks[first_open_idx] // 1000 if first_open_idx < len(ticks) else None
        )
        if timer not in (None, next_timer):
            self.handle.deleteTimer(timer)
        if next_timer not in (None, timer):
            self.handle.registerTimer(next_timer)

        closed_windows = []
        payloads = [None, *[version[-1] for version in versions]]
        for ts in ticks[:first_open_idx]:
            readings, moisture, temperature = sums[ts]
            avg_moisture, version = (
                moisture / readings,
                payloads[bisect_right(version_times, ts)],
            )
            closed_windows.append(
                (ts, avg_moisture, temperature / readings, version, *last_closed)
            )
            last_closed = (ts, avg_moisture, version)
        retained_changes = [
            (ts, *sums[ts], None, None) for ts in ticks[first_open_idx:]
        ]
        retained_changes += versions[max(bisect_left(version_times, clock) - 1, 0) :]
        self.zone.update((retained_changes, clock, next_timer, tuple(last_closed)))
        windows_by_day = groupby(
            closed_windows, lambda window: window[0] // BUNDLE_MICROS
        )
        return [
            Row(zone_id=key[0], windows=list(windows)) for _, windows in windows_by_day
        ]


def stream_closed_windows(
    spark: SparkSession,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    initial_changes: DataFrame | None = None,
) -> DataFrame:
    """Stream the output of ``write_zone_changes`` and emit each window once, when it closes.

    Each row has the window's averages and the ``version`` in effect at its end, along with values
    from the zone's previous window. ``initial_changes`` provides the initial state of a new job.
    """
    schema = f"{ZONE_CHANGES_SCHEMA}, bundle array<struct<{CHANGE_FIELDS_DDL}>>, clock bigint"
    changes = spark.readStream.schema(schema).parquet(
        f"{checkpoint_dir}/settled/batch_id=*"
    )

    def unpack_bundle(df: DataFrame, bundle: Column) -> DataFrame:
        return df.withColumns({name: bundle[name] for name in CHANGE_FIELD_TYPES}).drop(
            "bundle"
        )

    # Checkpoints from earlier releases may still contain unbundled changes.
    changes = unpack_bundle(
        changes, F.coalesce("bundle", F.array(F.struct(*CHANGE_FIELD_TYPES)))
    )
    initial_state = None
    if initial_changes is not None:
        initial_state = unpack_bundle(
            bundle_changes(initial_changes), F.col("bundle")
        ).groupBy("zone_id")
    window_end = F.timestamp_micros("at")
    return (
        with_timer_watermark(changes, F.col("clock") - 1)
        .groupBy("zone_id")
        .transformWithState(
            ZoneWindowProcessor(),
            CLOSED_WINDOWS_SCHEMA,
            "Update",
            "EventTime",
            initial_state,
        )
        .select("zone_id", F.inline("windows"))
        .withColumns(
            {
                "window_start": window_end - timedelta(seconds=window_seconds),
                "window_end": window_end,
                "previous_end": F.timestamp_micros("previous_at"),
            }
        )
        .drop("at", "previous_at")
    )


def zone_states(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read each zone's latest state (``ZONE_STATE_SCHEMA``) without modifying the state store."""
    reader = spark.read.format("statestore").option("stateVarName", "zone")
    return reader.load(f"{checkpoint_dir}/keyed").select("key.zone_id", "value.*")
