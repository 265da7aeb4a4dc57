"""Streaming irrigation control with live zone status updates and one active cycle per zone.

Decisions and statuses are first merged in event-time order, so a decision is buffered until the
status stream has passed its timestamp. Each zone's flags and cycle are then kept in the state
store, with a timer for the end of the cycle.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from loamline.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    format_rfc3339,
)
from loamline.functions.events import (
    FARM_PRODUCER,
    IRRIGATION_TOPIC,
    build_event_envelope,
)
from loamline.functions.rules import CYCLE_SECONDS, START, irrigation_rejection_reason
from loamline.operators.merging import BEGINNING, Merged, Stages, catch_up, start_merge
from loamline.operators.tables import (
    new_output_dir,
    publish_once,
    read_or_empty,
    create_single_row_df,
)
from loamline.operators.timers import start_stateful_query, with_timer_watermark
from loamline.plans.zone_status import FLAG_DEFAULTS
from loamline.sources.schemas import (
    DECISION_MESSAGES_SCHEMA,
    ZONE_STATUS_UPDATES_SCHEMA,
)
from loamline.streaming.delivery import (
    decode_decision_deliveries,
    deduplicate_deliveries,
)

# Pickle the processor by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOMES_SCHEMA = """
    event_id string, correlation_id string, zone_id string, decided_at timestamp, outcome string,
    cycle_no bigint, cycle_end timestamp
"""

# A zone becomes known with its first status. Processor input flags are 0, 1 or null (unreported).
INITIAL_FLAGS = {"is_known": False, **FLAG_DEFAULTS}
PUMP_INPUT_SCHEMA = """
    zone_id string, step bigint, at bigint, is_start boolean, message_id bigint, event_id string,
    correlation_id string, is_known float, is_under_maintenance float, has_sufficient_volume float,
    reached bigint
"""
PUMP_STATE_SCHEMA = """
    flags array<boolean>, is_running boolean,
    cycle struct<cycle_no: bigint, started_at: bigint, opener_id: bigint, correlation_id: string>
"""
# A start decision with its zone's flags and latest cycle. A null event_id marks a finished cycle.
PUMP_OUTPUT_SCHEMA = """
    zone_id string, event_id string, message_id bigint, at bigint, is_known boolean,
    is_under_maintenance boolean, has_sufficient_volume boolean, cycle_no bigint,
    started_at bigint, opener_id bigint, correlation_id string
"""


class Cycle(NamedTuple):
    cycle_no: int
    started_at: int
    opener_id: int
    correlation_id: str


def build_pump_input(starts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Forward-fill flags per zone and minute, keeping start decisions and each minute's last row.

    However often a zone reports, the processor receives at most one status row per minute for it,
    plus its decisions, which are also made once a minute.
    """
    minute_window = Window.partitionBy(
        "zone_id", floor_time("received_at", SECONDS_PER_MINUTE)
    ).orderBy("due", "is_start", "message_id")
    status_updates = statuses.withColumns(
        {"is_known": F.lit(True), "message_id": F.col("status_id")}
    )
    fill_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        starts.unionByName(status_updates, allowMissingColumns=True)
        .withColumn("is_start", F.col("is_known").isNull())
        .select(
            "zone_id",
            F.col("due").alias("at"),
            "is_start",
            "message_id",
            "event_id",
            "correlation_id",
            *[
                F.last(flag, True).over(fill_window).cast("float").alias(flag)
                for flag in INITIAL_FLAGS
            ],
            F.lead("due").over(minute_window).alias("next_at"),
        )
        .where(F.col("is_start") | F.col("next_at").isNull())
        .drop("next_at")
    )


class ZonePumpProcessor(StatefulProcessor):
    """Tracks a zone's flags and latest cycle, with a timer that fires when the cycle ends."""

    def __init__(self, cycle_seconds: int):
        self.cycle_micros = cycle_seconds * MICROS_PER_SECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.pump = handle, handle.getValueState("pump", PUMP_STATE_SCHEMA)

    def end_millis(self, cycle: Cycle) -> int:
        return -(-(cycle.started_at + self.cycle_micros) // 1000)

    def finishes(self, key: tuple, cycles: list[Cycle]) -> pd.DataFrame:
        placeholders = {"event_id": None, "message_id": 0, "at": 0, **INITIAL_FLAGS}
        return pd.DataFrame(cycles, columns=Cycle._fields).assign(
            zone_id=key[0], **placeholders
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        initial_state = (list(INITIAL_FLAGS.values()), False, (0, BEGINNING, 0, ""))
        flags, was_running, cycle = self.pump.get() or initial_state
        pdf = pd.concat(rows).sort_values(["step", "at", "is_start", "message_id"])
        stored_flags = dict(zip(INITIAL_FLAGS, map(float, flags)))
        pdf[list(INITIAL_FLAGS)] = (
            pdf[list(INITIAL_FLAGS)].ffill().fillna(stored_flags).astype(bool)
        )
        starts = pdf[pdf["is_start"]].reset_index(drop=True)
        approved = starts[
            starts["is_known"]
            & ~starts["is_under_maintenance"]
            & starts["has_sufficient_volume"]
        ]

        cycles = [Cycle(*cycle)]
        times = approved["at"].to_numpy()
        while (
            idx := times.searchsorted(cycles[-1].started_at + self.cycle_micros)
        ) < len(times):
            opener_id = approved["message_id"].iat[idx]
            correlation_id = approved["correlation_id"].iat[idx]
            cycles.append(
                Cycle(
                    cycles[-1].cycle_no + 1,
                    int(times[idx]),
                    int(opener_id),
                    correlation_id,
                )
            )
        if len(starts):
            cycles_pdf = pd.DataFrame(cycles, columns=Cycle._fields).drop(
                columns="correlation_id"
            )
            latest_cycles = cycles_pdf.iloc[
                cycles_pdf["started_at"].searchsorted(starts["at"], "right") - 1
            ]
            decisions = starts[
                [
                    "zone_id",
                    "event_id",
                    "message_id",
                    "at",
                    *INITIAL_FLAGS,
                    "correlation_id",
                ]
            ]
            yield decisions.join(latest_cycles.reset_index(drop=True))

        # Any cycle with a successor has finished. The latest one finishes when its timer fires.
        if len(cycles) > 1:
            self.handle.registerTimer(self.end_millis(cycles[-1]))
            if finished_cycles := cycles[0 if was_running else 1 : -1]:
                yield self.finishes(key, finished_cycles)
        flags = pdf[list(INITIAL_FLAGS)].iloc[-1].tolist()
        self.pump.update((flags, was_running or len(cycles) > 1, tuple(cycles[-1])))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        flags, is_running, cycle = self.pump.get()
        if (
            is_running
            and self.end_millis(Cycle(*cycle)) == expiredTimerInfo.getExpiryTimeInMs()
        ):
            self.pump.update((flags, False, tuple(cycle)))
            yield self.finishes(key, [Cycle(*cycle)])


def with_outcomes(pump_output: DataFrame, cycle_seconds: int) -> DataFrame:
    """Derive each row's ``outcome`` and the cycle it starts, is suppressed by, or finishes."""
    rejection_reason = F.when(~F.col("is_known"), "UNKNOWN_ZONE").otherwise(
        irrigation_rejection_reason()
    )
    approval = F.when(F.col("message_id") == F.col("opener_id"), "STARTED").otherwise(
        "SUPPRESSED"
    )
    is_finish = F.col("event_id").isNull()
    has_cycle = is_finish | rejection_reason.isNull()
    cycle_end = F.timestamp_micros("started_at") + timedelta(seconds=cycle_seconds)
    return pump_output.select(
        "event_id",
        "correlation_id",
        "zone_id",
        F.timestamp_micros("at").alias("decided_at"),
        F.when(is_finish, "FINISHED")
        .otherwise(F.coalesce(rejection_reason, approval))
        .alias("outcome"),
        F.when(has_cycle, F.col("cycle_no")).alias("cycle_no"),
        F.when(has_cycle, cycle_end).alias("cycle_end"),
        F.when(is_finish, F.col("opener_id"))
        .otherwise(F.col("message_id"))
        .alias("message_id"),
    )


def cycle_id() -> Column:
    """Return a deterministic, UUID-formatted cycle ID, so finish events need no lookup."""
    digest = F.md5(
        F.to_json(F.struct("zone_id", "cycle_no", "message_id", "correlation_id"))
    )
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def irrigation_events(outcomes: DataFrame, cycle_seconds: int) -> DataFrame:
    """Build the irrigation started, rejected and finished messages from outcomes."""
    zone = F.col("zone_id").alias("zoneId")
    cycle = cycle_id().alias("cycleId")
    correlation_id = F.col("correlation_id")
    outcome = F.col("outcome")
    decided_at = format_rfc3339("decided_at")
    finished_at = format_rfc3339("cycle_end")
    started = F.struct(zone, cycle, decided_at.alias("startedAt"))
    rejected = F.struct(zone, outcome.alias("reason"), decided_at.alias("rejectedAt"))
    finished = F.struct(
        zone,
        cycle,
        finished_at.alias("finishedAt"),
        F.lit(cycle_seconds).alias("durationSeconds"),
    )
    is_finish = outcome == "FINISHED"
    return outcomes.where(~outcome.isin("SUPPRESSED", "UNKNOWN_ZONE")).select(
        F.when(is_finish, F.xxhash64("zone_id", "cycle_no"))
        .otherwise(F.col("message_id"))
        .alias("message_id"),
        F.col("zone_id").alias("message_key"),
        F.when(
            is_finish,
            build_event_envelope(
                "IrrigationFinished", FARM_PRODUCER, finished, correlation_id
            ),
        )
        .when(
            outcome == "STARTED",
            build_event_envelope(
                "IrrigationStarted", FARM_PRODUCER, started, correlation_id
            ),
        )
        .otherwise(
            build_event_envelope(
                "IrrigationRejected", FARM_PRODUCER, rejected, correlation_id
            )
        )
        .alias("message_value"),
        F.when(is_finish, F.col("cycle_end"))
        .otherwise(F.col("decided_at"))
        .alias("received_at"),
    )


def start_irrigation_control(
    spark: SparkSession,
    decisions_path: str,
    statuses_path: str,
    output_dir: str,
    checkpoint_dir: str,
    cycle_seconds: int = CYCLE_SECONDS,
    idle_seconds: float | None = None,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Evaluate each start decision once against its zone's status and active cycle at that time.

    Started, rejected and finished events go to the irrigation topic, and every decision's outcome
    to ``outcomes``. A decision is evaluated once both input topics have passed its timestamp, and a
    cycle finishes once both have reached its end, rounded up to a millisecond. If ``idle_seconds``
    is set, a topic that is idle for that long no longer blocks progress. A late status then applies
    to subsequent decisions, while a late decision never starts a pump. Late decisions, malformed
    messages and decisions for unknown zones go to the ``set_aside`` dead-letter table.
    """
    if cycle_seconds <= 0:
        raise ValueError("a cycle must last at least a second")
    messages = (
        spark.readStream.schema(DECISION_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(decisions_path)
    )
    statuses = (
        spark.readStream.schema(ZONE_STATUS_UPDATES_SCHEMA)
        .options(**source_options)
        .parquet(statuses_path)
    )
    staging_dir = f"{checkpoint_dir}/settled"
    dead_letter_dir = f"{output_dir}/set_aside"
    is_status = (F.col("source") == "statuses") & F.col("zone_id").isNotNull()
    is_start = F.col("is_new") & (F.col("decision") == START)

    def write_dead_letters(df: DataFrame, cause: str, batch_id: int) -> None:
        dead_letters = df.select("message_id", "event_id", "zone_id", "message_value")
        publish_once(dead_letters, f"{dead_letter_dir}/cause={cause}", batch_id)

    def deduplicate_decisions(df: DataFrame, _: int) -> DataFrame:
        return deduplicate_deliveries(df).unionByName(df.where(is_status))

    def stage_merged_batch(merged: Merged) -> None:
        status_updates = merged.settled.unionByName(merged.late).where(is_status)
        watermark = min(merged.after.clock, max(merged.after.newest.values()))
        # A heartbeat row advances the watermark even when no zone has new data.
        heartbeat = create_single_row_df(spark, "zone_id string", "")
        pump_input = (
            build_pump_input(
                deduplicate_deliveries(merged.settled).where(is_start), status_updates
            )
            .unionByName(heartbeat, allowMissingColumns=True)
            .fillna({"at": 0, "is_start": False, "message_id": 0})
            .withColumn("step", F.lit(merged.number).cast("bigint"))
            .withColumn("reached", F.lit(watermark).cast("bigint"))
        )
        publish_once(pump_input, staging_dir, merged.number)
        is_malformed = F.col("message_id").isNotNull() & F.col("event_id").isNull()
        write_dead_letters(
            merged.arrived.where(is_malformed), "MALFORMED", merged.number
        )
        if merged.before.clock > BEGINNING:
            write_dead_letters(merged.late.where(is_start), "LATE", merged.number)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes = with_outcomes(batch_df, cycle_seconds).persist()
        events = irrigation_events(outcomes, cycle_seconds)
        publish_once(events, f"{output_dir}/{IRRIGATION_TOPIC}", batch_id)
        decision_outcomes = outcomes.where(F.col("outcome") != "FINISHED")
        if not decision_outcomes.isEmpty():
            publish_once(decision_outcomes, f"{output_dir}/outcomes", batch_id)
            unknown_zone_df = decision_outcomes.where(
                F.col("outcome") == "UNKNOWN_ZONE"
            )
            null_string = F.lit(None).cast("string")
            write_dead_letters(
                unknown_zone_df.withColumn("message_value", null_string),
                "UNKNOWN_ZONE",
                batch_id,
            )
        outcomes.unpersist()

    pump_input = spark.readStream.schema(PUMP_INPUT_SCHEMA).parquet(
        f"{staging_dir}/batch_id=*"
    )
    pump_output = (
        with_timer_watermark(pump_input, F.col("reached"))
        .groupBy("zone_id")
        .transformWithStateInPandas(
            ZonePumpProcessor(cycle_seconds), PUMP_OUTPUT_SCHEMA, "Update", "EventTime"
        )
    )
    sources = {"decisions": decode_decision_deliveries(messages), "statuses": statuses}
    merge = partial(
        start_merge, sources, checkpoint_dir, stage_merged_batch, deduplicate_decisions
    )
    return Stages(
        every,
        lambda: merge(idle_seconds=idle_seconds, every=every),
        lambda: start_stateful_query(pump_output, checkpoint_dir, publish_batch, every),
    )


def irrigation_control_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    cycle_seconds: int = CYCLE_SECONDS,
    idle_seconds: float | None = None,
    finish: bool = False,
    **source_options: str | int,
) -> DataFrame:
    """Evaluate all start decisions against the changing zone state and return their outcomes.

    Decisions ahead of the slower topic are buffered for the next call. They are flushed if
    ``finish`` is set, or if there is no output or checkpoint directory to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "irrigation_control_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_job = partial(
        start_irrigation_control,
        spark,
        f"{data_dir}/decision_messages.parquet*",
        f"{data_dir}/zone_status_updates.parquet*",
        output_dir,
        checkpoint_dir,
        cycle_seconds,
        idle_seconds,
    )
    catch_up(spark, start_job, checkpoint_dir, finish, **source_options)

    return read_or_empty(spark, OUTCOMES_SCHEMA, f"{output_dir}/outcomes")
