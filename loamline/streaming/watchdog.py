"""Correlate each decision with its start and finish events, and alert when a pump is overdue.

Both outer joins (decision to response, and start to finish) are time-bounded, so a batch needs only
its own rows plus roughly the last hour of history, and older rows are evicted. Both need only the
first match and are implemented as as-of joins: Spark's stream-stream join would produce every pair
of rows for a reused correlation id, all in a single task.
"""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.clock import format_rfc3339
from loamline.functions.events import FARM_PRODUCER, OVERDUE_TOPIC, build_event_envelope
from loamline.functions.rules import CYCLE_SECONDS, START
from loamline.operators.merging import Merged, Progress, Stages, catch_up, start_merge
from loamline.operators.ordering import as_of_join, materialise, with_running_aggregates
from loamline.operators.tables import (
    new_output_dir,
    publish_once,
    read_or_empty,
    get_shared_dir,
)
from loamline.sources.schemas import DECISION_MESSAGES_SCHEMA, IRRIGATION_EVENTS_SCHEMA
from loamline.streaming.delivery import (
    decode_decision_deliveries,
    deduplicate_deliveries,
)

ANSWER_TIMEOUT_SECONDS = 300
FINISH_TIMEOUT_SECONDS = 2 * CYCLE_SECONDS
# Clock skew between services can make a response appear up to this long before its decision.
CLOCK_SKEW_SECONDS = 60

DECISION_EVENT_TYPE = "IrrigationDecisionCalculated"
STARTED = "IrrigationStarted"
REJECTED = "IrrigationRejected"
FINISHED = "IrrigationFinished"

CHAIN_EVENTS_SCHEMA = "event_type string, event_id string, correlation_id string, zone_id string, at timestamp"
CHAINS_SCHEMA = """
    event_id string, zone_id string, correlation_id string, decided_at timestamp,
    started_at timestamp, due_at timestamp, finished_at timestamp, status string
"""


class TimeBounds(NamedTuple):
    skew: timedelta
    answer: timedelta
    finish: timedelta


def correlate_event_chains(
    chain_events: DataFrame, bounds: TimeBounds, work_dir: str
) -> DataFrame:
    """Join each decision to its first response and first finish within the time bounds.

    Only decisions whose first response is a start are returned. ``finished_at`` is null if no
    finish occurred by ``due_at``.
    """
    event_type = F.col("event_type")
    event_time = F.col("at")
    forward_as_of_join = partial(
        as_of_join, key="correlation_id", time="at", forward=True
    )
    responses = (
        chain_events.filter(event_type.isin(STARTED, REJECTED))
        .groupBy("correlation_id", "at")
        .agg(F.min_by("event_type", "event_id").alias("answer"))
        .withColumn("started_at", event_time)
    )
    decisions = chain_events.filter(event_type == DECISION_EVENT_TYPE).withColumns(
        {"decided_at": event_time, "at": event_time - bounds.skew}
    )
    started_decisions = (
        forward_as_of_join(
            decisions.drop("event_type"), responses, work_dir=f"{work_dir}/answers"
        )
        .filter(F.col("answer") == STARTED)
        .filter(F.col("started_at") <= F.col("decided_at") + bounds.answer)
        .withColumns(
            {"at": F.col("started_at"), "due_at": F.col("started_at") + bounds.finish}
        )
    )
    finishes = chain_events.filter(event_type == FINISHED).select(
        "correlation_id", "at", event_time.alias("finished_at")
    )
    is_on_time = F.col("finished_at") <= F.col("due_at")
    return (
        forward_as_of_join(
            started_decisions, finishes.distinct(), work_dir=f"{work_dir}/finishes"
        )
        .withColumn("finished_at", F.when(is_on_time, F.col("finished_at")))
        .drop("at", "answer")
    )


def find_unmatched_events(
    events: DataFrame, chains: DataFrame, bounds: TimeBounds, work_dir: str
) -> DataFrame:
    """Return the start and finish events that match no chain within its time bounds."""

    def build_interval(event_type: str, start: Column, end: Column) -> Column:
        join_key = F.struct("correlation_id", F.lit(event_type).alias("event_type"))
        return F.struct(join_key.alias("key"), start.alias("at"), end.alias("until"))

    decided_at = F.col("decided_at")
    intervals = F.array(
        build_interval(STARTED, decided_at - bounds.skew, decided_at + bounds.answer),
        build_interval(FINISHED, F.col("started_at"), F.col("due_at")),
    )
    keyed_events = events.withColumn("key", F.struct("correlation_id", "event_type"))
    return (
        as_of_join(
            keyed_events,
            chains.select(F.inline(intervals)).distinct(),
            "key",
            "at",
            work_dir=work_dir,
        )
        .filter(~(F.col("at") <= F.col("until")).eqNullSafe(True))
        .drop("key", "until")
    )


def events_watermark(progress: Progress) -> Column:
    """Return the merge watermark, capped at the latest irrigation event time.

    A finish can only be considered missing up to the time that the event stream has reached.
    """
    return F.timestamp_micros(F.lit(min(progress.clock, progress.newest["events"])))


def chain_status(progress: Progress) -> Column:
    """Return a chain's status as of ``progress``, or null until the watermark passes its decision."""
    watermark = F.timestamp_micros(F.lit(progress.clock))
    return (
        F.when(F.col("decided_at") >= watermark, None)
        .when(F.col("finished_at") < watermark, "FINISHED")
        .when(F.col("due_at") < events_watermark(progress), "OVERDUE")
        .otherwise("RUNNING")
    )


def build_overdue_alerts(chains: DataFrame) -> DataFrame:
    """Build an ``IrrigationOverdue`` message for each overdue chain, using its correlation id."""
    payload = F.struct(
        F.col("zone_id").alias("zoneId"),
        F.col("event_id").alias("decisionId"),
        format_rfc3339("started_at").alias("startedAt"),
        format_rfc3339("due_at").alias("dueAt"),
    )
    alert = build_event_envelope(
        "IrrigationOverdue", FARM_PRODUCER, payload, F.col("correlation_id")
    )
    return chains.filter(F.col("status") == "OVERDUE").select(
        F.xxhash64("event_id").alias("message_id"),
        F.col("zone_id").alias("message_key"),
        alert.alias("message_value"),
        F.col("due_at").alias("received_at"),
    )


def start_cycle_watchdog(
    spark: SparkSession,
    decisions_path: str,
    events_path: str,
    output_dir: str,
    checkpoint_dir: str,
    answer_seconds: int = ANSWER_TIMEOUT_SECONDS,
    finish_seconds: int = FINISH_TIMEOUT_SECONDS,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Alert once for each started decision that does not finish within ``finish_seconds``.

    Events must arrive in ``occurred_at`` order. A chain is finalised and appended to ``chains``
    once both topics have advanced past its finish or due time; open chains are kept in ``running``.
    Starts and finishes that match no chain within its time bounds go to ``set_aside`` as
    ``UNMATCHED``, out-of-order rows go there as ``LATE``, and ``set_aside_counts`` counts both.
    All finish events are written to ``finishes`` so that those after a due time can be counted.
    """
    messages = (
        spark.readStream.schema(DECISION_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(decisions_path)
    )
    events = (
        spark.readStream.schema(IRRIGATION_EVENTS_SCHEMA)
        .options(**source_options)
        .parquet(events_path)
    )
    bounds_seconds = (CLOCK_SKEW_SECONDS, answer_seconds, finish_seconds)
    bounds = TimeBounds(*(timedelta(seconds=bound) for bound in bounds_seconds))
    retention = 2 * bounds.skew + bounds.answer + bounds.finish
    event_type = F.col("event_type")
    work_dir = f"{checkpoint_dir}/scratch"

    def deduplicate_and_filter(df: DataFrame, _: int = 0) -> DataFrame:
        decisions = deduplicate_deliveries(df.filter(F.col("source") == "decisions"))
        return decisions.unionByName(
            df.filter(event_type.isin(STARTED, REJECTED, FINISHED))
        )

    def extract_chain_events(df: DataFrame) -> DataFrame:
        is_start_decision = F.col("is_new") & (F.col("decision") == START)
        chain_events = df.filter(event_type.isNotNull() | is_start_decision).fillna(
            {"event_type": DECISION_EVENT_TYPE}
        )
        event_time = F.col("received_at").alias("at")
        return chain_events.select(
            "event_type", "event_id", "correlation_id", "zone_id", event_time
        ).distinct()

    def evaluate_chains(merged: Merged) -> None:
        def publish(df: DataFrame, table_name: str) -> None:
            publish_once(df, f"{output_dir}/{table_name}", merged.number)

        new_events = extract_chain_events(deduplicate_and_filter(merged.settled))
        late_events = extract_chain_events(merged.late)
        recent_dir = f"{checkpoint_dir}/recent"
        previous_events = read_or_empty(
            spark, CHAIN_EVENTS_SCHEMA, f"{recent_dir}/{(merged.number - 1) % 2}"
        )
        is_within_retention = F.col("at") >= events_watermark(merged.before) - retention
        chain_events = new_events.unionByName(
            previous_events.filter(is_within_retention)
        )
        chain_events = materialise(chain_events, recent_dir, str(merged.number % 2))

        chains = correlate_event_chains(chain_events, bounds, work_dir)
        chains = chains.withColumn("status", chain_status(merged.after)).persist()
        is_running = F.col("status") == "RUNNING"
        is_unchanged = F.col("status").eqNullSafe(chain_status(merged.before))
        finalised_chains = chains.filter(~is_running & ~is_unchanged)
        publish(build_overdue_alerts(finalised_chains), OVERDUE_TOPIC)
        publish(finalised_chains, "chains")
        chains.filter(is_running).write.mode("overwrite").parquet(
            f"{output_dir}/running"
        )

        # An event's matches are final once no more decisions can follow within the clock skew.
        is_due = F.unix_micros(F.col("at") + bounds.skew).between(
            merged.before.clock, merged.after.clock - 1
        )
        due_events = chain_events.filter(event_type.isin(STARTED, FINISHED) & is_due)
        quarantined = (
            find_unmatched_events(due_events, chains, bounds, f"{work_dir}/unmatched")
            .withColumn("cause", F.lit("UNMATCHED"))
            .unionByName(late_events.withColumn("cause", F.lit("LATE")))
        )
        publish(quarantined.persist(), "set_aside")
        publish(quarantined.groupBy("cause", "event_type").count(), "set_aside_counts")
        is_new = F.unix_micros("at") >= merged.before.clock
        publish(
            chain_events.filter(is_new)
            .unionByName(late_events)
            .filter(event_type == FINISHED),
            "finishes",
        )
        quarantined.unpersist()
        chains.unpersist()

    sources = {
        "decisions": decode_decision_deliveries(messages).drop("message_value"),
        "events": events.select(
            "event_type",
            "event_id",
            "correlation_id",
            "payload.zone_id",
            F.col("occurred_at").alias("received_at"),
        ),
    }
    merge = partial(
        start_merge, sources, checkpoint_dir, evaluate_chains, deduplicate_and_filter
    )
    return Stages(every, lambda: merge(run_out_seconds=CLOCK_SKEW_SECONDS, every=every))


def with_late_finishes(chains: DataFrame, finishes: DataFrame) -> DataFrame:
    """Add ``late_finishes``: the count of finishes for a chain's correlation id after ``due_at``."""
    finish_counts = finishes.groupBy("correlation_id", F.col("at").alias("due_at")).agg(
        F.count_distinct("event_id").alias("finishes")
    )
    # Sort descending with chains first on ties, so a finish exactly at due_at is not counted as late.
    timeline = with_running_aggregates(
        chains.unionByName(finish_counts, allowMissingColumns=True),
        ["correlation_id"],
        [F.desc("due_at"), F.asc_nulls_last("event_id")],
        late_finishes=(F.sum, F.col("finishes")),
    )
    return timeline.filter(F.col("event_id").isNotNull()).drop("finishes")


def cycle_watchdog_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    answer_seconds: int = ANSWER_TIMEOUT_SECONDS,
    finish_seconds: int = FINISH_TIMEOUT_SECONDS,
    finish: bool = False,
    **source_options: str | int,
) -> DataFrame:
    """Track all started decisions and return each with its status: finished, overdue or running.

    Rows ahead of the slower topic are buffered until the next call. They are flushed if ``finish``
    is set, or if no output or checkpoint directory is given to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "cycle_watchdog_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_stages = partial(
        start_cycle_watchdog,
        spark,
        f"{data_dir}/decision_messages.parquet*",
        f"{data_dir}/irrigation_events.parquet*",
        output_dir,
        checkpoint_dir,
        answer_seconds,
        finish_seconds,
    )
    catch_up(spark, start_stages, checkpoint_dir, finish, **source_options)

    get_shared_dir(spark)
    chains = read_or_empty(spark, CHAINS_SCHEMA, f"{output_dir}/chains")
    running_chains = read_or_empty(spark, CHAINS_SCHEMA, f"{output_dir}/running")
    finishes = read_or_empty(spark, CHAIN_EVENTS_SCHEMA, f"{output_dir}/finishes")
    return with_late_finishes(chains.unionByName(running_chains), finishes)
