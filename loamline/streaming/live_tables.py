"""Streaming tables for zones, forecasts, pump states, irrigation cycles and decision outcomes.

Events can be late, duplicated or out of order, so a watermark cannot determine when a row is
final. Each table is stored as a changelog instead (see ``write_changelog``): a micro-batch appends
its changes without reading existing rows, and one function per table resolves the current row for
each key, both during compaction and on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.clock import SECONDS_PER_HOUR, seconds_between
from loamline.functions.rules import START, is_complete_forecast, zone_event_violation
from loamline.operators.ordering import as_of_join
from loamline.operators.tables import write_changelog, new_output_dir
from loamline.operators.windows import last_forecasts
from loamline.sources.decoding import decode_decisions
from loamline.sources.schemas import (
    DECISION_MESSAGES_SCHEMA,
    FORECAST_UPDATES_SCHEMA,
    IRRIGATION_EVENTS_SCHEMA,
    ZONE_EVENTS_SCHEMA,
    ZONES_SCHEMA,
)

ZONE_REGISTRY_SCHEMA = """
    zone_id string,
    registration struct<
        occurred_at: timestamp, event_id: string, name: string, hectares: double,
        crop_type: string, soil_type: string
    >,
    limits struct<
        occurred_at: timestamp, event_id: string, min_moisture: double, max_moisture: double
    >,
    registered_at timestamp
"""
ZONE_STATES_SCHEMA = """
    zone_id string, state_since timestamp, is_idle boolean, event_id string, cycle_id string
"""
CYCLE_LEDGER_SCHEMA = """
    zone_id string, cycle_id string,
    start struct<at: timestamp, event_id: string, correlation_id: string>,
    finish struct<at: timestamp, event_id: string, correlation_id: string, reported_seconds: int>
"""
DECISION_OUTCOMES_SCHEMA = """
    event_id string, decided_at timestamp, message_id bigint, is_start boolean, zone_id string,
    correlation_id string,
    answer struct<at: timestamp, event_id: string, outcome: string, reason: string>
"""


def current_zones(changes: DataFrame) -> DataFrame:
    """Return each zone's latest registration, latest limits and first registration time."""
    return changes.groupBy("zone_id").agg(
        F.max("registration").alias("registration"),
        F.max("limits").alias("limits"),
        F.min("registered_at").alias("registered_at"),
    )


def start_zone_registry(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Upsert each zone's latest registration and limits into ``registry``.

    Limits that arrive before their zone is registered are retained. Events that violate an
    invariant of the zone model are written to ``quarantine``.
    """
    events = (
        spark.readStream.schema(ZONE_EVENTS_SCHEMA)
        .options(**source_options)
        .parquet(events_path)
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter(F.col("violation").isNotNull()).write.mode("overwrite").parquet(
            f"{output_dir}/quarantine/batch_id={batch_id}"
        )

        is_registration = F.col("event_type") == "ZoneRegistered"
        registration = F.struct(
            "occurred_at",
            "event_id",
            "payload.name",
            "payload.hectares",
            "payload.crop_type",
            "payload.soil_type",
        )
        limits = F.struct(
            "occurred_at", "event_id", "payload.min_moisture", "payload.max_moisture"
        )
        changes = batch.filter(F.col("violation").isNull()).select(
            "payload.zone_id",
            F.when(is_registration, registration).alias("registration"),
            F.when(~is_registration, limits).alias("limits"),
            F.when(is_registration, F.col("occurred_at")).alias("registered_at"),
        )
        write_changelog(changes, f"{output_dir}/registry", batch_id, current_zones)
        batch.unpersist()

    return (
        events.filter(
            F.col("event_type").isin("ZoneRegistered", "ZoneSlaLimitsUpdated")
        )
        .withColumn("violation", zone_event_violation())
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def zone_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Update the registry and return the registered zones with their current limits."""
    output_dir = output_dir or new_output_dir(spark, "zone_registry_upsert")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_zone_registry(
        spark, f"{data_dir}/zone_events.parquet*", output_dir, checkpoint_dir
    ).awaitTermination()

    return (
        current_zones(
            spark.read.schema(ZONE_REGISTRY_SCHEMA).parquet(f"{output_dir}/registry")
        )
        .filter(F.col("registered_at").isNotNull())
        .select(
            "zone_id",
            "registration.name",
            "registration.hectares",
            "registration.crop_type",
            "registration.soil_type",
            "limits.min_moisture",
            "limits.max_moisture",
            "registered_at",
            F.greatest("registration.occurred_at", "limits.occurred_at").alias(
                "updated_at"
            ),
        )
    )


def start_latest_forecasts(
    spark: SparkSession,
    updates_path: str,
    table_path: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Upsert each zone's most recently received forecast, ignoring forecasts with null values."""
    updates = (
        spark.readStream.schema(FORECAST_UPDATES_SCHEMA)
        .options(**source_options)
        .parquet(updates_path)
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        write_changelog(changes, table_path, batch_id, last_forecasts)

    return (
        updates.filter(is_complete_forecast())
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def latest_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Update and return the table of latest forecasts."""
    output_dir = output_dir or new_output_dir(spark, "latest_forecast_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    table_path = f"{output_dir}/latest_forecasts"
    start_latest_forecasts(
        spark, f"{data_dir}/forecast_updates.parquet*", table_path, checkpoint_dir
    ).awaitTermination()

    return last_forecasts(
        spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(table_path)
    ).select(
        "zone_id",
        "update_id",
        "rain_probability",
        "forecast_temperature",
        "window_hours",
        "source_name",
        "received_at",
    )


def current_states(changes: DataFrame) -> DataFrame:
    """Return each zone's latest start or finish event, preferring the finish on a timestamp tie."""
    return (
        changes.groupBy("zone_id")
        .agg(
            F.max(F.struct("state_since", "is_idle", "event_id", "cycle_id")).alias(
                "latest"
            )
        )
        .select("zone_id", "latest.*")
    )


def start_zone_states(
    spark: SparkSession,
    events_path: str,
    table_path: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Upsert each zone's latest irrigation start or finish event."""
    events = (
        spark.readStream.schema(IRRIGATION_EVENTS_SCHEMA)
        .options(**source_options)
        .parquet(events_path)
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        write_changelog(changes, table_path, batch_id, current_states)

    is_start = F.col("event_type") == "IrrigationStarted"
    is_finish = F.col("event_type") == "IrrigationFinished"
    changed_at = F.when(is_start, F.col("payload.started_at")).when(
        is_finish, F.col("payload.finished_at")
    )
    return (
        events.select(
            "payload.zone_id",
            changed_at.alias("state_since"),
            is_finish.alias("is_idle"),
            "event_id",
            "payload.cycle_id",
        )
        .filter(F.col("zone_id").isNotNull() & F.col("state_since").isNotNull())
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def zone_state_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Update the pump states and return each zone in the zones table as irrigating or idle."""
    output_dir = output_dir or new_output_dir(spark, "zone_state_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    table_path = f"{output_dir}/zone_states"
    start_zone_states(
        spark, f"{data_dir}/irrigation_events.parquet*", table_path, checkpoint_dir
    ).awaitTermination()

    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    states = current_states(spark.read.schema(ZONE_STATES_SCHEMA).parquet(table_path))
    return zones.join(states, "zone_id", "left").select(
        "zone_id",
        F.when(~F.col("is_idle"), "IRRIGATING").otherwise("IDLE").alias("state"),
        "state_since",
        "cycle_id",
    )


def current_cycles(changes: DataFrame) -> DataFrame:
    """Return the earliest start and earliest finish for each cycle."""
    return changes.groupBy("zone_id", "cycle_id").agg(
        F.min("start").alias("start"), F.min("finish").alias("finish")
    )


def start_cycle_ledger(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Merge start and finish events into ``ledger``, keeping the earliest of each per cycle.

    Events missing a zone ID, cycle ID or timestamp are quarantined in ``set_aside``.
    """
    events = (
        spark.readStream.schema(IRRIGATION_EVENTS_SCHEMA)
        .options(**source_options)
        .parquet(events_path)
    )

    is_start = F.col("event_type") == "IrrigationStarted"
    event_time = F.when(is_start, F.col("payload.started_at")).otherwise(
        F.col("payload.finished_at")
    )
    is_complete = (
        F.col("payload.zone_id").isNotNull()
        & F.col("payload.cycle_id").isNotNull()
        & event_time.isNotNull()
    )
    start = F.struct(event_time.alias("at"), "event_id", "correlation_id")
    finish = start.withField("reported_seconds", F.col("payload.duration_seconds"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.filter(~is_complete)
            .write.mode("overwrite")
            .parquet(f"{output_dir}/set_aside/batch_id={batch_id}")
        )

        changes = batch.filter(is_complete).select(
            "payload.zone_id",
            "payload.cycle_id",
            F.when(is_start, start).alias("start"),
            F.when(~is_start, finish).alias("finish"),
        )
        write_changelog(changes, f"{output_dir}/ledger", batch_id, current_cycles)

    return (
        events.filter(
            F.col("event_type").isin("IrrigationStarted", "IrrigationFinished")
        )
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def cycle_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Update the ledger and return each cycle with its status and duration."""
    output_dir = output_dir or new_output_dir(spark, "cycle_ledger_merge")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_cycle_ledger(
        spark, f"{data_dir}/irrigation_events.parquet*", output_dir, checkpoint_dir
    ).awaitTermination()

    duration = F.floor(seconds_between("start.at", "finish.at"))
    status = (
        F.when(F.col("finish").isNull(), "RUNNING")
        .when(F.col("start").isNull(), "ORPHAN_FINISH")
        .when(F.col("finish.at") < F.col("start.at"), "INVALID")
        .otherwise("FINISHED")
    )
    return (
        current_cycles(
            spark.read.schema(CYCLE_LEDGER_SCHEMA).parquet(f"{output_dir}/ledger")
        )
        .withColumn("status", status)
        .select(
            "zone_id",
            "cycle_id",
            F.coalesce("start.correlation_id", "finish.correlation_id").alias(
                "correlation_id"
            ),
            F.col("start.at").alias("started_at"),
            F.col("finish.at").alias("finished_at"),
            "status",
            F.when(F.col("status") == "FINISHED", duration).alias("duration_seconds"),
            "finish.reported_seconds",
        )
    )


def current_outcomes(changes: DataFrame) -> DataFrame:
    """Deduplicate decisions, keeping the first delivery and its earliest matching response."""
    other_cols = ["event_id", "is_start", "zone_id", "correlation_id"]
    sort_key = F.struct(
        "decided_at",
        "message_id",
        F.col("answer").isNull().alias("unanswered"),
        "answer",
        *other_cols,
    )
    return (
        changes.groupBy("event_id")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
        .drop("unanswered")
    )


def start_decision_outcomes(
    spark: SparkSession,
    decisions_path: str,
    events_path: str,
    output_dir: str,
    checkpoint_dir: str,
    timeout_seconds: int = 300,
    clock_skew_seconds: int = 60,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Maintain ``outcomes`` with each start decision's first response, or ``TIMED_OUT`` if none.

    A response matches if its event time is between ``clock_skew_seconds`` before the decision and
    ``timeout_seconds`` after it. Responses can arrive arbitrarily late, so a watermarked
    stream-stream join would drop some. Instead, both sides are appended to ``inbox``, which is
    partitioned by hour and tolerates duplicates. Each batch reads only the partitions near its own
    rows and rematches only its own correlation IDs, so a late response corrects a ``TIMED_OUT``.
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
    inbox_path = f"{output_dir}/inbox"
    work_dir = f"{checkpoint_dir}/scratch"
    timeout = timedelta(seconds=timeout_seconds)
    clock_skew = timedelta(seconds=clock_skew_seconds)

    decisions = decode_decisions(messages).withColumnRenamed("received_at", "at")
    is_rejection = F.col("event_type") == "IrrigationRejected"
    responses = events.filter(
        is_rejection | (F.col("event_type") == "IrrigationStarted")
    ).select(
        "event_id",
        F.col("occurred_at").alias("at"),
        "correlation_id",
        F.when(is_rejection, "REJECTED").otherwise("STARTED").alias("outcome"),
        F.when(is_rejection, F.col("payload.reason")).alias("reason"),
    )
    # Partition by integer epoch hour so extreme timestamps (year 1 or 9999) need no special case.
    epoch_seconds = F.unix_seconds("at")
    combined_events = decisions.unionByName(
        responses, allowMissingColumns=True
    ).withColumn("hour", F.floor(epoch_seconds / SECONDS_PER_HOUR))

    def match_responses(batch: DataFrame, batch_id: int) -> None:
        # Deduplicate redelivered events within the batch before writing to the inbox.
        other_cols = [
            name
            for name in batch.columns
            if name not in ("event_id", "at", "message_id")
        ]
        batch = (
            batch.groupBy("event_id", F.col("decision").isNull())
            .agg(F.min(F.struct("at", "message_id", *other_cols)).alias("first"))
            .select("event_id", "first.*")
            .persist()
        )
        # Only start decisions need a response. Others are tracked only to find the first delivery.
        is_start = F.col("decision") == START
        candidates = batch.filter(is_start | F.col("decision").isNull())
        candidates.hint("rebalance", "hour").write.mode("append").partitionBy(
            "hour"
        ).parquet(inbox_path)
        margin = max(timeout_seconds, clock_skew_seconds) + 1
        hour_range = F.sequence(
            F.floor((epoch_seconds - margin) / SECONDS_PER_HOUR),
            F.floor((epoch_seconds + margin) / SECONDS_PER_HOUR),
        )
        partition_hours = [
            row[0]
            for row in candidates.select(F.explode(hour_range)).distinct().collect()
        ]

        inbox = candidates
        if partition_hours and batch_id > 0:
            inbox = (
                spark.read.schema(batch.schema)
                .option("basePath", inbox_path)
                .parquet(f"{inbox_path}/hour={{{','.join(map(str, partition_hours))}}}")
                .join(candidates, "correlation_id", "left_semi")
            )
        first_responses = (
            inbox.filter(F.col("outcome").isNotNull())
            .groupBy("correlation_id", "at")
            .agg(F.min(F.struct("at", "event_id", "outcome", "reason")).alias("answer"))
        )
        decision_cols = [
            "event_id",
            F.col("at").alias("decided_at"),
            "message_id",
            is_start.alias("is_start"),
            "zone_id",
            "correlation_id",
        ]
        start_decisions = inbox.filter(is_start).select(
            *decision_cols, (F.col("at") - clock_skew).alias("at")
        )
        is_within_timeout = F.col("answer.at") <= F.col("decided_at") + timeout
        joined = as_of_join(
            start_decisions,
            first_responses,
            "correlation_id",
            "at",
            forward=True,
            work_dir=work_dir,
        )
        changes = (
            joined.withColumn("answer", F.when(is_within_timeout, F.col("answer")))
            .drop("at")
            .unionByName(
                batch.filter(~is_start).select(decision_cols), allowMissingColumns=True
            )
        )
        write_changelog(changes, f"{output_dir}/outcomes", batch_id, current_outcomes)
        batch.unpersist()

    return (
        combined_events.writeStream.foreachBatch(match_responses)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def decision_outcome_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Update and return the outcomes of start decisions."""
    output_dir = output_dir or new_output_dir(spark, "decision_outcome_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_decision_outcomes(
        spark,
        f"{data_dir}/decision_messages.parquet*",
        f"{data_dir}/irrigation_events.parquet*",
        output_dir,
        checkpoint_dir,
    ).awaitTermination()

    return (
        current_outcomes(
            spark.read.schema(DECISION_OUTCOMES_SCHEMA).parquet(
                f"{output_dir}/outcomes"
            )
        )
        .filter(F.col("is_start"))
        .select(
            "event_id",
            "zone_id",
            "correlation_id",
            "decided_at",
            F.coalesce("answer.outcome", F.lit("TIMED_OUT")).alias("outcome"),
            F.col("answer.at").alias("answered_at"),
            "answer.reason",
        )
    )
