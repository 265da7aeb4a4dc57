"""Audits of published decisions and their outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import floor_time
from loamline.functions.rules import (
    CYCLE_SECONDS,
    MOISTURE_THRESHOLD,
    RAIN_THRESHOLD,
    SKIP,
    START,
    is_valid_limits,
    irrigation_rejection_reason,
)
from loamline.operators.ordering import as_of_join, cycle_openers, with_run_number
from loamline.sources.decoding import decode_decisions
from loamline.sources.schemas import (
    DECISION_MESSAGES_SCHEMA,
    IRRIGATION_EVENTS_SCHEMA,
    ZONE_EVENTS_SCHEMA,
    ZONES_SCHEMA,
)


def parse_unique_decisions(
    messages: DataFrame, **extra_payload_fields: str
) -> DataFrame:
    """Decode decision messages and deduplicate by ``event_id``, keeping the first delivery."""
    deliveries = decode_decisions(messages, **extra_payload_fields)
    delivery = F.struct(
        "received_at",
        "message_id",
        "correlation_id",
        "zone_id",
        "decision",
        *extra_payload_fields,
    )
    return (
        deliveries.groupBy("event_id")
        .agg(F.min(delivery).alias("first"))
        .select("event_id", "first.*")
    )


def start_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each zone's per-minute decisions into runs of consecutive starts or skips."""
    messages = spark.read.schema(DECISION_MESSAGES_SCHEMA).parquet(
        f"{data_dir}/decision_messages.parquet"
    )

    decisions = (
        parse_unique_decisions(messages)
        .filter(F.col("decision").isin(START, SKIP))
        .drop("event_id")
    )
    order_cols = ["received_at", "message_id"]
    return (
        with_run_number(decisions, ["zone_id"], order_cols, F.col("decision"))
        .groupBy("zone_id", "run_no", "decision")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("decisions"),
            F.min_by("correlation_id", F.struct(*order_cols)).alias("correlation_id"),
        )
    )


def decision_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the threshold rule to each decision's logged inputs and count matches and mismatches.

    This shows where each model version deviates from the rule, and which decisions were malformed.
    """
    messages = spark.read.schema(DECISION_MESSAGES_SCHEMA).parquet(
        f"{data_dir}/decision_messages.parquet"
    )

    decisions = parse_unique_decisions(
        messages,
        averageSoilMoisturePercent="double",
        rainProbabilityPercent="int",
        modelVersion="string",
    )
    moisture = F.col("averageSoilMoisturePercent")
    rain = F.col("rainProbabilityPercent")
    rule_branch = (
        F.when(moisture >= MOISTURE_THRESHOLD, "MOIST")
        .when(rain >= RAIN_THRESHOLD, "RAIN")
        .otherwise("DRY")
    )
    expected_decision = F.when(F.col("rule_branch") == "DRY", START).otherwise(SKIP)
    return (
        decisions.filter(
            moisture.isNotNull() & rain.isNotNull() & F.col("modelVersion").isNotNull()
        )
        .groupBy(
            F.col("modelVersion").alias("model_version"),
            F.col("decision").alias("logged_decision"),
            rule_branch.alias("rule_branch"),
        )
        .agg(
            F.count("*").alias("decisions"), F.count_distinct("zone_id").alias("zones")
        )
        .withColumn("agrees", F.col("logged_decision") == expected_decision)
    )


def decision_sla_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pump availability, water supply and moisture limits for each start decision.

    Limits are joined as of the decision's arrival. They are informational and cause no rejections.
    """
    messages = spark.read.schema(DECISION_MESSAGES_SCHEMA).parquet(
        f"{data_dir}/decision_messages.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    zone_events = spark.read.schema(ZONE_EVENTS_SCHEMA).parquet(
        f"{data_dir}/zone_events.parquet"
    )

    moisture = F.col("avg_moisture")
    start_decisions = (
        parse_unique_decisions(messages, averageSoilMoisturePercent="double")
        .withColumnRenamed("averageSoilMoisturePercent", "avg_moisture")
        .filter((F.col("decision") == START) & moisture.isNotNull())
        .select("event_id", "zone_id", "avg_moisture", F.col("received_at").alias("at"))
    )
    limits = (
        zone_events.filter(is_valid_limits())
        .groupBy("payload.zone_id", F.col("occurred_at").alias("at"))
        .agg(
            F.max_by("payload.min_moisture", "event_id").alias("min_moisture"),
            F.max_by("payload.max_moisture", "event_id").alias("max_moisture"),
        )
    )

    sla_position = (
        F.when(F.col("min_moisture").isNull(), "NO_LIMITS")
        .when(moisture < F.col("min_moisture"), "BELOW")
        .when(moisture > F.col("max_moisture"), "ABOVE")
        .otherwise("WITHIN")
    )
    return (
        as_of_join(start_decisions, limits, "zone_id", "at")
        .join(zones, "zone_id")
        .select(
            "event_id",
            "zone_id",
            "avg_moisture",
            "min_moisture",
            "max_moisture",
            sla_position.alias("sla_position"),
            irrigation_rejection_reason().alias("reason"),
        )
    )


def correlation_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each start decision to its start, rejection and finish events, and flag broken chains.

    A chain is broken if it has no decision, finishes without starting, or is both started and
    rejected. Events are unioned and aggregated rather than joined, so a correlation id reused by
    a faulty producer does not cause join fan-out.
    """
    messages = spark.read.schema(DECISION_MESSAGES_SCHEMA).parquet(
        f"{data_dir}/decision_messages.parquet"
    )
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )

    timestamp_cols = {
        "Decided": "decided_at",
        "IrrigationStarted": "started_at",
        "IrrigationRejected": "rejected_at",
        "IrrigationFinished": "finished_at",
    }
    decisions = (
        parse_unique_decisions(messages)
        .filter(F.col("decision") == START)
        .select(
            "correlation_id",
            "zone_id",
            F.lit("Decided").alias("event_type"),
            F.col("received_at").alias("occurred_at"),
        )
    )
    outcome_events = events.filter(
        F.col("event_type").isin(
            "IrrigationStarted", "IrrigationRejected", "IrrigationFinished"
        )
    ).select("correlation_id", "payload.zone_id", "event_type", "occurred_at")
    chains = (
        decisions.unionByName(outcome_events)
        .filter(F.col("correlation_id") != "")
        .groupBy("correlation_id")
        .agg(
            F.min("zone_id").alias("zone_id"),
            *[
                F.min(
                    F.when(F.col("event_type") == event_type, F.col("occurred_at"))
                ).alias(name)
                for event_type, name in timestamp_cols.items()
            ],
        )
    )

    decided, started, rejected, finished = [
        F.col(name).isNotNull() for name in timestamp_cols.values()
    ]
    stage = (
        F.when(finished, "FINISHED")
        .when(started, "STARTED")
        .when(rejected, "REJECTED")
        .otherwise("UNANSWERED")
    )
    return chains.withColumns(
        {
            "stage": stage,
            "broken": ~decided | (finished & ~started) | (started & rejected),
        }
    )


def irrigation_lockout(
    spark: SparkSession, data_dir: str, cycle_seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """Simulate the cycles that would run if zones ignored start decisions while irrigating.

    Each cycle has the correlation id of the decision that triggered it and a count of
    ``suppressed`` decisions. Zones that currently cannot irrigate are excluded.
    """
    messages = spark.read.schema(DECISION_MESSAGES_SCHEMA).parquet(
        f"{data_dir}/decision_messages.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")

    cycle_duration = timedelta(seconds=cycle_seconds)
    decided_at = F.col("at")
    starts_by_time = (
        parse_unique_decisions(messages)
        .filter(F.col("decision") == START)
        .groupBy("zone_id", F.col("received_at").alias("at"))
        .agg(
            F.count("*").alias("decisions"),
            F.min_by("correlation_id", "message_id").alias("correlation_id"),
        )
        .join(
            zones.filter(irrigation_rejection_reason().isNull()), "zone_id", "left_semi"
        )
        .checkpoint()
    )

    cycle_starts = cycle_openers(starts_by_time, cycle_seconds)

    # A cycle overlaps two blocks of its own length, so each decision joins to at most two cycles.
    block = floor_time("at", cycle_seconds)
    cycle_blocks = cycle_starts.select(
        "zone_id",
        decided_at.alias("started_at"),
        F.explode(F.array(block, block + cycle_duration)).alias("block"),
    )
    started_at = F.col("started_at")
    return (
        starts_by_time.withColumn("block", block)
        .join(cycle_blocks, ["zone_id", "block"])
        .filter((decided_at >= started_at) & (decided_at < started_at + cycle_duration))
        .groupBy("zone_id", "started_at")
        .agg(
            F.min_by("correlation_id", "at").alias("correlation_id"),
            (F.sum("decisions") - 1).alias("suppressed"),
        )
        .select(
            "zone_id",
            F.row_number()
            .over(Window.partitionBy("zone_id").orderBy("started_at"))
            .cast("long")
            .alias("cycle_no"),
            "started_at",
            (started_at + cycle_duration).alias("finished_at"),
            "correlation_id",
            "suppressed",
        )
    )
