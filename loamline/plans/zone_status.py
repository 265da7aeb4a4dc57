"""Evaluate decisions and cycles against each zone's point-in-time pump and reservoir state.

Status updates and the timestamps to evaluate are unioned into one range-partitioned timeline, so a
skewed zone with a third of all updates needs neither a range join nor a single-task sort.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.clock import MICROS_PER_SECOND
from loamline.functions.rules import START, irrigation_rejection_reason
from loamline.operators.ordering import with_running_aggregates
from loamline.plans.decision_log import parse_unique_decisions
from loamline.sources.schemas import (
    DECISION_MESSAGES_SCHEMA,
    IRRIGATION_EVENTS_SCHEMA,
    ZONE_STATUS_UPDATES_SCHEMA,
)

# The default value of each flag until it is first reported.
FLAG_DEFAULTS = {"is_under_maintenance": False, "has_sufficient_volume": True}


def flag_update_struct(flag: str) -> Column:
    """Return a row's ``flag`` update as a struct that sorts by time, or null if it has none."""
    return F.when(
        F.col(flag).isNotNull(),
        F.struct("received_at", "status_id", F.col(flag).alias("value")),
    )


def with_zone_status(
    df: DataFrame, statuses: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Add both status flags and ``status_at`` as of each row's ``received_at``.

    ``df`` must have ``zone_id`` and ``message_id``. Updates with the same timestamp as the row are
    included. All three columns are null if the zone has no status update yet.
    """
    timeline = df.unionByName(
        statuses.filter(F.col("zone_id").isNotNull()).dropDuplicates(["status_id"]),
        allowMissingColumns=True,
    )
    is_status = F.col("status_id").isNotNull()
    forward_filled = with_running_aggregates(
        timeline,
        ["zone_id"],
        ["received_at", F.asc_nulls_last("status_id"), "message_id"],
        work_dir,
        status_at=(F.max, F.when(is_status, F.col("received_at"))),
        **{f"last_{flag}": (F.max, flag_update_struct(flag)) for flag in FLAG_DEFAULTS},
    )
    has_status = F.col("status_at").isNotNull()
    return forward_filled.filter(~is_status).select(
        *df.columns,
        *[
            F.when(has_status, F.coalesce(f"last_{flag}.value", F.lit(default))).alias(
                flag
            )
            for flag, default in FLAG_DEFAULTS.items()
        ],
        "status_at",
    )


def zone_state_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each start decision against the pump and reservoir state as of its arrival."""
    messages = spark.read.schema(DECISION_MESSAGES_SCHEMA).parquet(
        f"{data_dir}/decision_messages.parquet"
    )
    statuses = spark.read.schema(ZONE_STATUS_UPDATES_SCHEMA).parquet(
        f"{data_dir}/zone_status_updates.parquet"
    )

    start_decisions = parse_unique_decisions(messages).filter(
        F.col("decision") == START
    )
    outcome = F.when(F.col("status_at").isNull(), "UNKNOWN_ZONE").otherwise(
        F.coalesce(irrigation_rejection_reason(), F.lit("APPROVED"))
    )
    return with_zone_status(start_decisions, statuses).select(
        "event_id",
        "correlation_id",
        "zone_id",
        F.col("received_at").alias("decided_at"),
        *FLAG_DEFAULTS,
        "status_at",
        outcome.alias("outcome"),
    )


def blocked_irrigation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles that ran while their pump was under maintenance or their reservoir was low.

    The check at a cycle's start cannot prevent these. A cycle's blocked time is its zone's reverse
    cumulative sum of blocked time at the cycle's start minus that sum at its end.
    """
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{data_dir}/irrigation_events.parquet"
    )
    statuses = spark.read.schema(ZONE_STATUS_UPDATES_SCHEMA).parquet(
        f"{data_dir}/zone_status_updates.parquet"
    )

    event_type = F.col("event_type")
    cycles = (
        events.filter(
            F.col("payload.zone_id").isNotNull() & F.col("payload.cycle_id").isNotNull()
        )
        .groupBy("payload.zone_id", "payload.cycle_id")
        .agg(
            F.min(
                F.when(event_type == "IrrigationStarted", F.col("payload.started_at"))
            ).alias("start"),
            F.min(
                F.when(event_type == "IrrigationFinished", F.col("payload.finished_at"))
            ).alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
    cycle_bounds = cycles.select(
        "zone_id",
        "cycle_id",
        F.posexplode(F.array("start", "end")).alias("is_end", "received_at"),
    )
    # Merge simultaneous updates into one row. On a tie, its null cycle_id sorts before cycle bounds.
    status_changes = (
        statuses.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id", "received_at")
        .agg(*[F.max(flag_update_struct(flag)).alias(flag) for flag in FLAG_DEFAULTS])
    )
    order_cols = ["received_at", "cycle_id"]
    timeline = with_running_aggregates(
        cycle_bounds.unionByName(status_changes, allowMissingColumns=True),
        ["zone_id"],
        order_cols,
        previous_at=(F.max, F.col("received_at")),
        **{f"last_{flag}": (F.max, F.col(flag)) for flag in FLAG_DEFAULTS},
    )

    def build_block_conditions(
        maintenance: Column, volume: Column
    ) -> dict[str, Column]:
        in_maintenance = F.coalesce(maintenance["value"], F.lit(False))
        is_low_volume = ~F.coalesce(volume["value"], F.lit(True))
        return {
            "maintenance": in_maintenance,
            "no_volume": is_low_volume,
            "blocked": in_maintenance | is_low_volume,
        }

    prev_conditions = build_block_conditions(
        *[F.col(f"last_{flag}") for flag in FLAG_DEFAULTS]
    )
    current_conditions = build_block_conditions(
        *[F.coalesce(flag, f"last_{flag}") for flag in FLAG_DEFAULTS]
    )
    elapsed_micros = F.unix_micros("received_at") - F.unix_micros("previous_at")
    intervals = timeline.select(
        "zone_id",
        "is_end",
        *order_cols,
        *[
            F.when(condition, elapsed_micros).otherwise(0).alias(cause)
            for cause, condition in prev_conditions.items()
        ],
        F.when(current_conditions["blocked"], F.col("received_at")).alias("blocked_at"),
    )
    # Sort descending so that each row's running aggregates cover all later rows.
    reverse_totals = with_running_aggregates(
        intervals,
        ["zone_id"],
        [F.desc(name) for name in order_cols],
        next_blocked_at=(F.min, F.col("blocked_at")),
        **{f"{cause}_ahead": (F.sum, F.col(cause)) for cause in prev_conditions},
    )

    is_start = F.col("is_end") == 0
    return (
        reverse_totals.filter(F.col("cycle_id").isNotNull())
        .groupBy("zone_id", "cycle_id")
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("finished_at"),
            F.min(F.coalesce("blocked_at", "next_blocked_at")).alias(
                "first_blocked_at"
            ),
            *[
                (
                    F.sum(F.when(is_start, 1).otherwise(-1) * F.col(f"{cause}_ahead"))
                    / MICROS_PER_SECOND
                ).alias(f"{cause}_seconds")
                for cause in prev_conditions
            ],
        )
        .filter(F.col("blocked_seconds") > 0)
    )
