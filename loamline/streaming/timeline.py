"""Merge each zone's events into a single feed that stays ordered even when a topic lags."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators.merging import Merged, Stages, catch_up, start_merge
from loamline.operators.ordering import with_running_aggregates
from loamline.operators.tables import new_output_dir, publish_once, read_or_empty
from loamline.operators.timers import start_stateful_query
from loamline.sources.decoding import decode_json
from loamline.sources.schemas import (
    DECISION_MESSAGES_SCHEMA,
    TELEMETRY_MESSAGES_SCHEMA,
    ZONE_STATUS_UPDATES_SCHEMA,
)

# Tie-break order for equal timestamps: zone status, then readings, then the resulting decision.
SOURCE_ORDER = ["zone_status_updates", "telemetry_messages", "decision_messages"]

TIMELINE_ENTRIES_SCHEMA = """
    source_table string, row_id bigint, message_key string, message_value string,
    received_at timestamp
"""


def messages_to_entries(messages: DataFrame) -> DataFrame:
    """Convert topic messages to timeline entries keyed by the payload's zone id (null if absent)."""
    return decode_json(messages, "message_value", {}, {"zoneId": "string"}).select(
        F.col("message_id").alias("row_id"),
        F.col("zoneId").alias("message_key"),
        "message_value",
        "received_at",
    )


def statuses_to_entries(statuses: DataFrame) -> DataFrame:
    """Convert status updates to timeline entries, with their flags encoded as JSON."""
    return statuses.select(
        F.col("status_id").alias("row_id"),
        F.col("zone_id").alias("message_key"),
        F.to_json(F.struct("is_under_maintenance", "has_sufficient_volume")).alias(
            "message_value"
        ),
        "received_at",
    )


def assign_sequence_numbers(batch_df: DataFrame, work_dir: str) -> DataFrame:
    """Assign ``entry_no`` to new entries by counting down from their zone's total.

    ``batch_df`` holds both the entries and one row per zone with the updated ``total``.
    """
    source_rank = F.array_position(F.lit(SOURCE_ORDER), F.col("source_table"))
    newest_first = [
        F.desc_nulls_first("received_at"),
        source_rank.desc(),
        F.desc("row_id"),
    ]
    step = F.coalesce("total", F.lit(-1))
    numbered = with_running_aggregates(
        batch_df, ["message_key"], newest_first, work_dir, entry_no=(F.sum, step)
    )
    return numbered.filter(F.col("total").isNull()).drop("total")


def start_zone_timeline(
    spark: SparkSession,
    statuses_path: str,
    telemetry_path: str,
    decisions_path: str,
    output_dir: str,
    checkpoint_dir: str,
    idle_seconds: float | None = None,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Publish statuses, telemetry and decisions to ``feed``, keyed by zone with sequence numbers.

    An entry is buffered until every source has advanced past its timestamp, so its sequence number
    never changes. With ``idle_seconds``, a source that is idle for that long stops holding back the
    watermark, and any rows it later delivers behind the watermark go to ``set_aside`` as ``LATE``.
    Rows without a zone id go there as ``NO_ZONE``. ``merging.source_frontiers`` reports each
    source's progress.

    Per-zone counts are kept in the state store, and hot zones are numbered in slices to limit skew.
    """

    def read_stream(schema: str, path: str) -> DataFrame:
        return spark.readStream.schema(schema).options(**source_options).parquet(path)

    streams = [
        statuses_to_entries(read_stream(ZONE_STATUS_UPDATES_SCHEMA, statuses_path)),
        messages_to_entries(read_stream(TELEMETRY_MESSAGES_SCHEMA, telemetry_path)),
        messages_to_entries(read_stream(DECISION_MESSAGES_SCHEMA, decisions_path)),
    ]
    has_zone = (F.col("message_key") != "").eqNullSafe(True)
    settled_dir = f"{checkpoint_dir}/settled"

    def route_entries(merged: Merged) -> None:
        def to_output_schema(df: DataFrame) -> DataFrame:
            return df.withColumnRenamed("source", "source_table").drop("due")

        # Only statuses need deduplication, and a duplicate is settled in the same batch as its original.
        entries = merged.settled.filter(has_zone)
        is_status = F.col("source") == SOURCE_ORDER[0]
        entries = (
            entries.filter(is_status).distinct().unionByName(entries.filter(~is_status))
        )
        publish_once(to_output_schema(entries), settled_dir, merged.number)
        missing_zone = merged.arrived.filter(~has_zone).withColumn(
            "cause", F.lit("NO_ZONE")
        )
        late = merged.late.filter(has_zone).withColumn("cause", F.lit("LATE"))
        publish_once(
            to_output_schema(missing_zone.unionByName(late)),
            f"{output_dir}/set_aside",
            merged.number,
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = assign_sequence_numbers(
            batch_df.persist(), f"{checkpoint_dir}/scratch"
        )
        publish_once(numbered, f"{output_dir}/feed", batch_id)
        batch_df.unpersist()

    entries = spark.readStream.schema(TIMELINE_ENTRIES_SCHEMA).parquet(
        f"{settled_dir}/batch_id=*"
    )
    totals = entries.groupBy("message_key").agg(F.count("*").alias("total"))
    entries_and_totals = entries.unionByName(totals, allowMissingColumns=True)
    merge = partial(
        start_merge, dict(zip(SOURCE_ORDER, streams)), checkpoint_dir, route_entries
    )
    return Stages(
        every,
        lambda: merge(idle_seconds=idle_seconds, every=every),
        lambda: start_stateful_query(
            entries_and_totals, checkpoint_dir, publish_batch, every
        ),
    )


def zone_timeline_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    idle_seconds: float | None = None,
    finish: bool = False,
    **source_options: str | int,
) -> DataFrame:
    """Merge all statuses, telemetry and decisions into a feed per zone, and return its entries.

    Entries ahead of the slowest source are buffered until the next call. They are flushed if
    ``finish`` is set, or if no output or checkpoint directory is given to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "zone_timeline_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    paths = [f"{data_dir}/{table_name}.parquet*" for table_name in SOURCE_ORDER]
    start_stages = partial(
        start_zone_timeline, spark, *paths, output_dir, checkpoint_dir, idle_seconds
    )
    catch_up(spark, start_stages, checkpoint_dir, finish, **source_options)

    return read_or_empty(
        spark, f"{TIMELINE_ENTRIES_SCHEMA}, entry_no bigint", f"{output_dir}/feed"
    ).select(
        "source_table",
        "row_id",
        F.col("message_key").alias("zone_id"),
        "received_at",
        "entry_no",
    )
