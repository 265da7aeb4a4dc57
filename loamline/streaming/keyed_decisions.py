"""Decision job with state keyed by zone, and its migration to a different partition count.

It publishes the same decisions as ``control_loop.decision_stream``. That job needs no Python on the
executors but rewrites every zone's forecast in each batch; this one updates only the zones that
have input or a window to close, which is cheaper when most zones are idle.

Spark fixes a state store's partition count on the first run. To change it, the stopped job's state
is exported as tables, and a new job is seeded from them.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from loamline.functions.events import DECISIONS_TOPIC, QUARANTINE_TOPIC
from loamline.functions.rules import INTERVAL_SECONDS, START, WINDOW_SECONDS
from loamline.operators.merging import (
    BEGINNING,
    Merged,
    Stages,
    catch_up,
    declare_reached,
    merge_position,
    start_merge,
)
from loamline.operators.ordering import lower_median
from loamline.operators.tables import (
    load_metadata,
    new_output_dir,
    path_exists,
    publish_once,
    read_or_empty,
    save_metadata,
    session_settings,
)
from loamline.operators.timers import (
    ZONE_CHANGES_SCHEMA,
    stream_closed_windows,
    forecast_rain_probability,
    forecast_versions,
    write_zone_changes,
    start_stateful_query,
    zone_states,
)
from loamline.sources.decoding import route_messages
from loamline.sources.schemas import DECISION_MESSAGES_SCHEMA, TELEMETRY_MESSAGES_SCHEMA
from loamline.streaming.control_loop import (
    decision_messages,
    extract_forecast_updates,
    decode_published_decisions,
)

HANDOVER_SCHEMA = """
    zone_id string, handover_at timestamp, carried_readings bigint, carried_moisture double,
    carried_rain int, old_decisions bigint, new_decisions bigint, new_starts bigint,
    new_moisture double
"""


def read_start_position(spark: SparkSession, checkpoint_dir: str) -> dict:
    """Return the exported resume time and next batch numbers, or the defaults for a new job."""
    default_position = {"resume_at": BEGINNING, "next_step": 0, "next_batch": 0}
    return load_metadata(spark, f"{checkpoint_dir}/origin") or default_position


def start_keyed_decisions(
    spark: SparkSession,
    message_paths: Sequence[str],
    output_dir: str,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    idle_seconds: float | None = None,
    stop_at: int | None = None,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Publish a decision for each zone and window once all sources have passed the window's end.

    A source that is idle for ``idle_seconds`` no longer blocks progress. Malformed and unknown
    messages go to the ``set_aside`` dead-letter table, and late readings to ``<topic>.late``.
    A checkpoint created by ``seed_decision_job`` resumes where the exported job stopped. To prepare
    a handover, set ``stop_at`` (epoch microseconds); messages at or after that time are skipped.
    """
    start_position = read_start_position(spark, checkpoint_dir)
    topic_dir = f"{output_dir}/{DECISIONS_TOPIC}"
    received_at = F.col("received_at")
    is_invalid = ~F.col("route").isin("READING", "FORECAST")
    # The bounds are pushed down to the Parquet scan, so the other job's messages are never decoded.
    source_filter = ~F.col("topic").eqNullSafe(QUARANTINE_TOPIC)
    if start_position["resume_at"] > BEGINNING:
        source_filter &= received_at >= F.timestamp_micros(
            F.lit(start_position["resume_at"])
        )
    if stop_at is not None:
        source_filter &= received_at < F.timestamp_micros(F.lit(stop_at))

    def read_routed_messages(path: str) -> DataFrame:
        reader = spark.readStream.schema(TELEMETRY_MESSAGES_SCHEMA).options(
            **source_options
        )
        invalid_payload = F.when(is_invalid, F.col("message_value"))
        return route_messages(reader.parquet(path).filter(source_filter)).withColumn(
            "message_value", invalid_payload
        )

    def stage_merged_batch(merged: Merged) -> None:
        merged = merged._replace(number=start_position["next_step"] + merged.number)
        write_zone_changes(
            merged,
            F.col("route") == "READING",
            lambda df: forecast_versions(extract_forecast_updates(df)),
            checkpoint_dir,
            f"{topic_dir}.late",
            window_seconds,
            interval_seconds,
        )
        dead_letters = merged.arrived.filter(is_invalid).select(
            "message_id",
            "topic",
            "message_key",
            "message_value",
            "received_at",
            "route",
        )
        publish_once(dead_letters, f"{output_dir}/set_aside", merged.number)

    def publish_batch(windows: DataFrame, batch_id: int) -> None:
        messages = decision_messages(
            windows.withColumn("rain_probability", forecast_rain_probability())
        )
        publish_once(messages, topic_dir, start_position["next_batch"] + batch_id)

    def start_decision_query() -> StreamingQuery:
        initial_state, settings = None, {}
        if "partitions" in start_position:
            initial_state = spark.read.schema(ZONE_CHANGES_SCHEMA).parquet(
                f"{checkpoint_dir}/seed"
            )
            settings = {
                "spark.sql.shuffle.partitions": str(start_position["partitions"])
            }
        with session_settings(spark, settings):
            windows = stream_closed_windows(
                spark, checkpoint_dir, window_seconds, initial_state
            )
            return start_stateful_query(windows, checkpoint_dir, publish_batch, every)

    sources = {
        f"messages-{index}": read_routed_messages(path)
        for index, path in enumerate(message_paths)
    }
    merge = partial(
        start_merge,
        sources,
        checkpoint_dir,
        stage_merged_batch,
        idle_seconds=idle_seconds,
    )
    return Stages(
        every,
        lambda: merge(run_out_seconds=window_seconds, every=every),
        start_decision_query,
    )


def decision_timer_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    finish: bool = False,
    **source_options: str | int,
) -> DataFrame:
    """Process all telemetry messages using per-zone timers and return the decoded decisions.

    The final windows stay open for the next call. They are flushed if ``finish`` is set, or if
    there is no output or checkpoint directory to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "decision_timer_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_job = partial(
        start_keyed_decisions,
        spark,
        [f"{data_dir}/telemetry_messages.parquet*"],
        output_dir,
        checkpoint_dir,
        window_seconds,
        interval_seconds,
    )
    catch_up(spark, start_job, checkpoint_dir, finish, **source_options)

    topic_df = read_or_empty(
        spark, DECISION_MESSAGES_SCHEMA, f"{output_dir}/{DECISIONS_TOPIC}"
    )
    return decode_published_decisions(topic_df)


def export_decision_job(
    spark: SparkSession, checkpoint_dir: str, export_dir: str
) -> None:
    """Export ``open_windows``, ``latest_forecasts`` and ``position`` without modifying the job.

    The job must have caught up and stopped; an interrupted job is rejected until it has been rerun
    without ``every``. The position is written last. Its ``resume_at`` is in epoch microseconds:
    every earlier message has been processed, and none at or after it.
    """
    merge_progress = merge_position(spark, checkpoint_dir)
    zones = zone_states(spark, checkpoint_dir)
    state_metadata = (
        spark.read.format("state-metadata").load(f"{checkpoint_dir}/keyed").first()
    )
    next_batch = state_metadata["maxBatchId"] + 1
    processed_until, earliest_timer = zones.agg(F.max("clock"), F.min("timer")).first()
    if (
        processed_until != merge_progress["clock"]
        or (
            earliest_timer is not None
            and 1000 * earliest_timer < merge_progress["clock"]
        )
        or path_exists(spark, f"{checkpoint_dir}/keyed/offsets/{next_batch}")
    ):
        raise ValueError(
            f"the job in {checkpoint_dir} was interrupted; let it catch up first"
        )

    pending = zones.select("zone_id", F.inline("pending"))
    event_time = F.timestamp_micros("at")
    windows = pending.filter(F.col("readings") > 0).select(
        "zone_id",
        event_time.alias("window_end"),
        "readings",
        F.col("moisture").alias("moisture_sum"),
        F.col("temperature").alias("temperature_sum"),
    )
    forecasts = pending.filter(F.col("version").isNotNull()).select(
        "zone_id",
        event_time.alias("received_at"),
        forecast_rain_probability().alias("rain_probability"),
    )
    windows.write.mode("overwrite").parquet(f"{export_dir}/open_windows")
    forecasts.write.mode("overwrite").parquet(f"{export_dir}/latest_forecasts")

    start_position = read_start_position(spark, checkpoint_dir)
    position = {
        "resume_at": merge_progress["clock"],
        "sources": sorted(merge_progress["frontiers"]),
        "next_step": start_position["next_step"] + merge_progress["steps"],
        "next_batch": start_position["next_batch"] + next_batch,
    }
    save_metadata(spark, f"{export_dir}/position", position)


def seed_decision_job(
    spark: SparkSession, export_dir: str, checkpoint_dir: str, num_partitions: int
) -> None:
    """Create a checkpoint for ``start_keyed_decisions`` to resume from, using only an export.

    The new job must use the same number of paths, window and interval as the exported job.
    """
    if path_exists(spark, f"{checkpoint_dir}/position"):
        raise ValueError(
            f"a job has already run in {checkpoint_dir}; seed a new folder"
        )
    position = load_metadata(spark, f"{export_dir}/position")
    windows = spark.read.parquet(f"{export_dir}/open_windows").select(
        "zone_id",
        F.unix_micros("window_end").alias("at"),
        "readings",
        F.col("moisture_sum").alias("moisture"),
        F.col("temperature_sum").alias("temperature"),
    )
    forecasts = spark.read.parquet(f"{export_dir}/latest_forecasts").select(
        "zone_id",
        F.unix_micros("received_at").alias("at"),
        F.lit("").alias("tie"),
        F.to_json(F.struct("rain_probability")).alias("version"),
    )
    initial_state = windows.unionByName(forecasts, allowMissingColumns=True).fillna(
        {"readings": 0}
    )
    initial_state.write.mode("overwrite").parquet(f"{checkpoint_dir}/seed")
    for source in position["sources"]:
        declare_reached(spark, checkpoint_dir, source, position["resume_at"])
    save_metadata(
        spark, f"{checkpoint_dir}/origin", position | {"partitions": num_partitions}
    )


def migrate_decision_job(
    spark: SparkSession,
    old_checkpoint_dir: str,
    export_dir: str,
    new_checkpoint_dir: str,
    num_partitions: int,
) -> None:
    """Migrate a stopped decision job to a new checkpoint with ``num_partitions`` state partitions."""
    export_decision_job(spark, old_checkpoint_dir, export_dir)
    seed_decision_job(spark, export_dir, new_checkpoint_dir, num_partitions)


def build_handover_report(
    spark: SparkSession, export_dir: str, new_checkpoint_dir: str, topic_dir: str
) -> DataFrame:
    """Report the migrated state and each job's decisions for every zone seen by either job."""
    position = load_metadata(spark, f"{export_dir}/position")
    handover_at = F.timestamp_micros(F.lit(position["resume_at"]))
    topic_df = read_or_empty(
        spark, f"{DECISION_MESSAGES_SCHEMA}, batch_id bigint", topic_dir
    )
    is_from_new_job = F.col("batch_id") >= position["next_batch"]
    report_inputs = [
        spark.read.parquet(f"{export_dir}/open_windows")
        .filter(F.col("window_end") == handover_at)
        .select("zone_id", "readings", "moisture_sum"),
        spark.read.parquet(f"{export_dir}/latest_forecasts").select(
            "zone_id", "rain_probability"
        ),
        decode_published_decisions(topic_df.filter(~is_from_new_job)).select(
            "zone_id", F.lit(1).alias("old")
        ),
        decode_published_decisions(topic_df.filter(is_from_new_job)).select(
            "zone_id", "decision", "avg_moisture"
        ),
        zone_states(spark, new_checkpoint_dir)
        .filter(F.size("pending") > 0)
        .select("zone_id"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_inputs)
        .groupBy("zone_id")
        .agg(
            handover_at.alias("handover_at"),
            F.coalesce(F.sum("readings"), F.lit(0)).alias("carried_readings"),
            (F.sum("moisture_sum") / F.sum("readings")).alias("carried_moisture"),
            F.max("rain_probability").alias("carried_rain"),
            F.count("old").alias("old_decisions"),
            F.count("decision").alias("new_decisions"),
            F.count_if(F.col("decision") == START).alias("new_starts"),
            F.avg("avg_moisture").alias("new_moisture"),
        )
    )


def decision_job_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    num_partitions: int | None = None,
    finish: bool = False,
) -> DataFrame:
    """Process all messages, repartitioning the state halfway, and return the handover report.

    The old job runs up to the minute of the median message with the session's shuffle partition
    count. The new job uses ``num_partitions``, by default 1.5 times as many. Later calls resume the
    new job, whose final windows stay open unless ``finish`` is set or neither an output nor a
    checkpoint directory is given.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "decision_job_handover")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    messages_path = f"{data_dir}/telemetry_messages.parquet"
    export_dir = f"{output_dir}/export"
    old_dir = f"{checkpoint_dir}/old"
    new_dir = f"{checkpoint_dir}/new"
    start_job = partial(start_keyed_decisions, spark, [f"{messages_path}*"], output_dir)

    if "partitions" not in read_start_position(spark, new_dir):
        # Persist the cutover time, because the old job permanently skips the later messages.
        cutover = load_metadata(spark, f"{checkpoint_dir}/plan")
        if cutover is None:
            messages = spark.read.schema(TELEMETRY_MESSAGES_SCHEMA).parquet(
                messages_path
            )
            median_minute = lower_median(
                messages, F.floor(F.unix_seconds("received_at") / SECONDS_PER_MINUTE)
            )
            if median_minute is None:
                return spark.createDataFrame([], HANDOVER_SCHEMA)
            cutover = {
                "stop_at": median_minute * SECONDS_PER_MINUTE * MICROS_PER_SECOND
            }
            save_metadata(spark, f"{checkpoint_dir}/plan", cutover)
        declare_reached(spark, old_dir, "messages-0", cutover["stop_at"])
        start_job(old_dir, **cutover).awaitTermination()
        old_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
        migrate_decision_job(
            spark,
            old_dir,
            export_dir,
            new_dir,
            num_partitions or old_count + (old_count + 1) // 2,
        )

    catch_up(spark, partial(start_job, new_dir), new_dir, finish)
    return build_handover_report(
        spark, export_dir, new_dir, f"{output_dir}/{DECISIONS_TOPIC}"
    )
