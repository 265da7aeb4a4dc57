"""Streaming irrigation control loop, from sensor requests to irrigation events.

::

    sensor requests ----> telemetry.readings.v1 --+
                                                  +--> irrigation.decisions.v1
    weather documents --> weather.forecasts.v1 ---+              |
                                                                 v
                                                       irrigation.events.v1

Each topic is a Parquet directory with a key, a JSON value and an arrival time per message, so
each stage can read the output of the upstream stage. Rejected input is written to
``topic=quarantine`` alongside the stage's output.
"""

import time
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.clock import ceil_time, format_rfc3339
from loamline.functions.events import (
    DECISIONS_TOPIC,
    FARM_PRODUCER,
    FORECAST_SOURCE,
    FORECASTS_TOPIC,
    INGESTION_PRODUCER,
    IRRIGATION_TOPIC,
    PREDICTION_PRODUCER,
    QUARANTINE_TOPIC,
    READINGS_TOPIC,
    build_decision_payload,
    build_event_envelope,
    build_reading_payload,
)
from loamline.functions.rules import (
    INTERVAL_SECONDS,
    RULE_VERSION,
    SKIP,
    START,
    WINDOW_SECONDS,
    confidence,
    decision,
    has_coordinates,
    irrigation_rejection_reason,
)
from loamline.operators.tables import (
    is_stream_finalised,
    write_changelog,
    new_output_dir,
    publish_once,
    read_or_empty,
    finalise_stream,
)
from loamline.operators.windows import (
    closing_windows,
    last_forecasts,
    open_windows,
    with_latest_forecast,
)
from loamline.sources.decoding import (
    decode_forecasts,
    decode_json,
    decode_requests,
    forecast_outlook_columns,
    route_messages,
)
from loamline.sources.schemas import (
    DECISION_FIELDS,
    DECISION_MESSAGES_SCHEMA,
    ENVELOPE_FIELDS,
    FORECAST_DOCUMENTS_SCHEMA,
    FORECAST_FIELDS,
    FORECAST_UPDATES_SCHEMA,
    IRRIGATION_FIELDS,
    READING_FIELDS,
    SENSOR_REQUESTS_SCHEMA,
    TELEMETRY_MESSAGES_SCHEMA,
    ZONES_SCHEMA,
    message_schema,
)

FORECAST_HORIZON_HOURS = 12

ROUTED_MESSAGES_SCHEMA = """
    message_id bigint, received_at timestamp, zone_id string, sensor_id string, moisture double,
    temperature double, measured_at string, rain_probability int, window_hours int,
    source_name string, topic string, message_key string, message_value string, route string
"""
TRIGGER_TOTALS_SCHEMA = (
    "zone_id string, fired_at timestamp, moisture double, readings bigint"
)


def build_ingest_messages(requests: DataFrame) -> DataFrame:
    """Build a message per sensor request, for the readings topic if valid or quarantine if not."""
    is_valid = F.col("reject_reason").isNull()
    event = build_event_envelope(
        "SoilReadingRegistered", INGESTION_PRODUCER, build_reading_payload()
    )
    return decode_requests(requests).select(
        F.col("request_id").alias("message_id"),
        F.when(is_valid, READINGS_TOPIC).otherwise(QUARANTINE_TOPIC).alias("topic"),
        F.col("sensor_id").alias("message_key"),
        F.when(is_valid, event).otherwise(F.col("body")).alias("message_value"),
        "received_at",
        "reject_reason",
    )


def start_reading_ingest(
    spark: SparkSession,
    requests_path: str,
    topics_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Publish each valid sensor request as ``SoilReadingRegistered``, and quarantine the rest."""
    requests = (
        spark.readStream.schema(SENSOR_REQUESTS_SCHEMA)
        .options(**source_options)
        .parquet(requests_path)
    )
    return (
        build_ingest_messages(requests)
        .writeStream.format("parquet")
        .partitionBy("topic")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(topics_dir)
    )


def reading_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Validate and ingest all sensor requests, and return the decoded readings topic."""
    output_dir = output_dir or new_output_dir(spark, "reading_ingest_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_reading_ingest(
        spark,
        f"{data_dir}/sensor_requests.parquet*",
        f"{output_dir}/topics",
        checkpoint_dir,
    ).awaitTermination()

    return (
        spark.read.schema(TELEMETRY_MESSAGES_SCHEMA)
        .parquet(f"{output_dir}/topics")
        .filter(F.col("topic") == READINGS_TOPIC)
        .withColumn(
            "event", F.from_json("message_value", message_schema(READING_FIELDS))
        )
        .select(
            F.col("message_id").alias("request_id"),
            "topic",
            "message_key",
            F.col("event.eventId").alias("event_id"),
            F.col("event.eventType").alias("event_type"),
            F.col("event.eventVersion").alias("event_version"),
            F.col("event.occurredAt").alias("occurred_at"),
            "event.producer",
            F.col("event.correlationId").alias("correlation_id"),
            F.col("event.payload.sensorId").alias("sensor_id"),
            F.col("event.payload.zoneId").alias("zone_id"),
            F.col("event.payload.soilMoisturePercent").alias("moisture"),
            F.col("event.payload.soilTemperatureCelsius").alias("temperature"),
            F.col("event.payload.measuredAt").alias("measured_at"),
        )
    )


def start_forecast_publishing(
    spark: SparkSession,
    documents_path: str,
    zones_path: str,
    topics_dir: str,
    checkpoint_dir: str,
    horizon_hours: int = FORECAST_HORIZON_HOURS,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Publish a forecast outlook for each valid weather document whose zone has coordinates.

    Failed fetches are quarantined with a failure reason and do not block other documents. The
    checkpoint tracks processed files, so reruns publish no duplicates. The zones table is reloaded
    for each micro-batch.
    """
    documents = (
        spark.readStream.schema(FORECAST_DOCUMENTS_SCHEMA)
        .options(**source_options)
        .parquet(documents_path)
    )

    outlook = forecast_outlook_columns(F.lit(horizon_hours))
    payload = F.struct(
        F.col("zone_id").alias("zoneId"),
        outlook["rain_probability"].alias("rainProbabilityPercent"),
        outlook["forecast_temperature"].alias("forecastTemperatureCelsius"),
        outlook["window_hours"].alias("forecastWindowHours"),
        F.lit(FORECAST_SOURCE).alias("source"),
    )
    is_valid = F.col("failure").isNull()
    event = build_event_envelope("WeatherForecastUpdated", INGESTION_PRODUCER, payload)
    messages = decode_forecasts(documents).select(
        F.col("fetch_id").alias("message_id"),
        F.col("zone_id").alias("message_key"),
        F.when(is_valid, event).otherwise(F.col("body")).alias("message_value"),
        F.col("fetched_at").alias("received_at"),
        F.col("failure").alias("reject_reason"),
    )

    def publish_forecasts(batch: DataFrame, batch_id: int) -> None:
        # Join the zones table last, after each document has been reduced to its smaller outlook.
        zones = (
            spark.read.schema(ZONES_SCHEMA)
            .parquet(zones_path)
            .filter(has_coordinates())
        )
        matched = batch.join(
            zones, F.col("message_key") == F.col("zone_id"), "left_semi"
        ).persist()
        is_rejected = F.col("reject_reason").isNotNull()
        publish_once(
            matched.filter(~is_rejected),
            f"{topics_dir}/topic={FORECASTS_TOPIC}",
            batch_id,
        )
        publish_once(
            matched.filter(is_rejected),
            f"{topics_dir}/topic={QUARANTINE_TOPIC}",
            batch_id,
        )
        matched.unpersist()

    return (
        messages.writeStream.foreachBatch(publish_forecasts)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def forecast_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    horizon_hours: int = FORECAST_HORIZON_HOURS,
) -> DataFrame:
    """Publish outlooks for all weather documents, and return the decoded forecasts topic."""
    output_dir = output_dir or new_output_dir(spark, "forecast_publish_job")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_forecast_publishing(
        spark,
        f"{data_dir}/forecast_documents.parquet*",
        f"{data_dir}/zones.parquet",
        f"{output_dir}/topics",
        checkpoint_dir,
        horizon_hours,
    ).awaitTermination()

    return (
        spark.read.schema(TELEMETRY_MESSAGES_SCHEMA)
        .parquet(f"{output_dir}/topics")
        .filter(F.col("topic") == FORECASTS_TOPIC)
        .withColumn(
            "event", F.from_json("message_value", message_schema(FORECAST_FIELDS))
        )
        .select(
            F.col("message_id").alias("fetch_id"),
            "topic",
            "message_key",
            F.col("event.eventId").alias("event_id"),
            F.col("event.eventType").alias("event_type"),
            F.col("event.eventVersion").alias("event_version"),
            "event.producer",
            F.col("event.correlationId").alias("correlation_id"),
            F.col("event.payload.zoneId").alias("zone_id"),
            F.col("event.payload.rainProbabilityPercent").alias("rain_probability"),
            F.col("event.payload.forecastTemperatureCelsius").alias(
                "forecast_temperature"
            ),
            F.col("event.payload.forecastWindowHours").alias("window_hours"),
            F.col("event.payload.source").alias("source_name"),
        )
    )


def start_message_routing(
    spark: SparkSession,
    message_paths: Sequence[str],
    routed_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Union the readings and forecasts topics, and write the stream partitioned by ``route``.

    Readings and forecasts are stored decoded. Malformed and unknown messages keep their raw key
    and value, and their route identifies the rejection reason.
    """
    topic_streams = [
        spark.readStream.schema(TELEMETRY_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(path)
        for path in message_paths
    ]
    messages = reduce(DataFrame.unionByName, topic_streams).filter(
        ~F.col("topic").eqNullSafe(QUARANTINE_TOPIC)
    )

    is_rejected = ~F.col("route").isin("READING", "FORECAST")
    routed = route_messages(messages).withColumns(
        {
            name: F.when(is_rejected, F.col(name))
            for name in ("message_key", "message_value")
        }
    )

    return (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(routed_dir)
    )


def decision_messages(windows: DataFrame) -> DataFrame:
    """Apply the threshold rule to windows with ``rain_probability``, and build their messages."""
    rain_probability = F.col("rain_probability")
    decisions = windows.withColumns(
        {
            "decision": decision("avg_moisture", rain_probability),
            "confidence": confidence("avg_moisture", rain_probability),
            "model_version": F.lit(RULE_VERSION),
        }
    )
    return wrap_decisions(decisions)


def wrap_decisions(decided: DataFrame) -> DataFrame:
    """Serialise window decisions from any model as messages for the decisions topic."""
    event = build_event_envelope(
        "IrrigationDecisionCalculated", PREDICTION_PRODUCER, build_decision_payload()
    )
    return decided.select(
        F.xxhash64("zone_id", "window_end").alias("message_id"),
        F.col("zone_id").alias("message_key"),
        event.alias("message_value"),
        F.col("window_end").alias("received_at"),
    )


def decode_published_decisions(messages: DataFrame) -> DataFrame:
    """Decode the decision messages produced by ``wrap_decisions``."""
    return messages.withColumn(
        "event", F.from_json("message_value", message_schema(DECISION_FIELDS))
    ).select(
        F.col("event.payload.zoneId").alias("zone_id"),
        F.col("event.payload.windowStart").cast("timestamp").alias("window_start"),
        F.col("event.payload.windowEnd").cast("timestamp").alias("window_end"),
        F.col("event.payload.averageSoilMoisturePercent").alias("avg_moisture"),
        F.col("event.payload.rainProbabilityPercent").alias("rain_probability"),
        "event.payload.decision",
        F.col("event.payload.confidenceScore").alias("confidence"),
        F.col("event.payload.modelVersion").alias("model_version"),
        F.col("event.correlationId").alias("correlation_id"),
    )


def extract_forecast_updates(routed: DataFrame) -> DataFrame:
    """Select the forecasts from routed messages, using the ``forecast_updates`` schema."""
    return routed.filter(F.col("route") == "FORECAST").select(
        F.col("message_id").alias("update_id"),
        "zone_id",
        "rain_probability",
        F.col("temperature").alias("forecast_temperature"),
        "window_hours",
        "source_name",
        "received_at",
    )


def start_decisions(
    spark: SparkSession,
    routed_dir: str,
    topic_dir: str,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    lateness_seconds: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Publish a decision per zone and window once the readings watermark passes the window end.

    Open windows store sums rather than raw readings, so a zone's state size is independent of its
    reading volume. Readings that miss a window end by more than ``lateness_seconds`` are written
    to ``<topic_dir>.late``. Forecasts do not advance the watermark: however far their topic lags,
    each forecast applies to the windows published after it.
    """
    routed = spark.readStream.schema(ROUTED_MESSAGES_SCHEMA).parquet(routed_dir)
    end_of_stream_marker = spark.readStream.schema("received_at timestamp").parquet(
        f"{checkpoint_dir}/seal/*.parquet"
    )

    def publish_decisions(batch: DataFrame, batch_id: int) -> None:
        forecast_updates = extract_forecast_updates(batch)
        if batch_id > 0:
            previous_forecasts = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
                f"{checkpoint_dir}/forecasts/slot={(batch_id - 1) % 2}"
            )
            forecast_updates = forecast_updates.unionByName(previous_forecasts)

        with closing_windows(
            batch.filter(~F.col("route").eqNullSafe("FORECAST")),
            batch_id,
            checkpoint_dir,
            f"{topic_dir}.late",
            window_seconds,
            interval_seconds,
            lateness_seconds,
        ) as (closed_windows, first_open_window_end):
            windows = with_latest_forecast(
                closed_windows, forecast_updates, interval_seconds
            )
            publish_once(decision_messages(windows), topic_dir, batch_id)

        # Prune state: of a zone's forecasts visible to all open windows, only the latest is needed.
        first_window_end = F.greatest(
            ceil_time("received_at", interval_seconds), first_open_window_end
        )
        last_forecasts(forecast_updates, first_window_end).write.mode(
            "overwrite"
        ).parquet(f"{checkpoint_dir}/forecasts/slot={batch_id % 2}")

    return (
        routed.filter(F.col("route").isin("READING", "FORECAST"))
        .drop("sensor_id", "measured_at", "topic", "message_key", "message_value")
        .unionByName(end_of_stream_marker, allowMissingColumns=True)
        .writeStream.foreachBatch(publish_decisions)
        .option("checkpointLocation", f"{checkpoint_dir}/windows")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def catch_up_decisions(
    spark: SparkSession,
    message_paths: Sequence[str],
    output_dir: str,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    lateness_seconds: int = 0,
    finish: bool = False,
) -> DataFrame:
    """Route available messages, publish closed windows, and return all published decisions.

    Use ``read_pending_decisions`` to inspect windows that are still open. ``finish`` publishes
    those too and finalises the checkpoint, which then rejects further input.
    """
    routed_dir = f"{output_dir}/routed"
    topic_dir = f"{output_dir}/{DECISIONS_TOPIC}"
    start_message_routing(
        spark, message_paths, routed_dir, f"{checkpoint_dir}/routing"
    ).awaitTermination()

    routed = spark.read.schema(ROUTED_MESSAGES_SCHEMA).parquet(routed_dir)
    if not is_stream_finalised(routed, checkpoint_dir) and finish:
        finalise_stream(
            routed,
            checkpoint_dir,
            timedelta(seconds=window_seconds + lateness_seconds + 1),
        )
    start_decisions(
        spark,
        routed_dir,
        topic_dir,
        checkpoint_dir,
        window_seconds,
        interval_seconds,
        lateness_seconds,
    ).awaitTermination()

    return decode_published_decisions(
        read_or_empty(spark, DECISION_MESSAGES_SCHEMA, topic_dir)
    )


def read_pending_decisions(
    spark: SparkSession,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Return a decision job's unpublished windows, each with a ``tentative_decision``."""
    windows = with_latest_forecast(
        open_windows(spark, checkpoint_dir, window_seconds, interval_seconds),
        read_or_empty(spark, FORECAST_UPDATES_SCHEMA, f"{checkpoint_dir}/forecasts"),
        interval_seconds,
    )
    return windows.select(
        "zone_id",
        "window_start",
        "window_end",
        "avg_moisture",
        "rain_probability",
        decision("avg_moisture", F.col("rain_probability")).alias("tentative_decision"),
    )


def decision_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    lateness_seconds: int = 0,
    finish: bool = False,
) -> DataFrame:
    """Compute decisions from all telemetry messages, and return the decoded decisions topic.

    Trailing windows stay open for the next call; see ``read_pending_decisions``. They are also
    published if ``finish`` is set, or if there is no ``output_dir`` or ``checkpoint_dir`` for a
    later call to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "decision_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    return catch_up_decisions(
        spark,
        [f"{data_dir}/telemetry_messages.parquet*"],
        output_dir,
        checkpoint_dir,
        window_seconds,
        interval_seconds,
        lateness_seconds,
        finish,
    )


def start_wall_clock_decisions(
    spark: SparkSession,
    messages_path: str,
    topic_dir: str,
    checkpoint_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    once: bool = False,
    **source_options: str | int,
) -> StreamingQuery:
    """Publish processing-time decisions immediately and every interval, even without new input.

    Each reading is assigned the time of the trigger that consumed it. Readings are summed per
    zone and trigger, and the totals still within the window are kept as state between
    micro-batches. Forecasts are stored in a table. With ``once``, the query stops after one
    trigger, for callers that handle their own scheduling.
    """
    messages = (
        spark.readStream.schema(TELEMETRY_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(messages_path)
    )
    # Emit one row per trigger so that a micro-batch runs even when no messages arrive.
    heartbeat = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    window_duration = timedelta(seconds=window_seconds)

    def publish_decisions(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        trigger_time = F.timestamp_micros(
            F.lit(batch.agg(F.unix_micros(F.max("fired_at"))).first()[0])
        )
        write_changelog(
            extract_forecast_updates(batch),
            f"{checkpoint_dir}/forecasts",
            batch_id,
            last_forecasts,
        )
        trigger_totals = (
            batch.filter(F.col("route") == "READING")
            .groupBy("zone_id", "fired_at")
            .agg(F.sum("moisture").alias("moisture"), F.count("*").alias("readings"))
        )
        if batch_id > 0:
            previous_totals = spark.read.schema(TRIGGER_TOTALS_SCHEMA).parquet(
                f"{checkpoint_dir}/firings/{(batch_id - 1) % 2}"
            )
            trigger_totals = trigger_totals.unionByName(
                previous_totals.filter(
                    F.col("fired_at") >= trigger_time - window_duration
                )
            )
        trigger_totals.write.mode("overwrite").parquet(
            f"{checkpoint_dir}/firings/{batch_id % 2}"
        )
        batch.unpersist()

        latest_forecasts = last_forecasts(
            spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
                f"{checkpoint_dir}/forecasts"
            )
        )
        windows = (
            spark.read.schema(TRIGGER_TOTALS_SCHEMA)
            .parquet(f"{checkpoint_dir}/firings/{batch_id % 2}")
            .groupBy("zone_id")
            .agg((F.sum("moisture") / F.sum("readings")).alias("avg_moisture"))
            .join(latest_forecasts, "zone_id", "left")
            .fillna({"rain_probability": 0})
            .withColumns(
                {
                    "window_start": trigger_time - window_duration,
                    "window_end": trigger_time,
                }
            )
        )
        publish_once(decision_messages(windows), topic_dir, batch_id)

    # In a stream, current_timestamp() is the micro-batch timestamp, which is preserved on replay.
    return (
        route_messages(messages)
        .drop("message_key", "message_value")
        .unionByName(
            heartbeat.select(F.lit("PULSE").alias("route")), allowMissingColumns=True
        )
        .withColumn("fired_at", F.current_timestamp())
        .writeStream.foreachBatch(publish_decisions)
        .option("checkpointLocation", f"{checkpoint_dir}/messages")
        .trigger(
            processingTime=None if once else f"{interval_seconds} seconds",
            availableNow=True if once else None,
        )
        .start()
    )


def decision_wall_clock_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
    interval_seconds: int = INTERVAL_SECONDS,
    max_idle_triggers: int = 1,
) -> DataFrame:
    """Publish processing-time decisions until idle, and return the decoded decisions topic.

    Triggers immediately and then every interval, stopping after ``max_idle_triggers`` consecutive
    triggers without input (not counting the initial trigger). As after an outage, the first
    trigger consumes the entire backlog, which therefore falls into one window. Intervals are
    measured from the start of the run, whereas Spark's built-in trigger aligns to multiples of
    the interval.
    """
    output_dir = output_dir or new_output_dir(spark, "decision_wall_clock_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    topic_dir = f"{output_dir}/{DECISIONS_TOPIC}"

    idle_triggers, next_trigger_at = 0, None
    while next_trigger_at is None or idle_triggers < max_idle_triggers:
        time.sleep(max(next_trigger_at - time.time(), 0) if next_trigger_at else 0)
        query = start_wall_clock_decisions(
            spark,
            f"{data_dir}/telemetry_messages.parquet*",
            topic_dir,
            checkpoint_dir,
            window_seconds,
            interval_seconds,
            once=True,
        )
        query.awaitTermination()
        progress = query.lastProgress
        had_input = progress.sources[0].numInputRows > 0
        idle_triggers = 0 if had_input or next_trigger_at is None else idle_triggers + 1
        next_trigger_at = (
            datetime.fromisoformat(progress.timestamp).timestamp() + interval_seconds
        )

    return decode_published_decisions(
        spark.read.schema(DECISION_MESSAGES_SCHEMA).parquet(topic_dir)
    )


def start_irrigation_commands(
    spark: SparkSession,
    decisions_path: str,
    zones_path: str,
    topics_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Publish a started or rejected event for each start decision in a known zone.

    Each event carries the decision's correlation ID. A zone that is already irrigating starts
    again. Skip decisions and unknown zones produce no event, and malformed messages are
    quarantined. The zones table is reloaded for each micro-batch, so a flag set during a run
    applies to the next decision.
    """
    messages = (
        spark.readStream.schema(DECISION_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(decisions_path)
    )

    is_malformed = (
        ~F.col("is_object") | F.col("has_wrong_type") | F.col("has_null_number")
    )
    requests = (
        decode_json(messages, "message_value", ENVELOPE_FIELDS, DECISION_FIELDS)
        .withColumn("malformed", is_malformed)
        .filter(F.col("malformed") | (F.col("decision") == START))
        .withColumn("message_value", F.when(F.col("malformed"), F.col("message_value")))
        .select(*messages.columns, "malformed", "zoneId", "correlationId")
    )

    now = format_rfc3339(F.current_timestamp())
    correlation_id = F.coalesce("correlationId", F.lit(""))
    started_payload = F.struct(
        "zoneId", F.uuid().alias("cycleId"), now.alias("startedAt")
    )
    rejected_payload = F.struct(
        "zoneId", irrigation_rejection_reason().alias("reason"), now.alias("rejectedAt")
    )
    event = F.when(
        irrigation_rejection_reason().isNull(),
        build_event_envelope(
            "IrrigationStarted", FARM_PRODUCER, started_payload, correlation_id
        ),
    ).otherwise(
        build_event_envelope(
            "IrrigationRejected", FARM_PRODUCER, rejected_payload, correlation_id
        )
    )

    def publish_irrigation_events(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        zones = spark.read.schema(ZONES_SCHEMA).parquet(zones_path)
        # No broadcast hint, since the zones table grows with the farm. Spark auto-broadcasts it
        # while it is small; beyond that, AQE splits the hot zone's skewed partition.
        irrigation_events = (
            batch.filter(~F.col("malformed"))
            .join(zones, F.col("zoneId") == F.col("zone_id"))
            .select(
                "message_id",
                F.col("zone_id").alias("message_key"),
                event.alias("message_value"),
                "received_at",
            )
        )
        malformed_messages = batch.filter(F.col("malformed")).select(messages.columns)
        publish_once(
            irrigation_events, f"{topics_dir}/topic={IRRIGATION_TOPIC}", batch_id
        )
        publish_once(
            malformed_messages, f"{topics_dir}/topic={QUARANTINE_TOPIC}", batch_id
        )
        batch.unpersist()

    return (
        requests.writeStream.foreachBatch(publish_irrigation_events)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def irrigation_command_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Process all decision messages, and return the decoded irrigation topic."""
    output_dir = output_dir or new_output_dir(spark, "irrigation_command_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_irrigation_commands(
        spark,
        f"{data_dir}/decision_messages.parquet*",
        f"{data_dir}/zones.parquet",
        f"{output_dir}/topics",
        checkpoint_dir,
    ).awaitTermination()

    acted_at = F.coalesce("event.payload.startedAt", "event.payload.rejectedAt")
    return (
        spark.read.schema(TELEMETRY_MESSAGES_SCHEMA)
        .parquet(f"{output_dir}/topics")
        .filter(F.col("topic") == IRRIGATION_TOPIC)
        .withColumn(
            "event", F.from_json("message_value", message_schema(IRRIGATION_FIELDS))
        )
        .select(
            "message_id",
            "topic",
            "event.producer",
            F.col("event.eventType").alias("event_type"),
            F.col("event.payload.zoneId").alias("zone_id"),
            F.col("event.correlationId").alias("correlation_id"),
            F.col("event.payload.cycleId").alias("cycle_id"),
            "event.payload.reason",
            acted_at.cast("timestamp").alias("acted_at"),
        )
    )


def sensor_to_irrigation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    lateness_seconds: int = 0,
    finish: bool = False,
) -> DataFrame:
    """Run all four stages end to end, and return each decision with its outcome.

    Each stage has its own checkpoint, so a rerun resumes where the previous run stopped. Trailing
    windows stay open for the next run: they do not trigger irrigation and are not returned, but
    ``read_pending_decisions`` can read them from ``<checkpoint_dir>/prediction``. They are also
    published and processed if ``finish`` is set, or if there is no ``output_dir`` or
    ``checkpoint_dir`` for a later run to resume from.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "sensor_to_irrigation_job")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    zones_path = f"{data_dir}/zones.parquet"
    ingest_dir = f"{output_dir}/ingest"
    weather_dir = f"{output_dir}/weather"
    prediction_dir = f"{output_dir}/prediction"
    farm_dir = f"{output_dir}/farm"

    ingest_query = start_reading_ingest(
        spark,
        f"{data_dir}/sensor_requests.parquet*",
        ingest_dir,
        f"{checkpoint_dir}/ingest",
    )
    forecast_query = start_forecast_publishing(
        spark,
        f"{data_dir}/forecast_documents.parquet*",
        zones_path,
        weather_dir,
        f"{checkpoint_dir}/weather",
    )
    ingest_query.awaitTermination()
    forecast_query.awaitTermination()
    decisions = catch_up_decisions(
        spark,
        [ingest_dir, f"{weather_dir}/topic={FORECASTS_TOPIC}/batch_id=*"],
        prediction_dir,
        f"{checkpoint_dir}/prediction",
        lateness_seconds=lateness_seconds,
        finish=finish,
    )
    start_irrigation_commands(
        spark,
        f"{prediction_dir}/{DECISIONS_TOPIC}/batch_id=*",
        zones_path,
        farm_dir,
        f"{checkpoint_dir}/farm",
    ).awaitTermination()

    irrigation_events = read_or_empty(
        spark, DECISION_MESSAGES_SCHEMA, f"{farm_dir}/topic={IRRIGATION_TOPIC}"
    )
    command_results = irrigation_events.withColumn(
        "event", F.from_json("message_value", message_schema(IRRIGATION_FIELDS))
    ).select(
        F.col("event.correlationId").alias("correlation_id"),
        F.coalesce("event.payload.reason", F.lit("STARTED")).alias("answer"),
    )
    outcome = F.when(F.col("decision") == SKIP, "NONE").otherwise(
        F.coalesce("answer", F.lit("UNKNOWN_ZONE"))
    )
    return decisions.join(command_results, "correlation_id", "left").select(
        "zone_id",
        "window_end",
        "avg_moisture",
        "rain_probability",
        "decision",
        "confidence",
        outcome.alias("outcome"),
    )
