"""Streaming monitoring: moisture alerts, zone averages, silent sensors and ingestion metrics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.clock import (
    floor_time,
    format_rfc3339,
    seconds_between,
    utc_date,
)
from loamline.functions.events import ALERTS_TOPIC, FARM_PRODUCER, build_event_envelope
from loamline.functions.rules import (
    INTERVAL_SECONDS,
    MEAN_DECIMALS,
    WINDOW_SECONDS,
    is_valid_limits,
    is_valid_reading,
)
from loamline.operators.merging import Merged, Stages, catch_up, start_merge
from loamline.operators.tables import (
    is_stream_finalised,
    new_output_dir,
    publish_once,
    read_or_empty,
    read_affected_partitions,
    finalise_stream,
)
from loamline.operators.timers import (
    stream_closed_windows,
    write_zone_changes,
    start_stateful_query,
)
from loamline.sources.decoding import decode_requests
from loamline.sources.schemas import (
    ALERT_FIELDS,
    SENSOR_REQUESTS_SCHEMA,
    SOIL_READINGS_SCHEMA,
    ZONE_EVENTS_SCHEMA,
    message_schema,
)

# A reading is timely if it arrives at most ten minutes after it was measured. Its arrival time
# may also precede its measurement time by up to a minute, to allow for sensor clock skew.
MAX_DELAY_SECONDS = 600
MAX_CLOCK_LEAD_SECONDS = 60

ZONE_WINDOWS_SCHEMA = """
    zone_id string, window_start timestamp, window_end timestamp, readings bigint, sensors bigint,
    avg_moisture double, avg_temperature double
"""
SILENCES_SCHEMA = """
    sensor_id string, silent_since timestamp, zone_id string, resumed_at timestamp,
    silent_seconds bigint
"""
INGEST_METRICS_SCHEMA = """
    minute_start timestamp, outcome string, requests bigint, avg_latency_seconds double,
    max_latency_seconds double
"""


def extract_limit_versions(zone_events: DataFrame) -> DataFrame:
    """Convert zone events with valid moisture limits to version rows for ``write_zone_changes``."""
    return zone_events.filter(
        is_valid_limits() & (F.col("payload.zone_id") != "")
    ).select(
        "payload.zone_id",
        F.unix_micros("occurred_at").alias("at"),
        F.col("event_id").alias("tie"),
        F.to_json(F.struct("payload.min_moisture", "payload.max_moisture")).alias(
            "version"
        ),
    )


def breached_limit(mean_col: str, version_col: str) -> Column:
    """Return the ``side`` and ``threshold`` of the limit the mean moisture breaches, or null."""
    limits = F.from_json(version_col, "min_moisture double, max_moisture double")
    moisture = F.round(mean_col, MEAN_DECIMALS)

    def build_breach(side: str, limit_field: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"), limits[limit_field].alias("threshold")
        )

    return F.when(
        moisture < limits["min_moisture"], build_breach("LOW", "min_moisture")
    ).when(moisture > limits["max_moisture"], build_breach("HIGH", "max_moisture"))


def build_breach_alerts(windows: DataFrame) -> DataFrame:
    """Build an alert for each ``stream_closed_windows`` row that starts a zone limit breach."""
    previous_minute = F.col("window_end") - timedelta(seconds=INTERVAL_SECONDS)
    previous_side = F.when(
        F.col("previous_end") == previous_minute,
        breached_limit("previous_moisture", "previous_version")["side"],
    )
    breach = breached_limit("avg_moisture", "version")
    payload = F.struct(
        F.col("zone_id").alias("zoneId"),
        F.lit("SOIL_MOISTURE").alias("metric"),
        F.col("avg_moisture").alias("observedValue"),
        breach["threshold"].alias("thresholdValue"),
        format_rfc3339("window_end").alias("breachedSince"),
    )
    return windows.filter(
        breach.isNotNull() & ~breach["side"].eqNullSafe(previous_side)
    ).select(
        F.xxhash64("zone_id", "window_end").alias("message_id"),
        F.col("zone_id").alias("message_key"),
        build_event_envelope("SlaBreached", FARM_PRODUCER, payload).alias(
            "message_value"
        ),
        F.col("window_end").alias("received_at"),
    )


def start_sla_alerts(
    spark: SparkSession,
    readings_path: str,
    zone_events_path: str,
    topic_dir: str,
    checkpoint_dir: str,
    lateness_seconds: int = 0,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Publish ``SlaBreached`` at the first minute of each continuous breach of a zone's limits.

    Zone events are read once, in any order, and the job does not wait for them. Each zone's limits,
    open windows and last closed window are kept in the state store, so a breach spanning a restart
    alerts only once. Readings that are more than ``lateness_seconds`` late for a window are written
    to ``<topic_dir>.late``.
    """
    readings = (
        spark.readStream.schema(SOIL_READINGS_SCHEMA)
        .options(**source_options)
        .parquet(readings_path)
    )
    zone_events = spark.readStream.schema(ZONE_EVENTS_SCHEMA).parquet(zone_events_path)
    is_reading = F.col("source") == "readings"

    def filter_limit_versions(df: DataFrame) -> DataFrame:
        return df.filter(~is_reading)

    def write_changes(merged: Merged) -> None:
        write_zone_changes(
            merged,
            is_reading,
            filter_limit_versions,
            checkpoint_dir,
            f"{topic_dir}.late",
        )

    def publish_alerts(windows: DataFrame, batch_id: int) -> None:
        publish_once(build_breach_alerts(windows), topic_dir, batch_id)

    sources = {
        "readings": readings.filter(is_valid_reading()),
        "limits": extract_limit_versions(zone_events).withColumn(
            "received_at", F.timestamp_micros("at")
        ),
    }
    start_merge_stage = partial(
        start_merge,
        sources,
        checkpoint_dir,
        write_changes,
        passive=["limits"],
        every=every,
    )
    return Stages(
        every,
        lambda: start_merge_stage(
            lateness_seconds=lateness_seconds, run_out_seconds=WINDOW_SECONDS
        ),
        lambda: start_stateful_query(
            stream_closed_windows(spark, checkpoint_dir),
            checkpoint_dir,
            publish_alerts,
            every,
        ),
    )


def sla_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    lateness_seconds: int = 0,
    finish: bool = False,
) -> DataFrame:
    """Check all available readings for breaches and return the decoded alerts topic.

    The last windows stay open for the next call. If ``finish`` is set, or no output or checkpoint
    directory is given, they are evaluated too and the checkpoint rejects further input.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "sla_alert_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    readings_path = f"{data_dir}/soil_readings.parquet"
    topic_dir = f"{output_dir}/{ALERTS_TOPIC}"
    paths = [
        f"{readings_path}*",
        f"{data_dir}/zone_events.parquet*",
        topic_dir,
        checkpoint_dir,
    ]

    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(readings_path)
    if not is_stream_finalised(readings, checkpoint_dir) and finish:
        finalise_stream(readings, checkpoint_dir, timedelta(seconds=WINDOW_SECONDS))
    start_job = partial(start_sla_alerts, spark, *paths, lateness_seconds)
    catch_up(spark, start_job, checkpoint_dir, finish)

    messages = read_or_empty(spark, "message_value string", topic_dir)
    alert = F.from_json("message_value", message_schema(ALERT_FIELDS)).payload
    is_low = F.round("observedValue", MEAN_DECIMALS) < F.col("thresholdValue")
    return (
        messages.select(alert.alias("alert"))
        .select("alert.*")
        .select(
            F.col("zoneId").alias("zone_id"),
            F.col("breachedSince").cast("timestamp").alias("breached_since"),
            "metric",
            F.when(is_low, "LOW").otherwise("HIGH").alias("side"),
            F.col("observedValue").alias("observed_value"),
            F.col("thresholdValue").alias("threshold_value"),
        )
    )


def is_timely() -> Column:
    """Check whether a reading arrived within the allowed delay and clock skew."""
    return seconds_between("measured_at", "received_at").between(
        -MAX_CLOCK_LEAD_SECONDS, MAX_DELAY_SECONDS
    )


def aggregate_tumbling_windows(timely_readings: DataFrame) -> DataFrame:
    """Compute five-minute zone averages by event time for a batch or streaming DataFrame."""
    # Aggregate per sensor first to get an exact distinct sensor count without a set per zone.
    sensor_totals = timely_readings.groupBy(
        "zone_id", "sensor_id", F.window("measured_at", f"{WINDOW_SECONDS} seconds")
    ).agg(
        F.count("moisture").alias("readings"),
        F.sum("moisture").alias("moisture"),
        F.sum("temperature").alias("temperature"),
    )
    return (
        sensor_totals.groupBy("zone_id", "window")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("sensors"),
            F.sum("moisture").alias("moisture"),
            F.sum("temperature").alias("temperature"),
        )
        .filter(F.col("readings") > 0)
        .select(
            "zone_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "readings",
            "sensors",
            (F.col("moisture") / F.col("readings")).alias("avg_moisture"),
            (F.col("temperature") / F.col("readings")).alias("avg_temperature"),
        )
    )


def start_tumbling_windows(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> list[StreamingQuery]:
    """Append five-minute zone averages by event time (``measured_at``) to ``windows``.

    Valid readings that fail ``is_timely`` are routed to ``untimely`` before watermarking. Otherwise
    one sensor clock set a year ahead would advance the watermark past all other readings. The
    remaining readings are out of order by at most the maximum delay plus the maximum clock lead.
    """
    readings = (
        spark.readStream.schema(SOIL_READINGS_SCHEMA)
        .options(**source_options)
        .parquet(readings_path)
    )
    end_marker = spark.readStream.schema("received_at timestamp").parquet(
        f"{checkpoint_dir}/seal/*.parquet"
    )

    valid_readings = readings.filter(is_valid_reading())
    windows = aggregate_tumbling_windows(
        valid_readings.filter(is_timely())
        .unionByName(
            end_marker.withColumnRenamed("received_at", "measured_at"),
            allowMissingColumns=True,
        )
        .withWatermark(
            "measured_at", f"{MAX_DELAY_SECONDS + MAX_CLOCK_LEAD_SECONDS} seconds"
        )
    )

    return [
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(f"{output_dir}/{name}")
        for name, df in [
            ("windows", windows),
            ("untimely", valid_readings.filter(~is_timely())),
        ]
    ]


def tumbling_window_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Average all timely readings in five-minute windows and return the written windows.

    The last windows stay open for the next call (see ``get_open_tumbling_windows``). They are
    flushed if ``finish`` is set, or if no output or checkpoint directory is given.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "tumbling_window_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    readings_path = f"{data_dir}/soil_readings.parquet"

    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(readings_path)
    if not is_stream_finalised(readings, checkpoint_dir) and finish:
        # The last window can end up to the maximum clock lead plus one window after the last
        # arrival, and the watermark lags the latest event by the maximum delay plus clock lead.
        flush_seconds = (
            WINDOW_SECONDS + MAX_DELAY_SECONDS + 2 * MAX_CLOCK_LEAD_SECONDS + 1
        )
        finalise_stream(readings, checkpoint_dir, timedelta(seconds=flush_seconds))
    for query in start_tumbling_windows(
        spark, f"{readings_path}*", output_dir, checkpoint_dir
    ):
        query.awaitTermination()

    return spark.read.schema(ZONE_WINDOWS_SCHEMA).parquet(f"{output_dir}/windows")


def get_open_tumbling_windows(
    spark: SparkSession, readings_path: str, output_dir: str
) -> DataFrame:
    """Return the current aggregates for five-minute windows that have not been written yet."""
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(readings_path)
    written_windows = read_or_empty(spark, ZONE_WINDOWS_SCHEMA, f"{output_dir}/windows")
    pending = readings.filter(is_valid_reading() & is_timely())
    max_window_end = written_windows.agg(F.unix_micros(F.max("window_end"))).first()[0]
    if max_window_end is not None:
        pending = pending.filter(
            F.col("measured_at") >= F.timestamp_micros(F.lit(max_window_end))
        )
    return aggregate_tumbling_windows(pending)


def start_sensor_silences(
    spark: SparkSession,
    readings_path: str,
    table_path: str,
    checkpoint_dir: str,
    silence_seconds: int = WINDOW_SECONDS,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Record gaps longer than ``silence_seconds`` in each sensor's valid readings.

    Closed gaps are appended per batch. Open gaps, measured against the latest reading from any
    sensor, overwrite the ``part=open`` partition. Each sensor's last reading is saved as state
    for the next batch.
    """
    readings = (
        spark.readStream.schema(SOIL_READINGS_SCHEMA)
        .options(**source_options)
        .parquet(readings_path)
    )
    columns = ["sensor_id", "received_at", "reading_id", "zone_id"]

    def write_gaps(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            previous_readings = spark.read.schema(batch.schema).parquet(
                f"{checkpoint_dir}/last_readings/{(batch_id - 1) % 2}"
            )
            batch = batch.unionByName(previous_readings)

        # A gap longer than silence_seconds cannot fit within a time bucket of that length, so only
        # each bucket's first and last reading are needed, regardless of the sensor's volume.
        sensor_window = Window.partitionBy("sensor_id").orderBy("block")
        buckets = (
            batch.groupBy(
                "sensor_id", floor_time("received_at", silence_seconds).alias("block")
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max(F.struct("received_at", "reading_id", "zone_id")).alias("last"),
            )
            .select(
                "sensor_id",
                "last.*",
                F.lead("first_at").over(sensor_window).alias("resumed_at"),
            )
            .withColumn("pause", seconds_between("received_at", "resumed_at"))
            .filter(F.col("resumed_at").isNull() | (F.col("pause") > silence_seconds))
            .persist()
        )
        gaps = buckets.select(
            "sensor_id",
            F.col("received_at").alias("silent_since"),
            "zone_id",
            "resumed_at",
            F.floor("pause").alias("silent_seconds"),
        )
        is_last = F.col("resumed_at").isNull()
        max_received_at = F.timestamp_micros(
            F.lit(buckets.agg(F.max(F.unix_micros("received_at"))).first()[0])
        )
        is_open_gap = is_last & (
            seconds_between("silent_since", max_received_at) > silence_seconds
        )

        gaps.filter(~is_last).write.mode("overwrite").parquet(
            f"{table_path}/part={batch_id}"
        )
        gaps.filter(is_open_gap).write.mode("overwrite").parquet(
            f"{table_path}/part=open"
        )
        buckets.filter(is_last).select(*columns).write.mode("overwrite").parquet(
            f"{checkpoint_dir}/last_readings/{batch_id % 2}"
        )
        buckets.unpersist()

    return (
        readings.filter(is_valid_reading())
        .select(*columns)
        .writeStream.foreachBatch(write_gaps)
        .option("checkpointLocation", f"{checkpoint_dir}/readings")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def sensor_silence_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Update and return the ``silences`` table of sensor reporting gaps, including open ones."""
    output_dir = output_dir or new_output_dir(spark, "sensor_silence_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    table_path = f"{output_dir}/silences"
    start_sensor_silences(
        spark, f"{data_dir}/soil_readings.parquet*", table_path, checkpoint_dir
    ).awaitTermination()

    return spark.read.schema(SILENCES_SCHEMA).parquet(table_path).drop("part")


def start_ingest_metrics(
    spark: SparkSession,
    requests_path: str,
    table_path: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Upsert ingestion request counts per minute and outcome, with latency for accepted requests.

    The query runs in update mode, so partial results for the current minute are visible. State
    grows by only a few rows per minute, so no watermark is needed and late files are always counted.
    """
    requests = (
        spark.readStream.schema(SENSOR_REQUESTS_SCHEMA)
        .options(**source_options)
        .parquet(requests_path)
    )

    latency = F.when(
        F.col("reject_reason").isNull(), seconds_between("measured_at", "received_at")
    )
    metrics = (
        decode_requests(requests)
        .withColumns(
            {
                "outcome": F.coalesce("reject_reason", F.lit("ACCEPTED")),
                "latency": latency,
            }
        )
        .groupBy(F.window("received_at", "1 minute"), "outcome")
        .agg(
            F.count("*").alias("requests"),
            F.avg("latency").alias("avg_latency_seconds"),
            F.max("latency").alias("max_latency_seconds"),
        )
        .withColumns(
            {
                "minute_start": F.col("window.start"),
                "metrics_date": utc_date("window.start"),
            }
        )
        .drop("window")
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        changes.persist()
        (
            read_affected_partitions(table_path, changes, "metrics_date")
            .join(changes, ["minute_start", "outcome"], "left_anti")
            .unionByName(changes)
            .repartition("metrics_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("metrics_date")
            .parquet(table_path)
        )
        changes.unpersist()

    return (
        metrics.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def ingest_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Update and return the ingestion metrics."""
    output_dir = output_dir or new_output_dir(spark, "ingest_metrics_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    table_path = f"{output_dir}/ingest_metrics"
    start_ingest_metrics(
        spark, f"{data_dir}/sensor_requests.parquet*", table_path, checkpoint_dir
    ).awaitTermination()

    return (
        spark.read.schema(INGEST_METRICS_SCHEMA)
        .parquet(table_path)
        .drop("metrics_date")
    )
