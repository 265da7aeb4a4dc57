"""Decode the control loop's topics into the tables that all reports read.

The tables are written as ``<table>.parquet`` directories, so their parent directory can be passed
to any report as its ``data_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.clock import parse_rfc3339
from loamline.functions.events import FORECASTS_TOPIC, IRRIGATION_TOPIC
from loamline.operators.tables import new_output_dir
from loamline.plans.decisions import zone_window_avg
from loamline.sources.decoding import decode_json, has_required_fields
from loamline.sources.schemas import (
    DECISION_MESSAGES_SCHEMA,
    ENVELOPE_FIELDS,
    FORECAST_UPDATES_SCHEMA,
    IRRIGATION_EVENTS_SCHEMA,
    IRRIGATION_FIELDS,
    SOIL_READINGS_SCHEMA,
    ZONES_SCHEMA,
)
from loamline.streaming.control_loop import (
    ROUTED_MESSAGES_SCHEMA,
    extract_forecast_updates,
    sensor_to_irrigation_job,
    start_message_routing,
)
from loamline.streaming.live_tables import cycle_ledger_merge, zone_state_stream


def start_telemetry_tables(
    spark: SparkSession,
    routed_dir: str,
    tables_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append the output of ``start_message_routing`` to ``soil_readings`` and ``forecast_updates``.

    Each row uses its message id as its id. Values are not validated, and redeliveries are not
    deduplicated.
    """
    routed = spark.readStream.schema(ROUTED_MESSAGES_SCHEMA).parquet(routed_dir)

    readings = routed.filter(F.col("route") == "READING").select(
        F.col("message_id").alias("reading_id"),
        "sensor_id",
        "zone_id",
        "moisture",
        "temperature",
        parse_rfc3339(F.col("measured_at")).alias("measured_at"),
        "received_at",
    )
    tables = {
        "soil_readings": readings,
        "forecast_updates": extract_forecast_updates(routed),
    }

    return [
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/{table_name}")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(f"{tables_dir}/{table_name}.parquet")
        for table_name, df in tables.items()
    ]


def catch_up_telemetry_tables(
    spark: SparkSession,
    message_paths: Sequence[str],
    tables_dir: str,
    checkpoint_dir: str,
) -> None:
    """Decode all available messages into the telemetry tables and wait for completion.

    Messages that are neither readings nor forecasts remain intact in ``routed``, with their cause.
    """
    routed_dir = f"{tables_dir}/routed"
    start_message_routing(
        spark, message_paths, routed_dir, f"{checkpoint_dir}/routing"
    ).awaitTermination()
    for query in start_telemetry_tables(spark, routed_dir, tables_dir, checkpoint_dir):
        query.awaitTermination()


def telemetry_tables_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Load the reading and forecast tables from the telemetry topics and return their union."""
    output_dir = output_dir or new_output_dir(spark, "telemetry_tables_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    catch_up_telemetry_tables(
        spark, [f"{data_dir}/telemetry_messages.parquet*"], output_dir, checkpoint_dir
    )

    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{output_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{output_dir}/forecast_updates.parquet"
    )
    return readings.select(
        F.lit("soil_readings").alias("table_name"),
        F.col("reading_id").alias("row_id"),
        "received_at",
        "zone_id",
        "sensor_id",
        "moisture",
        "temperature",
        "measured_at",
    ).unionByName(
        updates.withColumnRenamed("update_id", "row_id").withColumn(
            "table_name", F.lit("forecast_updates")
        ),
        allowMissingColumns=True,
    )


def start_irrigation_table(
    spark: SparkSession,
    topic_path: str,
    tables_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> list[StreamingQuery]:
    """Append the irrigation topic's started, rejected and finished events to ``irrigation_events``.

    Messages with an incomplete envelope, no valid ``occurredAt`` or wrongly typed fields are
    written unchanged to the dead-letter table ``undecodable_events``.
    """
    messages = (
        spark.readStream.schema(DECISION_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(topic_path)
    )

    occurred_at = parse_rfc3339(F.col("occurredAt"))
    event = F.struct(
        F.col("eventId").alias("event_id"),
        F.col("eventType").alias("event_type"),
        F.col("eventVersion").alias("event_version"),
        occurred_at.alias("occurred_at"),
        "producer",
        F.col("correlationId").alias("correlation_id"),
        F.struct(
            F.col("zoneId").alias("zone_id"),
            F.col("cycleId").alias("cycle_id"),
            parse_rfc3339(F.col("startedAt")).alias("started_at"),
            parse_rfc3339(F.col("finishedAt")).alias("finished_at"),
            F.col("durationSeconds").alias("duration_seconds"),
            "reason",
            parse_rfc3339(F.col("rejectedAt")).alias("rejected_at"),
        ).alias("payload"),
    )
    is_valid = (
        has_required_fields(ENVELOPE_FIELDS)
        & ~F.col("has_wrong_type")
        & occurred_at.isNotNull()
    )
    # As in the decoders, explode prevents the filters below from being pushed down into the parse.
    decoded = decode_json(
        messages, "message_value", ENVELOPE_FIELDS, IRRIGATION_FIELDS
    ).select(
        *messages.columns, F.explode(F.array(F.when(is_valid, event))).alias("event")
    )
    tables = {
        "irrigation_events": decoded.filter(F.col("event").isNotNull()).select(
            "event.*"
        ),
        "undecodable_events": decoded.filter(F.col("event").isNull()).select(
            messages.columns
        ),
    }

    return [
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/{table_name}")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(f"{tables_dir}/{table_name}.parquet")
        for table_name, df in tables.items()
    ]


def loop_to_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    finish: bool = True,
) -> DataFrame:
    """Run the control loop, decode its topics into ``tables``, and return a per-zone summary.

    To include the loop's final windows, the job closes the loop's input: a rerun is a no-op, and
    new input is rejected. With ``finish=False`` those windows stay open instead.
    """
    output_dir = output_dir or new_output_dir(spark, "loop_to_reports_job")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    loop_dir = f"{output_dir}/loop"
    tables_dir = f"{output_dir}/tables"

    sensor_to_irrigation_job(
        spark, data_dir, loop_dir, f"{checkpoint_dir}/loop", finish=finish
    )
    irrigation_queries = start_irrigation_table(
        spark,
        f"{loop_dir}/farm/topic={IRRIGATION_TOPIC}/batch_id=*",
        tables_dir,
        checkpoint_dir,
    )
    topic_paths = [
        f"{loop_dir}/ingest",
        f"{loop_dir}/weather/topic={FORECASTS_TOPIC}/batch_id=*",
    ]
    catch_up_telemetry_tables(spark, topic_paths, tables_dir, checkpoint_dir)
    for query in irrigation_queries:
        query.awaitTermination()
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    zones.write.mode("overwrite").parquet(f"{tables_dir}/zones.parquet")

    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{tables_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{tables_dir}/forecast_updates.parquet"
    )
    events = spark.read.schema(IRRIGATION_EVENTS_SCHEMA).parquet(
        f"{tables_dir}/irrigation_events.parquet"
    )
    if events.isEmpty():
        # A stream treats a table with no files as not yet created, and writes no output.
        ledger = events.select("payload.zone_id")
        states = zones.select("zone_id", F.lit("IDLE").alias("state"))
    else:
        ledger = cycle_ledger_merge(
            spark, tables_dir, output_dir, f"{checkpoint_dir}/ledger"
        )
        states = zone_state_stream(
            spark, tables_dir, output_dir, f"{checkpoint_dir}/states"
        )

    reason = F.col("payload.reason")
    reading_stats = readings.groupBy("zone_id").agg(
        F.count("*").alias("readings"), F.max("measured_at").alias("last_measured_at")
    )
    window_stats = (
        zone_window_avg(spark, tables_dir)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("windows"),
            F.min("avg_moisture").alias("lowest_moisture"),
        )
    )
    arrival_order = F.struct("received_at", "update_id")
    forecast_stats = updates.groupBy("zone_id").agg(
        F.count("*").alias("forecasts"),
        F.max_by("rain_probability", arrival_order).alias("rain_probability"),
    )
    response_counts = events.groupBy("payload.zone_id").agg(
        F.count_if(F.col("event_type") == "IrrigationStarted").alias("started"),
        F.count_if(reason == "ZONE_UNDER_MAINTENANCE").alias("rejected_maintenance"),
        F.count_if(reason == "RESERVOIR_INSUFFICIENT_VOLUME").alias("rejected_volume"),
    )
    cycle_counts = ledger.groupBy("zone_id").agg(F.count("*").alias("cycles"))

    count_columns = [
        "readings",
        "windows",
        "forecasts",
        *response_counts.columns[1:],
        "cycles",
    ]
    return (
        reading_stats.join(window_stats, "zone_id", "left")
        .join(forecast_stats, "zone_id", "full")
        .join(response_counts, "zone_id", "full")
        .join(cycle_counts, "zone_id", "left")
        .join(states.select("zone_id", "state"), "zone_id", "left")
        .fillna(0, count_columns)
    )
