"""Streaming jobs that deduplicate telemetry, rekey it by zone and filter it to registered zones."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.rules import is_valid_reading, is_valid_registration
from loamline.operators.ordering import with_running_aggregates
from loamline.operators.tables import (
    write_changelog,
    read_changelog_before,
    new_output_dir,
    publish_once,
)
from loamline.sources.decoding import decode_json, has_required_fields
from loamline.sources.schemas import (
    ENVELOPE_FIELDS,
    SOIL_READINGS_SCHEMA,
    TELEMETRY_MESSAGES_SCHEMA,
    ZONE_EVENTS_SCHEMA,
)

FIRST_DELIVERIES_SCHEMA = """
    event_id string, message_id bigint, received_at timestamp, topic string, event_type string,
    message_value string
"""
REKEYED_MESSAGES_SCHEMA = """
    message_id bigint, message_key string, message_value string, key_position bigint,
    partition_no int
"""
REGISTRATIONS_SCHEMA = "zone_id string, registered_at timestamp"

# Readings pending a zone registration are hash-partitioned by zone. Changing the number of
# buckets requires rerunning the registered zone filter from scratch.
PENDING_BUCKETS = 64


def release_finalised_messages(
    batch_df: DataFrame, batch_id: int, state_dir: str
) -> DataFrame:
    """Return the messages whose arrival order is final, and buffer the rest.

    Messages with the same timestamp are ordered by id and may span micro-batches, so those with
    the latest timestamp are buffered until a later message or heartbeat arrives.
    """
    if batch_id > 0:
        buffered = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
            f"{state_dir}/{(batch_id - 1) % 2}"
        )
        batch_df = batch_df.unionByName(buffered)
    arrival_micros = F.unix_micros("received_at")
    max_arrival_micros = F.lit(batch_df.agg(F.max(arrival_micros)).first()[0])

    messages = batch_df.filter(F.col("message_id").isNotNull())
    messages.filter(arrival_micros == max_arrival_micros).write.mode(
        "overwrite"
    ).parquet(f"{state_dir}/{batch_id % 2}")
    return messages.filter(arrival_micros < max_arrival_micros)


def decode_decision_deliveries(messages: DataFrame) -> DataFrame:
    """Decode a stream of decision messages, adding an ``is_new`` row in each event's first batch.

    The state store holds only event ids. Malformed messages get a null ``event_id`` and retain
    their raw ``message_value``.
    """
    envelope_fields = {"eventId": "string", "correlationId": "string"}
    payload_fields = {"zoneId": "string", "decision": "string"}
    is_well_formed = has_required_fields(envelope_fields | payload_fields)
    deliveries = decode_json(
        messages, "message_value", envelope_fields, payload_fields
    ).select(
        "message_id",
        "received_at",
        F.when(is_well_formed, F.col("eventId")).alias("event_id"),
        F.col("correlationId").alias("correlation_id"),
        F.col("zoneId").alias("zone_id"),
        "decision",
        F.when(~is_well_formed, F.col("message_value")).alias("message_value"),
    )
    new_ids = (
        deliveries.select("event_id").dropDuplicates().withColumn("is_new", F.lit(True))
    )
    return deliveries.unionByName(new_ids, allowMissingColumns=True)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each event, with the event's ``is_new`` flag.

    Expects merged ``decode_decision_deliveries`` rows. Apply it to each batch before buffering
    and again to the finalised rows, since deliveries with the same timestamp may span batches.
    """
    order_cols = ["due", "message_id"]
    value_cols = [
        name
        for name in deliveries.columns
        if name not in ("event_id", "is_new", *order_cols)
    ]
    delivery = F.when(F.col("due").isNotNull(), F.struct(*order_cols, *value_cols))
    return (
        deliveries.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(delivery).alias("first"), F.bool_or("is_new").alias("is_new"))
        .select("event_id", "first.*", "is_new")
    )


def start_event_dedup(
    spark: SparkSession,
    messages_path: str,
    events_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Start a query that emits only each event's first delivery, however late duplicates arrive.

    ``dropDuplicates`` keeps an arbitrary row within a batch, so it is applied to the event ids
    alone, which are then all the state store holds. It emits the unseen ids, and each batch
    selects their earliest deliveries. No batch reads the output of an earlier one.
    """
    messages = (
        spark.readStream.schema(TELEMETRY_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(messages_path)
    )
    heartbeats = spark.readStream.schema("received_at timestamp").parquet(
        f"{checkpoint_dir}/heartbeats/*.parquet"
    )

    deliveries = (
        decode_json(messages, "message_value", ENVELOPE_FIELDS, payload_fields={})
        .filter(has_required_fields(ENVELOPE_FIELDS))
        .select(
            F.col("eventId").alias("event_id"),
            "message_id",
            "received_at",
            "topic",
            F.col("eventType").alias("event_type"),
            "message_value",
        )
    )
    new_ids = (
        deliveries.select("event_id").dropDuplicates().withColumn("is_new", F.lit(True))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        if batch_id > 0:
            buffered = spark.read.schema(batch_df.schema).parquet(
                f"{checkpoint_dir}/held/{(batch_id - 1) % 2}"
            )
            combined = batch_df.unionByName(buffered)
        else:
            combined = batch_df
        delivery = F.struct(
            "received_at", "message_id", "topic", "event_type", "message_value"
        )
        first_deliveries = (
            combined.groupBy("event_id")
            .agg(
                F.min(F.when(F.col("message_id").isNotNull(), delivery)).alias("first"),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter(F.col("is_new"))
            .select("event_id", "first.*", "is_new")
            .persist()
        )

        # Buffer rows at the latest timestamp: the next batch may hold a tie with a lower message id.
        arrival_micros = F.unix_micros("received_at")
        is_latest = arrival_micros == F.lit(
            combined.agg(F.max(arrival_micros)).first()[0]
        )
        first_deliveries.filter(is_latest).write.mode("overwrite").parquet(
            f"{checkpoint_dir}/held/{batch_id % 2}"
        )
        publish_once(
            first_deliveries.filter(~is_latest).drop("is_new"), events_dir, batch_id
        )
        first_deliveries.unpersist()
        batch_df.unpersist()

    return (
        deliveries.unionByName(new_ids, allowMissingColumns=True)
        .unionByName(heartbeats, allowMissingColumns=True)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/messages")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def event_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    finish: bool = True,
) -> DataFrame:
    """Deduplicate all telemetry messages and return the first delivery of each event.

    Pass ``finish=False`` if more messages with the latest timestamp may still arrive.
    """
    output_dir = output_dir or new_output_dir(spark, "event_dedup_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    messages_path = f"{data_dir}/telemetry_messages.parquet"
    events_dir = f"{output_dir}/events"
    if finish:
        (
            spark.read.schema(TELEMETRY_MESSAGES_SCHEMA)
            .parquet(messages_path)
            .agg(
                (F.max("received_at") + timedelta(microseconds=1)).alias("received_at")
            )
            .write.mode("append")
            .parquet(f"{checkpoint_dir}/heartbeats")
        )
    start_event_dedup(
        spark, f"{messages_path}*", events_dir, checkpoint_dir
    ).awaitTermination()

    return (
        spark.read.schema(FIRST_DELIVERIES_SCHEMA).parquet(events_dir).drop("batch_id")
    )


def start_zone_rekey(
    spark: SparkSession,
    messages_path: str,
    output_dir: str,
    checkpoint_dir: str,
    num_partitions: int = 16,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Republish reading events to ``by_zone``, keyed by zone and numbered in arrival order.

    The readings topic is keyed by sensor, so parallel consumers would each average only part of
    a zone's readings. Rekeying assigns each zone a single ``partition_no``. Per-zone message
    counts are carried across batches. All other messages go to ``set_aside``.
    """
    messages = (
        spark.readStream.schema(TELEMETRY_MESSAGES_SCHEMA)
        .options(**source_options)
        .parquet(messages_path)
    )
    heartbeats = spark.readStream.schema("received_at timestamp").parquet(
        f"{checkpoint_dir}/heartbeats/*.parquet"
    )

    is_reading = has_required_fields(ENVELOPE_FIELDS) & (
        F.col("eventType") == "SoilReadingRegistered"
    )
    keyed_messages = (
        decode_json(messages, "message_value", ENVELOPE_FIELDS, {"zoneId": "string"})
        .select(
            *messages.columns,
            F.when(is_reading & (F.col("zoneId") != ""), F.col("zoneId")).alias(
                "zone_id"
            ),
        )
        .unionByName(heartbeats, allowMissingColumns=True)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        finalised = release_finalised_messages(
            batch_df, batch_id, f"{checkpoint_dir}/held"
        )
        finalised.filter(F.col("zone_id").isNull()).drop("zone_id").write.mode(
            "overwrite"
        ).parquet(f"{output_dir}/set_aside/batch_id={batch_id}")

        readings = finalised.filter(F.col("zone_id").isNotNull()).drop(
            "topic", "message_key"
        )
        zone_counts = readings.groupBy("zone_id").agg(F.count("*").alias("published"))
        numbered_readings = with_running_aggregates(
            readings,
            ["zone_id"],
            ["received_at", "message_id"],
            f"{checkpoint_dir}/scratch",
            key_position=(F.sum, F.lit(1)),
        )
        if batch_id > 0:
            previous_counts = spark.read.schema(zone_counts.schema).parquet(
                f"{checkpoint_dir}/counts/{(batch_id - 1) % 2}"
            )
            zone_counts = (
                zone_counts.unionByName(previous_counts)
                .groupBy("zone_id")
                .agg(F.sum("published").alias("published"))
            )
            numbered_readings = numbered_readings.join(
                previous_counts, "zone_id", "left"
            ).withColumn(
                "key_position",
                F.col("key_position") + F.coalesce("published", F.lit(0)),
            )
        (
            numbered_readings.select(
                "message_id",
                F.col("zone_id").alias("message_key"),
                "message_value",
                "received_at",
                "key_position",
                F.pmod(F.hash("zone_id"), num_partitions).alias("partition_no"),
                F.lit(batch_id).alias("batch_id"),
            )
            .sortWithinPartitions(
                "partition_no", "batch_id", "message_key", "key_position"
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("partition_no", "batch_id")
            .parquet(f"{output_dir}/by_zone")
        )
        zone_counts.write.mode("overwrite").parquet(
            f"{checkpoint_dir}/counts/{batch_id % 2}"
        )
        batch_df.unpersist()

    return (
        keyed_messages.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/messages")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def zone_rekey_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    finish: bool = True,
) -> DataFrame:
    """Rekey all reading events by zone and return the republished messages.

    Pass ``finish=False`` if more messages with the latest timestamp may still arrive.
    """
    output_dir = output_dir or new_output_dir(spark, "zone_rekey_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    messages_path = f"{data_dir}/telemetry_messages.parquet"
    if finish:
        (
            spark.read.schema(TELEMETRY_MESSAGES_SCHEMA)
            .parquet(messages_path)
            .agg(
                (F.max("received_at") + timedelta(microseconds=1)).alias("received_at")
            )
            .write.mode("append")
            .parquet(f"{checkpoint_dir}/heartbeats")
        )
    start_zone_rekey(
        spark, f"{messages_path}*", output_dir, checkpoint_dir
    ).awaitTermination()

    return (
        spark.read.schema(REKEYED_MESSAGES_SCHEMA)
        .parquet(f"{output_dir}/by_zone")
        .drop("batch_id")
    )


def first_registrations(changes: DataFrame) -> DataFrame:
    """Return the earliest registration time for each zone."""
    return changes.groupBy("zone_id").agg(F.min("registered_at").alias("registered_at"))


def start_registered_zone_filter(
    spark: SparkSession,
    readings_path: str,
    zone_events_path: str,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Start a query that routes valid readings to ``admitted`` or ``held_back``.

    A reading is admitted if its zone was registered by the time it was received. The state store
    tracks each zone's earliest registration and reading count and emits them for the zones in
    the current batch, so a typical batch needs no other lookup.

    A registration can arrive after readings it covers, so every reading held back on arrival is
    also written to an append-only pending log, bucketed by zone. A bucket is scanned only when a
    registration arrives for a zone with readings in earlier batches. Any readings it releases
    are admitted, and that bucket of ``held_back`` is rebuilt.
    """
    readings = (
        spark.readStream.schema(SOIL_READINGS_SCHEMA)
        .options(**source_options)
        .parquet(readings_path)
    )
    zone_events = (
        spark.readStream.schema(ZONE_EVENTS_SCHEMA)
        .options(**source_options)
        .parquet(zone_events_path)
    )
    pending_dir = f"{checkpoint_dir}/waiting"
    held_back_dir = f"{output_dir}/held_back"
    registry_path = f"{output_dir}/registrations"

    events = readings.filter(is_valid_reading()).unionByName(
        zone_events.filter(is_valid_registration()).select(
            "payload.zone_id", F.col("occurred_at").alias("registered_at")
        ),
        allowMissingColumns=True,
    )
    is_registered = (F.col("registered_at") <= F.col("received_at")).eqNullSafe(True)
    was_registered = (F.col("previous_at") <= F.col("received_at")).eqNullSafe(True)
    bucket = F.pmod(F.hash("zone_id"), PENDING_BUCKETS).alias("bucket")
    pending_schema = f"{SOIL_READINGS_SCHEMA}, bucket int, batch_id bigint"
    zone_states = events.groupBy("zone_id").agg(
        F.min("registered_at").alias("first_registered_at"),
        F.count("received_at").alias("readings_so_far"),
    )

    def release_pending_readings(
        late_registrations: DataFrame, batch_id: int
    ) -> DataFrame:
        """Remove readings newly covered by late registrations from ``held_back`` and return them."""
        previous_changes = read_changelog_before(
            late_registrations, registry_path, batch_id
        ).join(late_registrations, "zone_id", "left_semi")
        previous_registrations = first_registrations(
            previous_changes
        ).withColumnRenamed("registered_at", "previous_at")
        new_or_backdated = (
            first_registrations(late_registrations)
            .join(previous_registrations, "zone_id", "left")
            .filter(~(F.col("previous_at") <= F.col("registered_at")).eqNullSafe(True))
        )
        affected_buckets = [
            row.bucket for row in new_or_backdated.select(bucket).distinct().collect()
        ]
        pending = spark.read.schema(pending_schema).parquet(pending_dir)
        released = (
            pending.filter(F.col("bucket").isin(affected_buckets))
            .join(new_or_backdated, "zone_id")
            .filter(is_registered & ~was_registered)
        )

        registry = first_registrations(
            spark.read.schema(REGISTRATIONS_SCHEMA).parquet(registry_path)
        )
        for row in released.select("bucket").distinct().collect():
            (
                pending.filter(F.col("bucket") == row.bucket)
                .join(registry, "zone_id", "left")
                .filter(~is_registered)
                .select(*readings.columns, "batch_id")
                .write.mode("overwrite")
                .partitionBy("batch_id")
                .parquet(f"{held_back_dir}/bucket={row.bucket}")
            )
        return released.select(readings.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        changes = batch_df.filter(F.col("registered_at").isNotNull()).select(
            "zone_id", "registered_at"
        )
        write_changelog(changes, registry_path, batch_id, first_registrations)

        # No broadcast hint, as the number of zones per batch grows with the farm. Spark broadcasts
        # them while they are small enough; beyond that, it splits the hot zone's skewed partition.
        zones = batch_df.filter(F.col("readings_so_far").isNotNull()).select(
            "zone_id", F.col("first_registered_at").alias("registered_at")
        )
        new_readings = (
            batch_df.filter(F.col("received_at").isNotNull())
            .select(readings.columns)
            .join(zones, "zone_id")
        )
        unregistered_readings = (
            new_readings.filter(~is_registered)
            .select(*readings.columns, bucket, F.lit(batch_id).alias("batch_id"))
            .hint("rebalance", "bucket")
        )
        for target_dir in (pending_dir, held_back_dir):
            (
                unregistered_readings.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket", "batch_id")
                .parquet(target_dir)
            )

        admitted = new_readings.filter(is_registered).select(readings.columns)
        late_registrations = (
            batch_df.groupBy("zone_id")
            .agg(
                F.min("registered_at").alias("registered_at"),
                (F.max("readings_so_far") > F.count("received_at")).alias("was_heard"),
            )
            .filter(F.col("was_heard") & F.col("registered_at").isNotNull())
            .drop("was_heard")
        )
        if not late_registrations.isEmpty():
            admitted = admitted.unionByName(
                release_pending_readings(late_registrations, batch_id)
            )
        admitted.write.mode("overwrite").parquet(
            f"{output_dir}/admitted/batch_id={batch_id}"
        )
        batch_df.unpersist()

    return (
        events.unionByName(zone_states, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/arrivals")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def registered_zone_filter_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Filter all readings by zone registration and return admitted and held-back counts per zone."""
    output_dir = output_dir or new_output_dir(spark, "registered_zone_filter_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    start_registered_zone_filter(
        spark,
        f"{data_dir}/soil_readings.parquet*",
        f"{data_dir}/zone_events.parquet*",
        output_dir,
        checkpoint_dir,
    ).awaitTermination()

    admitted = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(f"{output_dir}/admitted")
    held_back = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{output_dir}/held_back"
    )
    registry = first_registrations(
        spark.read.schema(REGISTRATIONS_SCHEMA).parquet(f"{output_dir}/registrations")
    )
    return (
        admitted.select("zone_id", F.lit(True).alias("is_admitted"))
        .unionByName(held_back.select("zone_id", F.lit(False).alias("is_admitted")))
        .groupBy("zone_id")
        .agg(
            F.count_if("is_admitted").alias("admitted"),
            F.count_if(~F.col("is_admitted")).alias("held_back"),
        )
        .join(registry, "zone_id", "left")
        .select("zone_id", "registered_at", "admitted", "held_back")
    )
