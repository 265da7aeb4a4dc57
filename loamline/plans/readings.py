"""Soil reading ingestion and export jobs, including validation, quarantine and archiving.

The archive and export jobs deduplicate; the others validate each row independently.
Jobs with two outputs write both in a single pass, as two partitions of the same directory.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.clock import format_rfc3339, utc_date
from loamline.functions.events import (
    INGESTION_PRODUCER,
    READINGS_TOPIC,
    build_event_envelope,
    build_reading_payload,
)
from loamline.functions.rules import is_valid_reading, reading_rejection_reason
from loamline.operators.tables import (
    new_output_dir,
    read_affected_partitions,
    estimate_num_partitions,
)
from loamline.sources.decoding import decode_json, decode_requests
from loamline.sources.schemas import (
    READING_FIELDS,
    SENSOR_REQUESTS_SCHEMA,
    SOIL_READINGS_SCHEMA,
    ZONES_SCHEMA,
)

ARCHIVED_READINGS_SCHEMA = """
    sensor_id string, measured_at timestamp, zone_id string, moisture double, temperature double,
    request_id bigint, received_at timestamp, measured_date date
"""


def request_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid sensor requests, each with its first failed validation rule.

    Full request bodies are stored under ``quarantine/reason=...`` so that they can be replayed
    once the sensor's firmware or clock is fixed.
    """
    output_dir = output_dir or new_output_dir(spark, "request_quarantine")
    requests = spark.read.schema(SENSOR_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/sensor_requests.parquet"
    )

    rejected = (
        decode_requests(requests)
        .withColumnRenamed("reject_reason", "reason")
        .filter(F.col("reason").isNotNull())
        .select("request_id", "received_at", "reason", "sensor_id", "zone_id", "body")
    )

    path = f"{output_dir}/quarantine"
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def defaulted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors whose requests passed validation only because a missing value defaults to 0.

    A moisture of 0 lowers the zone mean and can trigger irrigation, so these sensors need repair.
    """
    requests = spark.read.schema(SENSOR_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/sensor_requests.parquet"
    )

    # Reparse only the few requests containing a zero, to distinguish defaults from measured zeros.
    zero_value_requests = decode_requests(requests).filter(
        F.col("reject_reason").isNull()
        & ((F.col("moisture") == 0) | (F.col("temperature") == 0))
    )
    is_moisture_missing = F.col("soilMoisturePercent").isNull()
    is_temperature_missing = F.col("soilTemperatureCelsius").isNull()
    return (
        decode_json(zero_value_requests, "body", READING_FIELDS)
        .filter(is_moisture_missing | is_temperature_missing)
        .groupBy("sensor_id", "zone_id")
        .agg(
            F.count_if(is_moisture_missing).alias("missing_moisture"),
            F.count_if(is_temperature_missing).alias("missing_temperature"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def reading_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate decoded readings and partition into ``verdict=accepted`` and ``verdict=rejected``.

    Returns every reading with its ``reject_reason``, which is null for accepted readings.
    """
    output_dir = output_dir or new_output_dir(spark, "reading_validate")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    validated = readings.withColumn(
        "reject_reason", reading_rejection_reason()
    ).withColumn(
        "verdict",
        F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected"),
    )

    path = f"{output_dir}/readings"
    validated.write.mode("overwrite").partitionBy("verdict").parquet(path)
    return (
        spark.read.schema(validated.schema)
        .parquet(path)
        .select("reading_id", "sensor_id", "zone_id", "reject_reason")
    )


def unknown_zone_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition valid readings into ``zone=listed`` and ``zone=unknown``, and report unknown IDs.

    An unknown zone ID usually indicates a misconfigured sensor or an unregistered zone.
    """
    output_dir = output_dir or new_output_dir(spark, "unknown_zone_readings")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")

    # No broadcast hint, because the zones table grows with the farm. Spark broadcasts it
    # automatically while it is small; beyond that, AQE splits the skewed zone's partition.
    joined = (
        readings.filter(is_valid_reading())
        .join(zones.select("zone_id", F.lit("listed").alias("zone")), "zone_id", "left")
        .fillna({"zone": "unknown"})
    )

    path = f"{output_dir}/readings"
    joined.write.mode("overwrite").partitionBy("zone").parquet(path)
    return (
        spark.read.schema(joined.schema)
        .parquet(path)
        .filter(F.col("zone") == "unknown")
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def load_reading_day(
    spark: SparkSession, requests_path: str, output_dir: str, day: date
) -> None:
    """Merge the requests received on one UTC day into the archive, and quarantine invalid ones.

    Requests are deduplicated by sensor and measurement time, keeping the earliest arrival. This
    makes the load idempotent and lets days be loaded in any order.
    """
    day_start = datetime.combine(day, time.min, timezone.utc)
    requests = (
        spark.read.schema(SENSOR_REQUESTS_SCHEMA)
        .parquet(requests_path)
        .filter(F.col("received_at") >= day_start)
        .filter(F.col("received_at") < day_start + timedelta(days=1))
    )
    is_rejected = F.col("reject_reason").isNotNull()
    decoded = decode_requests(requests).withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )
    decoded.persist()

    (
        decoded.filter(is_rejected)
        .select("request_id", "received_at", "reject_reason", "body")
        .write.mode("overwrite")
        .parquet(f"{output_dir}/quarantine/received_date={day}")
    )

    archive_path = f"{output_dir}/readings"
    arrival_record = F.struct(
        "received_at", "request_id", "zone_id", "moisture", "temperature"
    )
    accepted = (
        decoded.filter(~is_rejected)
        .drop("body", "reject_reason")
        .withColumn("measured_date", utc_date("measured_at"))
    )
    (
        read_affected_partitions(archive_path, accepted, "measured_date")
        .unionByName(accepted)
        .groupBy("measured_date", "sensor_id", "measured_at")
        .agg(F.min(arrival_record).alias("first"))
        .select("sensor_id", "measured_at", "first.*", "measured_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("measured_date")
        .parquet(archive_path)
    )
    decoded.unpersist()


def reading_archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load sensor requests into the deduplicated readings archive, one day at a time.

    The table is partitioned by measurement date, so late-arriving readings update past partitions.
    If ``days`` is omitted, all days are loaded and the last is reloaded, as the next daily run
    would do to pick up new arrivals.
    """
    output_dir = output_dir or new_output_dir(spark, "reading_archive_load")
    requests_path = f"{data_dir}/sensor_requests.parquet"
    if days is None:
        requests = spark.read.schema(SENSOR_REQUESTS_SCHEMA).parquet(requests_path)
        days = sorted(
            row[0]
            for row in requests.select(utc_date("received_at")).distinct().collect()
        )
        days += days[-1:]
    if not days:
        empty = spark.createDataFrame([], ARCHIVED_READINGS_SCHEMA)
        empty.write.mode("ignore").partitionBy("measured_date").parquet(
            f"{output_dir}/readings"
        )

    for day in days:
        load_reading_day(spark, requests_path, output_dir, day)

    return (
        spark.read.schema(ARCHIVED_READINGS_SCHEMA)
        .parquet(f"{output_dir}/readings")
        .select(
            "sensor_id",
            "measured_at",
            "measured_date",
            "zone_id",
            "moisture",
            "temperature",
            "request_id",
            "received_at",
        )
    )


def reading_wire_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize stored readings as Kafka messages to backfill the readings topic.

    The output has the ``topic``, ``key`` and ``value`` columns that Spark's Kafka sink expects.
    Messages are sorted by sensor and measurement time to improve compression. Files use Zstandard,
    which unlike Snappy also compresses the hex digits of the random IDs.
    """
    output_dir = output_dir or new_output_dir(spark, "reading_wire_export")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    message = build_event_envelope(
        "SoilReadingRegistered", INGESTION_PRODUCER, build_reading_payload()
    )
    sort_keys = ["sensor_id", "measured_at", "reading_id"]
    records = (
        readings.filter(is_valid_reading())
        .drop("received_at")
        .repartitionByRange(estimate_num_partitions(readings), *sort_keys)
        .distinct()
        .sortWithinPartitions(*sort_keys)
        .select(
            "reading_id",
            F.lit(READINGS_TOPIC).alias("topic"),
            F.encode("sensor_id", "UTF-8").alias("key"),
            F.encode(message, "UTF-8").alias("value"),
        )
    )

    path = f"{output_dir}/{READINGS_TOPIC}"
    records.write.mode("overwrite").parquet(path, compression="zstd")
    value = F.col("value").cast("string")
    return (
        spark.read.schema(records.schema)
        .parquet(path)
        .select(
            "reading_id",
            F.col("key").cast("string").alias("message_key"),
            F.regexp_extract(value, r'(?s)"payload":(.*)\}\z', 1).alias("payload_json"),
            value.alias("message_value"),
        )
    )


def reading_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid readings as text log lines, for testing without a broker."""
    output_dir = output_dir or new_output_dir(spark, "reading_log_lines")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    # format_number rounds the stored binary value, as C does. Java's "%.1f" rounds the decimal
    # representation instead, and would turn 0.15, which is stored as 0.1499..., into 0.2.
    line = F.concat(
        F.lit("[stub publish] sensor="),
        "sensor_id",
        F.lit(" zone="),
        "zone_id",
        F.lit(" moisture="),
        F.format_number("moisture", 1),
        F.lit("% temp="),
        F.format_number("temperature", 1),
        F.lit("C measuredAt="),
        format_rfc3339("measured_at"),
    )
    lines = readings.filter(is_valid_reading()).select(
        "reading_id", line.alias("log_line")
    )

    lines.select("log_line").write.mode("overwrite").text(f"{output_dir}/log")
    return lines
