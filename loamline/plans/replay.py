"""Validate recorded sensor CSV files, group their records into ticks and load them.

A recording has no timestamps. Its last field is a step, and consecutive records with the same
step were sent together: they form a tick. A file with any parse error is rejected entirely,
because a recording with missing records would not reproduce the recorded day.

Files are read as numbered lines from ``replay_lines``, so that a large file is distributed across
tasks like any other table.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import MICROS_PER_SECOND
from loamline.functions.events import build_reading_payload
from loamline.functions.rules import is_valid_reading
from loamline.operators.ordering import with_run_number, with_running_aggregates
from loamline.operators.tables import new_output_dir
from loamline.sources.schemas import REPLAY_LINES_SCHEMA

# The CSV header exactly as the recorder writes it.
HEADER_COLUMNS = (
    "sensorId",
    "zoneId",
    "soilMoisturePercent",
    "soilTemperatureCelsius",
    "_passoSimulado",
)

# Fields are read as strings to distinguish an invalid number from a malformed record.
RECORD_SCHEMA = (
    "sensor_id string, zone_id string, moisture string, temperature string, step string"
)

# Spark's CSV reader accepts stray quotes and padded numbers, so lines are validated by regex.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
RECORD_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{4}}\z"
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

RECORDING_START = datetime(2025, 1, 1, tzinfo=timezone.utc)
TICK_SECONDS = 30
PLAYBACK_SECONDS_PER_TICK = 2.5


def ingest_csv_files(spark: SparkSession, csv_path: str, table_path: str) -> None:
    """Write a directory of CSV files to a ``replay_lines`` table, with each line's ``file_path``.

    Spark reads a large file as input splits in no guaranteed order. The line number is the
    line's position within its split plus the line count of all preceding splits.
    """
    # The IDs are consecutive within a split. Checkpoint them so they cannot change on recompute.
    lines = (
        spark.read.text(csv_path)
        .select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line_text"),
        )
        .checkpoint()
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(F.count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(
            "file_path", "split", (cumulative_lines - F.col("last_id")).alias("offset")
        )
    )
    (
        lines.join(split_offsets, ["file_path", "split"])
        .select(
            F.xxhash64("file_path").alias("file_id"),
            (F.col("id") + F.col("offset")).alias("line_no"),
            "line_text",
            "file_path",
        )
        .write.parquet(table_path)
    )


def parse_recordings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and parse recording lines.

    Returns each file's ``status`` and ``bad_line_no``, and the records of all files with their
    ``tick_no``. Callers filter out invalid files last: an aggregation after that join would
    inherit its partitioning and process a large file in a single task.
    """
    fields = ["sensor_id", "zone_id", "moisture", "temperature", "step"]
    is_well_formed = F.col("line_text").rlike(RECORD_PATTERN)
    record = F.from_csv(
        F.when(is_well_formed, F.col("line_text")), RECORD_SCHEMA, {"escape": '"'}
    )
    has_valid_numbers = F.col("moisture").rlike(NUMBER_PATTERN) & F.col(
        "temperature"
    ).rlike(NUMBER_PATTERN)
    error_code = F.when(~F.col("well_formed"), "BAD_RECORD").when(
        ~has_valid_numbers, "BAD_NUMBER"
    )

    def parse_lines(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("record", record)
            .select(
                "file_id",
                "line_no",
                F.col("record").isNotNull().alias("well_formed"),
                *[
                    F.coalesce(F.col("record")[name], F.lit("")).alias(name)
                    for name in fields
                ],
            )
            .withColumns(
                {
                    "is_header": F.array(*fields) == F.lit(list(HEADER_COLUMNS)),
                    "fault": error_code,
                }
            )
        )

    # In a valid file the header is the first run, and each subsequent run is a tick.
    parsed_lines = with_run_number(
        lines.filter(F.col("line_text") != ""),
        ["file_id"],
        ["line_no"],
        F.when(~F.col("is_header"), F.col("step")),
        parse_lines,
    )

    header_checks = parsed_lines.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("is_header", "line_no").alias("has_header"),
    )
    # A header row fails numeric validation, which is an error everywhere except on the first line.
    first_lines = header_checks.select(
        "file_id", F.col("first_line_no").alias("line_no")
    )
    first_errors = (
        parsed_lines.filter(F.col("fault").isNotNull())
        .join(first_lines, ["file_id", "line_no"], "left_anti")
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("fault_line_no"),
            F.min_by("fault", "line_no").alias("fault"),
        )
    )
    has_header = F.col("has_header").eqNullSafe(True)
    files = (
        lines.select("file_id")
        .distinct()
        .join(header_checks, "file_id", "left")
        .join(first_errors, "file_id", "left")
        .select(
            "file_id",
            F.when(has_header, F.coalesce("fault", F.lit("OK")))
            .otherwise("BAD_HEADER")
            .alias("status"),
            F.when(has_header, F.col("fault_line_no"))
            .otherwise(F.col("first_line_no"))
            .alias("bad_line_no"),
        )
        .checkpoint()
    )

    records = parsed_lines.filter(~F.col("is_header")).select(
        "file_id",
        "line_no",
        "sensor_id",
        "zone_id",
        F.col("moisture").try_cast("double"),
        F.col("temperature").try_cast("double"),
        "step",
        (F.col("run_no") - 2).alias("tick_no"),
    )
    return files, records


def replay_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_time: datetime = RECORDING_START,
    tick_seconds: float = TICK_SECONDS,
) -> DataFrame:
    """Import recordings as readings, with the first tick at ``base_time``.

    Records are written to ``readings/accepted=true`` if they pass ingestion validation and to
    ``readings/accepted=false`` otherwise. Rejected files are listed in ``refused_files``.
    """
    output_dir = output_dir or new_output_dir(spark, "replay_csv_load")
    lines = spark.read.schema(REPLAY_LINES_SCHEMA).parquet(
        f"{data_dir}/replay_lines.parquet"
    )

    files, records = parse_recordings(lines)
    elapsed_micros = F.col("tick_no") * round(tick_seconds * MICROS_PER_SECOND)
    readings = (
        records.join(files.filter(F.col("status") == "OK"), "file_id", "left_semi")
        .withColumn(
            "measured_at",
            F.timestamp_micros(F.unix_micros(F.lit(base_time)) + elapsed_micros),
        )
        .withColumn("accepted", is_valid_reading())
    )

    (
        files.filter(F.col("status") != "OK")
        .write.mode("overwrite")
        .parquet(f"{output_dir}/refused_files")
    )
    readings.write.mode("overwrite").partitionBy("accepted").parquet(
        f"{output_dir}/readings"
    )
    return spark.read.schema(readings.schema).parquet(f"{output_dir}/readings")


def replay_request_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_time: datetime = RECORDING_START,
    tick_seconds: float = TICK_SECONDS,
) -> DataFrame:
    """Export each valid recording as the ingestion requests its sensors would have sent.

    The output is a ``sensor_requests`` table, so a recorded day can be replayed through the whole
    control loop. Invalid readings are included, since ingestion is responsible for rejecting them.
    """
    output_dir = output_dir or new_output_dir(spark, "replay_request_export")
    lines = spark.read.schema(REPLAY_LINES_SCHEMA).parquet(
        f"{data_dir}/replay_lines.parquet"
    )

    files, records = parse_recordings(lines)
    elapsed_micros = F.col("tick_no") * round(tick_seconds * MICROS_PER_SECOND)
    # IDs break ties downstream, so assign them in file and line order, regardless of partitioning.
    valid_file_records = records.join(
        files.filter(F.col("status") == "OK"), "file_id", "left_semi"
    )
    requests = (
        with_running_aggregates(
            valid_file_records, [], ["file_id", "line_no"], request_id=(F.sum, F.lit(1))
        )
        .withColumn(
            "measured_at",
            F.timestamp_micros(F.unix_micros(F.lit(base_time)) + elapsed_micros),
        )
        .select(
            "request_id",
            F.col("measured_at").alias("received_at"),
            F.to_json(build_reading_payload()).alias("body"),
            "file_id",
            "line_no",
        )
    )

    path = f"{output_dir}/sensor_requests.parquet"
    requests.write.mode("overwrite").parquet(path)
    return (
        spark.read.schema(requests.schema)
        .parquet(path)
        .select("file_id", "line_no", "received_at", "body")
    )


def replay_tick_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tick of each valid recording, with its sensor IDs in line order."""
    lines = spark.read.schema(REPLAY_LINES_SCHEMA).parquet(
        f"{data_dir}/replay_lines.parquet"
    )

    files, records = parse_recordings(lines)
    sorted_sensors = F.sort_array(F.collect_list(F.struct("line_no", "sensor_id")))
    return (
        records.groupBy("file_id", "tick_no", "step")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("*").alias("readings"),
            sorted_sensors["sensor_id"].alias("sensor_ids"),
        )
        .join(files.filter(F.col("status") == "OK"), "file_id", "left_semi")
    )


def replay_file_summary(
    spark: SparkSession,
    data_dir: str,
    seconds_per_tick: float = PLAYBACK_SECONDS_PER_TICK,
) -> DataFrame:
    """Return each recording's first error or, if valid, its tick count and playback duration."""
    lines = spark.read.schema(REPLAY_LINES_SCHEMA).parquet(
        f"{data_dir}/replay_lines.parquet"
    )

    files, records = parse_recordings(lines)
    tick_stats = records.groupBy("file_id").agg(
        (F.max("tick_no") + 1).alias("ticks"),
        F.count_if(F.col("tick_no") == 0).alias("first_tick_readings"),
    )
    # A valid file may contain only a header.
    is_valid_file = F.col("status") == "OK"
    return (
        files.join(tick_stats, "file_id", "left")
        .withColumns(
            {
                name: F.when(is_valid_file, F.coalesce(name, F.lit(0)))
                for name in ("ticks", "first_tick_readings")
            }
        )
        .withColumn("estimated_seconds", F.col("ticks") * float(seconds_per_tick))
    )
