"""Helpers for plain Parquet tables that keep job reruns and batch replays idempotent."""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Changelog compaction interval in batches. Each higher level is compacted with the same fan-in.
COMPACT_EVERY = 16
# Sorting or grouping this many narrow rows (a few ids and numbers) takes tens of megabytes.
ROWS_PER_TASK = 400_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset."""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if shared_dir is None:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path on shared storage, for a job that was given no output directory."""
    return f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that uses every core with at most about ``ROWS_PER_TASK`` rows each.

    Spark coalesces small shuffle partitions but never adds any, so with the session default, task
    memory grows with the input. This triggers a count, so pass DataFrames that are cheap to read.
    """
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(sum(df.count() for df in dfs) / ROWS_PER_TASK))


def read_affected_partitions(
    table_path: str, changes: DataFrame, partition_col: str
) -> DataFrame:
    """Read the existing rows of every partition affected by ``changes``.

    This is the first half of an upsert on plain Parquet. The caller merges these rows with its
    changes and writes the result with ``partitionOverwriteMode=dynamic``, which replaces those
    partitions once all tasks have succeeded and leaves the rest of the table unchanged.

    The table is created if it does not exist. Only the distinct partition values are collected to
    the driver, and they are used to prune unaffected partitions.
    """
    changes.limit(0).write.mode("ignore").partitionBy(partition_col).parquet(table_path)
    # Cast to string so that dates Python cannot represent can still be collected.
    partition_value = F.col(partition_col).cast("string")
    affected_partitions = [
        row[0] for row in changes.select(partition_value).distinct().collect()
    ]
    existing_df = changes.sparkSession.read.schema(changes.schema).parquet(table_path)
    return existing_df.filter(partition_value.isin(affected_partitions))


def get_changelog_partition(batch_id: int) -> tuple[int, int]:
    """Return the changelog ``level`` and ``slot`` that a batch writes to.

    These are the position and value of the lowest non-zero digit of ``batch_id + 1`` in base
    ``COMPACT_EVERY``.
    """
    level, count = 0, batch_id + 1
    while count % COMPACT_EVERY == 0:
        level, count = level + 1, count // COMPACT_EVERY
    return level, count % COMPACT_EVERY


def write_changelog(
    changes: DataFrame,
    log_path: str,
    batch_id: int,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a micro-batch by adding it to a changelog, at a cost proportional to the batch size.

    The current table is ``resolve`` applied to the whole log. ``resolve`` must preserve the columns
    and be unaffected by duplicate rows, for example by taking the minimum or maximum row per key.

    Most batches write only their own changes. Every 16th compacts the previous 15, every 256th
    also compacts those 15 results, and so on, so a row is rewritten a logarithmic number of times.
    A partition is overwritten only after it has been compacted into a higher level. A crash
    therefore loses no data, and the log stays at 15 directories per level without any deletes.
    """
    level, slot = get_changelog_partition(batch_id)
    if level > 0:
        log_df = changes.sparkSession.read.schema(changes.schema).parquet(log_path)
        changes = changes.unionByName(
            log_df.filter(F.col("level") < level).select(changes.columns)
        )
    resolve(changes).write.mode("overwrite").parquet(
        f"{log_path}/level={level}/slot={slot}"
    )


def read_changelog_before(
    changes: DataFrame, log_path: str, batch_id: int
) -> DataFrame:
    """Read earlier batches' changelog rows with the schema of ``changes``. Safe on replay."""
    if batch_id == 0:
        return changes.sparkSession.createDataFrame([], changes.schema)
    level, slot = get_changelog_partition(batch_id)
    log_df = changes.sparkSession.read.schema(changes.schema).parquet(log_path)
    return log_df.filter((F.col("level") != level) | (F.col("slot") != slot)).select(
        changes.columns
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob exists. Works on any file system that Spark can read."""
    try:
        # Pass the path twice, because Spark logs a stack trace for a single missing path.
        spark.read.schema("unused int").parquet(path, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_or_empty(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a table's ``schema`` columns, or return an empty DataFrame if it does not exist yet."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not path_exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)


def create_single_row_df(
    spark: SparkSession, schema: str, *values: object
) -> DataFrame:
    """Build one row of literals or expressions, avoiding the Python task of ``createDataFrame``."""
    row = F.struct(*map(F.lit, values)).cast(f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(F.inline(F.array(row)))


def save_metadata(spark: SparkSession, path: str, note: dict) -> None:
    """Save a small metadata dict, such as a job's progress, as a single JSON row."""
    create_single_row_df(spark, "value string", json.dumps(note)).write.mode(
        "overwrite"
    ).text(path)


def load_metadata(spark: SparkSession, path: str) -> dict | None:
    """Load the dict written by ``save_metadata``, or return None if no write has completed."""
    rows = spark.read.text(path).collect() if path_exists(spark, path) else []
    return json.loads(rows[0].value) if rows else None


def publish_once(messages: DataFrame, topic_dir: str, batch_id: int) -> None:
    """Publish a micro-batch to a topic as partition ``batch_id=N``, unless it already exists.

    Overwriting the partition on a replay would redeliver the same events under new ids to a
    consumer that had read the first attempt. The partition is staged and committed with a single
    rename, so if it exists it is complete.
    """
    if path_exists(messages.sparkSession, f"{topic_dir}/batch_id={batch_id}"):
        # A stateful query commits its state only when its batch has been computed.
        messages.write.format("noop").mode("overwrite").save()
        return
    (
        messages.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(topic_dir)
    )


def is_stream_finalised(input_df: DataFrame, checkpoint_dir: str) -> bool:
    """Return whether ``finalise_stream`` ended this stream. Raises if its input changed since."""
    spark = input_df.sparkSession
    sentinel_glob = f"{checkpoint_dir}/seal/*.parquet"
    if not path_exists(spark, sentinel_glob):
        return False
    final_row_count = (
        spark.read.schema("input_rows bigint").parquet(sentinel_glob).first()[0]
    )
    if input_df.count() != final_row_count:
        raise ValueError(
            f"{checkpoint_dir} was sealed after {final_row_count} input rows and has published its "
            "last windows, so it cannot take more; start again with new folders"
        )
    return True


def finalise_stream(input_df: DataFrame, checkpoint_dir: str, delay: timedelta) -> None:
    """Permanently end a stream by writing a sentinel record that closes all windows.

    The sentinel is timestamped ``delay`` after the latest input record. It is written to the
    checkpoint's ``seal`` directory, which the stream reads alongside its input.
    """
    (
        input_df.agg(
            (F.max("received_at") + delay).alias("received_at"),
            F.count("*").alias("input_rows"),
        )
        .write.mode("append")
        .parquet(f"{checkpoint_dir}/seal")
    )
