"""Ledger of per-batch ingest metrics: requests read, published and quarantined, and consumer lag.

Metrics are observed in the same pass that writes the messages, so no request is decoded twice. They
are written before the batch is committed. A query listener would only be notified after the commit,
and a crash in between would leave a gap in the ledger.
"""

import time

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, floor_time
from loamline.functions.events import QUARANTINE_TOPIC, READINGS_TOPIC
from loamline.operators.tables import (
    load_metadata,
    new_output_dir,
    path_exists,
    publish_once,
    read_or_empty,
    save_metadata,
    create_single_row_df,
)
from loamline.sources.schemas import SENSOR_REQUESTS_SCHEMA
from loamline.streaming.control_loop import build_ingest_messages

BLOCK_SECONDS = 6 * SECONDS_PER_HOUR

INGEST_LEDGER_SCHEMA = """
    batch_no bigint, block_start timestamp, requests bigint, published bigint, quarantined bigint,
    newest_received_at timestamp, lag_seconds bigint, backlog bigint, elapsed_seconds double,
    requests_per_second double
"""


def publish_with_metrics(messages: DataFrame, topics_dir: str, batch_id: int) -> dict:
    """Write a batch to the readings and quarantine topics in one pass and return its metrics.

    A replay skips any topic partition that an earlier attempt already published.
    """
    spark = messages.sparkSession
    topic = F.col("topic")
    received_micros = F.unix_micros("received_at")
    published_topics = [
        name
        for name in (READINGS_TOPIC, QUARANTINE_TOPIC)
        if path_exists(spark, f"{topics_dir}/topic={name}/batch_id={batch_id}")
    ]
    observation = Observation()
    (
        messages.observe(
            observation,
            F.count("*").alias("requests"),
            F.count_if(topic == READINGS_TOPIC).alias("published"),
            F.count_if(topic == QUARANTINE_TOPIC).alias("quarantined"),
            F.min(received_micros).alias("oldest"),
            F.max(received_micros).alias("newest"),
        )
        .filter(~topic.isin(published_topics))
        .withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_id")
        .parquet(topics_dir)
    )
    return observation.get


def measure_backlog(
    spark: SparkSession, input_path: str, known_until: int | None
) -> Row:
    """Return the number of requests received after ``known_until`` and the latest timestamp.

    Only the ``received_at`` column is read.
    """
    arrivals = spark.read.schema("received_at timestamp").parquet(input_path)
    if known_until is not None:
        arrivals = arrivals.filter(
            F.col("received_at") > F.timestamp_micros(F.lit(known_until))
        )
    latest_micros = F.coalesce(F.unix_micros(F.max("received_at")), F.lit(known_until))
    return arrivals.agg(
        F.count("*").alias("requests"), latest_micros.alias("newest")
    ).first()


def start_metered_ingest(
    spark: SparkSession,
    requests_path: str,
    topics_dir: str,
    ledger_dir: str,
    checkpoint_dir: str,
    backlog_path: str | None = None,
    block_seconds: int = BLOCK_SECONDS,
    every: str | None = None,
    **source_options: str | int,
) -> StreamingQuery:
    """Start the ingest query, appending a ledger row for each non-empty batch.

    Lag and backlog are measured against all data in ``backlog_path``, which defaults to the
    stream's input path. A replayed batch keeps the row from its first complete attempt.
    """
    requests = (
        spark.readStream.schema(SENSOR_REQUESTS_SCHEMA)
        .options(**source_options)
        .parquet(requests_path)
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        metrics = publish_with_metrics(batch_df, topics_dir, batch_id)
        elapsed = time.perf_counter() - start_time

        totals = {"batches": 0, "backlog": 0, "newest": None}
        if batch_id > 0:
            totals = load_metadata(
                spark, f"{checkpoint_dir}/totals/{(batch_id - 1) % 2}"
            )
        if metrics.get("requests"):
            arrival_stats = measure_backlog(
                spark, backlog_path or requests_path, totals["newest"]
            )
            backlog = max(
                totals["backlog"] + arrival_stats.requests - metrics["requests"], 0
            )
            entry = create_single_row_df(
                spark,
                INGEST_LEDGER_SCHEMA,
                totals["batches"],
                floor_time(F.timestamp_micros(F.lit(metrics["oldest"])), block_seconds),
                *[metrics[name] for name in ("requests", "published", "quarantined")],
                F.timestamp_micros(F.lit(metrics["newest"])),
                (arrival_stats.newest - metrics["newest"]) // MICROS_PER_SECOND,
                backlog,
                elapsed,
                metrics["requests"] / elapsed,
            )
            publish_once(entry, ledger_dir, batch_id)
            totals = {
                "batches": totals["batches"] + 1,
                "backlog": backlog,
                "newest": arrival_stats.newest,
            }
        save_metadata(spark, f"{checkpoint_dir}/totals/{batch_id % 2}", totals)

    return (
        build_ingest_messages(requests)
        .writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/gate")
        .trigger(processingTime=every, availableNow=None if every else True)
        .start()
    )


def partition_into_blocks(
    spark: SparkSession,
    requests_path: str,
    blocks_dir: str,
    checkpoint_dir: str,
    block_seconds: int,
) -> None:
    """Write requests that are new since the last call to ``delivery=N/block=START`` partitions.

    Backlog files are not necessarily in time order, and a file stream cannot split a file across
    batches.
    """

    def write_partitioned_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_dir = f"{blocks_dir}/delivery={batch_id}"
        if not path_exists(spark, f"{delivery_dir}/_SUCCESS"):
            block = F.unix_seconds(floor_time("received_at", block_seconds))
            writer = batch_df.withColumn("block", block).write.partitionBy("block")
            writer.mode("overwrite").parquet(delivery_dir)

    (
        spark.readStream.schema(SENSOR_REQUESTS_SCHEMA)
        .parquet(requests_path)
        .writeStream.foreachBatch(write_partitioned_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def ingest_progress_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    ledger_dir: str | None = None,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Ingest all pending requests in time blocks (six hours by default) and return the ledger."""
    output_dir = output_dir or new_output_dir(spark, "ingest_progress_ledger")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    ledger_dir = ledger_dir or f"{output_dir}/ledger"
    requests_path = f"{data_dir}/sensor_requests.parquet*"
    blocks_dir = f"{checkpoint_dir}/blocks"
    partition_into_blocks(
        spark, requests_path, blocks_dir, f"{checkpoint_dir}/sorting", block_seconds
    )

    last_processed = load_metadata(spark, f"{checkpoint_dir}/worked_off") or {
        "delivery": -1
    }
    pending_blocks, last_delivery = (
        read_or_empty(
            spark, "request_id bigint, delivery bigint, block bigint", blocks_dir
        )
        .filter(F.col("delivery") > last_processed["delivery"])
        .agg(F.sort_array(F.collect_set("block")), F.max("delivery"))
        .first()
    )
    for block in pending_blocks:
        start_metered_ingest(
            spark,
            f"{blocks_dir}/delivery=*/block={block}",
            f"{output_dir}/topics",
            ledger_dir,
            checkpoint_dir,
            requests_path,
            block_seconds,
        ).awaitTermination()
    if pending_blocks:
        save_metadata(
            spark, f"{checkpoint_dir}/worked_off", {"delivery": last_delivery}
        )

    return read_or_empty(spark, INGEST_LEDGER_SCHEMA, ledger_dir)
