"""Tiered storage that keeps recent readings raw and rolls older ones up into hourly summaries.

Raw rows are partitioned by load and hour, so a retention run reads only the expiring partitions and
rewrites nothing. Each load and retention run writes to a unique path and is committed only once its
ledger row is written. That single row both publishes a run's summaries and expires their raw rows,
so a job can fail at any point without losing or double-counting a reading.
"""

import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from loamline.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from loamline.functions.rules import is_valid_reading
from loamline.operators.tables import (
    new_output_dir,
    read_or_empty,
    create_single_row_df,
)
from loamline.sources.schemas import SOIL_READINGS_SCHEMA

# ``hour`` is the number of hours since the Unix epoch, in UTC.
RAW = f"{SOIL_READINGS_SCHEMA}, load string, hour bigint"
SUMMARIES_SCHEMA = """
    zone_id string, sensor_id string, hour bigint, readings bigint, min_moisture double,
    sum_moisture double, max_moisture double, sum_temperature double, run string
"""
LOAD_LEDGER_SCHEMA = "load_no int, load string, loaded bigint, newest_micros bigint"
RUN_LEDGER_SCHEMA = """
    run_no int, run string, last_load_no int, cutoff timestamp, folded bigint, discarded bigint,
    kept bigint
"""
SENSOR_HOUR_KEY = ["zone_id", "sensor_id", "hour"]


def to_epoch_hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR)


def from_epoch_hour(hour: Column | int) -> Column:
    return F.timestamp_seconds(F.lit(hour).cast("bigint") * SECONDS_PER_HOUR)


def aggregate_hourly_readings(readings: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates of the valid readings per sensor and hour."""
    return (
        readings.filter(is_valid_reading())
        .groupBy(SENSOR_HOUR_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.min("moisture").alias("min_moisture"),
            F.sum("moisture").alias("sum_moisture"),
            F.max("moisture").alias("max_moisture"),
            F.sum("temperature").alias("sum_temperature"),
        )
    )


class ReadingStore:
    """A directory of raw readings, summaries, and load and run ledgers. Assumes a single writer.

    An instance deletes only the partitions it wrote. Expired partitions left by earlier processes
    are never read again, and ``expired_folders`` lists them for their owner to delete.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.store_dir = spark, store_dir
        self.own_hours: dict[str, set[int]] = {}

    def table(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, schema, f"{self.store_dir}/{name}")

    def record(self, ledger: str, schema: str, *values: object) -> None:
        row_df = create_single_row_df(self.spark, schema, *values)
        row_df.write.mode("append").parquet(f"{self.store_dir}/{ledger}")

    def runs(self) -> DataFrame:
        """Return each run's cutoff and its counts of rolled-up, invalid and retained raw rows."""
        return self.table("runs", RUN_LEDGER_SCHEMA)

    def last_run(self) -> Row | None:
        runs = self.runs().withColumn("cutoff", to_epoch_hour("cutoff"))
        return runs.orderBy(F.desc("run_no")).first()

    def loads(self) -> list[Row]:
        return self.table("loads", LOAD_LEDGER_SCHEMA).orderBy("load_no").collect()

    def newest_micros(self) -> int | None:
        """Return the ``received_at`` high-water mark across all loads, in epoch microseconds."""
        return max((load.newest_micros for load in self.loads()), default=None)

    def append(self, readings: DataFrame) -> None:
        """Append rows without validation. The next run rolls up late rows for expired hours."""
        if readings.isEmpty():
            return
        load_id, metrics = uuid.uuid4().hex, Observation()
        (
            readings.withColumn("hour", to_epoch_hour("received_at"))
            .hint("rebalance", "hour")
            .sortWithinPartitions("hour", "zone_id", "sensor_id")
            .observe(
                metrics,
                F.count("*").alias("loaded"),
                F.max(F.unix_micros("received_at")).alias("newest"),
                F.collect_set("hour").alias("hours"),
            )
            .write.partitionBy("hour")
            .parquet(f"{self.store_dir}/raw/load={load_id}")
        )
        self.record(
            "loads",
            LOAD_LEDGER_SCHEMA,
            len(self.loads()),
            load_id,
            metrics.get["loaded"],
            metrics.get["newest"],
        )
        self.own_hours[load_id] = set(metrics.get["hours"])

    def is_retired(self) -> Column:
        """Match raw rows expired by a run, using only partition columns to allow pruning."""
        run = self.last_run()
        if run is None:
            return F.lit(False)
        processed_load_ids = [
            load.load for load in self.loads()[: run.last_load_no + 1]
        ]
        return F.col("load").isin(processed_load_ids) & (F.col("hour") < run.cutoff)

    def raw(self) -> DataFrame:
        """Return the committed readings still in the raw tier, with their ``hour``."""
        is_committed = F.col("load").isin([load.load for load in self.loads()])
        return (
            self.table("raw", RAW)
            .filter(is_committed & ~self.is_retired())
            .drop("load")
        )

    def fold(self, keep_hours: int) -> None:
        """Roll up and expire hours that ended at least ``keep_hours`` before the latest reading.

        The cutoff never decreases, since earlier rows may already be deleted. This is a no-op
        unless the cutoff has advanced or there is a new load.
        """
        if keep_hours < 0:
            raise ValueError("keep_hours must not be negative")
        loads, prev_run = self.loads(), self.last_run()
        if not loads:
            return
        cutoff = (
            self.newest_micros() // (SECONDS_PER_HOUR * MICROS_PER_SECOND) - keep_hours
        )
        run_no = 0
        raw_count = sum(load.loaded for load in loads)
        if prev_run is not None:
            cutoff = max(cutoff, prev_run.cutoff)
            run_no = prev_run.run_no + 1
            raw_count = prev_run.kept + sum(
                load.loaded for load in loads[prev_run.last_load_no + 1 :]
            )
            if (cutoff, len(loads) - 1) == (prev_run.cutoff, prev_run.last_load_no):
                return

        run_id = uuid.uuid4().hex
        expired = self.raw().filter(F.col("hour") < cutoff)
        summaries_dir = f"{self.store_dir}/summaries/run={run_id}"
        aggregate_hourly_readings(expired).write.parquet(summaries_dir)
        summaries = self.spark.read.schema("readings bigint").parquet(summaries_dir)
        rolled_up_count = summaries.agg(F.sum("readings")).first()[0] or 0
        expired_count = expired.count()
        counts = [
            rolled_up_count,
            expired_count - rolled_up_count,
            raw_count - expired_count,
        ]
        self.record(
            "runs",
            RUN_LEDGER_SCHEMA,
            run_no,
            run_id,
            len(loads) - 1,
            from_epoch_hour(cutoff),
            *counts,
        )

    def remove_expired(self) -> None:
        """Delete the expired hour partitions written by this instance."""
        run = self.last_run()
        if run is None or not self.own_hours:
            return
        # Resolve the store's absolute path from a ledger file URI, as store_dir may be relative.
        filesystem, ledger_file = fs.FileSystem.from_uri(self.runs().inputFiles()[0])
        store_dir = ledger_file.rsplit("/", 2)[0]
        for load in self.loads()[: run.last_load_no + 1]:
            hours = self.own_hours.get(load.load, set())
            for hour in [hour for hour in hours if hour < run.cutoff]:
                filesystem.delete_dir(f"{store_dir}/raw/load={load.load}/hour={hour}")
                hours.remove(hour)

    def expired_folders(self) -> DataFrame:
        """Return the ``folder`` of each remaining expired partition, safe to delete at any time."""
        partition_path = F.concat(
            F.lit(f"{self.store_dir}/raw/load="), "load", F.lit("/hour="), "hour"
        )
        expired = self.table("raw", RAW).filter(self.is_retired())
        return (
            expired.select("load", "hour")
            .distinct()
            .select(partition_path.alias("folder"))
        )

    def age(self, keep_hours: int) -> None:
        self.fold(keep_hours)
        self.remove_expired()

    def hourly_history(self) -> DataFrame:
        """Return hourly statistics per sensor from both tiers. Retention affects only ``tier``."""
        run = self.last_run()
        is_rolled_up = F.lit(False) if run is None else F.col("hour") < run.cutoff
        committed_summaries = self.table("summaries", SUMMARIES_SCHEMA).join(
            self.runs(), "run", "left_semi"
        )
        return (
            committed_summaries.drop("run")
            .unionByName(aggregate_hourly_readings(self.raw()))
            .groupBy(SENSOR_HOUR_KEY)
            .agg(
                F.when(is_rolled_up, "SUMMARY").otherwise("RAW").alias("tier"),
                F.sum("readings").alias("readings"),
                F.min("min_moisture").alias("min_moisture"),
                (F.sum("sum_moisture") / F.sum("readings")).alias("avg_moisture"),
                F.max("max_moisture").alias("max_moisture"),
                (F.sum("sum_temperature") / F.sum("readings")).alias("avg_temperature"),
            )
            .withColumn("hour", from_epoch_hour(F.col("hour")))
            .withColumnRenamed("hour", "hour_start")
        )


def reading_retention_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_hours: int | Sequence[int] = (36, 24),
) -> DataFrame:
    """Roll up old readings by hour and return each sensor's hourly history from both tiers.

    Readings after the high-water mark are first appended to the store in ``output_dir``; the source
    table is never modified. Each ``keep_hours`` value is then applied in turn, so a backlog can be
    processed in stages. Invalid readings expire without a summary, and duplicates are all counted.
    """
    store = ReadingStore(
        spark, output_dir or new_output_dir(spark, "reading_retention_job")
    )
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    if (high_water_mark := store.newest_micros()) is not None:
        readings = readings.filter(
            F.col("received_at") > F.timestamp_micros(F.lit(high_water_mark))
        )
    store.append(readings)
    for hours in [keep_hours] if isinstance(keep_hours, int) else keep_hours:
        store.age(hours)
    return store.hourly_history()
