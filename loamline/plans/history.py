"""Bucketed storage for readings and forecasts, optimised for window aggregations.

A segment is one zone's rows for one UTC day, which spreads a high-volume zone across buckets. Both
tables are partitioned by date and bucketed identically by segment, with files sorted by zone and
time. Spark uses the bucketing to aggregate windows and look up forecasts locally. Only data that
crosses midnight is shuffled: the last few minutes' partial sums and one forecast per segment.
"""

import hashlib
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import ceil_time, utc_date
from loamline.functions.rules import (
    INTERVAL_SECONDS,
    START,
    WINDOW_SECONDS,
    decision,
    is_complete_forecast,
    is_valid_reading,
)
from loamline.operators.tables import (
    load_metadata,
    new_output_dir,
    path_exists,
    save_metadata,
)
from loamline.operators.windows import explode_pane_ticks, aggregate_panes
from loamline.sources.schemas import FORECAST_UPDATES_SCHEMA, SOIL_READINGS_SCHEMA

BUCKETS = 16
TABLE_SCHEMAS = {"readings": SOIL_READINGS_SCHEMA, "forecasts": FORECAST_UPDATES_SCHEMA}
# Spark cannot bucket by a partition column, so ``day`` duplicates ``segment_date``.
SEGMENT_KEY = ["zone_id", "day"]
TICK_FIELDS = ["window_end", "readings", "moisture", "forecast"]


def union(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class HistoryStore:
    """Readings and forecasts tables in one directory, registered in the session catalog on init."""

    def __init__(self, spark: SparkSession, store_dir: str, buckets: int | None = None):
        """Open or create a store. Raise ValueError if ``buckets`` differs from the saved count."""
        layout = load_metadata(spark, f"{store_dir}/layout")
        if layout is None:
            layout = {"buckets": buckets or BUCKETS}
            save_metadata(spark, f"{store_dir}/layout", layout)
        if buckets not in (None, layout["buckets"]):
            raise ValueError(
                f"the store in {store_dir} has {layout['buckets']} buckets"
            )
        self.spark = spark
        self.buckets = layout["buckets"]
        # Use an absolute path, since the catalog resolves relative paths against the warehouse.
        layout_file = spark.read.text(f"{store_dir}/layout").inputFiles()[0]
        store_dir = unquote(layout_file).rsplit("/", 2)[0]
        suffix = hashlib.sha256(f"{store_dir} {self.buckets}".encode()).hexdigest()[:16]
        self.names = {table: f"history_{table}_{suffix}" for table in TABLE_SCHEMAS}

        for table, name in self.names.items():
            location = f"{store_dir}/{table}".replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {name}
                ({TABLE_SCHEMAS[table]}, day date, segment_date date, bucket_no int)
                USING parquet PARTITIONED BY (segment_date, bucket_no)
                CLUSTERED BY (zone_id, day) SORTED BY (zone_id, received_at)
                INTO {self.buckets} BUCKETS LOCATION '{location}'
            """)
            if path_exists(spark, f"{store_dir}/{table}"):
                spark.catalog.recoverPartitions(name)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.names[table])

    def bucket_of(self, zone_id: Column, day: Column) -> Column:
        """Return a segment's bucket number, matching Spark's own bucket assignment."""
        return F.pmod(F.hash(zone_id, day), F.lit(self.buckets))

    def load_day(self, readings: DataFrame, updates: DataFrame, day: date) -> None:
        """Overwrite a day's partitions with valid readings and complete forecasts received that day."""
        start, end = (
            datetime.combine(day, bound, timezone.utc) for bound in (time.min, time.max)
        )
        valid_dfs = [
            readings.filter(is_valid_reading()),
            updates.filter(is_complete_forecast()),
        ]
        for name, df in zip(self.names.values(), valid_dfs):
            segments = (
                df.filter(F.col("received_at").between(start, end))
                .withColumn("day", utc_date("received_at"))
                .withColumn("bucket_no", self.bucket_of(F.col("zone_id"), F.col("day")))
                .repartition(self.buckets, *SEGMENT_KEY)
            )
            self.spark.sql(
                f"INSERT OVERWRITE {name} PARTITION (segment_date = '{day}', bucket_no) "
                "SELECT * FROM {segments}",
                segments=segments,
            )

    def zone_history(self, table: str, zone_id: str) -> DataFrame:
        """Return one zone's rows, using partition pruning to read only its bucket for each day."""
        bucket_filter = F.col("bucket_no") == self.bucket_of(
            F.lit(zone_id), F.col("segment_date")
        )
        return self.table(table).filter(bucket_filter & (F.col("zone_id") == zone_id))

    def decisions(self) -> DataFrame:
        """Return each window's mean moisture, rain probability, decision and end date (``day``)."""
        readings = self.table("readings")
        tick_day = utc_date("window_end")
        forecast_struct = F.struct("received_at", "update_id", "rain_probability")
        forecasts = (
            self.table("forecasts")
            .groupBy(
                *SEGMENT_KEY,
                ceil_time("received_at", INTERVAL_SECONDS).alias("window_end"),
            )
            .agg(F.max(forecast_struct).alias("forecast"))
        )

        def compute_tick_sums(df: DataFrame) -> DataFrame:
            return explode_pane_ticks(aggregate_panes(df, keys=SEGMENT_KEY))

        # Carry over state from earlier segments: pre-midnight partial sums and the latest forecast.
        last_window_day = utc_date(
            F.col("received_at") + timedelta(seconds=WINDOW_SECONDS)
        )
        carried_sums = compute_tick_sums(
            readings.filter(last_window_day > F.col("day"))
        )
        carried_sums = carried_sums.filter(tick_day > F.col("day")).withColumn(
            "day", tick_day
        )
        prior_days_window = (
            Window.partitionBy("zone_id")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carried_forecasts = (
            union(
                forecasts,
                readings.select(SEGMENT_KEY).distinct(),
                carried_sums.select(SEGMENT_KEY),
            )
            .groupBy(SEGMENT_KEY)
            .agg(F.max("forecast").alias("forecast"))
            .withColumn("forecast", F.max("forecast").over(prior_days_window))
        )
        carryover = union(carried_sums, carried_forecasts).repartition(
            self.buckets, *SEGMENT_KEY
        )

        # Spark preserves bucket partitioning through a join but not a union, so first collect each
        # side into one row per segment. The arrays hold only a few entries per minute of the day.
        def collect_by_segment(df: DataFrame, output_col: str) -> DataFrame:
            fields = [
                (F.col(field) if field in df.columns else F.lit(None))
                .cast(dtype)
                .alias(field)
                for field, dtype in carryover.select(TICK_FIELDS).dtypes
            ]
            return df.groupBy(SEGMENT_KEY).agg(
                F.collect_list(F.struct(fields)).alias(output_col)
            )

        same_day_sums = compute_tick_sums(readings).filter(tick_day == F.col("day"))
        tick_arrays = F.array_compact(
            F.array("taken_over", "own_sums", "own_forecasts")
        )
        latest_forecast = F.max("forecast").over(
            Window.partitionBy(*SEGMENT_KEY).orderBy("window_end")
        )
        return (
            collect_by_segment(carryover, "taken_over")
            .join(
                collect_by_segment(same_day_sums, "own_sums").hint("merge"),
                SEGMENT_KEY,
                "left",
            )
            .join(
                collect_by_segment(forecasts, "own_forecasts").hint("merge"),
                SEGMENT_KEY,
                "left",
            )
            .select(*SEGMENT_KEY, F.inline(F.flatten(tick_arrays)))
            .groupBy(*SEGMENT_KEY, "window_end")
            .agg(
                (F.sum("moisture") / F.sum("readings")).alias("avg_moisture"),
                F.max("forecast").alias("forecast"),
            )
            .withColumn(
                "rain_probability",
                F.coalesce(latest_forecast["rain_probability"], F.lit(0)),
            )
            .filter(F.col("avg_moisture").isNotNull())
            .withColumn("decision", decision("avg_moisture", F.col("rain_probability")))
            .drop("forecast")
        )

    def catalogue(self) -> DataFrame:
        """List each segment with its bucket, row counts, time range and decision counts."""
        time_bounds = [
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        ]
        table_stats = [
            self.table(table)
            .groupBy(*SEGMENT_KEY, "bucket_no")
            .agg(F.count("*").alias(table), *time_bounds)
            for table in TABLE_SCHEMAS
        ]
        start_count = F.count_if(F.col("decision") == START).alias("starts")
        decision_counts = (
            self.decisions()
            .groupBy(SEGMENT_KEY)
            .agg(F.count("*").alias("decisions"), start_count)
        )

        def sum_or_zero(col_name: str) -> Column:
            return F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)

        return (
            union(*table_stats, decision_counts)
            .groupBy("zone_id", F.col("day").alias("segment_date"))
            .agg(
                F.max("bucket_no").alias("bucket_no"),
                *map(sum_or_zero, TABLE_SCHEMAS),
                F.min("first").alias("first_received_at"),
                F.max("last").alias("last_received_at"),
                sum_or_zero("decisions"),
                sum_or_zero("starts"),
            )
            .filter(F.col("bucket_no").isNotNull())
        )


def zone_history_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load readings and forecasts into the history store day by day, and list its segments.

    Both date bounds are optional. The last day is reloaded at the end to pick up rows that arrive
    during a long load. A new store defaults to 16 ``buckets``. The bucket count determines the
    number of read tasks, so size it for the cluster.
    """
    store = HistoryStore(
        spark, output_dir or new_output_dir(spark, "zone_history_store"), buckets
    )

    def read_inputs() -> tuple[DataFrame, DataFrame]:
        return (
            spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
                f"{data_dir}/soil_readings.parquet"
            ),
            spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
                f"{data_dir}/forecast_updates.parquet"
            ),
        )

    received_dates = (
        union(*read_inputs()).agg(F.collect_set(utc_date("received_at"))).first()[0]
    )
    days = sorted(
        day for day in received_dates if (first_day or day) <= day <= (last_day or day)
    )
    for day in days + days[-1:]:
        store.load_day(*read_inputs(), day)
    return store.catalogue()
