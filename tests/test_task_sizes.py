"""Tests that task count, not task size, grows with the input, and that results are unchanged."""

import pytest
from pyspark.sql import functions as F

from loamline.operators import tables
from loamline.operators.windows import aggregate_windows_ending_at
from loamline.plans import expected_sql, sensors
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.tables import append_file, at, make_reading, write_tables
from tests.test_scale import get_physical_plan

# One sensor that is stuck on each value for 25 minutes and changes zone every 70 minutes.
READINGS = [
    make_reading(n, at(n), float(n // 25), f"zone-{n // 70 % 2}") for n in range(600)
]


@pytest.fixture
def data_dir(tmp_path, monkeypatch):
    """Write the readings and a second file of conflicting duplicates, enough for 120 small tasks."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    duplicates = [
        make_reading(1000 + n, at(1000 + n), 99.0, "east", measured_at=at(n))
        for n in range(600)
    ]
    append_file(tmp_path, "soil_readings", duplicates)
    return write_tables(tmp_path, {"soil_readings": READINGS})


def test_sensor_zone_history_repartitions_readings_before_sorting(spark, data_dir):
    runs_df = sensors.compute_hourly_runs(
        spark.read.parquet(f"{data_dir}/soil_readings.parquet"), "zone_id"
    )

    assert "Sort" not in get_physical_plan(runs_df).split("Exchange")[-1]
    assert runs_df.rdd.getNumPartitions() >= 120
    zone_history = collect_rows(sensors.sensor_zone_history(spark, data_dir))
    assert_same_rows(
        zone_history, run_query(data_dir, expected_sql.SENSOR_ZONE_HISTORY)
    )


def test_stuck_sensor_runs_are_merged_across_small_partitions(spark, data_dir):
    runs_df = sensors.stuck_sensor_runs(spark, data_dir)

    assert "Sort" not in get_physical_plan(runs_df).split("Exchange")[-1]
    assert sorted(runs_df.select("moisture", "readings").collect()) == [
        (n, 25) for n in range(24)
    ]


@pytest.mark.parametrize("probes", [30, 120])
def test_task_size_stays_bounded_with_more_hourly_sensors(
    spark, tmp_path, monkeypatch, probes
):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    rows = [
        make_reading(10 * probe + hour, at(60 * hour), 20.0, sensor_id=f"probe-{probe}")
        for probe in range(probes)
        for hour in range(10)
    ]
    data_dir = write_tables(tmp_path, {"soil_readings": rows})

    runs_df = sensors.stuck_sensor_runs(spark, data_dir)

    task_sizes_df = (
        runs_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .sum("readings")
    )
    readings_per_task = [reading_count for _, reading_count in task_sizes_df.collect()]
    assert sum(readings_per_task) == len(rows)
    assert max(readings_per_task) <= 60
    assert_same_rows(
        collect_rows(runs_df), run_query(data_dir, expected_sql.STUCK_SENSOR_RUNS)
    )


def test_requested_windows_are_partitioned_not_broadcast(spark, data_dir, monkeypatch):
    readings_df = spark.read.parquet(f"{data_dir}/soil_readings.parquet")
    window_ends_df = spark.createDataFrame(
        [("zone-0", at(n)) for n in (-1, 2, 27, 72)],
        "zone_id string, window_end timestamp",
    )
    original_checkpoint = type(readings_df).checkpoint
    checkpoint_calls = []

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_calls.append(
            (get_physical_plan(df), checkpointed_df.rdd.getNumPartitions())
        )
        return checkpointed_df

    monkeypatch.setattr(type(readings_df), "checkpoint", checkpoint_spy)

    windows_df = aggregate_windows_ending_at(window_ends_df, readings_df).orderBy(
        "window_end"
    )

    window_stats = windows_df.select("readings", "avg_moisture").collect()
    assert window_stats == [(0, None), (3, 0.0), (6, 0.5), (3, 2.0)]
    assert not any("Broadcast" in plan for plan, _ in checkpoint_calls)
    assert max(num_partitions for _, num_partitions in checkpoint_calls) >= 120
