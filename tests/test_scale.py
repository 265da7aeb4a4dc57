"""Scalability tests for cases that small result checks miss: skew, long chains and query plans."""

import contextlib
import io
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loamline.operators.ordering import (
    as_of_join,
    with_run_number,
    with_running_aggregates,
)
from loamline.plans import decision_log, decisions, expected_sql, maps, readings
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.tables import (
    append_file,
    at,
    make_decision_payload,
    make_envelope,
    message,
    make_reading,
    write_tables,
    zone,
)


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def one_hot_key(spark):
    rng = random.Random(0)
    values = [rng.choice([None, 1, 1, 1, 1, 2]) for _ in range(500)] + [7] * 1500
    rows = [("hot", n, value) for n, value in enumerate(values)] + [
        ("cold", 0, 5),
        ("warm", 0, None),
    ]
    return values, spark.createDataFrame(rows, "key string, n int, value int")


def test_running_aggregates_span_partitions(one_hot_key):
    values, df = one_hot_key

    result_df = with_running_aggregates(
        df, ["key"], ["n"], total=(F.sum, F.col("value")), last=(F.max, F.col("n"))
    )

    totals = accumulate((value or 0 for value in values), initial=0)
    assert sorted(result_df.select("key", "n", "total", "last").collect()) == [
        ("cold", 0, 0, None),
        *[
            ("hot", n, total, n - 1 if n else None)
            for n, total in zip(range(len(values)), totals)
        ],
        ("warm", 0, 0, None),
    ]


def test_run_numbers_are_consistent_across_partitions(one_hot_key):
    values, df = one_hot_key

    result_df = with_run_number(df, ["key"], ["n"], F.col("value")).filter(
        F.col("key") == "hot"
    )

    change_flags = [n == 0 or value != values[n - 1] for n, value in enumerate(values)]
    assert [row.run_no for row in result_df.orderBy("n").collect()] == list(
        accumulate(change_flags)
    )


def test_hot_key_is_split_across_partitions(one_hot_key):
    _, df = one_hot_key

    result_df = with_run_number(df, ["key"], ["n"], F.col("value")).filter(
        F.col("key") == "hot"
    )

    assert result_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_includes_exact_matches(spark, one_hot_key, forward):
    _, df = one_hot_key
    version_times = [100, 101, 1200]
    versions_df = spark.createDataFrame(
        [("hot", n, n) for n in version_times], "key string, n int, version int"
    )

    for row in as_of_join(df, versions_df, "key", "n", forward).collect():
        candidates = [
            n
            for n in version_times
            if row.key == "hot" and (n >= row.n if forward else n <= row.n)
        ]
        assert row.version == (min if forward else max)(candidates, default=None)


@pytest.fixture
def no_broadcasts(spark):
    """Simulate large tables by disabling auto-broadcast and lowering skew thresholds to kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_zone_lookup_join_splits_skewed_partition(spark, tmp_path, no_broadcasts):
    rng = random.Random(0)
    other_zones = [f"zone-{n}" for n in range(100)]
    data_dir = write_tables(
        tmp_path, {"zones": [zone(name) for name in ["hot", *other_zones]]}
    )
    for first_id in range(0, 8000, 2000):
        rows = [
            make_reading(
                n,
                at(seconds=n),
                100 * rng.random(),
                "hot" if n % 2 else rng.choice(other_zones),
            )
            for n in range(first_id, first_id + 2000)
        ]
        append_file(tmp_path, "soil_readings", rows)

    unmatched_df = readings.unknown_zone_readings(
        spark, data_dir, str(tmp_path / "out")
    )

    hot_zone_df = spark.read.parquet(str(tmp_path / "out" / "readings")).filter(
        F.col("zone_id") == "hot"
    )
    rows_per_task = [
        row["count"]
        for row in hot_zone_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert unmatched_df.isEmpty()
    assert sum(rows_per_task) == 4000
    assert max(rows_per_task) <= 2000


def test_irrigation_lockout_handles_long_chain_of_cycles(spark, tmp_path):
    rng = random.Random(0)
    offsets = accumulate(rng.choice([0, 60, 600, 900, 1799]) for _ in range(1500))
    messages = [
        message(
            n,
            at(seconds=seconds),
            make_envelope(str(n), "Any", make_decision_payload(), str(n)),
        )
        for n, seconds in enumerate(offsets)
    ]
    data_dir = write_tables(
        tmp_path, {"decision_messages": messages, "zones": [zone("north")]}
    )

    cycles = collect_rows(decision_log.irrigation_lockout(spark, data_dir))

    assert len(cycles) > 300
    assert_same_rows(cycles, run_query(data_dir, expected_sql.IRRIGATION_LOCKOUT))


def test_dry_patches_handles_long_chains_of_zones(spark, tmp_path):
    zones = [zone(f"zone-{n:04}", 0.0, 170 + 0.012 * n) for n in range(3000)]
    rows = [
        make_reading(n, at(0), 50.0 if n == 1000 else 10.0, f"zone-{n:04}")
        for n in range(3000)
    ]
    data_dir = write_tables(tmp_path, {"zones": zones, "soil_readings": rows})

    patches_df = (
        maps.dry_patches(spark, data_dir).groupBy("patch_id", "patch_zones").count()
    )

    assert sorted(patches_df.collect()) == [
        ("zone-0000", 1000, 1000),
        ("zone-1001", 1999, 1999),
    ]


def test_neighbour_index_does_not_enumerate_pairs_in_dense_cluster(spark):
    rng = random.Random(0)
    dense_zones = [
        (str(n), -16 + rng.random() / 1000, -53 + rng.random() / 1000)
        for n in range(5000)
    ]
    zones_df = spark.createDataFrame(
        dense_zones, "zone_id string, latitude double, longitude double"
    )

    cell_members_df, neighbour_cells_df = maps.build_neighbour_index(zones_df, 1500.0)

    assert neighbour_cells_df.count() <= 8 * len(dense_zones)
    cell_sizes_df = cell_members_df.groupBy("cell").count()
    neighbour_counts_df = (
        neighbour_cells_df.join(cell_sizes_df, "cell")
        .groupBy("zone_id")
        .agg(F.sum("count").alias("neighbours"))
    )
    assert neighbour_counts_df.groupBy("neighbours").count().collect() == [
        (len(dense_zones), len(dense_zones))
    ]


def test_window_plan_prunes_columns_and_avoids_shuffle_for_forecast_join(
    spark, sample_dir
):
    windows_df = decisions.window_latest_forecast(spark, sample_dir)
    windows_df.collect()

    plan = get_physical_plan(windows_df)

    assert "reading_id" not in plan
    assert "PushedFilters: [IsNotNull(sensor_id)" in plan
    assert "Exchange" not in plan.split("Union")[0]
