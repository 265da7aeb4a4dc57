"""Test the contents, file layout and query plans of the history store, bucketed by zone and day."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from loamline.plans import expected_sql, history
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.streams import get_file_mtimes
from tests.tables import at, forecast, make_reading, write_tables

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory, awkward_dir):
    """Build a store from the two days of edge-case data, loading the later day first."""
    output_dir = tmp_path_factory.mktemp("store")
    history.zone_history_store(
        spark, awkward_dir, str(output_dir), first_day=date(2024, 3, 31)
    )
    later_day_mtimes = get_file_mtimes(
        output_dir / "readings" / "segment_date=2024-03-31"
    )
    history.zone_history_store(
        spark, awkward_dir, str(output_dir), last_day=date(2024, 3, 30)
    )
    assert (
        later_day_mtimes
        and later_day_mtimes.items() <= get_file_mtimes(output_dir).items()
    )
    return output_dir


def test_catalogue_and_decisions_match_reference_sql(spark, store_dir, awkward_dir):
    store = history.HistoryStore(spark, str(store_dir))

    expected = run_query(awkward_dir, expected_sql.ZONE_HISTORY_STORE_FIXED)
    assert_same_rows(collect_rows(store.catalogue()), expected)
    columns = "zone_id, decision_date AS day, window_end, avg_moisture, rain_probability, decision"
    expected = run_query(
        awkward_dir, f"SELECT {columns} FROM ({expected_sql.DECISION_BACKFILL})"
    )
    assert_same_rows(collect_rows(store.decisions()), expected)


def test_each_partition_has_one_sorted_bucket_file(spark, store_dir):
    catalogue = history.HistoryStore(spark, str(store_dir)).catalogue().collect()
    buckets = {(row.zone_id, str(row.segment_date)): row.bucket_no for row in catalogue}

    for partition in store_dir.glob("*/segment_date=*/bucket_no=*"):
        day, bucket = (
            directory.name.split("=")[1] for directory in (partition.parent, partition)
        )
        [path] = partition.glob("*.parquet")
        rows = [
            (row["zone_id"], row["received_at"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert rows == sorted(rows) and f"_{int(bucket):05}." in path.name
        assert {buckets[zone_id, day] for zone_id, _ in rows} == {int(bucket)}


def test_only_rows_crossing_day_boundary_are_shuffled(spark, store_dir, capsys):
    history.HistoryStore(spark, str(store_dir)).decisions().explain()

    unshuffled_lines = []
    shuffle_count = 0
    shuffle_depth = None
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if shuffle_depth is None or depth <= shuffle_depth:
            shuffle_depth = depth if "Exchange" in line else None
            shuffle_count += "Exchange" in line
            unshuffled_lines.append(line)
    # Both tables feed the windows and the forecast lookup directly; only one small input shuffles.
    plan = "\n".join(unshuffled_lines)
    scans = re.findall(r"FileScan parquet \S*history_([a-z]+).*Bucketed: (\w+)", plan)
    assert scans == [("readings", "true"), ("forecasts", "true")]
    assert shuffle_count == 1 and "Window" in plan


def test_hot_zone_is_bucketed_by_day_and_reads_prune_other_buckets(spark, tmp_path):
    readings = [make_reading(n, at(n * MINUTES_PER_DAY + 118)) for n in range(4)]
    readings += [
        make_reading(9 + n, at(n % 4 * MINUTES_PER_DAY), zone_id=f"zone-{n}")
        for n in range(60)
    ]
    tables = {"soil_readings": readings, "forecast_updates": [forecast(1, at(0), 80)]}
    output_dir = tmp_path / "it's stored"
    history.zone_history_store(
        spark, write_tables(tmp_path / "in", tables), str(output_dir), buckets=8
    )
    # Simulate a new session: the files exist, but the Spark catalog is empty.
    for table_name in history.HistoryStore(spark, str(output_dir)).names.values():
        spark.sql(f"DROP TABLE {table_name}")
    store = history.HistoryStore(spark, str(output_dir))

    north_df = store.decisions().filter("zone_id = 'north'")
    assert north_df.groupBy("rain_probability").count().collect() == [(80, 24)]
    north_segments = store.catalogue().filter("zone_id = 'north'").collect()
    assert len({row.bucket_no for row in north_segments}) > 1
    north_partitions = {
        f"segment_date={row.segment_date}/bucket_no={row.bucket_no}"
        for row in north_segments
    }
    for path in output_dir.glob("readings/*/*/*.parquet"):
        if (
            str(path.parent.relative_to(output_dir / "readings"))
            not in north_partitions
        ):
            # Corrupt the file so the read fails unless this partition is pruned.
            path.write_bytes(b"x" * path.stat().st_size)
    rows = store.zone_history("readings", "north").collect()
    assert sorted(row.reading_id for row in rows) == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="has 8 buckets"):
        history.HistoryStore(spark, str(output_dir), 16)
