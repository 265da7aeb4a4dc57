"""Tests that retention moves readings between storage tiers without changing their aggregates."""

import pyarrow.parquet as pq
import pytest

from loamline.plans import expected_sql
from loamline.plans.retention import ReadingStore, reading_retention_job
from loamline.sources.schemas import SOIL_READINGS_SCHEMA
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.tables import append_file, at, make_reading

# Each hour has two valid readings and one out-of-range reading. The first is exactly on the hour.
SIX_HOURS_OF_READINGS = [
    make_reading(3 * hour + n, at(60 * hour + 20 * n), moisture)
    for hour in range(6)
    for n, moisture in enumerate([10.0 + hour, 30.0, 250.0])
]


def make_readings_df(spark, rows):
    return spark.createDataFrame(rows, SOIL_READINGS_SCHEMA)


def read_stored_ids(store_dir):
    files = (store_dir / "raw").rglob("*.parquet")
    return sorted(
        n for file in files for n in pq.read_table(file)["reading_id"].to_pylist()
    )


def read_hourly_stats(store):
    rows = sorted(
        collect_rows(store.hourly_history()), key=lambda row: row["hour_start"]
    )
    return [(row["tier"], row["readings"], row["avg_moisture"]) for row in rows]


def expected_hourly_stats(folded):
    return [
        ("SUMMARY" if hour < folded else "RAW", 2, 20 + hour / 2) for hour in range(6)
    ]


def read_run_ledger(store):
    runs = collect_rows(store.runs().orderBy("run_no"))
    return [
        (run["cutoff"], run["folded"], run["discarded"], run["kept"]) for run in runs
    ]


@pytest.fixture
def store(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    store.append(make_readings_df(spark, SIX_HOURS_OF_READINGS))
    return store


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_combined_tiers_match_expected_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_query(data_dir, expected_sql.READING_RETENTION_JOB)

    result_df = reading_retention_job(spark, data_dir)

    assert result_df.columns == list(expected[0])
    assert_same_rows(collect_rows(result_df), expected)


def test_deletes_expired_rows_and_records_runs_in_ledger(store, tmp_path):
    for keep_hours in (4, 2, 2, 3):
        store.age(keep_hours)

    assert read_stored_ids(tmp_path) == list(range(9, 18))
    assert read_hourly_stats(store) == expected_hourly_stats(folded=3)
    assert read_run_ledger(store) == [(at(60), 2, 1, 15), (at(180), 4, 2, 9)]


def test_ignores_uncommitted_summaries_after_crash_before_ledger_write(
    store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "record", lambda *args: 1 / 0)
        store.age(2)
    assert read_hourly_stats(store) == expected_hourly_stats(folded=0)

    store.age(2)

    assert read_hourly_stats(store) == expected_hourly_stats(folded=3)


def test_crash_between_rollup_and_deletion_does_not_double_count(store, tmp_path):
    store.fold(2)
    assert read_stored_ids(tmp_path) == list(range(18))
    assert read_hourly_stats(store) == expected_hourly_stats(folded=3)

    store.age(2)

    assert read_stored_ids(tmp_path) == list(range(9, 18))
    assert read_hourly_stats(store) == expected_hourly_stats(folded=3)


def test_expired_directories_from_another_process_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    reopened_store = ReadingStore(spark, str(tmp_path))

    reopened_store.age(2)

    expired_dirs = [
        row["folder"] for row in collect_rows(reopened_store.expired_folders())
    ]
    ids = [
        n
        for path in expired_dirs
        for n in pq.read_table(path)["reading_id"].to_pylist()
    ]
    assert sorted(ids) == list(range(9))
    assert read_hourly_stats(reopened_store) == expected_hourly_stats(folded=3)


def test_late_reading_is_merged_into_hourly_summary(spark, store):
    store.age(2)
    store.append(make_readings_df(spark, [make_reading(99, at(5), 50.0)]))
    stats_before = read_hourly_stats(store)

    store.age(2)

    assert (
        stats_before
        == read_hourly_stats(store)
        == [("SUMMARY", 3, 30.0), *expected_hourly_stats(folded=3)[1:]]
    )
    assert read_run_ledger(store)[-1] == (at(180), 1, 0, 9)


def test_job_ingests_each_reading_exactly_once(spark, tmp_path):
    for batch in (SIX_HOURS_OF_READINGS[:8], SIX_HOURS_OF_READINGS[8:], []):
        append_file(tmp_path, "soil_readings", batch)
        reading_retention_job(
            spark, str(tmp_path), str(tmp_path / "store"), keep_hours=2
        )

    assert read_hourly_stats(
        ReadingStore(spark, str(tmp_path / "store"))
    ) == expected_hourly_stats(folded=3)
