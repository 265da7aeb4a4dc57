"""Test persisted job output: side outputs, idempotent loads and the CLI."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loamline.__main__ import discover_jobs, main, parse_setting
from loamline.plans import expected_sql, forecasts, moisture, readings, replay
from loamline.sources.expected_sql import REQUESTS_CTE, VALID_READINGS_CTE
from loamline.streaming import delivery, live_tables, monitoring
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.tables import append_file, at, event, make_reading


def count(data_dir, sql):
    return len(run_query(data_dir, sql))


@pytest.mark.parametrize(
    "job, sql",
    [
        (readings.reading_archive_load, expected_sql.READING_ARCHIVE_LOAD),
        (forecasts.forecast_hourly_merge, expected_sql.FORECAST_HOURLY_MERGE),
        (moisture.zone_trend_incremental, expected_sql.ZONE_TREND_INCREMENTAL),
    ],
    ids=["archive", "forecasts", "trend"],
)
def test_daily_loads_are_idempotent_and_order_independent(
    spark, tmp_path, awkward_dir, job, sql
):
    first_day = date(2024, 3, 30)
    second_day = date(2024, 3, 31)

    result_df = job(
        spark, awkward_dir, str(tmp_path), [second_day, first_day, first_day]
    )

    assert_same_rows(collect_rows(result_df), run_query(awkward_dir, sql))
    if job is readings.reading_archive_load:
        rejected_count = count(
            awkward_dir, f"WITH {REQUESTS_CTE} FROM requests WHERE reason IS NOT NULL"
        )
        assert (
            spark.read.parquet(str(tmp_path / "quarantine")).count() == rejected_count
        )


def test_rejected_replay_files_are_reported_with_reason(spark, tmp_path, awkward_dir):
    replay.replay_csv_load(spark, awkward_dir, str(tmp_path))

    reference_sql = f"""
        SELECT file_id, status, bad_line_no
        FROM ({expected_sql.REPLAY_FILE_SUMMARY}) WHERE status <> 'OK'
    """
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "refused_files"))),
        run_query(awkward_dir, reference_sql),
    )


def test_every_valid_reading_is_aggregated_or_routed_to_side_output(
    spark, tmp_path, awkward_dir
):
    windows_df = monitoring.tumbling_window_stream(
        spark, awkward_dir, str(tmp_path), finish=True
    )

    untimely_count = spark.read.parquet(str(tmp_path / "untimely")).count()
    assert untimely_count > 0
    assert windows_df.agg(F.sum("readings")).first()[0] + untimely_count == count(
        awkward_dir, f"WITH {VALID_READINGS_CTE} FROM valid"
    )


def test_invalid_zone_events_are_quarantined(spark, tmp_path, awkward_dir):
    live_tables.zone_registry_upsert(spark, awkward_dir, str(tmp_path))

    quarantined_df = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .select("event_id", "violation")
        .distinct()
    )
    reference_sql = (
        f"SELECT event_id, violation FROM ({expected_sql.ZONE_INVARIANT_VIOLATIONS})"
    )
    assert_same_rows(
        collect_rows(quarantined_df), run_query(awkward_dir, reference_sql)
    )


def test_rekey_assigns_each_zone_to_one_partition_without_data_loss(
    spark, tmp_path, awkward_dir, awkward_tables
):
    messages = collect_rows(
        delivery.zone_rekey_stream(spark, awkward_dir, str(tmp_path))
    )

    assignments = {(row["message_key"], row["partition_no"]) for row in messages}
    assert len(assignments) == len({key for key, _ in assignments})
    assert {partition for _, partition in assignments} <= set(range(16))
    rejected_count = spark.read.parquet(str(tmp_path / "set_aside")).count()
    assert len(messages) + rejected_count == len(awkward_tables["telemetry_messages"])


def test_event_deduplication_is_idempotent(spark, tmp_path, awkward_dir):
    deduped_df = delivery.event_dedup_stream(spark, awkward_dir)
    deduped_df.write.parquet(str(tmp_path / "telemetry_messages.parquet"))

    assert_same_rows(
        collect_rows(delivery.event_dedup_stream(spark, str(tmp_path))),
        collect_rows(deduped_df),
    )


def test_late_registration_releases_buffered_readings_from_registration_time(
    spark, tmp_path
):
    dirs = [str(tmp_path / name) for name in ("in", "out")]
    append_file(dirs[0], "soil_readings", [make_reading(n, at(n)) for n in range(4)])
    append_file(dirs[0], "zone_events", [])
    assert delivery.registered_zone_filter_stream(spark, *dirs).first()[2:] == (0, 4)

    append_file(
        dirs[0],
        "zone_events",
        [event("a", "ZoneRegistered", at(1), zone_id="north", hectares=2.0)],
    )

    assert delivery.registered_zone_filter_stream(spark, *dirs).first()[2:] == (3, 1)
    assert [
        row.reading_id for row in spark.read.parquet(f"{dirs[1]}/held_back").collect()
    ] == [0]


def test_cli_runs_job_with_settings(spark, tmp_path, awkward_dir):
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        main(
            [
                "driest_zones_hourly",
                awkward_dir,
                "top=1",
                "--save",
                str(tmp_path / "result"),
            ]
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", original_time_zone)
        spark.conf.unset("spark.sql.parquet.outputTimestampType")

    reference_sql = f"FROM ({expected_sql.DRIEST_ZONES_HOURLY}) WHERE dry_rank = 1"
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "result"))),
        run_query(awkward_dir, reference_sql),
    )
    assert parse_setting("last_day=2024-03-31") == ("last_day", date(2024, 3, 31))
    assert parse_setting("output_dir=2024") == ("output_dir", "2024")
    assert all(job.__doc__ for job in discover_jobs().values())
