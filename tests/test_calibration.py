"""Tests for sensor calibration from manual probe checks: offsets, backtesting and streaming."""

import pytest

from loamline.plans import calibration
from loamline.streaming import expected_sql
from loamline.streaming.live_calibration import calibrated_reading_stream
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.streams import split_by_fractions
from tests.tables import (
    append_file,
    at,
    make_sensor_check,
    delete_last_commits,
    make_reading,
    write_tables,
)


def test_offset_requires_two_checks_and_ignores_single_outlier(spark, tmp_path):
    readings = [make_reading(minute, at(minute), 38.0) for minute in range(50)]
    checks = [
        make_sensor_check(1, at(10, 59), 33.0),
        make_sensor_check(2, at(20), 33.0),
        make_sensor_check(3, at(30), 90.0),
    ]
    checks += [make_sensor_check(4, at(80), 33.0)]
    data_dir = write_tables(
        tmp_path, {"soil_readings": readings, "sensor_checks": checks}
    )

    versions_df = calibration.sensor_calibration_history(spark, data_dir).orderBy(
        "valid_from"
    )

    assert [
        (v["valid_from"], v["valid_to"], v["moisture_offset"])
        for v in collect_rows(versions_df)
    ] == [
        (at(11), at(21), 0.0),
        (at(21), at(31), 5.0),
        (at(31), None, 5.0),
    ]


def test_offsets_reduce_out_of_sample_error(spark, sample_dir):
    daily_metrics = collect_rows(calibration.calibration_backtest(spark, sample_dir))

    raw_error, calibrated_error = (
        sum(day["visits"] * day[name] for day in daily_metrics)
        for name in ("raw_error", "calibrated_error")
    )
    assert calibrated_error < 0.95 * raw_error


def test_ranking_audit_scores_only_sensors_with_enough_checks(spark):
    ranks = list(enumerate("abcd", 1))
    ranking_df = spark.createDataFrame(ranks, "fault_rank long, sensor_id string")
    errors_by_sensor = {
        "a": [5.0, -7.0],
        "b": [9.0, None],
        "c": [9.0, 4.9],
        "d": [6.0, 6.0, 0.0],
    }
    errors_df = spark.createDataFrame(
        [
            (sensor, error)
            for sensor, sensor_errors in errors_by_sensor.items()
            for error in sensor_errors
        ],
        "sensor_id string, error double",
    )

    audit_df = calibration.audit_ranking(
        ranking_df, errors_df, [30, 75, 100], fault_points=5.0
    )

    assert sorted(map(tuple, audit_df.collect())) == [
        (30, 2, 1, 1, 1, 1.0, 0.5),
        (75, 3, 2, 1, 1, 0.5, 0.5),
        (100, 4, 3, 2, 0, pytest.approx(2 / 3), 1.0),
    ]


def test_stream_matches_batch_when_either_input_lags(
    spark, tmp_path, awkward_tables, awkward_dir
):
    data_dir = write_tables(tmp_path / "in", {})
    output_dir = tmp_path / "out"
    reading_batches = split_by_fractions(awkward_tables["soil_readings"], [0.4, 0.9])
    check_batches = split_by_fractions(
        awkward_tables["sensor_checks"], [0.55, 0.6], "checked_at"
    )

    output_counts = []
    for batch_index, (reading_batch, check_batch) in enumerate(
        zip(reading_batches, check_batches)
    ):
        append_file(data_dir, "soil_readings", reading_batch)
        append_file(data_dir, "sensor_checks", check_batch)
        if batch_index == 2:
            delete_last_commits(output_dir)
            calibrated_reading_stream(spark, data_dir, str(output_dir))
        result_df = calibrated_reading_stream(
            spark, data_dir, str(output_dir), finish=batch_index == 2
        )
        output_counts.append(result_df.count())

    assert 0 < output_counts[0] < output_counts[1] < output_counts[2]
    assert_same_rows(
        collect_rows(result_df),
        run_query(awkward_dir, expected_sql.CALIBRATED_READING_STREAM),
    )
