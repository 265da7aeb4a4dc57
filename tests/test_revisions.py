"""Tests that late readings revise published decisions, converging to the batch result."""

from collections import Counter

from loamline.functions.rules import is_valid_reading
from loamline.operators.windows import aggregate_trailing_windows, with_latest_forecast
from loamline.streaming import revisions
from tests.comparison import assert_same_rows, collect_rows
from tests.streams import split_by_fractions, write_ordered_deliveries
from tests.tables import append_file, at, forecast, make_reading

MINUTES_PER_YEAR = 365 * 24 * 60


def test_late_reading_retracts_and_replaces_published_start_decision(spark, tmp_path):
    dirs = [str(tmp_path / "in"), str(tmp_path / "out")]

    def run_revision_stream(**options):
        log_df = revisions.decision_revision_stream(
            spark, *dirs, window_seconds=30, **options
        )
        return sorted(tuple(row.values())[1:] for row in collect_rows(log_df))

    # The second forecast arrives after the window ends but before the revision.
    forecasts = [forecast(1, at(-MINUTES_PER_YEAR), 10), forecast(2, at(2), 90)]
    append_file(dirs[0], "forecast_updates", forecasts)
    future_reading = make_reading(2, at(1), 5.0, measured_at=at(MINUTES_PER_YEAR))
    append_file(
        dirs[0], "soil_readings", [make_reading(1, at(0, 50), 20.0), future_reading]
    )
    assert run_revision_stream() == []

    late_reading = make_reading(3, at(600, 1), 60.0, measured_at=at(0, 40))
    append_file(dirs[0], "soil_readings", [late_reading])
    first_revision = (at(1), 1, at(1), 1, 20.0, 10, "START_IRRIGATION", None)
    assert run_revision_stream() == [(*first_revision, False)]

    assert run_revision_stream(finish=True) == [
        (*first_revision, True),
        (at(1), 2, at(601), 2, 40.0, 10, "SKIP_IRRIGATION", "START_IRRIGATION", False),
        (
            at(MINUTES_PER_YEAR),
            1,
            at(MINUTES_PER_YEAR),
            1,
            5.0,
            90,
            "SKIP_IRRIGATION",
            None,
            False,
        ),
    ]


def test_adjacent_windows_share_one_forecast_lookup(spark, tmp_path):
    first_tick = int(at(0).timestamp()) // 60
    ticks = [*range(first_tick, first_tick + 500), first_tick + 777, first_tick + 5000]
    additions_df = spark.createDataFrame(
        [("north", tick, 1) for tick in ticks],
        "zone_id string, tick bigint, readings bigint",
    )
    forecast_minutes = [-MINUTES_PER_YEAR, -3, 1, 255, 600, 601, 778, 4999, 5001]
    append_file(
        tmp_path, "forecast_updates", [forecast(n, at(n), 10) for n in forecast_minutes]
    )
    forecasts_df = spark.read.parquet(f"{tmp_path}/forecast_updates.parquet")

    changes = revisions.build_tick_changes(additions_df, forecasts_df, 60).collect()

    lookup_ticks = [row.tick for row in changes if row.forecast is None]
    update_id_by_tick = {
        row.tick: row.forecast.update_id for row in changes if row.forecast
    }
    assert len(lookup_ticks) - len(ticks) < 50
    for tick in ticks:
        latest_id = max(
            update_id_by_tick[t]
            for t in lookup_ticks
            if t <= tick and t in update_id_by_tick
        )
        assert latest_id == max(n for n in forecast_minutes if first_tick + n <= tick)


def test_latest_revisions_match_batch_result_with_out_of_order_files(
    spark, tmp_path, awkward_tables
):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    first_rows, middle_rows, last_rows = split_by_fractions(
        awkward_tables["soil_readings"], (0.3, 0.6)
    )
    write_ordered_deliveries(
        data_dir, "soil_readings", [middle_rows, first_rows, last_rows]
    )
    append_file(data_dir, "forecast_updates", awkward_tables["forecast_updates"])

    revisions.decision_revision_stream(
        spark, data_dir, output_dir, None, 600, 120, finish=True, maxFilesPerTrigger=1
    )

    readings_df = spark.read.parquet(f"{data_dir}/soil_readings.parquet").filter(
        is_valid_reading()
    )
    forecasts_df = spark.read.parquet(f"{data_dir}/forecast_updates.parquet")
    expected_df = with_latest_forecast(
        aggregate_trailing_windows(readings_df, 600, 120, "measured_at"),
        forecasts_df,
        120,
    )
    columns = ["zone_id", "window_end", "readings", "avg_moisture", "rain_probability"]
    current_df = revisions.read_current_decisions(spark, output_dir)
    assert_same_rows(
        collect_rows(current_df), collect_rows(expected_df.select(columns))
    )

    # A consumer replaying the changelog row by row must end up with the same table.
    net_counts = Counter()
    for row in collect_rows(
        spark.read.parquet(f"{output_dir}/log").orderBy("batch_id", "revised_at")
    ):
        key = row["zone_id"], row["window_end"].timestamp(), row["revision_no"]
        net_counts[key] += 1 if row["change"] == "REVISION" else -1
        assert net_counts[key] in (0, 1)
    assert set(+net_counts) == {
        (row["zone_id"], row["window_end"].timestamp(), row["revision_no"])
        for row in collect_rows(current_df)
    }
