"""Tests that the keyed stage receives pre-aggregated readings, with one row per zone and day."""

from pyspark.sql import functions as F

from loamline.streaming import model_rollout
from tests.tables import append_file, at, forecast, make_reading


def test_keyed_stage_gets_one_row_per_zone_day_and_pending_readings_are_summed(
    spark, tmp_path
):
    rows = [make_reading(n, at(seconds=10 * n + 5), float(n % 50)) for n in range(600)]
    append_file(tmp_path, "soil_readings", rows)
    append_file(tmp_path, "forecast_updates", [forecast(1, at(0), 10)])
    dir_names = [
        "soil_readings.parquet",
        "forecast_updates.parquet",
        "topic",
        "registry",
        "state",
    ]

    query = model_rollout.start_model_decisions(
        spark, *[f"{tmp_path}/{name}" for name in dir_names]
    )
    query.awaitTermination()

    finalized_df = spark.read.parquet(f"{tmp_path}/state/settled")
    assert finalized_df.filter(F.col("zone_id") == "north").count() == 1
    pending_df = spark.read.parquet(f"{tmp_path}/state/waiting/0").select(
        "weight", "moisture"
    )
    assert pending_df.collect() == [(6, sum(row["moisture"] for row in rows[-6:]))]
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 99
