"""Validate sketches against exact results, and models against holdout data and injected faults."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from loamline.plans import expected_sql, models, moisture, sensors
from loamline.sources.expected_sql import (
    FORECASTS_CTE,
    VALID_READINGS_CTE,
    rain_as_of_sql,
)
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.tables import at, make_reading, write_tables

TRAINING_EXAMPLES_SQL = f"""
WITH {VALID_READINGS_CTE}, {FORECASTS_CTE}
SELECT label_id, l.zone_id, judged_at, needs_water, avg(moisture) AS avg_moisture,
       avg(temperature) AS avg_temperature, {rain_as_of_sql("l.zone_id", "judged_at")} AS rain_probability
FROM irrigation_labels l JOIN valid v
  ON v.zone_id = l.zone_id AND v.received_at BETWEEN judged_at - INTERVAL 300 SECOND AND judged_at
WHERE needs_water IS NOT NULL GROUP BY label_id, l.zone_id, judged_at, needs_water
"""


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """Generate readings with enough distinct sensors and zones to force sketches to approximate."""
    rng = random.Random(0)
    rows = []
    for n in range(90_000):
        received_at = at(
            minutes=rng.choice([0, 60, 1380, 1440, 3000]) + rng.random() * 60
        )
        zone_id = (
            f"zone-{int(rng.paretovariate(0.8)) if n % 2 else rng.randrange(40_000)}"
        )
        rows.append(
            make_reading(
                n,
                received_at,
                rng.uniform(0, 100),
                zone_id,
                sensor_id=f"probe-{rng.randrange(50_000)}",
                measured_at=received_at - timedelta(seconds=rng.expovariate(0.1) - 2),
            )
        )
    invalid_rows = [
        make_reading(-1, at(0), 101.0, "zone-1"),
        make_reading(-2, at(0), None, "zone-1"),
    ]
    return (
        write_tables(
            tmp_path_factory.mktemp("fleet"), {"soil_readings": rows + invalid_rows}
        ),
        rows,
        invalid_rows,
    )


def get_received_hour(row):
    return row["received_at"].replace(minute=0, second=0, microsecond=0)


def assert_quantile_within_error(estimate, values, quantile, rank_error):
    values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_latency_percentiles_are_within_rank_error(spark, fleet):
    data_dir, rows, _ = fleet
    latencies = defaultdict(list)
    for row in rows:
        latencies[get_received_hour(row)].append(
            (row["received_at"] - row["measured_at"]).total_seconds()
        )

    result = collect_rows(sensors.latency_percentiles_approx(spark, data_dir))

    assert len(result) == len(latencies)
    for row in result:
        values = latencies[row["hour_start"]]
        assert (row["readings"], row["max_latency"]) == (len(values), max(values))
        for column, quantile in [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]:
            assert_quantile_within_error(row[column], values, quantile, 0.001)


def test_moisture_quantiles_are_within_rank_error(spark, fleet):
    data_dir, rows, _ = fleet
    moisture_by_zone = defaultdict(list)
    for row in rows:
        moisture_by_zone[row["zone_id"]].append(row["moisture"])

    result = collect_rows(moisture.moisture_quantiles_approx(spark, data_dir))

    assert len(result) == len(moisture_by_zone)
    for row in result:
        values = moisture_by_zone[row["zone_id"]]
        assert (row["readings"], row["min_moisture"], row["max_moisture"]) == (
            len(values),
            min(values),
            max(values),
        )
        for column, quantile in [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)]:
            assert_quantile_within_error(row[column], values, quantile, 0.002)


def test_active_sensor_counts_are_within_three_percent(spark, fleet):
    data_dir, rows, _ = fleet
    sensors_by_hour = defaultdict(set)
    for row in rows:
        sensors_by_hour[get_received_hour(row)].add(row["sensor_id"])

    result = collect_rows(sensors.active_sensors_approx(spark, data_dir))

    assert sum(row["readings"] for row in result) == len(rows)
    for row in result:
        for column, hours in [
            ("sensors_hour", 1),
            ("sensors_24h", 24),
            ("sensors_to_date", 1000),
        ]:
            ages = {
                hour: (row["hour_start"] - hour) / timedelta(hours=1)
                for hour in sensors_by_hour
            }
            expected = set().union(
                *[
                    sensors_by_hour[hour]
                    for hour, age in ages.items()
                    if 0 <= age < hours
                ]
            )
            assert row[column] == pytest.approx(len(expected), rel=0.03)


def test_hot_zones_include_all_heavy_hitters_and_exclude_low_volume_zones(spark, fleet):
    data_dir, rows, invalid_rows = fleet
    counts = Counter(
        (row["received_at"].date(), row["zone_id"]) for row in rows + invalid_rows
    )
    totals = Counter(row["received_at"].date() for row in rows + invalid_rows)

    hot_zones = {
        (row["report_date"], row["zone_id"]): row
        for row in collect_rows(sensors.hot_zones_approx(spark, data_dir))
    }

    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(hot_zones)
    for key, row in hot_zones.items():
        assert row["day_readings"] == totals[key[0]]
        assert counts[key] >= 0.005 * row["day_readings"]
        assert (
            abs(row["estimated_readings"] - counts[key]) <= 0.001 * row["day_readings"]
        )


def test_trained_model_beats_constant_baseline_and_loads_for_scoring(
    spark, tmp_path, sample_dir
):
    examples = run_query(sample_dir, TRAINING_EXAMPLES_SQL)
    cutoff = max(row["judged_at"] for row in examples) - timedelta(hours=12)
    base_rate = np.mean(
        [row["needs_water"] for row in examples if row["judged_at"] <= cutoff]
    )

    holdout = collect_rows(
        models.decision_model_train(spark, sample_dir, str(tmp_path))
    )

    columns = [
        "label_id",
        "avg_moisture",
        "avg_temperature",
        "rain_probability",
        "needs_water",
    ]
    assert_same_rows(
        holdout,
        [
            {column: row[column] for column in columns}
            for row in examples
            if row["judged_at"] > cutoff
        ],
    )
    mse = np.mean([(row["probability"] - row["needs_water"]) ** 2 for row in holdout])
    assert mse <= 0.5 * np.mean(
        [(base_rate - row["needs_water"]) ** 2 for row in holdout]
    )
    (metrics,) = collect_rows(spark.read.parquet(str(tmp_path / "quality")))
    assert metrics["model_squared_error"] == pytest.approx(mse)
    assert metrics["model_squared_error"] < metrics["rule_squared_error"]
    model_path = str(tmp_path / "models" / metrics["model_version"])
    assert not models.decision_model_scoring(
        spark, sample_dir, model_path=model_path
    ).isEmpty()


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(0)
    rows = [make_reading(n, at(10 * n), rng.uniform(10, 60)) for n in range(200)]
    predictions = []
    for flip_holdout in (False, True):
        labels = [
            {
                "label_id": n,
                "zone_id": "north",
                "judged_at": row["received_at"],
                "needs_water": (row["moisture"] < 30) != (flip_holdout and n >= 128),
            }
            for n, row in enumerate(rows)
        ]
        data_dir = write_tables(
            tmp_path / str(flip_holdout),
            {"soil_readings": rows, "irrigation_labels": labels},
        )
        predictions.append(
            dict(
                models.decision_model_train(spark, data_dir)
                .select("label_id", "probability")
                .collect()
            )
        )

    assert sorted(predictions[0]) == list(range(128, 200))
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-9)


def test_training_succeeds_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = [make_reading(n, at(60 * n), 20.0 if n % 2 else 50.0) for n in range(24)]
    labels = [
        {
            "label_id": n,
            "zone_id": "north",
            "judged_at": at(60 * n),
            "needs_water": n % 2 == 1,
        }
        for n in range(24)
    ]
    data_dir = write_tables(
        tmp_path, {"soil_readings": rows, "irrigation_labels": labels}
    )

    holdout = collect_rows(models.decision_model_train(spark, data_dir))

    assert {row["label_id"]: row["probability"] > 0.5 for row in holdout} == {
        n: n % 2 == 1 for n in range(12, 24)
    }


def test_scoring_covers_all_windows_and_matches_or_beats_rule_accuracy(
    spark, tmp_path, sample_dir
):
    scored = collect_rows(
        models.decision_model_scoring(spark, sample_dir, str(tmp_path))
    )

    windows_sql = f"""
        SELECT zone_id, window_end, avg_moisture, rain_probability, decision AS rule_decision
        FROM ({expected_sql.DECISION_BACKFILL})
    """
    assert_same_rows(scored, run_query(sample_dir, windows_sql))
    assert all(
        0.5 <= row["confidence"] <= 1 and row["model_version"] == "v2" for row in scored
    )
    scored_by_window = {(row["zone_id"], row["window_end"]): row for row in scored}
    correct_counts = Counter()
    for example in run_query(sample_dir, TRAINING_EXAMPLES_SQL):
        row = scored_by_window[example["zone_id"], example["judged_at"]]
        for column in ("model_decision", "rule_decision"):
            correct_counts[column] += (row[column] == "START_IRRIGATION") == example[
                "needs_water"
            ]
    assert correct_counts["model_decision"] >= correct_counts["rule_decision"]
    assert len(spark.read.parquet(str(tmp_path / "decisions")).columns) == 8


def test_moisture_forecast_beats_persistence_baseline(spark, tmp_path, sample_dir):
    examples_sql = f"""
        WITH {VALID_READINGS_CTE}, buckets AS (
            SELECT zone_id, time_bucket(INTERVAL 5 MINUTE, received_at) AS bucket_start,
                   avg(moisture) AS mean
            FROM valid GROUP BY ALL
        )
        SELECT a.zone_id, a.bucket_start, a.mean AS current_moisture, b.mean AS actual_moisture
        FROM buckets a JOIN buckets b
          ON a.zone_id = b.zone_id AND b.bucket_start = a.bucket_start + INTERVAL 30 MINUTE
        QUALIFY a.bucket_start > max(a.bucket_start) OVER () - INTERVAL 12 HOUR
    """

    holdout = collect_rows(
        models.moisture_ahead_model(spark, sample_dir, str(tmp_path))
    )

    assert_same_rows(holdout, run_query(sample_dir, examples_sql))
    rmse_values = [
        math.sqrt(
            np.mean([(row[column] - row["actual_moisture"]) ** 2 for row in holdout])
        )
        for column in ("predicted_moisture", "current_moisture")
    ]
    assert rmse_values[0] < 0.95 * rmse_values[1]
    (metrics,) = collect_rows(spark.read.parquet(str(tmp_path / "quality")))
    assert [metrics["model_rmse"], metrics["no_change_rmse"]] == pytest.approx(
        rmse_values
    )


def test_clusters_are_compact(spark, sample_dir):
    zones = collect_rows(models.zone_behaviour_clusters(spark, sample_dir))

    profiles_sql = f"""
        WITH {VALID_READINGS_CTE}
        SELECT zone_id, avg(moisture) AS avg_moisture, stddev_pop(moisture) AS moisture_stddev,
               avg(temperature) AS avg_temperature
        FROM valid GROUP BY zone_id HAVING count(*) >= 30
    """
    assert_same_rows(zones, run_query(sample_dir, profiles_sql))
    features = np.array([list(row.values())[1:4] for row in zones])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row["cluster_no"] for row in zones])
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.55 * (features**2).sum()


def test_injected_sensor_faults_are_ranked_first(spark, tmp_path):
    rng = random.Random(0)
    faults = {
        "0-0": ("bias", lambda value, step: value + 12),
        "1-0": ("drift", lambda value, step: value + 16 * (step / 240 - 0.5)),
        "2-0": ("flat_share", lambda value, step: value if step < 120 else 38.0),
        "3-0": ("jitter", lambda value, step: value + rng.gauss(0, 4)),
        "4-0": ("invalid_share", lambda value, step: value if step % 3 else None),
    }
    rows = []
    for zone_no in range(12):
        for sensor_no in range(5):
            sensor_id, offset = f"{zone_no}-{sensor_no}", rng.gauss(0, 1)
            for step in range(240):
                value = 40 - step / 80 + offset + rng.gauss(0, 0.4)
                value = (
                    faults[sensor_id][1](value, step) if sensor_id in faults else value
                )
                rows.append(
                    make_reading(
                        len(rows),
                        at(seconds=30 * step),
                        value,
                        str(zone_no),
                        sensor_id=sensor_id,
                    )
                )

    ranked = collect_rows(
        models.sensor_fault_model(
            spark, write_tables(tmp_path, {"soil_readings": rows})
        )
    )

    assert sorted(row["fault_rank"] for row in ranked) == list(range(1, 61))
    assert {
        row["sensor_id"]: row["main_symptom"]
        for row in ranked
        if row["fault_rank"] <= 5
    } == {sensor_id: symptom for sensor_id, (symptom, _) in faults.items()}


@pytest.mark.parametrize(
    "job",
    [
        models.decision_model_train,
        models.decision_model_scoring,
        models.moisture_ahead_model,
        models.zone_behaviour_clusters,
        models.sensor_fault_model,
    ],
)
def test_models_handle_constant_readings_without_nans(spark, tmp_path, job):
    tables = {
        "soil_readings": [make_reading(n, at(n)) for n in range(60)],
        "irrigation_labels": [
            {
                "label_id": 1,
                "zone_id": "north",
                "judged_at": at(-60),
                "needs_water": None,
            },
            {
                "label_id": 2,
                "zone_id": "north",
                "judged_at": at(9),
                "needs_water": True,
            },
        ],
    }

    rows = collect_rows(job(spark, write_tables(tmp_path, tables)))

    assert rows
    assert not any(
        isinstance(value, float) and math.isnan(value)
        for row in rows
        for value in row.values()
    )


@pytest.mark.parametrize(
    "job, column, baseline",
    [
        (models.decision_model_train, "probability", 0.8),
        (models.decision_model_scoring, "model_version", "v1"),
        (models.moisture_ahead_model, "predicted_moisture", 30.0),
    ],
    ids=["training", "scoring", "ahead"],
)
def test_empty_training_set_reports_baseline_and_saves_no_model(
    spark, tmp_path, job, column, baseline
):
    # The only label is in the holdout set or, for scoring, belongs to a zone with no readings.
    zone_id = "south" if job is models.decision_model_scoring else "north"
    label = {
        "label_id": 1,
        "zone_id": zone_id,
        "judged_at": at(9),
        "needs_water": False,
    }
    tables = {
        "soil_readings": [make_reading(n, at(n)) for n in range(60)],
        "irrigation_labels": [label],
    }

    with pytest.warns(UserWarning, match="to train on"):
        rows = collect_rows(
            job(spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out"))
        )

    assert {row[column] for row in rows} == {baseline}
    assert not (tmp_path / "out" / "models").exists()
    if job is not models.decision_model_scoring:
        metrics_df = spark.read.parquet(str(tmp_path / "out" / "quality"))
        assert metrics_df.first().model_version == "unfitted"


def test_fault_ranking_includes_sensor_with_single_reading(spark, tmp_path):
    readings = [make_reading(n, at(n)) for n in range(60)]
    readings.append(make_reading(60, at(0), -5.0, sensor_id="dying"))

    ranked_df = models.sensor_fault_model(
        spark, write_tables(tmp_path, {"soil_readings": readings})
    )

    assert [row.sensor_id for row in ranked_df.orderBy("fault_rank").collect()] == [
        "dying",
        "probe-1",
    ]
