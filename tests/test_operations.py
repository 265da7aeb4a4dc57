"""Test streaming job operations: timers, repartitioning, model rollout and the ingest ledger."""

import statistics
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loamline.operators import ordering, timers
from loamline.operators.tables import path_exists
from loamline.plans import models
from loamline.streaming import (
    expected_sql,
    ingest_ledger,
    keyed_decisions,
    model_rollout,
)
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.streams import write_ordered_deliveries, to_epoch_micros, read_payloads
from tests.tables import (
    append_file,
    at,
    make_envelope,
    make_forecast_payload,
    delete_last_commits,
    message,
    make_reading,
    make_reading_payload,
    format_rfc3339,
)


def make_reading_message(message_id, time, moisture, zone_id="north"):
    payload = make_reading_payload(moisture, zone_id)
    return message(
        message_id,
        time,
        make_envelope(str(message_id), "SoilReadingRegistered", payload),
    )


@pytest.mark.parametrize(
    "numbers", [[], [7], [5, -(2**60), 2**60, 5, 9, 9], range(0, 3000, 3)]
)
def test_lower_median_is_exact(spark, numbers):
    df = (
        spark.createDataFrame([(n,) for n in [*numbers, None]], "n bigint")
        .coalesce(2)
        .cache()
    )

    median = ordering.lower_median(df, F.col("n"), bins=8)

    assert median == (statistics.median_low(numbers) if numbers else None)


def test_batch_updates_only_zones_with_input_or_expired_timer(spark, tmp_path):
    def run_stream():
        dirs = [str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/state"]
        keyed_decisions.decision_timer_stream(spark, *dirs)
        clocks_df = timers.zone_states(spark, f"{tmp_path}/state").select(
            "zone_id", "clock"
        )
        return set(clocks_df.collect())

    forecasts = [
        message(
            n,
            at(0),
            make_envelope(
                str(n), "WeatherForecastUpdated", make_forecast_payload(n, f"zone-{n}")
            ),
        )
        for n in range(40)
    ]
    messages = [
        make_reading_message(50, at(0, 30), 20.0, "zone-7"),
        message(51, at(0, 31), None),
    ]
    append_file(tmp_path, "telemetry_messages", forecasts + messages)
    initial_clocks = run_stream()

    messages = [
        make_reading_message(52, at(2, 30), 50.0, "zone-9"),
        message(53, at(3, 1), None),
    ]
    append_file(tmp_path, "telemetry_messages", messages)
    updated_zones = {zone_id for zone_id, _ in run_stream() - initial_clocks}

    assert updated_zones - {""} == {"zone-7", "zone-9"}
    decisions = read_payloads(spark, f"{tmp_path}/out/irrigation.decisions.v1")
    assert sorted(
        (row["rainProbabilityPercent"], row["windowEnd"]) for row in decisions
    ) == [
        *[(7, format_rfc3339(at(minute))) for minute in (1, 2, 3)],
        (9, format_rfc3339(at(3))),
    ]


def test_handover_audit_matches_reference_sql(spark, awkward_dir):
    report_df = keyed_decisions.decision_job_handover(spark, awkward_dir)

    assert_same_rows(
        collect_rows(report_df),
        run_query(awkward_dir, expected_sql.DECISION_JOB_HANDOVER),
    )


@pytest.fixture(scope="module")
def thirsty_model(spark):
    """Fit a model on synthetic labels with a 60% moisture threshold (the rule uses 35%)."""
    training_df = spark.range(100).select(
        F.col("id").cast("double").alias("avg_moisture"),
        F.lit(20.0).alias("avg_temperature"),
        F.lit(0).alias("rain_probability"),
        (F.col("id") < 60).alias("needs_water"),
    )
    return models.fit_need_model(models.with_need_features(training_df))


@pytest.fixture
def rollout_paths(tmp_path):
    append_file(tmp_path, "forecast_updates", [])
    names = ["landed-*", "forecast_updates.parquet", "topic", "registry", "state"]
    return [f"{tmp_path}/{name}" for name in names]


def append_readings(data_dir, *minutes):
    append_file(
        data_dir / "new",
        "soil_readings",
        [make_reading(n, at(n, 30), 45.0) for n in minutes],
    )
    (data_dir / "new" / "soil_readings.parquet").rename(
        data_dir / f"landed-{minutes[0]}"
    )


def read_versioned_decisions(spark, topic_dir):
    payloads = read_payloads(spark, topic_dir) if path_exists(spark, topic_dir) else []
    assert len({tuple(row) for row in payloads}) <= 1
    sorted_payloads = sorted(payloads, key=lambda row: row["windowEnd"])
    return [
        (row["modelVersion"], row["decision"].split("_")[0]) for row in sorted_payloads
    ]


def test_running_job_supports_model_hot_swap_and_rollback(
    spark, tmp_path, rollout_paths, thirsty_model
):
    def wait_for_decisions(count):
        deadline = time.time() + 180
        while (
            len(decisions := read_versioned_decisions(spark, rollout_paths[2])) < count
        ):
            assert time.time() < deadline and all(stage.isActive for stage in stages)
            time.sleep(0.5)
        return decisions

    append_readings(tmp_path, 0, 2)
    stages = model_rollout.start_model_decisions(
        spark, *rollout_paths, every="1 second"
    )
    try:
        wait_for_decisions(2)
        # The activation is backdated, but decisions already published must not change.
        model_rollout.activate_model_version(
            spark, rollout_paths[3], "v2", 0, thirsty_model
        )
        model_rollout.activate_model_version(
            spark, rollout_paths[3], "v1", to_epoch_micros(at(5))
        )
        append_readings(tmp_path, 6)
        decisions = wait_for_decisions(6)
    finally:
        stages.stop()

    # The windows for minutes 3 to 5 contain only readings received before the model swap.
    assert decisions == [("v1", "SKIP")] * 2 + [("v2", "START")] * 3 + [("v1", "SKIP")]
    for version, model in (("v2", thirsty_model), ("v3", None)):
        with pytest.raises(ValueError, match=version):
            model_rollout.activate_model_version(
                spark, rollout_paths[3], version, 0, model
            )


def test_replayed_batch_uses_original_model_version(
    spark, tmp_path, monkeypatch, rollout_paths, thirsty_model
):
    def fail_publish(*_):
        raise OSError("lost before it was published")

    append_readings(tmp_path, 0, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(model_rollout, "publish_once", fail_publish)
        model_rollout.start_model_decisions(spark, *rollout_paths).awaitTermination()

    model_rollout.activate_model_version(
        spark, rollout_paths[3], "v2", 0, thirsty_model
    )
    append_readings(tmp_path, 3)
    model_rollout.start_model_decisions(spark, *rollout_paths).awaitTermination()

    assert read_versioned_decisions(spark, rollout_paths[2]) == [("v1", "SKIP")] * 2 + [
        ("v2", "START")
    ]


def test_swapped_model_matches_or_beats_rule_accuracy_on_later_labels(
    spark, sample_dir
):
    decisions = collect_rows(
        model_rollout.decision_model_swap_stream(spark, sample_dir)
    )

    assert_same_rows(
        decisions, run_query(sample_dir, expected_sql.DECISION_MODEL_SWAP_FIXED)
    )
    assert all(
        r["decision"] == r["rule_decision"]
        for r in decisions
        if r["model_version"] == "v1"
    )
    v2_decisions = {
        (row["zone_id"], row["window_end"].timestamp()): row
        for row in decisions
        if row["model_version"] == "v2"
    }
    correct_counts = Counter()
    for label in run_query(
        sample_dir, "FROM irrigation_labels WHERE needs_water IS NOT NULL"
    ):
        if row := v2_decisions.get((label["zone_id"], label["judged_at"].timestamp())):
            expected = "START_IRRIGATION" if label["needs_water"] else "SKIP_IRRIGATION"
            correct_counts.update(
                column
                for column in ("decision", "rule_decision")
                if row[column] == expected
            )
    assert correct_counts["decision"] >= correct_counts["rule_decision"] > 100
    assert all(0.5 <= row["confidence"] <= 1 for row in v2_decisions.values())


def test_ledger_recovers_from_crash_and_reconciles_with_topics(
    spark, tmp_path, monkeypatch, sample_dir
):
    original_publish = ingest_ledger.publish_once

    def fail_on_third_batch(entry_df, ledger_dir, batch_id):
        if batch_id == 2:
            raise OSError("lost after the messages and before the ledger")
        original_publish(entry_df, ledger_dir, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest_ledger, "publish_once", fail_on_third_batch)
        ingest_ledger.ingest_progress_ledger(spark, sample_dir, str(tmp_path))
    files_before_restart = set((tmp_path / "topics").glob("topic=*/*/*.parquet"))

    ledger = collect_rows(
        ingest_ledger.ingest_progress_ledger(spark, sample_dir, str(tmp_path))
    )

    assert_same_rows(ledger, run_query(sample_dir, expected_sql.INGEST_PROGRESS_FIXED))
    assert files_before_restart < set((tmp_path / "topics").glob("topic=*/*/*.parquet"))
    topics_df = spark.read.parquet(f"{tmp_path}/topics")
    message_counts = Counter(topics_df.select("batch_id", "topic").collect())
    for row in ledger:
        assert (
            message_counts[row["batch_no"], "telemetry.readings.v1"] == row["published"]
        )
        assert message_counts[row["batch_no"], "quarantine"] == row["quarantined"]
        assert (
            row["requests_per_second"] == row["requests"] / row["elapsed_seconds"] > 0
        )


def test_metered_ingest_counts_replayed_batch_once(spark, tmp_path, awkward_tables):
    def run_stream():
        names = ["sensor_requests.parquet", "topics", "ledger", "state"]
        paths = [f"{tmp_path}/{name}" for name in names]
        ingest_ledger.start_metered_ingest(
            spark, *paths, maxFilesPerTrigger=1
        ).awaitTermination()

    requests = [
        awkward_tables["sensor_requests"][n] | {"received_at": at(n)} for n in range(9)
    ]
    write_ordered_deliveries(
        tmp_path, "sensor_requests", [requests[:2], [], requests[2:5]]
    )
    run_stream()
    delete_last_commits(tmp_path / "state")
    write_ordered_deliveries(tmp_path, "sensor_requests", [requests[5:8], requests[8:]])
    run_stream()

    ledger_df = spark.read.parquet(f"{tmp_path}/ledger").orderBy("batch_no")
    assert ledger_df.select(
        "batch_no", "requests", "backlog", "lag_seconds"
    ).collect() == [
        (0, 2, 3, 180),
        (1, 3, 0, 0),
        (2, 3, 1, 60),
        (3, 1, 0, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/topics").count() == 9
