"""Hot-swap the threshold rule for a trained model while the decision job is running.

A registry directory holds the saved models and a rollout table recording the time after which each
version is active. The job reads that table for every batch and pins the result, so a replayed batch
makes the same decisions as its first attempt. Window aggregation is independent of the model, so
open windows are preserved across a swap.
"""

from functools import cache, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.events import DECISIONS_TOPIC
from loamline.functions.rules import (
    RULE_VERSION,
    WINDOW_SECONDS,
    decision,
    is_valid_reading,
)
from loamline.operators.merging import (
    BEGINNING,
    END,
    Merged,
    Stages,
    catch_up,
    declare_ended,
    declare_reached,
    merge_position,
    start_merge,
)
from loamline.operators.ordering import lower_median
from loamline.operators.tables import (
    load_metadata,
    new_output_dir,
    publish_once,
    read_or_empty,
    save_metadata,
    get_shared_dir,
    create_single_row_df,
)
from loamline.operators.timers import (
    stream_closed_windows,
    forecast_rain_probability,
    forecast_versions,
    presummed,
    write_zone_changes,
    start_stateful_query,
)
from loamline.operators.windows import aggregate_trailing_windows, with_latest_forecast
from loamline.plans.models import (
    LEARNED_VERSION,
    with_model_decision,
    fit_need_model,
    with_need_features,
)
from loamline.sources.schemas import (
    DECISION_MESSAGES_SCHEMA,
    FORECAST_UPDATES_SCHEMA,
    IRRIGATION_LABELS_SCHEMA,
    SOIL_READINGS_SCHEMA,
)
from loamline.streaming.control_loop import decode_published_decisions, wrap_decisions

ROLLOUTS_SCHEMA = (
    "model_version string, in_force_after timestamp, registered_at timestamp"
)
# Source name used to hold back the job's watermark at a scheduled swap until the model is ready.
TRAINING = "training"


def activate_model_version(
    spark: SparkSession,
    registry_dir: str,
    version: str,
    after: int,
    model: PipelineModel | None = None,
) -> None:
    """Activate a version for windows ending later than ``after`` (epoch microseconds).

    A new version requires ``model``. Pass an existing version or the rule version to roll back.
    A rollout supersedes any scheduled for the same or a later time. Windows that are already
    published are unaffected.
    """
    rollouts = read_or_empty(spark, ROLLOUTS_SCHEMA, f"{registry_dir}/rollouts")
    previous_rollouts = rollouts.filter(F.col("model_version") == version)
    is_registered = version == RULE_VERSION or not previous_rollouts.isEmpty()
    if is_registered == (model is not None):
        raise ValueError(
            f"version {version} {'is taken' if is_registered else 'needs a model'}"
        )
    if model is not None:
        model.write().overwrite().save(f"{registry_dir}/models/{version}")
    effective_after = F.timestamp_micros(F.lit(after))
    rollout = create_single_row_df(
        spark, ROLLOUTS_SCHEMA, version, effective_after, F.current_timestamp()
    )
    rollout.write.mode("append").parquet(f"{registry_dir}/rollouts")


def read_version_schedule(
    spark: SparkSession, registry_dir: str
) -> list[tuple[int, str]]:
    """Return past, current and future rollouts as sorted ``(effective_after, version)`` pairs."""
    rollouts = read_or_empty(spark, ROLLOUTS_SCHEMA, f"{registry_dir}/rollouts").select(
        F.unix_micros("registered_at"), F.unix_micros("in_force_after"), "model_version"
    )
    schedule = [(BEGINNING, RULE_VERSION)]
    for _, after, version in sorted(rollouts.collect()):
        schedule = [entry for entry in schedule if entry[0] < after] + [
            (after, version)
        ]
    return schedule


def get_pinned_schedule(
    spark: SparkSession, registry_dir: str, checkpoint_dir: str, batch_id: int
) -> list[tuple[int, str]]:
    """Return the batch's schedule snapshot, saving it on the first attempt for reuse on replay."""
    snapshot_path = f"{checkpoint_dir}/pins/{batch_id % 2}"
    snapshot = load_metadata(spark, snapshot_path)
    if snapshot is None or snapshot["batch_id"] != batch_id:
        snapshot = {
            "batch_id": batch_id,
            "schedule": read_version_schedule(spark, registry_dir),
        }
        save_metadata(spark, snapshot_path, snapshot)
    return snapshot["schedule"]


def start_model_decisions(
    spark: SparkSession,
    readings_path: str,
    updates_path: str,
    topic_dir: str,
    registry_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    **source_options: str | int,
) -> Stages:
    """Publish a decision per zone and minute, using the model version active at that minute.

    The event schema is the same for all versions. Readings that arrive too late for a window are
    written to ``<topic_dir>.late``. The job does not wait for forecasts.
    """
    readings = (
        spark.readStream.schema(SOIL_READINGS_SCHEMA)
        .options(**source_options)
        .parquet(readings_path)
    )
    updates = spark.readStream.schema(FORECAST_UPDATES_SCHEMA).parquet(updates_path)

    @cache
    def load_model(version: str) -> PipelineModel | None:
        is_rule = version == RULE_VERSION
        return (
            None if is_rule else PipelineModel.load(f"{registry_dir}/models/{version}")
        )

    def write_changes(merged: Merged) -> None:
        late_dir = f"{topic_dir}.late"
        write_zone_changes(
            merged, is_valid_reading(), forecast_versions, checkpoint_dir, late_dir
        )

    def publish_decisions(batch: DataFrame, batch_id: int) -> None:
        windows = batch.withColumn(
            "rain_probability", forecast_rain_probability()
        ).persist()
        window_end = F.unix_micros("window_end")
        min_end, max_end = windows.agg(F.min(window_end), F.max(window_end)).first()
        if min_end is not None:
            schedule = get_pinned_schedule(
                spark, registry_dir, checkpoint_dir, batch_id
            )
            version_ends = [after for after, _ in schedule[1:]] + [END]
            decision_dfs = [
                with_model_decision(
                    windows.filter(window_end.between(after + 1, until)),
                    load_model(version),
                    version,
                )
                for (after, version), until in zip(schedule, version_ends)
                if after < max_end and min_end <= until
            ]
            messages = reduce(DataFrame.unionByName, map(wrap_decisions, decision_dfs))
            publish_once(messages, topic_dir, batch_id)
        windows.unpersist()

    sources = {"readings": readings, "forecasts": updates}
    preaggregate = partial(presummed, is_reading=is_valid_reading())
    start_merge_stage = partial(
        start_merge, sources, checkpoint_dir, write_changes, preaggregate, ["forecasts"]
    )
    return Stages(
        every,
        lambda: start_merge_stage(
            run_out_seconds=WINDOW_SECONDS, every=every, cache_input=False
        ),
        lambda: start_stateful_query(
            stream_closed_windows(spark, checkpoint_dir),
            checkpoint_dir,
            publish_decisions,
            every,
        ),
    )


def train_until(
    readings: DataFrame, updates: DataFrame, labels: DataFrame, time: int
) -> PipelineModel | None:
    """Train on labelled windows up to ``time`` (epoch microseconds); return None if none exist."""
    get_shared_dir(readings.sparkSession)
    cutoff = F.timestamp_micros(F.lit(time))
    training_readings = readings.filter(
        is_valid_reading() & (F.col("received_at") <= cutoff)
    )
    windows = with_latest_forecast(
        aggregate_trailing_windows(training_readings), updates
    ).drop("forecast")
    training_labels = labels.filter(
        F.col("needs_water").isNotNull() & (F.col("judged_at") <= cutoff)
    )
    training_data = (
        training_labels.withColumnRenamed("judged_at", "window_end")
        .join(with_need_features(windows), ["zone_id", "window_end"])
        .checkpoint()
    )
    return None if training_data.isEmpty() else fit_need_model(training_data)


def decision_model_swap_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    registry_dir: str | None = None,
    finish: bool = False,
    **source_options: str | int,
) -> DataFrame:
    """Use the rule until the median label time, then swap to a model trained on labels up to then.

    Returns the published decisions alongside the rule-based ones. The job's watermark is held at
    the swap time during training, so no later window is scored without the model. If there is no
    training data, the rule stays active. The last windows stay open for the next call, unless
    ``finish`` is set or neither ``output_dir`` nor ``checkpoint_dir`` is given.
    """
    finish = finish or not (output_dir or checkpoint_dir)
    output_dir = output_dir or new_output_dir(spark, "decision_model_swap_stream")
    checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"
    registry_dir = registry_dir or f"{output_dir}/registry"
    readings_path = f"{data_dir}/soil_readings.parquet"
    updates_path = f"{data_dir}/forecast_updates.parquet"
    topic_dir = f"{output_dir}/{DECISIONS_TOPIC}"
    paths = [
        f"{readings_path}*",
        f"{updates_path}*",
        topic_dir,
        registry_dir,
        checkpoint_dir,
    ]
    start_job = partial(start_model_decisions, spark, *paths)

    labels = spark.read.schema(IRRIGATION_LABELS_SCHEMA).parquet(
        f"{data_dir}/irrigation_labels.parquet"
    )
    has_swapped = len(read_version_schedule(spark, registry_dir)) > 1
    swap_at = None if has_swapped else lower_median(labels, F.unix_micros("judged_at"))
    is_swap_pending = False
    if swap_at is not None:
        declare_reached(spark, checkpoint_dir, TRAINING, swap_at + 1)
        start_job(**source_options).awaitTermination()
        is_swap_pending = (
            not finish and merge_position(spark, checkpoint_dir)["clock"] <= swap_at
        )
        readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(readings_path)
        updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(updates_path)
        if not is_swap_pending and (
            model := train_until(readings, updates, labels, swap_at)
        ):
            activate_model_version(spark, registry_dir, LEARNED_VERSION, swap_at, model)
    if not is_swap_pending:
        declare_ended(spark, checkpoint_dir, TRAINING)
        catch_up(spark, start_job, checkpoint_dir, finish, **source_options)

    return decode_published_decisions(
        read_or_empty(spark, DECISION_MESSAGES_SCHEMA, topic_dir)
    ).select(
        "zone_id",
        "window_end",
        "avg_moisture",
        "rain_probability",
        decision("avg_moisture", F.col("rain_probability")).alias("rule_decision"),
        "decision",
        "confidence",
        "model_version",
    )
