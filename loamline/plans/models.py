"""ML models for irrigation decisions, moisture forecasting, zone clustering and fault detection.

Models are fitted with MLlib or aggregations; only coefficients are collected to the driver.
"""

import math
import warnings
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.functions.clock import SECONDS_PER_HOUR, floor_time, seconds_between
from loamline.functions.events import build_decision_payload
from loamline.functions.rules import (
    MEAN_DECIMALS,
    MOISTURE_RANGE,
    RULE_VERSION,
    SKIP,
    START,
    WINDOW_SECONDS,
    confidence,
    decision,
    is_complete_forecast,
    is_valid_reading,
)
from loamline.operators.ordering import as_of_join, with_running_aggregates
from loamline.operators.tables import new_output_dir
from loamline.operators.windows import (
    aggregate_trailing_windows,
    aggregate_windows_ending_at,
    with_latest_forecast,
)
from loamline.sources.schemas import (
    FORECAST_UPDATES_SCHEMA,
    IRRIGATION_LABELS_SCHEMA,
    SOIL_READINGS_SCHEMA,
)

LEARNED_VERSION = "v2"
# Model version recorded with the evaluation metrics when there is no training data.
UNFITTED_VERSION = "unfitted"
HOLDOUT_SECONDS = 12 * SECONDS_PER_HOUR
NEED_FEATURES = ("moisture", "temperature", "rain", "rule_starts")

# Noise floor of each sensor fault feature: the minimum standard deviation among healthy sensors.
# Without it, a feature that is zero for most sensors would dominate the fault score.
FAULT_FEATURE_NOISE = {
    "bias": 0.5,
    "drift": 0.5,
    "jitter": 0.1,
    "flat_share": 0.02,
    "invalid_share": 0.01,
    "untimely_share": 0.02,
}


def with_need_features(windows: DataFrame) -> DataFrame:
    """Add the irrigation model's feature columns, including the threshold rule's decision."""
    rain = F.col("rain_probability")
    return windows.withColumns(
        {
            "moisture": F.round("avg_moisture", MEAN_DECIMALS),
            "temperature": F.round("avg_temperature", MEAN_DECIMALS),
            "rain": F.least(F.greatest(rain, F.lit(0)), F.lit(100)),
            "rule_starts": (decision("avg_moisture", rain) == START).cast("double"),
        }
    )


def fit_need_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the probability of the ``needs_water`` label."""
    stages = [
        VectorAssembler(inputCols=list(NEED_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, tol=1e-4, probabilityCol="chances"),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", F.col("needs_water").cast("double"))
    )


def with_model_decision(
    windows: DataFrame, model: PipelineModel | None, version: str
) -> DataFrame:
    """Add ``decision``, ``confidence`` and ``model_version``; use the rule if there is no model."""
    rain = F.col("rain_probability")
    decision_col = decision("avg_moisture", rain)
    confidence_col = confidence("avg_moisture", rain)
    if model is not None:
        windows = model.transform(with_need_features(windows))
        decision_col = F.when(F.col("prediction") == 1, START).otherwise(SKIP)
        confidence_col = F.array_max(vector_to_array("chances"))
    return windows.withColumns(
        {
            "decision": decision_col,
            "confidence": confidence_col,
            "model_version": F.lit(version),
        }
    )


def decision_model_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the irrigation model on agronomists' labels and evaluate it on the last twelve hours.

    Features use only data received as of the label's timestamp. The model is saved under a new
    version in ``models``, and its holdout metrics are appended to ``quality`` alongside those of
    the threshold rule. Returns the holdout examples with the predicted ``probability``.

    If no label precedes the holdout period, no model is fitted or saved. The job warns, returns the
    rule's probability, and records the metrics under the ``unfitted`` version.
    """
    output_dir = output_dir or new_output_dir(spark, "decision_model_train")
    labels = spark.read.schema(IRRIGATION_LABELS_SCHEMA).parquet(
        f"{data_dir}/irrigation_labels.parquet"
    )
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    valid_labels = labels.filter(F.col("needs_water").isNotNull()).withColumnRenamed(
        "judged_at", "window_end"
    )
    forecasts = (
        updates.filter(is_complete_forecast())
        .groupBy("zone_id", F.col("received_at").alias("window_end"))
        .agg(F.max_by("rain_probability", "update_id").alias("rain_probability"))
    )
    windows = aggregate_windows_ending_at(
        valid_labels, readings.filter(is_valid_reading())
    ).filter(F.col("readings") > 0)
    examples = with_need_features(
        as_of_join(valid_labels, forecasts, "zone_id", "window_end")
        .fillna({"rain_probability": 0})
        .join(windows, ["zone_id", "window_end"])
    ).checkpoint()

    columns = [
        "label_id",
        "avg_moisture",
        "avg_temperature",
        "rain_probability",
        "needs_water",
    ]
    latest_micros = examples.agg(F.max(F.unix_micros("window_end"))).first()[0]
    if latest_micros is None:
        return examples.select(
            *columns, F.lit(None).cast("double").alias("probability")
        )
    is_holdout = (
        seconds_between("window_end", F.timestamp_micros(F.lit(latest_micros)))
        < HOLDOUT_SECONDS
    )
    training = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)
    rule_confidence = confidence("avg_moisture", F.col("rain_probability"))
    rule_probability = F.when(F.col("rule_starts") == 1, rule_confidence).otherwise(
        1 - rule_confidence
    )
    if training.isEmpty():
        warnings.warn(
            "no judgement to train on; returning the threshold rule", stacklevel=2
        )
        version = UNFITTED_VERSION
        scored = holdout.withColumn("probability", rule_probability)
    else:
        version = f"{LEARNED_VERSION}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        model_path = f"{output_dir}/models/{version}"
        fit_need_model(training).save(model_path)
        # Reload the model to drop its training summary. The summary references the SparkSession,
        # which cannot be serialized for tasks once it has observed metrics.
        model = PipelineModel.load(model_path)
        scored = model.transform(holdout).withColumn(
            "probability", vector_to_array("chances")[1]
        )

    label = F.col("needs_water").cast("double")
    predictions = {"model": F.col("probability"), "rule": rule_probability}
    metrics = [F.lit(version).alias("model_version"), F.count("*").alias("held_out")]
    for name, probability in predictions.items():
        is_correct = (probability > 0.5) == F.col("needs_water")
        metrics += [
            F.avg(is_correct.cast("double")).alias(f"{name}_accuracy"),
            F.avg((probability - label) ** 2).alias(f"{name}_squared_error"),
        ]
    scored.agg(*metrics).write.mode("append").parquet(f"{output_dir}/quality")
    return scored.select(*columns, "probability")


def decision_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every window with a saved model and return its decision alongside the rule's.

    ``model_path`` points to a model saved by ``decision_model_train``. If omitted, a model is first
    fitted on all labels and saved. Decisions are written to ``decisions`` using the decision
    event's payload schema, so existing consumers can read them unchanged.

    If there is no model and no labelled data, nothing is fitted or saved. The job warns and falls
    back to the threshold rule's decisions and version.
    """
    output_dir = output_dir or new_output_dir(spark, "decision_model_scoring")
    labels = spark.read.schema(IRRIGATION_LABELS_SCHEMA).parquet(
        f"{data_dir}/irrigation_labels.parquet"
    )
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    updates = spark.read.schema(FORECAST_UPDATES_SCHEMA).parquet(
        f"{data_dir}/forecast_updates.parquet"
    )

    windows = with_latest_forecast(
        aggregate_trailing_windows(readings.filter(is_valid_reading())), updates
    )
    windows = with_need_features(windows.drop("forecast")).checkpoint()

    if model_path is None:
        valid_labels = labels.filter(
            F.col("needs_water").isNotNull()
        ).withColumnRenamed("judged_at", "window_end")
        examples = valid_labels.join(windows, ["zone_id", "window_end"]).checkpoint()
        if not examples.isEmpty():
            version = f"{LEARNED_VERSION}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
            model_path = f"{output_dir}/models/{version}"
            fit_need_model(examples).save(model_path)

    if model_path is None:
        warnings.warn(
            "no judgement to train on; returning the threshold rule", stacklevel=2
        )
        scored = with_model_decision(windows, None, RULE_VERSION)
    else:
        scored = with_model_decision(
            windows, PipelineModel.load(model_path), LEARNED_VERSION
        )
    decisions = scored.select(build_decision_payload().alias("payload")).select(
        "payload.*"
    )

    decisions.write.mode("overwrite").parquet(f"{output_dir}/decisions")
    rule_decision = decision(
        "averageSoilMoisturePercent", F.col("rainProbabilityPercent")
    )
    return (
        spark.read.schema(decisions.schema)
        .parquet(f"{output_dir}/decisions")
        .select(
            F.col("zoneId").alias("zone_id"),
            F.col("windowEnd").cast("timestamp").alias("window_end"),
            F.col("averageSoilMoisturePercent").alias("avg_moisture"),
            F.col("rainProbabilityPercent").alias("rain_probability"),
            rule_decision.alias("rule_decision"),
            F.col("decision").alias("model_decision"),
            F.col("confidenceScore").alias("confidence"),
            F.col("modelVersion").alias("model_version"),
        )
    )


def moisture_ahead_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lead_seconds: int = 1800,
) -> DataFrame:
    """Forecast each zone's five-minute mean moisture ``lead_seconds`` ahead (default 30 minutes).

    A ridge regression predicts the change in moisture from current moisture, temperature and recent
    changes. Increases get separate features because soil wets quickly and dries slowly. The last
    twelve hours are held out, and no training label falls within them. The model is saved in
    ``models``, and its RMSE is appended to ``quality`` alongside that of a no-change baseline.

    If the history is too short to train on, no model is fitted or saved. The job warns, predicts
    no change, and records the metrics under the ``unfitted`` version.
    """
    output_dir = output_dir or new_output_dir(spark, "moisture_ahead_model")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    buckets = (
        readings.filter(is_valid_reading())
        .groupBy(
            "zone_id",
            F.unix_seconds(floor_time("received_at", WINDOW_SECONDS)).alias("start"),
        )
        .agg(
            F.avg("moisture").alias("current_moisture"),
            F.avg("temperature").alias("temperature"),
        )
    )
    zone_window = Window.partitionBy("zone_id").orderBy("start")
    current = F.col("current_moisture")
    change_features = {}
    for minutes in (5, 10, 15, 30):
        lagged = F.max(current).over(
            zone_window.rangeBetween(-60 * minutes, -60 * minutes)
        )
        change_features[f"change_{minutes}"] = F.coalesce(current - lagged, F.lit(0.0))
    rise_features = {
        f"rise_{name}": F.greatest(name, F.lit(0.0)) for name in change_features
    }
    examples = (
        buckets.withColumns(change_features)
        .withColumn(
            "actual_moisture",
            F.max(current).over(zone_window.rangeBetween(lead_seconds, lead_seconds)),
        )
        .filter(F.col("actual_moisture").isNotNull())
        .withColumns({**rise_features, "label": F.col("actual_moisture") - current})
        .checkpoint()
    )

    columns = [
        "zone_id",
        F.timestamp_seconds("start").alias("bucket_start"),
        current,
        "actual_moisture",
    ]
    latest_start = examples.agg(F.max("start")).first()[0]
    if latest_start is None:
        return examples.select(*columns, current.alias("predicted_moisture"))
    cutoff = latest_start - HOLDOUT_SECONDS
    training = examples.filter(F.col("start") + lead_seconds <= cutoff)
    holdout = examples.filter(F.col("start") > cutoff)
    if training.isEmpty():
        warnings.warn("no history to train on; predicting no change", stacklevel=2)
        version = UNFITTED_VERSION
        predictions = holdout.withColumn("prediction", F.lit(0.0))
    else:
        feature_names = [
            "current_moisture",
            "temperature",
            *change_features,
            *rise_features,
        ]
        stages = [
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            LinearRegression(regParam=1.0, solver="normal"),
        ]
        model = Pipeline(stages=stages).fit(training)
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        model.save(f"{output_dir}/models/{version}")
        predictions = model.transform(holdout)

    lower_bound, upper_bound = [F.lit(bound) for bound in MOISTURE_RANGE]
    predicted = F.least(
        F.greatest(current + F.col("prediction"), lower_bound), upper_bound
    )
    scored = predictions.select(*columns, predicted.alias("predicted_moisture"))
    actual = F.col("actual_moisture")
    scored.agg(
        F.lit(version).alias("model_version"),
        F.count("*").alias("held_out"),
        F.sqrt(F.avg((F.col("predicted_moisture") - actual) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((current - actual) ** 2)).alias("no_change_rmse"),
    ).write.mode("append").parquet(f"{output_dir}/quality")
    return scored


def zone_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    min_readings: int = 30,
    attempts: int = 5,
) -> DataFrame:
    """Cluster zones with k-means on mean moisture, its standard deviation and mean temperature.

    K-means can converge to a poor local optimum, so it is run with up to ``attempts`` seeds,
    stopping once the best model explains at least half of the variance.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    feature_names = ["avg_moisture", "moisture_stddev", "avg_temperature"]
    profiles = (
        readings.filter(is_valid_reading())
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("moisture").alias("avg_moisture"),
            F.stddev_pop("moisture").alias("moisture_stddev"),
            F.avg("temperature").alias("avg_temperature"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
        .checkpoint()
    )
    zone_count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*[F.avg(name) for name in feature_names]),
        F.array(*[F.stddev_pop(name) for name in feature_names]),
    ).first()

    # Skip features that are constant up to floating-point error, as they carry no information.
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_names, means, stddevs)
        if zone_count and stddev > 1e-9
    }
    if not z_scores:
        return profiles.withColumn("cluster_no", F.lit(0))
    feature_vectors = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(profiles.withColumns(z_scores))

    best_model = None
    for seed in range(attempts):
        model = KMeans(
            k=clusters, maxIter=50, tol=1e-3, seed=seed, predictionCol="cluster_no"
        ).fit(feature_vectors)
        if (
            best_model is None
            or model.summary.trainingCost < best_model.summary.trainingCost
        ):
            best_model = model
        if best_model.summary.trainingCost <= 0.5 * zone_count * len(z_scores):
            break
    return best_model.transform(feature_vectors).select(
        "zone_id", *feature_names, "cluster_no"
    )


def compute_sensor_fault_features(readings: DataFrame) -> DataFrame:
    """Compute the features listed in ``FAULT_FEATURE_NOISE`` for each sensor.

    Moisture varies with weather and irrigation, so each sensor is compared with its zone's median
    in the same five-minute bucket, provided at least three sensors reported. ``bias`` is the mean
    residual from that median, and ``drift`` is the fitted change in the residual from the first
    bucket to the last. ``jitter`` is the log of the median nonzero per-bucket standard deviation.
    """
    moisture = F.when(is_valid_reading(), F.col("moisture"))
    is_untimely = (
        F.abs(seconds_between("measured_at", "received_at")) > SECONDS_PER_HOUR
    )
    buckets = (
        readings.filter(F.col("sensor_id") != "")
        .groupBy(
            "sensor_id",
            "zone_id",
            F.unix_seconds(floor_time("received_at", WINDOW_SECONDS)).alias("start"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count(moisture).alias("valid"),
            F.count_if(is_untimely).alias("untimely"),
            F.avg(moisture).alias("mean"),
            F.stddev_pop(moisture).alias("spread"),
        )
        .checkpoint()
    )
    # Checkpoint the medians so they enter the join as a plain scan and AQE can split a skewed zone.
    zone_medians = (
        buckets.groupBy("zone_id", "start")
        .agg(
            F.percentile_approx("mean", 0.5, 100).alias("median"),
            F.count("mean").alias("sensors"),
        )
        .filter(F.col("sensors") >= 3)
        .checkpoint()
    )

    residual = F.col("mean") - F.col("median")
    residual_time = F.when(residual.isNotNull(), F.col("start"))
    span_seconds = F.max(residual_time) - F.min(residual_time)
    stddev = F.when(F.col("valid") >= 5, F.col("spread"))
    return (
        buckets.join(zone_medians, ["zone_id", "start"], "left")
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.avg(residual).alias("bias"),
            (F.regr_slope(residual, residual_time) * span_seconds).alias("drift"),
            F.log(F.percentile_approx(F.when(stddev > 1e-9, stddev), 0.5, 100)).alias(
                "jitter"
            ),
            F.avg((stddev <= 1e-9).cast("double")).alias("flat_share"),
            (1 - F.sum("valid") / F.sum("readings")).alias("invalid_share"),
            (F.sum("untimely") / F.sum("readings")).alias("untimely_share"),
        )
    )


def sensor_fault_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_readings: int = 30,
    healthy_share: float = 0.8,
) -> DataFrame:
    """Rank sensors by fault score using unsupervised anomaly detection.

    The baseline, saved to ``model``, is a mean and standard deviation per feature. It is fitted on
    sensors with at least ``min_readings``, then refitted on the lowest-scoring ``healthy_share`` of
    them so that faulty sensors do not distort it. All sensors are ranked regardless of reading
    count. ``fault_score`` is the Euclidean norm of the z-scores, and ``main_symptom`` is the
    feature with the largest absolute z-score. Null features get a z-score of 0.
    """
    output_dir = output_dir or new_output_dir(spark, "sensor_fault_model")
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )

    feature_names = list(FAULT_FEATURE_NOISE)
    sensors = compute_sensor_fault_features(readings).checkpoint()
    means_col = F.array(
        *[F.coalesce(F.avg(name), F.lit(0.0)) for name in feature_names]
    )
    variances_col = F.array(
        *[F.coalesce(F.var_pop(name), F.lit(0.0)) for name in feature_names]
    )

    has_min_readings = F.col("readings") >= min_readings
    healthy = sensors.filter(has_min_readings)
    for _ in range(3):
        means, variances = healthy.agg(means_col, variances_col).first()
        stddevs = [
            math.sqrt(variance + FAULT_FEATURE_NOISE[name] ** 2)
            for name, variance in zip(feature_names, variances)
        ]
        z_scores = [
            F.coalesce(F.abs(F.col(name) - mean) / stddev, F.lit(0.0))
            for name, mean, stddev in zip(feature_names, means, stddevs)
        ]
        scored = sensors.withColumn(
            "fault_score", F.sqrt(sum(score * score for score in z_scores))
        )
        eligible = scored.filter(has_min_readings)
        threshold = eligible.agg(
            F.percentile_approx("fault_score", healthy_share)
        ).first()[0]
        healthy = eligible.filter(F.col("fault_score") <= F.lit(threshold))

    baseline_stats = [
        F.struct(
            F.lit(name).alias("symptom"),
            F.lit(mean).alias("mean"),
            F.lit(stddev).alias("spread"),
        )
        for name, mean, stddev in zip(feature_names, means, stddevs)
    ]
    (
        spark.range(1)
        .select(F.inline(F.array(*baseline_stats)))
        .write.mode("overwrite")
        .parquet(f"{output_dir}/model")
    )

    top_feature = F.greatest(
        *[
            F.struct(score.alias("score"), F.lit(name).alias("name"))
            for name, score in zip(feature_names, z_scores)
        ]
    )
    ranked = with_running_aggregates(
        scored.withColumn("main_symptom", top_feature["name"]),
        [],
        [F.desc("fault_score"), "sensor_id"],
        worse=(F.sum, F.lit(1)),
    )
    return ranked.select(
        (F.col("worse") + 1).alias("fault_rank"),
        "sensor_id",
        "fault_score",
        "main_symptom",
        "readings",
        *feature_names,
    )
