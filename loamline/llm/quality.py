"""Document quality filters with thresholds calibrated to bound the false rejection rate.

The strictness levels are ordered from lenient to strict and fixed before any label is seen, so all
labelled documents are held-out data. Each stratum moves to the next level as long as an exact
binomial test on its labels shows that the level has a low false rejection rate. This is the
"learn then test" procedure of Angelopoulos et al. (2021).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.llm.frames import broadcast_if_small, fits_broadcast
from loamline.llm.texts import WORD
from loamline.operators.tables import get_shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Maximum allowed value of each signal per strictness level, from most lenient to strictest.
THRESHOLDS_BY_LEVEL = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.25, 0.15),
    "exclamations_per_word": (1.5, 1.0, 0.5, 0.35, 0.25),
    "capital_share": (0.8, 0.6, 0.5, 0.4, 0.3),
    "digit_share": (0.8, 0.6, 0.5, 0.4, 0.3),
    "duplicate_line_share": (0.9, 0.8, 0.7, 0.6, 0.5),
    "mean_word_length": (30.0, 24.0, 18.0, 14.0, 12.0),
}
NUM_STRICTNESS_LEVELS = 5
MAX_FALSE_REJECTION = 0.05
RISK = 0.05


def compute_quality_metrics(documents: DataFrame, stratum: str) -> DataFrame:
    """Compute quality metrics over each full text and find the first strictness level it fails.

    All metrics are computed per row, and the input row is passed through as the ``row`` struct.
    Repeated word trigrams are found by sorting, which is O(n log n) in the length of the text.
    """
    words = F.col("words")
    trigrams = F.col("windows")
    repeat_starts = F.col("repeat_starts")
    indexed_trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.concat_ws(" ", word, words[i + 1], words[i + 2]).alias("text"),
            i.alias("at"),
        ),
    )
    repeated_trigrams = F.filter(
        trigrams,
        lambda trigram, i: (trigram["text"] == F.get(trigrams, i + 1)["text"])
        | (trigram["text"] == F.get(trigrams, i - 1)["text"]),
    )
    # Count a repeated trigram's words only up to the start of the next, so overlaps count once.
    covered_word_counts = F.transform(
        repeat_starts,
        lambda start, i: F.least(F.get(repeat_starts, i + 1) - start, F.lit(3)),
    )
    counts = (
        documents.select(
            "doc_id",
            F.struct("*").alias("row"),
            F.col(stratum).alias("stratum"),
            F.xxhash64("text").alias("text_hash"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumns(
            {
                "words": F.regexp_extract_all("text", F.lit(WORD), 0),
                "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
            }
        )
        .withColumn("windows", F.sort_array(indexed_trigrams))
        .withColumn("repeat_starts", F.sort_array(repeated_trigrams["at"]))
        .select(
            "doc_id",
            "row",
            "stratum",
            "text_hash",
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]"))
            .cast("bigint")
            .alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines")))
            .cast("bigint")
            .alias("n_dup_lines"),
            F.aggregate(covered_word_counts, F.lit(0), lambda acc, x: acc + x)
            .cast("bigint")
            .alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            F.regexp_count("text", F.lit("!")).alias("n_exclamations"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
            F.regexp_count("text", F.lit("[0-9]")).alias("n_digits"),
        )
    )

    signals = {
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "exclamations_per_word": F.try_divide("n_exclamations", "n_words"),
        "capital_share": F.try_divide("n_capitals", "word_chars"),
        "digit_share": F.try_divide("n_digits", "word_chars"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "mean_word_length": F.try_divide("word_chars", "n_words"),
    }
    first_failure = F.coalesce(
        *[
            F.when(
                signals[rule] > thresholds[level],
                F.struct(F.lit(level + 1).alias("rung"), F.lit(rule).alias("rule")),
            )
            for level in range(NUM_STRICTNESS_LEVELS)
            for rule, thresholds in THRESHOLDS_BY_LEVEL.items()
        ]
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return counts.withColumns(
        {"base_failed": base_failed, "first_failure": first_failure}
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Return the exact P(X <= k) for X ~ Binomial(n, p), computing each term in log space."""
    log_prob_zero = n * math.log1p(-p)

    def add_term(acc: Column, j: Column) -> Column:
        log_term = acc["log_term"] + F.log((n - j + 1) / j * (p / (1 - p)))
        return F.struct(
            log_term.alias("log_term"), (acc["sum"] + F.exp(log_term)).alias("sum")
        )

    initial = F.struct(
        log_prob_zero.alias("log_term"), F.exp(log_prob_zero).alias("sum")
    )
    return F.when(k == 0, F.exp(log_prob_zero)).otherwise(
        F.aggregate(F.sequence(F.lit(1), k), initial, add_term)["sum"]
    )


def calibrate_strictness_levels(
    metrics: DataFrame, labels: DataFrame, max_false_rejection: float, risk: float
) -> DataFrame:
    """Return the strictest passing level, as ``certified_rung``, for each stratum that has one.

    With probability ``1 - risk``, jointly across all strata, that level rejects at most
    ``max_false_rejection`` of the good documents that pass the base rules. The risk is split
    across strata (Bonferroni correction). Within a stratum, fixed-sequence testing stops at the
    first level that fails, so no further correction is needed.
    """
    good_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    # Deduplicate texts, since copies are not independent samples.
    good_docs = (
        metrics.filter(~F.col("base_failed"))
        .join(good_ids, "doc_id", "left_semi")
        .select(
            "stratum", "text_hash", F.col("first_failure.rung").alias("failed_rung")
        )
        .distinct()
    )
    rejection_counts = [
        F.count_if(F.col("failed_rung") <= level + 1)
        for level in range(NUM_STRICTNESS_LEVELS)
    ]
    strata = (
        good_docs.groupBy("stratum")
        .agg(F.count("*").alias("n_good"), F.array(*rejection_counts).alias("rejected"))
        .checkpoint()
    )
    alpha = risk / max(strata.count(), 1)

    n_good = F.col("n_good")
    n_rejected = F.col("n_rejected")
    # At or above the expected count the tail probability is at least 0.5, so skip computing it.
    p_value = F.when(
        n_rejected < n_good * max_false_rejection,
        binomial_tail(n_rejected, n_good, max_false_rejection),
    ).otherwise(1.0)
    level_window = Window.partitionBy("stratum").orderBy("step")
    return (
        strata.select(
            "stratum", "n_good", F.posexplode("rejected").alias("step", "n_rejected")
        )
        .withColumn("p_value", F.max(p_value).over(level_window))
        .filter(F.col("p_value") <= alpha)
        .groupBy("stratum")
        .agg((F.max("step") + 1).alias("certified_rung"))
    )


def with_rejection_reason(metrics: DataFrame, levels: DataFrame) -> DataFrame:
    """Add each row's ``certified_rung`` and rejection ``reason`` (null if the row passes)."""
    reason = F.when(F.col("base_failed"), "base").when(
        F.col("first_failure.rung") <= F.col("certified_rung"),
        F.col("first_failure.rule"),
    )
    stratum_bytes = F.octet_length(F.col("tested_stratum").cast("string"))
    levels = broadcast_if_small(
        levels.withColumnRenamed("stratum", "tested_stratum"), stratum_bytes
    )
    join_condition = F.col("stratum").eqNullSafe(F.col("tested_stratum"))
    return metrics.join(levels, join_condition, "left").withColumn("reason", reason)


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    risk: float = RISK,
) -> DataFrame:
    """Return each row's quality metrics, a ``kept`` flag, and the ``reason`` if it is rejected.

    ``labels`` has ``doc_id`` and ``quality``, which is 1 for a good document; other and null
    labels are ignored. A text fails the base rules if it has fewer than 50 words (including null
    or empty text) or more than half of its words are in repeated trigrams. Other texts are checked
    at the level that ``calibrate_strictness_levels`` selects for their stratum. A stratum with too
    few labels for any guarantee gets level 0, the base rules only. Null is treated as its own
    stratum, and duplicate rows are preserved.
    """
    get_shared_dir(documents.sparkSession)
    metrics = compute_quality_metrics(documents, stratum).drop("row").checkpoint()
    levels = calibrate_strictness_levels(metrics, labels, max_false_rejection, risk)
    return with_rejection_reason(metrics, levels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.col("reason").isNull().alias("kept"),
        "reason",
        "stratum",
        F.coalesce("certified_rung", F.lit(0)).alias("certified_rung"),
        "text_hash",
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged.

    Thresholds are calibrated first and then applied map-side, so no text is shuffled. The
    calibration pass computes metrics only for labelled texts if their ids can be broadcast.
    """
    get_shared_dir(documents.sparkSession)
    calibration_docs = documents
    good_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    if fits_broadcast(good_ids):
        calibration_docs = documents.join(F.broadcast(good_ids), "doc_id", "left_semi")
    calibration_metrics = (
        compute_quality_metrics(calibration_docs, stratum).drop("row").checkpoint()
    )
    levels = calibrate_strictness_levels(
        calibration_metrics, labels, MAX_FALSE_REJECTION, RISK
    )

    # The generator blocks predicate pushdown, which would re-tokenize the text for every word.
    rule_results = F.inline(F.array(F.struct("base_failed", "first_failure")))
    metrics = compute_quality_metrics(documents, stratum).select(
        "row", "stratum", rule_results
    )
    return (
        with_rejection_reason(metrics, levels)
        .filter(F.col("reason").isNull())
        .select("row.*")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality of every document, with thresholds calibrated per language."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return evaluate_quality(documents, labels).drop("text_hash")
