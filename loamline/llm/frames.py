"""Helpers for broadcast joins that avoid shuffling text, and for shuffle file cleanup."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators.tables import session_settings

BROADCAST_BYTES = 32 << 20
# Estimated size of a row with a few numeric columns in a join's hash table.
ROW_BYTES = 100


def fits_broadcast(df: DataFrame, extra_bytes: Column | int = 0) -> bool:
    """Check whether ``df`` fits in ``BROADCAST_BYTES`` at ``ROW_BYTES + extra_bytes`` per row."""
    total_bytes = df.agg(
        F.sum(F.coalesce(F.lit(extra_bytes), F.lit(0)) + ROW_BYTES)
    ).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Checkpoint a join's small side and broadcast it if it fits. Otherwise the join shuffles."""
    df = df.checkpoint()
    return F.broadcast(df) if fits_broadcast(df, extra_bytes) else df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query finishes, instead of waiting for garbage collection.

    Intended for queries that end in a checkpoint or table write and so are never recomputed.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})
