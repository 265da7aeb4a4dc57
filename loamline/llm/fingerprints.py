"""Document fingerprints that ignore paragraph order and support incremental updates.

Each paragraph is hashed to a vector of 128 small integers, and a document's fingerprint is the sum
of its paragraph vectors modulo 2^16. The fingerprint of two combined texts is therefore the sum of
their fingerprints, as in the lattice hash of Bellare and Micciancio (1997). Vectors of different
paragraphs are nearly orthogonal, so cosine similarity also estimates paragraph overlap. This
protects against accidental collisions, but not adversarial ones.

A fingerprint is 256 bytes. Fingerprints are computed, updated and compared with column expressions
that need no shuffle; ``apply_edits`` updates a fingerprint table from a change feed.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators.tables import new_output_dir

LANES = 128
LANE = np.dtype("<i2")
PARAGRAPH_BATCH_SIZE = 65_536


def compute_fingerprint(text: bytes | None) -> bytes:
    """Sum the hash vectors of a text's paragraphs (its non-blank lines, stripped of whitespace)."""
    paragraphs = [
        line.strip() for line in bytes(text or b"").split(b"\n") if line.strip()
    ]
    total = np.zeros(LANES, LANE)
    for start in range(0, len(paragraphs), PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + PARAGRAPH_BATCH_SIZE]
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(LANES) for paragraph in batch
        )
        # Odd values from -255 to 255 are zero-centred and only wrap to 0 after 2^16 repeats.
        vectors = (
            2 * np.frombuffer(digests, np.int8).reshape(-1, LANES).astype(LANE) + 1
        )
        total += vectors.sum(axis=0, dtype=LANE)
    return total.tobytes()


def fingerprints_to_matrix(fingerprints: pd.Series) -> np.ndarray:
    """Stack fingerprints as matrix rows. Nulls become zeros, the fingerprint of empty text."""
    empty = bytes(LANES * LANE.itemsize)
    joined = b"".join(empty if value is None else value for value in fingerprints)
    return np.frombuffer(joined, LANE).reshape(-1, LANES)


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text without truncating it.

    Texts with the same multiset of paragraphs, including duplicate rows, have the same
    fingerprint. Null, empty and blank texts have an all-zero fingerprint.
    """

    @F.pandas_udf("binary")
    def compute_fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([compute_fingerprint(text) for text in texts], dtype=object)

    return compute_fingerprints(text.cast("binary"))


def update_fingerprint(stored: Column, inserted: Column, deleted: Column) -> Column:
    """Update a fingerprint by adding ``inserted`` paragraphs and subtracting ``deleted`` ones.

    The cost depends only on the size of the change. A null ``stored`` means there is no
    fingerprint yet, and a null ``inserted`` or ``deleted`` is a no-op.
    """

    @F.pandas_udf("binary")
    def apply_delta(
        current: pd.Series, added: pd.Series, removed: pd.Series
    ) -> pd.Series:
        updated = (
            fingerprints_to_matrix(current)
            + fingerprints_to_matrix(added)
            - fingerprints_to_matrix(removed)
        )
        return pd.Series([lanes.tobytes() for lanes in updated], dtype=object)

    return apply_delta(stored, fingerprint(inserted), fingerprint(deleted))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints share, from 0 to 1.

    The estimate is their cosine similarity, with a standard error of at most 0.09, and is exactly
    1 for equal fingerprints. Empty text is similar only to itself. Beyond a few thousand
    paragraphs, or a hundred repeats of one, the sums overflow: equality and updates stay exact,
    but similarity is underestimated.
    """

    @F.pandas_udf("double")
    def cosine_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        a = fingerprints_to_matrix(left).astype(float)
        b = fingerprints_to_matrix(right).astype(float)
        norms = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        similarities = np.clip((a * b).sum(axis=1) / np.maximum(norms, 1), 0, 1)
        return pd.Series(np.where((a == b).all(axis=1), 1.0, similarities))

    return cosine_similarity(first, second)


def apply_edits(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Incrementally update a table of ``doc_id`` and ``fingerprint`` without reading full texts.

    Each row of ``edits`` has a ``doc_id`` and nullable ``inserted`` and ``deleted`` text. Edit
    order does not matter, and duplicate edits are each applied. New ids start from the fingerprint
    of empty text. All stored rows are returned, including duplicates. The join on id is null-safe,
    and other columns are dropped.
    """

    @F.pandas_udf("array<smallint>")
    def unpack_lanes(fingerprints: pd.Series) -> pd.Series:
        return pd.Series(list(fingerprints_to_matrix(fingerprints)), dtype=object)

    @F.pandas_udf("binary")
    def apply_delta(current: pd.Series, deltas: pd.Series) -> pd.Series:
        updated = fingerprints_to_matrix(current).copy()
        for i in np.flatnonzero(deltas.notna()):
            updated[i] += deltas.iloc[i].astype(LANE)
        return pd.Series([lanes.tobytes() for lanes in updated], dtype=object)

    # Lane sums use partial aggregation, so a heavily edited document is not a hot key.
    delta = update_fingerprint(
        F.lit(None).cast("binary"), F.col("inserted"), F.col("deleted")
    )
    deltas = (
        edits.select(
            F.col("doc_id").alias("edited_id"), unpack_lanes(delta).alias("lanes")
        )
        .groupBy("edited_id")
        .agg(
            F.array(*[F.sum(F.col("lanes")[lane]) for lane in range(LANES)]).alias(
                "change"
            )
        )
    )
    return (
        stored.select("doc_id", "fingerprint")
        .join(deltas, F.col("doc_id").eqNullSafe(F.col("edited_id")), "full")
        .select(
            F.coalesce("doc_id", "edited_id").alias("doc_id"),
            apply_delta("fingerprint", "change").alias("fingerprint"),
        )
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all document fingerprints to a new directory as the base table for later edits."""
    output_dir = output_dir or new_output_dir(spark, "document_fingerprints")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    fingerprints = documents.select(
        "doc_id", fingerprint(F.col("text")).alias("fingerprint")
    )
    fingerprints.write.parquet(output_dir)
    return spark.read.parquet(output_dir)
