"""Tests for product quantisation with pivot pruning, using brute-force search as the reference."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamline.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def reference_codes(rows, num_centroids=256):
    """Compute (vec_id, label, code, error) tuples and codebooks for valid rows by brute force."""
    scaled_rows = [
        (i, [math.floor(1024 * x) for x in vector], label) for i, vector, label in rows
    ]
    scaled_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    subvectors = (
        np.array([vector for _, vector, _ in scaled_rows])
        .reshape(len(scaled_rows), 4, -1)
        .swapaxes(0, 1)
    )
    codebooks = subvectors[:, :num_centroids].copy()
    for update_centroids in (True, True, True, True, False):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for subspace, cluster in (
            np.ndindex(codebooks.shape[:2]) if update_centroids else []
        ):
            if len(members := subvectors[subspace][nearest[subspace] == cluster]):
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    errors = distances.min(axis=2).sum(axis=0).tolist()
    codes = [bytes(code) for code in nearest.T.tolist()]
    return [
        (i, label, c, e) for (i, _, label), c, e in zip(scaled_rows, codes, errors)
    ], codebooks


def run_quantisation(df, **options):
    encoded_df, codebooks = vector_codes.compress_vectors(df, **options)
    return (
        Counter(
            (r.vec_id, r.label, bytes(r.code), r.error) for r in encoded_df.collect()
        ),
        codebooks,
    )


def test_pivots_prune_most_centroids_and_preserve_tie_breaking(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.integers(-12, 12, (2000, 2))
    centroids = rng.integers(-12, 12, (256, 2))
    pivots = vector_codes.choose_pivots(centroids, 4)
    distances = [
        vector_codes.pivot_distances(vectors, pivots) for vectors in (points, centroids)
    ]
    eval_counts = []
    original_fn = vector_codes.squared_distances
    monkeypatch.setattr(
        vector_codes,
        "squared_distances",
        lambda a, b: eval_counts.append(len(a)) or original_fn(a, b),
    )

    nearest, min_distances = vector_codes.find_nearest_centroids(
        points, distances[0], centroids, distances[1]
    )

    all_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest.tolist(), min_distances.tolist()) == (
        all_distances.argmin(1).tolist(),
        all_distances.min(1).tolist(),
    )
    assert sum(eval_counts) < 0.05 * all_distances.size


@pytest.mark.parametrize("point_reach", [1, 40, 11_585, 11_586, 2**27])
@pytest.mark.parametrize("entry_reach", [0, 3, 11_585, 2**27])
def test_search_is_exact_with_rounded_bounds_and_narrow_dtypes(
    point_reach, entry_reach
):
    # In four dimensions, +/-11,585 is the widest range whose squared distances fit in int32.
    rng = np.random.default_rng(1)
    points = rng.integers(-point_reach, point_reach + 1, (500, 4))
    centroids = rng.integers(-entry_reach, entry_reach + 1, (256, 4))
    points[0], centroids[0] = point_reach, -entry_reach
    pivots = vector_codes.choose_pivots(centroids, 16)
    distances = [
        vector_codes.pivot_distances(vectors, pivots) for vectors in (points, centroids)
    ]

    nearest, min_distances = vector_codes.find_nearest_centroids(
        points, distances[0], centroids, distances[1]
    )

    all_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest.tolist(), min_distances.tolist()) == (
        all_distances.argmin(1).tolist(),
        all_distances.min(1).tolist(),
    )


def test_codes_match_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table.to_pylist()
    ]

    result = vector_codes.embedding_codes(spark, sample_dir).collect()

    codes, codebooks = reference_codes(rows)
    digest = hashlib.sha256(
        ",".join(str(x) for x in codebooks.flat).encode()
    ).hexdigest()
    assert Counter(result) == Counter(
        (
            vec_id,
            code.hex(),
            error,
            sum(row[3] for row in codes if row[1] == label),
            digest,
        )
        for vec_id, label, code, error in codes
    )


@pytest.mark.parametrize("entries", [5, 256])
def test_codes_match_reference_on_edge_cases(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "VECTORS_AT_ONCE", 7)
    rng = random.Random(2)
    grid = [-3 / 1024, -1 / 4096, 0.0, 1 / 1024, 3 / 2048]
    valid_rows = [
        (n - 20, rng.choices(grid, k=8), rng.choice([None, 1, 2])) for n in range(80)
    ]
    valid_rows += [
        valid_rows[0],
        valid_rows[0],
        (None, [0.5] * 8, None),
        (-19, [-4096.0] * 8, 3),
    ]
    invalid_vectors = [None, [], [0.5] * 7, [0.5] * 12]
    invalid_vectors += [
        [0.5] * 7 + [value] for value in (None, math.nan, math.inf, -math.inf, 3e38)
    ]
    df = spark.createDataFrame(
        [(-99, vector, 1) for vector in invalid_vectors] + valid_rows, SCHEMA
    )
    conflicting_columns = {
        name: F.lit(name)
        for name in ("vector", "code", "error", "length", "count", "a.b")
    }

    codes, codebooks = run_quantisation(
        df.withColumns(conflicting_columns).coalesce(3), entries=entries
    )

    expected_codes, expected_codebooks = reference_codes(valid_rows, entries)
    assert codes == Counter(expected_codes)
    assert codebooks.tolist() == expected_codebooks.tolist()


def test_label_error_aggregates_null_labels_as_one_group(spark, tmp_path):
    rng = random.Random(3)
    rows = [(n, [rng.random() for _ in range(4)], [None, 7][n % 2]) for n in range(600)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")

    result = vector_codes.embedding_codes(spark, str(tmp_path)).collect()

    totals = [sum(row.error for row in result if row.vec_id % 2 == n) for n in (0, 1)]
    assert min(totals) > 0
    assert [row.label_error for row in sorted(result)] == totals * 300


def test_reported_error_matches_squared_reconstruction_error(spark):
    rng = random.Random(4)
    rows = [
        (n, [rng.randrange(-99, 99) / 1024 for _ in range(8)], 0) for n in range(400)
    ]
    encoded_df, codebooks = vector_codes.compress_vectors(
        spark.createDataFrame(rows, SCHEMA), rounds=1
    )

    for row in vector_codes.restore_vectors(encoded_df, codebooks).collect():
        distance = 1024 * math.dist(row.embedding, rows[row.vec_id][1])
        assert distance**2 == pytest.approx(row.error)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, [], 1)]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    codes, codebooks = run_quantisation(spark.createDataFrame(rows, SCHEMA))

    assert not codes and codebooks.size == 0
