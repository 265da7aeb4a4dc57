"""Product quantisation of embeddings to one byte per subvector, in exact integer arithmetic.

Each subvector is encoded as its nearest codebook centroid, and the codebooks are trained with
k-means over all vectors. Nearest-centroid search follows LAESA (Micó, Oncina and Vidal, 1994).
A subvector's distances to a few fixed pivots are computed once and stored. In each iteration,
comparing them with a centroid's distances to the same pivots gives a lower bound on the distance
to that centroid. Candidates are evaluated in order of that bound until it prunes all the rest.

Each iteration is a single pass that shuffles no vectors: tasks emit only partial sums per
centroid, and only the codebooks are collected to the driver.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.texts import buffer_to_texts
from loamline.operators.tables import get_shared_dir

SCALE = 1024
NUM_SUBVECTORS = 4
CODEBOOK_SIZE = 256
KMEANS_ITERATIONS = 4
NUM_PIVOTS = 16

VECTORS_AT_ONCE = 1024
# The candidates per pass double up to this limit, so that a search needs few array operations.
MAX_CANDIDATES_PER_PASS = 16
# Lower bounds are quantised to 16 bits. Pruning requires a margin larger than the rounding error.
BOUND_STEPS = np.iinfo(np.int16).max
ROUNDING_STEPS = 2


def to_integer_vectors(
    embeddings: DataFrame, scale: int, num_subvectors: int
) -> tuple[DataFrame, int]:
    """Return valid rows (``vec_id``, ``label``, integer ``vector``) and the subvector dimension."""
    vector = F.col("embedding").cast("array<double>")
    length = F.size(vector)
    # Spark orders NaN above every number. Within this limit, a squared distance fits in 63 bits.
    limit = F.sqrt(F.try_divide(F.lit(2.0**60), length)) / scale
    in_range = F.forall(vector, lambda x: (F.abs(x) < limit).eqNullSafe(True))
    valid_df = embeddings.filter(
        (length > 0) & (length % num_subvectors == 0) & in_range
    )
    length_counts = valid_df.groupBy(length.alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else num_subvectors
    int_vector = F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")
    vectors = valid_df.filter(length == dimensions).select(
        "vec_id", "label", int_vector
    )
    return vectors, dimensions // num_subvectors


def squared_distances(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = ones - others
    return np.einsum("...d,...d->...", differences, differences)


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Select ``count`` well-separated pivots by farthest-first traversal."""
    pivots = []
    min_distances = squared_distances(points, points[0])
    for _ in range(count):
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(min_distances, squared_distances(points, pivots[-1]))
    return np.stack(pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    return np.sqrt(
        np.stack([squared_distances(points, pivot) for pivot in pivots], axis=1)
    )


def compute_lower_bounds(
    to_pivots: np.ndarray, centroids_to_pivots: np.ndarray, step: float
) -> np.ndarray:
    """Return each point-centroid pair's largest pivot distance difference, in units of ``step``."""
    # Clipping a distant point's distances is safe because it can only lower its bounds.
    point_steps, centroid_steps = (
        np.minimum(distances.T / step, BOUND_STEPS).astype(np.int16, order="C")
        for distances in (to_pivots, centroids_to_pivots)
    )
    bounds = np.zeros((len(centroids_to_pivots), len(to_pivots)), np.int16)
    differences = np.empty_like(bounds)
    for point_distances, centroid_distances in zip(point_steps, centroid_steps):
        np.subtract(centroid_distances[:, None], point_distances, out=differences)
        np.maximum(bounds, np.abs(differences, out=differences), out=bounds)
    return bounds.T


def downcast_if_safe(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to int32 if no squared distance can overflow it, otherwise to int64."""
    value_range = int(max(points.max(), entries.max())) - int(
        min(points.min(), entries.min())
    )
    dtype = (
        np.int32
        if value_range**2 * points.shape[1] <= np.iinfo(np.int32).max
        else np.int64
    )
    return np.ascontiguousarray(points, dtype), np.ascontiguousarray(entries, dtype)


def find_nearest_centroids(
    points: np.ndarray,
    to_pivots: np.ndarray,
    entries: np.ndarray,
    centroids_to_pivots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance, breaking ties by lowest index."""
    points, entries = downcast_if_safe(points, entries)
    step = max(centroids_to_pivots.max(), 1) / BOUND_STEPS
    # Pack the centroid index into the low byte, so sorting a point's bounds gives its search order.
    search_order = (
        compute_lower_bounds(to_pivots, centroids_to_pivots, step).astype(
            np.int32, order="C"
        )
        << 8
    )
    search_order |= np.arange(len(entries), dtype=np.int32)
    search_order.sort(axis=1)

    best_ids = np.zeros(len(points), np.int64)
    best_distances = np.full(len(points), np.iinfo(np.int64).max)
    active, begin = np.arange(len(points)), 0
    while begin < len(entries):
        end = begin + min(max(begin, 1), MAX_CANDIDATES_PER_PASS)
        candidates = search_order[active, begin:end]
        within_bound = (
            candidates >> 8
            <= np.sqrt(best_distances[active, None]) / step + ROUNDING_STEPS
        )
        ids = candidates[within_bound] & 0xFF
        counts = within_bound.sum(axis=1)
        active = active[counts > 0]
        counts = counts[counts > 0]
        if len(active) == 0:
            break
        distances = squared_distances(
            points[active].repeat(counts, 0), entries.take(ids, 0)
        )
        starts = np.cumsum(counts) - counts
        pass_min = np.minimum.reduceat(distances, starts)
        pass_ids = np.minimum.reduceat(
            np.where(distances == pass_min.repeat(counts), ids, 0xFF), starts
        )
        prev_min = best_distances[active]
        improved = (pass_min < prev_min) | (pass_min == prev_min) & (
            pass_ids < best_ids[active]
        )
        best_ids[active[improved]], best_distances[active[improved]] = (
            pass_ids[improved],
            pass_min[improved],
        )
        begin = end
    return best_ids, best_distances


def split_subvectors(vectors: pa.Array, num_subvectors: int) -> np.ndarray:
    """Reshape equal-length lists into an array indexed by (subvector, row, component)."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), num_subvectors, -1)
        .transpose(1, 0, 2)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


class Codebooks:
    """One iteration's centroids (``entries``) for each subvector, with their pivot distances."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.to_pivots = list(map(pivot_distances, entries, pivots))

    def assign(
        self, vectors: pa.Array, to_pivots: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroids and their squared distances, indexed by (subvector, row)."""
        num_subvectors = len(self.entries)
        results = np.empty((2, num_subvectors, len(vectors)), np.int64)
        for begin in range(0, len(vectors), VECTORS_AT_ONCE):
            rows = slice(begin, begin + VECTORS_AT_ONCE)
            subspaces = zip(
                split_subvectors(vectors[rows], num_subvectors),
                split_subvectors(to_pivots[rows], num_subvectors),
            )
            for subspace, (points, distances) in enumerate(subspaces):
                results[:, subspace, rows] = find_nearest_centroids(
                    points, distances, self.entries[subspace], self.to_pivots[subspace]
                )
        return results[0], results[1]

    def refined(self, indexed_df: DataFrame) -> "Codebooks":
        """Run one k-means iteration, flooring the means. Empty clusters keep their centroids."""
        num_subvectors, num_centroids, subvector_dim = self.entries.shape

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra last component holds the cluster size.
            sums = np.zeros(
                (num_subvectors, num_centroids, subvector_dim + 1), np.int64
            )
            for batch in batches:
                nearest, _ = self.assign(batch["vector"], batch["to_pivots"])
                with_counts = np.insert(
                    split_subvectors(batch["vector"], num_subvectors),
                    subvector_dim,
                    1,
                    axis=2,
                )
                np.add.at(
                    sums, (np.arange(num_subvectors)[:, None], nearest), with_counts
                )
            cells = np.flatnonzero(sums)
            yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

        totals = (
            indexed_df.select("vector", "to_pivots")
            .mapInArrow(compute_partial_sums, "cell bigint, total bigint")
            .groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        sums = np.zeros((num_subvectors, num_centroids, subvector_dim + 1), np.int64)
        np.put(sums, totals["cell"].to_numpy(), totals["total"].to_numpy())
        cluster_sizes = sums[:, :, subvector_dim:]
        means = sums[:, :, :subvector_dim] // np.maximum(cluster_sizes, 1)
        return Codebooks(np.where(cluster_sizes > 0, means, self.entries), self.pivots)


def compress_vectors(
    embeddings: DataFrame,
    num_subvectors: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    rounds: int = KMEANS_ITERATIONS,
    scale: int = SCALE,
    num_pivots: int = NUM_PIVOTS,
) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors and encode each vector with them.

    Returns a DataFrame of ``vec_id``, ``label``, ``code`` (one byte per subvector) and squared
    ``error``, and the codebooks indexed by (subvector, centroid, component). Each component x is
    quantised to floor(scale * x). Codebooks are seeded from the vectors with the smallest ids, and
    are smaller if there are fewer than ``entries`` vectors. Null ids sort first, ties are broken
    by vector, and rows are not deduplicated.

    A row is dropped if its ``embedding`` is null or empty, has a component that is null, non-finite
    or too large for 64-bit distances, or does not have the most common length divisible by
    ``num_subvectors``. If no rows are valid, both the DataFrame and the codebooks are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a byte can name from 1 to 256 entries")
    get_shared_dir(embeddings.sparkSession)
    vectors, subvector_dim = to_integer_vectors(embeddings, scale, num_subvectors)
    seeds = (
        vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    )
    if not seeds:
        placeholders = [
            F.lit(b"").alias("code"),
            F.lit(0).cast("bigint").alias("error"),
        ]
        return vectors.select("vec_id", "label", *placeholders), np.empty(
            (num_subvectors, 0, subvector_dim), np.int64
        )
    initial_centroids = (
        np.array(seeds, np.int64)
        .reshape(-1, num_subvectors, subvector_dim)
        .transpose(1, 0, 2)
    )
    pivots = np.stack(
        [choose_pivots(points, num_pivots) for points in initial_centroids]
    )

    @F.arrow_udf("array<double>")
    def compute_pivot_distances(batch: pa.Array) -> pa.Array:
        return to_list_array(
            np.hstack(
                list(
                    map(
                        pivot_distances, split_subvectors(batch, num_subvectors), pivots
                    )
                )
            )
        )

    indexed_df = vectors.withColumn(
        "to_pivots", compute_pivot_distances("vector")
    ).checkpoint()
    codebooks = Codebooks(initial_centroids, pivots)
    for _ in range(rounds):
        codebooks = codebooks.refined(indexed_df)

    @F.arrow_udf("code binary, error bigint")
    def encode(batch: pa.Array, to_pivots: pa.Array) -> pa.Array:
        nearest, errors = codebooks.assign(batch, to_pivots)
        codes = buffer_to_texts(
            nearest.T.astype(np.uint8).ravel(),
            num_subvectors * np.arange(len(batch) + 1),
        )
        return pa.StructArray.from_arrays(
            [codes.cast("binary"), errors.sum(0)], ["code", "error"]
        )

    encoded_df = indexed_df.select(
        "vec_id", "label", encode("vector", "to_pivots").alias("coded")
    )
    return encoded_df.select("vec_id", "label", "coded.*"), codebooks.entries


def restore_vectors(
    encoded_df: DataFrame, codebooks: np.ndarray, scale: int = SCALE
) -> DataFrame:
    """Add or replace ``embedding`` by decoding each ``code``. A null code decodes to null."""
    centroids = F.from_json(
        F.lit(str((codebooks / scale).tolist())), "array<array<array<double>>>"
    )
    indices = [
        F.conv(F.hex(F.substring("code", subspace + 1, 1)), 16, 10).cast("int")
        for subspace in range(len(codebooks))
    ]
    subvectors = [centroids[subspace][index] for subspace, index in enumerate(indices)]
    return encoded_df.withColumn("embedding", F.concat(*subvectors))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and error, its label's total error and the codebooks' digest."""
    encoded_df, codebooks = compress_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    # Wrap the join key in a struct to make it null-safe. Checkpointing makes both sides plain join
    # inputs, so Spark can broadcast the labels if there are few, or split a skewed one otherwise.
    encoded_df = encoded_df.withColumn("label", F.struct("label")).checkpoint()
    label_errors = (
        encoded_df.groupBy("label")
        .agg(F.try_sum("error").alias("label_error"))
        .checkpoint()
    )
    return encoded_df.join(label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
