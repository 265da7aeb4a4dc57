"""SimHash near-duplicate detection using a self-join of binary tries.

Fingerprints are indexed in a binary trie. Nodes are traversed in pairs, and a pair is pruned once
the Hamming distance between its prefixes exceeds the threshold. Spark expands the top levels of
the trie with joins until every node fits in a task; the tasks traverse the rest locally.

A single trie would produce too many candidate pairs near its root, so the 64 bits are split into
``max_distance + k`` blocks. Any two fingerprints within the threshold match on at least k blocks.
Each combination of k blocks is the root key of a separate trie and must match exactly.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.frames import broadcast_if_small
from loamline.llm.texts import chunk_ranges_by_size
from loamline.operators.tables import get_shared_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLE_SEED = 42

BITS_PER_JOIN = 4
ROOT_FINGERPRINTS = 256
SHINGLE_BATCH_SIZE = 1 << 16
FINGERPRINT_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 16


def compute_simhash(text: bytes | None, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = bytes(text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )

    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch, bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def build_root_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return the root bitmask of each trie. Larger inputs get more tries with wider masks."""
    for num_root_blocks in range(1, 5):
        width = 64 // (max_distance + num_root_blocks)
        if num_fingerprints >> (num_root_blocks * width) <= ROOT_FINGERPRINTS:
            break
    blocks = [
        (1 << width) - 1 << i * width for i in range(max_distance + num_root_blocks)
    ]
    masks = [sum(root_blocks) for root_blocks in combinations(blocks, num_root_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def walk_node_pairs(
    keys: np.ndarray, pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    """Traverse trie node pairs to the leaves and return the lowest index connected to each key.

    A node is a sorted range of ``keys``, and its children are the subranges with a 0 and a 1 at the
    next bit. ``pairs`` has one column per pair and five rows: left start, left end, right start,
    right end, and the Hamming distance so far. The traversal is depth-first and merges matches with
    union-find as it goes, so a large near-duplicate cluster is never materialized as all its pairs.
    """
    bit_prefix_sums = np.zeros((64, len(keys) + 1), np.int32)
    for bit in range(64):
        np.cumsum(keys >> bit & 1, out=bit_prefix_sums[bit, 1:])
    roots = np.arange(len(keys))

    stack = [(63, pairs)]
    while stack:
        bit, (left_start, left_end, right_start, right_end, distance) = stack.pop()

        # Single-key nodes cannot branch further, so compare their remaining bits directly.
        is_leaf_pair = (left_end - left_start == 1) & (right_end - right_start == 1)
        left = left_start[is_leaf_pair]
        right = right_start[is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        left = roots[left[is_match]]
        right = roots[right[is_match]]
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
        if is_leaf_pair.all():
            continue

        prefix_sums = bit_prefix_sums[bit]
        left_mid = left_end - (prefix_sums[left_end] - prefix_sums[left_start])
        right_mid = right_end - (prefix_sums[right_end] - prefix_sums[right_start])
        children = np.concatenate(
            [
                [left_start, left_mid, right_start, right_mid, distance],
                [left_mid, left_end, right_mid, right_end, distance],
                [left_start, left_mid, right_mid, right_end, distance + 1],
                [left_mid, left_end, right_start, right_mid, distance + 1],
            ],
            axis=1,
        )
        left_start, left_end, right_start, right_end, distance = children
        # Keep one ordering, or a node paired with itself would yield each child pair twice.
        is_candidate = (
            np.tile(~is_leaf_pair, 4)
            & (left_start < left_end)
            & (right_start < right_end)
        )
        children = children[
            :, is_candidate & (distance <= max_distance) & (left_start <= right_start)
        ]
        for offset in range(0, children.shape[1], PAIR_BATCH_SIZE):
            stack.append((bit - 1, children[:, offset : offset + PAIR_BATCH_SIZE]))
    return roots


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, node_limit: int
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same components as the full similarity graph.

    That graph links all fingerprints within Hamming distance ``max_distance``. ``fingerprints``
    must be unique on ``fingerprint``. No task receives a node larger than ``node_limit``.
    """
    masks = build_root_masks(max_distance, fingerprints.count())
    members = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("trie"),
    ).withColumn("node", F.col("fingerprint").bitwiseAND(F.col("trie")))
    # A root node with a single fingerprint cannot produce a match in that trie.
    nodes = (
        members.groupBy("trie", "node").count().where(F.col("count") > 1).checkpoint()
    )
    pairs = nodes.select(
        "trie", "node", F.col("node").alias("other"), F.col("count").alias("larger")
    )

    # At each depth, add the keys of self-paired nodes first, then those of the other pairs.
    task_inputs = []
    for depth in range(BITS_PER_JOIN, 65 + BITS_PER_JOIN, BITS_PER_JOIN):
        fits_in_task = F.col("larger") <= node_limit
        small_nodes = nodes.where(F.col("count") <= node_limit)
        node_keys = (
            members.join(small_nodes, ["trie", "node"], "left_semi")
            .groupBy("trie", "node")
            .agg(F.collect_list("fingerprint").alias("keys"))
        )
        task_inputs.append(
            node_keys.select("keys", F.slice("keys", 1, 0).alias("other_keys"))
        )
        if depth > BITS_PER_JOIN:
            other_nodes = node_keys.withColumnsRenamed(
                {"node": "other", "keys": "other_keys"}
            )
            task_inputs.append(
                pairs.where(fits_in_task & (F.col("node") != F.col("other")))
                .join(node_keys, ["trie", "node"])
                .join(other_nodes, ["trie", "other"])
                .select("keys", "other_keys")
            )

        oversized_pairs = pairs.where(~fits_in_task)
        if oversized_pairs.isEmpty():
            break
        parents = oversized_pairs.select(
            "trie", F.explode(F.array("node", "other")).alias("node")
        )
        prefix_mask = F.col("trie").bitwiseOR(F.lit(-1 << 64 - depth).cast("bigint"))
        members = (
            members.join(parents.distinct().checkpoint(), ["trie", "node"], "left_semi")
            .withColumnRenamed("node", "parent")
            .withColumn("node", F.col("fingerprint").bitwiseAND(prefix_mask))
            .checkpoint()
        )
        nodes = members.groupBy("trie", "parent", "node").count().checkpoint()
        other_nodes = nodes.withColumnsRenamed(
            {"parent": "other_parent", "node": "other", "count": "other_count"}
        )
        distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
        is_canonical_pair = (F.col("parent") != F.col("other_parent")) | (
            F.col("node") <= F.col("other")
        )
        pairs = (
            oversized_pairs.withColumnsRenamed(
                {"node": "parent", "other": "other_parent"}
            )
            .join(nodes, ["trie", "parent"])
            .join(other_nodes, ["trie", "other_parent"])
            .where(is_canonical_pair & (distance <= max_distance))
            .select(
                "trie",
                "node",
                "other",
                F.greatest("count", "other_count").alias("larger"),
            )
            .checkpoint()
        )
        members = members.drop("parent")

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = sum(
                pc.list_value_length(column).to_numpy() for column in batch.columns
            )
            for start, end in chunk_ranges_by_size(lengths, FINGERPRINT_BATCH_SIZE):
                key_lists = pa.concat_arrays(batch.slice(start, end - start).columns)
                keys = key_lists.flatten().to_numpy().view(np.uint64)
                keys = keys[
                    np.lexsort((keys, pc.list_parent_indices(key_lists).to_numpy()))
                ]
                sizes = pc.list_value_length(key_lists).to_numpy()
                left, right = np.split(
                    np.stack([np.cumsum(sizes) - sizes, np.cumsum(sizes)]), 2, 1
                )
                right = np.where(right[0] == right[1], left, right)
                initial_distance = np.zeros_like(left[:1])
                roots = walk_node_pairs(
                    keys, np.concatenate([left, right, initial_distance]), max_distance
                )
                keys = keys.view(np.int64)
                endpoints = np.sort([keys, keys[roots]], axis=0)[:, keys != keys[roots]]
                yield pa.record_batch(
                    {"high": endpoints[1].copy(), "low": endpoints[0].copy()}
                )

    node_pairs = task_inputs[0]
    for task_input in task_inputs[1:]:
        node_pairs = node_pairs.unionByName(task_input)
    return node_pairs.mapInArrow(generate_edges, "high bigint, low bigint").distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root vertex (``high``) to the smallest vertex in its component (``low``).

    Uses the large-star and small-star steps of Kiveris et al. (2014). The number of iterations is
    logarithmic in the component size, and no step collects a vertex's neighbours in one task.
    """
    while True:
        edges = edges.checkpoint()
        endpoints = edges.select(F.col("high").alias("vertex"), "low").unionByName(
            edges.select(F.col("low").alias("vertex"), "low")
        )
        vertices = (
            endpoints.groupBy("vertex")
            .agg(F.min("low").alias("lowest"), F.count("*").alias("degree"))
            .checkpoint()
        )
        if vertices.where(
            (F.col("lowest") < F.col("vertex")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges

        large_star_edges = edges.join(vertices, F.col("low") == F.col("vertex")).select(
            "high", F.col("lowest").alias("low")
        )
        min_neighbours = (
            large_star_edges.groupBy("high")
            .agg(F.min("low").alias("lowest"))
            .checkpoint()
        )
        edges = (
            large_star_edges.join(min_neighbours, "high")
            .select(
                F.when(F.col("low") == F.col("lowest"), F.col("high"))
                .otherwise(F.col("low"))
                .alias("high"),
                F.col("lowest").alias("low"),
            )
            .distinct()
        )


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_limit: int = 10_000,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns each row's ``doc_id``, ``text_hash`` and ``fingerprint``, plus ``first``, the smallest
    (``doc_id``, ``text_hash``) in its component. Shingles cover the full text with ASCII letters
    lowercased; a text shorter than ``shingle_words`` is a single shingle. A null or blank text has
    fingerprint 0 and is matched like any other. Fingerprints are deduplicated before the search, so
    any number of duplicate rows shares one leaf. The search has no false negatives.
    """
    get_shared_dir(documents.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [compute_simhash(text, shingle_words) for text in texts], dtype="int64"
        )

    doc_fingerprints = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        simhash(F.col("text").cast("string").cast("binary")).alias("fingerprint"),
    ).checkpoint()
    # Checkpointing makes these tables plain join inputs, so Spark can split skewed partitions.
    leaves = (
        doc_fingerprints.groupBy("fingerprint")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
        .checkpoint()
    )
    components = find_connected_components(
        build_similarity_edges(leaves, max_distance, node_limit)
    )

    leaf_roots = leaves.join(
        components, F.col("fingerprint") == F.col("high"), "left"
    ).select("fingerprint", "first", F.coalesce("low", "fingerprint").alias("root"))
    representatives = (
        leaf_roots.groupBy("root").agg(F.min("first").alias("first")).checkpoint()
    )
    return doc_fingerprints.join(
        leaf_roots.drop("first").join(representatives, "root"), "fingerprint"
    ).select("doc_id", "text_hash", "fingerprint", "first")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one unchanged row per near-duplicate cluster: the one with the smallest id.

    The lookup table holds only the keys of rows to drop or deduplicate. As long as it is small
    enough to broadcast, no other text is shuffled.
    """
    duplicate_keys = broadcast_if_small(
        simhash_components(documents, shingle_words, max_distance)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"), "first")
        .count()
        .where((F.col("key") != F.col("first")) | (F.col("count") > 1))
        .select("key", (F.col("key") == F.col("first")).alias("stays_once"))
    )
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    flagged_rows = documents.select(F.struct("*").alias("row"), key).join(
        duplicate_keys, "key", "left"
    )
    deduplicated = flagged_rows.where(F.col("stays_once").isNull())
    if not duplicate_keys.where(F.col("stays_once")).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_rows.where(F.col("stays_once")).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_components(documents).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )
