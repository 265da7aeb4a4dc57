"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Two word sequences within edit distance 1 become equal after deleting at most one word from each.
Each line therefore emits its deletion variants as hashed blocking keys, lines are joined on those
keys, and the candidate pairs are verified by edit distance. A line with a threshold of one edit
emits its full deletion neighbourhood.

For k edits, the neighbourhood grows as the line length to the power of k. Longer lines are instead
split into segments of ``words_per_edit`` words. By the pigeonhole principle, one must still match:

* The first and last segments emit all their variants, so each takes two edits to stop matching.
* The next k - 3 segments emit the variants without their first or last word. If such a segment
  appears unchanged in another line, one of the two variants starts at an even position, and that
  line emits the variants at every even position where the segment could appear.

Most keys belong to a single line and are dropped before any payload is joined to them. Each line is
then compared with the earliest line for each of its keys, which resolves most candidates. Large
groups of unmatched lines that share a key, such as templated text, are split by their other words.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.frames import broadcast_if_small, eager_shuffle_cleanup
from loamline.llm.hashing import SequenceHasher, positions_within_runs, splitmix64
from loamline.llm.texts import (
    WORD,
    buffer_to_texts,
    hash_words,
    texts_to_buffer,
    split_text_batches,
)
from loamline.operators.ordering import materialise
from loamline.operators.tables import new_output_dir

SLICE_BYTES = 1 << 20
BYTES_PER_BUCKET = 24 << 20

# Each key is packed into 8 bytes for the shuffle: its high bits, then the line's index in the block.
LINE_BITS = 24
LINE_MASK = (1 << LINE_BITS) - 1
HOME_COPIES = 16

# Groups with over CROWD_LINES unmatched lines are oversized and are split up to SPLIT_ROUNDS times.
CROWD_LINES = 32
SPLIT_ROUNDS = 2
TILE_LINES = 1024
SKETCH_SIZE = 8
MAX_SMALLER_KEYS = 16

LINE_SCHEMA = """
    doc_id bigint, text_hash int, line_no int, digest binary, n_lines int, text binary
"""
CANDIDATE_SCHEMA = """
    line struct<doc_id: bigint, text_hash: int, line_no: int, n_lines: int>, keys array<bigint>,
    words array<bigint>, sketch array<bigint>
"""


def describe_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each non-blank line with its position, a 128-bit hash of its words, and its text."""
    doc_lines = pc.split_pattern(batch["text"], "\n")
    hashes, lengths, _ = hash_words(doc_lines.flatten())
    non_blank = np.flatnonzero(lengths)
    doc_idx = pc.list_parent_indices(doc_lines).to_numpy()[non_blank]
    offsets = np.append(0, np.cumsum(lengths[non_blank]))
    buffer = memoryview(hashes.view(np.uint8))
    digests = [
        xxhash.xxh3_128_digest(buffer[a:b]) for a, b in pairwise((8 * offsets).tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "text_hash": batch["text_hash"].take(doc_idx),
            "line_no": (non_blank - doc_lines.offsets.to_numpy()[doc_idx]).astype(
                np.int32
            ),
            "digest": pa.array(digests, pa.binary()),
            "n_lines": np.bincount(doc_idx)[doc_idx].astype(np.int32),
            "text": doc_lines.flatten().take(non_blank).cast(pa.binary()),
        }
    )


def encode_words(lines: pa.Array) -> pa.Array:
    """Encode each line's words as length-prefixed hashes, so rare words tend to sort higher."""
    hashes, lengths, word_bytes = hash_words(lines)
    codes = (np.minimum(word_bytes, 15) - 8) << 60 | (hashes >> 4).view(np.int64)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), codes)


def flatten_words(lines: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all words as a flat array, along with each line's start offset and length."""
    lengths = np.diff(lines.offsets.to_numpy()).astype(np.int64)
    return lines.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def generate_deletion_variants(
    lines: pa.ListArray, segment_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variant keys for segments of ``segment_len`` words, and each key's line index."""
    words, starts, lengths = flatten_words(lines)
    # A near-duplicate can be one word longer per edit, which raises its edit threshold.
    short_idx = np.flatnonzero(
        (lengths >= segment_len - 1) & (lengths < 2 * segment_len)
    )
    long_idx = np.flatnonzero(lengths >= 2 * (segment_len - 1))
    line_idx = np.concatenate([short_idx, long_idx, long_idx])
    sizes = np.append(lengths[short_idx], np.full(2 * len(long_idx), segment_len))
    offsets = np.concatenate(
        [
            starts[short_idx],
            starts[long_idx],
            starts[long_idx] + lengths[long_idx] - segment_len,
        ]
    )
    segments = SequenceHasher(
        words[np.repeat(offsets, sizes) + positions_within_runs(sizes)], sizes
    )
    is_distinct = segments.opens_run()

    # Some inner segment is unchanged, with two edits before it and two edits and two segments after.
    n_positions = np.maximum(lengths - 4 * segment_len + 6, 0)
    inner_line_idx = np.repeat(np.arange(len(lines)), n_positions)
    pos = positions_within_runs(n_positions) + segment_len - 2
    all_positions = np.arange(lengths.max())
    should_emit = ((all_positions % 2 == 0) | (all_positions % segment_len < 2))[pos]
    inner_line_idx = inner_line_idx[should_emit]
    word_idx = starts[inner_line_idx] + pos[should_emit]
    words_u64 = words.astype(np.uint64)
    inner_keys = sum(
        words_u64[word_idx + n] * factor
        for n, factor in enumerate(splitmix64(np.arange(1, segment_len)))
    )
    is_new = (np.diff(inner_keys, prepend=inner_keys[:1]) != 0) | (
        np.diff(inner_line_idx, prepend=-1) != 0
    )

    keys = [
        segments.hashes[: len(short_idx)],
        segments.deleted()[is_distinct],
        inner_keys[is_new],
    ]
    key_line_idx = [
        short_idx,
        np.repeat(line_idx, sizes)[is_distinct],
        inner_line_idx[is_new],
    ]
    return splitmix64(np.concatenate(keys)), np.concatenate(key_line_idx)


def build_variant_blocks(
    lines: pa.RecordBatch, segment_len: int, buckets: int
) -> pa.RecordBatch:
    """Pack the keys of consecutively numbered lines into one block per ``home`` hash bucket.

    At most ``HOME_COPIES`` occurrences of a key go to its home bucket. The rest go to an overflow
    bucket specific to this batch, so hot keys do not cause skew.
    """
    first_line = lines["line"][0].as_py()
    keys, line_idx = generate_deletion_variants(
        encode_words(lines["text"]), segment_len
    )
    keys = keys.view(np.int64)
    block_ids = 2 * ((keys & LINE_MASK) * buckets >> LINE_BITS)
    # Prefilter: a key can only be frequent if its low 16 bits are.
    hot_idx = np.flatnonzero((np.bincount(keys & 0xFFFF) > HOME_COPIES)[keys & 0xFFFF])
    block_ids[hot_idx] += (
        pd.Series(hot_idx).groupby(keys[hot_idx]).cumcount() >= HOME_COPIES
    )

    order = np.argsort(block_ids.astype(np.min_scalar_type(2 * buckets)), kind="stable")
    entries = (keys & ~LINE_MASK | line_idx)[order]
    block_ids = block_ids[order]
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    packed = buffer_to_texts(
        entries.view(np.uint8), 8 * np.append(starts, len(entries))
    )
    return pa.record_batch(
        {
            "bucket": np.where(
                block_ids[starts] & 1, ~first_line, block_ids[starts] >> 1
            ),
            "home": block_ids[starts] >> 1,
            "first_line": np.full(len(starts), first_line),
            "entries": packed.cast(pa.binary()),
        }
    )


def join_variants(blocks: pa.Table) -> pa.Table:
    """Return the ``key`` and ``line`` of each variant in a bucket that occurs more than once.

    Near-duplicate lines share many variants. To collapse these redundant keys, each key is replaced
    by a hash of its set of lines, unless some of those lines may have overflowed to another bucket.
    """
    data, offsets = texts_to_buffer(
        blocks["entries"].cast(pa.large_binary()).combine_chunks()
    )
    entries = data.view(np.int64)
    is_home = blocks["bucket"][0].as_py() >= 0
    shared_idx = np.flatnonzero(
        pd.Series(entries >> LINE_BITS).duplicated(keep=False) | (not is_home)
    )
    block_idx = np.searchsorted(offsets, 8 * shared_idx, "right") - 1
    keys = entries[shared_idx] & ~LINE_MASK | blocks["home"].to_numpy()[block_idx]
    line_ids = blocks["first_line"].to_numpy()[block_idx] + (
        entries[shared_idx] & LINE_MASK
    )
    if is_home:
        unique_keys, key_idx = np.unique(keys, return_inverse=True)
        line_set_hashes = np.zeros(len(unique_keys), np.int64)
        np.add.at(line_set_hashes, key_idx, splitmix64(line_ids).view(np.int64))
        key_block_ids, counts = np.unique(
            key_idx * len(offsets) + block_idx, return_counts=True
        )
        overflow_idx = key_block_ids[counts >= HOME_COPIES] // len(offsets)
        line_set_hashes[overflow_idx] = unique_keys[overflow_idx]
        keep_mask = ~pd.Series(line_set_hashes).duplicated().to_numpy()[key_idx]
        keys = line_set_hashes[key_idx[keep_mask]]
        line_ids = line_ids[keep_mask]
    return pa.table({"key": keys, "line": line_ids})


def find_candidate_lines(lines: DataFrame, segment_len: int) -> DataFrame:
    """Return lines that share a deletion variant, with their shared ``keys``, words and sketch.

    There are two variants for every three words, so they are packed into blocks for the shuffle.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = lines.agg(F.sum("bytes")).first()[0] or 0
    buckets = min(max(n_partitions, total_bytes // BYTES_PER_BUCKET), LINE_MASK)

    def pack_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 * SLICE_BYTES):
            id_gaps = np.flatnonzero(np.diff(batch["line"].to_numpy()) != 1) + 1
            for begin, end in pairwise([0, *id_gaps, len(batch)]):
                yield build_variant_blocks(batch[begin:end], segment_len, buckets)

    def encode_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            words = encode_words(batch["text"])
            columns = [batch["first"], batch["keys"], words, compute_sketches(words)]
            yield pa.record_batch(columns, ["line", "keys", "words", "sketch"])

    line_keys = (
        lines.select("line", "text")
        .mapInArrow(
            pack_variants,
            "bucket bigint, home bigint, first_line bigint, entries binary",
        )
        .groupBy("bucket")
        .applyInArrow(join_variants, "key bigint, line bigint")
        .repartition("line")
        .distinct()
        .groupBy("line")
        .agg(F.collect_list("key").alias("keys"))
        .checkpoint()
    )
    return (
        lines.join(line_keys, "line")
        .mapInArrow(encode_candidates, CANDIDATE_SCHEMA)
        .checkpoint()
    )


def compute_sketches(lines: pa.ListArray) -> pa.ListArray:
    """Compute a bit sketch per line. Each word flips one bit, so an edit flips at most two."""
    words, _, lengths = flatten_words(lines)
    line_idx = np.repeat(np.arange(len(lines)), lengths)
    # Hash each occurrence of a word separately so that repeats do not cancel out under XOR.
    unique_words, counts = np.unique(
        line_idx << 32 | words & 0xFFFFFFFF, return_counts=True
    )
    hashes = splitmix64(
        np.repeat(unique_words << 32, counts) | positions_within_runs(counts)
    ).view(np.int64)
    sketches = np.zeros(len(lines) * SKETCH_SIZE, np.int64)
    slot_idx = line_idx * SKETCH_SIZE + (hashes >> 6 & SKETCH_SIZE - 1)
    np.bitwise_xor.at(sketches, slot_idx, 1 << (hashes & 63))
    return pa.ListArray.from_arrays(np.arange(len(lines) + 1) * SKETCH_SIZE, sketches)


def compute_residual_variants(
    words: np.ndarray, template: np.ndarray, segment_len: int
) -> np.ndarray:
    """Return the keys that split an oversized group, using its earliest line as the ``template``.

    Uses prefix filtering: words missing from the template sort first, then rarer words. A
    near-duplicate lacks at most k of the first k + 1, so the two lines share at least one of them.
    """
    rarest_first = np.sort(words)[::-1]
    template = np.sort(template)
    in_template = (
        template.take(np.searchsorted(template, rarest_first), mode="clip")
        == rarest_first
    )
    return np.unique(
        rarest_first[
            np.argsort(in_template, kind="stable")[: len(words) // segment_len + 1]
        ]
    )


def is_within_edit_distance(
    left: pa.ListArray, right: pa.ListArray, max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each pair of lines has a word-level Levenshtein distance within ``max_edits``.

    For each additional edit, every diagonal of the distance matrix is extended while the words match
    (Ukkonen, 1985). Each pair exits as soon as it is decided and uses memory linear in its length.
    A pair is rejected up front if too many of its words have no match anywhere in the other line.
    """
    left_words, left_starts, left_lengths = flatten_words(left)
    right_words, right_starts, right_lengths = flatten_words(right)
    count_diffs = np.zeros(len(left_words) + len(right_words), np.int32)
    for sign, words, lengths in (
        (1, left_words, left_lengths),
        (-1, right_words, right_lengths),
    ):
        slot_idx = (words & 0x7FFFFFFF) * np.repeat(
            left_lengths + right_lengths, lengths
        ) >> 31
        np.add.at(
            count_diffs,
            np.repeat(left_starts + right_starts, lengths) + slot_idx,
            np.int32(sign),
        )
    n_unmatched = np.add.reduceat(np.abs(count_diffs), left_starts + right_starts)

    is_near = np.zeros(len(max_edits), bool)
    pair_idx = np.flatnonzero(
        n_unmatched + np.abs(left_lengths - right_lengths) <= 2 * max_edits
    )
    frontier = np.zeros((len(pair_idx), 1), np.int64)
    n_edits = 0
    while len(pair_idx):
        diagonals = np.arange(-n_edits, n_edits + 1)
        limit = np.minimum(
            left_lengths[pair_idx, None], right_lengths[pair_idx, None] - diagonals
        )
        frontier = np.minimum(frontier, limit)
        left_pos = left_starts[pair_idx, None] + frontier
        right_pos = right_starts[pair_idx, None] + diagonals + frontier
        matches = left_words.take(left_pos, mode="clip") == right_words.take(
            right_pos, mode="clip"
        )
        active = np.flatnonzero(matches & (frontier < limit))
        lookahead = np.arange(8)
        while len(active):
            left_window = left_words.take(
                left_pos.flat[active][:, None] + lookahead, mode="clip"
            )
            matches = left_window == right_words.take(
                right_pos.flat[active][:, None] + lookahead, mode="clip"
            )
            match_len = np.where(
                matches.all(axis=1), len(lookahead), matches.argmin(axis=1)
            )
            frontier.flat[active] = np.minimum(
                frontier.flat[active] + match_len, limit.flat[active]
            )
            active = active[
                (match_len == len(lookahead))
                & (frontier.flat[active] < limit.flat[active])
            ]
            lookahead = lookahead[-1] + 1 + np.arange(min(4 * len(lookahead), 512))

        is_final_diagonal = diagonals == (right_lengths - left_lengths)[pair_idx, None]
        is_near[pair_idx] = (is_final_diagonal & (frontier == limit)).any(axis=1)
        undecided = ~is_near[pair_idx] & (max_edits[pair_idx] > n_edits)
        padded = np.full((undecided.sum(), len(diagonals) + 4), -1)
        padded[:, 2:-2] = frontier[undecided]
        frontier = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
        pair_idx = pair_idx[undecided]
        n_edits = n_edits + 1
    return is_near


class EditDistanceThreshold(NamedTuple):
    max_edits: int
    words_per_edit: int

    def edits(self, length: Column, other_length: Column) -> Column:
        edits_by_length = F.floor(
            F.greatest(length, other_length) / self.words_per_edit
        )
        return F.least(edits_by_length, F.lit(self.max_edits))


def verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, threshold: EditDistanceThreshold
) -> DataFrame:
    """Join in the words of each ``line`` and its ``earlier`` line, and compute ``is_near``.

    Pairs from an oversized group (``in_crowd``) also get the line's residual ``variants``.
    """

    @F.arrow_udf("is_near boolean, variants array<bigint>")
    def compare_lines(
        left: pa.Array, right: pa.Array, max_edits: pa.Array, is_oversized: pa.Array
    ) -> pa.Array:
        variants = [[]] * len(left)
        for i in np.flatnonzero(is_oversized).tolist():
            words = left[i].values.to_numpy()
            template = right[i].values.to_numpy()
            variants[i] = compute_residual_variants(
                words, template, threshold.words_per_edit
            ).tolist()
        is_near = is_within_edit_distance(left, right, max_edits.to_numpy())
        return pa.StructArray.from_arrays(
            [pa.array(is_near), pa.array(variants, pa.list_(pa.int64()))],
            ["is_near", "variants"],
        )

    line_words = candidates.select("line", "words")
    max_edits = threshold.edits(F.size("words"), F.size("earlier_words"))
    return (
        pairs.join(line_words, "line")
        .join(line_words.toDF("earlier", "earlier_words"), "earlier")
        .withColumn(
            "compared", compare_lines("words", "earlier_words", max_edits, "in_crowd")
        )
        .select(*pairs.columns, "compared.*")
    )


def flag_unmatched_lines(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Add ``is_open``, which is true if the line has not yet matched an earlier line."""
    matched_flags = matched.distinct().withColumn("is_open", F.lit(False))
    return lines.join(matched_flags, "line", "left").fillna({"is_open": True})


def group_by_blocking_key(lines: DataFrame) -> DataFrame:
    """Group lines by ``scope`` and each of their ``keys``, up to each group's last unmatched line.

    Each row includes its group's earliest line and whether the group is oversized (``in_crowd``).
    """
    members = (
        lines.select("line", "is_open", "scope", "keys")
        .checkpoint()
        .withColumn("key", F.explode("keys"))
        .select("line", "is_open", F.xxhash64("scope", "key").alias("key"))
    )
    groups = members.groupBy("key").agg(
        F.min("line").alias("earlier"),
        F.max(F.when(F.col("is_open"), F.col("line"))).alias("last_open"),
        F.ceil(F.count_if("is_open") / TILE_LINES).alias("tiles"),
        (F.count_if("is_open") > CROWD_LINES).alias("in_crowd"),
    )
    # Checkpointing makes the groups a plain join input, so Spark can split skewed partitions.
    groups = groups.where(F.col("last_open") > F.col("earlier")).checkpoint()
    return (
        members.join(groups, "key")
        .where(F.col("line") <= F.col("last_open"))
        .checkpoint()
    )


def generate_remaining_pairs(
    members: DataFrame, candidates: DataFrame, threshold: EditDistanceThreshold
) -> DataFrame:
    """Pair each unmatched line with earlier lines that share its key and pass the sketch filter.

    Large groups are salted: unmatched lines are hashed into tiles, each joined to the whole group.
    """
    line_info = F.struct("line", F.size("words").alias("words"), "sketch")
    # Lines that share one of these smaller keys are paired there, so they can be skipped here.
    smaller_keys = F.slice("groups", 1, F.least("place", F.lit(MAX_SMALLER_KEYS)))[
        "key"
    ]
    members = (
        members.groupBy("line")
        .agg(F.sort_array(F.collect_list(F.struct("key", "tiles"))).alias("groups"))
        .join(candidates.select("line", "is_open", line_info.alias("own")), "line")
        .select(
            "is_open", "own", "groups", F.posexplode("groups").alias("place", "group")
        )
        .select(
            "group.*",
            "is_open",
            F.col("own").withField("met", smaller_keys).alias("own"),
        )
        .checkpoint()
    )
    left, right = F.col("own"), F.col("other")
    salted = members.where(F.col("is_open")).withColumn(
        "tile", F.pmod(F.hash(left.line), "tiles")
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    replicated = members.select("key", left.alias("other"), all_tiles.alias("tile"))

    sketch_diffs = [
        left.sketch[n].bitwiseXOR(right.sketch[n]) for n in range(SKETCH_SIZE)
    ]
    hamming_distance = sum(map(F.bit_count, sketch_diffs))
    max_edits = threshold.edits(left.words, right.words)
    may_be_near = hamming_distance + F.abs(left.words - right.words) <= 2 * max_edits
    return (
        salted.join(replicated, ["key", "tile"])
        .where(
            (right.line < left.line)
            & may_be_near
            & ~F.arrays_overlap(left.met, right.met)
        )
        .select(left.line.alias("line"), right.line.alias("earlier"))
        .distinct()
        .withColumn("in_crowd", F.lit(False))
    )


def find_near_duplicate_lines(
    candidates: DataFrame, threshold: EditDistanceThreshold
) -> DataFrame:
    """Return each candidate ``line`` that is a near-duplicate of an earlier line."""
    length = F.size("words")
    segment_len = threshold.words_per_edit
    # Compare lines only within a length bucket: their own, or that of their longest possible match.
    length_buckets = [
        F.floor(F.log(4.0, n_words))
        for n_words in (length, length + length / (segment_len - 1))
    ]
    scope = F.explode(F.array_distinct(F.array(length_buckets)))
    members = group_by_blocking_key(
        candidates.withColumns({"scope": scope, "is_open": F.lit(True)})
    )

    matched = members.select("line").limit(0)
    small_groups = members.limit(0)
    pending = members
    is_oversized = F.col("in_crowd")
    # Small groups with the same earliest line stay together under key 0.
    keys = F.concat(
        "variants", F.array_repeat(F.lit(0), F.col("in_few").cast("int"))
    ).alias("keys")
    for _ in range(SPLIT_ROUNDS):
        pairs = (
            pending.where(F.col("line") > F.col("earlier"))
            .groupBy("line", "earlier")
            .agg(
                F.bool_or(is_oversized).alias("in_crowd"),
                F.bool_or(~is_oversized).alias("in_few"),
            )
        )
        match_results = (
            verify_candidate_pairs(pairs, candidates, threshold)
            .select("line", "is_near", F.xxhash64("earlier").alias("scope"), keys)
            .checkpoint()
        )
        matched = matched.union(match_results.where(F.col("is_near")).select("line"))
        members = group_by_blocking_key(flag_unmatched_lines(match_results, matched))
        small_groups = small_groups.union(members.where(~is_oversized))
        pending = members.where(is_oversized)
        candidates = candidates.join(
            small_groups.union(pending), "line", "left_semi"
        ).checkpoint()
        if pending.isEmpty():
            break

    # The remaining groups either have few unmatched lines or could not be split by any word.
    pairs = generate_remaining_pairs(
        small_groups.union(pending),
        flag_unmatched_lines(candidates, matched),
        threshold,
    )
    return matched.union(
        verify_candidate_pairs(pairs, candidates, threshold)
        .where("is_near")
        .select("line")
    )


def find_changed_documents(
    texts: DataFrame, threshold: EditDistanceThreshold
) -> DataFrame:
    """Return the ``key`` and retained line numbers (``staying``) of texts with lines to remove."""

    def extract_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(describe_lines, split_text_batches(batches, SLICE_BYTES))

    lines = (
        texts.mapInArrow(extract_lines, LINE_SCHEMA)
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "text_hash", "line_no", "n_lines")).alias("first"),
            F.first("text").alias("text"),
        )
        .select(F.monotonically_increasing_id().alias("line"), "first", "text")
        .withColumn("bytes", F.length("text"))
    )
    # A table is half the size of a checkpoint, and most steps benefit from column pruning.
    lines = materialise(
        lines, new_output_dir(texts.sparkSession, "line_dedup"), "lines"
    )
    line_flags = lines.select("first", F.lit(False).alias("is_near"))
    if threshold.max_edits > 0:
        near_duplicates = find_near_duplicate_lines(
            find_candidate_lines(lines, threshold.words_per_edit), threshold
        )
        line_flags = line_flags.union(
            near_duplicates.withColumn("is_near", F.lit(True))
        )

    def collect_line_numbers(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.col("line_no")))

    # Union in a row per text so that texts with no first-occurrence lines still appear.
    retained = F.array_except(
        collect_line_numbers(~F.col("is_near")), collect_line_numbers(F.col("is_near"))
    )
    return (
        line_flags.select("first.*", "is_near")
        .unionByName(texts.drop("text").distinct(), allowMissingColumns=True)
        .repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(retained.alias("staying"), F.max("n_lines").alias("n_lines"))
        .where(F.col("n_lines").isNull() | (F.size("staying") < F.col("n_lines")))
        .select(F.struct("doc_id", "text_hash").alias("key"), "staying")
    )


def deduplicate_lines(
    documents: DataFrame, max_edits: int | None = None, words_per_edit: int = 8
) -> DataFrame:
    """Remove exact and near-duplicates of any earlier line, even if that line is also removed.

    Lines are ordered by ``doc_id``, then by position, and compared word by word, ignoring spacing.
    Two lines are near-duplicates if they differ by at most one edit per ``words_per_edit`` words of
    the longer line, so short lines must match exactly. ``max_edits``, if given, caps the edit
    distance regardless of length. Every such pair is found. Words are compared by 64-bit hash codes.

    Returns every row with its cleaned ``text``, ``n_lines`` (the non-blank line count) and
    ``removed_lines`` (zero-based line numbers), replacing existing columns with these names. Blank
    lines and null texts are preserved. Duplicate rows count as one document and get the same result.
    """
    if words_per_edit < 2:
        raise ValueError(
            "words_per_edit must be at least 2, or every line is near to every other"
        )
    if max_edits is None:
        max_edits = np.iinfo(np.int32).max
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    text_hash = F.hash("text").alias("text_hash")
    texts = documents.select(
        doc_id, text_hash, F.coalesce("text", F.lit("")).alias("text")
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        changed_docs = find_changed_documents(
            texts, EditDistanceThreshold(max_edits, words_per_edit)
        )
        changed_docs = broadcast_if_small(changed_docs, 4 * F.size("staying"))

    lines = F.col("lines")
    line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    non_blank = F.filter(line_numbers, lambda i: lines[i].rlike(WORD))
    retained = F.array_except(line_numbers, "removed")
    cleaned_text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(
        F.array_join(F.transform(retained, lambda i: lines[i]), "\n")
    )
    output_row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("n_lines", F.size("filled"))
        .withField("removed_lines", F.col("removed"))
    )
    join_key = F.struct(doc_id, text_hash)
    # Emit the row through a generator to block predicate pushdown. If pushed further down,
    # a caller's filter would re-split the whole text once per line.
    return (
        documents.select(F.struct("*").alias("row"), join_key.alias("key"))
        .join(changed_docs, "key", "left")
        .withColumn("lines", F.split(F.coalesce("row.text", F.lit("")), "\n"))
        .withColumn("filled", non_blank)
        .withColumn(
            "removed", F.array_except("filled", F.coalesce("staying", "filled"))
        )
        .select(F.inline(F.array(output_row)))
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text with its original and removed line counts."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return deduplicate_lines(documents.select("doc_id", "text")).select(
        "doc_id",
        "text",
        F.col("n_lines").cast("bigint"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
    )
