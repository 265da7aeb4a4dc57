"""Score documents with a trigram language model stored in Elias-Fano tries.

The model uses interpolated Kneser-Ney smoothing over the full training vocabulary. The lowest order
is an add-one-half unigram model, with one slot for out-of-vocabulary words. Frequent words are in
the lexicon and use their rank as id; all others use their hash, so the vocabulary is unbounded.

Every n-gram that can predict a word is rooted at the preceding word. To avoid skew, a frequent word
is split into several roots: its contexts are partitioned by the word before it, and its bigrams by
the word after it. Counts and discounts are corpus-wide, regardless of partitioning. A shard is a
range of roots, stored in one file as a three-level trie following Pibiri and Venturini (2017).
For the token sequence ``prev2 prev1 word``, the root is ``prev1`` (the ``last`` column)::

    root, back-off --+--> bigram:  word, gain
                     +--> context: prev2, back-off --> trigram: word, probability

A trigram stores its smoothed probability as a multiple of the unigram probability. For an unseen
trigram, the unigram probability is multiplied by any available back-off weights and by the bigram's
gain, the ratio of its smoothed probability to its back-off estimate.

The full model is never loaded on one machine. Each shuffle partition (a "server") handles a range
of shards. It receives compressed blocks of n-grams to count or score, and groups them by shard.
"""

import tempfile
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.frames import eager_shuffle_cleanup
from loamline.llm.hashing import splitmix64
from loamline.llm.texts import (
    SLICE_BYTES,
    hash_words,
    chunk_ranges_by_size,
    split_text_batches,
)
from loamline.operators.tables import new_output_dir

# Within a shard, a node key packs the parent index (high bits) and the word index (low bits).
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1

# Reserved lexicon entries: the end-of-text token, which also serves as the start-of-text context,
# and a placeholder for words outside the lexicon. RARE is never used as a word id.
END, RARE = 0, 1
# Ids below this limit are factorised with a lookup table to avoid sorting.
SMALL_ID_LIMIT = 1 << 20

# Each shard adds a few numbers to the lexicon, and a few megabytes to the task that handles it.
MAX_SHARDS = 1 << 22
SHARDS_PER_SERVER = 64
NGRAM_BATCH_SIZE = 500_000

BYTE_LSB_MASK = np.uint64(0x0101010101010101)
BYTE_MSB_MASK = np.uint64(0x8080808080808080)
SELECT_IN_BYTE_TABLE = np.array(
    [
        ([bit for bit in range(8) if byte >> bit & 1] + [0] * 8)[:8]
        for byte in range(256)
    ],
    np.uint8,
)

# A message is either a lookup request (a block of n-grams and the n-gram count per document) or
# the per-document partial sums of one measure.
MESSAGE_SCHEMA = """
    server int, doc_ids array<bigint>, block binary, lengths binary, measure string,
    shares array<double>
"""

# A row holds either a shard's trigram and bigram counts of counts (1 to 4), or a bigram that needs
# cross-shard statistics for smoothing, along with the home shard that will store it.
SHARD_COUNTS_SCHEMA = """
    shard bigint, seen array<bigint>, last bigint, word bigint, count bigint, home bigint
"""

# Sentinel for a value that is stored as a full 64-bit integer at the end of a compressed block.
WIDE_ID_MARKER = 0xFF000000

Arrays = dict[str, np.ndarray]


def save_arrays(arrays: Arrays, model_dir: str, name: str) -> None:
    """Write arrays to an uncompressed Arrow file atomically, so task retries are safe."""
    filesystem, directory = fs.FileSystem.from_uri(model_dir)
    table = pa.table(
        {k: pa.LargeListArray.from_arrays([0, len(a)], a) for k, a in arrays.items()}
    )
    tmp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(tmp_path, f"{directory}/{name}.arrow")


def memory_map_arrays(model_dir: str, name: str) -> Arrays:
    """Memory-map saved arrays. Remote files use a temporary copy that is freed when unmapped."""
    filesystem, directory = fs.FileSystem.from_uri(model_dir)
    path = f"{directory}/{name}.arrow"
    if isinstance(filesystem, fs.LocalFileSystem):
        mapped = pa.memory_map(path)
    else:
        with tempfile.NamedTemporaryFile() as local_copy:
            fs.copy_files(path, local_copy.name, source_filesystem=filesystem)
            mapped = pa.memory_map(local_copy.name)
    batch = pa.ipc.open_file(mapped).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def compress(numbers: np.ndarray) -> bytes:
    """Compress rows of non-negative integers by byte plane, as each has its own distribution."""
    rows = np.atleast_2d(numbers)
    narrow = np.minimum(rows, WIDE_ID_MARKER).astype("<u4", order="C")
    planes = narrow.view(np.uint8).reshape(len(rows), -1, 4).transpose(0, 2, 1)
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [np.array(rows.shape, "<u4").tobytes()]
    for plane in planes.reshape(4 * len(rows), -1):
        parts += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    parts += [
        stream.compress(rows[narrow == WIDE_ID_MARKER].astype("<i8").tobytes()),
        stream.flush(),
    ]
    return b"".join(parts)


def block_length(block: bytes) -> int:
    return int.from_bytes(block[4:8], "little")


def decompress(block: bytes) -> np.ndarray:
    n_rows, n_cols = np.frombuffer(block, "<u4", 2).tolist()
    data = zstandard.ZstdDecompressor().decompressobj().decompress(block[8:])
    planes = np.frombuffer(data, np.uint8, 4 * n_rows * n_cols).reshape(
        n_rows, 4, n_cols
    )
    narrow = np.stack(list(planes.transpose(1, 0, 2)), axis=2).view("<u4")[:, :, 0]
    numbers = narrow.astype(np.int64)
    numbers[narrow == WIDE_ID_MARKER] = np.frombuffer(data[planes.size :], "<i8")
    return numbers[0] if n_rows == 1 else numbers


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(largest / length)`` bits per element.

    An element's low bits are stored verbatim. Its high bits are a bucket number, stored in
    unary: a 0 marks the start of each bucket, followed by a 1 for each element in it.
    """

    @staticmethod
    def encode(values: np.ndarray, name: str) -> Arrays:
        width = max(int(values[-1]) // len(values), 1).bit_length() - 1
        low = (values & (1 << width) - 1).astype("<u4").view(np.uint8).reshape(-1, 4)
        low = np.unpackbits(low, axis=1, count=width, bitorder="little")
        high = np.zeros(
            ((int(values[-1]) >> width) + len(values)) // 64 * 64 + 128, bool
        )
        high[(values >> width) + np.arange(len(values)) + 1] = True
        return {
            f"{name}.width": np.array([width, values[-1]]),
            f"{name}.low": np.pad(np.packbits(low, bitorder="little"), (0, 8)),
            f"{name}.high": np.packbits(high, bitorder="little").view("<u8"),
        }

    def __init__(self, arrays: Arrays, name: str):
        self.width, self.largest = arrays[f"{name}.width"].tolist()
        low = arrays[f"{name}.low"]
        self.low = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))
        self.high = arrays[f"{name}.high"]
        ones = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)]
        )
        self.before_word = {1: ones, 0: 64 * np.arange(len(ones)) - ones}

    def select(self, bit: int, rank: np.ndarray) -> np.ndarray:
        """Return the position of the ``rank``-th (zero-based) ``bit`` in the unary bit vector."""
        word_idx = np.searchsorted(self.before_word[bit], rank, "right") - 1
        word = self.high[word_idx] if bit else ~self.high[word_idx]
        rank = (rank - self.before_word[bit][word_idx]).view(np.uint64)
        # Each byte holds the cumulative popcount up to and including that byte.
        prefix_counts = (
            np.bitwise_count(word.view(np.uint8)).view(np.uint64) * BYTE_LSB_MASK
        )
        skipped_bytes_mask = (
            (rank * BYTE_LSB_MASK | BYTE_MSB_MASK) - prefix_counts
        ) & BYTE_MSB_MASK
        shift = np.bitwise_count(skipped_bytes_mask) * np.uint8(8)
        rank -= prefix_counts << 8 >> shift & 0xFF
        bit_offset = SELECT_IN_BYTE_TABLE.ravel()[
            ((word >> shift & 0xFF) << 3 | rank).view(np.int64)
        ]
        return 64 * word_idx + (shift + bit_offset)

    def low_bits(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self.width
        return self.low[bit_offset >> 3] >> (bit_offset & 7) & (1 << self.width) - 1

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self.select(1, index) - index - 1) << self.width | self.low_bits(index)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        capped = np.minimum(values, self.largest + 1)
        bucket = capped >> self.width
        low = capped & (1 << self.width) - 1
        begin = self.select(0, bucket) - bucket
        bucket_end = self.select(0, bucket + 1) - bucket - 1
        end = bucket_end.copy()
        active = np.flatnonzero(begin < end)
        while len(active):
            mid = (begin[active] + end[active]) // 2
            is_below = self.low_bits(mid) < low[active]
            begin[active[is_below]] = mid[is_below] + 1
            end[active[~is_below]] = mid[~is_below]
            active = active[begin[active] < end[active]]
        return begin, (begin < bucket_end) & (self.low_bits(begin) == low)


class TrieLevel:
    """One trie level, storing a word id and a log10 value for each node.

    ``pointers`` holds the start offset of each parent's children. Child ids are offset by the last
    stored id of the previous parent, so the whole level forms one increasing sequence.
    """

    @staticmethod
    def encode(keys: np.ndarray, parents: int, values: np.ndarray, name: str) -> Arrays:
        """Encode a level from sorted ``keys``, each packing a parent index and a word id."""
        parent = keys >> WORD_BITS
        ids = (keys & WORD_MASK) + 1
        deltas = np.where(np.diff(parent, prepend=-1) > 0, ids, np.diff(ids, prepend=0))
        n_children = np.bincount(parent, minlength=parents)
        return {
            **EliasFano.encode(
                np.concatenate([[0], np.cumsum(n_children)]), f"{name}.pointers"
            ),
            **EliasFano.encode(np.concatenate([[0], np.cumsum(deltas)]), f"{name}.ids"),
            **quantise(values, name),
        }

    def __init__(self, arrays: Arrays, name: str):
        self.pointers = EliasFano(arrays, f"{name}.pointers")
        self.ids = EliasFano(arrays, f"{name}.ids")
        self.codes = arrays[f"{name}.codes"]
        self.codebook = arrays[f"{name}.codebook"]

    def find(
        self, parent: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (parent, id) pairs and return the input positions and node indices of matches."""
        is_run_start = np.diff(parent, prepend=-1) != 0
        run_idx = np.cumsum(is_run_start) - 1
        begin = self.pointers[parent[is_run_start]]
        end = self.pointers[parent[is_run_start] + 1]
        index, is_match = self.ids.successor(self.ids[begin][run_idx] + ids + 1)
        found = np.flatnonzero(is_match & (index <= end[run_idx]))
        return found, index[found] - 1

    def values(self, index: np.ndarray) -> np.ndarray:
        return self.codebook[self.codes[index]]


def quantise(values: np.ndarray, name: str) -> Arrays:
    """Quantise positive values into 256 equal-width log10 bins, with a codebook of bin means."""
    logs = np.log10(values)
    shifted_logs = logs - logs.min(initial=0)
    codes = (shifted_logs * (255 / shifted_logs.max(initial=1e-9)) + 0.5).astype(
        np.uint8
    )
    codebook = np.bincount(codes, logs, 256) / np.maximum(
        np.bincount(codes, minlength=256), 1
    )
    return {f"{name}.codes": codes, f"{name}.codebook": codebook}


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of counts equal to 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 1, 2 and 3+ from one order's corpus-wide counts of counts.

    Uses Chen and Goodman (1998), falling back to 0.5, 1 and 1.5 when there are too few n-grams.
    """
    counts = np.arange(1, 4)
    if not histogram.all():
        return counts / 2
    estimates = (
        counts
        - (counts + 1)
        * histogram[0]
        / (histogram[0] + 2 * histogram[1])
        * histogram[1:]
        / histogram[:-1]
    )
    return np.clip(estimates, counts / 4, counts)


def factorise_word_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the inverse indices that reconstruct the input."""
    capped = np.minimum(ids, SMALL_ID_LIMIT).ravel()
    is_present = np.zeros(capped.max(initial=0) + 1, bool)
    is_present[capped] = True
    small_ids = np.flatnonzero(is_present[:SMALL_ID_LIMIT])
    inverse = np.cumsum(is_present, dtype=np.int32)[capped] - np.int64(1)
    large_idx = np.flatnonzero(capped == SMALL_ID_LIMIT)
    large_ids, large_inverse = np.unique(ids.ravel()[large_idx], return_inverse=True)
    inverse[large_idx] += large_inverse
    return np.append(small_ids, large_ids), inverse.reshape(ids.shape)


def factorise_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams (columns of word indices) and the inverse indices."""
    keys = ngrams[0]
    bits = int(ngrams.max(initial=0)).bit_length()
    for word in ngrams[1:]:
        if keys.max(initial=0) >> 63 - bits:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bits | word
    keys, inverse = np.unique(keys, return_inverse=True)
    distinct_idx = np.empty(len(keys), np.int64)
    distinct_idx[inverse] = np.arange(len(inverse))
    return ngrams.take(distinct_idx, axis=1), inverse


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram columns and their summed counts (1 each by default)."""
    counts = np.ones(ngrams.shape[1], np.int64) if counts is None else counts
    words, local_ids = factorise_word_ids(ngrams)
    bits = 63 // len(ngrams)
    if len(words) >> bits:
        distinct, inverse = factorise_ngrams(local_ids)
        return words[distinct], np.bincount(inverse, counts).astype(np.int64)

    # Sorting the packed keys directly takes a third of the time of an argsort.
    shifts = bits * np.arange(len(ngrams))[::-1, None]
    keys = (local_ids << shifts).sum(axis=0)
    distinct, totals = np.unique(keys, return_counts=True)
    repeated_idx = np.flatnonzero(counts > 1)
    np.add.at(
        totals, np.searchsorted(distinct, keys[repeated_idx]), counts[repeated_idx] - 1
    )
    return words[distinct >> shifts & (1 << bits) - 1], totals


def build_trie(
    trigrams: np.ndarray,
    counts: np.ndarray,
    shared_stats: Arrays,
    shard: int,
    lexicon: Arrays,
) -> Arrays:
    """Smooth and encode the sorted, distinct trigrams of a shard.

    ``shared_stats`` holds the corpus-wide continuation ``count``, ``unigram`` probability and
    ``home`` shard of each bigram whose ``last`` word is split or whose predicted ``word`` is
    outside the lexicon.
    """
    shared_bigrams = np.stack([shared_stats["last"], shared_stats["word"]])
    words, local_ids = factorise_word_ids(
        np.concatenate([trigrams.ravel(), shared_bigrams.ravel()])
    )
    prev1, prev2, word = local_ids[: trigrams.size].reshape(3, -1)
    shared_prev1, shared_word = local_ids[trigrams.size :].reshape(2, -1)
    lexicon_idx = get_lexicon_index(words, lexicon)
    unigram = lexicon["unigram"][lexicon_idx]
    is_rare = lexicon_idx[shared_word] == RARE
    unigram[shared_word[is_rare]] = shared_stats["unigram"][is_rare]

    bigram_keys = np.concatenate(
        [prev1 << WORD_BITS | word, shared_prev1 << WORD_BITS | shared_word]
    )
    bigrams, inverse, continuation_counts = np.unique(
        bigram_keys, return_inverse=True, return_counts=True
    )
    bigram_idx = inverse[: len(counts)]
    shared_idx = inverse[len(counts) :]
    continuation_counts[shared_idx] = shared_stats["count"]
    root = bigrams >> WORD_BITS
    lower_order_prob = unigram[bigrams & WORD_MASK]
    discount = lexicon["bigram_discounts"][np.minimum(continuation_counts, 3) - 1]
    is_split = lexicon["split_totals"][lexicon_idx] > 0
    totals = np.bincount(root, continuation_counts, len(words))
    totals = np.where(is_split, lexicon["split_totals"][lexicon_idx], totals)
    discount_mass = np.bincount(root, discount, len(words))
    discount_mass = np.where(
        is_split, lexicon["split_backoff"][lexicon_idx] * totals, discount_mass
    )
    gain = 1 + (continuation_counts - discount) / (
        discount_mass[root] * lower_order_prob
    )
    bigram_prob = discount_mass[root] / totals[root] * lower_order_prob * gain

    # A split word's back-off is stored in the lexicon, and each bigram only in its home shard.
    backoff = np.divide(
        discount_mass, totals, out=np.ones(len(words)), where=(totals > 0) & ~is_split
    )
    stored_idx = np.delete(
        np.arange(len(bigrams)), shared_idx[shared_stats["home"] != shard]
    )
    trie = {"words": np.frombuffer(compress(np.diff(words, prepend=0)), np.uint8)}
    trie |= quantise(backoff, "root")
    root_counts = np.bincount(prev1 + 1, counts, len(words) + 1).astype(np.int64)
    trie |= EliasFano.encode(np.cumsum(root_counts), "uses")
    trie |= TrieLevel.encode(
        bigrams[stored_idx], len(words), gain[stored_idx], "bigram"
    )

    context_keys = prev1 << WORD_BITS | prev2
    is_context_start = np.diff(context_keys, prepend=-1) > 0
    contexts = context_keys[is_context_start]
    context_idx = np.cumsum(is_context_start) - 1
    discount = lexicon["trigram_discounts"][np.minimum(counts, 3) - 1]
    discount_mass = np.bincount(context_idx, discount)
    totals = np.bincount(context_idx, counts)
    trigram_prob = (
        counts - discount + discount_mass[context_idx] * bigram_prob[bigram_idx]
    ) / totals[context_idx]
    trie |= TrieLevel.encode(contexts, len(words), discount_mass / totals, "context")
    keys = context_idx << WORD_BITS | word
    return trie | TrieLevel.encode(
        keys, len(contexts), trigram_prob / unigram[word], "trigram"
    )


class Trie:
    """One model shard, queried in place. N-grams are deduplicated before lookup."""

    def __init__(self, arrays: Arrays):
        self.words = np.cumsum(decompress(arrays["words"].tobytes()))
        self.uses = EliasFano(arrays, "uses")
        self.root_codes = arrays["root.codes"]
        self.root_codebook = arrays["root.codebook"]
        self.bigrams = TrieLevel(arrays, "bigram")
        self.contexts = TrieLevel(arrays, "context")
        self.trigrams = TrieLevel(arrays, "trigram")

    def indexes(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's shard-local index, or ``len(self.words)`` if it is missing."""
        distinct, inverse = factorise_word_ids(ids)
        word_idx = np.minimum(
            np.searchsorted(self.words, distinct), len(self.words) - 1
        )
        return np.where(self.words[word_idx] == distinct, word_idx, len(self.words))[
            inverse
        ]

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of times each word occurred as a root in this shard."""
        word_idx = self.indexes(ids)
        return (
            self.uses[np.minimum(word_idx + 1, len(self.words))] - self.uses[word_idx]
        )

    def trigram_factors(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 trigram-to-unigram probability ratios and a seen-in-training mask.

        An unseen trigram gets its context's back-off; the caller must add the bigram factor.
        """
        (prev1, prev2, word), inverse = factorise_ngrams(self.indexes(trigrams))
        is_context_start = (np.diff(prev1 << WORD_BITS | prev2, prepend=-1) > 0) & (
            prev1 < len(self.words)
        )
        found, context_nodes = self.contexts.find(
            prev1[is_context_start], prev2[is_context_start]
        )
        context_idx = np.full(is_context_start.sum() + 1, -1)
        context_idx[found + 1] = context_nodes
        context_idx = context_idx[
            np.cumsum(is_context_start) * (prev1 < len(self.words))
        ]
        candidates = np.flatnonzero(context_idx >= 0)
        found, trigram_nodes = self.trigrams.find(
            context_idx[candidates], word[candidates]
        )

        factors = np.zeros(len(prev1))
        seen = np.zeros(len(prev1), bool)
        factors[candidates] = self.contexts.values(context_idx[candidates])
        factors[candidates[found]], seen[candidates[found]] = (
            self.trigrams.values(trigram_nodes),
            True,
        )
        return factors[inverse], seen[inverse]

    def bigram_factors(self, bigrams: np.ndarray) -> np.ndarray:
        """Return log10(root back-off * gain) for each bigram, treating missing factors as 1."""
        (prev1, word), inverse = factorise_ngrams(self.indexes(bigrams))
        n_with_root = np.searchsorted(prev1, len(self.words))
        factors = np.zeros(len(prev1))
        factors[:n_with_root] = self.root_codebook[self.root_codes[prev1[:n_with_root]]]
        found, bigram_nodes = self.bigrams.find(prev1[:n_with_root], word[:n_with_root])
        factors[found] += self.bigrams.values(bigram_nodes)
        return factors[inverse]


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 63-bit hash of each ASCII-lowercased word, and the word count of each text."""
    hashes, lengths, _ = hash_words(pc.ascii_lower(texts))
    return (hashes >> 1).view(np.int64), lengths


def tokenise(
    texts: pa.Array, frequent_words: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids in order, with ``END`` after each text, and each text's token count."""
    hashes, lengths = hash_lowercase_words(texts)
    rank = frequent_words.get_indexer(hashes)
    ids = np.where(rank < 0, hashes, rank + (RARE + 1))
    return np.insert(ids, np.cumsum(lengths), END), lengths + 1


def extract_trigrams(ids: np.ndarray) -> np.ndarray:
    """Return trigrams as three rows (prev1, prev2, word), left-padding each text with ``END``."""
    prev1 = np.concatenate([[END], ids[:-1]])
    prev2 = np.where(prev1 == END, END, np.concatenate([[END], prev1[:-1]]))
    return np.stack([prev1, prev2, ids])


def get_lexicon_index(ids: np.ndarray, lexicon: Arrays) -> np.ndarray:
    return np.where(ids < len(lexicon["unigram"]), ids, RARE)


def assign_shards(ngrams: np.ndarray, lexicon: Arrays) -> np.ndarray:
    """Return each n-gram's shard, keyed on the first two rows: (prev1, prev2) or (prev1, word)."""
    lexicon_idx = get_lexicon_index(ngrams[0], lexicon)
    root_offset = (
        np.where(lexicon_idx == RARE, ngrams[0], ngrams[1])
        % lexicon["roots"][lexicon_idx]
    )
    return lexicon["shard_of_root"][lexicon["first_root"][lexicon_idx] + root_offset]


def group_indices_by_value(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs, in ascending order."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    for idx in np.split(order, np.flatnonzero(np.diff(downcast[order])) + 1):
        if len(idx):
            yield int(numbers[idx[0]]), idx


def coalesce_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of about ``NGRAM_BATCH_SIZE`` n-grams with their decoded blocks concatenated."""
    blocks = batch["block"].to_pylist()
    for begin, end in chunk_ranges_by_size(
        np.fromiter(map(block_length, blocks), int), NGRAM_BATCH_SIZE
    ):
        yield batch[begin:end], np.hstack(list(map(decompress, blocks[begin:end])))


def get_server_count(spark: SparkSession, shards: int) -> int:
    """Return the shuffle partition count, increased if needed to limit the shards per server."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), shards // SHARDS_PER_SERVER
    )


def build_lexicon(
    vocabulary: DataFrame, lexicon_words: int, shard_tokens: int
) -> Arrays:
    """Assign ids to the most frequent words, and partition their roots into balanced shards."""
    is_word = F.col("word").isNotNull()
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct counts.
    histogram = (
        vocabulary.where(is_word).groupBy("count").agg(F.count("*").alias("words"))
    )
    counts, n_words = (
        column.to_numpy() for column in histogram.orderBy("count").toArrow().columns
    )
    rare_threshold = counts[np.cumsum(n_words[::-1])[::-1] > lexicon_words].max(
        initial=0
    )
    n_texts = (
        vocabulary.where(~is_word).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    )
    frequent_words = vocabulary.where(
        is_word & (F.col("count") > int(rare_threshold))
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )

    is_rare = counts <= rare_threshold
    id_counts = np.append(
        [n_texts, (counts * n_words)[is_rare].sum()], frequent_words["count"].to_numpy()
    )
    denominator = id_counts.sum() + 0.5 * (n_words.sum() + (n_texts > 0) + 1)
    unigram = (id_counts + 0.5) / denominator
    # Words outside the lexicon get their probabilities from the counts in their shards.
    unigram[RARE] = 1
    if id_counts.sum() > MAX_SHARDS * shard_tokens:
        raise ValueError(
            f"the model would have over {MAX_SHARDS} shards; raise shard_tokens"
        )

    # All texts share the start context (END, END), so END cannot be split by the preceding word.
    n_roots = 1 + 4 * id_counts // shard_tokens
    n_roots[END] = 1
    load = np.repeat(id_counts / n_roots, n_roots)
    _, shard_of_root = np.unique(
        (np.cumsum(load) - load) // shard_tokens, return_inverse=True
    )
    return {
        "hashes": frequent_words["word"].to_numpy(),
        "unigram": unigram,
        "roots": n_roots,
        "first_root": np.cumsum(n_roots) - n_roots,
        "shard_of_root": shard_of_root,
        "totals": np.array([id_counts.sum(), denominator]),
    }


def make_lexicon_loader(
    spark: SparkSession, model_dir: str, files: Iterable[str], **more: np.ndarray
) -> Callable[[], Arrays]:
    """Return a lazy loader for the arrays in the given model files, plus any passed in ``more``.

    Each worker memory-maps the files and indexes the words once, caching both in a broadcast value.
    """
    worker_cache = spark.sparkContext.broadcast(more)

    def get_lexicon() -> Arrays:
        if "frequent" not in worker_cache.value:
            for name in files:
                worker_cache.value.update(memory_map_arrays(model_dir, name))
            worker_cache.value["frequent"] = pd.Index(worker_cache.value["hashes"])
        return worker_cache.value

    return get_lexicon


def count_trigrams(
    texts: DataFrame, work_dir: str, get_lexicon: Callable[[], Arrays], n_servers: int
) -> DataFrame:
    """Save each shard's distinct trigrams and counts, and return ``SHARD_COUNTS_SCHEMA`` rows."""

    def partition_trigrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_shards = get_lexicon()["shard_of_root"][-1] + 1
        for batch in split_text_batches(batches):
            ids, _ = tokenise(batch["text"], get_lexicon()["frequent"])
            trigram_counts = np.vstack(sum_ngram_counts(extract_trigrams(ids)))
            groups = dict(
                group_indices_by_value(
                    assign_shards(trigram_counts, get_lexicon()) * n_servers // n_shards
                )
            )
            blocks = [
                compress(trigram_counts.take(idx, axis=1)) for idx in groups.values()
            ]
            yield pa.record_batch(
                {"server": pa.array(list(groups), pa.int32()), "block": blocks}
            )

    def merge_counts(blocks: list[bytes]) -> np.ndarray:
        trigram_counts = np.hstack(list(map(decompress, blocks)))
        return np.vstack(sum_ngram_counts(trigram_counts[:3], trigram_counts[3]))

    def summarise_shard(shard: int, trigram_counts: np.ndarray) -> pa.RecordBatch:
        bigrams, continuation_counts = sum_ngram_counts(trigram_counts[:3:2])
        root, predicted = get_lexicon_index(bigrams, get_lexicon())
        is_split = (root != RARE) & (get_lexicon()["roots"][root] > 1)
        is_shared = is_split | (predicted == RARE)
        shared_bigrams = np.vstack([bigrams, continuation_counts]).compress(
            is_shared, axis=1
        )
        columns = [*shared_bigrams, assign_shards(shared_bigrams, get_lexicon())]
        local_counts = (trigram_counts[3], continuation_counts[~is_split])
        histogram = pa.array(
            [np.concatenate([counts_of_counts(counts) for counts in local_counts])]
        )
        return pa.record_batch(
            [
                np.full(1 + shared_bigrams.shape[1], shard),
                pa.concat_arrays(
                    [histogram, pa.nulls(shared_bigrams.shape[1], histogram.type)]
                ),
                *[
                    pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(col)])
                    for col in columns
                ],
            ],
            ["shard", "seen", "last", "word", "count", "home"],
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks, n_unmerged = defaultdict(list), Counter()
        for batch in batches:
            for _, trigram_counts in coalesce_blocks(batch):
                for shard, idx in group_indices_by_value(
                    assign_shards(trigram_counts, get_lexicon())
                ):
                    blocks[shard].append(compress(trigram_counts.take(idx, axis=1)))
                    n_unmerged[shard] += len(idx)
                    # Merge periodically to bound a hot context's memory by its distinct successors.
                    if n_unmerged[shard] > 3 * NGRAM_BATCH_SIZE + block_length(
                        blocks[shard][0]
                    ):
                        blocks[shard], n_unmerged[shard] = [
                            compress(merge_counts(blocks[shard]))
                        ], 0
        for shard in list(blocks):
            trigram_counts = merge_counts(blocks.pop(shard))
            arrays = {"trigrams": np.frombuffer(compress(trigram_counts), np.uint8)}
            save_arrays(arrays, work_dir, f"counts-{shard:07d}")
            yield summarise_shard(shard, trigram_counts)

    return (
        texts.mapInArrow(partition_trigrams, "server int, block binary")
        .repartitionById(n_servers, "server")
        .mapInArrow(aggregate_partition, SHARD_COUNTS_SCHEMA)
    )


def compute_smoothing_params(
    shard_counts: DataFrame, bigrams: DataFrame, lexicon: Arrays
) -> Arrays:
    """Compute the discounts, and the totals and back-offs of split words, across all shards."""
    sums = shard_counts.agg(
        *[F.coalesce(F.sum(F.get("seen", n)), F.lit(0)) for n in range(8)]
    )
    trigram_histogram, bigram_histogram = np.reshape(sums.first(), (2, 4))
    # Ids are assigned by descending count, so split words come first in the lexicon.
    max_split_id = int(np.flatnonzero(lexicon["roots"] > 1).max(initial=RARE))
    split_histogram = (
        bigrams.where(F.col("last").between(RARE + 1, max_split_id))
        .groupBy("last", F.least("count", F.lit(5)).alias("capped"))
        .agg(F.count("*").alias("bigrams"), F.sum("count").alias("total"))
        .toArrow()
    )
    prev1, capped, n_bigrams, total = (
        column.to_numpy() for column in split_histogram.columns
    )
    discounts = estimate_discounts(
        bigram_histogram + np.bincount(capped, n_bigrams, 6)[1:5]
    )
    lexicon_size = len(lexicon["roots"])
    totals = np.bincount(prev1, total, lexicon_size)
    discount_mass = np.bincount(
        prev1, n_bigrams * discounts[np.minimum(capped, 3) - 1], lexicon_size
    )
    return {
        "trigram_discounts": estimate_discounts(trigram_histogram),
        "bigram_discounts": discounts,
        "split_totals": totals,
        "split_backoff": np.divide(
            discount_mass, totals, out=np.ones(lexicon_size), where=totals > 0
        ),
    }


def train_trigram_model(
    documents: DataFrame,
    model_dir: str,
    lexicon_words: int = 1_000_000,
    shard_tokens: int = 1_500_000,
) -> None:
    """Train a trigram model on all rows and save it to ``model_dir``, a new shared directory.

    Tokens are ASCII-lowercased words followed by ``END``; a null or empty text is just ``END``.
    Words are identified by a 63-bit hash. Rows are not deduplicated. Only the lexicon is collected
    on the driver and loaded by every worker: at most ``lexicon_words`` entries of 48 bytes, plus a
    few numbers for each of up to ``MAX_SHARDS`` shards. A task needs about ``200 * shard_tokens``
    bytes; set ``shard_tokens`` as high as task memory allows. Neither setting affects the
    probabilities, apart from 8-bit quantisation error.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    work_dir = f"{model_dir}/training-{uuid.uuid4().hex}"

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * SLICE_BYTES):
            hashes = [
                hash_lowercase_words(rows["text"])[0]
                for rows in split_text_batches([batch])
            ]
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [len(batch)]}
            )

    # The row with a null word holds the END token count.
    (
        texts.mapInArrow(count_words, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .write.parquet(f"{work_dir}/vocabulary")
    )
    vocabulary = spark.read.schema("word bigint, count bigint").parquet(
        f"{work_dir}/vocabulary"
    )
    lexicon = build_lexicon(vocabulary, lexicon_words, shard_tokens)
    save_arrays(lexicon, model_dir, "lexicon")
    n_shards = int(lexicon["shard_of_root"][-1]) + 1
    n_servers = min(get_server_count(spark, n_shards), n_shards)

    get_lexicon = make_lexicon_loader(spark, model_dir, ["lexicon"])
    count_trigrams(texts, work_dir, get_lexicon, n_servers).write.parquet(
        f"{work_dir}/counts"
    )
    shard_counts = spark.read.schema(SHARD_COUNTS_SCHEMA).parquet(f"{work_dir}/counts")
    # Aggregate the partial counts of split words across shards before smoothing.
    partial_counts = shard_counts.where(F.col("word").isNotNull())
    bigrams = partial_counts.groupBy("last", "word", "home").agg(
        F.sum("count").alias("count"), F.collect_list("shard").alias("shards")
    )
    save_arrays(
        compute_smoothing_params(shard_counts, bigrams, lexicon), model_dir, "smoothing"
    )
    get_lexicon_with_smoothing = make_lexicon_loader(
        spark, model_dir, ["lexicon", "smoothing"]
    )

    unigram = ((F.col("count") + 0.5) / float(lexicon["totals"][1])).alias("unigram")
    fields = ["last", "word", "count", "home", "unigram"]
    shared_bigrams = bigrams.join(
        vocabulary.select("word", unigram), "word", "left"
    ).select(
        F.explode(F.array_union("shards", F.array("home"))).alias("shard"), *fields
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        trigram_counts = np.empty((4, 0), np.int64)
        if rows["word"].null_count:
            trigram_counts = decompress(
                memory_map_arrays(work_dir, f"counts-{shard:07d}")["trigrams"].tobytes()
            )
        rows = rows.filter(rows["word"].is_valid())
        shared_stats = {name: rows[name].to_numpy() for name in fields}
        trie = build_trie(
            trigram_counts[:3],
            trigram_counts[3],
            shared_stats,
            shard,
            get_lexicon_with_smoothing(),
        )
        save_arrays(trie, model_dir, f"shard-{shard:07d}")
        return pa.table({"shard": [shard], "tokens": [trigram_counts[3].sum()]})

    # A row with a null word marks a shard that has saved trigram counts.
    built_shards = (
        shard_counts.where(F.col("word").isNull())
        .select("shard")
        .unionByName(shared_bigrams, allowMissingColumns=True)
        .repartition(n_servers, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, tokens bigint")
        .toArrow()
    )
    loads = np.zeros(n_shards, np.int64)
    loads[built_shards["shard"].to_numpy()] = built_shards["tokens"].to_numpy() + 1
    # Write the summary last as a completion marker. A shard with zero load has no trie.
    save_arrays(
        {"shard_loads": loads, "totals": lexicon["totals"]}, model_dir, "summary"
    )
    # The counts are as large as the model. Deleting work_dir is safe: it is unique to this run.
    filesystem, work_path = fs.FileSystem.from_uri(work_dir)
    filesystem.delete_dir(work_path)


class Questions(NamedTuple):
    """A batch of n-gram queries, sorted by ``owner``, each n-gram's index into ``doc_ids``."""

    ngrams: np.ndarray
    owner: np.ndarray
    doc_ids: pa.Array

    def take(self, indices: np.ndarray) -> "Questions":
        return Questions(
            self.ngrams.take(indices, axis=1), self.owner[indices], self.doc_ids
        )

    def owners(self) -> tuple[pa.Array, np.ndarray]:
        """Return the ids of documents with n-grams in this batch, and their start offsets."""
        starts = np.flatnonzero(np.diff(self.owner, prepend=-1))
        return self.doc_ids.take(self.owner[starts]), starts


def spread(doc_ids: pa.Array) -> np.ndarray:
    return (splitmix64(doc_ids.fill_null(0).to_numpy()) >> 33).view(np.int64)


def build_message_batch(servers: Iterable[int], **columns: list) -> pa.RecordBatch:
    """Build a ``MESSAGE_SCHEMA`` record batch, filling omitted columns with nulls."""
    servers = pa.array(list(servers), pa.int32())

    def build_column(name: str, dtype: pa.DataType) -> pa.Array:
        if not columns.get(name):
            return pa.nulls(len(servers), dtype)
        if not pa.types.is_list(dtype):
            return pa.array(columns[name], dtype)
        offsets = np.cumsum([0, *map(len, columns[name])])
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(columns[name]))

    dtypes = {
        "doc_ids": pa.list_(pa.int64()),
        "block": pa.binary(),
        "lengths": pa.binary(),
        "measure": pa.string(),
        "shares": pa.list_(pa.float64()),
    }
    return pa.record_batch(
        {"server": servers} | {n: build_column(n, dtype) for n, dtype in dtypes.items()}
    )


def build_lookup_requests(queries: Questions, lexicon: Arrays) -> pa.RecordBatch:
    """Route n-grams by shard, building one compressed block per destination server."""
    shard = assign_shards(queries.ngrams, lexicon)
    salt = spread(queries.doc_ids)[queries.owner] % lexicon["shard_servers"][shard]
    groups = dict(group_indices_by_value(lexicon["first_server"][shard] + salt))
    columns = defaultdict(list)
    for server_queries in map(queries.take, groups.values()):
        doc_ids, starts = server_queries.owners()
        columns["doc_ids"].append(doc_ids)
        columns["block"].append(compress(server_queries.ngrams))
        columns["lengths"].append(
            compress(np.diff(starts, append=len(server_queries.owner)))
        )
    return build_message_batch(groups, **columns)


def build_partial_scores(
    measure: str, doc_ids: pa.Array, shares: pa.Array, n_servers: int
) -> pa.RecordBatch:
    """Sum a measure's partial values per document, and route the sums by document id hash."""
    by_document = pa.table({"doc_id": doc_ids, "share": shares}).group_by(
        "doc_id", False
    )
    doc_ids, sums = (
        c.combine_chunks() for c in by_document.aggregate([("share", "sum")]).columns
    )
    groups = dict(group_indices_by_value(spread(doc_ids) % n_servers))
    return build_message_batch(
        groups,
        doc_ids=[doc_ids.take(idx) for idx in groups.values()],
        measure=[measure] * len(groups),
        shares=[sums.take(idx) for idx in groups.values()],
    )


def score_documents(documents: DataFrame, model_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the trigram model and its unigram base.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score``, ``score`` and ``perplexity``, which is comparable across text lengths.
    Rows with the same id, including null, are aggregated as one document. A null or empty text
    counts as one token. A model trained on an empty corpus gives scores of 0.

    The texts are scanned once. Each trigram is shuffled to its context's shard, and only unseen
    trigrams need a second lookup in their bigram's shard.
    """
    spark = documents.sparkSession
    summary = memory_map_arrays(model_dir, "summary")
    train_tokens, denominator = summary["totals"].tolist()
    # Assign tasks to each shard in proportion to its share of the training tokens.
    loads = summary["shard_loads"]
    n_servers = get_server_count(spark, len(loads))
    bounds = (np.cumsum([0, *loads]) * (n_servers / (loads.sum() + 1))).astype(np.int64)
    routes = {
        "first_server": bounds[:-1],
        "shard_servers": np.maximum(np.diff(bounds), 1),
    }
    get_lexicon = make_lexicon_loader(
        spark, model_dir, ["lexicon", "smoothing", "summary"], **routes
    )

    def sum_by_document(
        measure: str, queries: Questions, values: np.ndarray
    ) -> pa.RecordBatch:
        doc_ids, starts = queries.owners()
        return build_partial_scores(
            measure, doc_ids, np.add.reduceat(values, starts, dtype=float), n_servers
        )

    def build_initial_messages(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_unigram = np.log10(get_lexicon()["unigram"])
        for batch in split_text_batches(batches):
            ids, lengths = tokenise(batch["text"], get_lexicon()["frequent"])
            doc_idx = np.repeat(np.arange(len(batch)), lengths)
            queries = Questions(extract_trigrams(ids), doc_idx, batch["doc_id"])
            yield build_lookup_requests(queries, get_lexicon())
            yield build_partial_scores(
                "n_tokens", batch["doc_id"], lengths.astype(float), n_servers
            )
            yield sum_by_document(
                "base_score",
                queries,
                log_unigram[get_lexicon_index(ids, get_lexicon())],
            )

    def score_trigrams(
        queries: Questions, tries: Iterable[tuple]
    ) -> Iterator[pa.RecordBatch]:
        prev1 = queries.ngrams[0]
        factors, seen, counts = (
            np.zeros(len(prev1), dtype) for dtype in (float, bool, int)
        )
        is_rare = get_lexicon_index(prev1, get_lexicon()) == RARE
        for trie, idx in tries:
            factors[idx], seen[idx] = trie.trigram_factors(
                queries.ngrams.take(idx, axis=1)
            )
            counts[idx[is_rare[idx]]] = trie.counts(prev1[idx[is_rare[idx]]])
        yield sum_by_document("log_factor", queries, factors)
        # Every word is the root of the next trigram, so rare word counts are available locally.
        rare = queries.take(np.flatnonzero(is_rare))
        counts = counts[is_rare]
        yield sum_by_document(
            "base_score", rare, np.log10((counts + 0.5) / denominator)
        )
        unknown = rare.take(np.flatnonzero(counts == 0))
        yield sum_by_document("n_unknown", unknown, np.ones(len(unknown.owner)))
        unseen = queries.take(np.flatnonzero(~seen))
        yield build_lookup_requests(
            unseen._replace(ngrams=unseen.ngrams[::2]), get_lexicon()
        )

    def score_bigrams(
        queries: Questions, tries: Iterable[tuple]
    ) -> Iterator[pa.RecordBatch]:
        root = get_lexicon_index(queries.ngrams[0], get_lexicon())
        factors = np.log10(get_lexicon()["split_backoff"][root])
        for trie, idx in tries:
            factors[idx] += trie.bigram_factors(queries.ngrams.take(idx, axis=1))
        yield sum_by_document("log_factor", queries, factors)

    def apply_lookup_stage(messages: DataFrame, score_fn: Callable) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_trie = cache(
                lambda shard: Trie(memory_map_arrays(model_dir, f"shard-{shard:07d}"))
            )
            for batch in batches:
                for measure in batch["measure"].drop_null().unique().to_pylist():
                    partials = batch.filter(pc.equal(batch["measure"], measure))
                    yield build_partial_scores(
                        measure,
                        partials["doc_ids"].flatten(),
                        partials["shares"].flatten(),
                        n_servers,
                    )
                for rows, ngrams in coalesce_blocks(
                    batch.filter(batch["block"].is_valid())
                ):
                    lengths = np.concatenate(
                        list(map(decompress, rows["lengths"].to_pylist()))
                    )
                    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
                    shard_groups = group_indices_by_value(
                        assign_shards(ngrams, get_lexicon())
                    )
                    shard_loads = get_lexicon()["shard_loads"]
                    tries = (
                        (load_trie(shard), idx)
                        for shard, idx in shard_groups
                        if shard_loads[shard]
                    )
                    yield from score_fn(
                        Questions(ngrams, doc_idx, rows["doc_ids"].flatten()), tries
                    )
            pa.default_memory_pool().release_unused()

        return messages.repartitionById(n_servers, "server").mapInArrow(
            process_partition, MESSAGE_SCHEMA
        )

    def sum_measure(measure: str) -> Column:
        return F.sum(F.when(F.col("measure") == measure, F.col("share")).otherwise(0))

    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce("text", F.lit("")).alias("text")
    initial_messages = documents.select(doc_id, text).mapInArrow(
        build_initial_messages, MESSAGE_SCHEMA
    )
    n_known = (
        sum_measure("n_tokens") - sum_measure("n_unknown") if train_tokens else F.lit(0)
    )
    return (
        apply_lookup_stage(
            apply_lookup_stage(initial_messages, score_trigrams), score_bigrams
        )
        .select(
            "measure",
            F.inline(F.arrays_zip("doc_ids", "shares")).alias("doc_id", "share"),
        )
        .groupBy("doc_id")
        .agg(
            sum_measure("n_tokens").cast("bigint").alias("n_tokens"),
            n_known.cast("bigint").alias("n_known"),
            F.lit(int(train_tokens)).cast("bigint").alias("train_tokens"),
            sum_measure("base_score").alias("base_score"),
            (sum_measure("base_score") + sum_measure("log_factor")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )


def document_likelihood(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on about 80% of the documents, split by id hash, and score all of them."""
    model_dir = model_dir or new_output_dir(spark, "trigram_model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        1
    )

    # Clean up training shuffle files once the model is saved, to free disk space for scoring.
    with eager_shuffle_cleanup(spark):
        train_trigram_model(documents.where(~held_out), model_dir)

    return score_documents(documents, model_dir).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
