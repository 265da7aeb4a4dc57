"""Token counting and sequence packing for training data.

Both jobs are map-side and need no shuffle. Both split text into pre-tokens (a word with its
leading whitespace) and call the tokenizer only for pre-tokens that are not already cached.
"""

import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loamline.llm.texts import split_text_batches

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1

CACHE_ENTRIES = 1_500_000
MAX_CACHED_PRE_TOKEN_BYTES = 48
WARM_UP_TEXT_BYTES = 16_384
ENCODE_BATCH_SIZE = 1024
PACK_SLICE_BYTES = 2 << 20
CHUNK_BATCH_SIZE = 256

CHUNK_SCHEMA = """
    doc_id bigint, row_id bigint, start bigint, length bigint, doc_tokens bigint,
    shard int, sequence_id bigint, offset bigint, ids binary
"""


def pre_tokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at ASCII whitespace after a word, and at a comma or full stop after a-z.

    Returns the dictionary-encoded pre-tokens and the offsets that delimit each text's pre-tokens.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    # Non-ASCII whitespace starts with UTF-8 byte C2, E1, E2 or E3. Skipping a split is always safe.
    may_end_space = data <= 0x20
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == 0x2C) | (data == 0x2E)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pre_tokens.dictionary_encode(), np.searchsorted(boundaries, offsets)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file and validate that it encodes each word independently."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    sample = "It's one of the  two,\n\n\tor 3 of 45. \nÉté in New York "
    pre_tokens, _ = pre_tokenise(pa.array([sample]))
    ids = [
        tokenizer.encode(p.decode(), add_special_tokens=False).ids
        for p in pre_tokens.to_pylist()
    ]
    if sum(ids, []) != tokenizer.encode(sample, add_special_tokens=False).ids:
        raise ValueError(f"{path} does not encode each word on its own")
    return tokenizer


def encode_batched(pre_tokens: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Return the token ids of each pre-token as little-endian 32-bit integers.

    The overhead of a tokenizer call is as high as the cost of encoding a word. Pre-tokens are
    therefore concatenated wherever ``pre_tokenise`` would split them again, and token offsets map
    each token back to its pre-token.
    """
    can_concat = [
        b[0] in " \n" and not a[-1].isspace() for a, b in pairwise(pre_tokens)
    ]
    runs = list(
        pairwise(
            [0, *(i for i, ok in enumerate(can_concat, 1) if not ok), len(pre_tokens)]
        )
    )
    strings = ["".join(pre_tokens[begin:end]) for begin, end in runs]
    pre_token_starts = np.cumsum([0, *map(len, pre_tokens)])

    ids, token_starts = [], []
    encodings = tokenizer.encode_batch(strings, add_special_tokens=False)
    for (begin, _), encoding in zip(runs, encodings):
        run_start = int(pre_token_starts[begin])
        ids += encoding.ids
        token_starts += [run_start + start for start, _ in encoding.offsets]
    id_bytes = np.array(ids, "<u4").tobytes()
    byte_offsets = 4 * np.searchsorted(
        np.array(token_starts, np.int64), pre_token_starts
    )
    return [id_bytes[begin:end] for begin, end in pairwise(byte_offsets.tolist())]


def encode_cached(pre_tokens: pa.Array, worker_state: dict) -> pa.Array:
    """Encode distinct pre-tokens with ``encode_batched``, caching short ones on the worker.

    ``worker_state`` is a broadcast value. A Python worker reuses its copy across tasks, so the
    cache persists too. The cache is an Arrow table, a quarter the size of a dict. When it is full,
    the newer half is evicted, since frequent words are seen early.
    """
    cache = worker_state.get(
        "cache", pa.table({"piece": pre_tokens[:0], "ids": pre_tokens[:0]})
    )
    input_indices = pc.index_in(cache["piece"], value_set=pre_tokens)
    hits = input_indices.drop_null().to_numpy()
    misses = np.delete(np.arange(len(pre_tokens)), hits)

    uncached, encoded = pre_tokens.take(misses), []
    for begin in range(0, len(uncached), ENCODE_BATCH_SIZE):
        batch = uncached[begin : begin + ENCODE_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        )
        strings = [pre_token.decode(errors="replace") for pre_token in batch]
        encoded += encode_batched(strings, worker_state["tokenizer"])
    new_entries = pa.table(
        {"piece": uncached, "ids": pa.array(encoded, pa.large_binary())}
    )
    ids = pa.concat_tables([cache.filter(input_indices.is_valid()), new_entries])[
        "ids"
    ].combine_chunks()

    if len(cache) + len(new_entries) > CACHE_ENTRIES:
        cache = cache.slice(0, CACHE_ENTRIES // 2).combine_chunks()
    is_short = pc.less_equal(pc.binary_length(uncached), MAX_CACHED_PRE_TOKEN_BYTES)
    worker_state["cache"] = pa.concat_tables(
        [cache, new_entries.filter(is_short)]
    ).slice(0, CACHE_ENTRIES)
    return ids.take(np.argsort(np.concatenate([hits, misses])))


def build_token_count_table(
    texts: list[str], tokenizer: Tokenizer, num_slots: int
) -> np.ndarray:
    """Build a hash table of token counts for the short pre-tokens that recur in ``texts``.

    Each slot is eight bytes: the upper 56 bits of the pre-token's hash, with its token count in
    the low byte. On a collision, the more frequent pre-token is kept.
    """
    pre_tokens, _ = pre_tokenise(pa.array(["", *texts], pa.large_string()))
    frequency = np.bincount(
        pre_tokens.indices.to_numpy(), minlength=len(pre_tokens.dictionary)
    )
    is_short = (
        pc.binary_length(pre_tokens.dictionary).to_numpy() <= MAX_CACHED_PRE_TOKEN_BYTES
    )
    recurring = np.flatnonzero((frequency > 1) & is_short)
    frequent = pre_tokens.dictionary.take(recurring[np.argsort(frequency[recurring])])
    encoded = encode_cached(frequent, {"tokenizer": tokenizer})

    table = np.zeros(num_slots, np.uint64)
    for pre_token, ids in zip(frequent.to_pylist(), encoded.to_pylist()):
        key = xxhash.xxh3_64_intdigest(pre_token)
        if len(ids) // 4 < 256:
            table[key % num_slots] = key >> 8 << 8 | len(ids) // 4
    return table


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_slots: int = 1 << 20,
    warm_up_texts: int = 4000,
) -> DataFrame:
    """Count the tokens in each text, exactly as the tokenizer would without special tokens.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates; both
    counts are 0 for null or empty text. Each pre-token is looked up in a broadcast hash table of
    ``table_slots`` eight-byte slots, then in the worker's cache, and is encoded only if both miss.
    The table is built from at most ``warm_up_texts`` texts of up to 16 KB. It is only an
    optimisation: every text is counted in full, and the results do not depend on its contents.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    tokenizer = load_tokenizer(tokenizer_path)
    warm_up = texts.filter(F.octet_length("text") <= WARM_UP_TEXT_BYTES).take(
        warm_up_texts
    )
    count_table = sc.broadcast(
        build_token_count_table([row.text for row in warm_up], tokenizer, table_slots)
    )
    worker_state = sc.broadcast({"tokenizer": tokenizer})

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            pre_tokens, text_offsets = pre_tokenise(batch["text"])
            distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
            keys = np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
            )
            entries = count_table.value[keys % table_slots]
            token_counts = (entries & 0xFF).astype(np.int64)

            misses = np.flatnonzero(entries >> 8 != keys >> 8)
            encoded = encode_cached(
                pre_tokens.dictionary.take(misses), worker_state.value
            )
            token_counts[misses] = pc.binary_length(encoded).to_numpy() // 4

            prefix_sums = np.concatenate(
                [[0], np.cumsum(token_counts[pre_tokens.indices.to_numpy()])]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(prefix_sums[text_offsets]),
                }
            )

    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def balance_sequences(
    lengths: list[int], capacity: int, attention_weight: float
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents into the minimum number of sequences, balancing their compute cost.

    A chunk of n tokens costs ``n + attention_weight * n**2``. The longest remaining chunk is
    assigned to the lowest-cost sequence it fits in. If it fits in none, it fills the sequence with
    the most free space and the remainder is requeued. Returns (document, start, length, sequence,
    offset) for each chunk.
    """
    chunks = [
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(chunks)
    num_sequences = -(-sum(lengths) // capacity)
    seq_lengths = [0] * num_sequences
    costs = [0.0] * num_sequences

    # Chunk lengths never increase, so a sequence that fits this chunk also fits any later one.
    eligible = []
    ineligible = [(0, seq_idx) for seq_idx in range(num_sequences)]
    assignments = []
    while chunks:
        negated_length, doc_idx, start = heapq.heappop(chunks)
        length = -negated_length
        while ineligible and ineligible[0][0] + length <= capacity:
            _, seq_idx = heapq.heappop(ineligible)
            heapq.heappush(eligible, (costs[seq_idx], seq_idx))

        _, seq_idx = heapq.heappop(eligible or ineligible)
        packed_length = min(length, capacity - seq_lengths[seq_idx])
        if packed_length < length:
            heapq.heappush(
                chunks, (packed_length - length, doc_idx, start + packed_length)
            )
        assignments.append(
            (doc_idx, start, packed_length, seq_idx, seq_lengths[seq_idx])
        )
        seq_lengths[seq_idx] += packed_length
        costs[seq_idx] += packed_length + attention_weight * packed_length**2
        heapq.heappush(ineligible, (seq_lengths[seq_idx], seq_idx))
    return assignments


class PackableDocument(NamedTuple):
    doc_id: int | None
    shard: int | None
    row_id: int
    ids: bytes


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CONTEXT_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    model_width: int = 1024,
    pool_tokens: int = 4_000_000,
    shard: str | None = None,
) -> DataFrame:
    """Tokenise documents and pack them into cost-balanced sequences of ``capacity`` tokens.

    Returns one row per chunk: its document (``doc_id``, ``doc_tokens``), its span in that document
    (``start``, ``length``), its position in the training data (``sequence_id``, ``offset``) and its
    ``ids`` as little-endian 32-bit integers. A sequence's chunks are contiguous and in order. Each
    document ends with ``end_id``, so null or empty text yields one token. Duplicate rows are each
    packed and are distinguished by ``row_id``. If ``shard`` names a numeric column, each sequence
    holds documents from a single shard; otherwise all documents are in shard 0.

    Attention does not cross chunk boundaries. In a transformer of ``model_width`` d, n tokens take
    ``24 d² n + 4 d n²`` operations per layer, which is the cost being balanced. Each task packs
    its own rows in pools of about ``pool_tokens``, with less than one sequence of padding per pool.
    Rows are sorted first so that packing is deterministic across task retries.
    """
    sc = documents.sparkSession.sparkContext
    worker_state = sc.broadcast({"tokenizer": load_tokenizer(tokenizer_path)})
    end_token = end_id.to_bytes(4, "little")

    def iter_pools(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[list[PackableDocument]]:
        pool, num_tokens = [], 0
        for batch in split_text_batches(batches, PACK_SLICE_BYTES):
            pre_tokens, text_offsets = pre_tokenise(batch["text"])
            ids = encode_cached(pre_tokens.dictionary, worker_state.value)
            ids_by_text = pa.LargeListArray.from_arrays(
                text_offsets, ids.take(pre_tokens.indices)
            )
            encoded = pc.binary_join(
                ids_by_text, pa.scalar(b"", pa.large_binary())
            ).to_pylist()
            for row, text_ids in zip(batch.drop_columns("text").to_pylist(), encoded):
                if pool and (
                    num_tokens >= pool_tokens or row["shard"] != pool[0].shard
                ):
                    yield pool
                    pool, num_tokens = [], 0
                pool.append(PackableDocument(**row, ids=text_ids + end_token))
                num_tokens += len(text_ids) // 4 + 1
        if pool:
            yield pool

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = None
        for pool in iter_pools(batches):
            # Number sequences from the task's first row id to keep ids unique across tasks.
            base_sequence_id = (
                pool[0].row_id if base_sequence_id is None else base_sequence_id
            )
            lengths = [len(document.ids) // 4 for document in pool]
            assignments = balance_sequences(lengths, capacity, 1 / (6 * model_width))
            assignments.sort(key=lambda chunk: chunk[3:])
            for begin in range(0, len(assignments), CHUNK_BATCH_SIZE):
                chunks = assignments[begin : begin + CHUNK_BATCH_SIZE]
                doc_indices, start, length, seq_indices, offset = np.array(
                    chunks, np.int64
                ).T
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            [pool[d].doc_id for d in doc_indices], pa.int64()
                        ),
                        "row_id": [pool[d].row_id for d in doc_indices],
                        "start": start,
                        "length": length,
                        "doc_tokens": [lengths[d] for d in doc_indices],
                        "shard": pa.array([pool[0].shard] * len(chunks), pa.int32()),
                        "sequence_id": base_sequence_id + seq_indices,
                        "offset": offset,
                        "ids": [
                            pool[d].ids[4 * pos : 4 * (pos + n)]
                            for d, pos, n, _, _ in chunks
                        ],
                    }
                )
            base_sequence_id += assignments[-1][3] + 1
            pool.clear()

    return (
        documents.select(
            F.col("doc_id").cast("bigint"),
            (F.col(shard).try_cast("int") if shard else F.lit(0)).alias("shard"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .sortWithinPartitions("shard", "doc_id", "text")
        .withColumn("row_id", F.monotonically_increasing_id())
        .mapInArrow(pack_partition, CHUNK_SCHEMA)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(documents, tokenizer_path).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with its checksum."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_sequences(documents, tokenizer_path).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
