"""Map-side byte-level BPE encoding and decoding, with no shuffle.

Instead of encoding one word at a time, each task concatenates its partition's distinct pre-tokens
into one array and indexes every adjacent pair by merge rank. It then processes the ranks present
in ascending order, merging all occurrences of a rank at once and indexing the newly adjacent
pairs. Each merge therefore takes one vectorised step, regardless of how many words it affects.
"""

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from loamline.llm.texts import (
    buffer_to_texts,
    chunk_ranges_by_size,
    texts_to_buffer,
    split_text_batches,
)

# Partitions are indexed in blocks of this many bytes of text to bound worker memory.
BLOCK_BYTES = 16 << 20
SLICE_BYTES = 1 << 20

# Character classes and contraction suffixes that the byte-level pre-tokenizer splits on.
OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Unicode has no letters, numbers or whitespace at or above this code point.
NUM_CLASSIFIED_CODE_POINTS = 0x40000

# In a vocabulary file these bytes map to themselves, and the others map to U+0100 and up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

NO_TOKEN = -1


class Vocabulary(NamedTuple):
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]
    token_bytes: pa.Array


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` file, raising ``ValueError`` unless it is plain byte-level BPE.

    ``merges`` holds the left id, right id and merged id for each rank.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    unsupported = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer["use_regex"]
        )
        or any(model.get(option) for option in unsupported)
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_map = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(unprintable, 0x100)
    )
    ids = {
        token.translate(byte_map).encode("latin-1"): i
        for token, i in model["vocab"].items()
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [[model["vocab"][token] for token in (a, b, a + b)] for a, b in pairs]
    rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    if any(
        rank_by_id.get(i, -1) > rank
        for rank, merge in enumerate(merges)
        for i in merge[:2]
    ):
        raise ValueError(
            f"{path} uses a token in a merge before the merge that makes it"
        )

    special_ids = {token["content"]: token["id"] for token in added}
    bytes_by_id = {i: token for token, i in ids.items()}
    bytes_by_id |= {i: token.encode() for token, i in special_ids.items()}
    return Vocabulary(
        np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        np.array(merges, np.int32).reshape(-1, 3),
        special_ids,
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        ),
    )


def build_character_classes() -> np.ndarray:
    """Map each code point to its character class, using the Unicode version of ``tokenizers``."""
    all_chars = "".join(
        map(chr, [*range(0xD800), *range(0xE000, NUM_CLASSIFIED_CODE_POINTS)])
    )
    class_lookup = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        class_lookup[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return class_lookup


def split_pre_tokens(
    texts: pa.Array, class_lookup: np.ndarray, special_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens, and return it with per-text offsets.

    A pre-token is a special token, a contraction, or a run of one character class with an optional
    leading space. A whitespace run followed by more text is split before its last character.
    """
    data, byte_offsets = texts_to_buffer(texts)
    char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    char_offsets = np.searchsorted(char_to_byte, byte_offsets)
    joined = str(data, "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[char_offsets] = True
    special_spans = []
    if present := sorted(
        (tok for tok in special_tokens if tok in joined), key=len, reverse=True
    ):
        special_pattern = re.compile("|".join(map(re.escape, present)))
        for start, end in zip(char_offsets.tolist(), char_offsets[1:].tolist()):
            special_spans += [
                match.span() for match in special_pattern.finditer(joined, start, end)
            ]
        is_boundary[np.array(special_spans, int)] = True

    classes = class_lookup[code_points]
    is_last_space = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_split = is_boundary.copy()
    is_split[1:-1] |= (classes[:-1] != classes[1:]) & ~(
        is_last_space & (code_points[:-1] == 0x20)
    )
    is_split[:-2] |= is_last_space
    for start, end in special_spans:
        is_split[start + 1 : end] = False
    for match in CONTRACTION.finditer(joined):
        start, end = match.span()
        if is_split[start] and not is_boundary[start + 1 : end].any():
            is_split[start + 1 : end], is_split[end] = False, True

    splits = np.flatnonzero(is_split)
    return buffer_to_texts(data, char_to_byte[splits]), np.searchsorted(
        splits, char_offsets
    )


class PairIndex:
    """Positions of adjacent token pairs, indexed by merge rank. Entries may be stale."""

    def __init__(self, merges: np.ndarray):
        self.pairs = pd.Index(merges[:, 0].astype(np.int64) << 32 | merges[:, 1])
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        packed_keys = np.sort((ranks << 32 | positions)[ranks >= 0])
        ranks = packed_keys >> 32
        positions = packed_keys.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.places:
                heapq.heappush(self.active, rank)
            self.places.setdefault(rank, []).append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.active)
        return rank, np.sort(np.concatenate(self.places.pop(rank)))


def merge_pairs(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.LargeListArray:
    """Apply the BPE merges and return the token ids of each pre-token."""
    data, offsets = texts_to_buffer(pre_tokens)
    # Separators around each pre-token prevent merges across pre-token boundaries.
    tokens = np.insert(vocabulary.byte_ids[data], offsets, NO_TOKEN)
    separator_pos = offsets + np.arange(len(offsets))
    for content, token_id in vocabulary.special_ids.items():
        for i in np.flatnonzero(pc.equal(pre_tokens, content.encode())):
            tokens[separator_pos[i] : separator_pos[i + 1]] = NO_TOKEN
            tokens[separator_pos[i] + 1] = token_id

    all_pos = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = all_pos - 1, all_pos + 1
    index = PairIndex(vocabulary.merges)
    index.add(all_pos[:-1], tokens[:-1], tokens[1:])
    while index.active:
        rank, pos = index.pop_lowest()
        left, right, merged = vocabulary.merges[rank].tolist()
        pos = pos[(tokens[pos] == left) & (tokens[next_pos[pos]] == right)]
        if len(pos) == 0:
            continue
        if left == right:
            # Pairs overlap in a run of identical tokens, so merge alternate pairs from the left.
            indices = np.arange(len(pos))
            run_start = np.maximum.accumulate(
                np.where(prev_pos[pos] == np.roll(pos, 1), 0, indices)
            )
            pos = pos[(indices - run_start) % 2 == 0]

        right_pos = next_pos[pos]
        tokens[pos], tokens[right_pos] = merged, NO_TOKEN
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[right_pos]] = pos
        # When two merges are adjacent, index the pair between them only once.
        changed = np.concatenate(
            [pos, prev_pos[pos[:1]], prev_pos[pos[1:]][next_pos[pos[:-1]] != pos[1:]]]
        )
        index.add(changed, tokens[changed], tokens[next_pos[changed]])

    token_pos = np.flatnonzero(tokens != NO_TOKEN)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_pos, separator_pos), tokens[token_pos]
    )


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching the tokenizer on the full text.

    No special tokens are added, but those appearing in the text map to their own ids. Null or
    empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Identical pairs merge left
    to right. Duplicate rows and null document ids are preserved.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(
        (load_vocabulary(tokenizer_path), build_character_classes())
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, class_lookup = tokenizer_bc.value
        for block in split_text_batches(batches, BLOCK_BYTES):
            slices, chunks = [], []
            for batch in split_text_batches([block], SLICE_BYTES):
                pre_tokens, offsets = split_pre_tokens(
                    batch["text"], class_lookup, vocabulary.special_ids
                )
                slices.append((batch["doc_id"], offsets))
                chunks.append(pre_tokens.dictionary_encode())
            chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
            ids_by_pre_token = merge_pairs(chunks[0].dictionary, vocabulary)
            for (doc_ids, offsets), chunk in zip(slices, chunks):
                ids = ids_by_pre_token.take(chunk.indices)
                ids_by_text = pa.ListArray.from_arrays(
                    ids.offsets.to_numpy()[offsets], ids.values
                )
                yield pa.record_batch({"doc_id": doc_ids, "ids": ids_by_text})

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return documents.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        encode, "doc_id bigint, ids array<int>"
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``text`` column.

    Null and unknown ids are skipped, so a null or empty array decodes to an empty string. Partial
    UTF-8 characters at either end, which can occur in packed segments, become U+FFFD.
    """
    sc = encoded.sparkSession.sparkContext
    token_bytes_bc = sc.broadcast(load_vocabulary(tokenizer_path).token_bytes)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        unknown_id = len(token_bytes_bc.value) - 1
        texts = []
        for start, end in chunk_ranges_by_size(
            np.diff(id_lists.offsets.to_numpy()), SLICE_BYTES
        ):
            chunk = id_lists[start:end]
            ids = chunk.flatten().fill_null(unknown_id).to_numpy()
            data, byte_offsets = texts_to_buffer(
                token_bytes_bc.value.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
            )
            offsets = chunk.offsets.to_numpy()
            texts.append(
                buffer_to_texts(data, byte_offsets[offsets - offsets[0]]).cast(
                    pa.binary()
                )
            )
        return pa.chunked_array(texts, pa.binary()).combine_chunks()

    return encoded.withColumn("text", F.make_valid_utf8(decode("ids").cast("string")))


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for auditing a tokenised copy."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode_ids(encode_texts(documents, tokenizer_path), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
