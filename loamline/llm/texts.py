"""Split and hash Arrow batches of text without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loamline.llm.hashing import positions_within_runs, splitmix64

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20

# Entry n is a 64-bit mask of the padding bytes that follow n data bytes, for n from 0 to 8.
PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * num_bytes) for num_bytes in range(9)], np.uint64
)


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size, excluding the last row, is below ``target_size``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each to bound a task's memory use.

    Unused memory is released to the OS after the last batch. Otherwise Arrow's memory pool would
    retain it, and an idle worker would hold it through later stages.
    """
    for batch in batches:
        for start, end in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffer_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the zero-copy inverse of ``texts_to_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash, each text's word count, and each word's length in bytes."""
    data, offsets = texts_to_buffer(texts)
    in_word = np.pad((data != 0x20) & (data - 0x09 > 4), 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word) - starts
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        """Read 8-byte chunks of words, padded with 0xFF, which never occurs in valid UTF-8."""
        return uint64_view[positions] | PADDING_MASKS[np.minimum(remaining_bytes, 8)]

    hashes = splitmix64(read_chunks(starts, lengths))
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunks = lengths[long_word_idx] - 1 >> 3
    word_idx = np.repeat(long_word_idx, extra_chunks)
    chunk_offsets = 8 + 8 * positions_within_runs(extra_chunks)
    chunk_hashes = splitmix64(
        read_chunks(starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets)
        ^ splitmix64(chunk_offsets)
    )
    hashes[long_word_idx] += np.add.reduceat(
        chunk_hashes, np.cumsum(extra_chunks) - extra_chunks
    )
    return hashes, np.diff(np.searchsorted(starts, offsets)), lengths
