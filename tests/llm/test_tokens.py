"""Tests for token counting and sequence packing, using full-text tokenisation as the reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from loamline.llm import tokens
from tests.comparison import collect_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u0301\u0323aZéİ1'.,日😀",
    "'s",
    "\u1100\u1161",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizers(tokenizer_dir):
    return {
        name: Tokenizer.from_file(str(tokenizer_dir / name)) for name in TOKENIZER_FILES
    }


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_pre_token_encoding_matches_full_text_encoding(tokenizers, texts):
    pre_tokens, offsets = tokens.pre_tokenise(pa.array(["skipped", *texts])[1:])
    for tokenizer in tokenizers.values():
        encoded_dictionary = tokens.encode_cached(
            pre_tokens.dictionary, {"tokenizer": tokenizer}
        )
        encoded = encoded_dictionary.take(pre_tokens.indices).to_pylist()
        for text, start, end in zip(texts, offsets, offsets[1:]):
            ids = np.frombuffer(b"".join(encoded[start:end]), "<u4")
            assert ids.tolist() == encode_ids(tokenizer, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("slots", [1, 1 << 12])
def test_token_counts_on_edge_cases(
    odd_documents, odd_rows, tokenizer_dir, tokenizers, name, slots
):
    counts_df = tokens.count_tokens(
        odd_documents, tokenizer_dir / name, table_slots=slots
    )

    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, len((text or "").encode()), len(encode_ids(tokenizers[name], text)))
        for doc_id, text in odd_rows
    )


def test_token_counts_on_sample_data(spark, small_dir, small_documents, tokenizers):
    rows = collect_rows(tokens.document_token_counts(spark, small_dir))

    counts = {
        d["doc_id"]: len(encode_ids(tokenizers[TOKENIZER_FILES[0]], d["text"]))
        for d in small_documents
    }
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == counts
    assert {r["doc_id"] for r in rows if r["over_limit"]} == {
        d for d in counts if counts[d] > 2048
    }


def test_count_table_contains_only_repeated_pre_tokens(tokenizers):
    table = tokens.build_token_count_table(
        ["x often often often once"], tokenizers[TOKENIZER_FILES[0]], 64
    )

    assert [int(entry) & 0xFF for entry in table if entry] == [1]


def test_full_cache_evicts_entries_and_encodes_correctly(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 4)
    worker_state = {"tokenizer": tokenizers[TOKENIZER_FILES[1]]}
    for i in range(10):
        pre_tokens = [f" word{i}".encode(), b" the", b"y" * 100]

        encoded = tokens.encode_cached(
            pa.array(pre_tokens, pa.large_binary()), worker_state
        ).to_pylist()

        for pre_token, ids in zip(pre_tokens, encoded):
            assert np.frombuffer(ids, "<u4").tolist() == encode_ids(
                worker_state["tokenizer"], pre_token.decode()
            )
        assert len(worker_state["cache"]) <= 4


def test_rejects_tokenizer_that_crosses_word_boundaries(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )

    with pytest.raises(ValueError, match="on its own"):
        tokens.load_tokenizer(tmp_path / "whole.json")


def test_assigns_longest_chunk_to_lowest_cost_sequence_with_capacity():
    # The 2-token chunk is packed with the two 4-token chunks (cost 8 + 32), even though the
    # 7-token sequence (cost 7 + 49) has more remaining capacity.
    assert tokens.balance_sequences([4, 7, 2, 4], capacity=10, attention_weight=1) == [
        (1, 0, 7, 0, 0),
        (0, 0, 4, 1, 0),
        (3, 0, 4, 1, 4),
        (2, 0, 2, 1, 8),
    ]


@given(st.lists(st.integers(1, 100), min_size=1), st.integers(1, 40))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    placements = tokens.balance_sequences(lengths, capacity, 0.1)

    sources = sorted(
        (d, start + n) for d, start, length, _, _ in placements for n in range(length)
    )
    slots = [
        (s, offset + n) for _, _, length, s, offset in placements for n in range(length)
    ]
    assert sources == [
        (d, n) for d, length in enumerate(lengths) for n in range(length)
    ]
    assert len(set(slots)) == len(slots) and all(
        offset < capacity for _, offset in slots
    )
    assert len({sequence for sequence, _ in slots}) == -(-sum(lengths) // capacity)


def reference_sequence_packing(lengths, capacity, attention_weight):
    """Pack chunks longest first, using linear scans to select each chunk and its sequence."""
    chunks = [
        (document, start, min(capacity, length - start))
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    placements = []
    while chunks:
        document, start, length = min(chunks, key=lambda chunk: (-chunk[2], chunk))
        chunks.remove((document, start, length))
        remaining = [capacity - sum(sequence) for sequence in sequences]
        costs = [
            sum(n + attention_weight * n * n for n in sequence)
            for sequence in sequences
        ]
        candidates = [i for i in range(len(sequences)) if remaining[i] >= length]
        target = min(
            candidates, key=costs.__getitem__, default=remaining.index(max(remaining))
        )
        packed_length = min(length, remaining[target])
        placements.append(
            (document, start, packed_length, target, capacity - remaining[target])
        )
        sequences[target].append(packed_length)
        chunks += [(document, start + packed_length, length - packed_length)] * (
            packed_length < length
        )
    return placements


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 90), min_size=1),
    st.integers(5, 40),
    st.sampled_from([0, 0.25, 2]),
)
def test_packing_matches_linear_scan_reference(lengths, capacity, weight):
    placements = tokens.balance_sequences(lengths, capacity, weight)

    assert placements == reference_sequence_packing(lengths, capacity, weight)


def test_packing_round_trip_on_edge_cases(
    odd_documents, odd_rows, tokenizer_dir, tokenizers
):
    chunks = collect_rows(
        tokens.pack_sequences(
            odd_documents, tokenizer_dir / TOKENIZER_FILES[1], 64, pool_tokens=2000
        )
    )

    restored = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids = restored[chunk["doc_id"], chunk["row_id"], chunk["doc_tokens"]]
        assert chunk["start"] == len(ids) and 4 * chunk["length"] == len(chunk["ids"])
        ids += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert Counter(
        (key[0], key[2], tuple(ids)) for key, ids in restored.items()
    ) == Counter(
        (doc_id, len(ids), ids)
        for doc_id, text in odd_rows
        for ids in [(*encode_ids(tokenizers[TOKENIZER_FILES[1]], text), 1)]
    )
    for chunk in chunks:
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) == 64


def test_sample_data_packs_with_less_than_one_sequence_of_padding(
    spark, small_dir, small_documents, tokenizers
):
    chunks = collect_rows(tokens.packing_manifest(spark, small_dir))

    ids = {
        d["doc_id"]: [*encode_ids(tokenizers[TOKENIZER_FILES[1]], d["text"]), 1]
        for d in small_documents
    }
    for chunk in chunks:
        expected_ids = ids[chunk["doc_id"]][
            chunk["start"] : chunk["start"] + chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    total_tokens = sum(map(len, ids.values()))
    assert sum(chunk["length"] for chunk in chunks) == total_tokens
    assert 2048 * len({chunk["sequence_id"] for chunk in chunks}) - total_tokens < 2048


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(
    no_documents, tokenizer_dir
):
    for transform in (tokens.count_tokens, tokens.pack_sequences):
        result_df = transform(no_documents, tokenizer_dir / TOKENIZER_FILES[1])

        assert result_df.collect() == []
        assert (
            "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
        )
