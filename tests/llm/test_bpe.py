"""Tests comparing pair-index BPE encoding and token decoding with the reference tokenizer."""

import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loamline.llm import bpe
from tests.comparison import collect_rows
from tests.llm.corpus import make_documents_df

FRAGMENTS = [
    *" \n\t\r\xa0\u3000\x1c\x85'sdtmae1²-.é日😀",
    "re",
    "ll",
    "ve",
    "aaa",
    "<|",
]
FRAGMENTS.append("<|endoftext|>")


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encode_here(path):
    """Return a function that runs the per-task encoding logic locally, without Spark."""
    vocabulary = bpe.load_vocabulary(path)
    char_classes = bpe.build_character_classes()

    def encode(texts):
        pre_tokens, offsets = bpe.split_pre_tokens(
            pa.array(texts), char_classes, vocabulary.special_ids
        )
        ids = bpe.merge_pairs(pre_tokens, vocabulary)
        return [
            ids[start:end].flatten().to_pylist()
            for start, end in zip(offsets, offsets[1:])
        ]

    return encode


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_arbitrary_text_matches_tokenizer(encode_here, tokenizer, texts):
    assert encode_here(texts) == [encode_ids(tokenizer, text) for text in texts]


def test_character_classes_match_tokenizer(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, 0x110000, 997),
    ]
    texts = [
        "".join(f"a{chr(p)}1{chr(p)}!" for p in code_points[n::500]) for n in range(500)
    ]

    pre_tokens, _ = bpe.split_pre_tokens(
        pa.array(texts), bpe.build_character_classes(), []
    )

    split = tokenizer.pre_tokenizer.pre_tokenize_str
    expected = [
        text[start:end].encode() for text in texts for _, (start, end) in split(text)
    ]
    assert pre_tokens.to_pylist() == expected


def test_repeated_characters_merge_left_to_right(encode_here, tokenizer):
    texts = [
        char * length for char in "a=. 0\n日" for length in (*range(1, 40), 100_001)
    ]

    assert encode_here(texts) == [encode_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("block_bytes, slice_bytes", [(16 << 20, 1 << 20), (3000, 1)])
def test_edge_case_rows_round_trip(
    monkeypatch, path, tokenizer, odd_documents, odd_rows, block_bytes, slice_bytes
):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(bpe, "SLICE_BYTES", slice_bytes)

    rows = collect_rows(bpe.decode_ids(bpe.encode_texts(odd_documents, path), path))

    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["text"]) for row in rows
    ) == Counter(
        (doc_id, tuple(encode_ids(tokenizer, text)), text or "")
        for doc_id, text in odd_rows
    )


def test_replaces_invalid_utf8_bytes(spark, path, tokenizer):
    # The text is deliberately invalid UTF-8.
    invalid_df = make_documents_df(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a\xff b\xe6\x97").cast("string")
    )

    assert bpe.encode_texts(invalid_df, path).first().ids == encode_ids(
        tokenizer, "a� b�"
    )


def test_decoding_arbitrary_ids_matches_tokenizer(spark, path, tokenizer):
    rng = random.Random(1)
    id_pool = [*range(90, 256), 50256, 60_000, *rng.sample(range(50_256), 50)]
    id_lists = [rng.choices(id_pool, k=rng.randrange(12)) for _ in range(2000)]
    rows = [
        (n, ids, "in the way")
        for n, ids in enumerate([*id_lists, None, [None, 64, -5]])
    ]
    encoded_df = spark.createDataFrame(rows, "n int, ids array<int>, text string")

    decoded_df = bpe.decode_ids(encoded_df, path)

    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert [row["text"] for row in collect_rows(decoded_df.orderBy("n"))] == [
        *expected,
        "",
        "a",
    ]


def test_sample_digests_match_reference_without_shuffle(
    spark, small_dir, small_documents, tokenizer, capsys
):
    digests_df = bpe.encoding_digests(spark, small_dir)

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (d["doc_id"], encode_ids(tokenizer, d["text"]), d["text"])
        for d in small_documents
    ]
    assert sorted(digests_df.collect()) == sorted(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    )
    digests_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(path, no_documents):
    assert bpe.decode_ids(bpe.encode_texts(no_documents, path), path).collect() == []


def test_rejects_unsupported_tokenizers(tokenizer_dir, path, tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_vocabulary(tokenizer_dir / "word_bpe_49k.json")

    tokenizer_config = json.loads(Path(path).read_text(encoding="utf-8"))
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="before the merge that makes it"):
        bpe.load_vocabulary(tmp_path / "reversed.json")
