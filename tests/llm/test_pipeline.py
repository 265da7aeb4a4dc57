"""Test the five corpus pipeline stages end to end and in isolation."""

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import CLASHING_COLUMNS, make_documents_df, prose, split_words


def run_stages(spark, data_dir, rows):
    """Run the pipeline with all documents labelled good and return each stage's output rows."""
    documents_df = make_documents_df(
        spark, rows, "doc_id bigint, source string, text string"
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id, _, _ in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )

    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")

    tables = {
        name: pq.read_table(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert [table.column_names for table in tables.values()][:-1] == [
        *[documents_df.columns] * 3,
        [*documents_df.columns, "shard"],
    ]
    return {name: table.to_pylist() for name, table in tables.items()}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, odd_rows):
    footer = "All of this text may be copied for any purpose"
    clean_texts = {100 + n: f"{prose(n, 100)}\n{footer}" for n in range(120)}
    long_text = prose("long", 4000)
    long_words = long_text.split()
    rows = [(doc_id, "ab"[doc_id >= 210], text) for doc_id, text in clean_texts.items()]
    rows += [(doc_id, None, text) for doc_id, text in odd_rows]
    rows += [
        (300, "a", prose("junk", 100).replace(" ", "### ")),
        (301, "a", clean_texts[100]),
        (302, "a", long_text),
        (303, "a", f"two more {long_text}"),
        # Split across two lines, this copy passes line dedup and is only detected by SimHash.
        (
            304,
            "a",
            f"two more {' '.join(long_words[:2000])}\n{' '.join(long_words[2000:])}",
        ),
    ]

    outputs = run_stages(spark, tmp_path, rows)

    def ids(stage):
        return Counter(row["doc_id"] for row in outputs[stage])

    assert set(ids("quality_rules")) == {*clean_texts, 9, 11, 301, 302, 303, 304}
    assert ids("quality_rules") - ids("line_dedup") == {301: 1, 303: 1}
    assert [r["doc_id"] for r in outputs["line_dedup"] if footer in r["text"]] == [100]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    assert ids("line_dedup") - ids("simhash_dedup") == {11: 1, 304: 1}
    assert {ids("source_mixing")[doc_id] for doc_id in range(210, 220)} == {3}
    assert set(ids("source_mixing")) < set(ids("simhash_dedup"))

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    token_ids_by_row = {}
    for chunk in sorted(outputs["packing"], key=lambda chunk: chunk["start"]):
        ids = np.frombuffer(chunk["ids"], "<u4").tolist()
        token_ids_by_row.setdefault((chunk["shard"], chunk["row_id"]), []).extend(ids)
    decoded_rows = [
        (shard, tokenizer.decode(ids[:-1]))
        for (shard, _), ids in token_ids_by_row.items()
    ]
    assert Counter(decoded_rows) == Counter(
        (r["shard"], r["text"]) for r in outputs["source_mixing"]
    )
    sequence_shards = {
        (chunk["sequence_id"], chunk["shard"]) for chunk in outputs["packing"]
    }
    assert (
        len(dict(sequence_shards)) == len(sequence_shards)
        and len(set(dict(sequence_shards).values())) > 10
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_corpus_produces_no_rows(spark, tmp_path, rows):
    assert not any(run_stages(spark, tmp_path, rows).values())


@pytest.fixture
def stage_alone(spark, small_dir, odd_rows):
    """Return a helper that runs one stage and counts its output rows by doc_id.

    The input is the edge-case rows with null lang and source.
    """
    null_string = F.lit(None).cast("string")
    documents_df = make_documents_df(spark, odd_rows).withColumns(
        {"lang": null_string, "source": null_string}
    )

    def run_stage(stage):
        result_df = stage(spark, documents_df, small_dir)
        added_columns = ["shard"] if stage is corpus_pipeline.mix_to_weights else []
        assert result_df.columns == documents_df.columns + added_columns
        rows = result_df.collect()
        assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
        assert {(row.doc_id, row.text) for row in rows} <= set(odd_rows)
        return Counter(row.doc_id for row in rows)

    return run_stage


def test_quality_stage_keeps_only_prose(stage_alone):
    assert stage_alone(corpus_pipeline.apply_quality_rules) == {9: 1, 11: 2}


def test_line_dedup_stage_keeps_blank_and_duplicate_rows(stage_alone, odd_rows):
    input_counts = Counter(doc_id for doc_id, _ in odd_rows)

    assert stage_alone(corpus_pipeline.remove_repeated_lines) == input_counts


def test_simhash_stage_deduplicates_blank_and_repeated_rows(stage_alone, odd_rows):
    input_counts = Counter(doc_id for doc_id, _ in odd_rows)

    assert stage_alone(
        corpus_pipeline.remove_near_duplicates
    ) == input_counts - Counter([1, 2, 11])


def test_mixing_stage_samples_all_non_blank_rows_from_single_source(
    stage_alone, odd_rows
):
    non_blank_counts = Counter(doc_id for doc_id, text in odd_rows if split_words(text))

    sampled_counts = stage_alone(corpus_pipeline.mix_to_weights)

    assert set(sampled_counts) == set(non_blank_counts)
    assert all(
        n_rows <= sampled_counts[doc_id] <= 2 * n_rows
        for doc_id, n_rows in non_blank_counts.items()
    )


@pytest.mark.parametrize("text", [None, ""])
def test_packing_stage_emits_only_eos_token_for_null_or_empty_text(
    spark, small_dir, text
):
    documents_df = make_documents_df(spark, [(None, text), (7, text), (7, text)])

    chunks = corpus_pipeline.pack_for_training(spark, documents_df, small_dir).collect()

    assert Counter(chunk.doc_id for chunk in chunks) == {None: 1, 7: 2}
    assert len({chunk.row_id for chunk in chunks}) == 3
    assert {bytes(chunk.ids) for chunk in chunks} == {(1).to_bytes(4, "little")}
