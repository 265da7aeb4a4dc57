"""Test fingerprints, SimHash clustering and line deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from loamline.llm import fingerprints, lines, simhash
from tests.comparison import collect_rows
from tests.llm.corpus import ascii_lower, make_documents_df, prose, split_words


def test_fingerprints_match_iff_paragraphs_match(spark, odd_rows, no_documents):
    texts = [text for _, text in odd_rows]
    texts += [
        "a\nb\nc",
        "c\n\n a\r\nb\n",
        "a\nb\nc\nc",
        "a b\nc",
        "a\n" * 256,
        "a\n" * 512,
    ]

    def normalize_paragraphs(text):
        return tuple(
            sorted(p.strip() for p in (text or "").encode().split(b"\n") if p.strip())
        )

    documents_df = make_documents_df(spark, list(enumerate(texts)))
    fingerprint_by_id = dict(
        documents_df.select("doc_id", fingerprints.fingerprint(F.col("text"))).collect()
    )

    for i, text in enumerate(texts):
        for j, other_text in enumerate(texts):
            assert (fingerprint_by_id[i] == fingerprint_by_id[j]) == (
                normalize_paragraphs(text) == normalize_paragraphs(other_text)
            )
    assert fingerprint_by_id[0] == bytes(256)
    assert no_documents.select(fingerprints.fingerprint(F.col("text"))).collect() == []


def test_incremental_fingerprint_update_matches_full_recompute(spark):
    rows = [
        ("a\nb\nc", "d\ne", "b", "e\nd\nc\na"),
        ("a", None, "a", ""),
        (None, "a", None, "a"),
        ("a\n" * 70_000, "b", "a\n" * 69_999, "a\nb"),
    ]
    edits_df = spark.createDataFrame(
        rows, "old string, plus string, minus string, new string"
    )

    stored = F.when(F.col("old").isNotNull(), fingerprints.fingerprint(F.col("old")))
    updated = fingerprints.update_fingerprint(stored, F.col("plus"), F.col("minus"))

    for incremental, recomputed in edits_df.select(
        updated, fingerprints.fingerprint(edits_df.new)
    ).collect():
        assert incremental == recomputed


def test_apply_edits_merges_change_feed_into_stored_fingerprints(spark, tmp_path):
    before = [(1, "a\nb"), (2, "c"), (2, "c"), (3, None), (4, "untouched"), (None, "d")]
    change_feed = [
        (1, None, "a"),
        (1, "e\nf", None),
        (2, "g", "c"),
        (5, "new", None),
        (None, None, "d"),
    ]
    # Apply enough edits to one document to overflow its fingerprint lanes.
    change_feed += [(3, "again", None)] * 1000
    after = [
        (1, "f\nb\ne"),
        (2, "g"),
        (2, "g"),
        (3, "again\n" * 1000),
        (4, "untouched"),
    ]
    after += [(5, "new"), (None, "")]
    make_documents_df(spark, before).write.parquet(f"{tmp_path}/documents.parquet")
    stored_df = fingerprints.document_fingerprints(spark, str(tmp_path))
    edits_df = spark.createDataFrame(
        change_feed, "doc_id bigint, inserted string, deleted string"
    )

    def count_fingerprints(df):
        return Counter((doc_id, bytes(value)) for doc_id, value in df.collect())

    expected_df = make_documents_df(spark, after).select(
        "doc_id", fingerprints.fingerprint(F.col("text"))
    )
    assert count_fingerprints(
        fingerprints.apply_edits(stored_df, edits_df)
    ) == count_fingerprints(expected_df)
    assert count_fingerprints(
        fingerprints.apply_edits(stored_df, edits_df.limit(0))
    ) == count_fingerprints(stored_df)
    assert fingerprints.apply_edits(stored_df.limit(0), edits_df.limit(0)).isEmpty()


def test_fingerprint_similarity_estimates_paragraph_overlap(spark):
    def make_text(paragraph_ids):
        return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)

    overlap_ratios = [1.0, 0.9, 0.5, 0.0]
    rows = [
        (make_text(range(40)), make_text(range(round(40 - 40 * r), round(80 - 40 * r))))
        for r in overlap_ratios
    ]
    pairs_df = spark.createDataFrame(
        [*rows, (None, ""), ("", "a")], "one string, other string"
    )

    similarity = fingerprints.fingerprint_similarity(
        *[fingerprints.fingerprint(pairs_df[name]) for name in pairs_df.columns]
    )
    actual = [row[0] for row in pairs_df.select(similarity).collect()]

    assert actual[:4] == pytest.approx(overlap_ratios, abs=0.2)
    assert (actual[0], *actual[4:]) == (1, 1, 0)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(simhashes, max_distance):
    """Map each fingerprint to its connected component under the Hamming distance threshold."""
    components = []
    for node in set(simhashes):
        adjacent = [
            c
            for c in components
            if any((node ^ other).bit_count() <= max_distance for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            frozenset({node}.union(*adjacent))
        ]
    return {node: component for component in components for node in component}


def make_clustered_fingerprints():
    """Generate a dense cluster, a long chain, near-threshold pairs and unrelated fingerprints."""
    rng = random.Random(5)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], 3))
    random_hashes = [rng.getrandbits(64) for _ in range(150)]
    neighbours = [flip_bits(value, rng.choice([1, 3, 4])) for value in random_hashes]
    cluster = [flip_bits(centre, rng.randrange(1, 6)) for _ in range(300)]
    return {0, 1, 2**63, 2**64 - 1, *chain, *random_hashes, *neighbours, *cluster}


@pytest.mark.parametrize(
    "max_distance, node_limit, root_size",
    [(3, 10_000, 256), (3, 100, 256), (2, 10_000, -1)],
)
def test_trie_join_components_match_reference(
    spark, monkeypatch, max_distance, node_limit, root_size
):
    monkeypatch.setattr(simhash, "ROOT_FINGERPRINTS", root_size)
    simhashes = make_clustered_fingerprints()
    signed = {value: value - (value >> 63 << 64) for value in simhashes}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.values()], "fingerprint bigint"
    )

    components_df = simhash.find_connected_components(
        simhash.build_similarity_edges(fingerprints_df, max_distance, node_limit)
    )

    roots = dict(components_df.select("high", "low").collect())
    for value, component in reference_connected_components(
        simhashes, max_distance
    ).items():
        assert roots.get(signed[value], signed[value]) == min(
            signed[member] for member in component
        )


def test_simhash_groups_match_reference_on_sample(spark, small_dir, small_documents):
    rows = collect_rows(simhash.near_duplicate_groups(spark, small_dir))

    simhashes = {d["doc_id"]: reference_simhash(d["text"]) for d in small_documents}
    components = reference_connected_components(simhashes.values(), 3)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        doc_id: (
            f"{fingerprint:016x}",
            min(d for d in simhashes if simhashes[d] in components[fingerprint]),
        )
        for doc_id, fingerprint in simhashes.items()
    }


def test_drop_near_duplicates_keeps_one_row_per_component(
    spark, odd_rows, no_documents
):
    long_text = prose("long", 3000)
    rows = [
        *odd_rows,
        (60, long_text + " more"),
        (61, long_text.upper()),
        (62, "two words"),
    ]
    documents_df = make_documents_df(spark, rows)

    deduped_rows = simhash.drop_near_duplicates(documents_df).collect()

    components = reference_connected_components(
        [reference_simhash(text) for _, text in rows], 3
    )
    first_by_component = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        first_by_component.setdefault(
            components[reference_simhash(text)], (doc_id, text)
        )
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(
        first_by_component.values()
    )
    assert set(deduped_rows) <= set(documents_df.collect()) and not {1, 2, 61, 62} & {
        r.doc_id for r in deduped_rows
    }
    assert simhash.drop_near_duplicates(no_documents).collect() == []


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def make_edited_lines(rng, count):
    """Generate short near-duplicate lines, using a small vocabulary to cover all edit cases."""
    token_lists = [
        [rng.choice("abcdef") for _ in range(rng.randrange(1, 14))] for _ in range(25)
    ]
    while len(token_lists) < count:
        line = list(rng.choice(token_lists))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line[pos : pos + rng.randrange(2)] = rng.choices(
                "abcdefgh", k=rng.randrange(2)
            )
        token_lists.append(line)
    rng.shuffle(token_lists)
    return [rng.choice([" ", " ", "\t "]).join(line) for line in token_lists]


@pytest.mark.parametrize("max_edits, words_per_edit", [(0, 8), (1, 8), (2, 4)])
def test_line_dedup_matches_brute_force(spark, max_edits, words_per_edit):
    input_lines = make_edited_lines(random.Random(max_edits), 240)
    rows = [
        (doc_id - 20, "\n".join(input_lines[6 * doc_id : 6 * doc_id + 6]))
        for doc_id in range(40)
    ]

    deduped_df = lines.deduplicate_lines(
        make_documents_df(spark, rows[::-1]), max_edits, words_per_edit
    )

    expected, seen_lines = {}, []
    for doc_id, text in rows:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = line.split()
            is_duplicate = words and any(
                edit_distance(words, other)
                <= min(max_edits, max(len(words), len(other)) // words_per_edit)
                for other in seen_lines
            )
            (
                removed_indices.append(line_index)
                if is_duplicate
                else retained_lines.append(line)
            )
            seen_lines += [words] if words else []
        expected[doc_id] = ("\n".join(retained_lines), removed_indices)
    assert {
        r["doc_id"]: (r["text"], r["removed_lines"]) for r in collect_rows(deduped_df)
    } == expected


@pytest.mark.parametrize("crowd_lines, tile_lines", [(32, 1024), (2, 3)])
def test_edit_threshold_scales_with_line_length(
    spark, monkeypatch, crowd_lines, tile_lines
):
    """Check synthetic lines on both sides of the edit threshold, some with tiny vocabularies."""
    monkeypatch.setattr(lines, "CROWD_LINES", crowd_lines)
    monkeypatch.setattr(lines, "TILE_LINES", tile_lines)
    monkeypatch.setattr(lines, "HOME_COPIES", crowd_lines)
    rng = random.Random(3)
    lengths = [7, 8, 14, 16, 21, 24, 40, 66, 130]
    token_lists = [prose(n, n).split() for n in lengths] + [
        rng.choices("ab", k=n) for n in lengths[:7]
    ]
    token_lists.append(["same"] * 32)
    while len(token_lists) < 150:
        line = list(rng.choice(token_lists))
        for _ in range(len(line) // 8 + rng.randrange(3)):
            pos = rng.randrange(len(line) + 1)
            n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
            line[pos : pos + n_deleted] = rng.choices("abcdefgh", k=n_inserted)
        token_lists.append(line)
    rng.shuffle(token_lists)

    deduped_df = lines.deduplicate_lines(
        make_documents_df(spark, list(enumerate(map(" ".join, token_lists))))
    )

    def is_near_duplicate(left, right):
        max_edits = max(len(left), len(right)) // 8
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    expected = {
        n
        for n, tokens in enumerate(token_lists)
        if any(is_near_duplicate(tokens, other) for other in token_lists[:n])
    }
    assert {
        row["doc_id"] for row in collect_rows(deduped_df) if row["removed_lines"]
    } == expected


def make_edited_pairs(words_per_edit, vocab_size):
    """Yield (token IDs, edited copy, max edits) tuples with edit counts near the threshold."""
    rng = random.Random(words_per_edit)
    for _ in range(1500):
        original = rng.choices(
            range(1, vocab_size),
            k=rng.randrange(words_per_edit - 1, 9 * words_per_edit),
        )
        edited = list(original)
        edit_ops = rng.choice([[(1, 1), (1, 0), (0, 1)], [(1, 0)], [(0, 1)]])
        for _ in range(len(original) // (words_per_edit - 1) - rng.randrange(2)):
            pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
                edit_ops
            )
            edited[pos : pos + n_deleted] = rng.choices(
                range(1, vocab_size), k=max(n_inserted, len(edited) == 1)
            )
        yield original, edited, max(len(original), len(edited)) // words_per_edit


@pytest.mark.parametrize("span", [2, 3, 5, 8])
def test_near_duplicate_lines_share_a_deletion_variant(span):
    similar_pairs = [
        (a, b)
        for a, b, max_edits in make_edited_pairs(span, 10**6)
        if 0 < edit_distance(a, b) <= max_edits
    ]

    for pair in similar_pairs:
        keys, line_indices = lines.generate_deletion_variants(pa.array(pair), span)
        assert set(keys[line_indices == 0]) & set(keys[line_indices == 1])
    assert len(similar_pairs) > 500


@pytest.mark.parametrize("span, words", [(2, 3), (4, 4), (8, 10**6)])
def test_diagonal_edit_distance_matches_full_dp_table(span, words):
    left_lines, right_lines, max_edits = zip(*make_edited_pairs(span, words))

    is_match = lines.is_within_edit_distance(
        pa.array(left_lines), pa.array(right_lines), np.array(max_edits)
    )

    assert is_match.tolist() == [
        edit_distance(a, b) <= k for a, b, k in zip(left_lines, right_lines, max_edits)
    ]
    assert 0 < is_match.sum() < len(is_match)


def test_line_dedup_avoids_all_pairs_comparison_on_templated_lines(spark):
    """Use synthetic 24-word log lines that would need 450 million pairwise comparisons."""
    template = (
        "at time t{0} the server h{0} took a request from the user u{0} and then "
        "wrote the answer to the file f{1} on disk"
    )
    rows = [(n, template.format(n, n)) for n in range(30_000)]
    rows += [
        (30_000, template.format("new", 20_000)),
        (30_001, template.format(7, "new")),
    ]

    deduped_df = lines.deduplicate_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )

    assert sorted(row.doc_id for row in deduped_df.filter("text = ''").collect()) == [
        30_000,
        30_001,
    ]


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    documents_df = make_documents_df(
        spark, [(1, "\n".join(f"line {n % 30_000}" for n in range(40_000)))]
    )

    filtered_df = lines.deduplicate_lines(documents_df).filter(
        F.col("text").endswith("line 29999")
    )

    assert filtered_df.select("n_lines", F.size("removed_lines")).collect() == [
        (40_000, 10_000)
    ]


def test_line_dedup_handles_edge_cases(spark, odd_rows, no_documents):
    long_line = prose("line", 30_000)
    template = "Posted by user{} on the board for soil and water"
    rows = [*odd_rows, (70, f"{long_line} a"), (71, f"\nb {long_line} a\n \nnew\none")]
    rows += [(100 + n, template.format(n)) for n in range(300)]
    documents_df = make_documents_df(spark, rows)

    deduped_df = lines.deduplicate_lines(documents_df)

    expected_changes = {71: "\n \nnew"} | {100 + n: "" for n in range(1, 300)}
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        (doc_id, expected_changes.get(doc_id, text)) for doc_id, text in rows
    )
    assert deduped_df.columns == [*documents_df.columns, "n_lines", "removed_lines"]
    assert lines.deduplicate_lines(no_documents).collect() == []
