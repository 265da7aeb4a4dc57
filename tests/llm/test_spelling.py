"""Test spelling variant grouping against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamline.llm import spelling
from tests.llm.corpus import ascii_lower, make_documents_df


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(counts, min_letters=7):
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_letters and n >= 2
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return {
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    }


def reference_word_counts(texts):
    token_lists = (re.findall("[A-Za-zÀ-ÿ]+", text or "") for text in texts)
    return Counter(ascii_lower(token) for tokens in token_lists for token in tokens)


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.withColumn("reduced", F.explode(F.sequence(F.lit(1), "n")))


def test_edit_neighbours_include_each_sequence_within_one_edit_exactly_once():
    words = [
        "".join(letters) for n in range(1, 6) for letters in product("abc", repeat=n)
    ]
    reduced = spelling.reduce_words(pa.array(words), {97: 1, 98: 2, 99: 3})
    word_by_hash = dict(zip(reduced.hashes.tolist(), words))

    edge_counts = Counter(
        (word_by_hash[source], word_by_hash[neighbour])
        for sources, neighbours in spelling.generate_edit_neighbours(reduced, 3)
        for source, neighbour in zip(sources.tolist(), neighbours.tolist())
        if neighbour in word_by_hash
    )

    assert len(word_by_hash) == len(words)
    assert edge_counts == {
        (a, b): 1 for a in words for b in words if a == b or is_one_edit_apart(a, b)
    }


@pytest.mark.parametrize("symbols, crowd_words", [(8, 64), (2, 3)])
def test_spelling_groups_match_reference_on_dense_vocabulary(
    spark, monkeypatch, symbols, crowd_words
):
    monkeypatch.setattr(spelling, "CROWD_WORDS", crowd_words)
    rng = random.Random(symbols)
    words = ["aaaaaaa", "abcabcab", "éèêéèêéèÉ"]
    while len(words) < 700:
        word = rng.choice(words)
        pos = rng.randrange(len(word) + 1)
        words.append(
            word[:pos] + rng.choice(["", *"abcdeéÉÿ𝔘"]) + word[pos + rng.randrange(2) :]
        )
    counts = {
        word: rng.choice([1, 2, 2, 3, 19, 20, 20, 30, 200, 2000]) for word in words
    }

    groups = spelling.group_spellings(
        make_occurrences_df(spark, counts), symbols=symbols
    ).collect()

    assert Counter(groups) == Counter(reference_spelling_groups(counts))
    assert any(row.form not in (None, row.root) for row in groups)


def test_long_correction_chain_resolves_to_root(spark):
    counts = {"spelling" + "s" * step: 2 << step for step in range(7)}

    groups = spelling.group_spellings(
        make_occurrences_df(spark, counts), min_ratio=2
    ).collect()

    assert [row.root for row in groups] == ["spellingssssss"] * 7


def test_spelling_groups_match_reference_on_edge_cases(spark, odd_rows, no_documents):
    rows = [
        *odd_rows,
        (50, "Watering WATERING, " * 10 + "ÉTÉÉTÉÉ étéétéé watring watring"),
    ]
    rows += [(51, "x" * 5000 + "1" + "x" * 4999 + " ÉTÉÉTÉÉ")] * 2

    groups = spelling.group_spellings(
        spelling.extract_word_occurrences(make_documents_df(spark, rows))
    ).collect()

    assert Counter(groups) == Counter(
        reference_spelling_groups(reference_word_counts(text for _, text in rows))
    )
    assert ("watring", "watering", "watering", 2, 1, 20) in groups
    assert (
        spelling.group_spellings(
            spelling.extract_word_occurrences(no_documents)
        ).collect()
        == []
    )


def test_null_and_empty_words_are_excluded(spark):
    occurrences_df = make_occurrences_df(spark, {None: 50, "": 50, "a": 2, "b": 20})

    assert set(spelling.group_spellings(occurrences_df, min_letters=0).collect()) == {
        ("a", "b", "b", 2, 1, 20),
        ("b", None, "b", 20, 1, None),
    }


def test_spelling_groups_match_reference_on_sample(spark, tmp_path, small_documents):
    sample_documents = small_documents[:60]
    pq.write_table(
        pa.Table.from_pylist(sample_documents), tmp_path / "documents.parquet"
    )

    groups = spelling.spelling_variants(spark, str(tmp_path)).collect()

    assert Counter(groups) == Counter(
        reference_spelling_groups(
            reference_word_counts(d["text"] for d in sample_documents)
        )
    )
