"""Test the compressed trie and document scores against dictionary-based reference models."""

import math
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from loamline.llm import language_model as lm
from tests.comparison import collect_rows
from tests.llm.corpus import ascii_lower, make_documents_df, prose, split_words


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 1 << 20), min_size=1, max_size=400))
def test_elias_fano_round_trip_and_successors(deltas):
    values = np.cumsum(deltas)
    sequence = lm.EliasFano(lm.EliasFano.encode(values, "test"), "test")
    queries = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 1 << 40]]
    )

    indices, is_exact_match = sequence.successor(queries)

    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, queries).tolist()
    assert is_exact_match.tolist() == np.isin(queries, values).tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0é \n\t", max_size=40) | st.text("ab", max_size=30), min_size=1
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashes, lengths = lm.hash_lowercase_words(pa.array(["left out", *texts])[1:])

    words = [word for text in texts for word in split_words(text)]
    assert lengths.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_sum_ngram_counts_handles_vocabulary_too_large_for_packed_key():
    ngrams = np.arange(3 << 20).reshape(3, -1) << 30
    ngrams = np.hstack([ngrams[:, :5], ngrams])

    distinct, counts = lm.sum_ngram_counts(ngrams, np.full(ngrams.shape[1], 2))

    assert np.array_equal(distinct, ngrams[:, 5:])
    assert (counts[:6].tolist(), counts.sum()) == ([4] * 5 + [2], 2 * ngrams.shape[1])


@pytest.mark.parametrize("shards", [4, 4000])
def test_lookups_are_batched_per_server_regardless_of_shard_count(shards):
    word_ids = np.arange(2, 4000)
    lexicon = {
        "unigram": np.ones(4000),
        "roots": np.ones(4000, int),
        "first_root": np.arange(4000),
        "shard_of_root": np.arange(4000) * shards // 4000,
        "first_server": np.arange(shards) * 4 // shards,
        "shard_servers": np.ones(shards, int),
    }

    requests = lm.build_lookup_requests(
        lm.Questions(lm.extract_trigrams(word_ids), 0 * word_ids, pa.array([7])),
        lexicon,
    )

    assert requests["server"].to_pylist() == [0, 1, 2, 3]


def reference_kneser_ney(counts, lower_order_prob):
    """Build a Kneser-Ney probability function from (context, word) counts and a lower-order model."""
    n1, n2, n3, n4 = (list(counts.values()).count(n) for n in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    discounts = [0] + [min(max(d, n / 4), n) for n, d in enumerate(estimates, 1)]
    totals, backoff_mass = Counter(), Counter()
    for (context, _), count in counts.items():
        totals[context] += count
        backoff_mass[context] += discounts[min(count, 3)]

    def probability(context, word):
        if context not in totals:
            return lower_order_prob(context, word)
        count = counts.get((context, word), 0)
        discounted_count = count - discounts[min(count, 3)]
        return (
            discounted_count + backoff_mass[context] * lower_order_prob(context, word)
        ) / totals[context]

    return probability


def test_saved_trie_returns_normalized_smoothed_probabilities(tmp_path):
    vocab_size = 25
    unigram_probs = (
        1 / np.arange(1, vocab_size + 1) / sum(1 / np.arange(1, vocab_size + 1))
    )
    samples = np.random.default_rng(1).choice(vocab_size, (2500, 3), p=unigram_probs)
    samples = samples[samples[:, 0] != 7]
    trigram_counts = Counter(
        ((prev1, prev2), word) for prev1, prev2, word in samples.tolist()
    )
    bigram_prob = reference_kneser_ney(
        Counter((c[0], w) for c, w in trigram_counts), lambda _, w: unigram_probs[w]
    )
    trigram_prob = reference_kneser_ney(
        trigram_counts, lambda context, word: bigram_prob(context[0], word)
    )
    # Word IDs start after the reserved end-of-text and out-of-vocabulary entries.
    first_word_id = lm.RARE + 1
    keys, counts = lm.sum_ngram_counts(samples.T + first_word_id)
    _, continuation_counts = lm.sum_ngram_counts(keys[::2])
    lexicon = {
        "unigram": np.append(np.ones(first_word_id), unigram_probs),
        "split_totals": np.zeros(first_word_id + vocab_size),
        "split_backoff": np.ones(first_word_id + vocab_size),
        "bigram_discounts": lm.estimate_discounts(
            lm.counts_of_counts(continuation_counts)
        ),
        "trigram_discounts": lm.estimate_discounts(lm.counts_of_counts(counts)),
    }
    shared = dict.fromkeys(
        ["last", "word", "count", "home", "unigram"], np.empty(0, np.int64)
    )

    lm.save_arrays(
        lm.build_trie(keys, counts, shared, 0, lexicon), str(tmp_path), "shard"
    )
    arrays = lm.memory_map_arrays(str(tmp_path), "shard")
    all_trigrams = np.indices((vocab_size,) * 3).reshape(3, -1).T
    trie = lm.Trie(arrays)
    queries = all_trigrams.T + first_word_id
    factors, is_found = trie.trigram_factors(queries)
    factors[~is_found] += trie.bigram_factors(queries[::2, ~is_found])
    scores = np.log10(unigram_probs)[all_trigrams[:, 2]] + factors

    expected = [
        math.log10(trigram_prob((prev1, prev2), word))
        for prev1, prev2, word in all_trigrams
    ]
    assert np.abs(scores - expected).max() < 0.02
    assert (10**scores).reshape(-1, vocab_size).sum(axis=1) == pytest.approx(
        1, abs=0.02
    )
    assert not any(
        array.flags.owndata or array.flags.writeable for array in arrays.values()
    )


def test_remote_file_is_memory_mapped_from_local_copy(tmp_path, monkeypatch):
    (tmp_path / "model").mkdir()
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    resolver = SimpleNamespace(
        from_uri=lambda uri: (remote_fs, uri.removeprefix("store://"))
    )
    monkeypatch.setattr(
        lm, "fs", SimpleNamespace(**vars(fs) | {"FileSystem": resolver})
    )

    lm.save_arrays({"numbers": np.arange(5)}, "store://model", "shard")

    assert lm.memory_map_arrays("store://model", "shard")["numbers"].tolist() == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert [path.name for path in (tmp_path / "model").iterdir()] == ["shard.arrow"]


def reference_base_scores(training_texts, rows):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = sum(counts.values())
    tokens_by_id = defaultdict(list)
    for doc_id, text in rows:
        tokens_by_id[doc_id] += tokenize(text)
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                    for t in tokens
                )
            ),
        )
        for doc_id, tokens in tokens_by_id.items()
    }


def extract_base_scores(scored_rows):
    columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return {row["doc_id"]: tuple(row[name] for name in columns) for row in scored_rows}


@pytest.mark.parametrize(
    "lexicon_words, shard_tokens", [(1_000_000, 1_000_000), (40, 2000)]
)
def test_base_scores_match_reference_on_edge_cases(
    spark, tmp_path, odd_rows, lexicon_words, shard_tokens
):
    training_rows = odd_rows[1::2]
    lm.train_trigram_model(
        make_documents_df(spark, training_rows),
        str(tmp_path),
        lexicon_words,
        shard_tokens,
    )

    scored_rows = collect_rows(
        lm.score_documents(make_documents_df(spark, odd_rows), str(tmp_path))
    )

    assert extract_base_scores(scored_rows) == reference_base_scores(
        [text for _, text in training_rows], odd_rows
    )
    assert all(-math.inf < row["score"] < 0 for row in scored_rows)
    assert (len(list(tmp_path.glob("shard-*"))) > 10) == (shard_tokens == 2000)


def test_sharded_model_with_rare_words_is_normalized(spark, tmp_path):
    """Texts of up to four words over a closed vocabulary cover nearly all the probability mass."""
    texts = ["a", "a b", "b a", "a", "c", "", "b", "a a", "d", "b"] * 30 + ["e"]
    lm.train_trigram_model(
        make_documents_df(spark, list(enumerate(texts))), str(tmp_path), 2, 200
    )
    all_texts, longest_texts = [""], [""]
    for _ in range(4):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in [*"abcde", "unseen"]
        ]
        all_texts += longest_texts

    scored_df = lm.score_documents(
        make_documents_df(spark, list(enumerate(all_texts))), str(tmp_path)
    )

    assert sum(10 ** row["score"] for row in collect_rows(scored_df)) == pytest.approx(
        1, abs=0.02
    )


def assert_scores_match_reference_kneser_ney(
    spark, model_dir, lexicon_words, shard_tokens
):
    """Train on synthetic texts and check training and held-out scores against the reference."""
    texts = [prose(seed, 6, vocabulary=300) for seed in range(1500)] + [
        "eet unseen eet",
        "",
    ]
    training_texts = texts[:1200]

    def extract_trigrams(text):
        tokens = [None, None, *text.split(), None]
        return [((b, a), c) for a, b, c in zip(tokens, tokens[1:], tokens[2:])]

    trigram_counts = Counter(
        trigram for text in training_texts for trigram in extract_trigrams(text)
    )
    unigram_counts = Counter(word for _, word in trigram_counts.elements())
    denominator = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    continuation_counts = Counter(
        (context[0], word) for context, word in trigram_counts
    )
    bigram_prob = reference_kneser_ney(
        continuation_counts, lambda _, word: (unigram_counts[word] + 0.5) / denominator
    )
    trigram_prob = reference_kneser_ney(
        trigram_counts, lambda context, word: bigram_prob(context[0], word)
    )

    training_df = make_documents_df(spark, list(enumerate(training_texts)))
    lm.train_trigram_model(training_df, model_dir, lexicon_words, shard_tokens)
    scored_rows = collect_rows(
        lm.score_documents(make_documents_df(spark, list(enumerate(texts))), model_dir)
    )

    expected = [
        sum(math.log10(trigram_prob(*ngram)) for ngram in extract_trigrams(text))
        for text in texts
    ]
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert scores == pytest.approx(dict(enumerate(expected)), abs=0.06)


@pytest.mark.parametrize("lexicon_words", [1_000_000, 10])
def test_scores_are_independent_of_lexicon_size(spark, tmp_path, lexicon_words):
    assert_scores_match_reference_kneser_ney(
        spark, str(tmp_path), lexicon_words, 1_000_000
    )


@pytest.mark.parametrize("lexicon_words, shard_tokens", [(1_000_000, 300), (10, 100)])
def test_scores_are_independent_of_sharding(
    spark, tmp_path, lexicon_words, shard_tokens
):
    assert_scores_match_reference_kneser_ney(
        spark, str(tmp_path), lexicon_words, shard_tokens
    )


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_dir, small_documents
):
    scored_rows = collect_rows(lm.document_likelihood(spark, small_dir))

    rows = [(d["doc_id"], d["text"]) for d in small_documents]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert {row["doc_id"] for row in scored_rows if row["held_out"]} == held_out_ids
    assert extract_base_scores(scored_rows) == reference_base_scores(
        [t for doc_id, t in rows if doc_id not in held_out_ids], rows
    )
    assert (
        sum(row["score"] - row["base_score"] for row in scored_rows if row["held_out"])
        > 0
    )
    expected_perplexities = [
        10 ** (-row["score"] / row["n_tokens"]) for row in scored_rows
    ]
    assert [row["perplexity"] for row in scored_rows] == pytest.approx(
        expected_perplexities
    )


def test_model_trained_on_empty_corpus_scores_zero(
    tmp_path, no_documents, odd_documents, odd_rows
):
    lm.train_trigram_model(no_documents, str(tmp_path))

    scored_rows = collect_rows(lm.score_documents(odd_documents, str(tmp_path)))

    assert extract_base_scores(scored_rows) == reference_base_scores([], odd_rows)
    assert {row["score"] for row in scored_rows} == {0}
    assert lm.score_documents(no_documents, str(tmp_path)).collect() == []
