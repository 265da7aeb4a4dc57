"""Test quality filtering and secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamline.llm import credentials, frames, quality
from tests.comparison import collect_rows
from tests.llm.corpus import make_documents_df, prose, split_words

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_quality_counts_match_reference(spark, odd_rows, small_documents):
    rows = [
        *odd_rows,
        (50, "a a a a"),
        (51, "a b c x a b c\n \n \nline\nline \nline\n#<|>"),
        *[(100 + d["doc_id"], d["text"]) for d in small_documents],
    ]

    evaluated_df = quality.evaluate_quality(
        make_documents_df(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )

    assert Counter(
        map(tuple, evaluated_df.select("doc_id", *COUNT_COLUMNS, "kept").collect())
    ) == Counter(
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in rows
    )


def test_binomial_tail_matches_exact_cdf(spark):
    cases = [(0, 10), (3, 10), (10, 10), (40, 1000), (900, 20_000)]
    tail = quality.binomial_tail(F.col("k"), F.col("n"), 0.05)

    for k, n, probability in (
        spark.createDataFrame(cases, "k long, n long").select("*", tail).collect()
    ):
        expected = sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n
        assert probability == pytest.approx(expected, rel=1e-9)


def make_text_with_symbols(seed, symbol_ratio):
    """Generate 100 words, appending a symbol to the given fraction of them."""
    words = prose(seed, 100).split()
    return " ".join(
        word + "#" * (i < 100 * symbol_ratio) for i, word in enumerate(words)
    )


def test_thresholds_are_calibrated_from_labels_per_stratum(spark):
    good_texts_by_lang = {
        # With four strata, certifying a 5% false rejection rate at 5% significance needs
        # at least 86 good-labelled texts, none of them rejected.
        "prose": [make_text_with_symbols(n, 0) for n in range(86)],
        "scarce": [make_text_with_symbols(n, 0) for n in range(85)]
        + [make_text_with_symbols(0, 0)] * 30,
        "code": [
            make_text_with_symbols(n, 0.4 if n % 5 == 0 else 0) for n in range(120)
        ],
        None: [make_text_with_symbols(n, 0) for n in range(100)],
    }
    labelled_rows = [
        (lang, text) for lang, texts in good_texts_by_lang.items() for text in texts
    ]
    probe_rows = [
        (lang, make_text_with_symbols("probe", ratio))
        for lang in [*good_texts_by_lang, "new"]
        for ratio in (0.4, 0.9)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(probe_rows + labelled_rows)]
    labels = [(row[0], 1) for row in rows[len(probe_rows) :]] + [
        (0, None),
        (1, 0),
        (None, 1),
    ]
    documents_df = make_documents_df(
        spark, rows, "doc_id bigint, lang string, text string"
    )

    evaluated_df = quality.evaluate_quality(
        documents_df, spark.createDataFrame(labels + labels, LABELS_SCHEMA)
    )

    probe_results_df = evaluated_df.filter(F.col("doc_id") < len(probe_rows)).orderBy(
        "doc_id"
    )
    assert probe_results_df.select("stratum", "certified_rung", "kept").collect() == [
        ("prose", 5, False),
        ("prose", 5, False),
        ("scarce", 0, True),
        ("scarce", 0, True),
        ("code", 3, True),
        ("code", 3, False),
        (None, 5, False),
        (None, 5, False),
        ("new", 0, True),
        ("new", 0, True),
    ]


def test_thresholds_generalize_to_held_out_labels(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "all", F.lit(0)
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")

    evaluated_df = quality.evaluate_quality(
        documents_df, labels_df.filter(F.col("doc_id") % 2 == 0), "all"
    )

    predictions = {
        r["doc_id"]: r["kept"]
        for r in collect_rows(evaluated_df)
        if not r["base_failed"]
    }
    held_out = [
        (label["quality"], predictions[label["doc_id"]])
        for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if label["doc_id"] % 2 and label["doc_id"] in predictions
    ]
    assert held_out.count((1, False)) <= 0.02 * held_out.count((1, True))
    assert (
        held_out.count((0, False)) >= 9 * held_out.count((0, True))
        and (0, False) in held_out
    )


def reference_first_failure(text):
    """Return the first threshold level the text fails, checking only symbol and digit ratios."""
    words = split_words(text)
    symbol_ratio = text.count("#") / len(words)
    digit_ratio = sum(map(str.isdigit, text)) / sum(map(len, words))
    thresholds = [
        (2.0, 0.8),
        (1.0, 0.6),
        (0.5, 0.5),
        (0.25, 0.4),
        (0.15, 0.3),
        (-1, -1),
    ]
    return next(
        level
        for level, limits in enumerate(thresholds, 1)
        if symbol_ratio > limits[0] or digit_ratio > limits[1]
    )


def reference_retained_ids(rows, good_ids):
    passing_rows = [row for row in rows if not reference_counts(row[2])[-1]]
    calibration_texts = defaultdict(set)
    for doc_id, lang, text in passing_rows:
        if doc_id in good_ids:
            calibration_texts[lang].add(text)
    certified_levels = Counter()
    for lang, texts in calibration_texts.items():
        for level in range(1, 6):
            n, n_rejected = len(texts), sum(
                reference_first_failure(text) <= level for text in texts
            )
            p_value = (
                sum(math.comb(n, j) * 19 ** (n - j) for j in range(n_rejected + 1))
                / 20**n
            )
            if p_value > 0.05 / len(calibration_texts):
                break
            certified_levels[lang] = level
    assert len(set(certified_levels.values())) > 1
    return {
        doc_id
        for doc_id, lang, text in passing_rows
        if reference_first_failure(text) > certified_levels[lang]
    }


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_quality_filter_matches_reference_calibration(
    spark, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng, rows = random.Random(2), []
    for doc_id in range(1600):
        lang, noise = rng.choice(
            [("calm", 0.02), ("lively", 0.09), ("wild", 0.2), (None, 0.05)]
        )
        text = make_text_with_symbols(doc_id % 1500, rng.expovariate(1 / noise))
        text += rng.choice(
            [""] * 200 + [" " + "7" * 150, " " + "7" * 900, " same words here" * 60]
        )
        rows.append((doc_id, lang, text))
    good_ids = set(rng.sample(range(1600), 1200))
    documents_df = make_documents_df(
        spark, rows, "doc_id bigint, lang string, text string"
    )
    labels_df = spark.createDataFrame(
        [(n, int(n in good_ids)) for n in range(1600)], LABELS_SCHEMA
    )

    evaluated_df = quality.evaluate_quality(documents_df, labels_df).filter(
        F.col("kept")
    )
    filtered_df = quality.filter_by_quality(documents_df, labels_df)

    expected = sorted(reference_retained_ids(rows, good_ids))
    assert sorted(row.doc_id for row in evaluated_df.collect()) == expected
    assert sorted(row.doc_id for row in filtered_df.collect()) == expected
    filtered_df.explain()
    assert (
        not broadcast_bytes
        or "Exchange hashpartitioning" not in capsys.readouterr().out
    )


def test_quality_filter_leaves_retained_rows_unchanged(
    spark, odd_documents, no_documents
):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)

    retained_rows = quality.filter_by_quality(odd_documents, labels_df).collect()

    assert Counter(retained_rows) == Counter(
        row for row in odd_documents.collect() if not reference_counts(row.text)[-1]
    )
    assert quality.filter_by_quality(no_documents, labels_df).collect() == []


def reference_spans(text):
    key_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", f"(?ia){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 16))
    spans = sorted(
        (match.start(group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def test_base_spans_match_reference(spark, odd_rows, small_documents):
    texts = [
        "😀 é TOKEN = \"0123456789abcdef0123\" and 😀 Api_Key':'AKIAAAAABBBBCCCC11' AKIA123",
        "token=token: abcdefghijklmnop passwd=short secret=twelve.chars secret=eleven.char",
        "0123456789abcde 0123456789abcdef\n0123456789abcdef ſecret=abcdefghijklmnop",
        "password=a " * 3000 + "f" * 40,
    ]
    rows = [
        *odd_rows,
        *enumerate(texts, 50),
        (50, texts[0]),
        (50, texts[1]),
        (None, texts[2]),
    ]
    rows += [(100 + d["doc_id"], d["text"]) for d in small_documents]
    documents_df = make_documents_df(spark, rows)

    findings_df = credentials.scan_secrets(documents_df, "doc_id", "source")
    report = collect_rows(credentials.secret_report(documents_df, findings_df))

    def summarize_spans(doc_id, spans):
        kind_counts = Counter(span.split(":")[0] for span in spans)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            ",".join(spans),
        )

    assert Counter(
        (
            *[
                row[name]
                for name in ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
            ],
            ",".join(
                span for span in row["spans"].split(",") if not span.startswith("live")
            ),
        )
        for row in report
    ) == Counter(
        summarize_spans(doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_distinct_owner_and_repository_counts_match_reference(spark):
    rng = random.Random(6)
    secrets = [
        "Z9" + "".join(rng.sample("ghijkmnpqrstuvwxyzGHJK", 11)) for _ in range(120)
    ]
    secrets += ["your_token_a1b2c3", "aaaaaaaaaaaa1", "onlyLettersInHere"]
    rows, repos_by_secret = [], defaultdict(set)
    for doc_id in range(400):
        repo_key = rng.choice([None, *"aabbcdef"]), rng.choice([None, "app", "docs"])
        doc_secrets = rng.choices(
            secrets, [1 / rank for rank in range(len(secrets), 0, -1)], k=2
        )
        rows.append(
            (doc_id, *repo_key, " ".join(f"token={secret}" for secret in doc_secrets))
        )
        for secret in doc_secrets:
            repos_by_secret[secret].add(repo_key)
    documents_df = make_documents_df(
        spark, rows, "doc_id bigint, owner string, repository string, text string"
    )

    findings = credentials.scan_secrets(documents_df).collect()

    assert len(findings) == 2 * len(rows)
    for finding in findings:
        secret = rows[finding.doc_id][3][finding.start : finding.end]
        n_owners = len({owner for owner, _ in repos_by_secret[secret]})
        n_repositories = len(repos_by_secret[secret])
        expected_verdict = "live" if secret.startswith("Z9") else "implausible"
        expected_verdict = (
            "example" if n_owners >= 3 and n_repositories >= 5 else expected_verdict
        )
        assert (finding.n_owners, finding.n_repositories) == (n_owners, n_repositories)
        assert finding.verdict == expected_verdict
    assert {"live", "example"} <= {finding.verdict for finding in findings}


def test_owner_counts_distinguish_examples_from_live_credentials(spark, no_documents):
    example_text = "token=h7Gq2Lx9Vb4Nw8Zr"
    leaked_text = "use Qm4Zt8Kp2Xw6Rb9Ld3Vn7Hs5 here"
    rows = [(n, f"owner{n}", f"repo{n}", example_text) for n in range(5)]
    rows += [(10 + n, "one owner", f"repo{n}", leaked_text) for n in range(8)]
    rows += [
        (20, None, None, "secret=YOUR_KEY_0a1b2c3d"),
        (21, None, None, "token=Zx8Cv2Bn6Mq4Wr"),
    ]
    documents_df = make_documents_df(
        spark, rows, "doc_id bigint, owner string, repository string, text string"
    )

    findings_df = credentials.scan_secrets(documents_df)

    columns = ["kind", "n_owners", "n_repositories", "verdict"]
    assert Counter(map(tuple, findings_df.select(columns).collect())) == {
        ("assign", 5, 5, "example"): 5,
        ("opaque", 1, 8, "live"): 8,
        ("assign", 1, 1, "implausible"): 1,
        ("assign", 1, 1, "live"): 1,
    }
    spans = dict(
        credentials.secret_report(documents_df, findings_df)
        .select("doc_id", "spans")
        .collect()
    )
    assert (spans[0], spans[10], spans[21]) == (
        "assign:6:22",
        "live:4:28",
        "assign:6:20,live:6:20",
    )
    assert credentials.scan_secrets(no_documents, "doc_id", "source").collect() == []
