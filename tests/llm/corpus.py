"""Test documents and helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = """
    row key line lines size order slice count words fingerprint first kind start end stratum
    text_hash n_tokens score position task others a.b
""".split()


def prose(seed, num_words, vocabulary=5000):
    """Generate random text with a long-tailed word distribution, as in natural language."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in f"{rank:03}") for rank in ranks
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "\n\nIt's 12,345 km   to　 Zürich.\r\n  ÉTÉ é ́ ΟΔΟΣ İ \x85 \x1c x\x00y ",
    "日本語 の 文 😀 👩‍👩‍👧 𝔘𝔫𝔦 ﻿ end",
    "a <|endoftext|> b\n <|startoftext|>c<|endoftext|>\n\n <|endoftext|>",
    "x" * 5000,
    "\n".join(prose(line, 40) for line in range(800)),
    "the same words " * 300,
    prose("last", 120),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Build a documents DataFrame with the standard columns and extras to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    defaults = {
        "lang": F.lit("en"),
        "source": F.lit("web"),
        "n_chars": F.length("text"),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing | {name: F.lit(name) for name in CLASHING_COLUMNS})
