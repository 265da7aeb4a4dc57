import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def small_dir():
    """Directory of 200 documents in four languages, including duplicates, junk text and secrets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_documents(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case texts with distinct ids, plus a duplicate row, a reused id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (len(EDGE_CASE_TEXTS) - 1, EDGE_CASE_TEXTS[-1]),
        (3, "another text under an id that is taken"),
        (None, "a text without an id"),
    ]


@pytest.fixture
def odd_documents(spark, odd_rows):
    return make_documents_df(spark, odd_rows)


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])
