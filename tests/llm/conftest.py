from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def vocabulary() -> Callable[[str], str]:
    """Return a function that resolves a public tokenizer's filename to its path."""
    return lambda filename: os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the texts of the 1,000 sample documents, keyed by `doc_id`."""
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
