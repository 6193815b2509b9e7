import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, numbered from 0, or from (doc_id, text) pairs."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (n, t) for n, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)

    return build
