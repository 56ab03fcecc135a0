import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, label string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: null, empty and very long texts, repeats, and columns with names that operators use."""
    prose = " ".join(f"word{i % 97}x{i}" for i in range(300))
    texts = [None, "", " \n\t", "one", "é ñ", prose, prose, prose + " end", "long " * 60_000, "a" * 5000, "|!|" * 400, "😀" * 900]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else "web", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")
