import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from texts, with ids from 0; extra columns have names that operators use themselves."""
    def make(texts, sources=None):
        rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), 1.0, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, a string")
    return make
