import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """A table of (doc_id, text, source) from texts; ids count from 0."""

    def make(*texts, extra=""):
        rows = [(i, t, "s") for i, t in enumerate(texts)]
        # A column whose name the operators use themselves.
        return spark.createDataFrame(rows, f"doc_id long, text string, {extra or 'sequence_id'} string")

    return make
