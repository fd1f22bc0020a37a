import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty and repeated texts, repeated ids and a clashing column."""
    rows = [(1, "", 5), (2, None, None), (3, "a", 1), (3, "a", 1), (None, "a b", 2), (4, " \t\n\x0b\x0c\r", 3),
            (5, "é\U0001f600 x\x00y", 4), (6, "word " * 3000, None), (7, "z" * 5000, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, row long")
