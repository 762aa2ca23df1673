import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made-up texts that are awkward for every operator.
ODD_TEXTS = [None, "", " \n\t ", "a", "one two\u00a0three", "Same words here, twice.", "Same words here, twice.", "word " * 9000]


@pytest.fixture
def odd_documents(spark):
    """Awkward texts, a repeated row, NULLs in every other column, and columns that operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", i, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, key long, size string").repartition(3)
