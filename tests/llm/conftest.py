import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """All documents of the small table with odd rows, as a DataFrame and as a list of (id, text)."""
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    return df, [(row.doc_id, row.text) for row in df.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
