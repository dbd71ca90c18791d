import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def words():
    from lodestream.llm.bpe import Vocabulary
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def table(spark):
    """Documents built for a test: (doc_id, text) pairs, with extra columns whose names operators use themselves."""
    def make(rows):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        return docs.withColumns({c: F.lit("own") for c in ("digest", "row", "score", "kept", "fp", "k")})
    return make


@pytest.fixture(scope="session")
def byte_tokens():
    from lodestream.llm.byte_tokens import ByteTokens
    return ByteTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), specials=False)
