"""Fixtures for the corpus operators."""

import pytest

from edgeloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from edgeloom.llm.tokens import Tokenizer
from edgeloom.plans.sessions import get_isolated_session


@pytest.fixture(scope="package")
def spark(spark):
    return get_isolated_session(spark, {"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="package")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.load(BYTE_TOKENIZER)


@pytest.fixture(scope="package")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.load(WORD_TOKENIZER, specials_as_text=False)
