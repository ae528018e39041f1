"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from airloom.llm.queries import END_ID, TOKENIZER_FILE
from airloom.llm.tokenizing import DocumentEncoder, vocabulary_path


@pytest.fixture(scope="session")
def encoder(spark):
    return DocumentEncoder(spark, vocabulary_path(TOKENIZER_FILE), END_ID)


@pytest.fixture(scope="session")
def true_ids():
    """Return a reference encoder that tokenizes the full text directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
