"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from fleetvitals.llm.common.tokenizing import tokenizer_path
from fleetvitals.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def vocabulary_file():
    return tokenizer_path(VOCABULARY)


@pytest.fixture(scope="session")
def token_ids(vocabulary_file):
    """Return a reference encoder that tokenizes a whole text in a single call."""
    tokenizer = Tokenizer.from_file(vocabulary_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_corpus(data_root):
    return str(data_root / "sf0.01")
