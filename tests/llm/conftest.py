"""Reference tokenizer fixtures for the tokenization tests."""

import pytest
from tokenizers import Tokenizer

from filmframe.llm.queries import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a full text to token ids with the reference tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
