"""Shared vocabulary fixture for the corpus tests."""

import pytest

from ordermill.llm.byte_bpe import Vocabulary
from ordermill.llm.queries import BYTE_RANKS
from ordermill.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_ranks(resolve_tokenizer_path(BYTE_RANKS))
