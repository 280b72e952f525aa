"""Fixtures that load each public tokenizer, both for the operators and with the reference ``tokenizers`` library."""

import pytest
from tokenizers import Tokenizer

from tickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, load_tokenizer


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer(request):
    return load_tokenizer(request.param)


@pytest.fixture(scope="session")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.source)
