"""Vocabulary and tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.tokens import Vocabulary, get_vocabulary_path

EOS_TOKEN_ID = 0


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(
        spark, get_vocabulary_path("byte_bpe_50k.json"), EOS_TOKEN_ID
    )


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder for ``vocabulary`` that calls ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
