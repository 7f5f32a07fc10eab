"""Test that encoding with cached chunks yields the same token IDs as encoding whole texts."""

import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.tokens import Encoder, get_vocabulary_path
from tests.llm.corpus import prose

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000\u0301\u0338.,!?'\"#)=<|>aZΣİé漢😀19",
    *["  ", "\n\n", "'s", "'re", " word", " ~", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=30
)


@cache
def both(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return tokenizer, Encoder(tokenizer.to_str(), memory_bytes=4000)


def assert_same_ids(tokenizer: Tokenizer, encoder: Encoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_chunking_and_cache_eviction_preserve_token_ids(name, texts):
    assert_same_ids(*both(name), texts)


def test_unrecognized_tokenizer_config_falls_back_to_whole_texts():
    config = json.loads(both("byte_bpe_50k.json")[0].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    assert_same_ids(
        Tokenizer.from_str(config_json), Encoder(config_json), [prose(1), "", "a.\nb"]
    )
