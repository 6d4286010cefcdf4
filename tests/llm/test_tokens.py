import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchframe.llm import tokens
from matchframe.llm.tokens import TextEncoder, read_tokenizer
from tests.llm.corpora import random_text

FRAGMENTS = [
    *" \n\t\r.,;!?'s1aZé\x00\x1f\x7f\x85\xa0 　漢🙂×",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "\n\n",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coders(request):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(coders, texts):
    encoder, tokenizer = coders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@given(texts)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_whole_text_tokenization(coders, texts):
    assert_same_ids(coders, texts)


def test_cache_eviction_does_not_change_token_ids(coders, monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 10_000)
    for seed in range(6):
        assert_same_ids(coders, [random_text(seed, 500, 900)])


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_tokenizer()
