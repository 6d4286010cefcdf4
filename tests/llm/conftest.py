import pytest
from tokenizers import Tokenizer

from matchframe.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes a whole text into token IDs with the default tokenizer."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
