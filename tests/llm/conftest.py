import pytest

from tessera.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer():
    return tokenizer_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Token ids of one text, encoded whole in a single call."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids
