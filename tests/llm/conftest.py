import pytest
from tokenizers import Tokenizer

from poolpulse.llm.encoding import resolve_tokenizer_path


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token ids directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
