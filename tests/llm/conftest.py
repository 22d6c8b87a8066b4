import pytest
from tokenizers import Tokenizer

from tastemesh.llm.queries import VOCABULARY_FILE
from tastemesh.llm.tokens import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that passes the full text to the tokenizers library."""
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
