from functools import cache

import pytest
from tokenizers import Tokenizer

from staylytics.llm.tokens import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a cached function that encodes text to reference token IDs using the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )
