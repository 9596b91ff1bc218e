import os

import pytest

from starkit.llm.quality import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
