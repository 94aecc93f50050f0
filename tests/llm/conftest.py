import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(data_root):
    """Return the path to a realistic corpus of 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizers():
    return Path(os.environ["TOKENIZER_DIR"])
