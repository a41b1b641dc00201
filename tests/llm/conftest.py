"""Fixtures for the compiled tokenizer and the reference tokenizer from the ``tokenizers`` library."""

import os
from pathlib import Path

import pytest
import tokenizers

from spotledger.llm.queries import TOKENIZER_FILE, load_default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_dir):
    return load_default_tokenizer(spark, tokenizer_dir)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_dir):
    return tokenizers.Tokenizer.from_file(str(Path(tokenizer_dir, TOKENIZER_FILE)))
