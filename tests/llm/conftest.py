"""Shared fixtures for the tokenizer and sample corpus."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from vitrine.llm import recipe


@pytest.fixture(scope="session")
def encoder(spark):
    return recipe.load_encoder(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text directly with the tokenizer and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        recipe.END_ID,
    ]


@pytest.fixture(scope="session")
def sample_documents(sample):
    return pq.read_table(f"{sample}/documents.parquet")
