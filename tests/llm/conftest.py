"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from tests.support.tables import Tables


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(data_folder):
    return Tables(data_folder / "sf0.01")
