"""Fixtures for the corpus tests."""

from __future__ import annotations

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tests.support import sample_dir


@pytest.fixture
def draw() -> random.Random:
    """A seeded random number generator."""
    return random.Random(7)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample dataset with 1,000 documents."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Path to the default tokenizer."""
    return resolve_tokenizer_path(queries.TOKENIZER)
