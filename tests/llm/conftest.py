"""Fixture for a sample dataset large enough for model training."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))
