"""Fixtures for the sample data directories."""

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")
