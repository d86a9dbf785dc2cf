"""Shared fixtures: one local session and the folder of sample tables."""

from __future__ import annotations

import os

import pytest

from touchline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="touchline-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """Tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
