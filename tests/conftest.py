"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os

import pytest

from bankwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("bankwatch-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def rows(df, *order):
    """Collected rows as sorted tuples (nulls first), for order-free comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))
