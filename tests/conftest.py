"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from comparison import DATA_DIR
from tidemart.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="tidemart-tests")
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(DATA_DIR, "sf0.01")
