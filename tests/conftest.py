"""Fixtures: a local Spark session and the dataset folders."""

from __future__ import annotations

import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))
sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    from support import make_session

    yield make_session()


@pytest.fixture(scope="session")
def small_root():
    from support import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    from support import data_dir

    return data_dir("odd")
