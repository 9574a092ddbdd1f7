"""Shared fixtures: a local session and the test data folder."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from rivulet.session import build_session

    work = tmp_path_factory.mktemp("work")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(work)})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the test data")
    return path
