"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from flowfit.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowfit-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def history_frame(spark, rows):
    return spark.createDataFrame(rows, "origin string, destination string, age int, sex string, "
                                       "year int, value double")


@pytest.fixture
def worked(spark):
    """A and B report, X and Y are external (a hand-worked example)."""
    flows = {
        2019: {("A", "B"): 50, ("B", "A"): 40, ("A", "X"): 40, ("B", "X"): 30, ("A", "Y"): 20,
               ("X", "A"): 30, ("Y", "A"): 20, ("Y", "B"): 20},
        2020: {("A", "B"): 70, ("B", "A"): 60, ("A", "X"): 50, ("B", "X"): 30, ("A", "Y"): 20,
               ("B", "Y"): 10, ("X", "A"): 30, ("X", "B"): 20, ("Y", "A"): 20, ("Y", "B"): 20},
    }
    rows = [(o, d, 0, "female", y, float(v)) for y, f in flows.items() for (o, d), v in f.items()]
    rows.append(rows[0])  # an exact repeat counts once
    od = history_frame(spark, rows)
    comp = spark.createDataFrame(
        [("A", 0, "female", 2021, "internal_in", 100.0), ("A", 0, "female", 2021, "internal_out", 130.0),
         ("A", 0, "female", 2021, "internal_net", -30.0), ("B", 0, "female", 2021, "internal_in", 90.0),
         ("B", 0, "female", 2021, "internal_out", 90.0), ("B", 0, "female", 2021, "internal_net", 0.0)],
        "zone string, age int, sex string, year int, component string, value double")
    return comp, od
