"""Shared fixtures: one local Spark session and the table folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1
(and, beside them, ``odd``: a small copy with nulls and repeated rows).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))
sys.path.insert(0, HERE)

from docingest.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docingest-test-"))
    yield session
    session.stop()
