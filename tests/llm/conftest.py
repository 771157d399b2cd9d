import os
from pathlib import Path

import pytest

# Python workers import the package from the same place as the tests
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, source string, n_words string, id int"


@pytest.fixture
def documents(spark):
    """A table of (doc_id, text) rows with two more columns whose names operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 7 else None, "x", 1) for i, t in rows], SCHEMA)
