import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from pipecleaner.session import build_session

TABLES = (
    "abilities", "unit_abilities", "pages", "documents", "part", "lineitem",
    "export_lines", "export_schemas", "sync_manifests",
)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="pipecleaner-tests-")},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def as_rows(df_pandas, columns):
    """Rows as sorted tuples, arrays as tuples, for order-free comparison."""
    def norm(v):
        if v is None:
            return None
        if hasattr(v, "__len__") and not isinstance(v, str):
            return tuple(sorted(norm(x) for x in v))
        return v
    rows = [tuple(norm(r[c]) for c in columns) for r in df_pandas.to_dict("records")]
    return sorted(rows, key=repr)
