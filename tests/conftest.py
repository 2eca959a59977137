import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from flowsight.runtime import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowsight-test-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{data_root()}/odd"


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in ("packets", "flow_features", "capture_files", "capture_csv_lines"):
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from '{p}'")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except Exception:
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and hasattr(v, "replace") and not isinstance(v, str):
        try:
            return v.replace(tzinfo=None)
        except TypeError:
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return [(0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, str(v)) for v in row]


def rows_of(pdf: pd.DataFrame):
    return sorted([tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)], key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-6):
    assert list(actual.columns) == list(expected.columns)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for ra, re in zip(a, e):
        for x, y in zip(ra, re):
            if x is None or y is None:
                assert x is None and y is None, (ra, re)
            elif isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re)
            else:
                assert x == y, (ra, re)
