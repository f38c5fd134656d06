import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from eventlens.session import build_session
    session = build_session("local[4]", shuffle_partitions=4, app_name="eventlens-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def duck(tables_dir):
    import duckdb
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con


def frames_equal(left, right, rtol=1e-7, atol=1e-9):
    """Compare two pandas frames as multisets of rows, floats with tolerance."""
    import numpy as np
    cols = list(right.columns)
    left = left[cols]
    assert len(left) == len(right), (len(left), len(right))

    def norm(df):
        df = df.copy()
        for c in df.columns:
            if df[c].dtype.kind == "f":
                df[c] = df[c].round(9)
        return df.sort_values(cols, na_position="first").reset_index(drop=True)

    a, b = norm(left), norm(right)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiub" and y.dtype.kind in "fiub":
            assert np.allclose(x.astype(float), y.astype(float), rtol=rtol, atol=atol, equal_nan=True), c
        else:
            assert (x.astype(str).values == y.astype(str).values).all(), c
