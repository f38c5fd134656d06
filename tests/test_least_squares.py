import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators.least_squares import fit

X = list(range(1, 11))
Y = [2, 4, 5, 4, 5, 7, 8, 12, 9, 14]


@pytest.fixture(scope="module")
def ten(spark):
    return spark.createDataFrame([(float(a), float(b)) for a, b in zip(X, Y)], "x double, y double")


def _coefs(f):
    return [(c.term, c.coef, c.std_err) for c in f.summary.collect()[0].coefficients]


def test_ten_row_classical(ten):
    s = fit(ten, "y", ["x"], covariance="classical", carry=["x"])
    row = s.summary.collect()[0]
    (t0, b0, e0), (t1, b1, e1) = _coefs(s)
    assert (t0, t1) == ("const", "x")
    assert b0 == pytest.approx(3 / 5) and b1 == pytest.approx(64 / 55)
    assert e0 == pytest.approx(1.032942, abs=1e-6) and e1 == pytest.approx(0.166474, abs=1e-6)
    assert row.ssr == pytest.approx(1006 / 55)
    assert row.r2 == pytest.approx(0.859301, abs=1e-6) and row.adj_r2 == pytest.approx(0.841713, abs=1e-6)
    assert row.f_stat == pytest.approx(48.858847, abs=1e-6)
    assert row.log_likelihood == pytest.approx(-17.208481, abs=1e-6)
    assert row.aic == pytest.approx(38.416961, abs=1e-6) and row.bic == pytest.approx(39.022132, abs=1e-6)
    assert row.skewness == pytest.approx(0.092289, abs=1e-6) and row.kurtosis == pytest.approx(1.679875, abs=1e-6)
    assert row.jarque_bera == pytest.approx(0.740333, abs=1e-6) and row.jb_p_value == pytest.approx(0.690619, abs=1e-6)
    assert row.omnibus == pytest.approx(1.485857, abs=1e-6) and row.omnibus_p_value == pytest.approx(0.475719, abs=1e-6)
    assert row.condition_number == pytest.approx(13.679030, abs=1e-6)
    dw = s.durbin_watson(["x"]).collect()[0]
    assert dw.dw == pytest.approx(2.529080, abs=1e-6)


def test_ten_row_hc3(ten):
    s = fit(ten, "y", ["x"], covariance="hc3")
    (_, _, e0), (_, _, e1) = _coefs(s)
    assert e0 == pytest.approx(0.957583, abs=1e-6) and e1 == pytest.approx(0.217725, abs=1e-6)
    assert s.summary.collect()[0].wald_f == pytest.approx(28.563927, abs=1e-6)
    lev = s.residual_rows().orderBy("actual").collect()
    assert sum(r.leverage for r in lev) == pytest.approx(2.0)


@pytest.mark.parametrize("name,expr,intercept,expected,rank", [
    ("zero", lambda: F.lit(0.0), "add", [0.6, 1.163636, 0.0], 2),
    ("double", lambda: F.col("x") * 2, "add", [0.6, 0.232727, 0.465455], 2),
    ("shifted", lambda: F.col("x") + 1, "add", [0.012121, 0.575758, 0.587879], 2),
])
def test_rank_deficient_minimum_norm(ten, name, expr, intercept, expected, rank):
    s = fit(ten.withColumn("z", expr()), "y", ["x", "z"], intercept=intercept)
    row = s.summary.collect()[0]
    assert [c.coef for c in row.coefficients] == pytest.approx(expected, abs=1e-6)
    assert row.rank == rank and row.warning == "rank_deficient"


def test_constant_feature_plays_intercept(ten):
    s = fit(ten.withColumn("two", F.lit(2.0)), "y", ["x", "two"], intercept="auto")
    coefs = {c.term: c.coef for c in s.summary.collect()[0].coefficients}
    assert "const" not in coefs and coefs["two"] == pytest.approx(0.3)


def test_large_offset_is_exact(ten):
    s = fit(ten.withColumn("x", F.col("x") + 1e9), "y", ["x"])
    slope = s.summary.collect()[0].coefficients[1].coef
    assert slope == pytest.approx(64 / 55, abs=1e-6)


def test_leverage_one_nulls_hc3(spark):
    # the flag marks a single row, whose leverage is then exactly one
    rows = [(float(i), float(i % 3), 1.0 if i == 4 else 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "y double, x double, flag double")
    row = fit(df, "y", ["x", "flag"], covariance="hc3").summary.collect()[0]
    assert row.n_leverage_one == 1 and row.warning == "leverage_one"
    assert all(c.std_err is None for c in row.coefficients)


def test_invalid_values_drop_the_group(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, None), (1, 3.0, 5.0), (2, 1.0, 1.0), (2, 2.0, 3.0),
                                (2, 4.0, 2.0)], "g int, x double, y double")
    groups = {r.g for r in fit(df, "y", ["x"], keys=["g"]).summary.collect()}
    assert groups == {2}


def test_grouped_fit_matches_numpy_and_partitioning(spark):
    rng = np.random.default_rng(7)
    n = 600
    pdf = pd.DataFrame({"g": rng.integers(0, 4, n), "x1": rng.normal(size=n), "x2": rng.normal(size=n)})
    pdf["y"] = 1 + 2 * pdf.x1 - pdf.x2 + rng.standard_t(3, size=n) * (1 + pdf.x1.abs())
    df = spark.createDataFrame(pdf)
    a = fit(df, "y", ["x1", "x2"], keys=["g"], covariance="hc3").coefficients().toPandas()
    b = fit(df.repartition(7), "y", ["x1", "x2"], keys=["g"], covariance="hc3").coefficients().toPandas()
    a = a.sort_values(["g", "position"]).reset_index(drop=True)
    b = b.sort_values(["g", "position"]).reset_index(drop=True)
    assert np.allclose(a.std_err, b.std_err, rtol=1e-9)
    for g, part in pdf.groupby("g"):
        X = np.column_stack([np.ones(len(part)), part.x1, part.x2])
        y = part.y.values
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        e = y - X @ beta
        B = np.linalg.inv(X.T @ X)
        h = np.einsum("ij,jk,ik->i", X, B, X)
        cov = B @ (X.T * (e ** 2 / (1 - h) ** 2)) @ X @ B
        got = a[a.g == g]
        assert np.allclose(got.coef, beta, rtol=1e-9)
        assert np.allclose(got.std_err, np.sqrt(np.diag(cov)), rtol=1e-8)
