"""Per-instrument and rolling market-model fits against NumPy brute force."""

import numpy as np
import pandas as pd
import pytest

from eventlens.plans import market_model as mm


@pytest.fixture(scope="module")
def rows(spark, small):
    return mm.market_model_rows(spark, small).toPandas()


def test_instrument_beta(spark, small, rows):
    got = mm.instrument_beta(spark, small).toPandas().set_index("instrument_id")
    for inst, part in rows.groupby("instrument_id"):
        if len(part) < 3:
            assert inst not in got.index
            continue
        X = np.column_stack([np.ones(len(part)), part.bench_ret])
        y = part.ret.values
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        e = y - X @ beta
        cov = np.linalg.inv(X.T @ X) * (e @ e) / (len(y) - 2)
        row = got.loc[inst]
        assert row.alpha == pytest.approx(beta[0], rel=1e-8, abs=1e-12)
        assert row.beta == pytest.approx(beta[1], rel=1e-8)
        assert row.beta_se == pytest.approx(np.sqrt(cov[1, 1]), rel=1e-7)


def test_rolling_beta(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = mm.rolling_beta(spark, tables).toPandas()
    rows = mm.market_model_rows(spark, tables).toPandas()
    rows["m"] = pd.to_datetime(rows.trade_date).dt.year * 12 + pd.to_datetime(rows.trade_date).dt.month
    checked = 0
    for (inst, m), _ in rows.groupby(["instrument_id", "m"]):
        part = rows[(rows.instrument_id == inst) & (rows.m > m - 12) & (rows.m <= m)]
        match = got[(got.instrument_id == inst) & (pd.to_datetime(got.period).dt.year * 12
                                                    + pd.to_datetime(got.period).dt.month == m)]
        if len(part) < 60:
            assert match.empty
            continue
        x, y = part.bench_ret.values, part.ret.values
        b = np.polyfit(x, y, 1)
        r2 = 1 - np.sum((y - np.polyval(b, x)) ** 2) / np.sum((y - y.mean()) ** 2)
        row = match.iloc[0]
        assert row.n_days == len(part)
        assert row.beta == pytest.approx(b[0], rel=1e-7) and row.alpha == pytest.approx(b[1], rel=1e-6, abs=1e-10)
        assert row.r2 == pytest.approx(r2, rel=1e-7)
        checked += 1
    assert checked > 0


def test_holdout_fit_residual_laws(spark, small):
    pred = mm.predict_residuals(spark, small).toPandas()
    rows = mm.market_model_rows(spark, small).toPandas()
    train = pred[pred.split == "train"].merge(rows, on=["instrument_id", "trade_date"])
    assert abs(train.residual.sum()) < 1e-9
    assert abs((train.residual * train.bench_ret).sum()) < 1e-9
    n = len(pred)
    assert (pred.split == "test").sum() == int(np.ceil(0.2 * n))
    last_train = pred[pred.split == "train"].sort_values(["trade_date", "instrument_id"]).iloc[-1]
    first_test = pred[pred.split == "test"].sort_values(["trade_date", "instrument_id"]).iloc[0]
    assert (last_train.trade_date, last_train.instrument_id) < (first_test.trade_date, first_test.instrument_id)
