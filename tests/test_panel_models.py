"""Studies over market panels against NumPy fits of the same rows. The rows that tests build are made up."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from eventlens.functions import KNOWN_INDICATORS
from eventlens.functions.distributions import f_upper
from eventlens.plans import macro, market_model, panel_models, ticks

FEATURES = ["a", "b", "c"]


def left_over(rows, names, target="y"):
    """Sum of squared residuals and rank of a fit with a constant."""
    design = np.column_stack([np.ones(len(rows)), rows[names]])
    # a column that does not vary adds nothing to the constant
    design[:, [k for k in range(1, design.shape[1]) if np.ptp(design[:, k]) < 1e-9]] = 0
    slopes, _, rank, _ = np.linalg.lstsq(design, rows[target], rcond=1e-10)
    return float(((rows[target] - design @ slopes) ** 2).sum()), int(rank)


@pytest.fixture(scope="module")
def months():
    random = np.random.default_rng(5)
    rows = pd.DataFrame(random.normal(size=(300, 4)), columns=["y", *FEATURES])
    rows["unit"], rows["month"] = np.repeat(np.arange(6), 50), np.tile(np.arange(50), 6)
    rows["flag"] = (rows["month"] >= 35).astype(int)
    rows["y"] += rows["a"] * np.where(rows["flag"], 2, 1) + rows["unit"] * 100 + random.normal(size=50)[rows["month"]]
    return rows


@pytest.mark.parametrize("dependent", [False, True])
def test_pooled_fit_clusters_errors(spark, months, dependent):
    rows = months.assign(c=months["a"] * 2 - months["b"] + months["unit"]) if dependent else months
    centred = rows[["y", *FEATURES]] - rows.groupby("unit")[["y", *FEATURES]].transform("mean")
    design = centred[FEATURES].to_numpy()
    inverse = np.linalg.pinv(design.T @ design, rcond=1e-10)
    slopes = inverse @ design.T @ centred["y"].to_numpy()
    scores = pd.DataFrame(design * (centred["y"].to_numpy() - design @ slopes)[:, None]).groupby(rows["month"]).sum().to_numpy()
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse) * 50 / 49)
    shifted = rows.assign(y=rows["y"] + 7 * (rows["unit"] == 2))
    for table in rows, shifted:
        found = panel_models.pooled_fit(spark.createDataFrame(table), "y", FEATURES, "unit", "month").toPandas()
        assert list(found["term"]) == FEATURES and list(found["position"]) == [1, 2, 3]
        np.testing.assert_allclose(found["coef"], slopes, rtol=1e-8)
        np.testing.assert_allclose(found["std_err"], errors, rtol=1e-8)
        np.testing.assert_allclose(found["ci_high"] - found["coef"], 1.959964 * errors, rtol=1e-6)
        np.testing.assert_allclose(found["p_value"], [math.erfc(abs(z) / 2 ** 0.5) for z in slopes / errors], rtol=1e-6, atol=1e-15)


def test_pooled_fit_of_few_clusters_and_of_none(spark, months):
    few = panel_models.pooled_fit(spark.createDataFrame(months[months["month"] < 3]), "y", FEATURES, "unit", "month").toPandas()
    assert few["coef"].notna().all() and few.iloc[:, 3:].isna().all(axis=None)
    assert panel_models.pooled_fit(spark.createDataFrame(months).limit(0), "y", FEATURES, "unit", "month").isEmpty()


def check_break(found, rows, names, target, flag, key):
    for group, part in rows.groupby(key):
        row = found.pop(group)
        inside, outside = part[part[flag] == 1], part[part[flag] == 0]
        (s1, r1), (s0, r0) = (left_over(p, names, target) if len(p) else (0.0, 0) for p in (inside, outside))
        s, r = left_over(part, names, target)
        above, below = r1 + r0 - r, len(part) - r1 - r0
        assert (row.n_event, row.n_other, row.df_num, row.df_den) == (len(inside), len(outside), above, below)
        if above < 1 or below < 1:
            assert row.f_stat is None and row.p_value is None
        else:
            f = ((s - s1 - s0) / above) / ((s1 + s0) / below)
            assert row.f_stat == pytest.approx(f, rel=1e-7) and row.p_value == pytest.approx(f_upper(f, above, below), rel=1e-6)
    assert not found


def test_break_test(spark, months):
    rows = months.copy()
    # one group without a second period, one with a feature that is constant in one period, one with few rows
    rows.loc[rows["unit"] == 1, "flag"] = 0
    rows.loc[(rows["unit"] == 2) & (rows["flag"] == 1), "b"] = 4.0
    rows = rows[(rows["unit"] != 3) | (rows["month"].between(33, 37))]
    found = panel_models.break_test(spark.createDataFrame(rows), "y", FEATURES, "flag", ["unit"]).collect()
    check_break({r.unit: r for r in found}, rows, FEATURES, "y", "flag", "unit")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lag_search(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    returns = ticks.monthly_index_returns(spark, folder).toPandas().set_index(["instrument_id", "period"])["ret"].to_dict()
    changes = macro.macro_lag2_changes(spark, folder).toPandas().set_index(["market_id", "indicator", "period"])["change"].to_dict()

    def earlier(day, lag):
        months = day.year * 12 + day.month - 1 - lag
        return date(months // 12, months % 12 + 1, 1)

    found = panel_models.lag_search(spark, folder).toPandas()
    markets = set()
    for market in range(1, 41):
        rows = [[ret, returns.get((41, day)), *(changes.get((market, name, earlier(day, lag))) for lag in range(7) for name in KNOWN_INDICATORS)]
                for (instrument, day), ret in returns.items() if instrument == market]
        rows = pd.DataFrame(rows, dtype=float).dropna()
        if len(rows) <= 6:
            continue
        markets.add(market)
        mine = found[found["market_id"] == market].sort_values("lag").reset_index(drop=True)
        fits = [left_over(rows, [1, *range(2 + 4 * lag, 6 + 4 * lag)], 0) for lag in range(7)]
        n, total = len(rows), rows[0].var(ddof=0) * len(rows)
        aic = [n * (math.log(2 * math.pi * left / n) + 1) + 2 * rank for left, rank in fits]
        assert (mine["n"] == n).all() and list(mine["lag"]) == list(range(7))
        np.testing.assert_allclose(mine["r2"], [1 - left / total for left, _ in fits], rtol=1e-7, atol=1e-9)
        np.testing.assert_allclose(mine["aic"], aic, rtol=1e-7)
        assert list(mine["best"]) == [lag == int(np.argmin(aic)) for lag in range(7)]
    assert markets and set(found["market_id"]) == markets


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_event_abnormal_returns(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = market_model.market_model_rows(spark, folder).toPandas()
    found = market_model.event_abnormal_returns(spark, folder).toPandas().set_index("instrument_id")
    checked = set()
    for instrument, part in rows.groupby("instrument_id"):
        before = part[part["trade_date"] < date(2020, 3, 1)]
        event = part[part["trade_date"].between(date(2020, 3, 1), date(2021, 12, 31))]
        if len(before) < 3 or event.empty or before["bench_ret"].nunique() < 2:
            continue
        checked.add(instrument)
        design = np.column_stack([np.ones(len(before)), before["bench_ret"]])
        inverse = np.linalg.inv(design.T @ design)
        alpha, beta = inverse @ design.T @ before["ret"]
        left = ((before["ret"] - design @ [alpha, beta]) ** 2).sum()
        over = np.array([len(event), event["bench_ret"].sum()])
        error = math.sqrt(left / (len(before) - 2) * (len(event) + over @ inverse @ over))
        abnormal = (event["ret"] - alpha - beta * event["bench_ret"]).sum()
        row = found.loc[instrument]
        assert (row["n_before"], row["n_event"]) == (len(before), len(event))
        np.testing.assert_allclose(row[["alpha", "beta", "abnormal_return", "std_err", "t"]].astype(float),
                                   [alpha, beta, abnormal, error, abnormal / error], rtol=1e-6, atol=1e-10)
        assert 0 <= row["p_value"] <= 1
    assert checked == set(found.index) and checked
