"""Effects, forecasts and reactions against NumPy fits over rows that are put together one by one."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from eventlens.functions.distributions import t_quantile_975
from eventlens.plans import market_model, market_news, ticks, workbook_studies


def robust_fit(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    inverse = np.linalg.pinv(design.T @ design, rcond=1e-13, hermitian=True)
    slopes, hat = inverse @ design.T @ y, np.einsum("ij,jk,ik->i", design, inverse, design)
    if (hat > 1 - 1e-10).any() or len(y) <= design.shape[1]:
        return slopes, None
    weight = ((y - design @ slopes) / (1 - hat)) ** 2
    return slopes, np.sqrt(np.diag(inverse @ (design.T * weight) @ design @ inverse))


def test_q_values_of_ties_ends_and_missing_tests(spark):
    p_values = [0.0, 0.01, 0.01, 0.0101, 0.04, 0.5, 0.9999, 1.0, 1.0, None]
    found = market_news.with_q_values(spark.createDataFrame(list(enumerate(p_values)), "k long, p_value double")).collect()
    known = [p for p in p_values if p is not None]
    for row in found:
        p = p_values[row.k]
        assert row.q_value == (None if p is None else pytest.approx(min(q * 9 / sum(o <= q for o in known) for q in known if q >= p)))
    assert len(found) == 10


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reaction_to_cases_as_reported(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    areas = spark.read.parquet(f"{folder}/areas.parquet").toPandas().set_index("area_id")["market_id"]
    reports = spark.read.parquet(f"{folder}/case_reports.parquet").toPandas()
    reports = reports[reports["area_id"].isin(areas.index)].sort_values(["reported_at", "report_id"])
    reports["market"] = reports["area_id"].map(areas)
    previous = ticks.daily_returns(spark, folder).toPandas().set_index(["instrument_id", "trade_date"])["prev_date"].to_dict()
    rows = market_model.market_model_rows(spark, folder).where("event = 1").toPandas()
    found = market_news.case_news_reaction(spark, folder).toPandas().sort_values("position").groupby("market_id")
    markets = sorted(set(reports["market"]) & set(range(1, 41)) & set(rows["instrument_id"]))
    assert set(found.groups) <= set(markets)
    for market in markets[:4]:
        own, seen = reports[reports["market"] == market], {}

        def totals(day):
            if day not in seen:
                known = own[own["reported_at"] < pd.Timestamp(day) + pd.Timedelta(days=1)]
                latest = known.drop_duplicates(["area_id", "report_date"], keep="last")
                seen[day] = latest["new_cases"].fillna(0).sum(), latest["new_deaths"].fillna(0).sum()
            return seen[day]

        data = []
        for r in rows[rows["instrument_id"] == market].itertuples():
            now, before = totals(r.trade_date), totals(previous[market, r.trade_date])
            if min(*now, *before) > -1:
                data.append([r.ret, r.bench_ret, *(math.log1p(a) - math.log1p(b) for a, b in zip(now, before))])
        if not data:
            assert market not in found.groups
            continue
        data, table = np.array(data), found.get_group(market)
        slopes, errors = robust_fit(data[:, 1:], data[:, 0])
        assert list(table["term"]) == ["const", "bench_ret", "case_growth", "death_growth"]
        np.testing.assert_allclose(table["coef"], slopes, rtol=1e-5, atol=1e-9)
        if errors is None:
            assert table["std_err"].isna().all()
        else:
            np.testing.assert_allclose(table["std_err"], errors, rtol=1e-5, atol=1e-10)


def test_best_subsets():
    random = np.random.default_rng(3)
    x = random.normal(size=(40, 4))
    x[:, 3] = x[:, 1]
    rows = np.column_stack([x[:, 1] * 2 + x[:, 0] + random.normal(size=40) / 5, x])
    found = workbook_studies.best_subsets(rows, list("abcd"))
    total = ((rows[:, 0] - rows[:, 0].mean()) ** 2).sum()
    for size, features, n, r2, aic, bic, _ in found:
        left = {at: ((rows[:, 0] - (d := np.column_stack([np.ones(40), x[:, at]])) @ np.linalg.lstsq(d, rows[:, 0], rcond=1e-10)[0]) ** 2).sum()
                for at in combinations(range(4), size)}
        assert r2 == pytest.approx(1 - min(left.values()) / total) and n == 40
        assert left[tuple("abcd".index(f) for f in features)] == pytest.approx(min(left.values()))
    assert [f[1] for f in found] == [[], ["b"], ["a", "b"], ["a", "b", "c"], list("abcd")]
    assert [f[6] for f in found].index(True) == 2 and sum(f[6] for f in found) == 1
    exact = workbook_studies.best_subsets(np.column_stack([x[:, 2], x]), list("abcd"))
    assert [f[5] is None for f in exact] == [False, True, True, True, True] and exact[1][6]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_subsets_of_every_workbook(spark, data_dir, tables):
    found = workbook_studies.feature_subset_search(spark, f"{data_dir}/{tables}").toPandas()
    for _, table in found.groupby("file_id"):
        table = table.sort_values("size")
        assert list(table["size"]) == list(range(10)) == [len(f) for f in table["features"]]
        assert (np.diff(table["r2"]) > -1e-9).all() and table["best"].sum() == 1
