"""Workbook ingestion, validation and per-file model runs on small cell
tables built here.  The workbooks are made up for the tests."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from eventlens.plans import workbook_models as wm

LAG2 = ["retail_sales_change_lag2", "repo_rate_change_lag2", "unemployment_change_lag2",
        "pmi_change_lag2", "benchmark_return"]
EVENT_EXTRA = ["Monthly Average ", "New Confirmed Cases", "New Confirmed Deaths"]


def serial(day: dt.date) -> str:
    return str((day - dt.date(1899, 12, 30)).days)


def sheet_cells(file_id, name, headers, rows, text_numbers=False, iso_dates=False):
    """Cell rows of a one-sheet workbook: row 0 headers, then data rows."""
    out = []
    for c, h in enumerate(headers):
        out.append((file_id, name, "Sheet1", 0, 0, c, "s", h, None))
    for r, values in enumerate(rows, start=1):
        for c, v in enumerate(values):
            if v is None:
                continue
            if isinstance(v, dt.date):
                if iso_dates:
                    out.append((file_id, name, "Sheet1", 0, r, c, "s", v.isoformat(), None))
                else:
                    out.append((file_id, name, "Sheet1", 0, r, c, "n", serial(v), "date"))
            elif isinstance(v, str):
                out.append((file_id, name, "Sheet1", 0, r, c, "s", v, None))
            else:
                out.append((file_id, name, "Sheet1", 0, r, c, "s" if text_numbers else "n", repr(float(v)), None))
    return out


def months(n, start=dt.date(2015, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def lag2_panel(seed, n=60):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 5))
    y = 0.01 + X @ np.array([0.5, -0.2, 0.1, 0.05, 0.9]) + rng.normal(scale=0.3, size=n)
    return months(n), X, y


def event_panel(seed, n=72):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 5))
    avg = 100 + rng.normal(size=n)
    cases = rng.integers(0, 500, n)
    deaths = rng.integers(0, 20, n)
    y = 0.01 + X @ np.array([0.5, -0.2, 0.1, 0.05, 0.9]) + 0.01 * (avg - 100) + rng.normal(scale=0.3, size=n)
    return months(n, dt.date(2016, 1, 1)), X, avg, cases, deaths, y


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, small):
    cells = []
    # 1: lag2 file, features in shuffled sheet order, serial dates
    d, X, y = lag2_panel(1)
    order = [2, 0, 4, 1, 3]
    headers = ["date", "index_return"] + [LAG2[j] for j in order]
    rows = [[d[i], y[i]] + [X[i, j] for j in order] for i in range(len(d))]
    cells += sheet_cells(1, "inbox/panel_lag2_a.xlsx", headers, rows)
    # 2: event file with padded headers, ISO text dates and numbers stored as text
    d, X, avg, cs, ds, y = event_panel(2)
    headers = ["date", " index_return"] + LAG2 + EVENT_EXTRA
    rows = [[d[i], y[i], *X[i], avg[i], float(cs[i]), float(ds[i])] for i in range(len(d))]
    cells += sheet_cells(2, "inbox/panel_event_b.xlsx", headers, rows, text_numbers=True, iso_dates=True)
    # 3: event file with both spellings of the monthly average: repeated header
    cells += sheet_cells(3, "inbox/panel_event_c.xlsx", headers + ["Monthly Average"], [r + [1.0] for r in rows[:5]])
    # 4: lag2 file with junk in data cells
    d, X, y = lag2_panel(4, 20)
    rows = [[d[i], y[i], *X[i]] for i in range(20)]
    rows[3][2] = "n/a"
    rows[5][3] = "#N/A"
    rows[7][4] = None
    cells += sheet_cells(4, "inbox/panel_lag2_d.xlsx", ["date", "index_return"] + LAG2, rows)
    # 5: lag2 file lacking a feature column
    cells += sheet_cells(5, "inbox/panel_lag2_e.xlsx", ["date", "index_return"] + LAG2[:4],
                         [r[:6] for r in rows])
    # 6: a re-upload of file 1 under a new id
    cells += [(6,) + c[1:] for c in cells if c[0] == 1]
    schema = ("file_id long, file_name string, sheet_name string, sheet_index int, row_index int, "
              "col_index int, cell_type string, value string, style string")
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(cells, schema).write.parquet(f"{out}/sheet_cells.parquet")
    spark.read.parquet(f"{small}/model_specs.parquet").write.parquet(f"{out}/model_specs.parquet")
    return out


def test_validation_reasons(spark, tables):
    v = {r.file_id: r for r in wm.workbook_validation(spark, tables).collect()}
    assert {k: v[k].status for k in v} == {1: "accepted", 2: "accepted", 3: "rejected", 4: "rejected",
                                           5: "rejected", 6: "accepted"}
    assert v[3].reason == "duplicate_header" and v[4].reason == "bad_values" and v[5].reason == "missing_column"
    assert v[4].n_bad_cells == 3 and v[4].n_rows == 20 and v[2].kind == "event"


def test_ingest_types_and_rejection(spark, tables):
    rows = wm.ingest_workbooks(spark, tables).toPandas()
    assert set(rows.file_id) == {1, 2, 4, 5, 6}
    two = rows[rows.file_id == 2].sort_values("source_row")
    assert two.date.iloc[0] == dt.date(2016, 1, 1) and two.monthly_average.notna().all()
    one = rows[rows.file_id == 1].sort_values("source_row")
    assert one.date.iloc[1] == dt.date(2015, 2, 1)
    four = rows[rows.file_id == 4].sort_values("source_row")
    assert math.isnan(four.retail_sales_change_lag2.iloc[3]) and math.isnan(four.repo_rate_change_lag2.iloc[5])
    assert math.isnan(four.unemployment_change_lag2.iloc[7]) and four.new_confirmed_cases.isna().all()


def test_features_by_exclusion_in_sheet_order(spark, tables):
    got = {(r.file_id, r.position): r.feature for r in wm.features_by_exclusion(spark, tables).collect()}
    assert [got[(1, p)] for p in range(1, 6)] == [LAG2[j] for j in [2, 0, 4, 1, 3]]
    assert not any(f == 3 for f, _ in got)


def test_reuploads(spark, tables):
    rows = wm.workbook_reuploads(spark, tables).collect()
    assert [(r.file_name, r.n_files, r.first_file_id, r.same_content) for r in rows] == [
        ("inbox/panel_lag2_a.xlsx", 2, 1, True)]


def _ols(X, y):
    X = np.column_stack([np.ones(len(y)), X])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    e = y - X @ beta
    return X, beta, e


def test_baseline_model_matches_numpy(spark, tables):
    d, X, y = lag2_panel(1)
    n_train = 60 - math.ceil(0.2 * 60)
    Xd, beta, e = _ols(X[:n_train], y[:n_train])
    cov = np.linalg.inv(Xd.T @ Xd) * (e @ e) / (n_train - 6)
    got = wm.baseline_model(spark, tables).where("file_id = 1").toPandas()
    by_term = got.set_index("term")
    for j, name in enumerate(["const"] + LAG2):
        assert by_term.loc[name, "coef"] == pytest.approx(beta[j], rel=1e-9, abs=1e-12)
        assert by_term.loc[name, "std_err"] == pytest.approx(math.sqrt(cov[j, j]), rel=1e-9)
    # positions follow the sheet: retail sales is the second feature column
    assert by_term.loc["retail_sales_change_lag2", "position"] == 2


def test_event_dummy_model_with_flag_constant_in_train(spark, tables):
    got = wm.event_dummy_model(spark, tables).where("file_id = 1").toPandas().set_index("term")
    # the training months end before the event window, so the flag is all zero
    assert got.loc["COVID", "coef"] == 0.0
    assert got.loc["COVID", "t"] is None or np.isnan(got.loc["COVID", "t"])


def test_event_dummy_robust_matches_numpy(spark, tables):
    d, X, avg, cs, ds, y = event_panel(2)
    flag = np.array([1.0 if dt.date(2020, 3, 1) <= x <= dt.date(2021, 12, 31) else 0.0 for x in d])
    Xd, beta, e = _ols(np.column_stack([X, flag]), y)
    B = np.linalg.inv(Xd.T @ Xd)
    h = np.einsum("ij,jk,ik->i", Xd, B, Xd)
    cov = B @ (Xd.T * (e ** 2 / (1 - h) ** 2)) @ Xd @ B
    got = wm.event_dummy_robust(spark, tables).where("file_id = 2").toPandas().sort_values("position")
    assert np.allclose(got.coef, beta, rtol=1e-9)
    assert np.allclose(got.std_err, np.sqrt(np.diag(cov)), rtol=1e-8)
    # leave-one-out deltas reproduce the HC3 covariance
    loo = wm.leave_one_out_refits(spark, tables).where("file_id = 2").toPandas()
    D = loo.pivot(index="source_row", columns="position", values="delta").values
    assert np.allclose(D.T @ D, cov, rtol=1e-6, atol=1e-12)


def test_spec_runner_equals_single_jobs(spark, tables):
    runner = wm.model_spec_runner(spark, tables).toPandas()
    single = wm.event_dummy_robust(spark, tables).toPandas()
    part = runner[runner.spec_id == 4].sort_values(["file_id", "position"])
    single = single.sort_values(["file_id", "position"])
    assert np.allclose(part.coef.values, single.coef.values) and (part.distribution == "normal").all()


def test_walk_forward_matches_numpy(spark, tables):
    d, X, y = lag2_panel(1)
    got = wm.walk_forward_validation(spark, tables).where("file_id = 1").toPandas().sort_values("source_row")
    k = 5
    want = []
    for t in range(k + 2, 60):
        _, beta, _ = _ols(X[:t], y[:t])
        want.append(beta[0] + X[t] @ beta[1:])
    assert list(got.origin_rows) == list(range(k + 2, 60))
    assert np.allclose(got.predicted.values, np.array(want), rtol=1e-7, atol=1e-10)


def test_holdout_scores(spark, tables):
    got = {(r.file_id, r.split): r for r in wm.holdout_validation(spark, tables).collect()}
    d, X, y = lag2_panel(1)
    Xd, beta, e = _ols(X[:48], y[:48])
    pred = np.column_stack([np.ones(12), X[48:]]) @ beta
    r2 = 1 - np.sum((y[48:] - pred) ** 2) / np.sum((y[48:] - y[48:].mean()) ** 2)
    assert got[(1, "test")].r2 == pytest.approx(r2, rel=1e-9) and got[(1, "train")].n_rows == 48


def test_fit_statistics_match_numpy(spark, tables):
    d, X, avg, cs, ds, y = event_panel(2)
    flag = np.array([1.0 if dt.date(2020, 3, 1) <= x <= dt.date(2021, 12, 31) else 0.0 for x in d])
    Xd, beta, e = _ols(np.column_stack([X, flag]), y)
    n, r = Xd.shape
    ssr, sst = e @ e, ((y - y.mean()) ** 2).sum()
    r2 = 1 - ssr / sst
    llf = -n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
    B = np.linalg.inv(Xd.T @ Xd)
    h = np.einsum("ij,jk,ik->i", Xd, B, Xd)
    cov = B @ (Xd.T * (e ** 2 / (1 - h) ** 2)) @ Xd @ B
    wald = beta[1:] @ np.linalg.solve(cov[1:, 1:], beta[1:]) / (r - 1)
    got = wm.workbook_fit_statistics(spark, tables).where("spec_id = 4 AND file_id = 2").toPandas()
    assert len(got) == 1
    row = got.iloc[0]
    assert row.n == n and row.df_model == r - 1 and row.df_resid == n - r
    assert row.r2 == pytest.approx(r2, rel=1e-9)
    assert row.adj_r2 == pytest.approx(1 - (1 - r2) * (n - 1) / (n - r), rel=1e-9)
    assert row.log_likelihood == pytest.approx(llf, rel=1e-9)
    assert row.aic == pytest.approx(-2 * llf + 2 * r, rel=1e-9)
    assert row.bic == pytest.approx(-2 * llf + r * math.log(n), rel=1e-9)
    assert row.f_stat == pytest.approx(wald, rel=1e-7)
    assert row.covariance == "hc3"


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """A workbook with a sixth feature, one with a count beyond 32 bits, and two that are rejected."""
    days, X, y = lag2_panel(9)
    extra = np.random.default_rng(3).normal(size=len(y))
    rows = [[d, float(t), *map(float, x), float(e)] for d, t, x, e in zip(days, y, X, extra)]
    cells = sheet_cells(1, "panel_lag2_wide.xlsx", ["date", "index_return", *LAG2, "oil_change"], rows)
    days, X, y = lag2_panel(10)
    rows = [[d, float(t), *map(float, x)] for d, t, x in zip(days, y, X)]
    cells += sheet_cells(2, "panel_lag2.xlsx", ["date", "index_return", *LAG2], rows)
    event = [[dt.date(2020, 5, 1), 0.1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 3e9, 7.0]]
    cells += sheet_cells(3, "panel_event.xlsx", ["date", "index_return", *LAG2, *EVENT_EXTRA], event)
    cells += sheet_cells(4, "panel_event_twice.xlsx", ["date", "date", "index_return"], [[dt.date(2020, 5, 1), dt.date(2020, 5, 1), "n/a"]])
    folder = tmp_path_factory.mktemp("odd_workbooks")
    spark.createDataFrame(cells, "file_id long, file_name string, sheet_name string, sheet_index int, row_index int, "
                                 "col_index int, cell_type string, value string, style string").write.parquet(f"{folder}/sheet_cells.parquet")
    return str(folder)


def test_every_column_of_the_sheet_is_fitted(spark, odd_tables):
    features = {(r.file_id, r.n_features) for r in wm.holdout_validation(spark, odd_tables).collect()}
    assert features == {(1, 6), (2, 5)}
    coefs = wm.baseline_model(spark, odd_tables).where("file_id = 1").orderBy("position").toPandas()
    assert list(coefs.term) == ["const", *LAG2, "oil_change"]
    days, X, y = lag2_panel(9)
    extra = np.random.default_rng(3).normal(size=len(y))
    n = len(y) - math.ceil(0.2 * len(y))
    design = np.column_stack([np.ones(n), X[:n], extra[:n]])
    assert np.allclose(coefs.coef, np.linalg.lstsq(design, y[:n], rcond=None)[0])
    flagged = wm.event_dummy_model(spark, odd_tables).where("file_id = 1 and term = 'COVID'").first()
    assert flagged.position == 7


def test_large_counts_load_and_bad_cells_count_missing_columns(spark, odd_tables):
    assert [r.new_confirmed_cases for r in wm.event_subsample(spark, odd_tables).where("file_id = 3").collect()] == [3_000_000_000]
    found = {r.file_id: (r.n_bad_cells, r.reason) for r in wm.workbook_validation(spark, odd_tables).collect()}
    assert found == {1: (0, None), 2: (0, None), 3: (0, None), 4: (9, "duplicate_header")}
