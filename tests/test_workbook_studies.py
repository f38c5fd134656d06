"""Models of single worksheets. The workbooks are made up for the tests."""

import numpy as np
import pytest

from eventlens.operators.least_squares import fit
from eventlens.plans import workbook_models, workbook_studies
from test_workbooks import LAG2, event_panel, months, sheet_cells, tables

CELLS = ("file_id long, file_name string, sheet_name string, sheet_index int, row_index int, "
         "col_index int, cell_type string, value string, style string")


@pytest.fixture(scope="module")
def sheets(spark, tmp_path_factory):
    """Workbooks with columns of any name, and how each was made."""
    random = np.random.default_rng(3)
    days, made = months(30), {}

    def sheet(headers, columns):
        return headers, [list(row) for row in zip(*columns)]

    x, y = random.normal(size=(30, 3)), random.normal(size=30)
    note = ["fine"] * 30
    made[1] = sheet(["price of tea", "date", "notes", " index_return ", "Ünits", "7"], [x[:, 0], days, note, y, x[:, 1], x[:, 2]])
    # a constant column takes the role of const
    made[2] = sheet(["date", "index_return", "level", "x"], [days, y, [3.0] * 30, x[:, 0]])
    # no model: a gap in a feature, a repeated header, no target, text columns only, a single row, a row with a note alone
    made[3] = sheet(["date", "index_return", "x"], [days, y, [None, *x[1:, 0]]])
    made[4] = sheet(["date", "index_return", "x", "x "], [days, y, x[:, 0], x[:, 1]])
    made[5] = sheet(["date", "Index_return", "x"], [days, y, x[:, 0]])
    made[6] = sheet(["date", "index_return", "notes"], [days, y, note])
    made[7] = sheet(["date", "index_return", "x"], [days[:1], y[:1], x[:1, 0]])
    made[8] = sheet(["date", "index_return", "x", "notes"], [[*days, None], [*y, None], [*x[:, 0], None], [None] * 30 + ["end"]])
    # a column without a header is no feature
    made[9] = sheet(["date", "index_return", "x", ""], [days, y, x[:, 0], x[:, 1]])
    out = str(tmp_path_factory.mktemp("sheets"))
    cells = [cell for k, (headers, rows) in made.items() for cell in sheet_cells(k, f"any/{k}.xlsx", headers, rows)]
    spark.createDataFrame(cells, CELLS).write.parquet(f"{out}/sheet_cells.parquet")
    return out, x, y


def test_any_workbook_model(spark, sheets):
    folder, x, y = sheets
    found = workbook_studies.any_workbook_model(spark, folder).toPandas().sort_values(["file_id", "position"])
    terms = {k: list(zip(part["position"], part["term"])) for k, part in found.groupby("file_id")}
    assert terms == {1: [(0, "const"), (1, "price of tea"), (2, "Ünits"), (3, "7")], 2: [(1, "level"), (2, "x")], 9: [(0, "const"), (1, "x")]}
    for k, design in (1, np.column_stack([np.ones(30), x])), (2, np.column_stack([np.full(30, 3.0), x[:, 0]])):
        design, target = design[:24], y[:24]
        inverse = np.linalg.inv(design.T @ design)
        slopes = inverse @ design.T @ target
        left = ((target - design @ slopes) ** 2).sum() / (24 - design.shape[1])
        mine = found[found["file_id"] == k]
        np.testing.assert_allclose(mine["coef"], slopes, rtol=1e-9)
        np.testing.assert_allclose(mine["std_err"], np.sqrt(np.diag(inverse) * left), rtol=1e-9)
        np.testing.assert_allclose(mine["t"], mine["coef"] / mine["std_err"], rtol=1e-9)


def test_any_workbook_model_equals_the_baseline_of_known_columns(spark, tables):
    mine, baseline = (job(spark, tables).toPandas().set_index(["file_id", "position"]).sort_index()
                      for job in (workbook_studies.any_workbook_model, workbook_models.baseline_model))
    assert set(baseline.index) <= set(mine.index)
    shared = mine.loc[baseline.index]
    assert (shared["term"] == baseline["term"]).all()
    np.testing.assert_allclose(shared.drop(columns="term"), baseline.drop(columns="term"), rtol=1e-8)


def test_intervals_hold_the_middle_of_all_refits(spark, tables):
    found = workbook_studies.bootstrap_intervals(spark, tables).toPandas().sort_values("position")
    _, x, *_, y = event_panel(2)
    flag = np.array([1.0 if (2020, 3) <= (day.year, day.month) <= (2021, 12) else 0.0 for day in months(72, months(13)[12])])
    design = np.column_stack([np.ones(72), x, flag])
    assert list(found["file_id"].unique()) == [2] and list(found["term"]) == ["const", *LAG2, "COVID_period"]
    np.testing.assert_allclose(found["coef"], np.linalg.lstsq(design, y, rcond=None)[0], rtol=1e-8)
    # refit on rows that are really copied, with draws of its own
    random, refits = np.random.default_rng(99), []
    for _ in range(20_000):
        rows = random.integers(0, 72, 72)
        refits.append(np.linalg.lstsq(design[rows], y[rows], rcond=1e-10)[0])
    below, above = (np.array(refits) < found["ci_low"].to_numpy()).mean(axis=0), (np.array(refits) > found["ci_high"].to_numpy()).mean(axis=0)
    assert (0.015 < below).all() and (below < 0.035).all() and (0.015 < above).all() and (above < 0.035).all()


def test_refits_without_full_rank_have_minimum_norm():
    design, target = np.column_stack([np.ones(4), [0.0, 0, 0, 1]]), np.array([1.0, 2, 3, 4])
    refits = workbook_studies.resampled_coefficients(design, target, 500, seed=1)
    without_last = refits[np.abs(refits[:, 1]) < 1e-9]
    assert refits.shape == (500, 2) and len(without_last) > 50 and (without_last[:, 0] <= 3 + 1e-9).all()


def test_rejected_workbooks_are_listed(spark, tables, tmp_path):
    expected = [(3, "inbox/panel_event_c.xlsx", "duplicate_header")]
    assert [tuple(r) for r in workbook_models.workbook_rejections(spark, tables).collect()] == expected
    workbook_models.write_ingested(spark, tables, str(tmp_path))
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == expected
    assert 3 not in {r.file_id for r in spark.read.parquet(f"{tmp_path}/panel").collect()}


def test_columns_by_name_and_target(spark, tables):
    _, x, avg, *_, y = event_panel(2)
    rows = workbook_models.features_by_name(spark, tables).toPandas().sort_values("source_row")
    assert list(rows.columns) == ["file_id", "source_row", "index_return", *LAG2, "monthly_average"] and set(rows["file_id"]) == {2}
    np.testing.assert_allclose(rows.iloc[:, 2:], np.column_stack([y, x, avg]), rtol=1e-12)
    target = workbook_models.target_column(spark, tables).toPandas()
    assert set(target["file_id"]) == {1, 2, 4, 5, 6}
    np.testing.assert_allclose(target[target["file_id"] == 2].sort_values("source_row")["target"], y, rtol=1e-12)
    assert workbook_models.target_column(spark, tables, "no such header").isEmpty()


def test_intensity_model_and_its_intercept(spark, tables):
    _, x, avg, cases, deaths, y = event_panel(2)
    design = np.column_stack([np.ones(72), x, avg, np.log1p(cases), np.log1p(deaths)])
    inverse = np.linalg.inv(design.T @ design)
    slopes = inverse @ design.T @ y
    weight = ((y - design @ slopes) / (1 - np.einsum("ij,jk,ik->i", design, inverse, design))) ** 2
    errors = np.sqrt(np.diag(inverse @ (design.T * weight) @ design @ inverse))
    found = workbook_models.event_intensity_robust(spark, tables).toPandas().sort_values("position")
    np.testing.assert_allclose(found["coef"], slopes, rtol=1e-6)
    np.testing.assert_allclose(found["std_err"], errors, rtol=1e-6)
    row, = workbook_models.intercept_column(spark, tables).collect()
    assert (row.file_id, row.n_rows, row.added, row.intercept_term) == (2, 22, True, "const")


def test_robust_errors_need_more_rows_than_terms_even_if_a_feature_is_constant(spark):
    random = np.random.default_rng(8)
    rows = [(n, *random.normal(size=2).tolist(), 5.0) for n in (3, 4) for _ in range(n)]
    found = fit(spark.createDataFrame(rows, "size long, y double, x double, level double"), "y", ["x", "level"], keys=["size"],
                intercept="auto", covariance="hc3").coefficients("z").collect()
    assert {(r.size, r.term, r.std_err is None) for r in found} == {(3, "x", True), (3, "level", True), (4, "x", False), (4, "level", False)}
