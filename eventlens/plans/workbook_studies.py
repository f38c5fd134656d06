"""Studies of single workbooks: a model of whatever columns a sheet has, and resampled intervals of the event model.

A group of these jobs is one worksheet's panel, a row for each month. It fits into a task, and workbooks are spread over all
tasks.
"""

from __future__ import annotations

import math
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.least_squares import INTERCEPT
from eventlens.operators.model_moments import Moments
from eventlens.plans.workbook_models import BASELINE, EVENT_ROBUST, INTENSITY_ROBUST, design_features, sample_rows, split_by_file
from eventlens.session import ship_package
from eventlens.sources import read_table
from eventlens.sources import workbooks as wb

RESAMPLES = 5_000
#: Weighted rows that are held at once while resampling.
BLOCK_ROWS = 500_000


def numeric_columns(cells: DataFrame) -> DataFrame:
    """Per workbook that can be modelled as it is: its target and numeric columns, as ``file_id``, ``header`` and ``place``.

    The target has place 0, the others count from 1 in sheet order. Left out are workbooks that ingestion rejects, that lack a
    date, a target or any numeric column, and those with a row that lacks a number in one of these columns.
    """
    usable = wb.header_summary(cells).where(
        (F.col("n_headers") == F.col("n_distinct")) & F.array_contains("header_set", wb.DATE) & F.array_contains("header_set", wb.TARGET))
    data = wb.data_cells(cells).join(usable.select("file_id"), "file_id", "left_semi")
    rows = data.groupBy("file_id").agg(F.count_distinct("source_row").alias("n_rows"))
    numbers = data.where((F.col("header") != wb.DATE) & (F.col("header") != "")).groupBy("file_id", "col_index", "header").agg(
        F.count("num").alias("n_numbers"))
    columns = numbers.where((F.col("n_numbers") > 0) | (F.col("header") == wb.TARGET)).join(rows, "file_id")
    place = F.when(F.col("header") == wb.TARGET, -1).otherwise(F.col("col_index"))
    files = columns.groupBy("file_id").agg(F.min(F.col("n_numbers") == F.col("n_rows")).alias("whole"),
                                           F.array_sort(F.collect_list(F.struct(place.alias("at"), "header"))).alias("columns"))
    found = files.where(F.col("whole") & (F.size("columns") > 1) & (F.col("columns")[0]["at"] == -1))
    return found.select("file_id", F.posexplode("columns").alias("place", "column")).select("file_id", "column.header", "place")


def any_workbook_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook, whatever its name: least squares of the target on all its numeric columns, over the first 80% of months.

    Workbooks of all widths are fitted in one pass. A column that is constant takes the place of ``const``.
    """
    ship_package(spark)
    cells = read_table(spark, tables_dir, "sheet_cells")
    values = wb.data_cells(cells).join(numeric_columns(cells), ["file_id", "header"]).groupBy("file_id", "source_row").agg(
        F.array_sort(F.collect_list(F.struct("place", "num", "header"))).alias("row"))
    train = split_by_file(values, BASELINE.test_size).where("split = 'train'")

    def fit_sheet(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
        fitted = Moments.of_rows(np.stack(months["numbers"].to_numpy())).summary(list(months["headers"].iloc[0][1:]))
        return pd.DataFrame(fitted["coefficients"]).assign(file_id=key[0])

    return train.select("file_id", F.col("row.num").alias("numbers"), F.col("row.header").alias("headers")).groupBy("file_id").applyInPandas(
        fit_sheet, "file_id long, position int, term string, coef double, std_err double, statistic double, p_value double, "
        "ci_low double, ci_high double").withColumnRenamed("statistic", "t")


def resampled_coefficients(design: np.ndarray, target: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Coefficients of refits on as many rows drawn with replacement, one row of the result for each refit.

    A draw only weighs the rows, so none are copied, and many small systems are solved at once. Where the drawn rows leave
    terms undetermined, the solution is that of minimum norm.
    """
    random, n, found = np.random.default_rng(seed), len(target), []
    for first in range(0, resamples, max(BLOCK_ROWS // n, 1)):
        draws = min(max(BLOCK_ROWS // n, 1), resamples - first)
        weights = np.sqrt(random.multinomial(n, np.full(n, 1 / n), size=draws))
        found.append(np.einsum("rkn,rn->rk", np.linalg.pinv(weights[:, :, None] * design, rcond=1e-10), weights * target))
    return np.concatenate(found)


def bootstrap_intervals(spark: SparkSession, tables_dir: str, resamples: int = RESAMPLES) -> DataFrame:
    """Per event workbook and term, the event model's coefficient and where 95% of its refits on resampled months lie.

    Draws follow from the workbook's id, so a repeated run gives the same intervals.
    """
    names, columns = design_features(EVENT_ROBUST)
    rows = sample_rows(read_table(spark, tables_dir, "sheet_cells"), EVENT_ROBUST)
    rows = rows.select("file_id", "source_row", F.array(*(F.col(c).cast("double") for c in [EVENT_ROBUST.target, *columns])).alias("row"))

    def resample(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(months.sort_values("source_row")["row"].to_numpy())
        design, target = np.column_stack((np.ones(len(values)), values[:, 1:])), values[:, 0]
        low, high = np.quantile(resampled_coefficients(design, target, resamples, crc32(str(key[0]).encode())), (0.025, 0.975), axis=0)
        return pd.DataFrame({"file_id": key[0], "position": range(len(names) + 1), "term": [INTERCEPT, *names],
                             "coef": np.linalg.pinv(design, rcond=1e-10) @ target, "ci_low": low, "ci_high": high})

    return rows.groupBy("file_id").applyInPandas(
        resample, "file_id long, position int, term string, coef double, ci_low double, ci_high double")


def best_subsets(rows: np.ndarray, names: list[str]) -> list[tuple]:
    """For each number of features, the subset that leaves least of the target, which is the first column of ``rows``.

    Returns (size, features, n, r2, aic, bic, best). All subsets follow from one set of moments. Of equal subsets the one with
    the earlier features counts, and ``best`` marks the lowest BIC. A perfect fit has none and counts as the lowest.
    """
    sums, n = Moments.of_rows(rows), len(rows)
    total, found = sums.scatter[0, 0], []
    for size in range(len(names) + 1):
        fits = [(*sums.subset(at).fit(), at) for at in combinations(range(1, len(names) + 1), size)]
        least = min(left for _, left, _ in fits)
        rank, left, at = next(f for f in fits if f[1] <= least * (1 + 1e-9))
        aic = bic = None
        if left >= 1e-12 * total:
            log_likelihood = -n / 2 * (math.log(2 * math.pi * left / n) + 1)
            aic, bic = 2 * rank - 2 * log_likelihood, rank * math.log(n) - 2 * log_likelihood
        else:
            left = 0.0
        found.append((size, [names[k - 1] for k in at], n, 1 - left / total, aic, bic))
    low = min(-math.inf if f[5] is None else f[5] for f in found)
    best = next(f[0] for f in found if (-math.inf if f[5] is None else f[5]) <= low + 1e-9)
    return [(*f, f[0] == best) for f in found]


def feature_subset_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event workbook, the best of all combinations of the analyses' features, for each number of features.

    Workbooks with a missing value, a constant target, or no more months than terms are left out.
    """
    ship_package(spark)
    (names, columns), (event_names, event_columns) = design_features(INTENSITY_ROBUST), design_features(EVENT_ROBUST)
    base = len(event_names) - 1
    names, columns = [*event_names, *names[base:]], [*event_columns, *columns[base:]]
    rows = sample_rows(read_table(spark, tables_dir, "sheet_cells"), INTENSITY_ROBUST)
    rows = rows.select("file_id", F.array(*(F.col(c).cast("double") for c in [INTENSITY_ROBUST.target, *columns])).alias("row"))
    fields = ["size", "features", "n", "r2", "aic", "bic", "best"]

    def search(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(months["row"].to_numpy()).astype(float)
        usable = len(values) > len(names) + 1 and np.isfinite(values).all() and np.ptp(values[:, 0]) > 0
        found = pd.DataFrame(best_subsets(values, names) if usable else [], columns=fields)
        found.insert(0, "file_id", key[0])
        return found

    return rows.groupBy("file_id").applyInPandas(
        search, "file_id long, size int, features array<string>, n long, r2 double, aic double, bic double, best boolean")
