"""Studies over the monthly panels of all markets: a pooled model, a test for a break, and the best publication lag.

Each reads the panel's rows in one pass for their moments, a few hundred numbers per market. The models follow from these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import KNOWN_INDICATORS, month_index
from eventlens.functions.distributions import Z_975, f_upper, normal_two_sided
from eventlens.operators.least_squares import FitSpec, _model_rows, moments
from eventlens.operators.model_moments import CONSTANT, Moments
from eventlens.plans.macro import macro_lag2_changes
from eventlens.plans.panel import EVENT_TERM, INDICATOR_FEATURES, PANEL_FEATURES, monthly_panel, panel_inputs
from eventlens.plans.ticks import BENCHMARK_INSTRUMENT, monthly_index_returns
from eventlens.session import materialize, ship_package

LAGS = range(7)


def _moments(rows: DataFrame, target: str, features: list[str], keys: list[str]) -> DataFrame:
    spec = FitSpec(target, tuple(features), tuple(features), keys=tuple(keys))
    return moments(_model_rows(rows, spec), spec)


# ---------------------------------------------------------------------------
# one model for all markets


def pooled_fit(panel: DataFrame, target: str, features: list[str], unit: str = "market_id", cluster: str = "period") -> DataFrame:
    """Least squares over all units with an intercept for each, and errors that allow for shocks common to a cluster.

    Intercepts are removed by centring: the scatter within units adds up to that of the whole model. One row per feature,
    with normal inference. Dependent features get the minimum-norm slopes; what is null then is stated in the columns'
    rule: no errors with as many clusters as features or fewer, and none where the error is 0.
    """
    panel, p = materialize(panel), len(features)
    units = materialize(_moments(panel, target, features, [unit]))
    names = ["_y", *(f"_x{k}" for k in range(p))]
    # the sums over all units are one row
    total = units.agg(F.sum("n").alias("n"), *(F.sum(F.col(f"c{a}{b}") * F.col("n")).alias(f"{a}{b}")
                                                for i, a in enumerate(names) for b in names[i:]),
                      *(F.max(F.col(f"hi{x}") - F.col(f"lo{x}")).alias(f"range{x}") for x in names[1:])).first()
    schema = "position int, term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double"
    if not total["n"]:
        return panel.sparkSession.createDataFrame([], schema)
    scatter = np.array([[total[f"{a}{b}"] if i <= j else total[f"{b}{a}"] for j, b in enumerate(names)] for i, a in enumerate(names)])
    varies = np.array([total[f"range{x}"] >= CONSTANT for x in names[1:]])
    inverse = _pseudo_inverse(np.where(np.outer(varies, varies), scatter[1:, 1:], 0.0))
    slopes = inverse @ np.where(varies, scatter[1:, 0], 0.0)

    centred = panel.join(units.select(unit, *(F.col(f"m{c}") for c in names)), unit)
    x = [F.col(f) - F.col(f"m_x{k}") for k, f in enumerate(features)]
    residual = F.col(target) - F.col("m_y") - sum((F.lit(float(b)) * xk for b, xk in zip(slopes, x)), F.lit(0.0))
    scores = centred.groupBy(cluster).agg(*(F.sum(xk * residual).alias(f"s{k}") for k, xk in enumerate(x)))
    sums = scores.agg(F.count(F.lit(1)).alias("clusters"), *(F.sum(F.col(f"s{a}") * F.col(f"s{b}")).alias(f"s{a}_{b}")
                                                              for a in range(p) for b in range(a, p))).first()
    clusters = sums["clusters"]
    errors = [0.0] * p
    if clusters > p:
        middle = np.array([[sums[f"s{min(a, b)}_{max(a, b)}"] for b in range(p)] for a in range(p)])
        errors = np.sqrt(np.maximum(np.diag(inverse @ middle @ inverse) * clusters / (clusters - 1), 0)).tolist()
    rows = []
    for k, (term, b, error) in enumerate(zip(features, slopes.tolist(), errors), 1):
        known = (error, b / error, normal_two_sided(b / error), b - Z_975 * error, b + Z_975 * error) if error > 0 else (None,) * 5
        rows.append((k, term, b, *known))
    return panel.sparkSession.createDataFrame(rows, schema)


def _pseudo_inverse(scatter: np.ndarray) -> np.ndarray:
    """Moore-Penrose inverse of a scatter matrix. Its rank is found with all columns at the same scale."""
    scale = np.sqrt(np.diag(scatter))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(scatter / np.outer(scale, scale))
    keep = values > 1e-12 * max(values.max(), 1e-300)
    inverse = (vectors[:, keep] / values[keep]) @ vectors[:, keep].T / np.outer(scale, scale)
    basis, _ = np.linalg.qr(scale[:, None] * vectors[:, keep])
    onto = basis @ basis.T
    return onto @ inverse @ onto


def pooled_panel_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One regression of index returns over all markets, with market intercepts and errors clustered by month."""
    return pooled_fit(monthly_panel(spark, tables_dir), "index_return", [*PANEL_FEATURES, EVENT_TERM])


# ---------------------------------------------------------------------------
# does the event period have a model of its own?


def break_test(rows: DataFrame, target: str, features: list[str], flag: str, keys: list[str]) -> DataFrame:
    """Per group, an F test of one model for all rows against separate models for rows with ``flag`` 1 and 0.

    Only the two parts are read. Their moments add up to those of the whole.
    """
    ship_package(rows.sparkSession)
    parts = _moments(rows, target, features, [*keys, flag])
    packed = parts.groupBy(*keys).agg(F.collect_list(F.struct(*(c for c in parts.columns if c not in keys))).alias("parts"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    schema = f"{fields}, n_event long, n_other long, f_stat double, df_num int, df_den long, p_value double"
    size = len(features)

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for group in batch.to_dict("records"):
                found = {part[flag]: Moments.of_record(part, size) for part in group.pop("parts")}
                fits = [found[k].fit() if k in found else (0, 0.0) for k in (1, 0)]
                rank, left = (found[0] + found[1] if len(found) == 2 else next(iter(found.values()))).fit()
                n = {k: found[k].n if k in found else 0 for k in (1, 0)}
                apart, ranks = sum(f[1] for f in fits), sum(f[0] for f in fits)
                above, below = ranks - rank, n[1] + n[0] - ranks
                f_stat = ((left - apart) / above) / (apart / below) if above >= 1 and below >= 1 and apart > 0 else None
                out.append(group | {"n_event": n[1], "n_other": n[0], "f_stat": f_stat, "df_num": above, "df_den": below,
                                    "p_value": None if f_stat is None else f_upper(f_stat, above, below)})
            yield pd.DataFrame(out, columns=[*keys, "n_event", "n_other", "f_stat", "df_num", "df_den", "p_value"])

    return packed.mapInPandas(test, schema)


def event_break_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, whether the macro model of index returns differs between the event period and all other months."""
    return break_test(monthly_panel(spark, tables_dir), "index_return", PANEL_FEATURES, EVENT_TERM, ["market_id"])


# ---------------------------------------------------------------------------
# which publication lag explains returns best?


def lagged_panel(returns: DataFrame, changes: DataFrame) -> DataFrame:
    """Per market and month with both returns: the changes of each indicator dated 0 to 6 months earlier, none missing."""
    wide = changes.groupBy("market_id", "period").agg(
        *(F.max(F.when(F.col("indicator") == name, F.col("change"))).alias(name) for name in KNOWN_INDICATORS))
    months = Window.partitionBy("market_id").orderBy(month_index("period"))
    lagged = wide.select("market_id", "period", *(F.first(name).over(months.rangeBetween(-lag, -lag)).alias(f"{name}_{lag}")
                                                  for lag in LAGS for name in KNOWN_INDICATORS)).dropna()
    own = returns.select(F.col("instrument_id").alias("market_id"), "period", F.col("ret").alias("index_return"))
    benchmark = returns.where(F.col("instrument_id") == BENCHMARK_INSTRUMENT).select("period", F.col("ret").alias("benchmark_return"))
    return own.join(lagged, ["market_id", "period"]).join(benchmark, "period").dropna()


def lag_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and lag of 0 to 6 months: fit of the macro model on the same months, and which lag has the lowest AIC.

    The changes of all lags are columns of one row per month, so the seven models share one pass. Markets with 6 months or
    fewer are left out. A perfect fit has no AIC and counts as the lowest. Of equal lags the smaller one is best.
    """
    ship_package(spark)
    rows = lagged_panel(monthly_index_returns(spark, tables_dir), macro_lag2_changes(spark, tables_dir))
    columns = ["index_return", "benchmark_return", *(f"{name}_{lag}" for lag in LAGS for name in KNOWN_INDICATORS)]
    width = len(KNOWN_INDICATORS)
    values = rows.select("market_id", F.array(*columns).alias("row"))

    def search(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
        # one market's months: their number is that of the calendar
        n = len(months)
        if n <= width + 2:
            return pd.DataFrame([], columns=["market_id", "lag", "n", "r2", "aic", "best"])
        common = Moments.of_rows(np.stack(months["row"].to_numpy()))
        spread = common.high[0] > common.low[0]
        found = []
        for lag in LAGS:
            rank, left = common.subset([1, *range(2 + width * lag, 2 + width * (lag + 1))]).fit()
            aic = n * (math.log(2 * math.pi) + math.log(left / n) + 1) + 2 * rank if left > 0 and spread else None
            found.append((key[0], lag, n, 1 - left / common.scatter[0, 0] if spread else None, aic))
        best = min(found, key=lambda row: (-math.inf if row[4] is None else round(row[4], 9), row[1]))[1]
        return pd.DataFrame([(*row, row[1] == best) for row in found], columns=["market_id", "lag", "n", "r2", "aic", "best"])

    return values.groupBy("market_id").applyInPandas(search, "market_id long, lag int, n long, r2 double, aic double, best boolean")


# ---------------------------------------------------------------------------
# what keeps a month out of the panel?


def panel_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months that each market's panel lacks, with the values that are missing there.

    The calendar are the months in which the benchmark traded. Every market has all of them, here or in the panel.
    """
    inputs = panel_inputs(spark, tables_dir)
    monthly = materialize(inputs["monthly"].select("instrument_id", "period", "ret"))
    benchmark = monthly.where(F.col("instrument_id") == BENCHMARK_INSTRUMENT).select("period", F.col("ret").alias("benchmark_return"))
    # one array with an entry for each month of the calendar
    months = benchmark.agg(F.collect_set("period").alias("m")).first()["m"]
    calendar = inputs["markets"].select("market_id", F.explode(F.array(*map(F.lit, months)).cast("array<date>")).alias("period"))
    own = monthly.select(F.col("instrument_id").alias("market_id"), "period", F.col("ret").alias("index_return"))
    lagged = inputs["macro"].groupBy("market_id", "period").agg(
        *(F.max(F.when(F.col("indicator") == name, F.col("change_lag2"))).alias(feature) for name, feature in INDICATOR_FEATURES.items()))
    full = calendar.join(own, ["market_id", "period"], "left").join(lagged, ["market_id", "period"], "left").join(benchmark, "period", "left")
    missing = F.filter(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in ["index_return", *PANEL_FEATURES])), lambda c: c.isNotNull())
    return full.select("market_id", "period", missing.alias("missing")).where(F.size("missing") > 0)
