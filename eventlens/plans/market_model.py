"""Market-model jobs: each instrument's daily return against the benchmark's.

``market_model_rows`` pairs an instrument's return with the benchmark
index's return on the same trading day and flags the event window.  The
row-level fits below (full sample, chronological holdout, per instrument,
rolling) all start from those rows.  Multi-pass fits run on a reliable
checkpoint of the rows, so the passes see the same rows and do not redo the
tick cleaning.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import event_flag
from eventlens.functions.distributions import t_two_sided
from eventlens.functions.features import EVENT_END, EVENT_START
from eventlens.operators.least_squares import fit
from eventlens.operators.ordered_split import find_cut, label_split
from eventlens.operators.rolling import trailing_simple_regression
from eventlens.plans.ticks import BENCHMARK_INSTRUMENT, daily_returns
from eventlens.session import materialize, ship_package

MODEL_ORDER = ["trade_date", "instrument_id"]
FEATURES = ["bench_ret", "event"]


def pair_with_benchmark(returns: DataFrame, benchmark: int = BENCHMARK_INSTRUMENT) -> DataFrame:
    """Join each instrument's daily return to the benchmark's on the same day.

    The benchmark side has at most one row per trading day (one instrument's
    daily returns), a bound set by the calendar rather than by the data
    volume, so it is broadcast and the large side is never shuffled.
    """
    bench = (returns.where(F.col("instrument_id") == benchmark)
             .select("trade_date", F.col("ret").alias("bench_ret")))
    own = returns.where(F.col("instrument_id") != benchmark).select("instrument_id", "trade_date", "ret")
    return (own.join(F.broadcast(bench), "trade_date")
            .select("instrument_id", "trade_date", "ret", "bench_ret",
                    event_flag("trade_date").alias("event")))


def market_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument and benchmark daily returns on common days, with the event flag."""
    return pair_with_benchmark(daily_returns(spark, tables_dir))


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(market_model_rows(spark, tables_dir))


# ---------------------------------------------------------------------------
# chronological holdout


def _split_rows(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    rows = _rows(spark, tables_dir)
    cut = find_cut(rows, MODEL_ORDER, test_size)
    return materialize(label_split(rows, MODEL_ORDER, cut))


def _train_fit(split_rows: DataFrame):
    return fit(split_rows.where(F.col("split") == "train"), "ret", FEATURES,
               covariance="none", min_norm="centred")


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and slopes of ret on bench_ret and event, fitted on the
    chronological training part (first 80% by trade_date, instrument_id)."""
    f = _train_fit(_split_rows(spark, tables_dir))
    return f.coefficients().select(
        "position", F.when(F.col("position") == 0, F.lit("intercept")).otherwise(F.col("term")).alias("term"),
        "coef")


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split_rows(spark, tables_dir)
    coefs = {r["position"]: r["coef"] for r in _train_fit(split).coefficients().collect()}
    fitted = F.lit(coefs[0]) + F.lit(coefs[1]) * F.col("bench_ret") + F.lit(coefs[2]) * F.col("event")
    return split.select("ret", "instrument_id", "trade_date", "split", fitted.alias("fitted"),
                        (F.col("ret") - fitted).alias("residual"))


def predict_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted value and residual of every market-model row under the
    training-part fit, with the row's split."""
    return _predictions(spark, tables_dir).drop("ret")


def score_parts(pred: DataFrame, actual: str = "ret", residual: str = "residual",
                part: str = "split") -> DataFrame:
    """R^2 of each part about its own mean: 1 if SST = 0 and SSR = 0, 0 if
    only SST = 0, null below two rows."""
    agg = pred.groupBy(part).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col(residual) * F.col(residual)).alias("ssr"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"))
    r2 = (F.when(F.col("n_rows") < 2, F.lit(None))
          .when(F.col("sst") == 0, F.when(F.col("ssr") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("ssr") / F.col("sst")))
    return agg.select(part, "n_rows", r2.cast("double").alias("r2"))


def r2_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R^2 of the training-part fit on the train rows and on the test rows."""
    return score_parts(_predictions(spark, tables_dir))


# ---------------------------------------------------------------------------
# full-sample fits


def _full_fit(spark: SparkSession, tables_dir: str, covariance: str):
    return fit(_rows(spark, tables_dir), "ret", FEATURES, covariance=covariance,
               carry=MODEL_ORDER)


def ols_classical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of ret on const, bench_ret, event over all rows, classical errors."""
    return _full_fit(spark, tables_dir, "classical").coefficients().select(
        "position", "term", "coef", "std_err")


def ols_hc3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same OLS with HC3 heteroskedasticity-robust errors."""
    return _full_fit(spark, tables_dir, "hc3").coefficients().select(
        "position", "term", "coef", "std_err")


def coef_table_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classical coefficient table: t statistics, Student-t p-values, 95% CI."""
    return _full_fit(spark, tables_dir, "classical").coefficients("t")


def coef_table_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HC3 coefficient table: z statistics, normal p-values, 95% CI."""
    return _full_fit(spark, tables_dir, "hc3").coefficients("z")


def fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, degrees of freedom, R^2 and adjusted R^2 of the full-sample fit."""
    s = _full_fit(spark, tables_dir, "classical").summary
    return s.select("n", "df_model", "df_resid", "r2", "adj_r2",
                    F.when(F.col("rank_deficient"), F.lit("rank_deficient")).alias("warning"))


def f_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classical F test that all slopes are zero."""
    s = _full_fit(spark, tables_dir, "classical").summary
    ok = (F.col("rank") > 1) & (F.col("n") > F.col("rank"))
    return s.select(F.col("f_stat"), F.when(ok, F.col("df_model")).alias("df_num"),
                    F.when(ok, F.col("df_resid")).alias("df_den"), F.col("f_p_value"))


def robust_wald_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HC3-robust Wald test that all slopes are zero."""
    s = _full_fit(spark, tables_dir, "hc3").summary
    ok = (F.col("rank") > 1) & (F.col("n") > F.col("rank"))
    return s.select(F.col("wald_f"), F.when(ok, F.col("df_model")).alias("df_num"),
                    F.when(ok, F.col("df_resid")).alias("df_den"),
                    F.col("wald_p_value").alias("p_value"))


def information_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian log-likelihood, AIC and BIC of the full-sample fit."""
    s = _full_fit(spark, tables_dir, "classical").summary
    return s.select("log_likelihood", "aic", "bic")


def durbin_watson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durbin-Watson of the full-sample residuals in (trade_date,
    instrument_id) order.  The lag runs within trading days, plus one term
    between the last row of a day and the first of the next."""
    f = _full_fit(spark, tables_dir, "classical")
    return f.durbin_watson(MODEL_ORDER, bucket=F.col("trade_date"))


def residual_normality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness, kurtosis, Jarque-Bera and omnibus tests of the residuals."""
    s = _full_fit(spark, tables_dir, "classical").summary
    return s.select("skewness", "kurtosis", "jarque_bera", "jb_p_value", "omnibus", "omnibus_p_value")


def condition_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition number of the unscaled design with its warning."""
    s = _full_fit(spark, tables_dir, "classical").summary
    return s.select("condition_number", "min_eigenvalue",
                    F.col("condition_warning").alias("warning"))


# ---------------------------------------------------------------------------
# per-instrument fits


def instrument_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument with at least 3 rows: alpha, beta, classical errors, R^2.

    A constant benchmark return leaves beta undefined: beta and the errors
    are null and alpha is the mean return.
    """
    f = fit(_rows(spark, tables_dir), "ret", ["bench_ret"], keys=["instrument_id"],
            covariance="classical", min_norm="centred")
    s = f.summary.where(F.col("n") >= 3)
    c = {i: F.col("coefficients")[i] for i in (0, 1)}
    defined = ~F.col("rank_deficient")
    return s.select(
        "instrument_id", "n", c[0]["coef"].alias("alpha"),
        F.when(defined, c[1]["coef"]).alias("beta"),
        F.when(defined, c[0]["std_err"]).alias("alpha_se"),
        F.when(defined, c[1]["std_err"]).alias("beta_se"),
        "r2")


def instrument_event_beta_hc3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, HC3 fit of ret on const, bench_ret, event.  A constant
    event flag makes the design rank-deficient: minimum-norm coefficients and
    null inference."""
    f = fit(_rows(spark, tables_dir), "ret", FEATURES, keys=["instrument_id"],
            covariance="hc3", null_if_rank_deficient=True)
    return f.coefficients("z")


def rolling_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and month, alpha, beta and R^2 over the trailing twelve
    calendar months, where they hold at least 60 rows."""
    return trailing_simple_regression(
        market_model_rows(spark, tables_dir), key="instrument_id", date_col="trade_date",
        y="ret", x="bench_ret", months=12, min_rows=60)


# ---------------------------------------------------------------------------
# abnormal returns of the event period


@F.pandas_udf(T.DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(x) else t_two_sided(x, n) for x, n in zip(t, df)], dtype="float64")


def abnormal_returns(rows: DataFrame, start: dt.date = EVENT_START, end: dt.date = EVENT_END) -> DataFrame:
    """Per instrument, the sum of its returns from ``start`` to ``end`` beyond what its earlier relation to the benchmark predicts.

    The relation is a line fitted to all rows before ``start``. The error is that of a forecast: it grows with the number
    of days predicted and with their distance from the days the line was fitted to. Both come from one pass over the rows.
    Instruments need 3 earlier rows, a benchmark that varies among them, and a row in the period.
    """
    ship_package(rows.sparkSession)
    day = F.col("trade_date")
    rows = rows.where(day <= F.lit(end)).select("instrument_id", *(
        F.when(when, F.col(c)).alias(name) for when, c, name in [
            (day < F.lit(start), "ret", "y"), (day < F.lit(start), "bench_ret", "x"),
            (day >= F.lit(start), "ret", "event_y"), (day >= F.lit(start), "bench_ret", "event_x")]))
    sums = rows.groupBy("instrument_id").agg(
        F.count("y").alias("n_before"), F.count("event_y").alias("n_event"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cxy"), F.max("x").alias("high"),
        F.min("x").alias("low"), F.sum("event_y").alias("event_y"), F.sum("event_x").alias("event_x")).where(
        "n_before >= 3 and n_event > 0 and high > low")
    n, m = F.col("n_before"), F.col("n_event")
    fitted = sums.withColumn("beta", F.col("cxy") / F.col("vx")).withColumn("alpha", F.col("my") - F.col("beta") * F.col("mx"))
    left = F.col("vy") - F.col("beta") * F.col("cxy")
    # a sum of squares within rounding of 0 is 0
    variance = F.when(left > 1e-13 * F.col("vy"), n * left / (n - 2)).otherwise(0.0)
    spread = m + m * m / n + F.pow(F.col("event_x") - m * F.col("mx"), 2) / (n * F.col("vx"))
    result = fitted.select("instrument_id", "n_before", "n_event", "alpha", "beta",
                           (F.col("event_y") - m * F.col("alpha") - F.col("beta") * F.col("event_x")).alias("abnormal_return"),
                           F.sqrt(variance * spread).alias("std_err"))
    result = result.withColumn("t", F.when(F.col("std_err") > 0, F.col("abnormal_return") / F.col("std_err")))
    return result.withColumn("p_value", _t_two_sided("t", (n - 2).cast("double")))


def event_abnormal_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, the return over the event period beyond what its earlier relation to the benchmark predicts."""
    return abnormal_returns(market_model_rows(spark, tables_dir))
