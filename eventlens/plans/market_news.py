"""What macro and case news do to returns: effects on single securities, forecasts, and reactions to reported cases.

All inputs are reduced to one row per month or day of a security or market before they are joined or fitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.distributions import Z_975, t_quantile_975
from eventlens.operators.least_squares import FitSpec, fit, moments
from eventlens.operators.model_moments import CONSTANT, Moments
from eventlens.plans.macro import macro_lag2_changes
from eventlens.plans.market_model import pair_with_benchmark
from eventlens.plans.panel import EVENT_MONTHS, EVENT_TERM, INDICATOR_FEATURES, PANEL_FEATURES, monthly_panel
from eventlens.plans.ticks import BENCHMARK_INSTRUMENT, daily_returns, monthly_index_returns
from eventlens.session import materialize, ship_package
from eventlens.sources import read_table

SECURITY_KINDS = ("equity", "fund")
#: P-values are ranked within this many equal ranges, and the ranges among each other.
P_RANGES = 1000
MONTHS_AHEAD = 2


def _wide(changes: DataFrame, column: str) -> DataFrame:
    """One row per market and month with a column for each feature, where none is missing."""
    return changes.groupBy("market_id", "period").agg(
        *(F.max(F.when(F.col("indicator") == name, F.col(column))).alias(feature) for name, feature in INDICATOR_FEATURES.items())).dropna()


# ---------------------------------------------------------------------------
# the event's effect on every security


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the p-value adjusted for the number of tests by Benjamini and Hochberg. Null p-values are no tests.

    No task ranks all tests: each ranks one range of p-values, and only the counts and minima of the ranges meet.
    """
    tests = tests.withColumn("range", F.floor(F.col("p_value") * P_RANGES))
    known = tests.where("p_value is not null")
    upwards = Window.orderBy("range")
    sizes = known.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select("range", (F.sum("size").over(upwards) - F.col("size")).alias("below"),
                         F.sum("size").over(upwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("tests"))
    inside = Window.partitionBy("range")
    rank = F.col("below") + F.count("p_value").over(inside.orderBy("p_value"))
    ranked = tests.join(sizes, "range", "left").withColumn("ratio", F.col("p_value") * F.col("tests") / rank)
    lows = ranked.where("p_value is not null").groupBy("range").agg(F.min("ratio").alias("low"))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    lows = lows.select("range", F.min("low").over(later).alias("later_low"))
    own = F.min("ratio").over(inside.orderBy(F.desc("p_value")))
    q_value = F.when(F.col("p_value").isNotNull(), F.least(own, "later_low"))
    return ranked.join(lows, "range", "left").withColumn("q_value", q_value).select(*(c for c in tests.columns if c != "range"), "q_value")


def security_months(returns: DataFrame, changes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Months of every equity and fund with its return, the benchmark's, its home market's macro changes and the event flag."""
    securities = instruments.where(F.col("kind").isin(*SECURITY_KINDS)).select("instrument_id", "market_id")
    benchmark = returns.where(F.col("instrument_id") == BENCHMARK_INSTRUMENT).select("period", F.col("ret").alias("benchmark_return"))
    return (returns.select("instrument_id", "period", "ret").join(securities, "instrument_id").join(benchmark, "period")
            .join(_wide(changes, "change_lag2"), ["market_id", "period"]).dropna()
            .withColumn(EVENT_TERM, F.col("period").between(*map(F.lit, EVENT_MONTHS)).cast("int")))


def event_screen(months: DataFrame) -> DataFrame:
    """Per security, the event's effect on its monthly return with a robust error, and its q-value among all securities.

    Securities need more months than the model has terms, inside and outside the event period.
    """
    features = [*PANEL_FEATURES, EVENT_TERM]
    fitted = fit(materialize(months), "ret", features, keys=["instrument_id", "market_id"], covariance="hc3", carry=["period"])
    event = F.element_at("coefficients", -1)
    found = fitted.summary.where(F.col("n") > len(features) + 1).select(
        "instrument_id", "market_id", "n", *(event[c].alias(name) for c, name in [
            ("coef", "coef"), ("std_err", "std_err"), ("statistic", "z"), ("p_value", "p_value")]))
    both = months.groupBy("instrument_id").agg(F.min(EVENT_TERM).alias("low"), F.max(EVENT_TERM).alias("high")).where("low < high")
    return with_q_values(materialize(found.join(both, "instrument_id", "left_semi")))


def security_event_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event's effect on every listed security, allowing for the number of securities tested."""
    returns = materialize(monthly_index_returns(spark, tables_dir).select("instrument_id", "period", "ret"))
    return event_screen(materialize(security_months(
        returns, macro_lag2_changes(spark, tables_dir), read_table(spark, tables_dir, "instruments"))))


# ---------------------------------------------------------------------------
# index returns of the months to come


def forecast_returns(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """Per market, forecasts of the two months after its panel ends, with 95% prediction intervals.

    They follow from macro changes two months earlier, which are known by then. Changes that hardly vary in a market are left
    out of its model. Markets without more months than terms, and months without all four changes, have no forecast.
    """
    ship_package(panel.sparkSession)
    features = list(INDICATOR_FEATURES.values())
    names = [f"_x{k}" for k in range(len(features))]
    rows = panel.select("market_id", F.col("index_return").alias("_y"), *(F.col(f).alias(x) for f, x in zip(features, names)), "period")
    spec = FitSpec("_y", tuple(names), tuple(features), keys=("market_id",))
    last = rows.groupBy("market_id").agg(F.max("period").alias("last"))
    ahead = last.select("market_id", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD))).alias("ahead"), "last").select(
        "market_id", F.add_months("last", F.col("ahead")).alias("target_month"), F.add_months("last", F.col("ahead") - 2).alias("period"))
    known = ahead.join(_wide(changes, "change"), ["market_id", "period"]).select("market_id", "target_month", F.array(*features).alias("x"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                sums = Moments.of_record(row, len(features))
                varied = [k for k in range(1, len(features) + 1) if sums.high[k] - sums.low[k] >= CONSTANT]
                value, spread, left, free = sums.subset(varied).forecast([row["x"][k - 1] for k in varied])
                if free > 0:
                    error = math.sqrt(left / free * (1 + spread))
                    reach = t_quantile_975(free) * error
                    out.append((row["market_id"], row["target_month"], row["n"], value, error, value - reach, value + reach))
            yield pd.DataFrame(out, columns=["market_id", "period", "n", "forecast", "std_err", "ci_low", "ci_high"])

    return moments(rows, spec).join(known, "market_id").mapInPandas(
        predict, "market_id long, period date, n long, forecast double, std_err double, ci_low double, ci_high double")


def index_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's index return in the two months after its panel ends, from macro changes that are already known."""
    return forecast_returns(materialize(monthly_panel(spark, tables_dir)), macro_lag2_changes(spark, tables_dir))


# ---------------------------------------------------------------------------
# reactions to case numbers as they were reported


def known_totals(reports: DataFrame, areas: DataFrame, days: DataFrame) -> DataFrame:
    """Cases and deaths of each of ``days(market_id, day)`` as reported by that day, over all dates up to then.

    A report replaces the one before it of its area and date, so it changes the total by the difference. Totals are running
    sums of these changes, and no report is read once per day.
    """
    versions = Window.partitionBy("area_id", "report_date").orderBy("reported_at", "report_id")
    change = {name: F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(versions), F.lit(0))
              for name, c in [("cases", "new_cases"), ("deaths", "new_deaths")]}
    changes = reports.select("area_id", F.to_date("reported_at").alias("day"), *(c.alias(name) for name, c in change.items())).join(
        areas.select("area_id", "market_id"), "area_id").drop("area_id")
    asked = days.distinct().join(changes.select("market_id").distinct(), "market_id", "left_semi")
    daily = changes.unionByName(asked.withColumns({name: F.lit(0) for name in change})).groupBy("market_id", "day").agg(
        *(F.sum(name).alias(name) for name in change))
    so_far = Window.partitionBy("market_id").orderBy("day")
    return daily.select("market_id", "day", *(F.sum(name).over(so_far).alias(name) for name in change))


def case_news_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, how its daily index return in the event period moves with the growth of reported cases and deaths.

    Growth runs from the previous trading day to this one, each with what was reported by then.
    """
    returns = materialize(daily_returns(spark, tables_dir))
    # an index has the id of its market, below that of the benchmark
    indices = pair_with_benchmark(returns).where((F.col("event") == 1) & (F.col("instrument_id") < BENCHMARK_INSTRUMENT))
    rows = indices.join(returns.select("instrument_id", "trade_date", "prev_date"), ["instrument_id", "trade_date"]).withColumnRenamed(
        "instrument_id", "market_id")
    days = rows.select("market_id", F.explode(F.array("trade_date", "prev_date")).alias("day"))
    totals = materialize(known_totals(read_table(spark, tables_dir, "case_reports"), read_table(spark, tables_dir, "areas"), days))
    for day, side in ("trade_date", "now"), ("prev_date", "before"):
        rows = rows.join(totals.select("market_id", F.col("day").alias(day), *(F.col(c).alias(f"{c}_{side}") for c in ("cases", "deaths"))),
                         ["market_id", day])
    growth = {f"{name}_growth": F.log1p(f"{column}_now") - F.log1p(f"{column}_before") for name, column in [("case", "cases"), ("death", "deaths")]}
    rows = rows.where("least(cases_now, cases_before, deaths_now, deaths_before) > -1").withColumns(growth)
    found = fit(materialize(rows.select("market_id", "trade_date", "ret", "bench_ret", *growth)), "ret", ["bench_ret", *growth],
                keys=["market_id"], covariance="hc3", carry=["trade_date"]).coefficients("z")
    certain = F.col("std_err") < 1e-12
    return found.withColumns({
        "z": F.when(~certain, F.col("z")), "p_value": F.when(~certain, F.col("p_value")),
        "ci_low": F.col("coef") - Z_975 * F.col("std_err"), "ci_high": F.col("coef") + Z_975 * F.col("std_err")})
