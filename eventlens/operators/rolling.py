"""Trailing-window simple regressions without replicating rows.

A fit over "the twelve calendar months ending with m" for every month m
would, done naively, copy each row into twelve windows.  Instead the rows
are reduced once to per-(key, month) moments -- count, means and centred
cross-products -- and a range frame over a month index merges the moments
of the trailing months with the parallel-variance identity

    S_xy(window) = sum_m [ n_m cov_m + n_m mx_m my_m ] - Sx Sy / N.

The window runs over one row per key and month, so a busy key costs no more
than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import month_index, month_start


def trailing_simple_regression(rows: DataFrame, key: str, date_col: str, y: str, x: str,
                               months: int = 12, min_rows: int = 60) -> DataFrame:
    """Per key and month with rows: alpha, beta and R^2 of ``y`` on ``x`` over
    the trailing ``months`` calendar months; months with fewer than
    ``min_rows`` rows in the window give no row.  beta is null when ``x`` is
    constant over the window (alpha is then the mean of ``y``); R^2 is null
    when ``y`` is constant."""
    monthly = (rows.groupBy(key, month_start(date_col).alias("period"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.avg(x).alias("mx"), F.avg(y).alias("my"),
                    F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                    F.var_pop(y).alias("vy"),
                    F.min(x).alias("lox"), F.max(x).alias("hix"),
                    F.min(y).alias("loy"), F.max(y).alias("hiy"))
               .withColumn("midx", month_index("period")))
    w = Window.partitionBy(key).orderBy("midx").rangeBetween(-(months - 1), 0)
    n = F.col("n").cast("double")
    win = monthly.select(
        key, "period",
        F.sum("n").over(w).alias("N"),
        F.sum(n * F.col("mx")).over(w).alias("Sx"),
        F.sum(n * F.col("my")).over(w).alias("Sy"),
        F.sum(n * F.col("cxy") + n * F.col("mx") * F.col("my")).over(w).alias("Pxy"),
        F.sum(n * F.col("vx") + n * F.col("mx") * F.col("mx")).over(w).alias("Pxx"),
        F.sum(n * F.col("vy") + n * F.col("my") * F.col("my")).over(w).alias("Pyy"),
        F.min("lox").over(w).alias("lox"), F.max("hix").over(w).alias("hix"),
        F.min("loy").over(w).alias("loy"), F.max("hiy").over(w).alias("hiy"),
    ).where(F.col("N") >= min_rows)
    N = F.col("N").cast("double")
    cxy = F.col("Pxy") - F.col("Sx") * F.col("Sy") / N
    cxx = F.col("Pxx") - F.col("Sx") * F.col("Sx") / N
    cyy = F.col("Pyy") - F.col("Sy") * F.col("Sy") / N
    x_varies = F.col("hix") > F.col("lox")
    y_varies = F.col("hiy") > F.col("loy")
    beta = F.when(x_varies, F.try_divide(cxy, cxx))
    alpha = F.when(x_varies, F.col("Sy") / N - F.try_divide(cxy, cxx) * F.col("Sx") / N).otherwise(F.col("Sy") / N)
    r2 = F.when(y_varies, F.when(x_varies, F.try_divide(cxy * cxy, cxx * cyy)).otherwise(F.lit(0.0)))
    return win.select(key, "period", F.col("N").cast("int").alias("n_days"),
                      alpha.alias("alpha"), beta.alias("beta"), r2.alias("r2"))
