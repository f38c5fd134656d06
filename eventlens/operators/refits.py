"""Many related least-squares fits per group, without copying rows.

Walk-forward validation fits every expanding prefix of a group's rows, and
leave-one-out refits drop each row in turn.  Copying the rows into every
prefix or every "all but one" sample would emit all pairs within a group.
Both are instead expressed as *moments*: each prefix's moments are running
sums (window frames from the first row to the current row), and each
leave-one-out sample's moments are the group's totals minus the row's own
contribution.  The moments use values shifted by the group mean, which keeps
the sums well conditioned, and are handed to the same per-group solver as an
ordinary fit.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.least_squares import FitSpec, solve_moments

Y = "_y"


def _x(j: int) -> str:
    return f"_x{j}"


def _design(rows: DataFrame, key: str, order: str, target: str, features: Sequence[str]) -> DataFrame:
    return rows.select(key, order, F.col(f"`{target}`").cast("double").alias(Y),
                       *[F.col(f"`{f}`").cast("double").alias(_x(j)) for j, f in enumerate(features)])


def _moment_columns(n, shift: dict, s1: dict, s2, lo: dict, hi: dict, names: list) -> list:
    """Engine moment columns from shifted first and second sums."""
    nd = n.cast("double")
    cols = [n.cast("long").alias("n"), F.lit(0).cast("long").alias("n_bad")]
    for c in names:
        cols.append((shift[c] + s1[c] / nd).alias(f"m{c}"))
    for a in range(len(names)):
        for b in range(a, len(names)):
            ca, cb = names[a], names[b]
            cov = s2(ca, cb) / nd - (s1[ca] / nd) * (s1[cb] / nd)
            cols.append(cov.alias(f"c{ca}{cb}"))
    for c in names[1:]:
        cols += [lo[c].alias(f"lo{c}"), hi[c].alias(f"hi{c}")]
    return cols


def _shifted(design: DataFrame, key: str, names: list) -> DataFrame:
    whole = Window.partitionBy(key)
    return design.select("*", *[F.avg(c).over(whole).alias(f"_s{c}") for c in names]) \
                 .select("*", *[(F.col(c) - F.col(f"_s{c}")).alias(f"_d{c}") for c in names])


def expanding_fits(rows: DataFrame, key: str, order: str, target: str, features: Sequence[str],
                   min_rows: int = 1, min_norm: str = "centred") -> tuple[DataFrame, FitSpec]:
    """Solutions of the fits on rows 1..t of every group, for every t >=
    ``min_rows``; keyed by (key, ``origin`` = t).  Also returns the spec that
    :func:`eventlens.operators.least_squares.predict` needs."""
    names = [Y] + [_x(j) for j in range(len(features))]
    d = _shifted(_design(rows, key, order, target, features), key, names)
    run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prods = {}
    sel = [F.col(key), F.row_number().over(Window.partitionBy(key).orderBy(order)).alias("origin")]
    for c in names:
        sel.append(F.first(f"_s{c}").over(run).alias(f"sh{c}"))
        sel.append(F.sum(f"_d{c}").over(run).alias(f"s1{c}"))
    for a in range(len(names)):
        for b in range(a, len(names)):
            ca, cb = names[a], names[b]
            prods[(ca, cb)] = f"s2{ca}{cb}"
            sel.append(F.sum(F.col(f"_d{ca}") * F.col(f"_d{cb}")).over(run).alias(prods[(ca, cb)]))
    for c in names[1:]:
        sel += [F.min(c).over(run).alias(f"mn{c}"), F.max(c).over(run).alias(f"mx{c}")]
    running = d.select(*sel).where(F.col("origin") >= min_rows)
    mom = running.select(
        key, "origin",
        *_moment_columns(F.col("origin"), {c: F.col(f"sh{c}") for c in names},
                         {c: F.col(f"s1{c}") for c in names},
                         lambda a, b: F.col(prods[(a, b)]),
                         {c: F.col(f"mn{c}") for c in names}, {c: F.col(f"mx{c}") for c in names},
                         names))
    spec = FitSpec(target=Y, features=tuple(_x(j) for j in range(len(features))),
                   names=tuple(features), keys=(key, "origin"), intercept="add",
                   covariance="none", min_norm=min_norm)
    key_fields = [T.StructField(key, rows.schema[key].dataType), T.StructField("origin", T.IntegerType())]
    return solve_moments(mom, spec, key_fields), spec


def leave_one_out_fits(rows: DataFrame, key: str, row_id: str, target: str, features: Sequence[str],
                       intercept: str = "auto", min_norm: str = "full") -> tuple[DataFrame, FitSpec]:
    """Solutions of the fits on every group's rows but one, keyed by (key,
    ``row_id`` of the row left out)."""
    names = [Y] + [_x(j) for j in range(len(features))]
    d = _shifted(_design(rows, key, row_id, target, features), key, names)
    totals = d.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_d{c}").alias(f"t1{c}") for c in names],
        *[F.sum(F.col(f"_d{names[a]}") * F.col(f"_d{names[b]}")).alias(f"t2{names[a]}{names[b]}")
          for a in range(len(names)) for b in range(a, len(names))])
    before = Window.partitionBy(key).orderBy(row_id).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(row_id).rowsBetween(1, Window.unboundedFollowing)
    ext = []
    for c in names[1:]:
        ext.append(F.least(F.min(c).over(before), F.min(c).over(after)).alias(f"mn{c}"))
        ext.append(F.greatest(F.max(c).over(before), F.max(c).over(after)).alias(f"mx{c}"))
    per_row = d.select("*", *ext).join(totals, key).where(F.col("_n") >= 2)
    n = F.col("_n") - 1
    mom = per_row.select(
        key, row_id,
        *_moment_columns(n, {c: F.col(f"_s{c}") for c in names},
                         {c: F.col(f"t1{c}") - F.col(f"_d{c}") for c in names},
                         lambda a, b: F.col(f"t2{a}{b}") - F.col(f"_d{a}") * F.col(f"_d{b}"),
                         {c: F.col(f"mn{c}") for c in names}, {c: F.col(f"mx{c}") for c in names},
                         names))
    spec = FitSpec(target=Y, features=tuple(_x(j) for j in range(len(features))),
                   names=tuple(features), keys=(key, row_id), intercept=intercept,
                   covariance="none", min_norm=min_norm)
    key_fields = [T.StructField(key, rows.schema[key].dataType),
                  T.StructField(row_id, rows.schema[row_id].dataType)]
    return solve_moments(mom, spec, key_fields), spec
