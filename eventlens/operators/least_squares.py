"""Grouped least squares with classical and HC3 inference, on Spark.

A fit runs as two aggregate passes over the rows plus a per-group solve:

1. **Moments** -- one ``groupBy(keys).agg`` computes, per group, the row
   count, the means, the centred cross-products (``covar_pop``, which Spark
   merges stably across partitions), the minima and maxima of the features
   and the number of rows with a missing or non-finite model value.  Its size
   depends on the number of terms, never on the number of rows.
2. **Solve** -- each group's small system is solved with NumPy inside a
   ``mapInPandas`` task over the moments table, one row per group.  Features
   are centred and scaled to unit variance before the eigen-decomposition
   that finds the rank, so an offset of 1e9 in a feature costs no accuracy.
3. **Residuals** -- the rows meet their group's solution (a join on the group
   keys, or literals for a single global fit) and a second aggregate sums the
   squared residuals, the residual skewness and kurtosis and, for HC3, the
   leverage-weighted cross-products ``sum w z z'`` in centred coordinates.
4. **Summary** -- a second ``mapInPandas`` over the per-group aggregates turns
   them into coefficients, standard errors, tests and fit statistics.

Only per-group aggregates reach Python; the rows never leave the JVM.

Rank deficiency follows the minimum-norm rule.  ``min_norm="full"`` gives the
Moore-Penrose solution of the whole design (intercept included), the rule of
``(X'X)^+ X'y``; ``min_norm="centred"`` gives the minimum-norm slopes of the
centred features with the intercept recovered from the means.  Both are
obtained from one particular solution by projecting out the null space of the
design, which is found from the scaled centred cross-products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import distributions as dist
from eventlens.session import materialize, ship_package

INTERCEPT = "const"
LEVERAGE_ONE_TOL = 1e-10
RANK_TOL = 1e-12


@dataclass(frozen=True)
class FitSpec:
    """What to fit.

    ``features`` are column names (or expressions) of the input; ``names``
    are the term names reported for them.  ``intercept="add"`` always adds a
    constant term; ``"auto"`` leaves it out of a group in which some feature
    is a non-zero constant, and that feature then plays its role.
    ``covariance`` is ``"classical"``, ``"hc3"`` or ``"none"``.
    """

    target: str
    features: tuple
    names: tuple
    keys: tuple = ()
    intercept: str = "add"
    covariance: str = "classical"
    min_norm: str = "full"
    null_if_rank_deficient: bool = False
    carry: tuple = ()

    @property
    def p(self) -> int:
        return len(self.features)


def _x(j: int) -> str:
    return f"_x{j}"


# --------------------------------------------------------------------------
# pass 1: moments


def _model_rows(df: DataFrame, spec: FitSpec) -> DataFrame:
    cols = [F.col(k) for k in spec.keys] + [F.col(c) for c in spec.carry]
    cols.append(_as_col(spec.target).cast("double").alias("_y"))
    cols += [_as_col(f).cast("double").alias(_x(j)) for j, f in enumerate(spec.features)]
    return df.select(*cols)


def _as_col(c) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def moments(rows: DataFrame, spec: FitSpec) -> DataFrame:
    """Per-group count, means, centred cross-products, minima and maxima."""
    p = spec.p
    names = ["_y"] + [_x(j) for j in range(p)]
    ok = _finite(F.col("_y"))
    for j in range(p):
        ok = ok & _finite(F.col(_x(j)))
    aggs = [
        F.count(F.lit(1)).alias("n_all"),
        F.sum(F.when(~ok, 1).otherwise(0)).alias("n_bad"),
        F.count(F.when(ok, 1)).alias("n"),
    ]
    good = {c: F.when(ok, F.col(c)) for c in names}
    for c in names:
        aggs.append(F.avg(good[c]).alias(f"m{c}"))
    for a in range(len(names)):
        for b in range(a, len(names)):
            aggs.append(F.covar_pop(good[names[a]], good[names[b]]).alias(f"c{names[a]}{names[b]}"))
    for j in range(p):
        aggs.append(F.min(good[_x(j)]).alias(f"lo{_x(j)}"))
        aggs.append(F.max(good[_x(j)]).alias(f"hi{_x(j)}"))
    if spec.keys:
        return rows.groupBy(*spec.keys).agg(*aggs)
    return rows.agg(*aggs)


# --------------------------------------------------------------------------
# per-group solve (NumPy, inside tasks)


@dataclass
class _Solved:
    n: int
    p: int
    rank: int
    const_used: bool
    intercept_feature: int
    design: list            # candidate positions in the design (0 = const)
    yb: float
    means: np.ndarray       # feature means (exact value for constant features)
    ginv: np.ndarray        # p x p generalised inverse of the centred scatter
    gamma_p: np.ndarray     # particular centred slopes
    beta: np.ndarray        # final coefficients over candidate positions 0..p
    P: np.ndarray           # (p+1) x (p+1): z-basis coefficients -> candidates
    proj: np.ndarray        # projection applied to candidate-coordinate results
    proj_z: np.ndarray      # projection applied in z coordinates (centred mode)
    syy: float
    gram: np.ndarray        # uncentred X'X over the design
    warning_rank: bool = field(default=False)


def _solve(mom: dict, spec: FitSpec) -> _Solved | None:
    p = spec.p
    n = int(mom["n"] or 0)
    if n < 1 or int(mom["n_bad"] or 0) > 0:
        return None
    names = ["_y"] + [_x(j) for j in range(p)]
    means = np.array([float(mom[f"m{_x(j)}"]) for j in range(p)])
    yb = float(mom["m_y"])
    S = np.zeros((p + 1, p + 1))
    for a in range(p + 1):
        for b in range(a, p + 1):
            v = float(mom[f"c{names[a]}{names[b]}"]) * n
            S[a, b] = S[b, a] = v
    syy = S[0, 0]
    Sxx = S[1:, 1:]
    Sxy = S[1:, 0]
    lo = np.array([float(mom[f"lo{_x(j)}"]) for j in range(p)])
    hi = np.array([float(mom[f"hi{_x(j)}"]) for j in range(p)])
    constant = lo == hi
    means = np.where(constant, lo, means)
    # A constant feature has no spread; clear its rounding noise.
    for j in np.flatnonzero(constant):
        Sxx[j, :] = 0.0
        Sxx[:, j] = 0.0
        Sxy[j] = 0.0

    intercept_feature = -1
    if spec.intercept == "auto":
        for j in range(p):
            if constant[j] and means[j] != 0.0:
                intercept_feature = j
                break
    const_used = intercept_feature < 0
    v = 1.0 if const_used else means[intercept_feature]

    # generalised inverse of the scatter via the scaled correlation matrix
    spread = np.flatnonzero(~constant)
    ginv = np.zeros((p, p))
    null_dirs = [np.eye(p)[j] for j in np.flatnonzero(constant)]
    rank_x = 0
    if spread.size:
        sub = Sxx[np.ix_(spread, spread)]
        d = np.sqrt(np.diag(sub))
        corr = sub / np.outer(d, d)
        lam, U = np.linalg.eigh(corr)
        keep = lam > RANK_TOL * max(lam.max(), 0.0)
        rank_x = int(keep.sum())
        inv = (U[:, keep] / lam[keep]) @ U[:, keep].T
        ginv[np.ix_(spread, spread)] = inv / np.outer(d, d)
        for k in np.flatnonzero(~keep):
            u = np.zeros(p)
            u[spread] = U[:, k] / d
            null_dirs.append(u)
    gamma_p = ginv @ Sxy
    rank = 1 + rank_x

    # z = [1, d_1..d_p]; P maps z-basis coefficients to candidates [const, x_1..x_p]
    P = np.zeros((p + 1, p + 1))
    if const_used:
        P[0, 0] = 1.0
        P[0, 1:] = -means
        P[1:, 1:] = np.eye(p)
    else:
        j0 = intercept_feature
        P[1 + j0, 0] = 1.0 / v
        for j in range(p):
            if j != j0:
                P[1 + j0, 1 + j] = -means[j] / v
                P[1 + j, 1 + j] = 1.0
    design = ([0] if const_used else []) + [1 + j for j in range(p)]

    proj = np.eye(p + 1)
    proj_z = np.eye(p + 1)
    if null_dirs:
        if spec.min_norm == "centred":
            Q = _orth(np.array(null_dirs).T)
            if Q.size:
                proj_z[1:, 1:] = np.eye(p) - Q @ Q.T
        else:
            vecs = [P @ np.concatenate([[0.0], u]) for u in null_dirs]
            Q = _orth(np.array(vecs).T)
            if Q.size:
                proj = np.eye(p + 1) - Q @ Q.T
    bz = proj_z @ np.concatenate([[yb], gamma_p])
    beta = proj @ (P @ bz)
    if not const_used:
        beta[0] = 0.0

    # uncentred X'X over the design, for the condition number
    mfull = np.concatenate([[1.0], means])
    C = np.zeros((p + 1, p + 1))
    C[1:, 1:] = Sxx / n
    G = n * (C + np.outer(mfull, mfull))
    gram = G[np.ix_(design, design)]
    return _Solved(n=n, p=p, rank=rank, const_used=const_used,
                   intercept_feature=intercept_feature, design=design, yb=yb,
                   means=means, ginv=ginv, gamma_p=gamma_p, beta=beta, P=P,
                   proj=proj, proj_z=proj_z, syy=syy, gram=gram,
                   warning_rank=rank < len(design))


def _orth(M: np.ndarray) -> np.ndarray:
    """Orthonormal basis of the column space of M (drops zero columns)."""
    if M.size == 0:
        return M
    U, s, _ = np.linalg.svd(M, full_matrices=False)
    if s.size == 0 or s.max() == 0:
        return np.zeros((M.shape[0], 0))
    return U[:, s > 1e-10 * s.max()]


def _solution_schema(key_fields: list, p: int) -> T.StructType:
    fields = list(key_fields) + [T.StructField("n", T.LongType())]
    fields.append(T.StructField("s_yb", T.DoubleType()))
    fields += [T.StructField(f"s_m{j}", T.DoubleType()) for j in range(p)]
    fields += [T.StructField(f"s_g{j}", T.DoubleType()) for j in range(p)]
    fields += [T.StructField(f"s_i{j}_{k}", T.DoubleType()) for j in range(p) for k in range(j, p)]
    fields += [T.StructField(f"s_b{t}", T.DoubleType()) for t in range(p + 1)]
    return T.StructType(fields)


def _solution_record(keys: Sequence[str], mom: dict, s: _Solved) -> dict:
    rec = {k: mom[k] for k in keys}
    rec["n"] = s.n
    rec["s_yb"] = s.yb
    p = s.p
    for j in range(p):
        rec[f"s_m{j}"] = float(s.means[j])
        rec[f"s_g{j}"] = float(s.gamma_p[j])
        for k in range(j, p):
            rec[f"s_i{j}_{k}"] = float(s.ginv[j, k])
    for t in range(p + 1):
        rec[f"s_b{t}"] = float(s.beta[t])
    return rec


# --------------------------------------------------------------------------
# pass 2: residuals, leverage, HC3 sums


def _row_terms(p: int, src=lambda name: F.col(name)):
    """Residual, leverage and centred features of a row from its solution."""
    d = [F.col(_x(j)) - src(f"s_m{j}") for j in range(p)]
    fit_c = F.lit(0.0)
    for j in range(p):
        fit_c = fit_c + src(f"s_g{j}") * d[j]
    e = (F.col("_y") - src("s_yb")) - fit_c
    h = F.lit(1.0) / src("n").cast("double")
    for j in range(p):
        for k in range(j, p):
            coef = src(f"s_i{j}_{k}") * (1.0 if j == k else 2.0)
            h = h + coef * d[j] * d[k]
    return e, h, d


def _hc3_weight(e: Column, h: Column) -> Column:
    room = F.lit(1.0) - h
    return F.when(room >= LEVERAGE_ONE_TOL, (e * e) / (room * room))


# --------------------------------------------------------------------------
# summary


COEF_FIELDS = ["position", "term", "coef", "std_err", "statistic", "p_value", "ci_low", "ci_high"]


def _summary_schema(key_fields: list) -> T.StructType:
    dbl = T.DoubleType()
    fields = list(key_fields) + [
        T.StructField("n", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("n_terms", T.IntegerType()),
        T.StructField("df_model", T.IntegerType()),
        T.StructField("df_resid", T.LongType()),
        T.StructField("ssr", dbl), T.StructField("sst", dbl),
        T.StructField("r2", dbl), T.StructField("adj_r2", dbl),
        T.StructField("f_stat", dbl), T.StructField("f_p_value", dbl),
        T.StructField("wald_f", dbl), T.StructField("wald_p_value", dbl),
        T.StructField("log_likelihood", dbl), T.StructField("aic", dbl), T.StructField("bic", dbl),
        T.StructField("condition_number", dbl), T.StructField("min_eigenvalue", dbl),
        T.StructField("skewness", dbl), T.StructField("kurtosis", dbl),
        T.StructField("jarque_bera", dbl), T.StructField("jb_p_value", dbl),
        T.StructField("omnibus", dbl), T.StructField("omnibus_p_value", dbl),
        T.StructField("n_leverage_one", T.LongType()),
        T.StructField("covariance", T.StringType()),
        T.StructField("distribution", T.StringType()),
        T.StructField("rank_deficient", T.BooleanType()),
        T.StructField("warning", T.StringType()),
        T.StructField("condition_warning", T.StringType()),
        T.StructField("coefficients", T.ArrayType(T.StructType([
            T.StructField("position", T.IntegerType()),
            T.StructField("term", T.StringType()),
            T.StructField("coef", dbl), T.StructField("std_err", dbl),
            T.StructField("statistic", dbl), T.StructField("p_value", dbl),
            T.StructField("ci_low", dbl), T.StructField("ci_high", dbl),
        ]))),
    ]
    return T.StructType(fields)


def _finite_or_none(x):
    if x is None:
        return None
    x = float(x)
    return x if math.isfinite(x) else None


def omnibus_statistic(n: float, skew: float, kurt: float):
    """D'Agostino-Pearson omnibus statistic Z1^2 + Z2^2 (needs n >= 8).

    ``kurt`` is the non-excess kurtosis m4/m2^2.
    """
    if n < 8 or skew is None or kurt is None:
        return None
    n = float(n)
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = -1.0 + math.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1.0))
    yy = y / alpha
    z1 = delta * math.log(yy + math.sqrt(yy * yy + 1.0))
    e_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurt - e_b2) / math.sqrt(var_b2)
    sqrt_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1.0 + 4.0 / sqrt_beta1 ** 2))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * math.sqrt(2.0 / (a - 4.0))
    ratio = (1.0 - 2.0 / a) / denom
    term2 = math.copysign(abs(ratio) ** (1.0 / 3.0), ratio)
    z2 = (term1 - term2) / math.sqrt(2.0 / (9.0 * a))
    return z1 * z1 + z2 * z2


def _summarise(mom: dict, res: dict, spec: FitSpec) -> dict | None:
    s = _solve(mom, spec)
    if s is None:
        return None
    p, n, r = s.p, s.n, s.rank
    q = len(s.design)
    ssr = _finite_or_none(res.get("ssr"))
    sst = s.syy
    rank_def = s.warning_rank
    cov_kind = spec.covariance
    n_lev1 = int(res.get("n_lev1") or 0)

    # covariance in z coordinates
    Bz = np.zeros((p + 1, p + 1))
    Bz[0, 0] = 1.0 / n
    Bz[1:, 1:] = s.ginv
    cov_z = None
    if cov_kind == "classical" and n > r and ssr is not None:
        cov_z = (ssr / (n - r)) * Bz
    elif cov_kind == "hc3" and n > p + 1 and n_lev1 == 0:
        Mz = np.zeros((p + 1, p + 1))
        Mz[0, 0] = float(res["sw"])
        for j in range(p):
            Mz[0, 1 + j] = Mz[1 + j, 0] = float(res[f"swd{j}"])
            for k in range(j, p):
                Mz[1 + j, 1 + k] = Mz[1 + k, 1 + j] = float(res[f"swdd{j}_{k}"])
        cov_z = Bz @ Mz @ Bz
    if cov_z is not None and spec.null_if_rank_deficient and rank_def:
        cov_z = None
    cov = None
    if cov_z is not None:
        cov_z = s.proj_z @ cov_z @ s.proj_z.T
        cov = s.proj @ (s.P @ cov_z @ s.P.T) @ s.proj.T

    distribution = {"classical": "t", "hc3": "normal"}.get(cov_kind)
    df_resid = n - r
    q_crit = None
    if distribution == "t" and df_resid > 0:
        q_crit = dist.t_quantile_975(df_resid)
    elif distribution == "normal":
        q_crit = dist.Z_975

    names = [INTERCEPT] + list(spec.names)
    coefs = []
    for t in s.design:
        b = float(s.beta[t])
        se = stat = pv = lo = hi = None
        if cov is not None:
            var = cov[t, t]
            se = math.sqrt(var) if var > 0 else (0.0 if var == 0 else None)
            if se is not None and se > 0 and math.isfinite(se):
                stat = b / se
                if distribution == "t":
                    pv = dist.t_two_sided(stat, df_resid)
                else:
                    pv = dist.normal_two_sided(stat)
                lo, hi = b - q_crit * se, b + q_crit * se
        coefs.append({"position": t, "term": names[t], "coef": b, "std_err": se,
                      "statistic": stat, "p_value": pv, "ci_low": lo, "ci_high": hi})

    r2 = adj = f_stat = f_p = wald = wald_p = llf = aic = bic = None
    if ssr is not None and sst > 0:
        r2 = 1.0 - ssr / sst
        if n > r:
            adj = 1.0 - (1.0 - r2) * (n - 1) / (n - r)
    if ssr is not None and r > 1 and n > r and ssr > 0:
        f_stat = ((sst - ssr) / (r - 1)) / (ssr / (n - r))
        f_p = dist.f_upper(f_stat, r - 1, n - r)
    if cov_kind == "hc3" and cov is not None and r > 1 and n > r and not rank_def:
        slopes = [t for t in s.design if t != (0 if s.const_used else 1 + s.intercept_feature)]
        V = cov[np.ix_(slopes, slopes)]
        bvec = s.beta[slopes]
        lam = np.linalg.eigvalsh(V)
        if lam.size and lam.min() > RANK_TOL * max(lam.max(), 0.0) and lam.max() > 0:
            wald = float(bvec @ np.linalg.solve(V, bvec)) / (r - 1)
            wald_p = dist.f_upper(wald, r - 1, n - r)
    if ssr is not None and ssr > 0:
        llf = -(n / 2.0) * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0)
        aic = -2.0 * llf + 2.0 * r
        bic = -2.0 * llf + r * math.log(n)

    lam = np.linalg.eigvalsh(s.gram)
    min_eig = float(lam.min())
    cond = math.sqrt(lam.max() / min_eig) if min_eig > 0 else None
    cond_warning = "singular" if min_eig < 1e-10 else ("collinear" if cond is not None and cond > 1000 else None)

    skew = _finite_or_none(res.get("skew"))
    kurt_ex = _finite_or_none(res.get("kurt"))
    kurt = None if kurt_ex is None else kurt_ex + 3.0
    jb = jb_p = omni = omni_p = None
    if ssr is not None and ssr > 0 and skew is not None and kurt is not None:
        jb = (n / 6.0) * (skew * skew + (kurt - 3.0) ** 2 / 4.0)
        jb_p = dist.chi2_2_upper(jb)
        omni = omnibus_statistic(n, skew, kurt)
        omni_p = None if omni is None else dist.chi2_2_upper(omni)
    else:
        skew = kurt = None

    warning = None
    if rank_def:
        warning = "rank_deficient"
    elif cond_warning:
        warning = cond_warning
    elif n_lev1 > 0 and cov_kind == "hc3":
        warning = "leverage_one"

    out = {k: mom[k] for k in spec.keys}
    out.update({
        "n": n, "rank": r, "n_terms": q, "df_model": r - 1, "df_resid": df_resid,
        "ssr": ssr, "sst": sst, "r2": r2, "adj_r2": adj, "f_stat": f_stat, "f_p_value": f_p,
        "wald_f": wald, "wald_p_value": wald_p, "log_likelihood": llf, "aic": aic, "bic": bic,
        "condition_number": cond, "min_eigenvalue": min_eig,
        "skewness": skew, "kurtosis": kurt, "jarque_bera": jb, "jb_p_value": jb_p,
        "omnibus": omni, "omnibus_p_value": omni_p, "n_leverage_one": n_lev1,
        "covariance": cov_kind, "distribution": distribution, "rank_deficient": rank_def,
        "warning": warning, "condition_warning": cond_warning, "coefficients": coefs,
    })
    return _plain(out)


def _plain(value):
    """NumPy scalars to plain Python values (for Spark rows and Arrow)."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value


# --------------------------------------------------------------------------
# the fit object


class Fit:
    """A lazily evaluated grouped least-squares fit.

    Build with :func:`fit`.  ``summary`` holds one row per group with the fit
    statistics and an array of per-term results; the helper methods reshape
    it into the usual report tables.
    """

    def __init__(self, df: DataFrame, spec: FitSpec):
        self.spec = spec
        self.rows = _model_rows(df, spec)
        self.spark = df.sparkSession
        ship_package(self.spark)
        key_fields = [self.rows.schema[k] for k in spec.keys]
        self._key_fields = [T.StructField(f.name, f.dataType, True) for f in key_fields]
        # One row per group: pinned by a checkpoint so that the solve, the
        # residual pass and the summary reuse it instead of re-planning it.
        # A single global fit collects its one moments row instead.
        self.moments = materialize(moments(self.rows, spec)) if spec.keys else moments(self.rows, spec)
        self._global_row = None
        # what the per-group Python steps need: names and options, no Columns
        self._lite = FitSpec(target="_y", features=tuple(_x(j) for j in range(spec.p)),
                             names=spec.names, keys=spec.keys, intercept=spec.intercept,
                             covariance=spec.covariance, min_norm=spec.min_norm,
                             null_if_rank_deficient=spec.null_if_rank_deficient)
        self._solution = None
        self._summary = None

    # -- solution ---------------------------------------------------------
    @property
    def solution(self) -> DataFrame:
        """One row per fitted group: means, particular slopes, generalised
        inverse and final coefficients (columns ``s_*``)."""
        if self._solution is None:
            if self.spec.keys:
                # one row per group, reused by the residual pass and the summary
                self._solution = solve_moments(self.moments, self._lite, self._key_fields).cache()
            else:
                schema = _solution_schema([], self.spec.p)
                rec = self._global_solution()
                self._solution = self.spark.createDataFrame([rec] if rec else [], schema)
        return self._solution

    def _global_moments(self) -> dict | None:
        """The single moments row of a global fit (a few dozen numbers)."""
        if self._global_row is None:
            rows = self.moments.collect()
            self._global_row = rows[0].asDict() if rows else {}
        return self._global_row or None

    def _global_solution(self) -> dict | None:
        mom = self._global_moments()
        s = None if mom is None else _solve(mom, self._lite)
        return None if s is None else _plain(_solution_record((), mom, s))

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (holding the keys and the feature columns) with the
        group's ``fitted`` value; rows of groups without a fit are dropped."""
        return predict(self.solution, rows, self.spec)

    def _with_solution(self, rows: DataFrame) -> tuple[DataFrame, callable]:
        """Attach each row's group solution: a join on the keys, or literals
        for a single global fit (the one solution row is a few numbers)."""
        if self.spec.keys:
            joined = rows.join(self.solution, list(self.spec.keys), "inner")
            return joined, lambda name: F.col(name)
        rec = self._global_solution()
        if not rec:
            return rows.where(F.lit(False)), lambda name: F.lit(None).cast("double")
        return rows, lambda name: F.lit(rec[name])

    # -- residual rows ------------------------------------------------------
    def residual_rows(self) -> DataFrame:
        """Input rows of fitted groups with ``fitted``, ``residual``,
        ``leverage`` and ``hc3_weight``, plus the group keys and carried
        columns."""
        p = self.spec.p
        rows, src = self._with_solution(self.rows)
        e, h, d = _row_terms(p, src)
        out = rows.select(
            *[F.col(k) for k in self.spec.keys], *[F.col(c) for c in self.spec.carry],
            F.col("_y").alias("actual"), (F.col("_y") - e).alias("fitted"),
            e.alias("residual"), h.alias("leverage"), _hc3_weight(e, h).alias("hc3_weight"),
            *[dj.alias(f"_d{j}") for j, dj in enumerate(d)],
        )
        return out

    def residual_aggregates(self) -> DataFrame:
        p = self.spec.p
        r = self.residual_rows()
        e = F.col("residual")
        h = F.col("leverage")
        w = F.col("hc3_weight")
        aggs = [
            F.count(F.lit(1)).alias("n_res"),
            F.sum(e * e).alias("ssr"),
            F.skewness(e).alias("skew"),
            F.kurtosis(e).alias("kurt"),
            F.sum(F.when(F.lit(1.0) - h < LEVERAGE_ONE_TOL, 1).otherwise(0)).cast("long").alias("n_lev1"),
        ]
        if self.spec.covariance == "hc3":
            aggs.append(F.sum(w).alias("sw"))
            for j in range(p):
                dj = F.col(f"_d{j}")
                aggs.append(F.sum(w * dj).alias(f"swd{j}"))
                for k in range(j, p):
                    aggs.append(F.sum(w * dj * F.col(f"_d{k}")).alias(f"swdd{j}_{k}"))
        if self.spec.keys:
            return r.groupBy(*self.spec.keys).agg(*aggs)
        return r.agg(*aggs)

    # -- summary --------------------------------------------------------------
    @property
    def summary(self) -> DataFrame:
        """One row per fitted group: fit statistics and per-term results."""
        if self._summary is None:
            spec = self._lite
            schema = _summary_schema(self._key_fields)
            res = self.residual_aggregates()
            res_cols = [c for c in res.columns if c not in spec.keys]
            if not spec.keys:
                # A single global fit: both aggregates are one row of a few
                # numbers, so the summary is computed where they arrive.
                mom = self._global_moments()
                res_rows = res.collect()
                recs = []
                if mom and res_rows:
                    out = _summarise(mom, res_rows[0].asDict(), spec)
                    if out is not None:
                        recs.append(out)
                self._summary = self.spark.createDataFrame(recs, schema)
                return self._summary
            both = self.moments.join(res, list(spec.keys), "inner")

            def summarise_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for pdf in batches:
                    recs = []
                    for row in pdf.to_dict("records"):
                        out = _summarise(row, {c: row.get(c) for c in res_cols}, spec)
                        if out is not None:
                            recs.append(out)
                    yield pd.DataFrame.from_records(recs, columns=schema.fieldNames())

            self._summary = both.mapInPandas(summarise_batches, schema)
        return self._summary

    def pin_summary(self) -> "Fit":
        """Compute the summary now and keep it in the checkpoint folder.

        The summary is one row per group; pinning it lets several reports
        (and concurrently submitted fits) reuse it without rerunning the
        residual pass."""
        self._summary = materialize(self.summary)
        return self

    def coefficients(self, statistic_name: str = "statistic") -> DataFrame:
        """One row per group and term: position, term, coef, std_err, the test
        statistic, two-sided p-value and 95% interval."""
        keys = [F.col(k) for k in self.spec.keys]
        exploded = self.summary.select(*keys, F.explode("coefficients").alias("c"))
        return exploded.select(
            *keys, F.col("c.position").alias("position"), F.col("c.term").alias("term"),
            F.col("c.coef").alias("coef"), F.col("c.std_err").alias("std_err"),
            F.col("c.statistic").alias(statistic_name), F.col("c.p_value").alias("p_value"),
            F.col("c.ci_low").alias("ci_low"), F.col("c.ci_high").alias("ci_high"),
        )

    def durbin_watson(self, order_by: Sequence[str], bucket: Column | None = None) -> DataFrame:
        """Durbin-Watson statistic per group over rows in ``order_by`` order.

        Without ``bucket`` the lag runs in a window partitioned by the group
        keys.  With a ``bucket`` expression that is monotone in the order,
        the lag runs within (keys, bucket) partitions and one extra term per
        pair of adjacent buckets joins the last residual of a bucket to the
        first of the next, so no window spans a whole large group.
        """
        return durbin_watson(self.residual_rows(), list(self.spec.keys), list(order_by), bucket)


def solve_moments(moments_df: DataFrame, spec: FitSpec, key_fields: list) -> DataFrame:
    """Solve every group of a moments table (as built by :func:`moments`,
    or by any job that produces the same columns) inside Spark tasks."""
    ship_package(moments_df.sparkSession)
    schema = _solution_schema(key_fields, spec.p)

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            recs = []
            for mom in pdf.to_dict("records"):
                s = _solve(mom, spec)
                if s is not None:
                    recs.append(_solution_record(spec.keys, mom, s))
            yield pd.DataFrame.from_records(recs, columns=schema.fieldNames())

    return moments_df.mapInPandas(solve_batches, schema)


def predict(solution: DataFrame, rows: DataFrame, spec: FitSpec, out: str = "fitted") -> DataFrame:
    """Fitted values from a solution table: ``b_0 + sum_j b_j x_j`` with the
    group's final coefficients; ``rows`` must hold the keys and features."""
    p = spec.p
    coefs = solution.select(*spec.keys, *[F.col(f"s_b{t}") for t in range(p + 1)])
    joined = rows.join(coefs, list(spec.keys), "inner")
    fitted = F.col("s_b0")
    for j, f in enumerate(spec.features):
        fitted = fitted + F.col(f"s_b{j + 1}") * _as_col(f).cast("double")
    return joined.withColumn(out, fitted).drop(*[f"s_b{t}" for t in range(p + 1)])


def fit(df: DataFrame, target: str, features: Sequence, names: Sequence[str] | None = None,
        keys: Sequence[str] = (), intercept: str = "add", covariance: str = "classical",
        min_norm: str = "full", null_if_rank_deficient: bool = False,
        carry: Sequence[str] = ()) -> Fit:
    """Least squares of ``target`` on ``features`` per group of ``keys``."""
    if names is None:
        names = [f if isinstance(f, str) else f"x{j}" for j, f in enumerate(features)]
    spec = FitSpec(target=target, features=tuple(features), names=tuple(names), keys=tuple(keys),
                   intercept=intercept, covariance=covariance, min_norm=min_norm,
                   null_if_rank_deficient=null_if_rank_deficient, carry=tuple(carry))
    return Fit(df, spec)


def durbin_watson(res: DataFrame, keys: list, order_by: list, bucket: Column | None = None) -> DataFrame:
    """Durbin-Watson per group from residual rows (column ``residual``)."""
    e = F.col("residual")
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_by) if keys else Window.orderBy(*order_by)
        diff = e - F.lag(e).over(w)
        steps = res.select(*keys, e.alias("residual"), diff.alias("diff"))
        agg = [F.count(F.lit(1)).alias("n"), F.sum(F.col("diff") * F.col("diff")).alias("num"),
               F.sum(F.col("residual") * F.col("residual")).alias("ssr")]
        out = steps.groupBy(*keys).agg(*agg) if keys else steps.agg(*agg)
    else:
        b = res.withColumn("_bucket", bucket)
        w = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
        steps = b.select(*keys, "_bucket", *order_by, e.alias("residual"),
                         (e - F.lag(e).over(w)).alias("diff"))
        order_struct = F.struct(*[F.col(c) for c in order_by])
        per_bucket = steps.groupBy(*keys, "_bucket").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("diff") * F.col("diff")).alias("num"),
            F.sum(F.col("residual") * F.col("residual")).alias("ssr"),
            F.min_by("residual", order_struct).alias("first_e"),
            F.max_by("residual", order_struct).alias("last_e"),
        )
        wb = Window.partitionBy(*keys).orderBy("_bucket") if keys else Window.orderBy("_bucket")
        joined = per_bucket.withColumn(
            "edge", F.col("first_e") - F.lag("last_e").over(wb))
        agg = [F.sum("n").alias("n"),
               (F.sum("num") + F.coalesce(F.sum(F.col("edge") * F.col("edge")), F.lit(0.0))).alias("num"),
               F.sum("ssr").alias("ssr")]
        out = joined.groupBy(*keys).agg(*agg) if keys else joined.agg(*agg)
    dw = F.when((F.col("n") >= 2) & (F.col("ssr") > 0), F.col("num") / F.col("ssr"))
    return out.select(*keys, F.col("n").cast("long").alias("n"), dw.alias("dw"))
