"""Model runs over uploaded workbook panels.

Each analysis is described by a small configuration record (:class:`Analysis`),
the same fields as the ``model_specs`` table: which kind of workbook it runs
on, the target, the features (a list, or every column but date and target in
sheet order), an event flag to derive, the sample (first rows, all rows, or
event rows) and the covariance (none, classical or HC3).  One grouped fit
keyed by ``file_id`` runs an analysis over every accepted workbook at once;
``model_spec_runner`` runs every configured analysis and stacks the results.

Terms follow the conventions of the analyses: ``const`` first (left out of a
workbook's fit when some feature is a non-zero constant there, which then
plays its role), then the features; a rank-deficient design takes the
minimum-norm solution.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import event_flag, in_window, log_count
from eventlens.operators.least_squares import fit
from eventlens.sources import read_table
from eventlens.sources import workbooks as wb
from eventlens.session import checkpoint_dir, materialize, ship_package

WINDOW = (_dt.date(2020, 3, 1), _dt.date(2021, 12, 31))
EVENT_BASE = [*wb.LAG2_FEATURES]
INTENSITY = [*wb.LAG2_FEATURES, "Monthly Average", "log_cases", "log_deaths"]
# Panel column behind each feature name an analysis may list.
FEATURE_COLUMNS = {"Monthly Average": "monthly_average"}


@dataclass(frozen=True)
class Analysis:
    spec_id: int
    name: str
    kind: str
    target: str = "index_return"
    features: tuple | None = None
    covariance: str = "classical"
    sample: str = "all"
    test_size: float | None = None
    event_flag: str | None = None
    window_start: _dt.date = WINDOW[0]
    window_end: _dt.date = WINDOW[1]


# The six analyses of the study, as configured in the model_specs table.
HOLDOUT = Analysis(1, "holdout_validation", "lag2_results", covariance="none", sample="train_test", test_size=0.2)
BASELINE = Analysis(2, "baseline_model", "lag2_results", covariance="classical", sample="train", test_size=0.2)
EVENT_DUMMY = Analysis(3, "event_dummy_model", "lag2_results", covariance="classical", sample="train",
                       test_size=0.2, event_flag="COVID")
EVENT_ROBUST = Analysis(4, "event_dummy_robust", "event", features=(*EVENT_BASE, "COVID_period"),
                        covariance="hc3", sample="all", event_flag="COVID_period")
INTENSITY_ROBUST = Analysis(5, "event_intensity_robust", "event", features=tuple(INTENSITY),
                            covariance="hc3", sample="all", event_flag="COVID_period")
EVENT_ONLY = Analysis(6, "event_only_robust", "event", features=tuple(INTENSITY),
                      covariance="hc3", sample="event", event_flag="COVID_period")


def analyses_from_specs(specs: DataFrame) -> list[Analysis]:
    """Analysis records from the model_specs table (a handful of rows)."""
    out = []
    for r in specs.orderBy("spec_id").collect():
        out.append(Analysis(
            spec_id=int(r["spec_id"]), name=r["spec_name"], kind=r["workbook_kind"], target=r["target"],
            features=None if r["features"] is None else tuple(r["features"]),
            covariance=r["covariance"], sample=r["sample"], test_size=r["test_size"],
            event_flag=r["event_flag"], window_start=r["window_start"], window_end=r["window_end"]))
    return out


# ---------------------------------------------------------------------------
# samples and designs


def _with_derived(rows: DataFrame, a: Analysis) -> DataFrame:
    out = rows.withColumn("log_cases", log_count("new_confirmed_cases")) \
              .withColumn("log_deaths", log_count("new_confirmed_deaths"))
    if a.event_flag:
        out = out.withColumn(a.event_flag, event_flag("date", a.window_start, a.window_end))
    return out


def split_by_file(rows: DataFrame, test_size: float) -> DataFrame:
    """Per file, rows in sheet order; the last ceil(test_size * n) are 'test'.

    The window is per workbook, whose size is bounded by its sheet."""
    w = Window.partitionBy("file_id").orderBy("source_row")
    n = F.count(F.lit(1)).over(Window.partitionBy("file_id"))
    rn = F.row_number().over(w)
    n_test = F.ceil(F.lit(float(test_size)) * n)
    return rows.withColumn("split", F.when(rn <= n - n_test, "train").otherwise("test"))


def accepted_panel(cells: DataFrame) -> DataFrame:
    """Typed rows of accepted workbooks with their kind, checkpointed: every
    analysis of a run starts from this small table instead of re-deriving
    the validation."""
    v = wb.validation(cells).where(F.col("status") == "accepted").select("file_id", "kind")
    return materialize(wb.typed_rows(cells).join(v, "file_id")
                       .join(wb.sheet_features(cells), ["file_id", "source_row"], "left"))


def sample_rows(cells: DataFrame, a: Analysis) -> DataFrame:
    """The rows an analysis fits, per accepted workbook of its kind.

    ``cells`` is either the raw cell table or the output of
    :func:`accepted_panel`."""
    panel = cells if "kind" in cells.columns else accepted_panel(cells)
    rows = _with_derived(panel.where(F.col("kind") == a.kind).drop("kind"), a)
    if a.sample in ("train", "train_test"):
        rows = split_by_file(rows, a.test_size if a.test_size is not None else 0.2)
        # files where either part would be empty give nothing
        sizes = rows.groupBy("file_id").agg(F.count(F.when(F.col("split") == "train", 1)).alias("tr"),
                                             F.count(F.when(F.col("split") == "test", 1)).alias("te"))
        rows = rows.join(sizes.where((F.col("tr") > 0) & (F.col("te") > 0)).select("file_id"),
                         "file_id", "left_semi")
        if a.sample == "train":
            rows = rows.where(F.col("split") == "train")
    elif a.sample == "event":
        rows = rows.where(in_window("date", a.window_start, a.window_end))
    return rows


def design_features(a: Analysis) -> tuple[list[str], list[str]]:
    """(term names, panel columns) of an analysis that lists its features."""
    return list(a.features), [FEATURE_COLUMNS.get(n, n) for n in a.features]


def designs(panel: DataFrame, a: Analysis, rows: DataFrame | None = None) -> list[tuple[list[str], list[str], DataFrame]]:
    """(term names, columns, rows) of the fits of an analysis.

    A feature list gives one design.  Features chosen by exclusion are all of a
    workbook's columns but date and target, in sheet order.  Workbooks with equally many share
    a design whose columns are numbered; :func:`named_terms` gives them their headers."""
    rows = sample_rows(panel, a) if rows is None else rows
    if a.features is not None:
        return [(*design_features(a), rows)]
    widths = panel.where(F.col("kind") == a.kind).select("n_features").distinct().collect()
    flag = [a.event_flag] if a.event_flag else []
    out = []
    for n in sorted(r.n_features for r in widths if r.n_features) or [len(wb.LAG2_FEATURES)]:
        columns = [f"feature_{k}" for k in range(1, n + 1)]
        values = {c: F.col("features")[k] for k, c in enumerate(columns, 1)}
        out.append(([*columns, *flag], [*columns, *flag], rows.where(F.col("n_features") == n).withColumns(values)))
    return out


def named_terms(cells: DataFrame, a: Analysis, coefs: DataFrame) -> DataFrame:
    """Replace numbered features by the headers of each workbook."""
    if a.features is not None:
        return coefs
    order = wb.feature_order(cells).select("file_id", F.concat(F.lit("feature_"), "position").alias("term"), "feature")
    return (coefs.join(order, ["file_id", "term"], "left")
            .withColumn("term", F.coalesce("feature", "term")).drop("feature"))


def _fit_design(a: Analysis, names: list[str], cols: list[str], rows: DataFrame):
    return fit(rows, a.target, cols, names=names, keys=["file_id"], intercept="auto",
               covariance=a.covariance, carry=["source_row"])


def analysis_fit(cells: DataFrame, a: Analysis, rows: DataFrame | None = None):
    """The single fit of an analysis that lists its features."""
    return _fit_design(a, *design_features(a), sample_rows(cells, a) if rows is None else rows)


def coefficient_table(cells: DataFrame, a: Analysis, stat_name: str) -> DataFrame:
    coefs = _union([_fit_design(a, *design).coefficients(stat_name) for design in designs(accepted_panel(cells), a)])
    return named_terms(cells, a, coefs).select(
        "file_id", "position", "term", "coef", "std_err", stat_name, "p_value", "ci_low", "ci_high")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_cells")


# ---------------------------------------------------------------------------
# registered jobs: workbook tables


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per data row of every workbook without repeated headers."""
    return wb.ingest(_cells(spark, tables_dir))


def write_ingested(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the panel table, and the files that ingestion rejected with their reasons."""
    cells = _cells(spark, tables_dir)
    wb.ingest(cells).write.mode("overwrite").parquet(f"{out_dir}/panel")
    wb.rejections(cells).write.mode("overwrite").parquet(f"{out_dir}/rejected")


def workbook_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbooks that ingestion rejects, with their names and the reason."""
    return wb.rejections(_cells(spark, tables_dir))


def workbook_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook: kind, data rows, bad required cells, status and reason."""
    return wb.validation(_cells(spark, tables_dir))


def write_validated(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write accepted and rejected workbooks' cells apart (quarantine)."""
    cells = _cells(spark, tables_dir)
    status = wb.validation(cells).select("file_id", "status")
    cells.join(status, "file_id").write.mode("overwrite").partitionBy("status").parquet(out_dir)


def features_by_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook, every header except date and index_return, in sheet order."""
    return wb.feature_order(_cells(spark, tables_dir))


def features_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event workbooks projected to the target and the named features in list order."""
    cells = _cells(spark, tables_dir)
    kinds = wb.files(cells).where(F.col("kind") == "event").select("file_id")
    rows = wb.ingest(cells).join(kinds, "file_id", "left_semi")
    return rows.select("file_id", "source_row", F.col("index_return").cast("double").alias("index_return"),
                       *wb.LAG2_FEATURES, "monthly_average")


def target_column(spark: SparkSession, tables_dir: str, target: str = wb.TARGET) -> DataFrame:
    """The response of each workbook row as a double, beside the row identity."""
    cells = _cells(spark, tables_dir)
    column = wb.HEADER_COLUMNS.get(target)
    has_target = wb.files(cells).where(F.array_contains("header_set", target)).select("file_id")
    rows = wb.ingest(cells).join(has_target, "file_id", "left_semi")
    value = F.col(column).cast("double") if column else F.lit(None).cast("double")
    return rows.select("file_id", "source_row", value.alias("target"))


def event_subsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-window rows (both ends inclusive) of every ingested workbook."""
    return wb.ingest(_cells(spark, tables_dir)).where(in_window("date", *WINDOW))


def intercept_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-window sample of an event workbook, whether a constant is
    added or which constant feature plays its role."""
    cells = _cells(spark, tables_dir)
    rows = _with_derived(sample_rows(cells, EVENT_ONLY), EVENT_ONLY)
    names, cols = design_features(EVENT_ONLY)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    stats = rows.groupBy("file_id").agg(*aggs)
    first_const = F.lit(None).cast("string")
    for i in reversed(range(len(cols))):
        is_const = (F.col(f"lo{i}") == F.col(f"hi{i}")) & (F.col(f"lo{i}") != 0)
        first_const = F.when(is_const, F.lit(names[i])).otherwise(first_const)
    return stats.select("file_id", "n_rows", first_const.isNull().alias("added"),
                        F.coalesce(first_const, F.lit("const")).alias("intercept_term"))


def workbook_reuploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names uploaded under two or more file ids, and whether all copies hold
    the same cells.

    Exact comparison without pairing files: every file's cells are joined to
    the cells of the first file of its name on the full cell content; a copy
    is identical when all its cells match and it has as many cells.
    """
    cells = _cells(spark, tables_dir)
    content = ["sheet_index", "row_index", "col_index", "cell_type", "value", "style"]
    names = (cells.groupBy("file_name", "file_id").agg(F.count(F.lit(1)).alias("n_cells")))
    groups = names.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_files"),
                                            F.min("file_id").alias("first_file_id"))
    multi = groups.where(F.col("n_files") >= 2)
    first_cells = (cells.join(multi.select("file_name", F.col("first_file_id").alias("file_id")),
                              ["file_name", "file_id"], "left_semi")
                   .select("file_name", *[F.col(c).alias(f"f_{c}") for c in content]))
    all_cells = cells.join(multi.select("file_name"), "file_name", "left_semi")
    cond = [all_cells["file_name"] == first_cells["file_name"]]
    cond += [all_cells[c].eqNullSafe(first_cells[f"f_{c}"]) for c in content]
    matched = (all_cells.join(first_cells, cond, "left")
               .groupBy(all_cells["file_name"], all_cells["file_id"])
               .agg(F.count(F.lit(1)).alias("n_cells"), F.count(F.col("f_row_index")).alias("n_matched")))
    first_n = names.join(multi.select("file_name", F.col("first_file_id").alias("file_id")),
                         ["file_name", "file_id"], "left_semi").select("file_name", F.col("n_cells").alias("n_first"))
    same = (matched.join(first_n, "file_name")
            .groupBy("file_name")
            .agg(F.min((F.col("n_cells") == F.col("n_first")) & (F.col("n_matched") == F.col("n_cells")))
                 .alias("same_content")))
    return multi.join(same, "file_name").select("file_name", "n_files", "first_file_id", "same_content")


# ---------------------------------------------------------------------------
# registered jobs: models


def holdout_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lag2 workbook: fit on the first 80% of months, R^2 on both parts."""
    a = HOLDOUT
    return _union([_holdout_scores(a, *design) for design in designs(accepted_panel(_cells(spark, tables_dir)), a)])


def _holdout_scores(a: Analysis, names: list[str], cols: list[str], rows: DataFrame) -> DataFrame:
    f = fit(rows.where(F.col("split") == "train"), a.target, cols, names=names, keys=["file_id"],
            intercept="add", covariance="none", min_norm="centred")
    pred = f.predict(rows).withColumn("residual", F.col(a.target) - F.col("fitted"))
    agg = pred.groupBy("file_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("residual") * F.col("residual")).alias("ssr"),
        (F.var_pop(a.target) * F.count(F.lit(1))).alias("sst"))
    r2 = (F.when(F.col("n_rows") < 2, F.lit(None))
          .when(F.col("sst") == 0, F.when(F.col("ssr") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("ssr") / F.col("sst")))
    return agg.select("file_id", "split", "n_rows", F.lit(len(cols)).cast("int").alias("n_features"),
                      r2.cast("double").alias("r2"))


def baseline_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lag2 workbook: classical OLS on the first 80% of months."""
    return coefficient_table(_cells(spark, tables_dir), BASELINE, "t")


def event_dummy_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline model plus the 0/1 event flag ``COVID`` as the last term."""
    return coefficient_table(_cells(spark, tables_dir), EVENT_DUMMY, "t")


def event_dummy_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event workbook: HC3 OLS on the five base features and the event flag."""
    return coefficient_table(_cells(spark, tables_dir), EVENT_ROBUST, "z")


def event_intensity_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event workbook: HC3 OLS on base features, monthly average and log counts."""
    return coefficient_table(_cells(spark, tables_dir), INTENSITY_ROBUST, "z")


def event_only_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intensity model fitted on event-window months only."""
    return coefficient_table(_cells(spark, tables_dir), EVENT_ONLY, "z")


def _fitted_specs(spark: SparkSession, tables_dir: str):
    cells = _cells(spark, tables_dir)
    specs = analyses_from_specs(read_table(spark, tables_dir, "model_specs"))
    return cells, accepted_panel(cells), [a for a in specs if a.covariance in ("classical", "hc3")]


def fit_analyses(panel: DataFrame, analyses: list[Analysis]) -> list[tuple]:
    """Fit every analysis over ``panel``, the fits submitted together.  Returns (analysis, fit) pairs.

    The analyses are independent.  Each fit runs its passes (moments,
    solve, residual sums) as eager Spark jobs and pins its summary, one row
    per workbook.  Submitting them from a small pool of driver threads lets
    the scheduler run their stages side by side instead of one after
    another; the work itself stays in Spark tasks."""
    from concurrent.futures import ThreadPoolExecutor
    if not analyses:
        return []
    spark = panel.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    todo = [(a, *design) for a in analyses for design in designs(panel, a)]
    with ThreadPoolExecutor(max_workers=min(len(todo), 8)) as pool:
        return list(pool.map(lambda x: (x[0], _fit_design(*x).pin_summary()), todo))


def model_spec_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured analysis on every matching workbook, one combined
    coefficient table with the statistic and its distribution."""
    cells, panel, specs = _fitted_specs(spark, tables_dir)
    parts = []
    for a, f in fit_analyses(panel, specs):
        coefs = named_terms(cells, a, f.coefficients("statistic"))
        dist = "t" if a.covariance == "classical" else "normal"
        parts.append(coefs.select(F.lit(a.spec_id).cast("long").alias("spec_id"), "file_id", "position",
                                  "term", "coef", "std_err", "statistic", "p_value", "ci_low", "ci_high",
                                  F.lit(dist).alias("distribution")))
    return _union(parts)


def write_spec_results(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the combined coefficient table partitioned by spec, and the fit
    statistics; a rerun replaces each spec's partition whole."""
    for name, results in [("coefficients", model_spec_runner), ("fit_statistics", workbook_fit_statistics)]:
        results(spark, tables_dir).write.option("partitionOverwriteMode", "static").mode("overwrite") \
            .partitionBy("spec_id").parquet(f"{out_dir}/{name}")


def workbook_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured analysis and workbook: the fit statistics block."""
    cells, panel, specs = _fitted_specs(spark, tables_dir)
    parts = []
    for a, f in fit_analyses(panel, specs):
        s = f.summary
        robust = a.covariance == "hc3"
        parts.append(s.select(
            F.lit(a.spec_id).cast("long").alias("spec_id"), "file_id", "n", "df_model", "df_resid",
            "r2", "adj_r2",
            F.col("wald_f" if robust else "f_stat").alias("f_stat"),
            F.col("wald_p_value" if robust else "f_p_value").alias("f_p_value"),
            "log_likelihood", "aic", "bic", "condition_number", "covariance", "warning"))
    return _union(parts)


def workbook_residual_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured analysis and workbook: Durbin-Watson in sheet order and
    residual normality statistics."""
    cells, panel, specs = _fitted_specs(spark, tables_dir)
    parts = []
    for a, f in fit_analyses(panel, specs):
        dw = f.durbin_watson(["source_row"]).select("file_id", F.col("dw").alias("durbin_watson"))
        s = f.summary.select("file_id", "skewness", "kurtosis", "jarque_bera", "jb_p_value",
                             "omnibus", "omnibus_p_value")
        parts.append(s.join(dw, "file_id").select(
            F.lit(a.spec_id).cast("long").alias("spec_id"), "file_id", "durbin_watson", "skewness",
            "kurtosis", "jarque_bera", "jb_p_value", "omnibus", "omnibus_p_value"))
    return _union(parts)


def leverage_and_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-workbook row: fitted value, residual, leverage and HC3 weight
    of the event-dummy model."""
    f = analysis_fit(_cells(spark, tables_dir), EVENT_ROBUST)
    return f.residual_rows().select("file_id", "source_row", "fitted", "residual", "leverage", "hc3_weight")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# refits: walk-forward and leave-one-out


def _design_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    return rows.select("file_id", "source_row", F.col("index_return").cast("double").alias("actual"),
                       *[F.col(c).cast("double").alias(f"_x{j}") for j, c in enumerate(cols)])


def walk_forward_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lag2 workbook: for every origin t from k+2 to n-1, fit on rows
    1..t (sheet order) and predict row t+1 out of sample."""
    from eventlens.operators.least_squares import predict
    from eventlens.operators.refits import expanding_fits
    a = HOLDOUT
    panel = accepted_panel(_cells(spark, tables_dir))
    parts = []
    for _, cols, rows in designs(panel, a, rows=panel.where(F.col("kind") == a.kind)):
        sol, spec = expanding_fits(rows, "file_id", "source_row", a.target, cols, min_rows=len(cols) + 2)
        numbered = _design_rows(rows, cols).withColumn(
            "origin", (F.row_number().over(Window.partitionBy("file_id").orderBy("source_row")) - 1).cast("int"))
        parts.append(predict(sol, numbered, spec, out="predicted"))
    return _union(parts).select(
        "file_id", "source_row", F.col("origin").alias("origin_rows"), "actual",
        "predicted", (F.col("actual") - F.col("predicted")).alias("error"))


def walk_forward_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lag2 workbook: mean squared one-step error and out-of-sample R^2
    (about the mean of the predicted months; null when these do not vary)."""
    wf = walk_forward_validation(spark, tables_dir)
    return wf.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.avg(F.col("error") * F.col("error")).alias("mse"),
        (F.lit(1.0) - F.try_divide(F.sum(F.col("error") * F.col("error")),
                                   F.var_pop("actual") * F.count(F.lit(1)))).alias("oos_r2"))


def leave_one_out_refits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event workbook and month: the event-dummy model's coefficients
    refitted without that month, and their change from the full fit."""
    from eventlens.operators.refits import leave_one_out_fits
    cells = _cells(spark, tables_dir)
    a = EVENT_ROBUST
    panel = accepted_panel(cells)
    rows = sample_rows(panel, a)
    names, cols = design_features(a)
    sol, spec = leave_one_out_fits(rows, "file_id", "source_row", a.target, cols)
    full = analysis_fit(panel, a, rows=rows).solution
    p = len(cols)
    terms = ["const", *names]
    full_b = full.select("file_id", *[F.col(f"s_b{t}").alias(f"f_b{t}") for t in range(p + 1)])
    per = sol.join(full_b, "file_id")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("position"), F.lit(terms[t]).alias("term"),
                 F.col(f"s_b{t}").alias("coef"), (F.col(f"s_b{t}") - F.col(f"f_b{t}")).alias("delta"))
        for t in range(p + 1)]))
    return per.select("file_id", "source_row", stacked.alias("c")).select(
        "file_id", "source_row", F.col("c.position").cast("int").alias("position"), "c.term", "c.coef", "c.delta")
