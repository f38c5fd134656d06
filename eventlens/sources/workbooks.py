"""Uploaded workbooks: from stored cells to a typed monthly panel.

The cell table holds one row per stored cell of every uploaded workbook
(file, sheet, row, column, type, raw text, style).  Only the first sheet
counts; its row 0 holds the headers and rows 1 and up the data.  Headers are
trimmed of surrounding white space and matched case-sensitively, so
``Monthly Average`` and ``Monthly Average `` are one column -- and a file
holding both has a repeated header and is rejected.

All steps are joins and aggregations keyed by file (and row), so a very
large workbook spreads over many tasks by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import strip_ws

# Known headers (after trimming) and the panel column each one fills.
HEADER_COLUMNS = {
    "date": "date",
    "index_return": "index_return",
    "retail_sales_change_lag2": "retail_sales_change_lag2",
    "repo_rate_change_lag2": "repo_rate_change_lag2",
    "unemployment_change_lag2": "unemployment_change_lag2",
    "pmi_change_lag2": "pmi_change_lag2",
    "benchmark_return": "benchmark_return",
    "Monthly Average": "monthly_average",
    "New Confirmed Cases": "new_confirmed_cases",
    "New Confirmed Deaths": "new_confirmed_deaths",
}
LAG2_FEATURES = ["retail_sales_change_lag2", "repo_rate_change_lag2", "unemployment_change_lag2",
                 "pmi_change_lag2", "benchmark_return"]
DATE, TARGET = "date", "index_return"
REQUIRED = {
    "lag2_results": [DATE, TARGET, *LAG2_FEATURES],
    "event": [DATE, TARGET, *LAG2_FEATURES, "Monthly Average", "New Confirmed Cases", "New Confirmed Deaths"],
}
PANEL_COLUMNS = ["file_id", "file_name", "source_row", "date", "index_return",
                 "retail_sales_change_lag2", "repo_rate_change_lag2", "unemployment_change_lag2",
                 "pmi_change_lag2", "benchmark_return", "monthly_average",
                 "new_confirmed_cases", "new_confirmed_deaths"]
# Day 0 of spreadsheet serial dates (the 1900 date system as stored).
SERIAL_EPOCH = "1899-12-30"
# The last serial day number: 9999-12-31.
LAST_SERIAL = 2958465
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def workbook_kind(file_name) -> F.Column:
    """``lag2_results`` or ``event`` from the file name, else null."""
    return (F.when(F.col(file_name).contains("panel_lag2"), "lag2_results")
            .when(F.col(file_name).contains("panel_event"), "event"))


def first_sheet(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("sheet_index") == 0)


def headers(cells: DataFrame) -> DataFrame:
    """(file_id, col_index, header): trimmed texts of row 0 of the first sheet."""
    return (first_sheet(cells).where(F.col("row_index") == 0)
            .select("file_id", "col_index", strip_ws("value").alias("header")))


def header_summary(cells: DataFrame) -> DataFrame:
    """Per file with a header row: header count, distinct header count and
    the set of headers.  Reads only the header cells (a pushed-down filter
    on sheet and row index)."""
    return headers(cells).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_headers"),
        F.count_distinct("header").alias("n_distinct"),
        F.collect_set("header").alias("header_set"))


def files(cells: DataFrame) -> DataFrame:
    """One row per file: name, kind, whether a header repeats after
    trimming, and the set of headers."""
    names = cells.groupBy("file_id").agg(F.min("file_name").alias("file_name"))
    h = header_summary(cells)
    return (names.join(h, "file_id", "left")
            .select("file_id", "file_name", workbook_kind("file_name").alias("kind"),
                    (F.coalesce(F.col("n_headers"), F.lit(0)) > F.coalesce(F.col("n_distinct"), F.lit(0)))
                    .alias("duplicate_header"),
                    F.coalesce(F.col("header_set"), F.array().cast("array<string>")).alias("header_set")))


def cell_number(cell_type, value) -> F.Column:
    """A cell's number: a number cell, or text that parses as a decimal."""
    v = F.col(value)
    text_number = F.when(v.rlike(DECIMAL_TEXT), F.trim(v).try_cast("double"))
    return F.when(F.col(cell_type) == "n", v.try_cast("double")).otherwise(text_number)


def cell_date(cell_type, value) -> F.Column:
    """A cell's date: a serial day number (number cell or decimal text,
    counted from 1899-12-30) or ISO text."""
    num = cell_number(cell_type, value)
    serial = F.when(num.between(0, LAST_SERIAL),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(num).try_cast("int")))
    iso = F.trim(F.col(value)).try_cast("date")
    return F.when(num.isNotNull(), serial).otherwise(iso)


def data_cells(cells: DataFrame) -> DataFrame:
    """Data cells of the first sheet with their trimmed header, parsed number
    and parsed date."""
    h = headers(cells)
    data = first_sheet(cells).where(F.col("row_index") >= 1)
    return (data.join(h, ["file_id", "col_index"], "left")
            .select("file_id", "file_name", F.col("row_index").alias("source_row"), "col_index",
                    "header", cell_number("cell_type", "value").alias("num"),
                    F.when(F.col("header") == DATE, cell_date("cell_type", "value")).alias("day")))


def typed_rows(cells: DataFrame) -> DataFrame:
    """One typed row per data row with at least one cell, for every file
    (before any rejection)."""
    d = data_cells(cells)
    aggs = []
    for header, column in HEADER_COLUMNS.items():
        is_col = F.col("header") == header
        if column == "date":
            aggs.append(F.max(F.when(is_col, F.col("day"))).alias(column))
        elif column.startswith("new_confirmed"):
            aggs.append(F.max(F.when(is_col, F.col("num"))).try_cast("long").alias(column))
        else:
            aggs.append(F.max(F.when(is_col, F.col("num"))).alias(column))
    return (d.groupBy("file_id", "source_row")
            .agg(F.min("file_name").alias("file_name"), *aggs)
            .select(*PANEL_COLUMNS))


def ingest(cells: DataFrame) -> DataFrame:
    """Typed panel rows of every workbook whose headers are distinct."""
    ok = files(cells).where(~F.col("duplicate_header")).select("file_id")
    return typed_rows(cells).join(ok, "file_id", "left_semi")


def rejections(cells: DataFrame) -> DataFrame:
    """The workbooks that :func:`ingest` leaves out, one row each with its name and the reason."""
    return files(cells).where("duplicate_header").select("file_id", "file_name", F.lit("duplicate_header").alias("reason"))


def validation(cells: DataFrame) -> DataFrame:
    """Per file: kind, data rows, bad required cells, status and reason.

    Bad cells count, over data rows and required columns, cells that are absent
    or not a number (for the date: not a date).  All cells of a column that the
    file lacks are absent; under a repeated header, one valid cell is enough.
    """
    f = files(cells)
    d = data_cells(cells)
    rows = d.groupBy("file_id").agg(F.count_distinct("source_row").alias("n_rows"))
    # cells of required columns that hold a valid value, per file
    ok_cell = (F.when(F.col("header") == DATE, F.col("day").isNotNull())
               .otherwise(F.col("num").isNotNull()))
    all_required = sorted(set(REQUIRED["event"]))
    good = (d.where(F.col("header").isin(*all_required))
            .join(f.select("file_id", "kind"), "file_id")
            .where(F.col("header").isin(*REQUIRED["lag2_results"]) | (F.col("kind") == "event"))
            .where(ok_cell).groupBy("file_id").agg(F.count_distinct("source_row", "header").alias("n_good")))
    lag2_req = F.array(*[F.lit(c) for c in REQUIRED["lag2_results"]])
    event_req = F.array(*[F.lit(c) for c in REQUIRED["event"]])
    required = F.when(F.col("kind") == "event", event_req).otherwise(lag2_req)
    present = F.size(F.array_intersect(required, F.col("header_set")))
    missing = present < F.size(required)
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    n_bad = (n_rows * F.size(required) - F.coalesce(F.col("n_good"), F.lit(0))).cast("long")
    status_reason = (F.when(F.col("duplicate_header"), F.lit("duplicate_header"))
                     .when(missing, F.lit("missing_column"))
                     .when(n_bad > 0, F.lit("bad_values")))
    return (f.join(rows, "file_id", "left").join(good, "file_id", "left")
            .select("file_id", "kind", n_rows.alias("n_rows"), n_bad.alias("n_bad_cells"),
                    F.when(status_reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                    status_reason.alias("reason")))


def accepted_rows(cells: DataFrame, kind: str | None = None) -> DataFrame:
    """Typed rows of workbooks that pass validation (optionally of one kind)."""
    v = validation(cells).where(F.col("status") == "accepted")
    if kind is not None:
        v = v.where(F.col("kind") == kind)
    return typed_rows(cells).join(v.select("file_id", "kind"), "file_id", "left_semi")


def feature_order(cells: DataFrame, exclude=(DATE, TARGET)) -> DataFrame:
    """Per file, every header except the excluded ones, numbered from 1 in
    sheet order.  Files with a repeated header, or lacking an excluded
    header, give no rows.  Only header cells are read."""
    h = headers(cells)
    has_all = F.lit(True)
    for name in exclude:
        has_all = has_all & F.array_contains("header_set", name)
    repeated = F.col("n_headers") > F.col("n_distinct")
    ok = header_summary(cells).where(~repeated & has_all).select("file_id")
    from pyspark.sql import Window
    w = Window.partitionBy("file_id").orderBy("col_index")
    return (h.join(ok, "file_id", "left_semi").where(~F.col("header").isin(*exclude))
            .select("file_id", F.row_number().over(w).cast("int").alias("position"),
                    F.col("header").alias("feature")))


def sheet_features(cells: DataFrame) -> DataFrame:
    """The numbers of every feature column, whatever its name: per file and data row, ``features`` maps
    positions of :func:`feature_order` to values, and ``n_features`` counts the file's feature columns."""
    order = feature_order(cells)
    widths = order.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("n_features"))
    return (data_cells(cells).join(order.withColumnRenamed("feature", "header"), ["file_id", "header"])
            .groupBy("file_id", "source_row")
            .agg(F.map_from_entries(F.collect_list(F.struct("position", "num"))).alias("features"))
            .join(widths, "file_id"))
