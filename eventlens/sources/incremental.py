"""Incremental ingestion of newly arrived workbooks into the panel table.

A run writes the panel rows of its new files, then the list of these files with the reason for those it rejects. Only listed
files count. So a run that stops half-way leaves nothing that a reader sees, and its files are new to the next run. Batches may
arrive in any order and repeat files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources import workbooks as wb
from eventlens.sources.batches import store_batch, stored_rows

CELL_KEY = ["file_id", "sheet_index", "row_index", "col_index"]
FILES = "file_id long, file_name string, reason string"
PANEL = ("file_id long, file_name string, source_row int, date date, index_return double, retail_sales_change_lag2 double, "
         "repo_rate_change_lag2 double, unemployment_change_lag2 double, pmi_change_lag2 double, benchmark_return double, "
         "monthly_average double, new_confirmed_cases long, new_confirmed_deaths long")


def handled_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every file that a run has finished, with the reason if it was rejected."""
    return stored_rows(spark, f"{table_dir}/files", FILES)


def read_panel(spark: SparkSession, table_dir: str) -> DataFrame:
    """The panel rows of all handled files."""
    return stored_rows(spark, f"{table_dir}/panel", PANEL).join(
        handled_files(spark, table_dir).select("file_id", "batch"), ["file_id", "batch"], "left_semi").select(*wb.PANEL_COLUMNS)


def ingest_new_files(spark: SparkSession, cells: DataFrame, table_dir: str, run: int | str) -> None:
    """Add the files in ``cells`` that no other run has handled. A run that was stopped can be repeated under its name."""
    done = handled_files(spark, table_dir).where(F.col("batch") != str(run)).select("file_id")
    new = cells.join(done, "file_id", "left_anti").dropDuplicates(CELL_KEY)
    store_batch(wb.ingest(new), f"{table_dir}/panel", run)
    names = new.groupBy("file_id").agg(F.min("file_name").alias("file_name"))
    store_batch(names.join(wb.rejections(new).select("file_id", "reason"), "file_id", "left"), f"{table_dir}/files", run)
