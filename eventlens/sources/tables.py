"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Reads are lazy, so Catalyst pushes filters and column pruning into
the scan of whatever the calling job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "markets", "model_specs", "instruments", "ticks", "areas",
    "macro_releases", "case_reports", "sheet_cells",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one input table."""
    return spark.read.parquet(table_path(tables_dir, name))
