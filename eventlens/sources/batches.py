"""Tables that grow by batches.

Each batch is a folder that Spark's Parquet writer replaces as a whole, so a batch that is written again after a stop leaves
its rows once. Nothing is merged on writing. Jobs pick the valid version of each key when they read the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_batch(rows: DataFrame, table_dir: str, batch: int | str) -> None:
    """Write a batch, or replace it if it was written before."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch}")


def stored_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows stored so far, with the name of their ``batch``. A table without any batch is empty."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{table_dir}/batch=none")
    return spark.read.schema(f"{schema}, batch string").parquet(table_dir)
