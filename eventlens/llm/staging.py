"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventlens.session import checkpoint_dir


def stage(df: DataFrame, **options: object) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage like a checkpoint. The rows are compressed, and Spark knows their real
    size afterwards, which matters where one step after another builds on the last. All tables of an
    application lie in one folder named after it, which can be deleted when the application has ended.
    ``options`` are those of the Parquet writer.
    """
    folder = f"staged-{df.sparkSession.sparkContext.applicationId}"
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{folder}/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
