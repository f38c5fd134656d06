"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as Parquet before the next one
starts, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, near_dedup, packing, quality_rules, substring_dedup
from eventlens.llm.staging import stage
from eventlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds. The documents stay, with what is left of their text."""
    return substring_dedup.cut_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return decontaminate.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every document to a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, tables_dir))
    return docs
