"""Remove passages that documents share, by seed and extend.

Every passage of ``window`` words has one winnowed anchor, its least run of a few words, so
passages can only be equal where anchors are. The steps:

1. Seed: join the places of each anchor that several documents hold.
2. Extend: where every place of an anchor has the same words around it, all passages around it
   are decided at once. Where the words differ, each passage is compared by itself.
3. Cut: overlapping repeated passages merge into maximal repeats, which lose their words in
   every document but the first that holds them.

No pair of documents is ever listed: a passage that a third of all documents share costs one row
for each place where it stands. Anchors are counted before the shuffle, and Spark splits the join
on a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.repeats import covered_symbols, repeated_spans
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

WINDOW = 13
GRAM = 4


def _words(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    begins, ends, firsts = ta.find_words(block, ta.BLANKS)
    return ta.hash_words(block, begins, ends), firsts


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                begins, ends, firsts = ta.find_words(block, ta.BLANKS)
                gone = covered_symbols(batch, block, firsts, window)
                removed = np.concatenate(([0], np.cumsum(gone)))[firsts]
                joined, text = _kept(block, begins, ends, firsts, gone)
                rows = slice(block.first_row, block.first_row + len(block))
                yield pa.record_batch({
                    "row": batch.column("row")[rows], "n_words": np.diff(firsts), "n_removed": np.diff(removed),
                    "kept_sha256": [hashlib.sha256(x).hexdigest() for x in joined], "kept_text": text})
    return cut


def _kept(block: ta.Block, begins: np.ndarray, ends: np.ndarray, firsts: np.ndarray,
          gone: np.ndarray) -> tuple[list[memoryview], pa.Array]:
    """Of each row, the kept words joined by one blank, and the text without the other words."""
    n = len(block.data)
    kept = np.flatnonzero(~gone)
    last = np.zeros(len(begins), bool)  # the last kept word of a row has no blank behind it
    before = np.searchsorted(kept, firsts)
    last[kept[before[1:][np.diff(before) > 0] - 1]] = True
    blanks = ends[kept[~last[kept]]]
    data = block.data.copy()
    data[blanks] = 0x20
    stays = ta.covered(begins[kept], ends[kept], n)
    stays[blanks] = True
    bounds = np.concatenate(([0], np.cumsum(stays)))[block.bounds]
    data = data[stays].tobytes()
    joined = [memoryview(data)[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    lost = np.flatnonzero(gone)
    row_end = block.bounds[np.searchsorted(firsts, lost, side="right")]
    following = np.minimum(np.append(begins, n)[lost + 1], row_end)
    stays = ~ta.covered(begins[lost], following, n)
    bounds = np.concatenate(([0], np.cumsum(stays)))[block.bounds]
    text = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(block.data[stays]))
    return joined, text.cast(pa.string())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut from each document the words of every ``window``-word passage that a document of smaller id holds.

    Words are separated by blanks, tabs and line ends. Passages are judged on the texts as given. Returns one
    row for each row of ``docs``: the id as a long, n_words, n_removed, kept_sha256 (of the kept words joined by
    one blank) and kept_text (the text without the removed words and the blanks behind them).

    A null text counts as empty. A row with a null id loses nothing, and nothing is removed on its account.
    Rows that repeat an id must repeat its text; they are treated alike. Other columns are ignored.
    """
    return _without_repeats(docs, [], id_column, text_column, window).select(
        "row.*", "n_words", "n_removed", "kept_sha256", "kept_text")


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """All rows and columns of ``docs`` with the repeated passages cut from the text. Rules as in ``remove_repeats``."""
    others = [c for c in docs.columns if c != text_column]
    return _without_repeats(docs, others, id_column, text_column, window).select(
        *[F.col("kept_text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns])


def _without_repeats(docs: DataFrame, keep: list[str], id_column: str, text_column: str, window: int) -> DataFrame:
    """``row`` holds the columns to keep. Without any it holds the id, and all steps can share one shuffle of the texts."""
    ship_package(docs.sparkSession)
    row = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")] if keep else []
    docs = repeated_spans(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *row),
        _words, window, [min(GRAM, window)])
    if not keep:
        docs = docs.withColumn("row", F.struct(F.col("id").alias(id_column)))
    row_type = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(
        _cut(window), f"row {row_type}, n_words long, n_removed long, kept_sha256 string, kept_text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")
