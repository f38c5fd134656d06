"""Remove byte strings that occur earlier in the corpus, within and across documents."""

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

WINDOW = 100
GRAM = 16


def _bytes(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    return ta.EXACT_BYTES[block.data], block.bounds


def _repeats_inside(block: ta.Block, window: int, gram: int) -> np.ndarray:
    """Which bytes lie in a string that begins earlier in the same row."""
    hasher = ta.RunHasher(ta.EXACT_BYTES[block.data])
    run, run_end, anchor = ta.anchor_runs(hasher, block.bounds, window, gram)
    # a string can only repeat where its anchor stands at two places of the row
    place = ta.anchor_places(hasher, window, gram)
    row = np.searchsorted(block.bounds, place, side="right") - 1
    name = np.sort(ta.mixed(hasher(place, place + gram) + row.astype(np.uint64)))
    row = np.searchsorted(block.bounds, run, side="right") - 1
    again = np.isin(ta.mixed(anchor + row.astype(np.uint64)), name[1:][name[1:] == name[:-1]])
    run, n, row = run[again], (run_end - run)[again], row[again]
    place = np.repeat(run - np.cumsum(n) + n, n) + np.arange(n.sum())
    row, value = np.repeat(row, n), hasher(place, place + window)
    order = np.lexsort((place, value, row))
    later = (value[order][1:] == value[order][:-1]) & (row[order][1:] == row[order][:-1])
    place = place[order[1:][later]]
    return ta.covered(place, place + window, len(block.data))


def _cut(window: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                gone = covered_symbols(batch, block, block.bounds, window) | _repeats_inside(block, window, gram)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = block.bounds[:-1][np.diff(block.bounds) > 0]
                begins[edges] = gone[edges]
                count = lambda x: np.concatenate(([0], np.cumsum(x)))[block.bounds]
                removed, kept, data = count(gone), count(~gone), memoryview(block.data[~gone].tobytes())
                yield pa.record_batch({
                    "id": batch.column("id")[block.first_row:block.first_row + len(block)], "n_bytes": np.diff(block.bounds),
                    "n_removed": np.diff(removed), "n_spans": np.diff(count(begins)),
                    "kept_sha256": [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(kept[:-1], kept[1:])],
                    "kept_bytes": [bytes(data[a:b]) for a, b in zip(kept[:-1], kept[1:])]})
    return cut


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut from each text the bytes of every ``window``-byte string that begins earlier.

    Earlier means in a document of smaller id, or further ahead in the same document. Strings are judged on the texts as
    given and never span two documents. Returns one row for each row of ``docs``: the id, n_bytes, n_removed, n_spans
    (removed runs), kept_sha256 and kept_bytes, which may begin or end inside a character.

    A null text counts as empty. A row with a null id only loses what it repeats itself. Rows that repeat an id must
    repeat its text; they are treated alike. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return repeated_spans(docs, _bytes, window, [min(GRAM, window), max(1, window * 4 // 5)]).mapInArrow(
        _cut(window, min(GRAM, window)), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary",
    ).withColumnRenamed("id", id_column)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document occur earlier in the corpus, and a digest of the others."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).drop("kept_bytes")
