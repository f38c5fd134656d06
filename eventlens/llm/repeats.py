"""Find passages that several documents hold, without listing pairs of documents.

Texts are rows of symbols: words, or bytes. Each passage of ``window`` symbols has one winnowed anchor, its least run
of ``gram`` symbols, so passages can only be equal where anchors are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.staging import stage

#: Values of all symbols of a block, and the first symbol of each row.
Symbols = Callable[[ta.Block], tuple[np.ndarray, np.ndarray]]

#: A span of ``n`` passages that begin at symbol ``first`` is kept as first << 32 | n << 1 | differs.
DIFFERS = 1


def spans_of(column: pa.Array, block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first symbol, number and "differs" mark of the spans listed for the rows of a block."""
    lists = column.slice(block.first_row, len(block))
    row = np.repeat(np.arange(len(block)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    code = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return row, code >> 32, (code & 0xFFFFFFFF) >> 1, code & DIFFERS


def _undecided(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows with a span that differs; all rows while no spans are known."""
    if "spans" not in batch.schema.names:
        return batch
    spans = batch.column("spans")
    differs = spans.flatten().to_numpy(zero_copy_only=False) & DIFFERS > 0
    return batch.take(pa.array(np.unique(pc.list_parent_indices(spans).to_numpy(zero_copy_only=False)[differs])))


def _seeds(symbols: Symbols, window: int, gram: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_undecided, batches):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for block in ta.text_blocks(batch.column("text")):
                values, firsts = symbols(block)
                hasher = ta.RunHasher(values)
                undecided = None
                if "spans" in batch.schema.names:
                    row, first, n, differs = spans_of(batch.column("spans"), block)
                    first = (firsts[row] + first)[differs > 0]
                    undecided = ta.covered(first, first + n[differs > 0], len(values))
                run, run_end, anchor = ta.anchor_runs(hasher, firsts, window, gram, undecided)
                row = np.searchsorted(firsts, run, side="right") - 1
                yield pa.record_batch({
                    "anchor": ta.signed(anchor), "id": ids[block.first_row + row],
                    "around": ta.signed(hasher(run, run_end + (window - 1))), "span": (run - firsts[row]) << 32 | (run_end - run) << 1})
    return seeds


def _passages(symbols: Symbols, window: int):
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_undecided, batches):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for block in ta.text_blocks(batch.column("text")):
                values, firsts = symbols(block)
                row, first, n, differs = spans_of(batch.column("spans"), block)
                row, first, n = row[differs > 0], first[differs > 0], n[differs > 0]
                place = np.repeat(firsts[row] + first - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                second = ta.RunHasher(ta.mixed(values)).windows(window)[place] >> np.uint64(33)
                yield pa.record_batch({
                    "passage": ta.signed(ta.RunHasher(values).windows(window)[place]), "second": second.astype(np.int32),
                    "id": ids[block.first_row + row], "span": (place - firsts[row]) << 32 | 2})
    return passages


def repeated_spans(docs: DataFrame, symbols: Symbols, window: int, grams: Sequence[int]) -> DataFrame:
    """Add to ``docs(id, text, ...)`` the spans that repeat a document of smaller id, in columns named ``spans_<k>``.

    1. Join the places of each anchor that several documents hold.
    2. Where every place of an anchor has the same symbols around it, all passages there are decided at once.
    3. Where they differ, places with equal surroundings form a class. Its first document stands for it, and the others
       repeat that one. Passages of the first documents get new anchors of the next, longer size in ``grams``. Longer
       anchors stand for fewer passages each, and fewer of them have different surroundings.
    4. What still differs after the last size is compared passage by passage.

    A passage that a third of all documents share costs one row for each place where it stands. Anchors are
    counted before the shuffle, and Spark splits the join on a frequent one.
    """
    texts = docs.select("id", "text").where("id is not null and text is not null")
    for k, gram in enumerate(grams):
        places = texts.mapInArrow(_seeds(symbols, window, gram), "anchor long, id long, around long, span long")
        shared = places.groupBy("anchor").agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id"),
            F.min("around").alias("low"), F.max("around").alias("high"),
        ).where("first_id < last_id").selectExpr("anchor", "first_id", "low <> high as differs")
        found = stage(places.join(shared, "anchor").where("differs or id > first_id").drop("first_id"))
        classes = found.where("differs").groupBy("anchor", "around").agg(F.min("id").alias("first_id"))
        docs = _with_spans(docs, found.where("not differs").select("id", "span").union(
            found.where("differs").join(classes, ["anchor", "around"]).selectExpr("id", "span | cast(id = first_id as int) as span")), k)
        # rows without spans are left out by the tasks: a filter here would keep Spark from reusing the shuffle of the texts
        texts = docs.select("id", "text", F.col(f"spans_{k}").alias("spans"))

    passages = texts.mapInArrow(_passages(symbols, window), "passage long, second int, id long, span long")
    firsts = passages.groupBy("passage", "second").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")
    return _with_spans(docs, passages.join(firsts, ["passage", "second"]).where("id > first_id").select("id", "span"), len(grams))


def _with_spans(docs: DataFrame, spans: DataFrame, k: int) -> DataFrame:
    return docs.join(spans.groupBy("id").agg(F.collect_list("span").alias(f"spans_{k}")), "id", "left")


def covered_symbols(batch: pa.RecordBatch, block: ta.Block, firsts: np.ndarray, window: int) -> np.ndarray:
    """Which symbols of a block lie in the repeated passages that ``repeated_spans`` lists."""
    gone = np.zeros(firsts[-1], bool)
    for name in (c for c in batch.schema.names if c.startswith("spans_")):
        row, first, n, differs = spans_of(batch.column(name), block)
        first = (firsts[row] + first)[differs == 0]
        gone |= ta.covered(first, first + n[differs == 0] + (window - 1), len(gone))
    return gone
