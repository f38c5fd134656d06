"""Score texts for toxicity with logistic regression, trained by FTRL-proximal on hashed word n-grams.

Features are the words, neighbouring pairs and pairs with one word between them, each hashed to one of ``2**BITS``
places. Every feature has a learning rate of its own, and the L1 penalty leaves all but a few weights at zero. So
the weights are small enough to send to every task, whatever the size of the corpus.

Training runs in parallel: each part of the labelled documents trains from the common state, and the changes of all
parts are added up for each feature. A text's part, and its place there, follow from the text alone, so the weights do
not depend on the size of the cluster. Copies of a text count once. This is repeated ``PASSES`` times. The L1 penalty is held against the common
gradient sums, so a word that is rare in every part is learnt if all parts together have enough documents with it.
Weights are averaged by how much each part has learnt about the feature. Added up, they would overshoot, since every
part corrects the same errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.staging import stage
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

BITS = 20
PASSES = 6
#: Labelled documents that one part of the training holds.
PART_ROWS = 10_000
THRESHOLD = 0.3

RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 3.0, 0.1
#: A feature that every text has.
ALWAYS = 0


def _features(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every feature, repeats included."""
    begins, ends, firsts = ta.find_words(block, ta.PUNCTUATION)
    words = ta.hash_words(block, begins, ends, ta.FOLDED_BYTES)
    row = np.repeat(np.arange(len(block)), np.diff(firsts))
    rows, places = [np.arange(len(block)), row], [np.full(len(block), ALWAYS), words]
    for apart in (1, 2):
        together = row[apart:] == row[:-apart]
        rows.append(row[apart:][together])
        places.append(ta.mixed(words[:-apart] * np.uint64(2 * apart + 1) + words[apart:])[together])
    places = [places[0]] + [(p >> np.uint64(64 - BITS)).astype(np.int64) for p in places[1:]]
    return np.concatenate(rows), np.concatenate(places)


def _weights(sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The proximal step: weights from the gradient sums and the sums of squared gradients."""
    return np.where(np.abs(sums) > L1, (np.sign(sums) * L1 - sums) / ((SMOOTHING + np.sqrt(squares)) / RATE + L2), 0.0)


def _start_squares(sums: np.ndarray) -> np.ndarray:
    return np.where(np.abs(sums) > L1, 1.0, 0.0)


def _learn(batch: pa.RecordBatch, sums: np.ndarray, squares: np.ndarray) -> None:
    """Update the state with each row in turn."""
    labels = batch.column("label").to_numpy(zero_copy_only=False)
    for block in ta.text_blocks(batch.column("text")):
        row, place = _features(block)
        order = np.argsort(row, kind="stable")
        place, bounds = place[order], np.searchsorted(row[order], np.arange(len(block) + 1))
        for k in range(len(block)):
            at = np.unique(place[bounds[k]:bounds[k + 1]])
            s, q = sums[at], squares[at]
            w = _weights(s, q)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[block.first_row + k]
            sums[at] = s + error - (np.sqrt(q + error * error) - np.sqrt(q)) / RATE * w
            squares[at] = q + error * error


def _changes(start: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> pa.RecordBatch:
    """What a part has learnt about each feature that it has seen."""
    used = np.flatnonzero(sums != start)
    learnt = np.sqrt(squares[used]) - np.sqrt(_start_squares(start[used]))
    columns = {"start": start[used], "change": sums[used] - start[used], "learnt": learnt,
               "weighted": learnt * _weights(sums[used], squares[used])}
    return pa.record_batch({"place": used.astype(np.int32)} | {k: v.astype(np.float32) for k, v in columns.items()})


def _train(start: np.ndarray):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            parts = batch.column("part").to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(parts[1:] != parts[:-1]) + 1, [len(parts)]))
            for first, last in zip(edges[:-1], edges[1:]):
                if first < last and parts[first] != current:
                    if current is not None:
                        yield _changes(start, sums, squares)
                    current, sums, squares = parts[first], start.copy(), _start_squares(start)
                _learn(batch.slice(first, last - first), sums, squares)
        if current is not None:
            yield _changes(start, sums, squares)
    return train


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row once per batch, so that a text with very many copies is not sent on in all of them."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def _in_parts(texts: DataFrame, parts: int) -> DataFrame:
    """Deal distinct texts to parts of about equal size, each in an order that looks random.

    A file has a single row group, which Spark never splits. So every part reaches one task whole and in order, however
    many tasks read the files.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int").alias("part")
    dealt = texts.select("text", "label", part)
    dealt = dealt.mapInArrow(_distinct, dealt.schema).repartition(parts, "part").dropDuplicates(["part", "text", "label"])
    order = ["part", F.xxhash64("text", F.lit("order")), "text", "label"]
    return stage(dealt.sortWithinPartitions(*order), **{"parquet.block.size": 1 << 30})


#: Queries drop their shuffle files when they end, so the passes do not pile them up.
BRIEF_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Joins drop most rows without a partner before they shuffle, by a Bloom filter of 8 MB over the keys of the smaller side.
FILTERED_JOINS = {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in {
    "enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t",
    "expectedNumItems": "4000000", "numBits": str(1 << 26)}.items()}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for the queries that begin in here."""
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def train_weights(texts: DataFrame) -> np.ndarray:
    """Weights from ``texts(text, label)`` with labels 0 and 1. Without rows, all weights are 0."""
    ship_package(texts.sparkSession)
    texts = texts.select("text", "label").where("text is not null and label in (0, 1)")
    rows = texts.count()
    with _settings(texts.sparkSession, BRIEF_SHUFFLES):
        texts = _in_parts(texts, rows // PART_ROWS + 1)
    weights, sums = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for k in range(PASSES if rows else 0):
        # at most 2**BITS rows, however many documents there are
        with _settings(texts.sparkSession, BRIEF_SHUFFLES):
            learnt = texts.mapInArrow(_train(sums), "place int, start float, change float, learnt float, weighted float").groupBy(
                "place", "start").agg(*(F.sum(c).alias(c) for c in ("change", "learnt", "weighted"))).where(
                (F.abs("start") > L1) | (F.abs(F.col("start") + F.col("change")) > L1)).toPandas()
        # a weight of 0 stays where the common sum is within L1; others stay where no part has learnt anything
        place, total = learnt["place"].to_numpy(), (learnt["start"] + learnt["change"]).to_numpy()
        evidence = learnt["learnt"].to_numpy()
        new = np.where(evidence > 0, learnt["weighted"] / np.where(evidence > 0, evidence, 1), weights[place])
        untouched = weights != 0
        untouched[place] = False
        weights = np.where(untouched, weights, 0.0)
        weights[place] = new
        # start where the common weights are the solution of the proximal step
        sums = -weights * ((SMOOTHING + (weights != 0)) / RATE + L2) - np.sign(weights) * L1
        if k:
            # No part alone could pass L1, but all together do: the next document with the feature moves its weight.
            # The first pass is left out, as its sums are mostly of errors from before anything was learnt.
            waiting = new == 0
            sums[place[waiting]] = np.sign(total[waiting]) * L1 * (np.abs(total[waiting]) > L1)
    return weights


def _score(weights):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                row, place = _features(block)
                used = w[place] != 0
                pairs = np.unique(row[used] << BITS | place[used])
                total = np.bincount(pairs >> BITS, w[pairs & (1 << BITS) - 1], minlength=len(block))
                yield pa.record_batch({"id": batch.column("id")[block.first_row:block.first_row + len(block)],
                                       "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))})
    return score


def score_texts(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that each text is toxic: one row of id and score for each row of ``docs``.

    Null and empty texts get the score of a text without words. Null ids are returned as they are.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    weights = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return docs.mapInArrow(_score(weights), f"id {id_type}, score double").withColumnRenamed("id", id_column)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are not used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, with the labels of three quarters of the labelled documents."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    known = docs.where(~held_out(F.col("doc_id"))).join(labels.selectExpr("doc_id", "toxic as label"), "doc_id").select("text", "label")
    with _settings(spark, FILTERED_JOINS):
        weights = train_weights(known)
    return score_texts(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
