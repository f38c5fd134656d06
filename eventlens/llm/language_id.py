"""Name the language of texts with a bidirectional gated recurrent network over bytes.

A text is cut into windows of ``STEPS`` bytes. The network reads each window forwards and backwards, labels every
byte with language probabilities, and a document's probabilities are the mean over all its bytes.

The network is trained in NumPy, by backpropagation through time, on a sample of at most about
``SAMPLE_PER_LANGUAGE`` documents of each language. It has a few thousand weights, which every task receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import text_arrays as ta
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

SAMPLE_PER_LANGUAGE = 300
WINDOWS_PER_TEXT = 8
STEPS = 64
UNITS = 8
TRAINING_STEPS = 400
BATCH = 256
#: Windows that a task reads at once.
READ_AT_ONCE = 4096
PAD = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a linear layer over both states."""

    def __init__(self, languages: int):
        rng = np.random.default_rng(7)
        self.w = {}
        for d in "fb":
            self.w[f"in_{d}"] = rng.normal(0, 0.3, (256, 3 * UNITS)).astype(np.float32)
            self.w[f"gates_{d}"] = rng.normal(0, 0.3, (UNITS, 2 * UNITS)).astype(np.float32)
            self.w[f"state_{d}"] = rng.normal(0, 0.3, (UNITS, UNITS)).astype(np.float32)
        self.w["out"] = rng.normal(0, 0.3, (2 * UNITS, languages)).astype(np.float32)
        self.w["bias"] = np.zeros(languages, np.float32)

    def _read(self, windows: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """The state after each byte, as (step, window, unit)."""
        table, gates, state = (self.w[f"{k}_{d}"] for k in ("in", "gates", "state"))
        h = np.zeros((windows.shape[1], UNITS), np.float32)
        states = np.empty((*windows.shape, UNITS), np.float32)
        for t in range(STEPS) if d == "f" else range(STEPS - 1, -1, -1):
            x = table[windows[t]]
            zr = _sigmoid(x[:, :2 * UNITS] + h @ gates)
            z, r = zr[:, :UNITS], zr[:, UNITS:]
            c = np.tanh(x[:, 2 * UNITS:] + (r * h) @ state)
            if trace is not None:
                trace.append((t, h, z, r, c))
            h = h + z * (c - h)
            states[t] = h
        return states

    def log_odds(self, windows: np.ndarray) -> np.ndarray:
        half = self.w["out"]
        return self._read(windows, "f") @ half[:UNITS] + self._read(windows, "b") @ half[UNITS:] + self.w["bias"]

    def gradients(self, windows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all labelled bytes."""
        traces = {"f": [], "b": []}
        states = np.concatenate([self._read(windows, d, traces[d]) for d in "fb"], axis=2)
        p = states @ self.w["out"] + self.w["bias"]
        p = np.exp(p - p.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        p[:, np.arange(len(label)), label] -= 1
        p *= ((windows != PAD) / max(1, (windows != PAD).sum()))[..., None].astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        g["out"], g["bias"] = np.tensordot(states, p, ([0, 1], [0, 1])), p.sum(axis=(0, 1))
        back = p @ self.w["out"].T
        for d, part in (("f", slice(0, UNITS)), ("b", slice(UNITS, None))):
            gates, state = self.w[f"gates_{d}"], self.w[f"state_{d}"]
            dh = np.zeros_like(back[0][:, part])
            for t, h, z, r, c in reversed(traces[d]):
                dh = dh + back[t][:, part]
                dc = dh * z * (1 - c * c)
                drh = dc @ state.T
                dzr = np.concatenate((dh * (c - h) * z * (1 - z), drh * h * r * (1 - r)), axis=1)
                g[f"state_{d}"] += (r * h).T @ dc
                g[f"gates_{d}"] += h.T @ dzr
                np.add.at(g[f"in_{d}"], windows[t], np.concatenate((dzr, dc), axis=1))
                dh = dh * (1 - z) + drh * r + dzr @ gates.T
        return g

    def fit(self, windows: np.ndarray, label: np.ndarray) -> None:
        """Adam over random batches. ``windows`` is (step, window)."""
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, TRAINING_STEPS + 1):
            chosen = rng.integers(0, len(label), min(BATCH, len(label)))
            rate = 0.02 * (1 - step / (TRAINING_STEPS + 1)) + 0.001
            for k, g in self.gradients(windows[:, chosen], label[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)


def _windows(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block as (window, step), padded at the end of each row, and the row of each."""
    size = np.diff(block.bounds)
    count = -(-size // STEPS)
    row = np.repeat(np.arange(len(block)), count)
    first = block.bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STEPS
    at = first[:, None] + np.arange(STEPS)
    inside = at < block.bounds[row + 1][:, None]
    return np.where(inside, block.data[np.minimum(at, len(block.data) - 1)], PAD) if len(row) else np.zeros((0, STEPS), np.uint8), row


def train_network(texts: DataFrame) -> tuple[ByteNetwork, list[str]]:
    """Train on a bounded sample of ``texts(text, lang)`` with the same number of windows of each language.

    Copies of a text count once, and every language has at least one text in the sample. Without any text the network
    knows no language but ``und``.
    """
    ship_package(texts.sparkSession)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    texts = texts.where("text is not null and text <> '' and lang is not null").select("lang", "text", draw.alias("draw"))
    counts = {r.lang: r for r in texts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("n"), F.min("draw").alias("first")).collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork(1), ["und"]
    limits = [(lang, max(found.first, int(SAMPLE_PER_LANGUAGE / max(found.n, 1) * (1 << 30)))) for lang, found in counts.items()]
    chosen = F.col("draw") <= F.create_map(*[F.lit(x) for pair in limits for x in pair])[F.col("lang")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in ta.text_blocks(batch.column("text")):
                windows, row = _windows(block)
                step = np.maximum(1, np.bincount(row, minlength=len(block)) // WINDOWS_PER_TEXT)
                within = np.arange(len(row)) - np.searchsorted(row, row)
                some = (within % step[row] == 0) & (within // step[row] < WINDOWS_PER_TEXT)
                yield pa.record_batch({"lang": [langs[block.first_row + r] for r in row[some]], "window": [w.tobytes() for w in windows[some].astype(np.uint8)]})

    sample = texts.where(chosen).select("lang", "text").distinct().mapInArrow(cut, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    label = np.searchsorted(languages, sample["lang"])
    windows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, STEPS)
    rng, most = np.random.default_rng(3), int(np.bincount(label).max())
    even = np.concatenate([rng.permutation(np.resize(np.flatnonzero(label == k), most)) for k in range(len(languages)) if (label == k).any()])
    network = ByteNetwork(len(languages))
    network.fit(np.ascontiguousarray(windows[even].T), label[even])
    return network, languages


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, languages = model.value
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                total = np.zeros((len(block), len(languages)))
                windows, row = _windows(block)
                for k in range(0, len(row), READ_AT_ONCE):
                    part = np.ascontiguousarray(windows[k:k + READ_AT_ONCE].T)
                    p = np.exp(network.log_odds(part))
                    p *= ((part != PAD) / p.sum(axis=2))[..., None]
                    np.add.at(total, row[k:k + READ_AT_ONCE], p.sum(axis=0))
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                yield pa.record_batch({
                    "id": batch.column("id")[block.first_row:block.first_row + len(block)], "letters": batch.column("letters")[block.first_row:block.first_row + len(block)],
                    "lang_pred": [languages[k] for k in total.argmax(axis=1)], "score": total.max(axis=1)})
    return predict


def identify_languages(docs: DataFrame, network: ByteNetwork, languages: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest language of each text and its probability: one row for each row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0. Null ids are returned as they are.
    """
    ship_package(docs.sparkSession)
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), letters.alias("letters"))
    id_type = docs.schema["id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast((network, languages))
    return docs.mapInArrow(_predict(model), f"id {id_type}, letters boolean, lang_pred string, score double").select(
        F.col("id").alias(id_column), F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which are not used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    network, languages = train_network(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, network, languages).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
