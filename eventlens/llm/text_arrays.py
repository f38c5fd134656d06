"""Whole text columns as NumPy arrays: words, hashes of word runs, winnowed anchors.

Tasks receive Arrow batches. Their text is cut into blocks of whole documents, and each block
is handled with a few array operations instead of a loop over words. A block holds about
``BLOCK_BYTES`` of text (or one longer document), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes between words: blanks and line ends only.
BLANKS = _separators((0x20, 0x20), (0x09, 0x0D))
#: Bytes between words: all ASCII but letters and digits.
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_byte_values = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
#: One random number for each byte; in the second table capital letters count as small ones.
EXACT_BYTES = _byte_values
FOLDED_BYTES = _byte_values.copy()
FOLDED_BYTES[0x41:0x5B] = _byte_values[0x61:0x7B]


@dataclass
class Block:
    """Rows ``first_row`` and following of a batch: their bytes, and where each row begins."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole rows. Null counts as empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def find_words(block: Block, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of every word, and the index of the first word of every row (and the total)."""
    if not len(block.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(block) + 1, np.int64)
    inside = ~separators[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, block.bounds)


def _power_table(kind: str, n: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < n:
        steps = np.full(max(n, 2 * len(table)), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RunHasher:
    """Hashes of any runs of symbols, each in constant time, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power_table("up", len(symbols)), out=self.sums[1:])

    def __call__(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power_table("down", len(self.sums))
        return mixed((self.sums[ends] - self.sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` symbols, by its first symbol."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        down = _power_table("down", len(self.sums))
        return mixed((self.sums[size:] - self.sums[:n]) * down[:n] + np.uint64(size))


def hash_words(block: Block, begins: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT_BYTES) -> np.ndarray:
    return RunHasher(values[block.data])(begins, ends)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        done += step
    return x


def anchor_runs(hasher: RunHasher, firsts: np.ndarray, window: int, gram: int,
                only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowing: name each window of symbols after its least gram, and join equal neighbours.

    ``firsts`` holds the first symbol of each row, then the total. Returns, for each run of
    windows with one anchor, the first window, the end (exclusive) and the anchor. A window's
    anchor follows from its own symbols, so equal windows have equal anchors wherever they stand.
    ``only`` marks the symbols where windows of interest begin; by default all are.
    """
    least = sliding_minimum(hasher.windows(gram), window - gram + 1)
    if not len(least):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    row_ends = np.repeat(firsts[1:], np.diff(firsts))[:len(least)]
    valid = np.arange(window, window + len(least)) <= row_ends
    if only is not None:
        valid &= only[:len(least)]
    change = least[1:] != least[:-1]
    begins, ends = valid.copy(), valid.copy()
    begins[1:] &= change | ~valid[:-1]
    ends[:-1] &= change | ~valid[1:]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, least[begins]


def anchor_places(hasher: RunHasher, window: int, gram: int) -> np.ndarray:
    """All places whose gram is the least of some window that holds it."""
    grams, width = hasher.windows(gram), window - gram + 1
    edge = np.full(width - 1, ~np.uint64(0))
    most = ~sliding_minimum(np.concatenate((edge, ~sliding_minimum(grams, width), edge)), width)
    return np.flatnonzero(grams == most) if len(most) == len(grams) else np.zeros(0, np.int64)


def covered(begins: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the given spans."""
    change = np.bincount(begins, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's long."""
    return pa.array(x.view(np.int64))
