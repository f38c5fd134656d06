"""Find benchmark text in training documents with suffix arrays, and remove those documents.

Each task sorts the word suffixes of its own block of documents: a shard of the training suffix
array. The suffixes of all benchmark items are looked up there by binary search. Suffixes that begin with
the same window of words are looked up once, however many items or places repeat them. Each place that
is found is looked up once in the sorted item suffixes, where its neighbours give the longest verbatim match.
Documents are neither shuffled nor held in memory beyond one block.

The benchmark travels to the tasks in parts of at most ``PART_CHARS`` characters. A larger benchmark is
searched part after part, so neither the driver nor a task holds more than one part in its search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm import text_arrays as ta
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

WINDOW = 10
PART_CHARS = 32_000_000

#: Words that a suffix is sorted by, with 16 bits of hash for each.
SORTED_WORDS = 4


def _sort_keys(words: np.ndarray) -> np.ndarray:
    short = np.concatenate((words >> np.uint64(48), np.zeros(SORTED_WORDS, np.uint64)))
    key = np.zeros(len(words), np.uint64)
    for k in range(SORTED_WORDS):
        key = key << np.uint64(16) | short[k:k + len(words)]
    return key


class ItemSuffixes:
    """All suffixes of the benchmark items of one part."""

    def __init__(self, texts: pa.Array, window: int):
        words, item = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        row = 0
        for block in ta.text_blocks(texts):
            starts, ends, firsts = ta.find_words(block, ta.PUNCTUATION)
            words.append(ta.hash_words(block, starts, ends, ta.FOLDED_BYTES))
            item.append(np.repeat(np.arange(row, row + len(block)), np.diff(firsts)))
            row += len(block)
        self.words, item = np.concatenate(words), np.concatenate(item)
        self.hasher = ta.RunHasher(self.words)
        size = np.bincount(item, minlength=row)
        self.left = np.cumsum(size)[item] - np.arange(len(item))
        #: words that a match needs: the window, or all of a shorter item
        needs = np.minimum(size[item], window)
        usable = np.flatnonzero(self.left >= needs)
        hashes = self.hasher(usable, usable + needs[usable])
        # each different window once, with the items that have it
        _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        self.window, self.needs = hashes[first], needs[usable[first]]
        pairs = np.unique(np.stack((number, item[usable])), axis=1) if len(usable) else np.zeros((2, 0), np.int64)
        self.items, self.items_from = pairs[1], np.searchsorted(pairs[0], np.arange(len(first) + 1))
        key = _sort_keys(self.words)[usable[first]]
        free = np.uint64(16) * np.clip(SORTED_WORDS - self.needs, 0, SORTED_WORDS - 1).astype(np.uint64)
        free = (np.uint64(1) << free) - np.uint64(1)
        self.low, self.high = key & ~free, key | free
        self.sorted = self._sort()

    def _sort(self) -> np.ndarray:
        """All suffixes in the order of their words, shorter ones first, by doubling the words compared."""
        rank, step = np.unique(self.words, return_inverse=True)[1] + 1, 1
        while len(rank) and step < self.left.max() and len(np.unique(rank)) < len(rank):
            after = np.zeros(len(rank), np.int64)
            inside = np.flatnonzero(self.left > step)
            after[inside] = rank[inside + step]
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1
            step *= 2
        return np.argsort(rank, kind="stable")

    def places(self, words: np.ndarray, hasher: ta.RunHasher, row_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place in a block of documents where a window stands, and the window's number."""
        key = _sort_keys(words)
        order = np.argsort(key)
        key = key[order]
        low, high = np.searchsorted(key, self.low), np.searchsorted(key, self.high, side="right")
        n = high - low
        place = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        window = np.repeat(np.arange(len(n)), n)
        fits = np.flatnonzero(place + self.needs[window] <= row_ends[place])
        place, window = place[fits], window[fits]
        same = hasher(place, place + self.needs[window]) == self.window[window]
        return place[same], window[same]

    def _common(self, suffix: np.ndarray, place: np.ndarray, room: np.ndarray, hasher: ta.RunHasher) -> np.ndarray:
        """Words that item suffixes and places have in common from their start, by bisection over hashes."""
        low, high = np.zeros(len(place), np.int64), np.minimum(self.left[suffix], room)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hasher(suffix, suffix + middle) == hasher(place, place + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def longest(self, place: np.ndarray, words: np.ndarray, hasher: ta.RunHasher, row_ends: np.ndarray) -> np.ndarray:
        """Length of the longest match with any item at each place: that with a neighbour in the order of suffixes."""
        room = row_ends[place] - place
        low, high = np.zeros(len(place), np.int64), np.full(len(place), len(self.sorted))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(self.sorted) - 1)
            suffix = self.sorted[middle]
            n = self._common(suffix, place, room, hasher)
            ended = n == self.left[suffix]
            before = ended | ((n < room) & (self.words[np.where(ended, suffix, suffix + n)] < words[np.where(n < room, place + n, place)]))
            going = low < high
            low, high = np.where(going & before, middle + 1, low), np.where(going & ~before, middle, high)
        beside = [self.sorted[np.clip(low + k, 0, len(self.sorted) - 1)] for k in (-1, 0)]
        return np.maximum(*(self._common(suffix, place, room, hasher) for suffix in beside))


def _search(window: int, part, text: str, keep: list[str] | None):
    """Search one part. ``keep`` names columns to return of clean documents only; without it, report on all."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = part.value
        items = ItemSuffixes(pa.array(texts, pa.large_string()), window)
        for batch in batches:
            for block in ta.text_blocks(batch.column(text)):
                begins, ends, firsts = ta.find_words(block, ta.PUNCTUATION)
                words = ta.hash_words(block, begins, ends, ta.FOLDED_BYTES)
                hasher, row_ends = ta.RunHasher(words), np.repeat(firsts[1:], np.diff(firsts))
                place, number = items.places(words, hasher, row_ends)
                rows = batch.slice(block.first_row, len(block))
                row = np.searchsorted(firsts, place, side="right") - 1
                if keep is not None:
                    clean = np.ones(len(block), bool)
                    clean[row] = False
                    yield rows.filter(pa.array(clean))
                    continue
                found = [list(x) for x in rows.column("found").to_pylist()]
                # one span for each unbroken run of words that lie in windows
                hit = ta.covered(place, place + items.needs[number], len(words))
                row_of = np.repeat(np.arange(len(block)), np.diff(firsts))
                edge = np.ones(len(words), bool)
                edge[1:] = (hit[1:] != hit[:-1]) | (row_of[1:] != row_of[:-1])
                begin = np.flatnonzero(edge)
                end = np.append(begin[1:], len(words))[hit[begin]]
                begin = begin[hit[begin]]
                for r, first, last in zip(row_of[begin].tolist(), (begin - firsts[row_of[begin]]).tolist(), (end - begin).tolist()):
                    found[r].append({"first": first, "end": first + last, "match": 0, "items": []})
                for r, first, match in _longest_in_rows(items, np.unique(place), firsts, words, hasher, row_ends):
                    found[r].append({"first": first, "end": first, "match": match, "items": []})
                for r, numbers in _items_in_rows(items, row, number):
                    found[r].append({"first": 0, "end": 0, "match": 0, "items": [names[k] for k in numbers]})
                yield pa.record_batch([rows.column("id"), rows.column("text"), pa.array(np.diff(firsts)), pa.array(found, pa.list_(pa.struct([
                    ("first", pa.int64()), ("end", pa.int64()), ("match", pa.int64()), ("items", pa.list_(pa.string()))])))],
                    names=["id", "text", "n_words", "found"])
    return search


def _longest_in_rows(items: ItemSuffixes, place: np.ndarray, firsts: np.ndarray, words: np.ndarray, hasher: ta.RunHasher,
                     row_ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Row, first word and length of the longest match of each row; the earliest of equal ones."""
    if len(place):
        row, length = np.searchsorted(firsts, place, side="right") - 1, items.longest(place, words, hasher, row_ends)
        order = np.lexsort((place, -length, row))
        best = order[np.unique(row[order], return_index=True)[1]]
        yield from zip(row[best].tolist(), (place - firsts[row])[best].tolist(), length[best].tolist())


def _items_in_rows(items: ItemSuffixes, row: np.ndarray, window: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The items whose windows stand in each row."""
    if len(row):
        row, window = np.unique(np.stack((row, window)), axis=1)
        edges = np.append(np.unique(row, return_index=True)[1], len(row))
        for first, last in zip(edges[:-1], edges[1:]):
            yield int(row[first]), np.unique(np.concatenate([items.items[items.items_from[w]:items.items_from[w + 1]] for w in window[first:last]]))


def _parts(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator:
    """The benchmark in parts of bounded size, each as a broadcast of item names and texts."""
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                             F.col(text_column).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // PART_CHARS + 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(([r.item for r in rows], [r.text for r in rows]))


def _n_covered(found: str) -> Column:
    """Words covered by overlapping spans: walk them in order and count what lies beyond the last end."""
    return F.expr(f"""aggregate(array_sort({found}), named_struct('n', 0L, 'end', 0L), (s, x) -> named_struct(
        'n', s.n + greatest(0L, x.end - greatest(s.end, x.first)), 'end', greatest(s.end, x.end)), s -> s.n)""")


def leak_report(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """For each document, the benchmark text that it holds.

    Words are letters, digits and all non-ASCII characters, in small letters. Any ``window`` words in a row of
    an item count, or all words of a shorter item. Returns one row for each row of ``docs``: the id, n_words,
    n_hit (words inside benchmark text), n_items, items_sha256 (of the sorted item names, joined by commas),
    contaminated, longest_match and longest_match_at (the most words in a row that an item has too, from a place where
    a window stands, and the first of them; null without such a place).

    Null and empty texts have no words and match nothing, also in the benchmark. Items with equal names count
    once. Null ids are returned as they are. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    spans = "array<struct<first:bigint,end:bigint,match:bigint,items:array<string>>>"
    out = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                      F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {spans})").alias("found"))
    id_type = out.schema["id"].dataType.simpleString()
    for part in _parts(benchmark, item_column, item_text_column):
        out = out.mapInArrow(_search(window, part, "text", None), f"id {id_type}, text string, n_words long, found {spans}")
    items = F.expr("array_sort(array_distinct(flatten(transform(found, x -> x.items))))")
    longest = F.expr("array_max(transform(filter(found, x -> x.match > 0), x -> named_struct('n', x.match, 'at', -x.first)))")
    return out.select(
        F.col("id").alias(id_column), "n_words", _n_covered("found").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("found") > 0).alias("contaminated"),
        longest["n"].alias("longest_match"), (-longest["at"]).alias("longest_match_at"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                 item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns. Rules as in ``leak_report``."""
    ship_package(docs.sparkSession)
    schema: StructType = docs.schema
    for part in _parts(benchmark, item_column, item_text_column):
        docs = docs.mapInArrow(_search(window, part, text_column, docs.columns), schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold text of which benchmark items."""
    return leak_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
