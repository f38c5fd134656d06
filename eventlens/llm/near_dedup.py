"""Group near-duplicate documents with SuperMinHash signatures, banding, verification and union-find.

1. Every distinct shingle ranks the ``SLOTS`` places of a signature in an order of its own, and offers each place
   its rank plus a random fraction. The least offer wins. Ranks of one shingle are correlated, as no two
   places get the same, which makes signatures vary less than independent hashes. A document is finished as soon as
   all its places hold less than the next rank.
2. Documents with equal shingle sets form one class; the smallest id stands for it.
3. Signatures are cut into ``BANDS`` bands. Two sets that share 3/4 of their shingles agree in some band with
   probability 0.99999. Signatures of few shingles are less reliable, so sets of up to ``SHORT`` also get buckets by
   their own shingles: in any common order, similar sets share one of the first quarter.
4. In each bucket of equal bands, the first member is compared with all others on full shingle sets. This
   settles nearly all groups of copies.
5. Members of a bucket that are still apart mostly share a frequent passage and little else. They are dealt into
   new buckets by their rarest shingles, which similar sets must share. The first members are compared again, and
   then all pairs that are still apart and have enough shingles left to be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.components import connected_components
from eventlens.llm.staging import stage
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

SHINGLE = 5
#: A link needs 100 * intersection >= PERCENT * union.
PERCENT = 75

#: Places of a signature: a prime, so that multiples of any step visit every place once.
SLOTS = 211
BAND_ROWS = 5
BANDS = SLOTS // BAND_ROWS
#: Sets of up to this many shingles are also found by the shingles themselves, without a chance of a miss.
SHORT = 16


def shingle_sets(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, one row after the other, and where each row begins."""
    begins, ends, firsts = ta.find_words(block, ta.BLANKS)
    hasher = ta.RunHasher(ta.hash_words(block, begins, ends, ta.FOLDED_BYTES))
    hashes = hasher.windows(SHINGLE)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(hashes[a:b - SHINGLE + 1]))
        else:
            sets.append(hasher(np.array([a]), np.array([b]))[:b - a])
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each row: the winning shingle of each place."""
    n = len(bounds) - 1
    best = np.full(n * SLOTS, np.inf, np.float64)
    winner = np.zeros(n * SLOTS, np.uint64)
    row = np.repeat(np.arange(n), np.diff(bounds))
    seed = ta.mixed(shingles ^ np.uint64(0x5DEECE66D))
    place = (seed % np.uint64(SLOTS)).astype(np.int64)
    step = ((seed >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    base = row * SLOTS
    for rank in range(SLOTS):
        seed = seed * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
        offer = rank + (seed >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        at = base + place
        np.minimum.at(best, at, offer)
        won = best[at] == offer
        winner[at[won]] = shingles[won]
        finished = best.reshape(n, SLOTS).max(axis=1) < rank + 1
        going = ~finished[row]
        if not going.any():
            break
        shingles, row, seed, place, step, base = (x[going] for x in (shingles, row, seed, place, step, base))
        place = (place + step) % SLOTS
    return winner.reshape(n, SLOTS)


def _first_quarter(bounds: np.ndarray) -> np.ndarray:
    """Marks those shingles of short sets of which similar sets share at least one. Each set is sorted by hash."""
    n = np.diff(bounds)
    length = np.where(n <= SHORT, n + 1 + -PERCENT * n // 100, 0)
    return np.arange(bounds[-1]) < np.repeat(bounds[:-1] + length, n)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.text_blocks(batch.column("text"), ta.BLOCK_BYTES // 2):
            shingles, bounds = shingle_sets(block)
            hasher = ta.RunHasher(signatures(shingles, bounds).ravel())
            begins = (np.arange(len(block))[:, None] * SLOTS + np.arange(BANDS) * BAND_ROWS).ravel()
            bands = hasher(begins, begins + BAND_ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(block))
            row, first = np.repeat(np.arange(len(block)), np.diff(bounds)), _first_quarter(bounds)
            rows = np.concatenate((np.repeat(np.arange(len(block)), BANDS), row[first]))
            buckets = np.concatenate((bands, shingles[first]))[np.argsort(rows, kind="stable")]
            ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(block)))))
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x)))[bounds] for x in (shingles, ta.mixed(~shingles))]
            yield pa.record_batch({
                "id": batch.column("id")[block.first_row:block.first_row + len(block)], "n": np.diff(bounds),
                "sum1": ta.signed(np.diff(sums[0])), "sum2": ta.signed(np.diff(sums[1])),
                "buckets": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ta.signed(buckets))})


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        lefts, rights = (ta.text_blocks(batch.column(c), 1) for c in ("text_a", "text_b"))
        for left, right in zip(lefts, rights):
            a, b = shingle_sets(left)[0], shingle_sets(right)[0]
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets are similar enough."""
    one, two = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def _with_roots(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """Add to each of ``members`` the component that the links so far put it in."""
    if links is None:
        return members.withColumn("root", F.col("id"))
    roots = connected_components(links).withColumnRenamed("component", "root")
    return members.drop("root").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))


def _compare_firsts(members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """In each bucket of several components, compare the first member with all that are not connected with it.

    Returns the confirmed links and the members of these buckets that are still to be compared.
    """
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("first"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = stage(members.join(buckets.select("bucket", "first"), "bucket"))
    firsts = members.where("id = first").selectExpr("bucket", "root as first_root", "n as first_n")
    pairs = members.join(firsts, "bucket").where(
        f"root <> first_root and 100 * least(n, first_n) >= {PERCENT} * greatest(n, first_n)").selectExpr("first as a", "id as b").distinct()
    return stage(_confirmed(pairs, texts)), members.where("id > first").drop("first")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.text_blocks(batch.column("text")):
            shingles, bounds = shingle_sets(block)
            row = block.first_row + np.repeat(np.arange(len(block)), np.diff(bounds))
            yield pa.record_batch({"id": batch.column("id").take(pa.array(row)), "bucket": ta.signed(shingles)})


def _by_rare_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Put the same documents into buckets by their rarest shingles.

    Two sets that share 3/4 of their shingles also share one of the rarest quarter of each, in any common order.
    Documents that only have a frequent passage in common don't. ``left`` counts the shingles
    of a set from this one on, in that order. ``leads`` marks those rare enough to find all sets of the same size or larger.
    """
    members = members.select("id", "n", "root").distinct()
    shingles = texts.join(members.select("id"), "id", "left_semi").mapInArrow(_shingles, "id long, bucket long")
    shared = shingles.groupBy("bucket").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    rarest = Window.partitionBy("id").orderBy("holders", "bucket")
    both = 200 * PERCENT / (100 + PERCENT)
    return (
        shingles.join(shared, "bucket").withColumns({
            "rank": F.row_number().over(rarest), "n_shared": F.count(F.lit(1)).over(Window.partitionBy("id"))})
        .join(members, "id").where(f"n - n_shared + rank <= n - ceil({PERCENT} * n / 100) + 1")
        .selectExpr("bucket", "id", "n", "root", "n_shared - rank + 1 as left", f"n - n_shared + rank <= n - ceil({both}D * n / 100 - 1e-6D) + 1 as leads"))


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect all similar sets of ``members(bucket, id, n)``."""
    links, members = _compare_firsts(_with_roots(members, None), texts)
    members = stage(_by_rare_shingles(_with_roots(members, links), texts))
    more, members = _compare_firsts(members, texts)
    links = links.union(more)
    members = stage(_with_roots(members, links))
    # two sets share no more than what both have left from their rarest common shingle on
    one, two = members.where("leads").alias("one"), members.alias("two")
    possible = "least(one.left, two.left)"
    rest = one.join(two, "bucket").where(
        f"one.root <> two.root and one.n <= two.n and 100 * {possible} >= {PERCENT} * (one.n + two.n - {possible})")
    return links.union(_confirmed(rest.selectExpr("one.id as a", "two.id as b").distinct(), texts))


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Connect documents that share 3/4 of their five-word shingles, directly or through others.

    Words lie between blanks, tabs and line ends; capitals A-Z count as small letters. A document of fewer than five
    words has one shingle, its whole text. Returns one row for each row of ``docs``: the id, n_shingles (distinct),
    component_id (the smallest id connected with it) and kept (it has that id itself).

    Null and empty texts have no shingles and no links, so they are kept. Rows with a null id are returned with a
    null component and kept. Rows that repeat an id must repeat its text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stage(docs.mapInArrow(_sketch, "id long, n long, sum1 long, sum2 long, buckets array<long>"))
    same = ["n", "sum1", "sum2"]
    classes = sketches.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("class"))
    bands = (
        sketches.dropDuplicates(["id"]).join(classes, same).where("id = class")
        .select("id", "n", F.explode("buckets").alias("bucket")))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").drop("members")
    links = _links(stage(bands.join(shared, "bucket")), docs.where("id is not null").dropDuplicates(["id"]))
    roots = connected_components(links).withColumnRenamed("id", "class")
    classes = classes.join(roots, "class", "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return sketches.join(classes, same, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document of smallest id of each group of near duplicates, with all its columns. Rows with a null id stay."""
    copies = group_near_duplicates(docs, id_column, text_column).where("not kept").select(id_column)
    return docs.join(copies, id_column, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one kept of its group."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
