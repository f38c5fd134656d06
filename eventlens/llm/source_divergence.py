"""Compare the vocabularies of the sources of a corpus: how far each pair differs, and which terms stand out in each.

Terms are counted by their 64-bit digests, so the shuffle of the counts carries numbers only. Strings come late. For the
digests of terms that are kept, the smallest and the largest string with that digest are found. If these differ, two terms
share the digest, and the terms are counted anew with those few split by their text. Else the string is the term, and it is
joined to the rows of the report alone.

All arithmetic is on whole numbers. Shares are in units of 1 / ``SCALE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.staging import stage
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200

#: Bytes between terms: all ASCII but letters.
NOT_LETTERS = ta._separators((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class _Terms:
    """The terms of a block of texts: document and digest of each, in text order."""

    def __init__(self, block: ta.Block, digest_bits: int):
        self.data = block.data
        self.begins, self.ends, firsts = ta.find_words(block, NOT_LETTERS)
        self.row = np.repeat(np.arange(len(block)), np.diff(firsts))
        self.digest = ta.hash_words(block, self.begins, self.ends, ta.FOLDED_BYTES) >> np.uint64(64 - digest_bits)

    def _bytes(self, which: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        offsets = np.cumsum(sizes) - sizes
        return LOWER[self.data[np.repeat(self.begins[which] - offsets, sizes) + np.arange(sizes.sum())]]

    def strings(self, which: np.ndarray) -> pa.Array:
        """The terms at these places, in small letters."""
        sizes = self.ends[which] - self.begins[which]
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(self._bytes(which, sizes)))

    def examples(self) -> np.ndarray:
        """Places that show every string of every digest at least once."""
        _, first, number = np.unique(self.digest, return_index=True, return_inverse=True)
        again = np.setdiff1d(np.arange(len(self.digest)), first, assume_unique=True)
        model, sizes = first[number[again]], self.ends[again] - self.begins[again]
        other = sizes != self.ends[model] - self.begins[model]
        again, model, sizes, longer = again[~other], model[~other], sizes[~other], again[other]
        unlike = np.flatnonzero(self._bytes(again, sizes) != self._bytes(model, sizes))
        return np.concatenate((first, longer, np.unique(again[np.searchsorted(np.cumsum(sizes), unlike, side="right")])))


def _counts(shared_digests: np.ndarray, digest_bits: int):
    """Occurrences and documents of each term in each group, one row per block, group and term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("group_id").to_numpy()
            for block in ta.text_blocks(batch.column("text")):
                terms = _Terms(block, digest_bits)
                split = np.isin(terms.digest, shared_digests)
                order = np.lexsort((terms.digest, terms.row))
                order = order[~split[order]]
                row, digest = terms.row[order], terms.digest[order]
                first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])))[:len(row)])
                n = np.diff(np.append(first, len(row)))
                of, digest = group[block.first_row + row[first]], digest[first]
                order = np.lexsort((digest, of))
                of, digest, n = of[order], digest[order], n[order]
                first = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (digest[1:] != digest[:-1])))[:len(of)])
                yield _count_rows(of[first], digest[first], None, np.add.reduceat(n, first) if len(first) else n,
                                  np.diff(np.append(first, len(of))))
                if split.any():
                    at = np.flatnonzero(split)
                    found = pa.table({"row": terms.row[at], "digest": terms.digest[at], "split": terms.strings(at)}).group_by(
                        ["row", "digest", "split"]).aggregate([([], "count_all")])
                    yield _count_rows(group[block.first_row + found["row"].to_numpy()], found["digest"].to_numpy(),
                                      found["split"].combine_chunks(), found["count_all"].to_numpy(), np.ones(len(found), np.int64))
    return count


def _count_rows(group: np.ndarray, digest: np.ndarray, split: pa.Array | None, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"group_id": group, "digest": ta.signed(digest), "split": pa.nulls(len(group), pa.string()) if split is None else split,
                            "n": n, "docs": docs})


def _examples(digest_bits: int):
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.text_blocks(batch.column("text")):
                terms = _Terms(block, digest_bits)
                places = terms.examples()
                yield pa.record_batch({"digest": ta.signed(terms.digest[places]), "term": terms.strings(places)})
    return show


def share(n: Column, total: Column, size: Column) -> Column:
    """Share of a term among ``total`` words, with one more of each of the ``size`` terms, rounded up to a whole unit."""
    many = F.lit(SCALE).cast("decimal(10,0)") * (F.coalesce(n, F.lit(0)) + 1).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", many, (total + size).cast("decimal(20,0)"))


def excess(p: Column, q: Column) -> Column:
    """How far share ``p`` is from share ``q``: (p - q)² / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _source_pairs(sources):
    """Sum the distances of each two sources of a language over blocks of terms."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            languages = batch.column("lang_id").to_numpy()
            found = batch.column("shares")
            sizes = np.diff(found.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), sizes)
            group, p = (found.flatten().field(k).to_numpy() for k in range(2))
            for language in np.unique(languages):
                groups, absent = sources.value[language]
                rows = np.flatnonzero(languages == language)
                shares = np.tile(absent, (len(rows), 1))
                mine = languages[row] == language
                shares[np.searchsorted(rows, row[mine]), np.searchsorted(groups, group[mine])] = p[mine]
                total = sums.setdefault(language, np.zeros((len(groups), len(groups)), np.int64))
                for k in range(len(groups)):
                    other = shares[:, k:k + 1]
                    total[:, k] += ((shares - other) ** 2 // other).sum(axis=0)
        for language, total in sums.items():
            groups = sources.value[language][0]
            yield pa.record_batch({"group_id": np.repeat(groups, len(groups)), "other_id": np.tile(groups, len(groups)),
                                   "value": total.ravel()})
    return add_up


def vocabulary_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                          min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """Per language and source: its distance from every other source, and the terms that are more frequent than in the language.

    Returns ``lang, source, part, item, value, rank``. With ``part`` = ``pair``, ``item`` is another source of the language
    and ``value`` their distance over all terms of the language. With ``term``, ``item`` is one of the source's ``top_terms``
    terms. Ranks go by falling value, then by item. Terms in fewer than ``min_documents`` documents of a language don't count.

    Null texts, languages and sources count as empty strings. Repeated rows count each time. A language without terms still
    has its pairs, at distance 0. No rows give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_column, lang_column, source_column))
    docs = docs.select(lang.alias("lang"), source.alias("source"), texts.alias("text"))
    # The report has a row for each two sources of a language, so this list is always short against it.
    groups = docs.select("lang", "source").distinct().toPandas().sort_values(["lang", "source"], ignore_index=True)
    groups["lang_id"] = groups["lang"].factorize()[0]
    names = F.broadcast(spark.createDataFrame(
        [(k, *row) for k, row in enumerate(groups.itertuples(index=False, name=None))], "group_id long, lang string, source string, lang_id long"))
    texts = docs.join(names, ["lang", "source"]).select("group_id", "text")

    # Digests that two terms share are rare: of 10 billion terms, about three pairs.
    shared = np.zeros(0, np.uint64)
    while True:
        found = texts.mapInArrow(_counts(shared, digest_bits), "group_id long, digest long, split string, n long, docs long")
        terms = stage(found.groupBy("group_id", "digest", "split").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                      .join(names.select("group_id", "lang_id"), "group_id").groupBy("lang_id", "digest", "split")
                      .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("group_id", "n")).alias("counts"))
                      .where(F.col("docs") >= min_documents))
        whole = terms.where("split is null").select("digest").distinct()
        strings = stage(texts.mapInArrow(_examples(digest_bits), "digest long, term string").join(whole, "digest", "left_semi")
                        .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
        more = strings.where("term != last").select("digest").toPandas()["digest"].to_numpy(np.int64)
        if not len(more):
            break
        shared = np.concatenate((shared, more.view(np.uint64)))

    sizes = terms.groupBy("lang_id").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("size"))
    totals = terms.select(F.explode("counts").alias("c")).groupBy("c.group_id").agg(F.sum("c.n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = names.join(sizes, "lang_id", "left").join(totals, "group_id", "left").select(
        "group_id", "lang_id", *(F.coalesce(c, zero).alias(c) for c in ("total", "lang_total", "size")))
    groups = stage(groups.withColumn("absent", F.when(F.col("size") > 0, share(zero, F.col("total"), F.col("size")))))
    counted = terms.select("lang_id", "digest", "split", F.col("n").alias("lang_n"), F.explode("counts").alias("c")).select(
        "*", "c.group_id", "c.n").join(F.broadcast(groups.drop("lang_id")), "group_id")
    shares = counted.select("group_id", "lang_id", "digest", "split", share(F.col("n"), F.col("total"), F.col("size")).alias("p"),
                            share(F.col("lang_n"), F.col("lang_total"), F.col("size")).alias("q"))
    return _pair_part(shares, groups, names).unionByName(_term_part(shares, strings, names, top_terms))


def _ranked(rows: DataFrame, limit: int | None = None) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    rows = rows.withColumn("rank", rank)
    return rows if limit is None else rows.where(F.col("rank") <= limit)


def _pair_part(shares: DataFrame, groups: DataFrame, names: DataFrame) -> DataFrame:
    listed = groups.orderBy("group_id").toPandas()
    sources = shares.sparkSession.sparkContext.broadcast({
        lang: (of["group_id"].to_numpy(), of["absent"].fillna(1).to_numpy(np.int64)) for lang, of in listed.groupby("lang_id")})
    vectors = shares.groupBy("lang_id", "digest", "split").agg(F.collect_list(F.struct("group_id", "p")).alias("shares"))
    sums = vectors.select("lang_id", "shares").mapInArrow(_source_pairs(sources), "group_id long, other_id long, value long").groupBy(
        "group_id", "other_id").agg(F.sum("value").alias("value"))
    other = names.select(F.col("group_id").alias("other_id"), F.col("source").alias("item"), "lang_id")
    pairs = names.join(other, "lang_id").where("group_id != other_id").join(sums, ["group_id", "other_id"], "left")
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))


def _term_part(shares: DataFrame, strings: DataFrame, names: DataFrame, top_terms: int) -> DataFrame:
    high = shares.where("p > q").select("group_id", "digest", "split", excess(F.col("p"), F.col("q")).alias("value"))
    # terms as good as the last one stay in, until their strings decide
    place = F.rank().over(Window.partitionBy("group_id").orderBy(F.desc("value")))
    best = high.withColumn("place", place).where(F.col("place") <= top_terms)
    found = best.join(strings.select("digest", "term"), "digest", "left").join(names, "group_id")
    return _ranked(found.select("lang", "source", F.lit("term").alias("part"), F.coalesce("split", "term").alias("item"), "value"), top_terms)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return vocabulary_divergence(read_table(spark, tables_dir, "documents"))
