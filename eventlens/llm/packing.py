"""Pack documents into training sequences by conflict-constrained best fit.

Documents are dealt at random into shards of about ``SHARD_PIECES`` pieces, which are packed apart. In a shard, the
longest piece goes first. The open sequences are held in order of the room they have left. The search starts at the
first one with room enough and goes on until one is compatible, which is the tightest of those allowed. Each sequence
carries bitmaps of its sources and duplicate clusters: it holds no two pieces of different documents of one cluster, and at most
``PER_SOURCE`` pieces of one source.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

CAPACITY = 2048
PER_SOURCE = 4
SHARD_PIECES = 20_000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[int]:
    """The sequence of each piece. ``sizes`` must not rise; equal numbers mark equal sources and clusters."""
    room: list[tuple[int, int]] = []
    held: list[tuple[int, list[int]]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster
        for k in range(bisect_left(room, (size, -1)), len(room)):
            left, number = room[k]
            in_clusters, in_sources = held[number]
            if not in_clusters & cluster_bit and not in_sources[-1] & source_bit:
                del room[k]
                break
        else:
            left, number = capacity, len(held)
            in_clusters, in_sources = 0, [0] * per_source
            held.append((0, in_sources))
        # the first bitmap marks sources held once, the second those held twice, and so on
        for k, marks in enumerate(in_sources):
            if not marks & source_bit:
                in_sources[k] = marks | source_bit
                break
        held[number] = (in_clusters | cluster_bit, in_sources)
        if left > size:
            insort(room, (left - size, number))
        placed.append(number)
    return placed


def _pack_shard(capacity: int, per_source: int):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["n_words", "tie"], ascending=[False, True], kind="stable")
        codes = [pd.factorize(pieces[c], use_na_sentinel=False)[0].tolist() for c in ("source", "cluster")]
        pieces["sequence"] = best_fit(pieces["n_words"].tolist(), *codes, capacity, per_source)
        pieces["sequence"] += key[0] << 32
        return pieces[["id", "piece", "first_word", "n_words", "sequence"]]
    return pack


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                   cluster_column: str | None = None, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Assign every word of ``docs`` to a sequence of at most ``capacity`` words.

    Longer documents are cut into pieces. Returns one row for each piece: the id, piece (from 0), first_word,
    n_words and sequence. Without ``cluster_column``, documents whose texts differ in capitals only form a cluster.

    A null or empty text is one piece of 0 words without a sequence. Null sources and null clusters each count as one
    source and one cluster. Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    cluster = F.xxhash64(F.lower(text_column)) if cluster_column is None else F.xxhash64(cluster_column)
    pieces = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(source_column).alias("source"), cluster.alias("cluster"),
        F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("total"),
    ).select("*", F.posexplode(F.expr(f"sequence(0L, greatest(total - 1, 0), {capacity}L)")).alias("piece", "first_word")).selectExpr(
        "id", "source", "cluster", "piece", "first_word", f"least({capacity}, total - first_word) as n_words",
        "xxhash64(id, piece, cluster) as tie")
    pieces = stage(pieces)
    shards = pieces.count() // SHARD_PIECES + 1
    id_type = pieces.schema["id"].dataType.simpleString()
    packed = pieces.where("n_words > 0").groupBy(F.pmod("tie", F.lit(shards)).alias("shard")).applyInPandas(
        _pack_shard(capacity, per_source), f"id {id_type}, piece int, first_word long, n_words long, sequence long")
    empty = pieces.where("n_words = 0").selectExpr("id", "piece", "first_word", "n_words", "cast(null as long) as sequence")
    return packed.union(empty).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
