"""A Merkle tree over a dataset: one root hash that vouches for every row, and for each row the proof that it belongs.

Rows are ranked within their group. The rank's lower digits are then grouped away one after another: each step nests up
to 16 nodes in their parent and hashes them pair by pair, until a block of 4096 leaves is one row. Blocks are the leaves
of the next round. At the end the roots of all groups form a last tree, whose root is that of the dataset. On the way
back each block unfolds its nested nodes again, and every node adds its neighbours' hashes to the path of its parent.

No task ever holds more than a block. The only joins are between blocks and their paths, one row per 4096 leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.sources.tables import read_table

#: Hashes that one step pairs up: 4 levels of the tree. A block takes 3 steps.
LEVELS, STEPS = 4, 3
DIGIT = 1 << LEVELS
BLOCK = DIGIT ** STEPS

PATH = "array<struct<before: string, after: string>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows give the same input."""
    def part(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def path_hash(path: Column) -> Column:
    """SHA-256 of all neighbours' hashes on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path. It differs from the dataset's if the row was changed."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def _ranked(nodes: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0) and ``n``, the number of nodes, within each tree, without bringing a tree into one task."""
    place = F.monotonically_increasing_id()
    # equal rows are dealt out too: which of them comes first makes no difference
    keys = [F.col("tree"), F.col("key").asc_nulls_first(), F.col("hash"), F.col("deal")]
    nodes = stage(nodes.withColumn("deal", place).repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .drop("deal").withColumn("place", place))
    parts = nodes.groupBy("tree", F.shiftright("place", 33).alias("part")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    # one row for each tree and partition
    before = F.sum("size").over(Window.partitionBy("tree").orderBy("part")) - F.col("size")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"),
                         F.sum("size").over(Window.partitionBy("tree")).alias("n"))
    return (nodes.withColumn("part", F.shiftright("place", 33)).join(parts, ["tree", "part"])
            .select("tree", (F.col("place") + F.col("shift")).alias("rank"), "n", "hash", "row"))


def _pairs(hashes: Column) -> Column:
    """The next level: each two neighbours' hash, the last one alone if their number is odd."""
    first = F.filter(hashes, lambda _, k: k % 2 == 0)
    return F.transform(first, lambda h, k: F.sha2(F.concat(h, F.coalesce(F.get(hashes, 2 * k + 1), F.lit(""))), 256))


def _folded_blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of up to ``BLOCK`` neighbouring nodes of a tree: its ``hash``, and the nodes nested in ``row``."""
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    # Partitioned by block once, all steps below run without another shuffle.
    nodes = nodes.select("tree", F.floor(F.col("rank") / BLOCK).alias("block"), (F.col("rank") % BLOCK).cast("int").alias("within"),
                         height.alias("height"), "n", "hash", "row").repartition("tree", "block")
    for step in range(STEPS):
        child = F.struct((F.col("within") % DIGIT).alias("digit"), "hash", "row")
        nodes = nodes.groupBy("tree", "block", "height", "n", F.floor(F.col("within") / DIGIT).cast("int").alias("within")).agg(
            F.array_sort(F.collect_list(child)).alias("nodes"))
        nodes = nodes.withColumn("level0", F.col("nodes.hash"))
        for k in range(LEVELS):
            grows = F.col("height") > step * LEVELS + k
            nodes = nodes.withColumn(f"level{k + 1}", F.when(grows, _pairs(F.col(f"level{k}"))).otherwise(F.col(f"level{k}")))
        levels = F.array(*(F.col(f"level{k}") for k in range(LEVELS)))
        nodes = nodes.select("tree", "block", "within", "height", "n", F.col(f"level{LEVELS}")[0].alias("hash"), F.struct(
            F.slice(levels, 1, F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.col("height") - step * LEVELS))).alias("levels"),
            F.transform("nodes", lambda node: node.row).alias("nodes")).alias("row"))
    return nodes.select("tree", "block", F.ceil(F.col("n") / BLOCK).alias("n"), "hash", "row")


def _unfolded(blocks: DataFrame, kept: list[str]) -> DataFrame:
    """The nodes nested in blocks with a ``path``: each node's path is that within its block, then that of the block."""
    rows = blocks.withColumn("rank", F.col("block"))
    for _ in range(STEPS):
        rows = rows.select("tree", "rank", "path", *kept, F.col("row.levels").alias("levels"),
                           F.posexplode("row.nodes").alias("digit", "row"))

        def neighbours(hashes: Column, level: Column) -> Column:
            at = F.floor(F.col("digit") / F.pow(F.lit(2), level)).cast("int")
            return F.struct(F.when(at % 2 == 1, F.get(hashes, at - 1)).otherwise("").alias("before"),
                            F.when(at % 2 == 0, F.coalesce(F.get(hashes, at + 1), F.lit(""))).otherwise("").alias("after"))

        rows = rows.select("tree", (F.col("rank") * DIGIT + F.col("digit")).alias("rank"), *kept, "row",
                           F.concat(F.transform("levels", neighbours), "path").alias("path"))
    return rows


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of those blocks and so on, until each tree is a single row."""
    rounds = []
    while True:
        rounds.append(stage(_folded_blocks(nodes)))
        if not rounds[-1].where("n > 1").take(1):
            return rounds
        nodes = rounds[-1].select("tree", F.col("block").alias("rank"), "n", "hash", F.lit(None).cast("int").alias("row"))


def _descend(rounds: list[DataFrame], above: DataFrame, kept: list[str]) -> DataFrame:
    """The nodes that ``rounds`` began with, with their paths. ``above`` has the ``path`` of each tree's last row."""
    above = above.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        paths = above.select("tree", F.col("rank").alias("block"), "path", *kept)
        above = _unfolded(blocks.join(paths, ["tree", "block"]), kept)
    return above


def dataset_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Build the tree over the hashes in column ``leaf`` and return all rows with their proofs.

    Each value of ``group`` has a tree of its own, null included, over its rows by ``order`` (null first, ties by leaf).
    Their roots, by group in the byte order of its text, are the leaves of the last tree. The result has all columns of
    ``rows`` in the struct ``row``, with ``subroot``, ``root`` and ``path``, an array from the leaf up of the hashes
    before and after the node at each level. Rows that repeat are leaves of their own. No rows give no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(group.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("hash"), F.struct("*").alias("row"))
    groups = _climb(_ranked(nodes))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree", "hash").alias("row"))
    top = _climb(_ranked(subroots))
    nothing = F.array().cast(PATH)
    root = top[-1].select("tree", nothing.alias("path"), F.col("hash").alias("root"))
    above = _descend(top, root, ["root"]).select(F.col("row.tree").alias("tree"), F.col("row.hash").alias("subroot"), "root", "path")
    return _descend(groups, above, ["subroot", "root"]).select("row", "subroot", "root", "path")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof for each document, and whether the proof exposes a changed length in one of seven documents."""
    docs = read_table(spark, tables_dir, "documents")
    changed = F.coalesce((F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull(), F.lit(False))
    leaves = docs.select("doc_id", "lang", row_hash("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), F.when(
        changed, row_hash("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).alias("changed_leaf"))
    proofs = dataset_proofs(stage(leaves)).select(
        "row.doc_id", "row.leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"),
        fold(F.coalesce("row.changed_leaf", "row.leaf"), F.col("path")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
