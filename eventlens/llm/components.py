"""Union-find over a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Group the ids that ``links(a, b)`` connects. Returns ``id, component``: the smallest id reachable from each.

    Alternates two steps until nothing changes: every id hands the smallest id it knows to its larger
    neighbours, then to its smaller ones. Trees flatten in a few rounds, and no step gathers a whole group.
    Ids without a link are not returned.
    """
    links = stage(links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.where("b > a").join(least, "a").selectExpr("b as a", "root as b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = stage(
            links.join(least, "a").where("b <> root").selectExpr("b as a", "root as b")
            .union(least.selectExpr("a", "root as b")).where("a <> b").distinct())
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return links.selectExpr("a as id", "b as component").union(links.selectExpr("b as id", "b as component").distinct())
