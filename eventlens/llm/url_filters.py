"""Filter web captures by dated domain lists, as the lists stood when each page was fetched.

List entries say when a domain was added to or removed from a category. They become intervals, and each capture is
joined with the intervals that its host and the parent domains of it had at that moment. Captures are
reduced to distinct hosts and days first, so a host with a third of all pages costs a row a day. Intervals are
dealt out by month, which spreads a frequent domain over many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
#: A longer name is no valid host.
MOST_HOST_CHARS = 253


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Turn ``entries(domain, category, action, day)`` with action ``add`` or ``remove`` into intervals.

    Returns domain, category, since and until (exclusive; null while listed). Of several entries on one day, ``remove``
    wins. Entries with a null in any of the four columns or another action are ignored.
    """
    entries = entries.select(F.lower(F.trim("domain")).alias("domain"), "category", "action", F.col("day").cast("date").alias("since")).where(
        "action in ('add', 'remove') and domain is not null and category is not null and since is not null")
    daily = entries.groupBy("domain", "category", "since").agg(F.max("action").alias("action"))
    order = Window.partitionBy("domain", "category").orderBy("since")
    return (
        daily.withColumn("until", F.lead("since").over(order))
        .where("action = 'add'").drop("action"))


def filter_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url", fetched_column: str = "fetched_on") -> DataFrame:
    """Judge each capture by the entries that were active on the day it was fetched.

    Returns all rows and columns of ``captures`` inside a struct ``capture``, with host, categories (sorted) and
    blocked. A domain ``allow`` category overrules all others. A capture without a valid host or
    fetch day matches nothing and is not blocked. Rules for entries are those of ``entry_intervals``.
    """
    host = F.regexp_extract(F.lower(url_column), HOST, 1)
    captures = captures.select(
        F.struct(*[F.col(f"`{c}`") for c in captures.columns]).alias("capture"), F.col(fetched_column).cast("date").alias("day"),
        F.when((host != "") & (F.length(host) <= MOST_HOST_CHARS), host).alias("host"))
    keys = captures.where("host is not null and day is not null").groupBy("host", "day").agg(F.count(F.lit(1)).alias("n")).drop("n")
    parents = keys.withColumn("labels", F.split("host", r"\.")).select(
        "host", "day", F.trunc("day", "month").alias("month"),
        F.explode(F.expr("transform(sequence(1, size(labels)), k -> array_join(slice(labels, k, size(labels)), '.'))")).alias("domain"))
    fetched = keys.agg(F.min("day").alias("low"), F.max("day").alias("high"))
    months = (
        entry_intervals(entries).join(F.broadcast(fetched), F.expr("since <= high and coalesce(until, high) >= low"))
        .withColumn("month", F.explode(F.expr(
            "sequence(trunc(greatest(since, low), 'month'), trunc(least(coalesce(until, high), high), 'month'), interval 1 month)")))
        .drop("low", "high"))
    active = (
        parents.join(months, ["domain", "month"]).where("since <= day and (until is null or day < until)")
        .groupBy("host", "day").agg(F.sort_array(F.collect_set("category")).alias("categories")))
    return captures.join(active, ["host", "day"], "left").select(
        "capture", "host", F.coalesce("categories", F.expr("cast(array() as array<string>)")).alias("categories"),
        F.coalesce(~F.array_contains("categories", "allow"), F.lit(False)).alias("blocked"))
