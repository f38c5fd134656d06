"""Macro release jobs: latest vintages, market-level lagged changes, name audit.

Releases are monthly regional indicators that get revised: vintage 2 and 3
replace vintage 1, and some releases are resent under a new id.  Indicator
names arrive in several spellings and are normalised before grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import KNOWN_INDICATORS, month_index, normalise_indicator
from eventlens.sources import read_table
from eventlens.sources.batches import store_batch, stored_rows

KEY = ["area_id", "indicator", "period"]


def latest_vintages(releases: DataFrame) -> DataFrame:
    """One row per area, normalised indicator and period, from the highest
    vintage (resends counted once), with the count of distinct vintages."""
    best = F.min(F.struct((-F.col("vintage")).alias("nv"), F.col("released_at"), F.col("value")))
    r = releases.select("area_id", normalise_indicator("indicator").alias("indicator"),
                        "period", "vintage", "released_at", "value")
    return (r.groupBy(*KEY).agg(best.alias("b"), F.count_distinct("vintage").cast("int").alias("n_vintages"))
            .select(*KEY, F.col("b.value").alias("value"), (-F.col("b.nv")).cast("int").alias("vintage"),
                    F.col("b.released_at").alias("released_at"), "n_vintages"))


def macro_vintage_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest vintage of each regional indicator month."""
    return latest_vintages(read_table(spark, tables_dir, "macro_releases"))


def merge_releases(spark: SparkSession, releases: DataFrame, table_dir: str, batch: int | str) -> DataFrame:
    """Add a batch of releases to the table of latest values, and return that table.

    New keys are inserted and older vintages replaced. Merging the same releases again changes nothing.
    """
    schema = "area_id long, indicator string, period date, value double, vintage int, released_at timestamp_ntz"
    store_batch(releases.select("area_id", "indicator", "period", "value", "vintage", "released_at"), table_dir, batch)
    return latest_vintages(stored_rows(spark, table_dir, schema))


def market_changes(latest: DataFrame, areas: DataFrame) -> DataFrame:
    """Market-level monthly value (mean over areas with a value), its monthly
    change and that change two months earlier, for the four known indicators.

    Previous months are found by range frames over a month index, so a gap
    gives null instead of a longer change.
    """
    by_market = (latest.where(F.col("indicator").isin(*KNOWN_INDICATORS))
                 .join(areas.select("area_id", "market_id"), "area_id")
                 .groupBy("market_id", "indicator", "period")
                 .agg(F.avg("value").alias("value"), F.count("value").cast("int").alias("n_areas"))
                 .where(F.col("n_areas") >= 1)
                 .withColumn("midx", month_index("period")))
    w = Window.partitionBy("market_id", "indicator").orderBy("midx")
    prev = F.first("value").over(w.rangeBetween(-1, -1))
    change = F.when(F.col("indicator") == "retail_sales", F.try_divide("value", prev) - 1) \
        .otherwise(F.col("value") - prev)
    with_change = by_market.withColumn("change", change)
    lag2 = F.first("change").over(w.rangeBetween(-2, -2))
    return with_change.select("market_id", "indicator", "period", "value", "change",
                              lag2.alias("change_lag2"), "n_areas")


def macro_lag2_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-level monthly indicator values, changes and two-month lagged changes."""
    return market_changes(macro_vintage_merge(spark, tables_dir), read_table(spark, tables_dir, "areas"))


def indicator_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw indicator spelling with its normalised name, whether it is a
    known indicator, and how many releases use it."""
    releases = read_table(spark, tables_dir, "macro_releases")
    norm = normalise_indicator("raw_indicator")
    return (releases.groupBy(F.col("indicator").alias("raw_indicator"))
            .agg(F.count(F.lit(1)).alias("n_releases"))
            .select("raw_indicator", norm.alias("normalised"),
                    norm.isin(*KNOWN_INDICATORS).alias("known"), "n_releases"))


NORMALISED_INDICATOR_SQL = "regexp_replace(lower(regexp_replace(indicator, '^\\s+|\\s+$', '', 'g')), '\\s+', '_', 'g')"

MACRO_VINTAGE_MERGE_SQL = f"""
WITH r AS (SELECT *, {NORMALISED_INDICATOR_SQL} AS ind FROM macro_releases),
top AS (
  SELECT area_id, ind, period, max(vintage) AS mv, count(DISTINCT vintage) AS nv
  FROM r GROUP BY ALL
)
SELECT r.area_id, r.ind AS indicator, r.period,
       arg_min_null(r.value, r.released_at) AS value, CAST(top.mv AS INTEGER) AS vintage,
       min(r.released_at) AS released_at, CAST(top.nv AS INTEGER) AS n_vintages
FROM r JOIN top ON r.area_id = top.area_id AND r.ind = top.ind AND r.period = top.period
WHERE r.vintage = top.mv
GROUP BY r.area_id, r.ind, r.period, top.mv, top.nv
"""

MACRO_LAG2_CHANGES_SQL = f"""
WITH l AS ({MACRO_VINTAGE_MERGE_SQL}),
m AS (
  SELECT a.market_id, l.indicator, l.period, avg(l.value) AS value, CAST(count(l.value) AS INTEGER) AS n_areas
  FROM l JOIN areas a USING (area_id)
  WHERE l.indicator IN ('retail_sales', 'policy_rate', 'unemployment', 'pmi')
  GROUP BY 1, 2, 3 HAVING count(l.value) >= 1
),
c AS (
  SELECT m.*, CASE WHEN m.indicator = 'retail_sales' THEN m.value / p.value - 1 ELSE m.value - p.value END AS change
  FROM m LEFT JOIN m p ON p.market_id = m.market_id AND p.indicator = m.indicator
                       AND p.period = CAST(m.period - INTERVAL 1 MONTH AS DATE)
)
SELECT c.market_id, c.indicator, c.period, c.value, c.change, q.change AS change_lag2, c.n_areas
FROM c LEFT JOIN c q ON q.market_id = c.market_id AND q.indicator = c.indicator
                     AND q.period = CAST(c.period - INTERVAL 2 MONTH AS DATE)
"""

INDICATOR_NAME_AUDIT_SQL = f"""
SELECT indicator AS raw_indicator, {NORMALISED_INDICATOR_SQL} AS normalised,
       {NORMALISED_INDICATOR_SQL} IN ('retail_sales', 'policy_rate', 'unemployment', 'pmi') AS known,
       count(*) AS n_releases
FROM macro_releases GROUP BY indicator
"""
