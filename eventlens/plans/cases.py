"""Case report jobs: latest report per area and day, monthly market totals,
event flags, log counts and a correction report.

Reports of new confirmed cases and deaths arrive daily per area, some late
(backfills), some revised later, some resent.  The valid report of an
area-day is its latest (``reported_at``, then larger ``report_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import event_flag, log_count, month_start
from eventlens.sources import read_table
from eventlens.sources.batches import store_batch, stored_rows

KEY = ["area_id", "report_date"]


def _best(df: DataFrame) -> F.Column:
    return F.max(F.struct("reported_at", "report_id", "new_cases", "new_deaths", "source"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per area and day: the latest report, with the report count."""
    return (reports.groupBy(*KEY)
            .agg(_best(reports).alias("b"), F.count(F.lit(1)).cast("int").alias("n_reports"))
            .select(*KEY, "b.report_id", "b.new_cases", "b.new_deaths", "b.reported_at",
                    "b.source", "n_reports"))


def case_report_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest report of new cases and deaths per area and day."""
    return latest_reports(read_table(spark, tables_dir, "case_reports"))


def merge_reports(spark: SparkSession, reports: DataFrame, table_dir: str, batch: int | str) -> DataFrame:
    """Add a batch of reports to the table of latest reports, and return that table.

    Merging the same reports again changes nothing: a report counts once, whatever batches hold it.
    """
    schema = ("report_id long, area_id long, report_date date, new_cases long, new_deaths long, "
              "reported_at timestamp_ntz, source string")
    columns = ("report_id", "area_id", "report_date", "new_cases", "new_deaths", "reported_at", "source")
    store_batch(reports.select(*columns), table_dir, batch)
    return latest_reports(stored_rows(spark, table_dir, schema).dropDuplicates(["report_id"]))


def market_month_cases(merged: DataFrame, areas: DataFrame) -> DataFrame:
    """Market-month sums of new cases and deaths (nulls skipped, an all-null
    sum is 0) with ln(1 + count) and the number of merged area-days."""
    cases = F.coalesce(F.sum("new_cases"), F.lit(0)).cast("long")
    deaths = F.coalesce(F.sum("new_deaths"), F.lit(0)).cast("long")
    return (merged.join(areas.select("area_id", "market_id"), "area_id")
            .groupBy("market_id", month_start("report_date").alias("period"))
            .agg(cases.alias("cases"), deaths.alias("deaths"),
                 F.count(F.lit(1)).alias("n_area_days"))
            .select("market_id", "period", "cases", "deaths",
                    log_count("cases").alias("log_cases"), log_count("deaths").alias("log_deaths"),
                    "n_area_days"))


def monthly_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-month totals of new confirmed cases and deaths with log counts."""
    return market_month_cases(case_report_merge(spark, tables_dir), read_table(spark, tables_dir, "areas"))


def event_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case report with a 0/1 flag for the event window."""
    reports = read_table(spark, tables_dir, "case_reports")
    return reports.select("report_id", "report_date", event_flag("report_date").alias("event"))


def log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case report with ln(1 + new cases) and ln(1 + new deaths)."""
    reports = read_table(spark, tables_dir, "case_reports")
    return reports.select("report_id", log_count("new_cases").alias("log_cases"),
                          log_count("new_deaths").alias("log_deaths"))


def case_correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: reports, merged area-days, revised area-days, negative and
    null merged counts, and reports more than two days late."""
    reports = read_table(spark, tables_dir, "case_reports")
    late = F.col("reported_at") > (F.col("report_date").cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS"))
    per_day = (reports.groupBy(*KEY)
               .agg(_best(reports).alias("b"), F.count(F.lit(1)).alias("n"),
                    F.count(F.when(late, 1)).alias("n_late")))
    return per_day.groupBy("area_id").agg(
        F.sum("n").alias("n_reports"),
        F.count(F.lit(1)).alias("n_area_days"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("n_revised"),
        F.count(F.when(F.col("b.new_cases") < 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("b.new_cases").isNull(), 1)).alias("n_null_cases"),
        F.sum("n_late").alias("n_late"))


CASE_REPORT_MERGE_SQL = """
SELECT area_id, report_date,
       arg_max_null(report_id, (reported_at, report_id)) AS report_id,
       arg_max_null(new_cases, (reported_at, report_id)) AS new_cases,
       arg_max_null(new_deaths, (reported_at, report_id)) AS new_deaths,
       max(reported_at) AS reported_at,
       arg_max_null(source, (reported_at, report_id)) AS source,
       CAST(count(*) AS INTEGER) AS n_reports
FROM case_reports GROUP BY 1, 2
"""

MONTHLY_CASE_COUNTS_SQL = f"""
WITH m AS ({CASE_REPORT_MERGE_SQL})
SELECT a.market_id, CAST(date_trunc('month', report_date) AS DATE) AS period,
       CAST(coalesce(sum(new_cases), 0) AS BIGINT) AS cases,
       CAST(coalesce(sum(new_deaths), 0) AS BIGINT) AS deaths,
       CASE WHEN coalesce(sum(new_cases), 0) > -1 THEN ln(1 + coalesce(sum(new_cases), 0)) END AS log_cases,
       CASE WHEN coalesce(sum(new_deaths), 0) > -1 THEN ln(1 + coalesce(sum(new_deaths), 0)) END AS log_deaths,
       count(*) AS n_area_days
FROM m JOIN areas a USING (area_id) GROUP BY 1, 2
"""

EVENT_INDICATOR_SQL = """
SELECT report_id, report_date,
       CAST(CASE WHEN report_date BETWEEN DATE '2020-03-01' AND DATE '2021-12-31' THEN 1 ELSE 0 END AS INTEGER) AS event
FROM case_reports
"""

LOG_COUNTS_SQL = """
SELECT report_id,
       CASE WHEN new_cases > -1 THEN ln(1 + new_cases) END AS log_cases,
       CASE WHEN new_deaths > -1 THEN ln(1 + new_deaths) END AS log_deaths
FROM case_reports
"""

CASE_CORRECTION_REPORT_SQL = f"""
WITH m AS ({CASE_REPORT_MERGE_SQL}),
raw AS (
  SELECT area_id, count(*) AS n_reports,
         count(*) FILTER (WHERE reported_at > CAST(report_date AS TIMESTAMP) + INTERVAL 2 DAY) AS n_late
  FROM case_reports GROUP BY 1
)
SELECT m.area_id, raw.n_reports, count(*) AS n_area_days,
       count(*) FILTER (WHERE m.n_reports >= 2) AS n_revised,
       count(*) FILTER (WHERE new_cases < 0) AS n_negative,
       count(*) FILTER (WHERE new_cases IS NULL) AS n_null_cases,
       raw.n_late
FROM m JOIN raw USING (area_id) GROUP BY m.area_id, raw.n_reports, raw.n_late
"""
