"""Jobs that persist their results: tables land complete and re-runs are safe."""

from pyspark.sql import functions as F

from conftest import frames_equal
from eventlens.plans import cases, macro, ticks
from eventlens.plans import workbook_models as wm
from eventlens.sources import read_table


def test_tick_tables(spark, small, tmp_path):
    out = str(tmp_path)
    ticks.write_tick_tables(spark, small, out)
    frames_equal(spark.read.parquet(f"{out}/ticks_clean").toPandas(), ticks.tick_cleaning(spark, small).toPandas())
    quarantine = spark.read.parquet(f"{out}/ticks_quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    raw = read_table(spark, small, "ticks").select("tick_id").distinct().count()
    assert spark.read.parquet(f"{out}/ticks_clean").count() + quarantine.count() == raw


def test_daily_table_partitioned_by_month(spark, small, tmp_path):
    daily = ticks.daily_closes(spark, small)
    ticks.write_daily_table(daily, str(tmp_path / "daily"))
    back = spark.read.parquet(str(tmp_path / "daily"))
    assert "month" in back.columns and back.count() == daily.count()


def test_macro_merge_is_idempotent(spark, small, tmp_path):
    releases = read_table(spark, small, "macro_releases")
    table = str(tmp_path / "latest")
    first, second = releases.randomSplit([0.5, 0.5], seed=5)
    macro.merge_releases(spark, second, table, 1)
    macro.merge_releases(spark, first, table, 2)
    again = macro.merge_releases(spark, releases, table, 3)
    frames_equal(again.toPandas(), macro.macro_vintage_merge(spark, small).toPandas())


def test_case_merge_by_batches(spark, small, tmp_path):
    reports = read_table(spark, small, "case_reports")
    table = str(tmp_path / "latest")
    first, second = reports.randomSplit([0.6, 0.4], seed=9)
    cases.merge_reports(spark, first, table, 1)
    cases.merge_reports(spark, second, table, 2)
    merged = cases.merge_reports(spark, reports, table, 3)
    frames_equal(merged.toPandas(), cases.case_report_merge(spark, small).toPandas())


def test_spec_results_rerun_replaces_whole_specs(spark, small, tmp_path):
    out = str(tmp_path)
    wm.write_spec_results(spark, small, out)
    wm.write_spec_results(spark, small, out)
    coefs = spark.read.parquet(f"{out}/coefficients")
    frames_equal(coefs.toPandas(), wm.model_spec_runner(spark, small).toPandas())
