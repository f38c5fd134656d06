"""Streams store each batch once, whatever is repeated, and results follow from all that has arrived."""

from conftest import frames_equal
from eventlens.plans import ticks
from eventlens.sources import read_table
from eventlens.sources.batches import store_batch, stored_rows
from eventlens.streaming import jobs


def test_a_repeated_batch_counts_once(spark, small, tmp_path):
    raw = read_table(spark, small, "ticks")
    late, early = raw.randomSplit([0.3, 0.7], seed=11)
    for batch, rows in (0, late), (1, early), (1, early), (0, late):
        store_batch(rows, f"{tmp_path}/ticks", batch)
    assert jobs.stored_table(spark, str(tmp_path), "ticks").count() == raw.count()
    frames_equal(jobs.cleaned_tick_table(spark, str(tmp_path)).toPandas(), ticks.tick_cleaning(spark, small).toPandas())
    frames_equal(jobs.quarantined_tick_table(spark, str(tmp_path)).toPandas(), ticks.tick_quarantine(spark, small).toPandas())


def test_a_stream_restarts_where_it_stopped(spark, small, tmp_path):
    reports = read_table(spark, small, "case_reports")
    run = lambda: jobs.store_stream(spark, "case_reports", f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/log").awaitTermination()
    assert jobs.case_table(spark, f"{tmp_path}/state").isEmpty()
    for k, part in enumerate(reports.randomSplit([0.5, 0.5], seed=3)):
        part.write.parquet(f"{tmp_path}/landing/part={k}")
        run()
        run()
    assert jobs.stored_table(spark, f"{tmp_path}/state", "case_reports").count() == reports.count()


def test_a_correction_moves_a_tick_to_another_month(spark, tmp_path):
    # made-up ticks
    rows = ["(1L, 7L, timestamp_ntz'2020-01-31 10:00:00', 5D, 1L, 'x', timestamp_ntz'2020-01-31 10:00:00')",
            "(1L, 7L, timestamp_ntz'2020-02-01 10:00:00', 6D, 1L, 'x', timestamp_ntz'2020-02-02 10:00:00')"]
    for batch, row in enumerate(rows):
        store_batch(spark.sql(f"select * from values {row} as t(tick_id, instrument_id, ts, price, size, venue, received_at)"),
                    f"{tmp_path}/ticks", batch)
    assert [(str(r.trade_date), r.close) for r in jobs.daily_table(spark, str(tmp_path)).collect()] == [("2020-02-01", 6.0)]


def test_files_that_landed_together_are_one_batch(spark, small, tmp_path):
    reports = read_table(spark, small, "case_reports")
    reports.repartition(5).write.parquet(f"{tmp_path}/landing/part=0")
    jobs.store_stream(spark, "case_reports", f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/log").awaitTermination()
    stored = stored_rows(spark, f"{tmp_path}/state/case_reports", jobs.SCHEMAS["case_reports"])
    assert [tuple(r) for r in stored.groupBy("batch").count().collect()] == [("0", reports.count())]


def test_the_panel_needs_bars_of_indexes_only(spark, tmp_path, monkeypatch):
    # made-up ticks: an index, the benchmark, a share, and one tick that a correction moves from the share to the index
    rows = [(1, 1, 1), (2, 41, 1), (3, 10001, 1), (4, 10001, 1), (4, 1, 2)]
    values = ", ".join(f"({tick}L, {instrument}L, timestamp_ntz'2020-01-31 10:00:00', 5D, 1L, 'x', timestamp_ntz'2020-02-0{day} 10:00:00')"
                       for tick, instrument, day in rows)
    store_batch(spark.sql(f"select * from values {values} as t(tick_id, instrument_id, ts, price, size, venue, received_at)"),
                f"{tmp_path}/ticks", 0)
    daily_bars, read = ticks.daily_bars, []
    monkeypatch.setattr(ticks, "daily_bars", lambda clean: read.append(clean) or daily_bars(clean))
    jobs.panel_table(spark, str(tmp_path), spark.sql("select 1L as area_id, 1L as market_id"), spark.sql("select 1L as market_id"))
    assert sorted((t.tick_id, t.instrument_id) for t in read[0].collect()) == [(1, 1), (2, 41), (4, 1)]


def test_daily_bars_sort_by_one_number_and_keep_instruments_apart(spark):
    # made-up ticks: the ids of the two instruments differ only in bits that the sorted number has no room for
    clean = spark.sql(f"""select * from values (1L, 7L, timestamp_ntz'1969-12-31 10:00:00', 5D, 1L), (2L, 7L, timestamp_ntz'1969-12-31 10:00:00', 6D, 2L),
        (3L, {7 + (1 << 50)}L, timestamp_ntz'1969-12-31 11:00:00', 9D, null) as t(tick_id, instrument_id, ts, price, size)""")
    bars = ticks.daily_bars(clean)
    assert sorted((b.instrument_id, b.open, b.close, b.n_ticks, b.volume) for b in bars.collect()) == [
        (7, 5.0, 6.0, 2, 3), (7 + (1 << 50), 9.0, 9.0, 1, None)]
    plan = ticks.daily_bars(clean.repartition(2))._jdf.queryExecution().sparkPlan().toString()
    groupings = [line for line in plan.splitlines() if "SortAggregate(" in line]
    assert groupings and all("key=[_groupingexpression" in line or "key=[instrument_day" in line for line in groupings), plan
