"""Structured Streaming jobs: the raw tables kept as they arrive, and the results that follow from them.

A stream reads a landing folder of Parquet files in arrival order and stores each micro-batch under its batch id. Its
checkpoint records which files it has read. A job that stops while it writes a batch writes the same batch again after
its restart, in the same place, so no row is lost or doubled.

The results are derived when they are read, by the same functions as those of the batch jobs. So a late tick, a correction
or a revised release counts wherever it belongs, also if it moves a tick to another day. A report that is read often can
be written out on a schedule of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans import cases, macro, panel, ticks
from eventlens.sources.batches import store_batch, stored_rows

SCHEMAS = {
    "ticks": "tick_id long, instrument_id long, ts timestamp_ntz, price double, size long, venue string, received_at timestamp_ntz",
    "case_reports": "report_id long, area_id long, report_date date, new_cases long, new_deaths long, reported_at timestamp_ntz, source string",
    "macro_releases": "release_id long, area_id long, indicator string, period date, value double, unit string, vintage int, "
                      "released_at timestamp_ntz",
}


def store_stream(spark: SparkSession, table: str, landing_dir: str, state_dir: str, checkpoint: str,
                 batch_bytes: int = 10 << 30, available_now: bool = True) -> StreamingQuery:
    """Start storing one of the tables in ``SCHEMAS`` as its files land, oldest first.

    A batch takes all files that have landed, up to ``batch_bytes`` in all, so that a backlog keeps the whole cluster busy.
    With ``available_now`` the stream ends when it has read what is there; otherwise it looks for new files every 10 seconds.
    Streams of different tables may run side by side.
    """
    landed = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)
    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, batch: store_batch(rows, f"{state_dir}/{table}", batch))
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "10 seconds"})).start()


def stored_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """All rows that have arrived, in every version."""
    return stored_rows(spark, f"{state_dir}/{table}", SCHEMAS[table]).drop("batch")


def cleaned_tick_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """One usable latest version per tick."""
    return ticks.cleaned_ticks(stored_table(spark, state_dir, "ticks"))


def quarantined_tick_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Ticks whose latest version has no usable price, with the reason."""
    return ticks.quarantined_ticks(stored_table(spark, state_dir, "ticks"))


def daily_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily bars per instrument."""
    return ticks.daily_bars(ticks.cleaned_ticks(stored_table(spark, state_dir, "ticks"), ticks.BAR_COLUMNS))


def case_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest report per area and day."""
    return cases.latest_reports(stored_table(spark, state_dir, "case_reports"))


def macro_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest vintage per area, indicator and month."""
    return macro.latest_vintages(stored_table(spark, state_dir, "macro_releases"))


def panel_table(spark: SparkSession, state_dir: str, areas: DataFrame, markets: DataFrame) -> DataFrame:
    """The monthly panel of all markets.

    Its returns are those of the markets' indexes and the benchmark, so ticks of other instruments are left out before the
    daily bars. This comes after the cleaning, as a correction can move a tick to another instrument.
    """
    indexes = markets.select(F.col("market_id").alias("instrument_id")).union(spark.range(1).select(F.lit(ticks.BENCHMARK_INSTRUMENT)))
    clean = ticks.cleaned_ticks(stored_table(spark, state_dir, "ticks"), ticks.BAR_COLUMNS)
    return panel.assemble_panel(
        ticks.monthly_from_daily(ticks.daily_bars(clean.join(indexes, "instrument_id", "left_semi"))), macro.market_changes(macro_table(spark, state_dir), areas),
        cases.market_month_cases(case_table(spark, state_dir), areas), markets)
