"""Tick jobs: cleaning the feed, daily bars, returns and feed-quality reports.

The feed holds trade prints and index values.  Rows arrive in arrival order
(``received_at``), some late, some resent verbatim, and some ticks get a
correction: a later row with the same ``tick_id``.  The valid version of a
tick is its latest arrival.

Scale notes: cleaning is one shuffle on ``tick_id`` with partial
(map-side) ``max_by`` aggregates, so resends and corrections collapse before
the shuffle, and the bars read and shuffle only the columns they use.  Daily bars group on (instrument, day) with partial aggregation,
so a hot instrument costs one row per day and map task after the map side;
every later job runs on the daily table, one row per instrument and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import event_flag, in_window, month_index, month_start, strip_ws
from eventlens.operators.ordered_split import find_cut, label_split
from eventlens.sources import read_table

TICK_COLUMNS = ["tick_id", "instrument_id", "ts", "price", "size", "venue", "received_at"]
# Columns of a tick version besides its key and arrival time.
TICK_PAYLOAD = ("instrument_id", "ts", "price", "size", "venue")
# What the daily bars read from a cleaned tick.
BAR_COLUMNS = ["tick_id", "instrument_id", "ts", "price", "size"]
BENCHMARK_INSTRUMENT = 41


# ---------------------------------------------------------------------------
# cleaning


def latest_versions(ticks: DataFrame, payload: tuple = TICK_PAYLOAD) -> DataFrame:
    """The valid version of every tick: its row with the latest ``received_at``.

    Each column is taken with ``max_by(column, received_at)``.  Rows equal
    in (``tick_id``, ``received_at``) are copies, so every column comes from
    the same row whichever copy wins.  With numeric payload columns the
    aggregation buffers are fixed-width and Spark plans a hash aggregate
    (partial, then final) instead of sorting every tick.  Only the
    ``payload`` columns travel through the shuffle, so a caller that needs
    fewer columns (the daily bars need no venue) shuffles fewer bytes.
    """
    arrival = F.col("received_at")
    return (ticks.groupBy("tick_id")
            .agg(*[F.max_by(c, arrival).alias(c) for c in payload], F.max(arrival).alias("received_at")))


def price_problem(price) -> F.Column:
    """Why a price is unusable: null, NaN or not above zero (else null)."""
    return (F.when(price.isNull(), "null_price")
            .when(F.isnan(price), "nan_price")
            .when(price <= 0, "non_positive_price"))


def clean_and_quarantine(ticks: DataFrame, payload: tuple = TICK_PAYLOAD) -> DataFrame:
    """Valid versions with the venue normalised and a ``reason`` column that
    is null for usable ticks."""
    valid = latest_versions(ticks, payload)
    cols = [F.upper(strip_ws("venue")).alias("venue") if c == "venue" else F.col(c) for c in payload]
    return valid.select("tick_id", *cols, "received_at", price_problem(F.col("price")).alias("reason"))


def cleaned_ticks(ticks: DataFrame, columns: list = TICK_COLUMNS) -> DataFrame:
    """One row per tick whose valid version has a usable price, with
    ``columns`` (all tick columns by default)."""
    payload = tuple(c for c in TICK_PAYLOAD if c in columns or c == "price")
    return clean_and_quarantine(ticks, payload).where(F.col("reason").isNull()).select(*columns)


def quarantined_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose valid version has no usable price, with the reason."""
    return clean_and_quarantine(ticks).where(F.col("reason").isNotNull())


def tick_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tick table: one usable valid version per tick."""
    return cleaned_ticks(read_table(spark, tables_dir, "ticks"))


def tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks set aside because their valid version has no usable price."""
    return quarantined_ticks(read_table(spark, tables_dir, "ticks"))


def write_tick_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the cleaned ticks and the quarantined ticks (with reasons).

    The cleaning result is materialised once and split into the two outputs.
    """
    both = clean_and_quarantine(read_table(spark, tables_dir, "ticks"))
    both.write.mode("overwrite").partitionBy("reason").parquet(f"{out_dir}/_tick_versions")
    versions = spark.read.parquet(f"{out_dir}/_tick_versions")
    versions.where(F.col("reason").isNull()).select(*TICK_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out_dir}/ticks_clean")
    versions.where(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(f"{out_dir}/ticks_quarantine")


# ---------------------------------------------------------------------------
# daily bars and returns


def daily_bars(clean: DataFrame) -> DataFrame:
    """Open, high, low, close, tick count and volume per instrument and day.

    The ticks are sorted for this.  ``instrument_day`` holds both keys in one number, so the sort compares single numbers
    instead of whole rows wherever an instrument has many days.  The keys themselves still decide what belongs together.
    """
    by_time = F.struct(F.col("ts"), F.col("tick_id"), F.col("price"))
    trade_date = F.to_date("ts")
    instrument_day = F.shiftleft("instrument_id", 20).bitwiseXOR(F.unix_date(trade_date).cast("long"))
    return (clean.groupBy(instrument_day.alias("instrument_day"), "instrument_id", trade_date.alias("trade_date"))
            .agg(F.min(by_time).alias("first"), F.max(by_time).alias("last"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.count(F.lit(1)).alias("n_ticks"), F.sum("size").alias("volume"))
            .select("instrument_id", "trade_date", F.col("first.price").alias("open"),
                    "high", "low", F.col("last.price").alias("close"), "n_ticks", "volume"))


def daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLC, tick count and volume per instrument from cleaned ticks."""
    return daily_bars(cleaned_ticks(read_table(spark, tables_dir, "ticks"), BAR_COLUMNS))


def write_daily_table(daily: DataFrame, out_dir: str) -> None:
    """Write the daily table partitioned by month of ``trade_date``."""
    (daily.withColumn("month", F.date_format("trade_date", "yyyy-MM"))
     .write.mode("overwrite").partitionBy("month").parquet(out_dir))


def returns_from_daily(daily: DataFrame) -> DataFrame:
    """Close-to-close return between consecutive trading days per instrument.

    The window is partitioned by instrument; a partition holds one row per
    trading day, so its size is bounded by the calendar, not by tick volume.
    """
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    prev_date = F.lag("trade_date").over(w)
    prev_close = F.lag("close").over(w)
    return (daily.select("instrument_id", "trade_date", "close",
                         prev_date.alias("prev_date"), prev_close.alias("prev_close"))
            .where(F.col("prev_date").isNotNull())
            .select("instrument_id", "trade_date", "prev_date",
                    (F.col("close") / F.col("prev_close") - 1).alias("ret"),
                    F.datediff("trade_date", "prev_date").cast("int").alias("gap_days")))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close simple returns between consecutive trading days."""
    return returns_from_daily(daily_closes(spark, tables_dir))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Month-end close, monthly return, average close and trading days.

    The previous month is found by a range frame over a month index, so a
    month without trading gives a null return rather than a longer one.
    """
    monthly = (daily.groupBy("instrument_id", month_start("trade_date").alias("period"))
               .agg(F.max(F.struct("trade_date", "close")).alias("last"),
                    F.avg("close").alias("avg_close"),
                    F.count(F.lit(1)).cast("int").alias("n_days"))
               .withColumn("midx", month_index("period")))
    w = Window.partitionBy("instrument_id").orderBy("midx").rangeBetween(-1, -1)
    prev_close = F.first(F.col("last.close")).over(w)
    return monthly.select(
        "instrument_id", "period", F.col("last.close").alias("month_close"),
        (F.col("last.close") / prev_close - 1).alias("ret"), "avg_close", "n_days")


def monthly_index_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end close, monthly simple return and average close per instrument."""
    return monthly_from_daily(daily_closes(spark, tables_dir))


# ---------------------------------------------------------------------------
# reports over the raw feed


def date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, all rows and the rows with ``ts`` in the event window
    (bounds at midnight), with the first and last such timestamp."""
    ticks = read_table(spark, tables_dir, "ticks")
    inside = in_window("ts")
    return ticks.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(inside, 1)).alias("n_in_window"),
        F.min(F.when(inside, F.col("ts"))).alias("first_in_window"),
        F.max(F.when(inside, F.col("ts"))).alias("last_in_window"))


def late_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, rows arriving more than an hour after ``ts`` and the
    worst delay in whole seconds."""
    ticks = read_table(spark, tables_dir, "ticks")
    delay_us = F.col("_recv") - F.col("_ts")
    from eventlens.operators.ordered_split import ntz_micros
    t = ticks.select("instrument_id", ntz_micros(F.col("ts")).alias("_ts"),
                     ntz_micros(F.col("received_at")).alias("_recv"))
    return (t.groupBy("instrument_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(delay_us > 3_600_000_000, 1)).alias("n_late"),
                 F.max(delay_us).alias("max_us"))
            .select("instrument_id", "n_rows", "n_late",
                    (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                    F.floor(F.col("max_us") / 1_000_000).cast("long").alias("max_delay_seconds")))


def duplicate_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: rows, resends beyond the first copy, distinct ticks and
    ticks with two or more distinct versions.

    Identical rows are grouped on all seven columns (null-safe, NaN equal to
    NaN, as in Spark's grouping); a second aggregate over (instrument, tick)
    counts distinct versions.  Both aggregate map-side before shuffling.
    """
    ticks = read_table(spark, tables_dir, "ticks")
    copies = ticks.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_tick = copies.groupBy("instrument_id", "tick_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_tick.groupBy("instrument_id").agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("versions")).alias("n_resends"),
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("n_corrected"))


# ---------------------------------------------------------------------------
# chronological split of the raw feed


TICK_ORDER = ["ts", "tick_id", "received_at"]


def tick_holdout(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Every tick row with ``split``: the last 20% in (ts, tick_id,
    received_at) order are 'test'."""
    ticks = read_table(spark, tables_dir, "ticks").select(*TICK_COLUMNS)
    cut = find_cut(ticks, TICK_ORDER, test_size)
    return label_split(ticks, TICK_ORDER, cut)


def write_split(split: DataFrame, out_dir: str) -> None:
    """Write the train and test parts as two folders."""
    split.write.mode("overwrite").partitionBy("split").parquet(out_dir)


def tick_split_sizes(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Rows, columns and time span of the train and test parts."""
    split = tick_holdout(spark, tables_dir, test_size)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(TICK_COLUMNS)).alias("n_columns"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of what the jobs above return, used by the tests

CLEANED_TICKS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY received_at DESC) AS rn FROM ticks
)
SELECT tick_id, instrument_id, ts, price, size,
       upper(regexp_replace(venue, '^\\s+|\\s+$', '', 'g')) AS venue, received_at
FROM ranked
WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price) AND price > 0
"""

DAILY_CLOSES_SQL = f"""
WITH clean AS ({CLEANED_TICKS_SQL})
SELECT instrument_id, CAST(ts AS DATE) AS trade_date,
       arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close, count(*) AS n_ticks, sum(size) AS volume
FROM clean GROUP BY 1, 2
"""

DAILY_RETURNS_SQL = f"""
WITH d AS ({DAILY_CLOSES_SQL}),
l AS (
  SELECT instrument_id, trade_date, close,
         lag(trade_date) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_date,
         lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close
  FROM d
)
SELECT instrument_id, trade_date, prev_date, close / prev_close - 1 AS ret,
       CAST(trade_date - prev_date AS INTEGER) AS gap_days
FROM l WHERE prev_date IS NOT NULL
"""

MONTHLY_INDEX_RETURNS_SQL = f"""
WITH d AS ({DAILY_CLOSES_SQL}),
m AS (
  SELECT instrument_id, CAST(date_trunc('month', trade_date) AS DATE) AS period,
         arg_max(close, trade_date) AS month_close, avg(close) AS avg_close,
         CAST(count(*) AS INTEGER) AS n_days
  FROM d GROUP BY 1, 2
)
SELECT m.instrument_id, m.period, m.month_close, m.month_close / p.month_close - 1 AS ret,
       m.avg_close, m.n_days
FROM m LEFT JOIN m p ON p.instrument_id = m.instrument_id
                    AND p.period = CAST(m.period - INTERVAL 1 MONTH AS DATE)
"""

DATE_WINDOW_SQL = """
SELECT instrument_id, count(*) AS n_rows,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-03-01' AND ts <= TIMESTAMP '2021-12-31') AS n_in_window,
       min(ts) FILTER (WHERE ts >= TIMESTAMP '2020-03-01' AND ts <= TIMESTAMP '2021-12-31') AS first_in_window,
       max(ts) FILTER (WHERE ts >= TIMESTAMP '2020-03-01' AND ts <= TIMESTAMP '2021-12-31') AS last_in_window
FROM ticks GROUP BY 1
"""

LATE_TICK_REPORT_SQL = """
SELECT instrument_id, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) / count(*) AS late_share,
       CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM ticks GROUP BY 1
"""

DUPLICATE_TICK_REPORT_SQL = """
WITH copies AS (
  SELECT tick_id, instrument_id, ts, price, size, venue, received_at, count(*) AS copies
  FROM ticks GROUP BY ALL
), per_tick AS (
  SELECT instrument_id, tick_id, sum(copies) AS rows, count(*) AS versions
  FROM copies GROUP BY 1, 2
)
SELECT instrument_id, CAST(sum(rows) AS BIGINT) AS n_rows,
       CAST(sum(rows) - sum(versions) AS BIGINT) AS n_resends,
       count(*) AS n_ticks, count(*) FILTER (WHERE versions >= 2) AS n_corrected
FROM per_tick GROUP BY 1
"""

TICK_SPLIT_SIZES_SQL = """
WITH o AS (
  SELECT ts, row_number() OVER (ORDER BY ts, tick_id, received_at) AS rn, count(*) OVER () AS n
  FROM ticks
)
SELECT CASE WHEN rn <= n - ceil(0.2 * n) THEN 'train' ELSE 'test' END AS split,
       count(*) AS n_rows, 7 AS n_columns, min(ts) AS first_ts, max(ts) AS last_ts
FROM o GROUP BY 1
"""

TICK_HOLDOUT_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY ts, tick_id, received_at) AS rn, count(*) OVER () AS n
  FROM ticks
)
SELECT tick_id, instrument_id, ts, price, size, venue, received_at,
       CASE WHEN rn <= n - ceil(0.2 * n) THEN 'train' ELSE 'test' END AS split
FROM o
"""

__all__ = [
    "tick_cleaning", "daily_closes", "daily_returns", "monthly_index_returns", "date_window",
    "late_tick_report", "duplicate_tick_report", "tick_holdout", "tick_split_sizes",
    "cleaned_ticks", "quarantined_ticks", "daily_bars", "returns_from_daily",
    "monthly_from_daily", "write_tick_tables", "write_daily_table", "write_split", "event_flag",
]
