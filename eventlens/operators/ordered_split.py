"""Exact chronological train/test split without a global sort.

The last ``ceil(test_size * n)`` rows in the order of ``order_by`` form the
test part.  Instead of sorting every row (one task would see the boundary
region of a skewed key) the job finds the *cut key* -- the key of the last
training row -- by histogram refinement:

* every order column is mapped to a long that is monotone in it (days for
  dates, time-zone-free microseconds for timestamps without zone);
* per column, a few aggregate passes count rows per value bucket between the
  current bounds (``groupBy(bucket).count()``, at most ``BUCKETS`` (65,536) rows to
  the driver) and narrow the bounds to the bucket that holds the target rank;
  each pass scans the order columns and leaves out row groups beyond the bounds;
* once a column's value is pinned, the search continues on the next column
  among the rows that share the pinned prefix.

Rows whose whole key equals the cut key are copies of one another when the
key is unique up to copies.  If the cut falls inside such a group, exactly
the needed number of copies go to training by a partition-local quota, so
even a huge group of copies is split without moving it to one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 65536


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone, computed
    from its calendar fields so that no session time zone is involved."""
    day = F.unix_date(F.to_date(c)).cast("long")
    secs = F.extract(F.lit("SECOND"), c)
    return (day * F.lit(86_400_000_000) + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (secs * F.lit(1_000_000)).cast("long"))


def ordinal(df: DataFrame, name: str) -> Column:
    """A long that orders like column ``name``."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_micros(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    raise TypeError(f"order column {name} has type {dtype}; use a date, timestamp or integer")


def native_value(df: DataFrame, name: str, value: int) -> Column:
    """The value of column ``name`` whose ``ordinal`` is ``value``.

    Comparing the column itself with it, rather than its ordinal, lets the scan skip row groups."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.lit(value))
    if isinstance(dtype, T.TimestampNTZType):
        # from text, as no session time zone is involved there
        return F.lit(str(datetime(1970, 1, 1) + timedelta(microseconds=value))).cast(dtype)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(value))
    return F.lit(value)


@dataclass(frozen=True)
class Cut:
    """Where the split falls: rows with key below ``key`` are train, above
    are test, and of the ``ties`` rows equal to ``key`` the first
    ``ties_train`` are train."""

    n: int
    n_train: int
    key: tuple
    ties: int
    ties_train: int


def _kth_value(df: DataFrame, name: str, k: int) -> tuple[int, int, int]:
    """Ordinal of the k-th smallest (1-based) value of column ``name`` in ``df``.

    Returns (value, rows below the value, rows equal to the value)."""
    v = ordinal(df, name)
    bounds = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    below = 0
    while lo < hi:
        width = max(1, math.ceil((hi - lo + 1) / BUCKETS))
        part = df.where(F.col(name).between(native_value(df, name, lo), native_value(df, name, hi)))
        hist = (part.groupBy(F.floor((v - F.lit(lo)) / F.lit(width)).alias("b"))
                .agg(F.count(F.lit(1)).alias("c"), F.min(v).alias("lo"), F.max(v).alias("hi"))
                .orderBy("b").collect())
        seen = 0
        for row in hist:
            if below + seen + row["c"] >= k:
                lo, hi = int(row["lo"]), int(row["hi"])
                below += seen
                break
            seen += row["c"]
        else:
            raise ValueError("rank beyond the row count")
    equal = df.where(F.col(name) == native_value(df, name, lo)).count()
    return lo, below, equal


def find_cut(df: DataFrame, order_by: Sequence[str], test_size: float = 0.2) -> Cut:
    """Locate the train/test boundary of an ordered holdout split."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    if n_train <= 0 or n_test <= 0:
        raise ValueError(f"a split of {n} rows at test size {test_size} leaves an empty part")
    rest = df
    k = n_train
    key = []
    for c in order_by:
        value, below, equal = _kth_value(rest, c, k)
        key.append(value)
        k -= below
        rest = rest.where(F.col(c) == native_value(df, c, value))
    return Cut(n=n, n_train=n_train, key=tuple(key), ties=equal, ties_train=k)


def _key_compare(cols: list, key: tuple):
    """(key < cut, key == cut) as columns, lexicographic over the columns."""
    less = F.lit(False)
    equal = F.lit(True)
    for c, v in zip(cols, key):
        less = less | (equal & (c < F.lit(v)))
        equal = equal & (c == F.lit(v))
    return less, equal


def label_split(df: DataFrame, order_by: Sequence[str], cut: Cut,
                split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row according to ``cut``."""
    cols = [ordinal(df, c) for c in order_by]
    less, equal = _key_compare(cols, cut.key)
    if cut.ties_train in (0, cut.ties):
        tie_label = "train" if cut.ties_train == cut.ties else "test"
        label = F.when(less, "train").when(equal, tie_label).otherwise("test")
        return df.withColumn(split_col, label)
    # The cut falls inside a group of copies: give each input partition a
    # quota of training copies, filled in partition order, and label the
    # first copies of each partition up to its quota.
    ties = df.where(equal).select(
        F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"),
        *[F.col(c) for c in df.columns])
    counts = sorted((r["_pid"], r["c"]) for r in
                    ties.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect())
    quota, left = {}, cut.ties_train
    for pid, c in counts:
        quota[pid] = min(c, left)
        left -= quota[pid]
    quota_map = F.create_map(*[x for pid, q in quota.items() for x in (F.lit(pid), F.lit(q))])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    tied = ties.withColumn(
        split_col, F.when(local < F.element_at(quota_map, F.col("_pid")), "train").otherwise("test")
    ).drop("_pid", "_mid")
    others = df.where(~equal).withColumn(split_col, F.when(less, "train").otherwise("test"))
    return others.unionByName(tied)


def ordered_holdout(df: DataFrame, order_by: Sequence[str], test_size: float = 0.2,
                    split_col: str = "split") -> DataFrame:
    """Unshuffled split: the last ``ceil(test_size * n)`` rows in ``order_by``
    order (computed in doubles) are 'test', the rest 'train'.

    ``df`` should be deterministic (a scan or a checkpoint): the boundary is
    found by counting passes and then applied in a final pass.
    """
    cut = find_cut(df, order_by, test_size)
    return label_split(df, order_by, cut, split_col)
