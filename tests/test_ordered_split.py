import math

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from eventlens.operators.ordered_split import find_cut, label_split, native_value, ordered_holdout, ordinal


def brute_force(pdf, order, test_size):
    n = len(pdf)
    ordered = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
    n_train = n - math.ceil(test_size * n)
    ordered["split"] = ["train"] * n_train + ["test"] * (n - n_train)
    return ordered


def test_split_matches_sort_with_ties_and_copies(spark):
    rng = np.random.default_rng(3)
    n = 997
    pdf = pd.DataFrame({"day": rng.integers(0, 40, n), "k": rng.integers(0, 30, n)})
    # repeated rows: copies whose key is not unique
    pdf = pd.concat([pdf, pdf.iloc[:200]], ignore_index=True)
    df = spark.createDataFrame(pdf).repartition(5)
    got = ordered_holdout(df, ["day", "k"], 0.2).toPandas()
    want = brute_force(pdf, ["day", "k"], 0.2)
    key = ["day", "k", "split"]
    assert got.groupby(key).size().sort_index().equals(want.groupby(key).size().sort_index())


@pytest.mark.parametrize("n,train,test", [(2, 1, 1), (10, 8, 2), (11, 8, 3), (76, 60, 16)])
def test_split_sizes(spark, n, train, test):
    df = spark.createDataFrame([(i,) for i in range(n)], "i long")
    cut = find_cut(df, ["i"], 0.2)
    assert (cut.n_train, cut.n - cut.n_train) == (train, test)


def test_split_of_one_row_is_an_error(spark):
    with pytest.raises(ValueError):
        find_cut(spark.createDataFrame([(1,)], "i long"), ["i"], 0.2)


def test_cut_inside_a_group_of_copies(spark):
    # nine identical rows; the cut leaves some copies on each side
    rows = [(1,)] * 3 + [(2,)] * 9 + [(3,)] * 3
    df = spark.createDataFrame(rows, "v long").repartition(4)
    out = label_split(df, ["v"], find_cut(df, ["v"], 0.2)).toPandas()
    counts = out.groupby(["v", "split"]).size().to_dict()
    assert counts == {(1, "train"): 3, (2, "train"): 9, (3, "test"): 3}
    rows = [(1,)] * 3 + [(2,)] * 12
    df = spark.createDataFrame(rows, "v long").repartition(3)
    out = label_split(df, ["v"], find_cut(df, ["v"], 0.2)).toPandas()
    assert out.groupby(["v", "split"]).size().to_dict() == {(1, "train"): 3, (2, "train"): 9, (2, "test"): 3}


def test_timestamp_order_is_time_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2020-03-08 02:30:00'), (TIMESTAMP_NTZ'2020-03-08 03:30:00'),"
                       " (TIMESTAMP_NTZ'2020-03-08 01:30:00'), (TIMESTAMP_NTZ'2020-03-08 03:00:00'),"
                       " (TIMESTAMP_NTZ'2020-03-08 04:00:00') AS t(ts)")
        out = {str(r.ts): r.split for r in ordered_holdout(df, ["ts"], 0.4).collect()}
        assert out["2020-03-08 03:30:00"] == "test" and out["2020-03-08 03:00:00"] == "train"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_range_filters_reach_the_scan(spark, small):
    ticks = spark.read.parquet(f"{small}/ticks.parquet")
    plan = ticks.where(F.col("ts") <= native_value(ticks, "ts", 1_704_067_200_000_001))._jdf.queryExecution().toString()
    assert "LessThanOrEqual(ts,2024-01-01T00:00:00.000001)" in plan


@pytest.mark.parametrize("value", ["DATE'1969-12-30'", "TIMESTAMP_NTZ'1969-12-31 23:59:59.999999'", "TIMESTAMP'2020-03-08 02:30:00Z'", "-7L"])
def test_native_value_reverses_ordinal(spark, value):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(f"SELECT {value} AS v")
        number = df.select(ordinal(df, "v")).first()[0]
        assert df.where(F.col("v") == native_value(df, "v", number)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
