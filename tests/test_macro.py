import datetime as dt

from eventlens.plans.macro import market_changes


def test_change_from_zero_is_null(spark):
    latest = spark.createDataFrame(
        [(1, "retail_sales", dt.date(2020, m, 1), v) for m, v in ((1, 0.0), (2, 4.0), (3, 5.0))],
        "area_id long, indicator string, period date, value double")
    areas = spark.createDataFrame([(1, 7)], "area_id long, market_id long")
    changes = {r.period.month: r.change for r in market_changes(latest, areas).collect()}
    assert changes == {1: None, 2: None, 3: 0.25}
