import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caravan.functions.display import direction, indicator_display, signed_percent
from caravan.functions.numeric import millions
from caravan.operators.serving import (
    attach_label, checked_limit, dense_grid, first_n_with_position, trailing_window, with_position,
)


def test_position_matches_global_row_number(spark):
    df = spark.range(0, 5000, 1, 7).select(
        (F.col("id") % 97).alias("k"), F.col("id").alias("v")).repartition(5)
    order = [F.col("k").desc(), F.col("v").asc()]
    got = sorted((r.position, r.k, r.v) for r in with_position(df, "k", order).collect())
    exp = sorted((r.p, r.k, r.v) for r in df.withColumn(
        "p", F.row_number().over(Window.orderBy(*order))).collect())
    assert got == exp


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_have_no_gap_or_repeat_on_millions_of_rows(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        df = spark.range(3_000_000).select((F.col("id") % 997).alias("k"), F.hash("id").alias("v"))
        placed = with_position(df, "k", [F.col("k").desc(), F.col("v").asc()])
        assert placed.agg(F.count("*"), F.count_distinct("position"), F.min("position"),
                          F.max("position")).first() == (3_000_000, 3_000_000, 1, 3_000_000)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_first_n_and_limits(spark):
    df = spark.range(10).select(F.col("id").alias("v"))
    rows = first_n_with_position(df, [F.col("v").desc()], 3).collect()
    assert [(r.position, r.v) for r in rows] == [(1, 9), (2, 8), (3, 7)]
    assert checked_limit(1000, 365) == 365 and checked_limit(0, 500) == 0
    with pytest.raises(ValueError):
        checked_limit(-1, 500)


def test_trailing_window_is_inclusive(spark):
    start = dt.date(2026, 1, 1)
    df = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(20)], "d date")
    assert trailing_window(df, "d", 14).count() == 15


def test_dense_grid_adds_no_dates(spark):
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 4)
    df = spark.createDataFrame([(d1, "a", 1.0), (d2, "b", 2.0), (d3, "a", 3.0)],
                               "obs_date date, city string, avg_temperature_c double")
    rows = sorted(tuple(r) for r in dense_grid(df, "obs_date", "city", "avg_temperature_c").collect())
    assert rows == [(d1, "a", 1.0), (d1, "b", None), (d2, "a", None), (d2, "b", 2.0),
                    (d3, "a", 3.0), (d3, "b", None)]


def test_labels_keep_key_when_missing(spark):
    labels = spark.createDataFrame(
        [("sector", "Energy", "ar", "طاقة"), ("sector", "Energy", "ar", "طاقة"),
         ("sector", "Energy", "en", "Energy")], "kind string, key string, lang string, label string")
    df = spark.createDataFrame([("Energy",), ("Banks",), ("energy",)], "sector string")
    got = {r.sector: r.lbl for r in attach_label(df, labels, "sector", "ar", "sector", "lbl").collect()}
    assert got == {"Energy": "طاقة", "Banks": "Banks", "energy": "energy"}
    fr = {r.sector: r.lbl for r in attach_label(df, labels, "sector", "fr", "sector", "lbl").collect()}
    assert fr["Energy"] == "Energy"


def test_display_formats(spark):
    df = spark.createDataFrame(
        [("A.B.ZG", 2.345), ("A.B.ZS", 5.25), ("SP.POP.TOTL", 35_150_000.0), ("X.Y", -1.005),
         ("A.B.ZG", -0.001)], "code string, value double")
    en = [r[0] for r in df.select(indicator_display("code", "value", "en")).collect()]
    ar = [r[0] for r in df.select(indicator_display("code", "value", "ar")).collect()]
    assert en == ["2.35%", "5.3%", "35.2M", "-1.01", "0.00%"]
    assert ar[2] == "35.2 مليون"
    ch = spark.createDataFrame([(10.0,), (-2.0,), (0.0,)], "c double")
    assert [tuple(r) for r in ch.select(signed_percent("c"), direction("c")).collect()] == [
        ("+10.00%", "up"), ("-2.00%", "down"), ("+0.00%", "up")]
    vol = spark.createDataFrame([(1_150_000,), (1_249_999,)], "v long")
    assert [r[0] for r in vol.select(millions("v")).collect()] == [1.2, 1.2]
