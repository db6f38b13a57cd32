import datetime as dt
import os

from pyspark.sql import functions as F

from caravan.operators import quality as Q
from caravan.plans import gates


def test_between_nulls_pass_bounds_and_strict(spark):
    df = spark.createDataFrame([(None,), (0.0,), (5.0,), (float("nan"),), (-1.0,)], "v double")
    inclusive = Q.run_checks(df, "t", [Q.between("v", 0, 5)]).collect()[0]
    strict = Q.run_checks(df, "t", [Q.between("v", 0, 5, strict=True)]).collect()[0]
    lower_only = Q.run_checks(df, "t", [Q.between("v", min_value=0)]).collect()[0]
    assert inclusive.failures == 2  # NaN and -1
    assert strict.failures == 4  # 0, 5, NaN, -1
    assert lower_only.failures == 2 and not lower_only.passed


def test_not_null_row_count_and_violations(spark):
    df = spark.createDataFrame([(1, 1.0), (None, -1.0), (3, None)], "a int, close double")
    report = {(r.check, r.column): r.failures for r in Q.run_checks(df, "t", [
        Q.not_null("a"), Q.not_null("close"), Q.row_count(1), Q.row_count(4),
        Q.violating_rows("close", F.col("close") <= 0)]).collect()}
    assert report[("not_null", "a")] == 1 and report[("not_null", "close")] == 1
    assert report[("violating_rows", "close")] == 1
    empty = Q.run_checks(df.limit(0), "t", [Q.row_count(1)]).collect()[0]
    assert empty.failures == 1 and not empty.passed


def test_recent_data_ignores_future_and_fails_when_empty(spark):
    as_of = dt.datetime(2026, 7, 10, 12, 0)
    ts = spark.createDataFrame([(dt.datetime(2026, 7, 10, 6, 0),), (dt.datetime(2026, 7, 11),)],
                               "observed_at timestamp_ntz")
    ok = Q.run_checks(ts, "t", [Q.recent_data("observed_at", as_of, dt.timedelta(hours=6))])
    assert ok.collect()[0].passed
    stale = Q.run_checks(ts, "t", [Q.recent_data("observed_at", as_of, dt.timedelta(hours=5))])
    assert not stale.collect()[0].passed
    none = Q.run_checks(ts.where("false"), "t",
                        [Q.recent_data("observed_at", as_of, dt.timedelta(hours=6))])
    assert not none.collect()[0].passed


def test_gate_report_has_26_checks(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    report = gates.quality_gate_report(spark, root, as_of="2026-07-01T02:00:00").collect()
    assert len(report) == 26
    counts = {}
    for r in report:
        counts[r.table_name] = counts.get(r.table_name, 0) + 1
    assert counts == {"stg_prices": 9, "stg_weather": 6, "stg_indicators": 5,
                      "market_summary": 3, "weather_daily": 3}


def test_failed_gate_keeps_last_good_version(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    pub = f"{scratch}/published"
    # First run as of the data's end: whatever passes is published.
    gates.gated_build(spark, root, pub, as_of="2026-07-01T02:00:00", run="first")
    publisher = gates.Publisher(spark, pub)
    before = {t: publisher.published(t) for t in ("stg_prices", "stg_indicators")}
    # A run far in the future fails freshness for prices; indicators still pass.
    status, _ = gates.gated_build(spark, root, pub, as_of="2030-01-01T00:00:00", run="second")
    s = {r.table_name: r for r in status.collect()}
    assert s["stg_prices"].passed is False and s["stg_prices"].published is False
    assert s["market_summary"].built is False and s["market_summary"].passed is None
    assert publisher.published("stg_prices") == before["stg_prices"]
    assert s["stg_indicators"].published is True
    assert publisher.published("stg_indicators").endswith("/second")


def test_catalog_validation_counts_offending_rows(spark, scratch):
    tickers = [(f"T{i}.SR", f"Company {i}", "S") for i in range(24)]
    tickers += [("BAD", " ", "S"), ("T99.SR", "\t", "S")]
    spark.createDataFrame(tickers, "ticker string, company string, sector string").write.parquet(
        f"{scratch}/tickers.parquet")
    spark.createDataFrame([("a", 20.0, 40.0), ("B", 15.0, 40.0), ("c c", 33.0, 56.0)],
                          "city string, lat double, lon double").write.parquet(
        f"{scratch}/cities.parquet")
    spark.createDataFrame([("A.B", "x"), ("AB", ""), ("C.D", "y"), ("E.F", "z")],
                          "indicator_code string, indicator_name string").write.parquet(
        f"{scratch}/indicators.parquet")
    got = {(r.catalog, r.check): r.failures for r in gates.catalog_validation(spark, scratch).collect()}
    assert got == {("tickers", "size"): 0, ("tickers", "suffix"): 1, ("tickers", "company"): 2,
                   ("cities", "size"): 1, ("cities", "lower_case"): 1, ("cities", "lat"): 1,
                   ("cities", "lon"): 0, ("indicators", "size"): 0, ("indicators", "code_dot"): 1,
                   ("indicators", "name"): 1}
