"""Made-up bars and responses, against a rebuild of every day or run."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from caravan.plans import market, revisions, weather

BARS = ("date string, trade_date date, ticker string, company string, sector string, open double, "
        "high double, low double, close double, volume double, fetched_at timestamp")


@pytest.fixture()
def feed(spark, scratch):
    days = [dt.date(2026, 3, d) for d in (1, 2, 3, 4, 5)]
    rows = []
    for i, day in enumerate(days):
        for j, ticker in enumerate("ABC"):
            landed = dt.datetime.combine(day, dt.time(12), dt.UTC)  # 15:00 local
            close, volume = 10.0 + (i * 7 + j * 3) % 5, 100.0 + i
            if (i + j) % 4 == 1:  # an early bar that a fuller one replaces days later
                rows.append((str(day), day, ticker, close + 1, volume - 50, landed))
                landed += dt.timedelta(days=1 + j, hours=1)
            rows.append((str(day), day, ticker, close, volume, landed))
    full = [(a, b, t, t, "S", c, c, c, c, v, at) for a, b, t, c, v, at in rows]
    spark.createDataFrame(full, BARS).write.parquet(f"{scratch}/price_bars.parquet")
    spark.createDataFrame([(t, t, "S") for t in "ABC"], "ticker string, company string, sector string"
                          ).write.parquet(f"{scratch}/tickers.parquet")
    return scratch


def test_restatements_equal_a_rebuild_of_every_day(spark, feed):
    bars = spark.read.parquet(f"{feed}/price_bars.parquet")
    tickers = spark.read.parquet(f"{feed}/tickers.parquet")
    expected = set()
    for (day,) in bars.select("trade_date").distinct().collect():
        by_then = bars.where(F.col("fetched_at") < F.lit(dt.datetime.combine(day, dt.time(13), dt.UTC)))
        summary = market.build_market_summary(market.stage_prices(by_then, tickers))
        expected |= {tuple(r) for r in summary.where(F.col("trade_date") == day).collect()}
    assert {tuple(r) for r in revisions.first_summary(bars, tickers).collect()} == expected
    assert revisions.market_restatements(spark, feed).count() > 0


def test_index_chains_mean_moves(spark, feed):
    staged = market.staged_from(spark, feed).collect()
    closes = {(r.trade_date, r.ticker): r.close_price for r in staged}
    days, level, expected = sorted({r.trade_date for r in staged}), 100.0, []
    for before, day in zip(days, days[1:]):
        level *= 1 + sum(closes[day, t] / closes[before, t] - 1 for t in "ABC") / 3
        expected.append(level)
    got = revisions.sector_index_history(spark, feed).orderBy("trade_date").collect()
    assert [r.index_level for r in got] == pytest.approx(expected)


def test_indicator_runs_are_compared_with_the_complete_run_before(spark, scratch):
    def body(**years):
        return json.dumps([{}, [{"date": y[1:], "value": v} for y, v in years.items()]])

    at = dt.datetime(2026, 1, 4, tzinfo=dt.UTC)
    rows = [(1, 1, "A.B", 200, at, body(y2001=1.0, y2002=2.0)), (2, 2, "A.B", 500, at, None),
            (3, 3, "A.B", 200, at, body(y2002=2.5, y2003=3.0))]
    spark.createDataFrame(rows, "payload_id long, run_id long, indicator_code string, status int, "
                          "fetched_at timestamp, body string").write.parquet(
        f"{scratch}/indicator_payloads.parquet")
    spark.createDataFrame([("A.B", "name")], "indicator_code string, indicator_name string"
                          ).write.parquet(f"{scratch}/indicators.parquet")
    got = sorted(tuple(r) for r in revisions.indicator_revisions(spark, scratch).collect())
    assert got == [(3, "A.B", 2001, 1, "removed", 1.0, None), (3, "A.B", 2002, 1, "revised", 2.0, 2.5),
                   (3, "A.B", 2003, 1, "added", None, 3.0)]


def test_a_landed_response_changes_daily_weather(spark, scratch):
    noon = dt.datetime(2026, 3, 1, 12)
    first, later = (dt.datetime(2026, 3, 1, h, 30, tzinfo=dt.UTC) for h in (9, 10))
    spark.createDataFrame(
        [(noon, "abha", 20.0, 40.0, 5.0, "grid", first, "2026-03-01"),
         (noon - dt.timedelta(hours=1), "abha", 18.0, 40.0, 5.0, "grid", first, "2026-03-01")],
        "observed_at timestamp_ntz, city string, temperature_c double, humidity_pct double, "
        "wind_speed_kmh double, provider string, fetched_at timestamp, date string").write.parquet(
        f"{scratch}/weather_obs.parquet")
    spark.createDataFrame([("abha", 18.2, 42.5)], "city string, lat double, lon double"
                          ).write.parquet(f"{scratch}/cities.parquet")
    body = json.dumps({"hourly": {"time": ["2026-03-01T12:00"], "temperature_2m": [30.0],
                                  "relative_humidity_2m": [50], "wind_speed_10m": [9.0]}})
    spark.createDataFrame([(1, 1, "abha", "grid", 200, later, body)],
                          "payload_id long, batch_id long, city string, provider string, status int, "
                          "fetched_at timestamp, body string").write.parquet(
        f"{scratch}/weather_payloads.parquet")
    for _ in range(2):  # loading the same rows again changes nothing
        (day,) = weather.weather_refresh(spark, scratch, f"{scratch}/home").collect()
        assert (day.min_temperature_c, day.max_temperature_c, day.hours_reported) == (18.0, 30.0, 2)
