"""Publishing in rounds, lookups in published tables, and the rows behind failed checks."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from caravan.operators.lake import write_for_lookups
from caravan.plans import exports, gates, indicators, market, rounds, weather
from caravan.plans.common import published_table


def scanned_rows(df):
    """Rows that come out of the plan's file scans, once it has run."""
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_skips_row_groups_without_its_key(spark, scratch):
    """Made-up bars of 200 tickers, written with small files so that there are several."""
    df = spark.range(200_000).select(F.concat(F.lit("T"), F.col("id") % 200).alias("ticker"),
                                     F.col("id").alias("day"), F.rand(1).alias("close"))
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        write_for_lookups(df, f"{scratch}/t", ["ticker", "day"])
    finally:
        for name in settings:
            spark.conf.unset(name)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        one = spark.read.parquet(f"{scratch}/t").where("ticker = 'T77'")
        assert one.count() == 1000
        assert scanned_rows(one) < 100_000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory):
    """Two runs into one place: the first publishes prices, the last indicators."""
    root, home = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("home"))
    times = [rounds.RUN_TIMES[0], rounds.RUN_TIMES[-1]]
    return root, home, times, rounds.publish_rounds(spark, root, times, home).collect()


def test_failed_tables_keep_their_last_good_version(spark, published):
    root, home, (first, last), rows = published
    found = {(r.run_at.astimezone(dt.UTC), r.table_name): r for r in rows}
    assert len(found) == 10
    for (run_at, table), row in found.items():
        assert (row.served_run is None) == (row.served_rows is None)
        if row.published:
            assert row.served_run.astimezone(dt.UTC) == run_at and row.served_rows > 0
        elif run_at == last:
            assert row.served_rows == found[first, table].served_rows
    assert any(not r.published and r.served_run for r in rows)
    again = rounds.publish_rounds(spark, root, [last], home).collect()
    assert sorted(again) == sorted(r for r in rows if r.run_at == again[0].run_at)


def test_lookups_and_extracts_read_the_published_tables(spark, published, scratch):
    _, home, _, rows = published
    tables, nowhere = f"{home}/published", f"{scratch}/no-feeds"
    summary = published_table(spark, tables, "market_summary")
    assert market.latest_summary(spark, nowhere, published=tables).count() == min(50, summary.count())
    ticker = published_table(spark, tables, "stg_prices").first().ticker
    history = market.ticker_history(spark, nowhere, ticker.lower(), published=tables)
    assert {r.ticker for r in history.collect()} == {ticker}
    assert market.market_trailing_extract(spark, nowhere, published=tables).count() > 0
    assert market.latest_session_movers(spark, nowhere, published=tables).count() > 0
    assert indicators.latest_indicator_values(spark, nowhere, published=tables).count() > 0
    for job in (weather.weather_trailing_extract, weather.city_history):
        options = {"city": "x"} if job is weather.city_history else {}
        assert job(spark, nowhere, published=tables, **options).columns
    with open(f"{home}/exports/market_summary.json", encoding="utf-8") as file:
        written = json.load(file)
    part = exports.published_extracts(spark, tables)["market_summary.json"]
    assert len(written) == part.count() > 0


def test_failing_rows_are_as_many_as_the_report_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = gates.check_failure_rows(spark, root).collect()
    counted = {}
    for r in rows:
        key = (r.table_name, r.check, r.column)
        counted[key] = counted.get(key, 0) + 1
        assert (r.landed_at is None) == (r.table_name in ("market_summary", "weather_daily"))
        assert (r.value is None) == (r.check == "not_null")
    report = gates.quality_gate_report(spark, root, as_of="2026-07-01T02:00:00").collect()
    assert counted == {(r.table_name, r.check, r.column): r.failures for r in report
                       if r.failures and r.check not in ("row_count", "recent_data")}
    assert counted


def test_landing_time_is_that_of_the_staged_row(spark, scratch):
    """Made-up readings: the later of two landings has a reading out of range."""
    obs = [(dt.datetime(2025, 1, 1, 5), "a", 20.0, 50.0, 1.0, "grid", dt.datetime(2025, 1, 1, 6)),
           (dt.datetime(2025, 1, 1, 5), "a", 99.9, 101.0, 1.0, "grid", dt.datetime(2025, 1, 2, 6))]
    feed = spark.createDataFrame(obs, "observed_at timestamp_ntz, city string, temperature_c double, "
                                 "humidity_pct double, wind_speed_kmh double, provider string, "
                                 "fetched_at timestamp")
    staged = weather.stage_weather(feed.withColumn("date", F.lit("2025-01-01")), ["fetched_at"])
    from caravan.operators.quality import failing_rows
    found = failing_rows(staged, "w", weather.weather_checks(dt.datetime(2025, 1, 2)), "city",
                         F.lit("p"), F.col("fetched_at")).collect()
    assert sorted((r.column, r.value, r.landed_at) for r in found) == [
        ("humidity_pct", 101.0, obs[1][6]), ("temperature_c", 99.9, obs[1][6])]
