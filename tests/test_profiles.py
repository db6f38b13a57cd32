"""Load profiles are taken while a load writes, and the profile queries agree with the loads."""

import logging
import os

from pyspark.sql import functions as F

from caravan.plans import indicators, weather
from caravan.plans.common import report_load


def test_profile_is_measured_during_the_write(spark, scratch, caplog):
    """Made-up rows with a counter of how often they are computed."""
    seen = spark.sparkContext.accumulator(0)
    rows = spark.range(50).select((F.col("id") % 3).cast("string").alias("ticker"), "id")
    counted = rows.rdd.map(lambda r: seen.add(1) or r).toDF(rows.schema)
    with caplog.at_level(logging.INFO, "caravan"):
        report_load("job", counted, lambda df: df.write.parquet(f"{scratch}/t"), path="p",
                    measures={"tickers": ("distinct", "ticker"), "last": ("max", "id")})
    assert "'rows': 50, 'tickers': 3, 'last': 49, 'path': 'p'" in caplog.text
    assert seen.value == 50


def test_weather_profile_equals_the_loaded_readings(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    loaded = weather.weather_payload_load(spark, root, f"{scratch}/lake").groupBy("batch_id").agg(
        F.count("*").alias("rows"), F.count_distinct("city").alias("cities"),
        F.max("observed_at").alias("latest"), F.first("provider").alias("provider")).collect()
    stats = {r.batch_id: r for r in weather.weather_load_stats(spark, root).collect()}
    for r in loaded:
        s = stats.pop(r.batch_id)
        assert (s.rows, s.cities, s.latest_observation, s.provider) == (
            r.rows, r.cities, r.latest, r.provider)
    assert all(s.rows == 0 for s in stats.values())


def test_indicator_profile_equals_each_runs_snapshot(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    stats = {r.run_id: r for r in indicators.indicator_load_stats(spark, root).collect()}
    assert stats[7].outcome == "failed" and stats[7].rows is None
    for run in (1, 26):
        rows = indicators.staged_from(spark, root, run).collect()
        assert (stats[run].outcome, stats[run].rows) == ("ok", len(rows))
        assert stats[run].latest_year == max(r.year for r in rows)


def test_latest_values_are_each_indicators_last_year(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    last = {}
    for r in indicators.staged_from(spark, root).collect():
        last[r.indicator_code] = max(last.get(r.indicator_code, (0, 0)), (r.year, r.value))
    found = indicators.latest_indicator_values(spark, root).collect()
    assert {r.indicator_code: (r.year, r.value) for r in found} == last


def test_stacked_batches_keep_every_reading(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    stacked = weather.union_batches(spark, root).groupBy("provider").count().collect()
    assert {r.provider: r["count"] for r in stacked} == {
        "grid": weather.zip_arrays_to_rows(spark, root).count(),
        "point": weather.nested_series_to_rows(spark, root).count()}
