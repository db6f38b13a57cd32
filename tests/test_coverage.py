"""Trailing coverage from stored summaries against exact figures."""

import datetime as dt
import os

from pyspark.sql import functions as F

from caravan import schemas
from caravan.plans import coverage
from caravan.sources.lake import lake_scan
from caravan.sources.tables import read_feed


def test_spans_match_exact_figures(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = {r.obs_date: r for r in coverage.weather_coverage_trailing(spark, root).collect()}
    obs = read_feed(spark, root, "weather_obs").withColumn("day", F.to_date("observed_at"))
    assert set(found) == {r.day for r in obs.select("day").distinct().collect()}
    for day in [min(found), dt.date(2025, 7, 9), max(found)]:
        span = obs.where(F.col("day").between(F.lit(day - dt.timedelta(29)), F.lit(day)))
        rows, cities, hours, below, known = span.agg(
            F.count("*"), F.count_distinct("city"), F.count_distinct("city", "observed_at"),
            F.count_if(F.col("temperature_c") <= found[day].median_temperature_c),
            F.count("temperature_c")).first()
        above = span.where(F.col("temperature_c") >= found[day].median_temperature_c).count()
        assert found[day].rows == rows
        assert abs(found[day].cities - cities) <= 0.05 * cities
        assert abs(found[day].city_hours - hours) <= 0.05 * hours
        assert min(below, above) >= 0.49 * known


def test_only_days_with_new_readings_are_renewed(spark, scratch):
    """Made-up readings; the last day has no temperature."""
    def reading(day, city, temperature):
        at = dt.datetime(2025, 1, day, 5)
        return (at, city, temperature, 1.0, 1.0, "grid", at + dt.timedelta(days=1), str(at.date()))

    rows = [reading(1, "a", 1.0), reading(1, "a", 1.0), reading(3, "a", 9.0), reading(40 % 31, "b", None)]
    store = f"{scratch}/summaries"

    def renew(readings):
        df = spark.createDataFrame(readings, schemas.WEATHER_OBS)
        return sorted(r.date for r in coverage.renew_summaries(df, store).collect())

    assert renew(rows) == ["2025-01-01", "2025-01-03", "2025-01-09"]
    assert renew(rows) == []
    assert renew([*rows, reading(3, "b", 5.0)]) == ["2025-01-03"]
    spans = coverage.trailing_coverage(lake_scan(spark, store, coverage.SUMMARIES), 3).collect()
    assert sorted((r.obs_date.day, r.rows, r.cities, r.city_hours, r.median_temperature_c)
                  for r in spans) == [(1, 2, 1, 1, 1.0), (3, 4, 2, 3, 1.0), (9, 1, 1, 1, None)]
