"""Silent cities found from the stream, against the same rule over all readings at once."""

import datetime as dt
import os

from caravan import schemas
from caravan.sources.lake import lake_scan
from caravan.streaming import jobs
from tests.test_streaming import batch_rule, split_feed


def brute_force(readings, hours=6):
    times = {}
    for r in readings:
        times.setdefault(r.city, []).append(r.observed_at)
    latest, found = max(t for ts in times.values() for t in ts), []
    for city, own in times.items():
        own.sort()
        for last, after in zip(own, [*own[1:], None]):
            silence = (after or latest) - last
            if silence > dt.timedelta(hours=hours):
                found.append((city, last, after, silence // dt.timedelta(hours=1)))
    return sorted(found, key=str)


def test_outages_do_not_depend_on_batches_or_restarts(spark, data_root, scratch):
    root, src, home = os.path.join(data_root, "sf0.001"), f"{scratch}/src", f"{scratch}/home"
    os.makedirs(src)
    os.makedirs(f"{scratch}/split")
    split_feed(root, "weather_obs", f"{scratch}/split", 3, "fetched_at")
    expected = brute_force(batch_rule(spark, root).collect())
    assert expected
    for i in range(3):
        os.link(f"{scratch}/split/weather_obs-{i}.parquet", f"{src}/weather_obs-{i}.parquet")
        found = jobs.weather_station_outages(spark, src, home=home).collect()
    assert sorted(map(tuple, found), key=str) == expected


def test_a_late_reading_splits_an_outage(spark, scratch):
    """Made-up readings of two cities, one of them silent from the first night on."""
    def land(*times):
        rows = [(at, city, 20.0, 50.0, 5.0, "grid", at + dt.timedelta(hours=1), str(at.date()))
                for city, at in times]
        jobs.upsert_hourly(spark.createDataFrame(rows, schemas.WEATHER_OBS), f"{scratch}/stg",
                           hours_root=f"{scratch}/hours")
        stored = lake_scan(spark, f"{scratch}/hours", jobs.CITY_HOURS)
        return sorted((r.city, r.last_reading, r.next_reading, r.silent_hours)
                      for r in jobs.outages(stored).collect())

    start = dt.datetime(2025, 1, 1, 20)

    def at(hours):
        return start + dt.timedelta(hours=hours)

    assert land(("a", at(0)), ("b", at(0)), ("b", at(6))) == []
    assert land(("b", at(12)), ("b", at(18)), ("b", at(20))) == [("a", at(0), None, 20)]
    assert land(("a", at(30)), ("b", at(26))) == [("a", at(0), at(30), 30)]
    assert land(("a", at(10))) == [("a", at(0), at(10), 10), ("a", at(10), at(30), 20)]
    assert land(("a", at(5)), ("a", at(16)), ("a", at(22))) == [("a", at(22), at(30), 8)]
