import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caravan.operators.clean import keep_best, reading_preference
from caravan.operators.timeseries import daily_rollup
from caravan.plans import weather
from caravan.sources.lake import stream_feed
from caravan.sources.tables import read_feed
from caravan.streaming import jobs


def split_feed(src_root, name, dest, parts, key):
    """Write a feed as several files, rows dealt out by ``key`` so a stream sees them in
    several micro-batches and out of order."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    keys = table.column(key).to_pylist()
    for i in range(parts):
        idx = [j for j, k in enumerate(keys) if hash(k) % parts == i]
        pq.write_table(table.take(idx), f"{dest}/{name}-{i}.parquet")


def batch_rule(spark, root):
    obs = read_feed(spark, root, "weather_obs")
    best = keep_best(jobs.within_lookback(obs), ["city", "observed_at"], reading_preference())
    return best.select(*jobs.READING_COLUMNS)


def test_stream_equals_batch_with_restart(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    src = f"{scratch}/src"
    os.makedirs(src)
    staging = f"{scratch}/split"
    os.makedirs(staging)
    split_feed(root, "weather_obs", staging, 3, "fetched_at")
    work = f"{scratch}/work"
    # First run sees two files, one per micro-batch; then a restart picks up the third.
    for i in range(2):
        os.link(f"{staging}/weather_obs-{i}.parquet", f"{src}/weather_obs-{i}.parquet")
    jobs.run_weather_ingest(spark, src, f"{work}/stg", f"{work}/ckpt", f"{work}/daily",
                            max_files_per_trigger=1)
    os.link(f"{staging}/weather_obs-2.parquet", f"{src}/weather_obs-2.parquet")
    jobs.run_weather_ingest(spark, src, f"{work}/stg", f"{work}/ckpt", f"{work}/daily",
                            max_files_per_trigger=1)
    got = sorted(jobs.read_staged(spark, f"{work}/stg").collect())
    exp = sorted(batch_rule(spark, root).collect())
    assert got == exp
    got_daily = sorted(jobs.read_daily(spark, f"{work}/daily").collect())
    exp_daily = sorted(daily_rollup(batch_rule(spark, root)).collect())
    assert got_daily == exp_daily


def test_payload_stream_equals_batch_merge(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    src = f"{scratch}/src"
    os.makedirs(src)
    split_feed(root, "weather_payloads", src, 3, "payload_id")
    cities = read_feed(spark, root, "cities")
    lake = jobs.run_payload_stream(spark, src, f"{scratch}/work", cities, max_files_per_trigger=1)
    got = sorted(jobs.read_weather_lake(spark, lake).collect())
    exp = sorted(weather.weather_lake_incremental_merge(spark, root).collect())
    assert got == exp


def test_payload_stream_withdraws_a_batch_that_fails_later(spark, scratch):
    """A poll batch looks healthy after its first response, then a later primary failure
    with no fallback turns it into a failed batch: its readings must leave the lake."""
    import datetime as dt
    import json
    from caravan import schemas

    def grid(day):
        return json.dumps({"hourly": {"time": [f"{day}T00:00", f"{day}T01:00"],
                                      "temperature_2m": [20.0, 21.0],
                                      "relative_humidity_2m": [1.0, 2.0],
                                      "wind_speed_10m": [3.0, 4.0]}})

    fetched = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    src = f"{scratch}/src"
    os.makedirs(src)
    # Made-up poll responses for the test.
    first = [(1, 10, "a", "grid", 200, fetched, grid("2026-07-01")),
             (2, 11, "a", "grid", 200, fetched, grid("2026-06-30"))]
    later = [(3, 10, "b", "grid", 503, fetched, None)]
    cities = spark.createDataFrame([("a",), ("b",)], "city string")
    def land(rows, name):
        out = f"{scratch}/landing-{name}"
        spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS).coalesce(1).write.parquet(out)
        part = [p for p in os.listdir(out) if p.startswith("part-")][0]
        os.link(f"{out}/{part}", f"{src}/{name}")

    land(first, "weather_payloads-0.parquet")
    work = f"{scratch}/work"
    lake = jobs.run_payload_stream(spark, src, work, cities)
    assert jobs.read_weather_lake(spark, lake).count() == 4
    land(later, "weather_payloads-1.parquet")
    jobs.run_payload_stream(spark, src, work, cities)
    rows = jobs.read_weather_lake(spark, lake).collect()
    assert sorted((r.batch_id, r.observed_at) for r in rows) == [
        (11, dt.datetime(2026, 6, 30, 0)), (11, dt.datetime(2026, 6, 30, 1))]


def test_a_feed_in_a_folder_of_parts_streams_like_a_single_file(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    obs = read_feed(spark, source, "weather_obs").limit(5000)
    obs.repartition(3).write.parquet(f"{scratch}/parts/weather_obs.parquet")
    stream = stream_feed(spark, f"{scratch}/parts", "weather_obs")
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress")
             .trigger(availableNow=True).start(f"{scratch}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 5000
