import datetime as dt

from pyspark.sql import functions as F

from caravan.functions.numeric import exact_mean, percent_change, round_half_away, whole_number
from caravan.functions.timefmt import (
    date_label, instant_to_local, iso_local, iso_utc_to_local, local_to_instant, partition_path,
)

UTC = dt.timezone.utc


def test_local_time_ignores_session_zone_and_round_trips(spark):
    # The test session runs in a zone with daylight saving; conversions must not notice it.
    instants = [dt.datetime(2025, 3, 9, 7, 30, tzinfo=UTC), dt.datetime(2025, 11, 2, 5, 30, tzinfo=UTC),
                dt.datetime(2026, 6, 30, 21, 0, tzinfo=UTC)]
    df = spark.createDataFrame([(i,) for i in instants], "ts timestamp")
    rows = df.select(instant_to_local("ts").alias("local")).collect()
    assert [r.local for r in rows] == [(i + dt.timedelta(hours=3)).replace(tzinfo=None) for i in instants]
    back = df.select(local_to_instant(instant_to_local("ts")).alias("b"),
                     F.col("ts")).where(F.col("b") != F.col("ts"))
    assert back.count() == 0


def test_iso_parsing(spark):
    df = spark.createDataFrame([("2026-07-03T21:00:00Z", "2026-07-03T21:00")], "z string, l string")
    r = df.select(iso_utc_to_local("z").alias("a"), iso_local("l").alias("b"),
                  date_label(iso_utc_to_local("z")).alias("c"),
                  partition_path(F.lit(dt.date(2026, 7, 4))).alias("d")).collect()[0]
    assert r.a == dt.datetime(2026, 7, 4, 0, 0) and r.b == dt.datetime(2026, 7, 3, 21, 0)
    assert r.c == "2026-07-04" and r.d == "date=2026-07-04"


def test_numeric_helpers(spark):
    df = spark.createDataFrame([(1.005, 2.5, 100.0, 0.0), (-1.005, float("nan"), 110.0, 100.0)],
                               "a double, v double, cur double, prev double")
    rows = df.select(round_half_away("a", 2).alias("r"), whole_number("v").alias("w"),
                     percent_change("cur", "prev").alias("p")).collect()
    assert [(r.r, r.w, r.p) for r in rows] == [(1.01, 2, None), (-1.01, None, 10.0)]
    m = spark.createDataFrame([(25.2,), (25.3,), (None,)], "x double").agg(exact_mean("x", 1)).first()[0]
    assert m == 25.3
