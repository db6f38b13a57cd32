import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caravan import schemas
from caravan.operators.clean import reading_preference
from caravan.operators.lake import (
    merge_partitions, overwrite_partitions, read_snapshot, replace_snapshot, save_named_table,
)
from caravan.sources.lake import lake_scan

SCHEMA = "a long, date string"


def test_partition_overwrite_replaces_only_touched(spark, scratch):
    lake = f"{scratch}/raw"
    overwrite_partitions(spark.createDataFrame([(1, "2026-07-01"), (2, "2026-07-02")], SCHEMA), lake)
    batch = spark.createDataFrame([(3, "2026-07-02"), (3, "2026-07-02")], SCHEMA)
    overwrite_partitions(batch, lake)
    overwrite_partitions(batch, lake)
    overwrite_partitions(spark.createDataFrame([], SCHEMA), lake)
    schema = schemas.struct_of(("a", schemas.L), ("date", schemas.S))
    rows = sorted(tuple(r) for r in lake_scan(spark, lake, schema).collect())
    assert rows == [(1, "2026-07-01"), (3, "2026-07-02"), (3, "2026-07-02")]


def test_lake_scan_keeps_label_text(spark, scratch):
    lake = f"{scratch}/raw"
    overwrite_partitions(spark.createDataFrame([(1, "2026-07-01")], SCHEMA), lake)
    schema = schemas.struct_of(("a", schemas.L), ("date", schemas.S))
    assert lake_scan(spark, lake, schema).collect()[0].date == "2026-07-01"


def reading(hour, temp, fetched):
    t = dt.datetime(2026, 7, 1, hour)
    return (t, "riyadh", temp, 10.0, 1.0, "grid", fetched, "2026-07-01")


def test_merge_short_batch_keeps_the_day(spark, scratch):
    lake = f"{scratch}/weather"
    f1, f2 = dt.datetime(2026, 7, 1, 12), dt.datetime(2026, 7, 1, 13)
    day = spark.createDataFrame([reading(h, 20.0, f1) for h in range(12)], schemas.WEATHER_OBS)
    overwrite_partitions(day, lake)
    batch = spark.createDataFrame([reading(12, 25.0, f2), reading(3, 21.0, f2)], schemas.WEATHER_OBS)
    for _ in range(2):
        merge_partitions(batch, lake, schemas.WEATHER_OBS, ["city", "observed_at"],
                         reading_preference())
    out = lake_scan(spark, lake, schemas.WEATHER_OBS)
    assert out.count() == 13
    assert out.where(F.hour("observed_at") == 3).collect()[0].temperature_c == 21.0


def test_snapshot_replaced_in_full(spark, scratch):
    root = f"{scratch}/snap"
    replace_snapshot(spark.createDataFrame([("a", 1)], "k string, v int"), root)
    replace_snapshot(spark.createDataFrame([("b", 2)], "k string, v int"), root)
    snap = read_snapshot(spark, root, schemas.struct_of(("k", schemas.S), ("v", schemas.I)))
    assert [tuple(r) for r in snap.collect()] == [("b", 2)]


def test_named_table_round_trip(spark, scratch):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 1), "a", 1.0, None, 2.0)],
                               schemas.STG_WEATHER)
    out = save_named_table(df, "caravan_test_weather", scratch)
    assert dict(out.dtypes)["observed_at"] == "timestamp_ntz"
    out2 = save_named_table(df.union(df), "caravan_test_weather", scratch)
    assert spark.table("caravan_test_weather").count() == 2 == out2.count()


def test_json_lines_keep_nulls_and_dates(spark, scratch):
    import glob
    import json
    from caravan.operators.lake import write_json_lines
    df = spark.createDataFrame([(dt.date(2026, 7, 1), None, "طاقة")], "d date, v double, s string")
    write_json_lines(df, f"{scratch}/out")
    lines = [json.loads(line) for p in glob.glob(f"{scratch}/out/part-*")
             for line in open(p, encoding="utf-8")]
    assert lines == [{"d": "2026-07-01", "v": None, "s": "طاقة"}]


def test_merge_keeps_a_key_in_each_partition_and_prunes_to_the_batch(spark, scratch):
    """A reading stored under two date labels stays in both; of the lake only the batch's dates
    are read, also when the batch's plan is cut by a checkpoint."""
    schema = StructType.fromDDL("city string, v long, date string")
    rows = [("a", 1, "2030-01-01"), ("a", 2, "2030-01-02"), ("a", 3, "2030-01-03")]
    for number in range(2):
        batch = spark.createDataFrame([(c, v + 10 * number, d) for c, v, d in rows[number:]], schema)
        merged = merge_partitions(batch.checkpoint(), f"{scratch}/lake", schema, ["city"],
                                  [F.col("v").desc()])
    got = {(r.date, r.v) for r in lake_scan(spark, f"{scratch}/lake", schema).collect()}
    assert got == {("2030-01-01", 1), ("2030-01-02", 12), ("2030-01-03", 13)}
    read = {file.split("date=")[1][:10] for file in merged.inputFiles()}
    assert read == {"2030-01-02", "2030-01-03"}
