"""Reshaping of wide frames and of provider responses. All tickers, readings and series here are
made up for the tests."""

import datetime as dt
import json

import pytest

from caravan.functions import jsonpath as J
from caravan.operators.normalize import (
    envelope_records, nested_series, wide_to_long, zip_hourly_arrays,
)

SHOPS = "ticker string, company string, sector string"


def parsed(spark, *bodies):
    rows = [(number, json.dumps(body)) for number, body in enumerate(bodies)]
    return (spark.createDataFrame(rows, "payload_id long, body string")
            .withColumn("doc", J.parse("body")))


def test_wide_columns_become_rows_with_catalog_names(spark):
    wide = spark.sql("""
        select date'2031-02-03' as Date, 1D as Open_AA, 4D as High_AA, 0.5D as Low_AA,
               3D as Close_AA, 2.5D as Volume_AA, 7D as Close_BB, double('NaN') as Close_CC,
               8D as Close_DD""")
    shops = spark.createDataFrame(
        [("AA", "Anchor", "Sea"), ("BB", "Bakery", "Food"), ("CC", "Cobbler", "Shoes"),
         ("EE", "Engraver", "Art")], SHOPS)
    got = {r.ticker: r for r in wide_to_long(wide, shops).collect()}
    assert set(got) == {"AA", "BB"}  # CC has no close, DD no catalog entry, EE no columns
    assert tuple(got["AA"])[4:] == (1.0, 4.0, 0.5, 3.0, 2)  # a half rounds to the even number
    assert tuple(got["BB"]) == (dt.date(2031, 2, 3), "BB", "Bakery", "Food",
                                None, None, None, 7.0, None)


def test_a_wide_frame_lists_its_columns_equally_often_for_more_tickers(spark, monkeypatch):
    """Listing takes as long as there are columns, so doing it for each would be quadratic."""
    shops = spark.createDataFrame([], SHOPS)
    wide = [spark.range(1).selectExpr("date'2031-02-03' as Date", *[
        f"1D as Close_T{i}" for i in range(n)]) for n in (1, 30)]
    listed = []
    kind = type(shops)
    columns = kind.columns.fget
    monkeypatch.setattr(kind, "columns", property(lambda df: listed.append(df) or columns(df)))
    for frame in wide:
        wide_to_long(frame, shops)
    assert [sum(df is w for df in listed) for w in wide] == [1, 1]


def test_hourly_arrays_pair_by_position_and_keep_null_elements(spark):
    body = {"hourly": {"time": ["2031-05-01T23:00", "2031-05-02T00:00"],
                       "temperature_2m": [None, -4.5], "relative_humidity_2m": [60, None],
                       "wind_speed_10m": [0, 70.25]}}
    got = {r.observed_at: (r.temperature_c, r.humidity_pct, r.wind_speed_kmh)
           for r in zip_hourly_arrays(parsed(spark, body)).collect()}
    assert got == {dt.datetime(2031, 5, 1, 23): (None, 60.0, 0.0),
                   dt.datetime(2031, 5, 2): (-4.5, None, 70.25)}


@pytest.mark.parametrize("short", ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"])
def test_a_shorter_array_fails_the_job(spark, short):
    hourly = {name: [1, 2, 3] for name in
              ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")}
    hourly |= {"time": [f"2031-05-01T0{h}:00" for h in range(3)], short: [1, 2]}
    with pytest.raises(Exception, match="differ in length"):
        zip_hourly_arrays(parsed(spark, {"hourly": hourly})).collect()


def test_series_takes_the_first_hours_in_local_time_and_kilometres(spark):
    readings = [{"air_temperature": 2, "wind_speed": 10}, {"wind_speed": 3},
                {"air_temperature": None, "relative_humidity": 55}, {"air_temperature": 9}]
    series = [{"time": f"2031-12-31T{20 + i}:00:00Z", "data": {"instant": {"details": d}}}
              for i, d in enumerate(readings)]
    got = nested_series(parsed(spark, {"properties": {"timeseries": series}}, {}), max_hours=3)
    assert sorted(map(tuple, got.drop("payload_id").collect())) == [
        (dt.datetime(2031, 12, 31, 23), 2.0, None, 36.0),
        (dt.datetime(2032, 1, 1, 1), None, 55.0, 0.0)]


def test_records_need_a_value_and_a_year_of_digits_alone(spark):
    dates = ["1999", "1999\n", " 1999", "19x9", "", None, "١٩٩٩", "2000"]
    records = [{"date": d, "value": i} for i, d in enumerate(dates)] + [{"date": "2001"}]
    bodies = [[{}, records], [{}, records[-2:]], [{}], {"message": "made up"}, [{}, None]]
    got = envelope_records(parsed(spark, *bodies)).collect()
    assert sorted((r.payload_id, r.year, r.value) for r in got) == [
        (0, 1999, 0.0), (0, 2000, 7.0), (1, 2000, 7.0)]


def test_a_body_must_be_one_json_value(spark):
    """The texts are deliberately damaged."""
    bad = ['{"a":1}{"b":2}', "[1] trailing", "1] [2", '1} {"v":2}', '1,"w":2', "1,2", "", "<p>", None]
    good = ['{"a":1}', " [1, 2] ", "3", '"text"', "null"]
    df = spark.createDataFrame([(b,) for b in bad + good], "body string")
    got = {r.body for r in df.where(J.parse("body").isNotNull()).collect()}
    assert got == set(good)
