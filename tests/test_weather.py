import datetime as dt
import os
from pathlib import Path

import duckdb
import pytest

from caravan.operators.timeseries import daily_rollup
from caravan.plans import weather

SQL = Path(__file__).resolve().parent.parent / "caravan" / "plans" / "sql"
OBS = "observed_at timestamp_ntz, city string, temperature_c double, humidity_pct double, wind_speed_kmh double, provider string, fetched_at timestamp, date string"


def duck(root):
    con = duckdb.connect()
    con.execute(f"create view weather_obs as select * from '{root}/weather_obs.parquet'")
    con.execute(f"create view stg_weather as {(SQL / 'staged_weather.sql').read_text()}")
    return con


def same(a, b):
    return all((abs(x - y) < 1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
               for x, y in zip(a, b))


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_staged_and_daily_match_sql(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    con = duck(root)
    staged = weather.staged_from(spark, root)
    got = sorted(tuple(r) for r in staged.collect())
    exp = sorted(con.execute("select * from stg_weather").fetchall())
    assert len(got) == len(exp) and all(same(g, e) for g, e in zip(got, exp))
    got_d = sorted(tuple(r) for r in daily_rollup(staged).collect())
    exp_d = sorted(con.execute((SQL / "weather_daily.sql").read_text()).fetchall())
    assert len(got_d) == len(exp_d)
    bad = [(g, e) for g, e in zip(got_d, exp_d) if not same(g, e)]
    assert not bad, bad[:3]


def obs(spark, rows):
    return spark.createDataFrame(rows, OBS)


def test_newest_landing_wins_and_nulls_dropped(spark):
    h = dt.datetime(2026, 7, 1, 10)
    f1, f2 = dt.datetime(2026, 7, 1, 8), dt.datetime(2026, 7, 1, 9)
    rows = [(h, "a", 30.0, 10.0, 1.0, "grid", f1, "2026-07-01"),
            (h, "a", 31.0, None, 1.0, "grid", f2, "2026-07-01"),
            (h, "a", None, 10.0, 1.0, "grid", f2, "2026-07-01"),
            (h, "b", None, 10.0, 1.0, "grid", f2, "2026-07-01")]
    out = weather.stage_weather(obs(spark, rows)).collect()
    assert [(r.city, r.temperature_c) for r in out] == [("a", 31.0)]


def test_daily_humidity_all_null_keeps_hours(spark):
    day = dt.datetime(2026, 7, 1)
    f = dt.datetime(2026, 7, 2)
    rows = [(day + dt.timedelta(hours=i), "a", 20.0 + i * 0.1, None, None, "grid", f, "2026-07-01")
            for i in range(3)]
    r = daily_rollup(weather.stage_weather(obs(spark, rows))).collect()[0]
    assert r.avg_humidity_pct is None and r.max_wind_speed_kmh is None
    assert r.hours_reported == 3 and r.avg_temperature_c == 20.1


def test_daily_mean_half_rounds_away_from_zero(spark):
    f = dt.datetime(2026, 7, 2)
    rows = [(dt.datetime(2026, 7, 1, 1), "a", 25.2, 1.0, 1.0, "grid", f, "x"),
            (dt.datetime(2026, 7, 1, 2), "a", 25.3, 2.0, 1.0, "grid", f, "x"),
            (dt.datetime(2026, 7, 1, 3), "b", -0.05, 1.0, 1.0, "grid", f, "x")]
    got = {r.city: r.avg_temperature_c for r in daily_rollup(obs(spark, rows)).collect()}
    assert got == {"a": 25.3, "b": -0.1}


def test_coverage_approx_within_its_error_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.date: r for r in weather.weather_hourly_coverage_approx(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"create view w as select * from '{root}/weather_obs.parquet'")
    exp = con.execute("""select date, count(*), count(distinct city),
                                count(distinct (city, observed_at)), count(temperature_c)
                         from w group by date""").fetchall()
    assert len(got) == len(exp)
    for date, rows, cities, city_hours, with_temp in exp:
        g = got[date]
        assert g.rows == rows
        assert abs(g.cities - cities) <= 0.05 * cities
        assert abs(g.city_hours - city_hours) <= 0.05 * city_hours
        below, at_or_below = con.execute(
            "select count(*) filter (where temperature_c < $m), count(*) filter (where temperature_c <= $m) "
            "from w where date = $d and temperature_c is not null",
            {"m": g.median_temperature_c, "d": date}).fetchall()[0]
        assert below - 0.01 * rows <= with_temp / 2 <= at_or_below + 0.01 * rows


def test_city_gap_report_matches_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    staged = weather.staged_from(spark, root).toPandas()
    expected = {}
    for city, g in staged.groupby("city"):
        first, last = g.observed_at.min(), g.observed_at.max()
        hours = int((last - first).total_seconds() // 3600) + 1
        expected[city] = (first.to_pydatetime(), last.to_pydatetime(), len(g), hours - len(g))
    got = {r.city: (r.first_hour, r.last_hour, r.hours_reported, r.missing_hours)
           for r in weather.weather_city_gap_report(spark, root).collect()}
    assert got == expected


def test_provider_agreement_matches_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    got = [tuple(r) for r in weather.provider_agreement(spark, root).collect()]
    con = duckdb.connect()
    exp = con.execute(f"""
        with newest as (
            select * from (select *, row_number() over (
                partition by city, observed_at, provider
                order by fetched_at desc, temperature_c desc nulls last,
                         humidity_pct desc nulls last, wind_speed_kmh desc nulls last) as rn
                from '{root}/weather_obs.parquet') where rn = 1)
        select g.city, g.observed_at, g.temperature_c, p.temperature_c,
               p.temperature_c - g.temperature_c, p.humidity_pct - g.humidity_pct,
               p.wind_speed_kmh - g.wind_speed_kmh
        from newest g join newest p on g.city = p.city and g.observed_at = p.observed_at
        where g.provider = 'grid' and p.provider = 'point'""").fetchall()
    assert len(got) == len(exp) and len(got) > 0
    want = {(r[0], r[1]): r for r in exp}
    for g in got:
        e = want[(g[0], g[1])]
        assert all((x is None and y is None) or same((x,), (y,)) for x, y in zip(g, e)), (g, e)
