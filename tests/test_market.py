import datetime as dt
import os
from pathlib import Path

import duckdb
import pytest

from caravan.plans import market

SQL = Path(__file__).resolve().parent.parent / "caravan" / "plans" / "sql"

BARS = "date string, trade_date date, ticker string, company string, sector string, open double, high double, low double, close double, volume double, fetched_at timestamp"


def bars(spark, rows):
    ts = dt.datetime(2026, 7, 10, 12, 0)
    full = [(str(d), d, t, t, "S", c, c, c, c, v, ts) for d, t, c, v in rows]
    return spark.createDataFrame(full, BARS)


def tickers(spark, names):
    return spark.createDataFrame([(n, n, "S") for n in names], "ticker string, company string, sector string")


D1, D2, D5 = dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 5)


def test_summary_hand_worked_case(spark):
    rows = [(D1, "A", 100.0, 10.0), (D1, "B", 50.0, 10.0), (D2, "A", 110.0, 30.0),
            (D2, "A", 999.0, 5.0), (D2, "B", 49.0, 20.0), (D2, "C", 20.0, 70.0),
            (D5, "A", 99.0, 40.0), (D5, "B", None, 90.0)]
    staged = market.stage_prices(bars(spark, rows), tickers(spark, ["A", "B", "C"]))
    out = sorted(tuple(r) for r in market.build_market_summary(staged).collect())
    assert out == [
        (D2, "S", 2, 50, 4.0, "A", 10.0, "B", -2.0),
        (D5, "S", 1, 40, -10.0, "A", -10.0, "A", -10.0),
    ]


def test_previous_close_zero_drops_row(spark):
    rows = [(D1, "A", 0.0, 1.0), (D2, "A", 5.0, 1.0), (D5, "A", 6.0, 1.0)]
    staged = market.stage_prices(bars(spark, rows), tickers(spark, ["A"]))
    changes = market.price_changes(staged).collect()
    assert [(r.trade_date, r.prev_close) for r in changes] == [(D5, 5.0)]


def test_movers_tie_goes_to_smaller_name(spark):
    rows = [(D1, "B", 10.0, 1.0), (D1, "A", 10.0, 1.0), (D2, "B", 11.0, 1.0), (D2, "A", 11.0, 1.0)]
    staged = market.stage_prices(bars(spark, rows), tickers(spark, ["A", "B"]))
    r = market.build_market_summary(staged).collect()[0]
    assert (r.top_gainer, r.top_loser) == ("A", "A")


def test_dedup_prefers_volume_then_close_and_ignores_nan(spark):
    rows = [(D1, "A", 1.0, float("nan")), (D1, "A", 2.0, 5.0), (D1, "A", 3.0, 5.0)]
    staged = market.stage_prices(bars(spark, rows), tickers(spark, ["A"])).collect()
    assert [(r.close_price, r.volume) for r in staged] == [(3.0, 5)]


def test_catalog_match_is_exact(spark):
    rows = [(D1, "A", 1.0, 1.0), (D1, "a", 1.0, 1.0), (D1, "A ", 1.0, 1.0)]
    staged = market.stage_prices(bars(spark, rows), tickers(spark, ["A"])).collect()
    assert [r.ticker for r in staged] == ["A"]


def duck(root):
    con = duckdb.connect()
    for n in ("price_bars", "tickers"):
        con.execute(f"create view {n} as select * from '{root}/{n}.parquet'")
    con.execute(f"create view stg_prices as {(SQL / 'staged_prices.sql').read_text()}")
    return con


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_summary_matches_sql(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    got = {(r[0], r[1]): tuple(r) for r in market.summary_from(spark, root).collect()}
    exp = duck(root).execute((SQL / "market_summary.sql").read_text()).fetchall()
    assert len(got) == len(exp)
    for e in exp:
        g = got[(e[0], e[1])]
        assert all(close(a, b) for a, b in zip(g, e)), (g, e)


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_staging_matches_sql(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    got = sorted(tuple(r) for r in market.staged_from(spark, root).collect())
    exp = sorted(tuple(r) for r in duck(root).execute("select * from stg_prices").fetchall())
    assert len(got) == len(exp)
    assert all(all(close(a, b) for a, b in zip(g, e)) for g, e in zip(got, exp))


def test_summary_does_not_depend_on_partitioning(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    a = sorted(market.summary_from(spark, root).collect())
    b_bars = spark.read.parquet(f"{root}/price_bars.parquet").repartition(13)
    b = sorted(market.build_market_summary(market.stage_prices(
        b_bars, spark.read.parquet(f"{root}/tickers.parquet"))).collect())
    assert a == b


def test_price_gap_report_matches_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    staged = market.staged_from(spark, root).toPandas()
    calendar = sorted(staged.trade_date.unique())
    expected = {}
    for ticker, g in staged.groupby("ticker"):
        first, last = g.trade_date.min(), g.trade_date.max()
        span = sum(1 for d in calendar if first <= d <= last)
        expected[ticker] = (first, last, len(g), span - len(g))
    got = {r.ticker: (r.first_day, r.last_day, r.days_traded, r.missing_days)
           for r in market.price_gap_report(spark, root).collect()}
    assert got == expected
    assert any(v[3] > 0 for v in got.values())


def test_sector_volume_history_matches_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = sorted(tuple(r) for r in market.sector_volume_history(spark, root).collect())
    exp = sorted(duck(root).execute(
        "select trade_date, sector, cast(sum(volume) as bigint), count(*) from stg_prices "
        "group by all").fetchall())
    assert got == exp


def test_each_bound_of_a_summary_window_applies_alone(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    days = [r[0] for r in market.market_summary_window(spark, root, start="2024-01-01").select(
        "trade_date").distinct().orderBy("trade_date").collect()]
    cut = str(days[len(days) // 2])
    late = market.market_summary_window(spark, root, start=cut).select("trade_date").distinct()
    early = market.market_summary_window(spark, root, end=cut).select("trade_date").distinct()
    assert late.count() + early.count() == len(days) + 1
