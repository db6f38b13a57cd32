import os

import pytest

from caravan.plans import market, weather


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ticker_history_folds_case_and_caps(spark, root):
    staged = market.staged_from(spark, root).toPandas()
    ticker = staged.groupby("ticker").size().idxmax()
    rows = market.ticker_history(spark, root, ticker.lower(), 1000).collect()
    expected = staged[staged.ticker == ticker].sort_values("trade_date", ascending=False)
    assert len(rows) == min(365, len(expected))
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.trade_date for r in rows] == list(expected.trade_date[: len(rows)])
    assert market.ticker_history(spark, root, "NO-SUCH.SR").count() == 0
    with pytest.raises(ValueError):
        market.ticker_history(spark, root, ticker, -1)


def test_city_history_counts_rows(spark, root):
    staged = weather.staged_from(spark, root).toPandas()
    city = staged.city.min()
    rows = weather.city_history(spark, root, city.upper(), 500).collect()
    expected = staged[staged.city == city].sort_values("observed_at", ascending=False)
    assert len(rows) == 168
    assert [r.observed_at for r in rows] == [t.to_pydatetime() for t in expected.observed_at[:168]]


def test_batch_histories_match_brute_force(spark, root):
    staged = weather.staged_from(spark, root).toPandas()
    got = weather.city_history_batch(spark, root, 5).toPandas()
    exp = (staged.sort_values(["city", "observed_at"], ascending=[True, False])
           .groupby("city").head(5))
    assert len(got) == len(exp)
    assert got.groupby("city")["rank"].max().max() == 5
    merged = got.merge(exp, on=["city", "observed_at"])
    assert len(merged) == len(exp)
    prices = market.staged_from(spark, root).toPandas()
    tb = market.ticker_history_batch(spark, root, 3).toPandas()
    assert len(tb) == len(prices.sort_values("trade_date").groupby("ticker").tail(3))
