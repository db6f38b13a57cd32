"""A refreshed market summary equals a full rebuild, however the bars landed. The bars are made up."""

import datetime as dt
import os
import random

import pytest

from caravan import schemas
from caravan.plans import market, refresh

START = dt.date(2025, 1, 5)


def landed(seed, days=12, tickers=5):
    """Bars with gaps, repeats, missing closes and closes of zero, in random order."""
    chance = random.Random(seed)
    rows = []
    for ticker in range(tickers):
        for day in range(days):
            for _ in range(chance.choice([0, 1, 1, 1, 2])):
                close = chance.choice([None, float("nan"), 0.0] + [10.0 + chance.random()] * 12)
                date = START + dt.timedelta(day)
                rows.append((str(date), date, f"{ticker}.SR", None, None, 1.0, 1.0, 1.0, close,
                             float(chance.randrange(1, 50)), dt.datetime(2025, 2, 1)))
    chance.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def tickers(spark):
    return spark.createDataFrame([(f"{t}.SR", f"Company {t}", f"Sector {t % 2}") for t in range(4)],
                                 schemas.TICKERS)


def summary(df):
    return sorted(map(str, df.select(*schemas.MARKET_SUMMARY.fieldNames()).collect()))


@pytest.mark.parametrize("seed", range(3))
def test_summary_equals_a_rebuild_after_every_landing(spark, tickers, scratch, seed):
    rows = landed(seed)
    cuts = [0, len(rows) // 2, len(rows) // 2 + 3, len(rows)]
    for a, b in zip(cuts, cuts[1:]):
        bars, new = (spark.createDataFrame(part, schemas.PRICE_BARS) for part in (rows[:b], rows[a:b]))
        before = set(summary(refresh.stored_summary(spark, f"{scratch}/s")))
        changed = refresh.refresh_summary(bars, tickers, new, f"{scratch}/s").collect()
        after = refresh.stored_summary(spark, f"{scratch}/s")
        rebuilt = market.build_market_summary(market.stage_prices(bars, tickers))
        assert summary(after) == summary(rebuilt)
        assert len(changed) == len(set(summary(after)) - before)


def bar(day, close, volume=1.0):
    date = START + dt.timedelta(day)
    return (str(date), date, "1.SR", None, None, 1.0, 1.0, 1.0, close, volume, dt.datetime(2025, 2, 1))


def test_only_affected_days_are_written(spark, tickers, scratch):
    """A late bar affects its own day and the next, ten days later; a day can lose its last row."""
    def files():
        return {f"{folder}/{name}" for folder, _, names in os.walk(f"{scratch}/s") for name in names
                if name.endswith(".parquet")}

    def land(rows, new):
        before = files()
        refresh.refresh_summary(spark.createDataFrame(rows, schemas.PRICE_BARS), tickers,
                                spark.createDataFrame(new, schemas.PRICE_BARS), f"{scratch}/s")
        return sorted({f.split("date=")[1][:10] for f in files() ^ before})

    rows = [bar(0, 10.0), bar(1, 11.0), bar(12, 12.0), bar(13, 13.0)]
    assert land(rows, rows) == ["2025-01-06", "2025-01-17", "2025-01-18"]
    assert land(rows, []) == []
    late = bar(2, 5.0)
    assert land([*rows, late], [late]) == ["2025-01-07", "2025-01-17"]
    zero = bar(0, 0.0, volume=9.0)
    assert land([*rows, late, zero], [zero]) == ["2025-01-06"]
    days = {r.trade_date.day for r in refresh.stored_summary(spark, f"{scratch}/s").collect()}
    assert days == {7, 17, 18}


def test_rows_that_fail_a_check_are_not_published(spark, tickers, scratch):
    rows = [bar(0, 10.0), bar(1, 11.0)]
    refresh.refresh_summary(spark.createDataFrame(rows, schemas.PRICE_BARS), tickers,
                            spark.createDataFrame(rows, schemas.PRICE_BARS), f"{scratch}/s")
    before = summary(refresh.stored_summary(spark, f"{scratch}/s"))
    unknown = [bar(2, 12.0, volume=None)]
    with pytest.raises(RuntimeError, match="total_volume"):
        refresh.refresh_summary(spark.createDataFrame(rows + unknown, schemas.PRICE_BARS), tickers,
                                spark.createDataFrame(unknown, schemas.PRICE_BARS), f"{scratch}/s")
    assert summary(refresh.stored_summary(spark, f"{scratch}/s")) == before
