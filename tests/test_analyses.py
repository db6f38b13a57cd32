"""Ticker performance, forecast accuracy and lake retention against plain Python."""

import calendar
import datetime as dt
import math
import os

import pytest
from caravan.plans import market, weather
from caravan.sources.tables import read_feed


def months_before(day, months):
    index = day.year * 12 + day.month - 1 - months
    year, month = index // 12, index % 12 + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def test_performance_of_every_ticker(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    series = {}
    for r in market.staged_from(spark, root).where("close_price > 0").collect():
        series.setdefault(r.ticker, []).append((r.trade_date, r.close_price))
    latest = max(day for rows in series.values() for day, _ in rows)

    def change(rows, months):
        start = months_before(latest, months)
        base = [close for day, close in rows if day <= start]
        return (rows[-1][1] - base[-1]) / base[-1] * 100 if base and rows[-1][0] > start else None

    found = market.ticker_performance(spark, root).collect()
    assert {r.ticker for r in found} == set(series)
    for r in found:
        rows = sorted(series[r.ticker])
        year = [close for day, close in rows if day > months_before(latest, 12)]
        falls = [(b - a) / a * 100 for i, a in enumerate(year) for b in year[i:]]
        assert (r.last_date, r.last_close) == rows[-1]
        assert [r.change_1m_pct, r.change_3m_pct, r.change_12m_pct, r.high_12m, r.low_12m,
                r.max_fall_12m_pct] == [
            *[pytest.approx(change(rows, m)) for m in (1, 3, 12)], max(year, default=None),
            min(year, default=None), pytest.approx(min(falls, default=None))]


def test_forecast_errors(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    readings = {(r.city, r.observed_at): r for r in weather.staged_from(spark, root).collect()}
    fetched = {r.payload_id: r.fetched_at for r in read_feed(spark, root, "weather_payloads").collect()}
    errors = {}
    for f in weather.zip_arrays_to_rows(spark, root).collect():
        local = fetched[f.payload_id].astimezone(dt.UTC).replace(tzinfo=None) + dt.timedelta(hours=3)
        reading = readings.get((f.city, f.observed_at))
        if f.observed_at <= local or reading is None:
            continue
        lead = math.ceil((f.observed_at - local) / dt.timedelta(hours=1))
        for measure, (low, high) in weather.MEASURES.items():
            values = f[measure], reading[measure]
            if all(v is not None and not math.isnan(v) and (low is None or low <= v <= high)
                   for v in values):
                errors.setdefault((lead, measure), []).append(abs(values[0] - values[1]))
    found = weather.weather_forecast_accuracy(spark, root).collect()
    assert {(r.lead_hours, r.measure): r.forecasts for r in found} == {
        key: len(values) for key, values in errors.items()}
    for r in found:
        values = errors[r.lead_hours, r.measure]
        assert r.mean_abs_error == pytest.approx(sum(values) / len(values))
