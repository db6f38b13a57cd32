"""Physical-plan checks: no Python evaluation, map-side reduction before shuffles, pruning."""

import os
import re
from caravan.plans import market, weather


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_flagship_plan(spark, data_root, capsys):
    text = plan(market.summary_from(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text
    # Repeated bars are cut inside each map task before the dedup shuffle.
    assert re.search(r"WindowGroupLimit .*Partial", text)
    # Three shuffles: dedup key, ticker for the previous close, (day, sector) partial aggregates.
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 3
    assert "PushedFilters: [IsNotNull(close)" in text


def test_weather_plans_reduce_before_shuffle(spark, data_root, capsys):
    root = os.path.join(data_root, "sf0.001")
    text = plan(weather.daily_from(spark, root), capsys)
    # A sort of the landed readings before their shuffle would spill.
    assert re.search(r"WindowGroupLimit .*Final", text)
    assert not re.search(r"WindowGroupLimit .*Partial", text)
    assert "partial_min" in text or "partial_avg" in text
    text = plan(weather.city_history_batch(spark, root, 24), capsys)
    assert re.search(r"WindowGroupLimit \[city.*24, Partial", text)


def test_history_lookups_push_the_key_into_the_scan(spark, data_root, capsys):
    root = os.path.join(data_root, "sf0.001")
    text = plan(weather.city_history(spark, root, "Qarawan", 24), capsys)
    assert "(city#" in text and "= qarawan)" in text and "TakeOrderedAndProject(limit=24" in text
    text = plan(market.ticker_history(spark, root, "x000010.sr", 30), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ticker,X000010\.SR\)", text)
