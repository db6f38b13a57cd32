import json
import os

import pytest

from caravan import schemas
from caravan.plans import exports, indicators


def test_failed_run_keeps_previous_snapshot(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.1")
    snap = f"{scratch}/snap"
    a = sorted(indicators.load_snapshot(spark, root, snap, 1).collect())
    with pytest.raises(RuntimeError):
        indicators.load_snapshot(spark, root, snap, 7)  # run 7 has failed fetches
    from caravan.operators.lake import read_snapshot
    assert sorted(read_snapshot(spark, snap, schemas.STG_INDICATORS).collect()) == a


def test_json_export_files_and_manifest(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    elements, meta = exports.export_all(spark, root, scratch)
    counts = meta.collect()[0].row_counts
    for name in exports.EXTRACT_FILES:
        text = open(f"{scratch}/{name}", encoding="utf-8").read()
        arr = json.loads(text)
        assert isinstance(arr, list) and len(arr) == counts[name]
        assert all("position" not in e for e in arr)
        if arr:
            assert "\\u" not in text
    got = {(r.file, r.position): json.loads(r.element) for r in elements.collect()}
    assert len(got) == sum(counts.values())
    meta_text = "".join(open(p).read() for p in [f"{scratch}/meta.json"])
    assert json.loads(meta_text)["row_counts"] == counts


def test_nightly_build_gates_marts_on_staging(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    status = {r.table_name: r for r in exports.nightly_build(
        spark, root, as_of="2026-07-01T02:00:00").collect()}
    assert set(status) == {"stg_prices", "stg_weather", "stg_indicators", "market_summary",
                           "weather_daily"}
    for staging, mart in (("stg_prices", "market_summary"), ("stg_weather", "weather_daily")):
        assert status[mart].built == bool(status[staging].passed)
        assert status[mart].published == bool(status[mart].built and status[mart].passed)
