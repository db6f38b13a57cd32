import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caravan import schemas
from caravan.operators.clean import dedup_bars, dedup_readings

VALUES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 2.0, 2.0, -1.0]))


def bar_rows():
    day = st.sampled_from([dt.date(2026, 7, 1), dt.date(2026, 7, 2)])
    fetched = st.sampled_from([dt.datetime(2026, 7, 3, h) for h in (1, 2)])
    row = st.tuples(day, st.sampled_from(["A", "B"]), st.sampled_from(["Co", "Co "]),
                    VALUES, VALUES, VALUES, VALUES, VALUES, fetched)
    return st.lists(row, min_size=1, max_size=12)


def to_bars(spark, rows, parts):
    full = [(str(d), d, t, c, "S", o, h, lo, cl, v, f) for d, t, c, o, h, lo, cl, v, f in rows]
    return spark.createDataFrame(full, schemas.PRICE_BARS).repartition(parts)


def canon(rows):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float) and math.isnan(v):
            return (1, "nan")
        return (2, str(v))
    return sorted(tuple(key(v) for v in r) for r in rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bar_rows())
def test_bar_dedup_ignores_order_and_partitioning(spark, rows):
    a = dedup_bars(to_bars(spark, rows, 1)).collect()
    b = dedup_bars(to_bars(spark, list(reversed(rows)), 3)).collect()
    assert canon(a) == canon(b)
    assert len(a) == len({(r[0], r[1]) for r in rows})


def reading_rows():
    hour = st.sampled_from([dt.datetime(2026, 7, 1, h) for h in (0, 1)])
    fetched = st.sampled_from([dt.datetime(2026, 7, 1, h) for h in (5, 6)])
    row = st.tuples(hour, st.sampled_from(["a", "b"]), VALUES, VALUES, VALUES,
                    st.sampled_from(["grid", "point"]), fetched)
    return st.lists(row, min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reading_rows())
def test_reading_dedup_ignores_order_and_partitioning(spark, rows):
    full = [(h, c, t, hu, w, p, f, str(h.date())) for h, c, t, hu, w, p, f in rows]
    a = dedup_readings(spark.createDataFrame(full, schemas.WEATHER_OBS).repartition(1)).collect()
    b = dedup_readings(spark.createDataFrame(full[::-1], schemas.WEATHER_OBS).repartition(4)).collect()
    assert canon(a) == canon(b)


def test_nan_and_null_do_not_tie(spark):
    h, f = dt.datetime(2026, 7, 1, 1), dt.datetime(2026, 7, 1, 6)
    rows = [(h, "a", None, None, None, "grid", f, "2026-07-01"),
            (h, "a", None, None, float("nan"), "grid", f, "2026-07-01")]
    a = dedup_readings(spark.createDataFrame(rows, schemas.WEATHER_OBS).repartition(1)).collect()
    b = dedup_readings(spark.createDataFrame(rows[::-1], schemas.WEATHER_OBS).repartition(2)).collect()
    assert canon(a) == canon(b) and len(a) == 1


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=reading_rows(), second=reading_rows())
def test_merge_order_does_not_matter(spark, first, second):
    import tempfile
    from caravan.operators.clean import reading_preference
    from caravan.operators.lake import merge_partitions
    from caravan.sources.lake import lake_scan

    def frame(rows):
        full = [(h, c, t, hu, w, p, f, str(h.date())) for h, c, t, hu, w, p, f in rows]
        return spark.createDataFrame(full, schemas.WEATHER_OBS)

    def merged(a, b):
        lake = tempfile.mkdtemp(prefix="caravan-prop-") + "/lake"
        for batch in (a, b, b):
            merge_partitions(frame(batch), lake, schemas.WEATHER_OBS, ["city", "observed_at"],
                             reading_preference())
        return canon(lake_scan(spark, lake, schemas.WEATHER_OBS).collect())

    expected = canon(dedup_readings(frame(first + second)).collect())
    assert merged(first, second) == expected == merged(second, first)


def _records():
    date = st.sampled_from(["2024", "1999", "QIII", "", "0", "12a", " 2020", "２０２０", None])
    value = st.sampled_from([None, 1.5, -2.0, 0.0, "absent"])
    return st.lists(st.tuples(date, value), max_size=6)


def _envelope_body(records, shape):
    import json
    recs = []
    for d, v in records:
        r = {"indicator": {"id": "X.Y"}}
        if d is not None:
            r["date"] = d
        if v != "absent":
            r["value"] = v
        recs.append(r)
    return json.dumps({"full": [{"page": 1}, recs], "meta_only": [{"page": 1}],
                       "null_records": [{"page": 1}, None]}[shape])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=_records(), shape=st.sampled_from(["full", "full", "meta_only", "null_records"]))
def test_envelope_records_match_brute_force(spark, records, shape):
    from caravan.functions import jsonpath as J
    from caravan.operators.normalize import envelope_records
    body = _envelope_body(records, shape)
    df = (spark.createDataFrame([(1, 1, "X.Y", body)], "payload_id long, run_id long, indicator_code string, body string")
          .withColumn("doc", J.parse("body")))
    got = sorted((r.year, r.value) for r in envelope_records(df).collect())
    expected = []
    if shape == "full":
        for d, v in records:
            if v not in (None, "absent") and d and d.isascii() and d.isdigit():
                expected.append((int(d), float(v)))
    assert got == sorted(expected)


def _entries():
    key = st.sampled_from(["with", "with", "null", "without"])
    wind = st.sampled_from(["absent", None, 0.0, 1.0, 2.5, 3.2])
    hum = st.sampled_from(["absent", 40.0])
    return st.lists(st.tuples(key, wind, hum), max_size=5)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=_entries(), max_hours=st.sampled_from([1, 3]))
def test_nested_series_match_brute_force(spark, entries, max_hours):
    import json
    from caravan.functions import jsonpath as J
    from caravan.operators.normalize import nested_series
    series = []
    for i, (key, wind, hum) in enumerate(entries):
        details = {"air_pressure_at_sea_level": 1000.0}
        if key == "with":
            details["air_temperature"] = 20.0 + i
        elif key == "null":
            details["air_temperature"] = None
        if wind != "absent":
            details["wind_speed"] = wind
        if hum != "absent":
            details["relative_humidity"] = hum
        series.append({"time": f"2026-07-01T{i:02d}:00:00Z", "data": {"instant": {"details": details}}})
    body = json.dumps({"properties": {"timeseries": series}})
    df = (spark.createDataFrame([(1, "a", body)], "payload_id long, city string, body string")
          .withColumn("doc", J.parse("body")))
    got = sorted((r.observed_at.hour, r.temperature_c, r.humidity_pct, r.wind_speed_kmh)
                 for r in nested_series(df, max_hours).collect())
    expected = []
    for i, (key, wind, hum) in enumerate(entries[:max_hours]):
        if key == "without":
            continue
        temp = 20.0 + i if key == "with" else None
        w = 0.0 if wind in ("absent", None) else round(wind * 3.6, 1)
        expected.append((i + 3, temp, None if hum == "absent" else hum, w))
    assert got == sorted(expected, key=lambda t: (t[0],))


def _series():
    day = st.integers(min_value=0, max_value=9)
    close = st.sampled_from([-1.0, 0.0, 5.0, 10.0, 10.0, 12.5])
    return st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), day, close), min_size=1,
                    max_size=15, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_series())
def test_period_change_and_movers_match_brute_force(spark, rows):
    from caravan.operators.timeseries import period_change, top_movers
    base = dt.date(2026, 7, 1)
    staged = spark.createDataFrame(
        [(base + dt.timedelta(days=d), t, f"Co {t}", "S", c, 1) for t, d, c in rows],
        "trade_date date, ticker string, company string, sector string, close_price double, volume long")
    got = sorted((r.trade_date, r.ticker, r.prev_close, r.change_pct)
                 for r in period_change(staged).collect())
    expected, changes = [], {}
    for t in {r[0] for r in rows}:
        series = sorted((d, c) for tt, d, c in rows if tt == t)
        for (d0, c0), (d1, c1) in zip(series, series[1:]):
            if c0 > 0:
                pct = (c1 - c0) / c0 * 100
                expected.append((base + dt.timedelta(days=d1), t, c0, pct))
                changes.setdefault(d1, []).append((pct, f"Co {t}"))
    assert got == sorted(expected)
    movers = {r.trade_date: (r.top_gainer, r.top_gainer_change_pct, r.top_loser,
                             r.top_loser_change_pct)
              for r in top_movers(period_change(staged)).collect()}
    want = {}
    for d, cs in changes.items():
        g = min(cs, key=lambda x: (-x[0], x[1]))
        lo = min(cs, key=lambda x: (x[0], x[1]))
        want[base + dt.timedelta(days=d)] = (g[1], g[0], lo[1], lo[0])
    assert movers == want


def test_readings_are_sorted_only_after_their_one_shuffle(spark):
    """A sort before the shuffle would spill as soon as a task reads more than its memory holds."""
    plan = dedup_readings(spark.createDataFrame([], schemas.WEATHER_OBS).repartition(3))
    executed = plan._jdf.queryExecution().executedPlan().toString()
    assert executed.rindex("Sort [") < executed.index("Exchange hashpartitioning(city")
    assert executed.count("Exchange hashpartitioning") == 1


def test_readings_are_sorted_in_more_tasks_when_there_are_more(spark):
    """Tasks of a fixed number would outgrow their memory and spill."""
    rows = spark.range(20_000).selectExpr(
        "timestamp_ntz'2031-05-01 00:00:00' + make_dt_interval(0, id) as observed_at",
        "concat('town', id % 50) as city", "rand(1) as temperature_c", "rand(2) as humidity_pct",
        "rand(3) as wind_speed_kmh", "'grid' as provider", "timestamp_millis(id) as fetched_at",
        "'2031-05-01' as date")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        tasks = [dedup_readings(df).rdd.getNumPartitions() for df in (rows.limit(100), rows)]
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert tasks[0] == 1 and tasks[1] > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_readings_are_shuffled_in_parts_that_need_no_sort_before(spark):
    """With more parts than this, Spark sorts a task's rows by part, which spills for large feeds."""
    rows = spark.range(10).selectExpr(
        "timestamp_ntz'2031-05-01 00:00:00' + make_dt_interval(0, id) as observed_at",
        "concat('town', id) as city", "rand(1) as temperature_c", "rand(2) as humidity_pct",
        "rand(3) as wind_speed_kmh", "'grid' as provider", "timestamp_millis(id) as fetched_at",
        "'2031-05-01' as date")
    executed = dedup_readings(rows)._jdf.queryExecution().executedPlan().toString()
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    parts = [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", executed)]
    assert parts and all(n <= unsorted for n in parts)
