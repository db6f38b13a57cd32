"""Quality gates: the data checks of the five built tables, checks of the raw feeds and
catalogs, and publishing that only moves readers to tables whose checks pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan import schemas
from caravan.operators import quality as Q
from caravan.operators.lake import current_version, publish_version, write_for_lookups
from caravan.plans import indicators, market, weather
from caravan.plans.common import as_local, feeds, log_checks
from caravan.session import work_dir

RAW_TABLES = ["tickers", "price_bars", "cities", "weather_obs", "weather_payloads",
              "indicators", "indicator_payloads", "display_labels"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def quality_gate_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The 26 data checks over the five built tables, one report row per check."""
    as_of = as_local(as_of)
    stg_prices = market.staged_from(spark, root)
    stg_weather = weather.staged_from(spark, root)
    return _union([
        Q.run_checks(stg_prices, "stg_prices", market.price_checks(as_of)),
        Q.run_checks(stg_weather, "stg_weather", weather.weather_checks(as_of)),
        Q.run_checks(indicators.staged_from(spark, root), "stg_indicators",
                     indicators.indicator_checks()),
        Q.run_checks(market.build_market_summary(stg_prices), "market_summary",
                     market.summary_checks()),
        Q.run_checks(weather.daily_rollup(stg_weather), "weather_daily",
                     weather.daily_checks()),
    ])


def check_failure_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the five built tables that fails a check of single rows, once per check, with
    the offending value and when the row it was staged from landed.

    There are as many rows for a check as quality_gate_report counts failures. The marts have no
    landing time, since many landed rows make up each of theirs.
    """
    landed = ["fetched_at"]
    bars, tickers, obs, payloads, catalog = feeds(
        spark, root, "price_bars", "tickers", "weather_obs", "indicator_payloads", "indicators")
    prices = market.stage_prices(bars, tickers, landed)
    readings = weather.stage_weather(obs, landed)
    values = indicators.build_run(payloads, catalog, indicators.latest_complete_run(payloads), landed)
    any_time = as_local(None)  # only checks of whole tables depend on it

    def day(column: str) -> Column:
        return F.date_format(column, "yyyy-MM-dd")

    return _union([
        Q.failing_rows(prices, "stg_prices", market.price_checks(any_time), "ticker",
                       day("trade_date"), F.col("fetched_at")),
        Q.failing_rows(readings, "stg_weather", weather.weather_checks(any_time), "city",
                       F.date_format("observed_at", "yyyy-MM-dd HH:mm:ss"), F.col("fetched_at")),
        Q.failing_rows(values, "stg_indicators", indicators.indicator_checks(), "indicator_code",
                       F.col("year").cast("string"), F.col("fetched_at")),
        Q.failing_rows(market.build_market_summary(prices), "market_summary",
                       market.summary_checks(), "sector", day("trade_date"), F.lit(None)),
        Q.failing_rows(weather.daily_rollup(readings), "weather_daily", weather.daily_checks(),
                       "city", day("obs_date"), F.lit(None)),
    ])


class Publisher:
    """Versioned publishing of built tables under one folder.

    Every candidate is written to its own new folder; ``publish`` moves the table's pointer to
    it. Readers follow the pointer, so a table that fails its checks keeps serving its last
    good version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def candidate_path(self, table: str, run: str) -> str:
        return f"{self.root}/{table}/{run}"

    def write_candidate(self, df: DataFrame, table: str, run: str) -> DataFrame:
        path = self.candidate_path(table, run)
        write_for_lookups(df, path, schemas.PUBLISHED[table][1])
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, table: str, run: str) -> None:
        publish_version(self.spark, f"{self.root}/{table}", run)

    def published(self, table: str) -> str | None:
        return current_version(self.spark, f"{self.root}/{table}")


def staged_from_feeds(spark: SparkSession, root: str) -> dict[str, Callable[[], DataFrame]]:
    """How each staging table is built from the landed feeds."""
    return {"stg_prices": lambda: market.staged_from(spark, root),
            "stg_weather": lambda: weather.staged_from(spark, root),
            "stg_indicators": lambda: indicators.staged_from(spark, root)}


def gated_build(spark: SparkSession, root: str, publish_root: str, as_of=None,
                run: str | None = None,
                staging: Mapping[str, Callable[[], DataFrame]] | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Build the staging tables and marts, check each, publish only what passes.

    ``staging`` says how each staging table is built, by default from the landed feeds. A mart is
    built and checked only when its staging table passed. Branches go on independently: an error
    in one is raised only after the others have published. Returns (one row per table: built,
    passed, published; full report).
    """
    as_of = as_local(as_of)
    run = run or f"run-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
    staging = staging or staged_from_feeds(spark, root)
    pub = Publisher(spark, publish_root)

    def stage(name, build, checks):
        table = pub.write_candidate(build(), name, run)
        report = Q.run_checks(table, name, checks).cache()
        passed = Q.all_passed(report)
        if passed:
            pub.publish(name, run)
        return name, table, report, passed

    def branch(source, checks, mart=None, build=None, mart_checks=None):
        built = [stage(source, staging[source], checks)]
        _, table, _, passed = built[0]
        if mart and passed:
            built.append(stage(mart, lambda: build(table), mart_checks))
        return built

    with ThreadPoolExecutor(max_workers=3) as pool:
        branches = [
            pool.submit(branch, "stg_prices", market.price_checks(as_of), "market_summary",
                        market.build_market_summary, market.summary_checks()),
            pool.submit(branch, "stg_weather", weather.weather_checks(as_of), "weather_daily",
                        weather.daily_rollup, weather.daily_checks()),
            pool.submit(branch, "stg_indicators", indicators.indicator_checks()),
        ]
    built = [table for branch in branches for table in branch.result()]

    results = {name: (passed, report) for name, _, report, passed in built}
    status = []
    for name in ("stg_prices", "stg_weather", "stg_indicators", "market_summary",
                 "weather_daily"):
        if name in results:
            passed = results[name][0]
            status.append((name, True, passed, passed))
        else:
            status.append((name, False, None, False))
    status_df = spark.createDataFrame(
        status, "table_name string, built boolean, passed boolean, published boolean")
    return status_df, _union([report for _, report in results.values()])


def gated_publish(spark: SparkSession, root: str, as_of=None,
                  publish_root: str | None = None) -> DataFrame:
    """Per built table: whether it was built, passed its checks and was published.

    ``publish_root`` keeps the published versions from run to run, so that a table whose checks
    fail stays at its last good version; without it the run has a folder of its own. Every check's
    outcome is logged.
    """
    status, report = gated_build(spark, root, publish_root or work_dir(spark, "published"), as_of)
    log_checks(report)
    return status


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every column of every raw table (NaN is not null)."""
    frames = []
    for name in RAW_TABLES:
        (df,) = feeds(spark, root, name)
        report = Q.run_checks(df, name, [Q.not_null(c) for c in df.columns])
        frames.append(report.select("table_name", "column", F.col("failures").alias("nulls"),
                                    "passed"))
    return _union(frames)


def check_between(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside their range, inclusive and strict; nulls pass, NaN fails."""
    obs, bars = feeds(spark, root, "weather_obs", "price_bars")
    specs = [(obs, "weather_obs", "temperature_c", -15, 60),
             (obs, "weather_obs", "humidity_pct", 0, 100),
             (obs, "weather_obs", "wind_speed_kmh", 0, None),
             (bars, "price_bars", "close", 0, None)]
    frames = []
    for strict in (False, True):
        for table in ("weather_obs", "price_bars"):
            df = obs if table == "weather_obs" else bars
            checks = [Q.between(c, lo, hi, strict) for d, t, c, lo, hi in specs if t == table]
            frames.append(Q.run_checks(df, table, checks).select(
                "table_name", "column", F.lit(strict).alias("strict"), "failures", "passed"))
    return _union(frames)


def check_row_count(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Row count of every raw table against a floor."""
    frames = []
    for name in RAW_TABLES:
        (df,) = feeds(spark, root, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", (F.col("rows") >= min_rows).alias("passed")))
    return _union(frames)


def check_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Newest staged price day and weather hour not after ``as_of``, and whether recent."""
    as_of = as_local(as_of)
    out = []
    for name, df, col, age, by_date in [
            ("stg_prices", market.staged_from(spark, root), "trade_date",
             dt.timedelta(days=7), True),
            ("stg_weather", weather.staged_from(spark, root), "observed_at",
             dt.timedelta(hours=6), False)]:
        latest, bound = Q.freshness_bounds(F.col(col), as_of, age, by_date)
        out.append(df.agg(latest.alias("latest"), bound.alias("bound")).select(
            F.lit(name).alias("table_name"),
            F.col("latest").cast("timestamp_ntz").alias("latest"),
            F.coalesce(F.col("latest") >= F.col("bound"), F.lit(False)).alias("passed")))
    return _union(out)


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the ticker, city and indicator catalogs before loads use them."""
    tickers, cities, inds = feeds(spark, root, "tickers", "cities", "indicators")

    def blank(c):
        return F.col(c).isNull() | F.col(c).rlike(r"(?U)^\s*$")

    def size(n):
        return Q.Check("size", None, F.when(F.count(F.lit(1)) >= n, 0).otherwise(1))

    def rows(name, check, cond):
        return Q.Check(check, None, F.count_if(cond))

    parts = [
        (tickers, "tickers", [size(25),
                              rows("tickers", "suffix", ~F.coalesce(
                                  F.col("ticker").endswith(".SR"), F.lit(False))),
                              rows("tickers", "company", blank("company"))]),
        (cities, "cities", [size(5),
                            rows("cities", "lower_case", ~F.coalesce(
                                F.col("city") == F.lower("city"), F.lit(False))),
                            rows("cities", "lat", ~Q.in_range(F.col("lat"), 16, 33) |
                                 F.col("lat").isNull()),
                            rows("cities", "lon", ~Q.in_range(F.col("lon"), 34, 56) |
                                 F.col("lon").isNull())]),
        (inds, "indicators", [size(4),
                              rows("indicators", "code_dot", ~F.coalesce(
                                  F.col("indicator_code").contains("."), F.lit(False))),
                              rows("indicators", "name", blank("indicator_name"))]),
    ]
    return _union([Q.run_checks(df, name, checks).select(
        F.col("table_name").alias("catalog"), "check", "failures", "passed")
        for df, name, checks in parts])
