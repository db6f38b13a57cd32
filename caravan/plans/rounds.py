"""Publishing again and again into one place: each run builds from the feeds as they were at its
time, and readers keep the last good version of every table."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan import schemas
from caravan.operators.lake import current_version
from caravan.plans import exports, gates, indicators, market, weather
from caravan.plans.common import feeds, log_checks
from caravan.session import work_dir

RUN_TIMES = tuple(dt.datetime(*day, tzinfo=dt.UTC) for day in
                  ((2024, 1, 4), (2025, 1, 4), (2026, 7, 1)))
STAMP = "%Y%m%dT%H%M%S%fZ"


def staged_as_landed_before(spark: SparkSession, root: str, instant: dt.datetime
                            ) -> dict[str, Callable[[], DataFrame]]:
    """How each staging table is built from the rows that had landed before ``instant``."""
    bars, tickers, obs, payloads, catalog = feeds(
        spark, root, "price_bars", "tickers", "weather_obs", "indicator_payloads", "indicators")
    landed = F.col("fetched_at") < F.lit(instant)
    bars, obs, payloads = bars.where(landed), obs.where(landed), payloads.where(landed)
    return {
        "stg_prices": lambda: market.stage_prices(bars, tickers),
        "stg_weather": lambda: weather.stage_weather(obs),
        "stg_indicators": lambda: indicators.build_run(
            payloads, catalog, indicators.latest_complete_run(payloads)),
    }


def publish_round(spark: SparkSession, root: str, home: str, run_at: dt.datetime
                  ) -> tuple[DataFrame, DataFrame]:
    """One run as of ``run_at``: build, check and publish below ``home``, and export what readers see
    then. Returns gated_build's status of the tables and the report of all checks."""
    run = f"run-{run_at.astimezone(dt.UTC):{STAMP}}-{uuid.uuid4().hex[:8]}"
    status, report = gates.gated_build(spark, root, f"{home}/published", run_at, run,
                                       staged_as_landed_before(spark, root, run_at))
    parts = exports.published_extracts(spark, f"{home}/published")
    if parts:
        exports.write_extracts(spark, parts, f"{home}/exports", run_at)
    return status, report


def served(spark: SparkSession, home: str, table: str) -> tuple[dt.datetime | None, int | None]:
    """The time of the run whose version of a table readers see, and its number of rows."""
    path = current_version(spark, f"{home}/published/{table}")
    if path is None:
        return None, None
    stamp = path.rsplit("/", 1)[1].split("-")[1]
    rows = spark.read.schema(schemas.PUBLISHED[table][0]).parquet(path).count()
    return dt.datetime.strptime(stamp, STAMP).replace(tzinfo=dt.UTC), rows


def publish_rounds(spark: SparkSession, root: str, run_times: Sequence[dt.datetime] = RUN_TIMES,
                   home: str | None = None) -> DataFrame:
    """Per run and built table: whether the run published it, and the run and number of rows that
    readers see afterwards (null before the first version).

    ``home`` keeps the published tables and extracts; further calls with the same folder carry on
    from there. Each run's checks are logged.
    """
    home = home or work_dir(spark, "rounds")
    rows = []
    for run_at in run_times:
        status, report = publish_round(spark, root, home, run_at)
        log_checks(report)
        rows += [(run_at, table.table_name, table.published, *served(spark, home, table.table_name))
                 for table in status.collect()]
    return spark.createDataFrame(rows, "run_at timestamp, table_name string, published boolean, "
                                       "served_run timestamp, served_rows long")
