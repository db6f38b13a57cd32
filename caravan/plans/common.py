"""Shared helpers of the jobs: feeds, clock and checks of written tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caravan import schemas
from caravan.functions.timefmt import LOCAL_UTC_OFFSET_HOURS
from caravan.operators.lake import read_snapshot
from caravan.sources.tables import read_feed


log = logging.getLogger("caravan")
T = TypeVar("T")


def report_load(job: str, rows: DataFrame, load: Callable[[DataFrame], T], **fields) -> T:
    """Run ``load`` on the rows and log their profile: how many they are, distinct entities and
    latest time, plus fixed fields such as the path. The rows are measured on their way through the
    load's first job, so they are computed once. ``distinct`` measures are for keys that a catalog
    bounds, since their values are gathered."""
    measures = {"distinct": lambda c: F.size(F.collect_set(c)), "max": F.max, "count": F.count}
    profile = Observation()
    result = load(rows.observe(profile, F.count(F.lit(1)).alias("rows"), *[
        measures[kind](column).alias(name)
        for name, (kind, column) in fields.pop("measures", {}).items()]))
    log.info("%s: %s", job, profile.get | fields)
    return result


def log_checks(report: DataFrame) -> list:
    """Run a check report (a handful of rows), log each check, and return the rows."""
    rows = report.collect()
    for r in rows:
        (log.info if r["passed"] else log.warning)(
            "check %s.%s(%s): %s failures", r["table_name"], r["check"], r["column"] or "*",
            r["failures"])
    return rows


def now_local() -> dt.datetime:
    """The current local wall time (UTC+3), without zone."""
    return (dt.datetime.now(dt.UTC) + dt.timedelta(hours=LOCAL_UTC_OFFSET_HOURS)).replace(
        tzinfo=None)


def as_local(as_of: dt.datetime | str | None) -> dt.datetime:
    """A local wall time parameter: a datetime, ISO text, or None for now."""
    if as_of is None:
        return now_local()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = (as_of.astimezone(dt.UTC) + dt.timedelta(hours=LOCAL_UTC_OFFSET_HOURS)).replace(
            tzinfo=None)
    return as_of


def feeds(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, root, n) for n in names]


def published_table(spark: SparkSession, published: str, name: str) -> DataFrame:
    """The version of a built table that readers see below the folder ``published``; no rows
    before the first."""
    schema, _ = schemas.PUBLISHED[name]
    table = read_snapshot(spark, f"{published.rstrip('/')}/{name}", schema)
    return spark.createDataFrame([], schema) if table is None else table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a built table to a new folder and return it read back from there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
