"""Data-quality checks compiled into one aggregate per table.

A check counts offending rows; a table-level check (row count, recent data) counts 0 or 1.
All checks of one table run as a single ``agg`` over a single scan, and the result is unpivoted
into report rows ``(table_name, check, column, failures, passed)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One data check on one table.

    ``failures`` is an aggregate expression giving the failure count as a long. A check of single
    rows also has ``offends``, which is true for a row that fails.
    """

    check: str
    column: str | None
    failures: Column
    offends: Column | None = None


def _row_check(check: str, column: str, offends: Column) -> Check:
    return Check(check, column, F.count_if(offends), offends)


def not_null(column: str) -> Check:
    """Fails on every null (NaN is a value, not a null)."""
    return _row_check("not_null", column, F.col(column).isNull())


def in_range(c: Column, min_value=None, max_value=None, strict: bool = False,
             numeric: bool = True) -> Column:
    """True when ``c`` is null or within the bounds; NaN is out of range."""
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c > F.lit(min_value)) if strict else (c >= F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((c < F.lit(max_value)) if strict else (c <= F.lit(max_value)))
    if numeric:
        ok = ok & ~F.isnan(c.cast("double"))
    return c.isNull() | ok


def between(column: str, min_value=None, max_value=None, strict: bool = False) -> Check:
    """Optional lower and upper bound, inclusive unless ``strict``. Nulls pass; NaN fails."""
    ok = in_range(F.col(column), min_value, max_value, strict)
    return _row_check("between", column, ~ok)


def row_count(min_rows: int = 1) -> Check:
    """Row-count floor: other checks pass on an empty table."""
    return Check("row_count", None,
                 F.when(F.count(F.lit(1)) >= min_rows, F.lit(0)).otherwise(F.lit(1)).cast("long"))


def recent_data(column: str, as_of: dt.datetime, max_age: dt.timedelta,
                by_date: bool = False) -> Check:
    """The newest value not after ``as_of`` must be within ``max_age`` of it (bounds inclusive).

    Rows later than ``as_of`` are ignored; when no row qualifies the check fails. Table-wide:
    one fresh entity hides stale ones.
    """
    latest, bound = freshness_bounds(F.col(column), as_of, max_age, by_date)
    return Check("recent_data", column,
                 F.when(latest.isNotNull() & (latest >= bound), F.lit(0)).otherwise(F.lit(1))
                 .cast("long"))


def freshness_bounds(c: Column, as_of: dt.datetime, max_age: dt.timedelta,
                     by_date: bool) -> tuple[Column, Column]:
    """(newest value not after as_of, oldest acceptable value) as aggregate expressions."""
    if by_date:
        day = F.lit(as_of.date())
        latest = F.max(F.when(c <= day, c))
        bound = F.date_sub(day, max_age.days)
    else:
        ts = F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        latest = F.max(F.when(c <= ts, c))
        bound = ts - F.make_dt_interval(secs=F.lit(max_age.total_seconds()))
    return latest, bound


def violating_rows(column: str, predicate: Column) -> Check:
    """Counts the rows matching a predicate that describes bad data."""
    return _row_check("violating_rows", column, predicate)


def failing_rows(df: DataFrame, table_name: str, checks: Sequence[Check], entity: str,
                 period: Column, landed_at: Column) -> DataFrame:
    """One row for every row of ``df`` and check of single rows that it fails, found in one pass:
    which table, check and column, whose row it is and of when, the offending value as a number
    (null for a missing one) and when the row landed."""
    found = F.array(*[
        F.when(c.offends, F.struct(
            F.lit(c.check).alias("check"), F.lit(c.column).alias("column"),
            (F.lit(None) if c.check == "not_null" else F.col(c.column)).cast("double").alias("value")))
        for c in checks if c.offends is not None])
    return df.select(
        F.lit(table_name).alias("table_name"), F.col(entity).alias("entity"), period.alias("period"),
        landed_at.cast("timestamp").alias("landed_at"),
        F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f")).select(
        "table_name", "f.check", "f.column", "entity", "period", "f.value", "landed_at")


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """All ``checks`` of one table in one aggregate, as report rows."""
    agg = df.agg(*[c.failures.cast("long").alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c.check).alias("check"),
                 F.lit(c.column).cast("string").alias("column"),
                 F.col(f"_c{i}").alias("failures"))
        for i, c in enumerate(checks)])
    return (agg.select(F.inline(rows))
            .withColumn("passed", F.col("failures") == 0))


def all_passed(report: DataFrame) -> bool:
    """True when every check of a report passed (one small action)."""
    return report.where(~F.col("passed")).isEmpty()
