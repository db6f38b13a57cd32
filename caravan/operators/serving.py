"""Serving: ordered positions, trailing windows, latest rows, history lookups and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caravan.functions.display import normalize_lang


def with_position(df: DataFrame, lead: str, order: Sequence[Column],
                  name: str = "position") -> DataFrame:
    """Adds a 1-based ``position`` in ``order``, whose first entry sorts by the column ``lead``.

    A row's position is the number of rows with an earlier ``lead`` plus its rank among those
    with its own. Only the counts, one row per value of ``lead`` (a date or a code), pass through
    one task, and the result depends on no partitioning.
    """
    earlier = Window.orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(lead).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .select(F.col(lead).alias("_lead"), "_before"))
    rank = F.row_number().over(Window.partitionBy(lead).orderBy(*order))
    return (df.withColumn("_rank", rank).join(before, F.col(lead).eqNullSafe(F.col("_lead")))
            .withColumn(name, (F.col("_before") + F.col("_rank")).cast("long"))
            .select(name, *df.columns))


def first_n_with_position(df: DataFrame, order: Sequence[Column], n: int,
                          name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n (planned as a top-n per task,
    then one merge of at most ``n`` rows per task)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long")).select(
        name, *df.columns)


def checked_limit(value: int, cap: int, what: str = "limit") -> int:
    """A request limit: negative is an error, above ``cap`` counts as ``cap``."""
    if value is None or value < 0:
        raise ValueError(f"{what} must be zero or more, got {value!r}")
    return min(int(value), cap)


def trailing_window(df: DataFrame, time: str, days: int) -> DataFrame:
    """Rows within ``days`` days of the table's latest ``time`` (inclusive: days + 1 dates).

    The bound comes from the whole table, not the clock or each group; it is a scalar
    subquery, so Spark computes the maximum once and reuses the shared shuffle.
    """
    latest = df.agg(F.max(time)).scalar()
    return df.where(F.col(time) >= F.date_sub(latest, days))


def latest_only(df: DataFrame, time: str) -> DataFrame:
    """Rows of the table's latest ``time`` only."""
    return df.where(F.col(time) == df.agg(F.max(time)).scalar())


def labels_for(labels: DataFrame, kind: str, lang: str) -> DataFrame:
    """``(key, label)`` of one kind in one language; copies collapse to one row."""
    return (labels.where((F.col("kind") == kind) & (F.col("lang") == normalize_lang(lang)))
            .select("key", "label").dropDuplicates(["key"]))


def attach_label(df: DataFrame, labels: DataFrame, kind: str, lang: str, key: str,
                 out: str, keep_key_when_missing: bool = True) -> DataFrame:
    """Adds ``out``: the label of ``df[key]`` (exact match), or the key itself when none.

    A left join to a small label table; the planner broadcasts it when its size allows.
    """
    lab = labels_for(labels, kind, lang).withColumnRenamed("key", "_lk").withColumnRenamed(
        "label", out)
    joined = df.join(lab, df[key] == lab["_lk"], "left").drop("_lk")
    if keep_key_when_missing:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.col(key)))
    return joined


def dense_grid(df: DataFrame, time: str, entity: str, value: str) -> DataFrame:
    """Every entity aligned to the same sorted set of times present, null where missing.

    The set of times comes from the (trailing, hence short) extract as one array; each entity
    row explodes it, then a left join brings the values. No time is added that no entity has.
    """
    times = df.agg(F.array_sort(F.collect_set(time))).scalar()
    grid = df.select(entity).distinct().select(entity, F.explode(times).alias(time))
    return grid.join(df.select(time, entity, value), [time, entity], "left").select(
        time, entity, value)
