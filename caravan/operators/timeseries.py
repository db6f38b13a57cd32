"""Time-series operators: previous-value change, movers, roll-ups and latest rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caravan.functions.numeric import exact_mean, percent_change, round_half_away


def period_change(staged: DataFrame, key: str = "ticker", time: str = "trade_date",
                  value: str = "close_price") -> DataFrame:
    """Change of ``value`` against the key's previous available row, however far back.

    Adds ``prev_<time>``, ``prev_close`` and the unrounded ``change_pct``; rows without a
    previous row, or whose previous value is zero or less, are dropped (no division error).
    Compute it over the full history and filter dates afterwards: the previous row of the
    first day in a window lies before the window.
    """
    w = Window.partitionBy(key).orderBy(time)
    prev_time = f"prev_{time}"
    return (staged
            .withColumn(prev_time, F.lag(time).over(w))
            .withColumn("prev_close", F.lag(value).over(w))
            .where(F.col("prev_close") > 0)
            .withColumn("change_pct", percent_change(value, "prev_close")))


def _extreme_name(change: str, name: str, largest: bool) -> Column:
    """The name on the row with the largest (or smallest) change; equal changes go to the
    smallest name in binary order. Rows without a name are skipped."""
    rank = -F.col(change) if largest else F.col(change)
    packed = F.when(F.col(name).isNotNull(), F.struct(rank.alias("r"), F.col(name).alias("n")))
    return F.min(packed).getField("n")


def movers_aggs(change: str = "change_pct", name: str = "company") -> list[Column]:
    """Aggregates naming the top gainer and loser with their unrounded changes."""
    return [
        _extreme_name(change, name, largest=True).alias("top_gainer"),
        F.max(change).alias("top_gainer_change_pct"),
        _extreme_name(change, name, largest=False).alias("top_loser"),
        F.min(change).alias("top_loser_change_pct"),
    ]


def top_movers(changes: DataFrame, keys: Sequence[str] = ("trade_date", "sector")) -> DataFrame:
    """Company with the highest and lowest unrounded change per group. No sign test: a lone
    row names the same company twice."""
    return changes.groupBy(*keys).agg(*movers_aggs())


def sector_daily_summary(changes: DataFrame) -> DataFrame:
    """One row per (trade_date, sector): tickers, total volume, mean change and the movers.

    Changes carry one row per (trade_date, ticker), so counting rows counts distinct tickers
    exactly without a distinct aggregate. The three percentages are rounded to 2 decimals,
    halves away from zero; the movers are chosen on unrounded changes.
    """
    return (changes.groupBy("trade_date", "sector")
            .agg(F.count("ticker").alias("tickers"),
                 F.sum("volume").cast("long").alias("total_volume"),
                 exact_mean("change_pct", 2, scale=14).alias("avg_change_pct"),
                 *movers_aggs())
            .select("trade_date", "sector", "tickers", "total_volume",
                    "avg_change_pct",
                    "top_gainer",
                    round_half_away("top_gainer_change_pct", 2).alias("top_gainer_change_pct"),
                    "top_loser",
                    round_half_away("top_loser_change_pct", 2).alias("top_loser_change_pct")))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Hourly readings to one row per local date and city.

    Min, max and mean temperature, mean humidity and peak wind, each at 1 decimal with halves
    away from zero; means skip nulls; ``hours_reported`` counts the hourly rows. Partial days
    stay. Partial aggregation runs before the shuffle, so a hot city costs one row per task.
    """
    return (hourly.groupBy(F.to_date("observed_at").alias("obs_date"), "city")
            .agg(round_half_away(F.min("temperature_c"), 1).alias("min_temperature_c"),
                 round_half_away(F.max("temperature_c"), 1).alias("max_temperature_c"),
                 exact_mean("temperature_c", 1).alias("avg_temperature_c"),
                 exact_mean("humidity_pct", 1).alias("avg_humidity_pct"),
                 round_half_away(F.max("wind_speed_kmh"), 1).alias("max_wind_speed_kmh"),
                 F.count(F.lit(1)).alias("hours_reported")))


def latest_per_key(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """The row with the largest ``time`` per key (planned as a window group limit)."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def newest_per_key(df: DataFrame, key: str, time: str, n: int,
                   rank_name: str = "rank") -> DataFrame:
    """The ``n`` newest rows of every key with their rank 1..n.

    The filter on the rank lets Spark keep only the top ``n`` per key inside each map task
    before the shuffle, so a key holding a third of all rows still ships at most ``n`` rows
    per task.
    """
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
