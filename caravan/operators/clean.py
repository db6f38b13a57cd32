"""Cleaning: catalog filters, required measures, typed projection and keyed deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caravan.functions.numeric import is_missing, nan_to_null, whole_number

PARTS = 200  # of a shuffle of landed rows; Spark sorts the rows before it if there are more


def require_measure(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither null nor NaN; everything else, repeats included, stays."""
    return df.where(~is_missing(column))


def catalog_enrich(feed: DataFrame, catalog: DataFrame, key: str,
                   attributes: Sequence[str]) -> DataFrame:
    """Inner equi-join of a feed to its catalog on ``key`` (exact match: case and white space
    count). The catalog's ``attributes`` replace the feed's; feed rows keep their order of
    columns and their repeats.

    No broadcast hint: the planner broadcasts the catalog when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks at run time),
    and falls back to a sort-merge join when a catalog outgrows it.
    """
    cols = feed.columns
    dim = catalog.select(key, *attributes)
    joined = feed.drop(*[a for a in attributes if a in cols]).join(dim, key, "inner")
    return joined.select(*cols)


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
              together: Sequence[str] = ()) -> DataFrame:
    """One whole row per ``keys``: the first under ``order``.

    ``order`` should be a total order on the remaining columns so the survivor does not depend
    on file order or partitioning. Planned as a shuffle on the keys and a sort inside each
    partition; Spark's window group limit drops losing rows before the window is evaluated.

    That limit also sorts the rows before the shuffle, which spills once a task reads more rows than
    its memory holds. For feeds that large, name some of the keys in ``together``: rows are then
    shuffled by these alone and sorted only afterwards, and neighbouring rows that agree in them
    stay neighbours, so that they compress well. The shuffle has as many parts as Spark writes side by
    side, without a sort that would spill, or more if the session's shuffles have more. Adaptive
    execution joins small ones.
    """
    if together:
        parts = max(PARTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        df = df.hint("rebalance", parts, *together)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def highest(c: str) -> Column:
    """Descending, with null and NaN ranking lowest."""
    return nan_to_null(c).desc_nulls_last()


def lowest_text(c: str) -> Column:
    """Ascending in binary (code point) order, nulls last."""
    return F.col(c).asc_nulls_last()


# Deduplication order of landed price bars: highest volume, then highest close, open, high and
# low, then the latest landing; the remaining columns make the order total.
def raw_values(*columns: str) -> list[Column]:
    """Final tie-breakers on the raw values, where NaN and null differ (NaN sorts highest),
    so that rows that are not identical never tie."""
    return [F.col(c).desc_nulls_last() for c in columns]


def bar_preference() -> list[Column]:
    return [highest("volume"), highest("close"), highest("open"), highest("high"),
            highest("low"), F.col("fetched_at").desc_nulls_last(),
            lowest_text("date"), lowest_text("company"), lowest_text("sector"),
            *raw_values("volume", "close", "open", "high", "low")]

# Deduplication order of landed weather readings: the newest landing, then the greatest
# temperature, humidity and wind (nulls lowest), then the provider.
def reading_preference() -> list[Column]:
    return [F.col("fetched_at").desc_nulls_last(), highest("temperature_c"),
            highest("humidity_pct"), highest("wind_speed_kmh"), lowest_text("provider"),
            *raw_values("temperature_c", "humidity_pct", "wind_speed_kmh")]


def dedup_bars(bars: DataFrame) -> DataFrame:
    """One landed bar per (trade_date, ticker): the one with the highest volume."""
    return keep_best(bars, ["trade_date", "ticker"], bar_preference())


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One landed reading per (city, observed_at): the newest landing."""
    by_day = readings.withColumn("_day", F.to_date("observed_at"))
    return keep_best(by_day, ["city", "_day", "observed_at"], reading_preference(),
                     together=["city", "_day"]).drop("_day")


def typed_prices(bars: DataFrame, nan_prices_to_null: bool = True, keep: Sequence[str] = ()
                 ) -> DataFrame:
    """Landed bar columns renamed and cast to the staged types, and the columns ``keep`` as they
    are; no row is filtered.

    Volume becomes a 64-bit whole number (half to even, NaN as null). NaN prices become null
    unless ``nan_prices_to_null`` is false, which keeps prices exactly as landed.
    """
    def price(c: str) -> Column:
        return nan_to_null(c) if nan_prices_to_null else F.col(c).cast("double")

    return bars.select(
        F.col("trade_date").cast("date").alias("trade_date"),
        F.col("ticker").cast("string").alias("ticker"),
        F.col("company").cast("string").alias("company"),
        F.col("sector").cast("string").alias("sector"),
        price("open").alias("open_price"),
        price("high").alias("high_price"),
        price("low").alias("low_price"),
        price("close").alias("close_price"),
        whole_number("volume").alias("volume"),
        *keep,
    )


def raw_price_rows(bars: DataFrame) -> DataFrame:
    """The nine columns a daily price load lands: volume as a whole number, NaN as null."""
    return bars.select("trade_date", "ticker", "company", "sector", "open", "high", "low",
                       "close", whole_number("volume").alias("volume"))
