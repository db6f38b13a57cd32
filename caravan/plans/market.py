"""The market branch: landed daily bars -> staged prices -> daily sector summary.

Deduplication shuffles on (trade_date, ticker) after Spark's window group limit has already
dropped repeated bars inside each map task, so even a bar landed many times costs one row per
task. The previous-close window then shuffles the deduplicated rows by ticker, where a ticker
holds at most one row per trading day. The summary's aggregate shuffles only partial
aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caravan import schemas
from caravan.functions.display import direction, signed_percent
from caravan.functions.numeric import millions, percent_change
from caravan.operators import quality as Q
from caravan.operators.clean import (
    bar_preference, catalog_enrich, dedup_bars, keep_best, require_measure, typed_prices,
)
from caravan.operators.serving import (
    checked_limit, first_n_with_position, latest_only, trailing_window, with_position,
)
from caravan.operators.timeseries import (
    newest_per_key, period_change, sector_daily_summary, top_movers,
)
from caravan.plans.common import as_local, feeds, log_checks, published_table, write_table
from caravan.session import work_dir

def summary_order() -> list:
    """Published order of the summary: newest day first, then sector in binary order."""
    return [F.col("trade_date").desc_nulls_last(), F.col("sector").asc_nulls_last()]


# ---- builders -------------------------------------------------------------------------------

def stage_prices(bars: DataFrame, tickers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged prices: catalog tickers only (company and sector from the catalog), closes
    present, one bar per (trade_date, ticker) with the highest volume, staged types.
    Prices are kept as landed; bars with a close of zero or less stay and the checks report
    them. Of the chosen bars, the landed columns ``keep`` stay too."""
    enriched = catalog_enrich(bars, tickers, "ticker", ["company", "sector"])
    kept = require_measure(enriched, "close")
    return typed_prices(keep_best(kept, ["trade_date", "ticker"], bar_preference()),
                        nan_prices_to_null=False, keep=keep)


def price_checks(as_of: dt.datetime) -> list[Q.Check]:
    """The nine checks of the staged price table."""
    return [
        Q.not_null("trade_date"), Q.not_null("ticker"), Q.not_null("close_price"),
        Q.not_null("sector"),
        Q.between("close_price", min_value=0, strict=True),
        Q.between("volume", min_value=0),
        Q.row_count(1),
        Q.recent_data("trade_date", as_of, dt.timedelta(days=7), by_date=True),
        Q.violating_rows("close_price", F.col("close_price") <= 0),
    ]


def summary_checks() -> list[Q.Check]:
    """The three checks of the market summary."""
    return [Q.not_null("trade_date"), Q.not_null("sector"), Q.not_null("total_volume")]


def price_changes(staged: DataFrame) -> DataFrame:
    """Staged rows with their previous available close and unrounded change."""
    return period_change(staged, "ticker", "trade_date", "close_price")


def build_market_summary(staged: DataFrame) -> DataFrame:
    """Per trading day and sector: tickers, volume, mean move, top gainer and loser."""
    return sector_daily_summary(price_changes(staged))


def staged_from(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """The staged prices: those published below the folder ``published``, or built from the feeds."""
    if published:
        return published_table(spark, published, "stg_prices")
    bars, tickers = feeds(spark, root, "price_bars", "tickers")
    return stage_prices(bars, tickers)


def summary_from(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """The market summary: the published one, or built from the feeds."""
    if published:
        return published_table(spark, published, "market_summary")
    return build_market_summary(staged_from(spark, root))


# ---- jobs -----------------------------------------------------------------------------------

def run_price_staging(spark: SparkSession, root: str, out: str,
                      as_of: dt.datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build, write and check the staged price table. Returns (table, check report)."""
    table = write_table(staged_from(spark, root), out)
    report = Q.run_checks(table, "stg_prices", price_checks(as_local(as_of)))
    return table, report


def run_market_summary(spark: SparkSession, staged: DataFrame, out: str
                       ) -> tuple[DataFrame, DataFrame]:
    """Build, write and check the market summary mart from a staged price table."""
    table = write_table(build_market_summary(staged), out)
    return table, Q.run_checks(table, "market_summary", summary_checks())


# ---- queries (spark, root) ------------------------------------------------------------------

def price_staging_build(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Staged daily prices, written to the job's folder with their nine checks run."""
    table, report = run_price_staging(spark, root, work_dir(spark, "stg_prices"), as_of)
    log_checks(report)
    return table


def market_summary_build(spark: SparkSession, root: str) -> DataFrame:
    """The market summary mart, written to the job's folder with its three checks run."""
    table, report = run_market_summary(spark, staged_from(spark, root),
                                       work_dir(spark, "market_summary"))
    log_checks(report)
    return table


def price_bars_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One whole landed bar per (trade_date, ticker): the highest volume wins."""
    (bars,) = feeds(spark, root, "price_bars")
    return dedup_bars(bars).select(*schemas.PRICE_BARS.fieldNames())


def require_measure_query(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars with a usable close (null and NaN count as missing)."""
    (bars,) = feeds(spark, root, "price_bars")
    return require_measure(bars, "close")


def typed_projection(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars renamed and cast to the staged types, no row filtered."""
    (bars,) = feeds(spark, root, "price_bars")
    return typed_prices(bars)


def catalog_enrich_query(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars of catalog tickers with the catalog's company and sector."""
    bars, tickers = feeds(spark, root, "price_bars", "tickers")
    return catalog_enrich(bars, tickers, "ticker", ["company", "sector"])


def period_change_query(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-previous-available-day change of each ticker's staged close."""
    return price_changes(staged_from(spark, root)).select(
        "trade_date", "ticker", "sector", "close_price", "prev_trade_date", "prev_close",
        "change_pct")


def top_movers_query(spark: SparkSession, root: str) -> DataFrame:
    """Top gainer and loser per trading day and sector, on unrounded changes."""
    return top_movers(price_changes(staged_from(spark, root)))


def market_summary_window(spark: SparkSession, root: str, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """Summary rows of a date window; previous closes still come from the full history.

    The date filter is applied after the change computation, so the first day of the window
    compares with the last close before it. Each date given is a bound of its own; without
    either, the last 30 days of the data.
    """
    summary = summary_from(spark, root)
    if start is None and end is None:
        latest = summary.agg(F.max("trade_date")).scalar()
        return summary.where(F.col("trade_date") >= F.date_sub(latest, 29))
    if start is not None:
        summary = summary.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        summary = summary.where(F.col("trade_date") <= F.lit(end).cast("date"))
    return summary


def market_summary_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The whole summary with its published position: newest day first, sectors A-Z."""
    return with_position(summary_from(spark, root), "trade_date", summary_order())


def latest_summary(spark: SparkSession, root: str, limit: int = 50,
                   published: str | None = None) -> DataFrame:
    """The newest summary rows, newest day first, at most min(limit, 500)."""
    n = checked_limit(limit, 500)
    return first_n_with_position(summary_from(spark, root, published), summary_order(), n)


def market_trailing_extract(spark: SparkSession, root: str, days: int = 14,
                            published: str | None = None) -> DataFrame:
    """Summary rows within ``days`` days of the mart's latest day, in published order."""
    return with_position(trailing_window(summary_from(spark, root, published), "trade_date", days),
                         "trade_date", summary_order())


def latest_session_sector_volume(spark: SparkSession, root: str, published: str | None = None
                                 ) -> DataFrame:
    """Total volume by sector on the latest session, also in millions at 1 decimal."""
    latest = latest_only(summary_from(spark, root, published), "trade_date")
    return latest.select("trade_date", "sector", "total_volume",
                         millions("total_volume", 1).alias("volume_millions"))


def latest_session_movers(spark: SparkSession, root: str, published: str | None = None
                          ) -> DataFrame:
    """Top gainer and loser per sector on the latest session with display text."""
    latest = latest_only(summary_from(spark, root, published), "trade_date")
    return latest.select(
        "trade_date", "sector", "top_gainer", "top_gainer_change_pct",
        signed_percent("top_gainer_change_pct").alias("gainer_display"),
        direction("top_gainer_change_pct").alias("gainer_direction"),
        "top_loser", "top_loser_change_pct",
        signed_percent("top_loser_change_pct").alias("loser_display"),
        direction("top_loser_change_pct").alias("loser_direction"))


def ticker_history(spark: SparkSession, root: str, ticker: str | None = None,
                   limit: int = 30, published: str | None = None) -> DataFrame:
    """The newest staged rows of one ticker (argument upper-cased), at most min(limit, 365).

    Without a ticker, the first catalog ticker in binary order, given in lower case.
    """
    n = checked_limit(limit, 365)
    staged = staged_from(spark, root, published)
    if ticker is None:
        (tickers,) = feeds(spark, root, "tickers")
        ticker = tickers.agg(F.min("ticker")).first()[0].lower()
    one = staged.where(F.col("ticker") == F.upper(F.lit(ticker)))
    return first_n_with_position(one, [F.col("trade_date").desc()], n)


def ticker_history_batch(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The newest ``n`` staged rows of every ticker, ranked 1..n."""
    if not 0 <= n <= 365:
        raise ValueError("n must be between 0 and 365")
    ranked = newest_per_key(staged_from(spark, root), "ticker", "trade_date", n)
    return ranked.select("ticker", F.col("rank").cast("int").alias("rank"), "trade_date",
                         "company", "sector", "open_price", "high_price", "low_price",
                         "close_price", "volume")


def check_violating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged price rows whose close is zero or negative; none means the check passes."""
    return staged_from(spark, root).where(F.col("close_price") <= 0)


def price_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per staged ticker: first and last trading day, days with a bar, and the market's
    trading days in between that have no bar (halts and missing deliveries).

    The market calendar is the set of days any catalog ticker traded. Each calendar day gets
    its 1-based index (distributed positions), so a ticker's span in trading days is the
    difference of two indexes found by equi-joins: no ticker is paired with every day.
    """
    staged = staged_from(spark, root)
    days = with_position(staged.select("trade_date").distinct(), "trade_date",
                         [F.col("trade_date").asc()], "day_index")
    spans = staged.groupBy("ticker").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_traded"))
    first = days.select(F.col("trade_date").alias("first_day"),
                        F.col("day_index").alias("first_index"))
    last = days.select(F.col("trade_date").alias("last_day"),
                       F.col("day_index").alias("last_index"))
    joined = spans.join(first, "first_day").join(last, "last_day")
    return joined.select(
        "ticker", "first_day", "last_day", F.col("days_traded").cast("long"),
        (F.col("last_index") - F.col("first_index") + 1 - F.col("days_traded")).cast("long")
        .alias("missing_days"))


def sector_volume_history(spark: SparkSession, root: str) -> DataFrame:
    """Total traded volume and tickers per sector and trading day over the whole staged
    history, every staged bar counted (unlike the summary, which counts only bars with a
    previous close). Partial aggregation before the shuffle on (trade_date, sector)."""
    return staged_from(spark, root).groupBy("trade_date", "sector").agg(
        F.sum("volume").cast("long").alias("total_volume"),
        F.count(F.lit(1)).alias("tickers"))


def ticker_performance(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """How every ticker's close has done over one, three and twelve months up to the market's latest
    day, with its range and deepest fall within the twelve months.

    A change counts from the last close on or before the start of its span; it is null without one,
    or without a close since. Window and aggregate share one shuffle by ticker, where a ticker has at
    most one row per trading day.
    """
    staged = staged_from(spark, root, published).where(F.col("close_price") > 0)
    latest = staged.agg(F.max("trade_date")).scalar()
    day, close = F.col("trade_date"), F.col("close_price")
    year = day > F.add_months(latest, -12)
    highest_so_far = F.max(F.when(year, close)).over(Window.partitionBy("ticker").orderBy("trade_date"))
    newest = F.max(F.struct(day, close, "company", "sector"))
    spans = {f"_{n}m": F.add_months(latest, -n) for n in (1, 3, 12)}
    found = staged.withColumn("_fall", F.when(year, percent_change("close_price", highest_so_far))).groupBy(
        "ticker").agg(
        newest.alias("_last"), F.max(F.when(year, close)).alias("high_12m"),
        F.min(F.when(year, close)).alias("low_12m"), F.min("_fall").alias("max_fall_12m_pct"),
        *[F.when(F.max(day) > start, F.max(F.when(day <= start, F.struct(day, close)))["close_price"])
          .alias(name) for name, start in spans.items()])
    return found.select(
        "ticker", "_last.company", "_last.sector", F.col("_last.trade_date").alias("last_date"),
        F.col("_last.close_price").alias("last_close"),
        *[percent_change("_last.close_price", name).alias(f"change{name}_pct") for name in spans],
        "high_12m", "low_12m", "max_fall_12m_pct")
