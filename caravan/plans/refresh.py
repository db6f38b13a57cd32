"""Keeping the published market summary up to date as bars land, by rewriting only the trading days
that they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caravan import schemas
from caravan.functions.timefmt import date_label
from caravan.operators import quality as Q
from caravan.operators.clean import bar_preference, keep_best, require_measure
from caravan.operators.lake import dataset_exists, overwrite_partitions
from caravan.operators.timeseries import sector_daily_summary
from caravan.plans import market
from caravan.plans.common import log_checks
from caravan.sources.lake import lake_scan

# The summary as it is stored, in a partition for each trading day.
STORED = schemas.struct_of(*[(f.name, f.dataType) for f in schemas.MARKET_SUMMARY.fields],
                           ("date", schemas.S))


def stored_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """The published summary; no rows before the first refresh. A trading day whose rows have all
    gone holds one row without a sector, which readers don't see."""
    if not dataset_exists(spark, summary_root):
        return spark.createDataFrame([], schemas.MARKET_SUMMARY)
    return lake_scan(spark, summary_root, STORED).where(F.col("sector").isNotNull()).drop("date")


def affected(bars: DataFrame, tickers: DataFrame, new_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trading days whose summary can change because ``new_bars`` joined ``bars`` (which hold
    them already), and the summary of these days.

    A bar counts on its own day and as the previous close of its ticker's next staged bar, however far
    ahead. Of the bars before the first new one, the last of each ticker is enough.
    """
    usable = require_measure(new_bars, "close").join(tickers.select("ticker"), "ticker", "left_semi")
    new = usable.select("ticker", "trade_date").distinct().withColumn("new", F.lit(True))
    first = new.agg(F.min("trade_date")).first()[0]
    since = F.col("trade_date") >= F.lit(first)
    last_before = keep_best(require_measure(bars.where(~since), "close"), ["ticker"],
                            [F.col("trade_date").desc(), *bar_preference()])
    staged = market.stage_prices(bars.where(since).unionByName(last_before), tickers)
    in_order = Window.partitionBy("ticker").orderBy("trade_date")
    days = (staged.join(new, ["ticker", "trade_date"], "left")
            .withColumn("after_new", F.lag("new").over(in_order))
            .where(F.col("new") | F.col("after_new")).select("trade_date").distinct())
    changes = market.price_changes(staged).join(days, "trade_date", "left_semi")
    return days, sector_daily_summary(changes)


def refresh_summary(bars: DataFrame, tickers: DataFrame, new_bars: DataFrame, summary_root: str,
                    strict: bool = True) -> DataFrame:
    """Bring the summary stored at ``summary_root`` up to date with ``new_bars``, which ``bars`` hold
    already. Returns ``(trade_date, sector)`` of the rows that are new or differ from before.

    The days' new rows are checked before they replace the old ones; if a check fails, the refresh
    fails and readers keep what they have (without ``strict`` the failure is only logged). Without new bars nothing is written, and the same bars
    again give the same summary.
    """
    spark = bars.sparkSession
    days, rows = affected(bars, tickers, new_bars)
    rows = rows.checkpoint(eager=True)
    report = log_checks(Q.run_checks(rows, "market_summary", market.summary_checks()))
    failed = [check for check in report if not check.passed]
    if strict and failed:
        raise RuntimeError(f"market summary refresh: {failed}")
    days = days.checkpoint(eager=True)
    stored = stored_summary(spark, summary_root).join(days, "trade_date", "left_semi")
    changed = rows.exceptAll(stored).select("trade_date", "sector").checkpoint(eager=True)
    gone = (stored.select("trade_date").distinct().join(rows, "trade_date", "left_anti")
            .select(*[F.col(f.name) if f.name == "trade_date" else F.lit(None).cast(f.dataType)
                      .alias(f.name) for f in schemas.MARKET_SUMMARY.fields]))
    written = rows.unionByName(gone.checkpoint(eager=True)).withColumn("date", date_label("trade_date"))
    overwrite_partitions(written.select(*STORED.fieldNames()), summary_root)
    return changed
