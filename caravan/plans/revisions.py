"""What changed after it was first reported: market figures restated by late bars, indicator
values revised between weekly runs, and the sector indexes chained over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caravan.functions.numeric import nan_to_null, percent_change
from caravan.functions.timefmt import instant_to_local
from caravan.operators.clean import keep_best, require_measure
from caravan.operators.timeseries import sector_daily_summary
from caravan.plans import indicators, market
from caravan.plans.common import feeds

PUBLISHED_HOUR = 16  # local time of the daily market build
COMPARED = ("tickers", "total_volume", "avg_change_pct", "top_gainer", "top_loser")


def first_summary(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """The market summary of each day as that afternoon's build gave it, from the bars landed by
    then.

    A bar can be a ticker's previous close from the day after its own on, or from the first build
    after it landed. A running maximum over these days finds, for each day, the latest close
    known by then, so no day's build is repeated.
    """
    built_by = F.to_date(instant_to_local("fetched_at") + F.make_dt_interval(
        hours=F.lit(24 - PUBLISHED_HOUR)))
    bars = require_measure(bars, "close").withColumn("_built", built_by)
    first = market.stage_prices(bars.where(F.col("_built") <= F.col("trade_date")), tickers)
    close = F.struct("trade_date", nan_to_null("volume").alias("volume"), "close")
    known = (bars.groupBy("ticker", F.greatest("_built", F.date_add("trade_date", 1)).alias("day"))
             .agg(F.max(close).alias("previous")))
    rows = first.select("ticker", F.col("trade_date").alias("day"), F.struct("*").alias("bar"))
    so_far = Window.partitionBy("ticker").orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    changes = (rows.unionByName(known, allowMissingColumns=True)
               .withColumn("prev_close", F.max("previous").over(so_far)["close"])
               .where(F.col("bar").isNotNull() & (F.col("prev_close") > 0))
               .select("bar.*", "prev_close")
               .withColumn("change_pct", percent_change("close_price", "prev_close")))
    return sector_daily_summary(changes)


def market_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Sector days whose first published summary differs from today's, with both figures."""
    bars, tickers = feeds(spark, root, "price_bars", "tickers")
    first = first_summary(bars, tickers).select(
        "trade_date", "sector", *[F.col(c).alias(f"first_{c}") for c in COMPARED])
    both = first.join(market.summary_from(spark, root), ["trade_date", "sector"], "full")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"first_{c}").eqNullSafe(F.col(c))
    return both.where(~same).select(
        "trade_date", "sector", *[name for c in COMPARED for name in (f"first_{c}", c)])


def indicator_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What each weekly indicator run added, revised or removed against the complete run before
    it. A run with a failed fetch, or without a row, is passed over."""
    payloads, catalog = feeds(spark, root, "indicator_payloads", "indicators")
    complete = indicators.run_outcomes(payloads).where("complete").select("run_id")
    records = indicators.records_of_runs(payloads.join(complete, "run_id", "left_semi"))
    rows = keep_best(records.join(catalog.select("indicator_code"), "indicator_code"),
                     ["run_id", "indicator_code", "year"], [F.col("value").desc()])
    order = Window.orderBy("run_id")  # one row per weekly run
    runs = (rows.select("run_id").distinct()
            .withColumn("previous_run_id", F.lag("run_id").over(order))
            .where(F.col("previous_run_id").isNotNull()))
    key = ["run_id", "indicator_code", F.col("year").cast("int").alias("year")]
    new = rows.select(*key, F.col("value").cast("double").alias("new_value"))
    old = (rows.withColumnRenamed("run_id", "previous_run_id").join(runs, "previous_run_id")
           .select(*key, F.col("value").cast("double").alias("old_value")))
    change = (F.when(F.col("old_value").isNull(), "added")
              .when(F.col("new_value").isNull(), "removed").otherwise("revised"))
    return (new.join(old, ["run_id", "indicator_code", "year"], "full").join(runs, "run_id")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("run_id", "indicator_code", "year", "previous_run_id",
                    change.alias("change"), "old_value", "new_value"))


def sector_index_history(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's mean daily moves chained into an index that starts from 100.

    Moves are summed as decimals, so a mean doesn't depend on the order of rows. A sector's window
    holds one row per trading day.
    """
    staged = market.staged_from(spark, root).where(F.col("close_price") > 0)
    before = F.lag("close_price").over(Window.partitionBy("ticker").orderBy("trade_date"))
    moves = (staged.select("trade_date", "sector", (F.col("close_price") / before - 1).alias("move"))
             .where(F.col("move").isNotNull()))
    daily = moves.groupBy("trade_date", "sector").agg(
        F.count("*").alias("tickers"), F.sum(F.col("move").cast("decimal(38,20)")).alias("total"))
    growth = F.log1p(F.col("total").cast("double") / F.col("tickers"))
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("trade_date", "sector", "tickers",
                        (100 * F.exp(F.sum(growth).over(so_far))).alias("index_level"))
