"""Dashboard serving: translated movers, the three JSON extracts with their manifest, and
the scheduled whole run."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan.operators.lake import current_version, write_json_array, write_text_file
from caravan.operators.serving import attach_label, trailing_window, with_position
from caravan.plans import gates, indicators, market, weather
from caravan.plans.common import feeds, published_table
from caravan.session import work_dir

EXTRACT_FILES = ("market_summary.json", "weather_daily.json", "econ.json")


def label_lookup(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Sector and company names of the latest movers in a display language; a name without
    a label stays as it is."""
    (labels,) = feeds(spark, root, "display_labels")
    movers = market.latest_session_movers(spark, root)
    out = attach_label(movers, labels, "sector", lang, "sector", "sector_label")
    out = attach_label(out, labels, "company", lang, "top_gainer", "gainer_label")
    out = attach_label(out, labels, "company", lang, "top_loser", "loser_label")
    return out.select("sector", "sector_label", "top_gainer", "gainer_label", "top_loser",
                      "loser_label")


def extracts_of(summary: DataFrame, daily: DataFrame, stg_indicators: DataFrame
                ) -> dict[str, DataFrame]:
    """The three dashboard extracts of built tables, by file name, each with its position:
    the market summary's last 15 days (newest first), the daily weather's last 8 days and the
    indicator values since 2000."""
    return {
        "market_summary.json": with_position(trailing_window(summary, "trade_date", 14),
                                             "trade_date", market.summary_order()),
        "weather_daily.json": with_position(trailing_window(daily, "obs_date", 7),
                                            "obs_date", weather.daily_order()),
        "econ.json": with_position(stg_indicators.where(F.col("year") >= 2000), "indicator_code",
                                   [F.col("indicator_code").asc_nulls_last(),
                                    F.col("year").asc_nulls_last()]),
    }


def extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three dashboard extracts built from the landed feeds."""
    return extracts_of(market.summary_from(spark, root), weather.daily_from(spark, root),
                       indicators.staged_from(spark, root))


def json_elements(df: DataFrame, file: str) -> DataFrame:
    """``(file, position, element)``: each row as a JSON object of its columns but ``position``, in
    column order, nulls written as null, dates as YYYY-MM-DD, non-ASCII text unescaped."""
    obj = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "position"]),
                    {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return df.select(F.lit(file).alias("file"), F.col("position").cast("long"),
                     obj.alias("element"))


def manifest(counts: DataFrame, as_of: dt.datetime, source: str) -> DataFrame:
    """One row: update time, elements per extract file, and a source label."""
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("file", "n"))).alias(
        "row_counts")).select(
        F.lit(as_of).cast("timestamp").alias("updated_at"), "row_counts",
        F.lit(source).alias("source"))


def write_extracts(spark: SparkSession, parts: dict[str, DataFrame], out: str,
                   as_of: dt.datetime | None = None, source: str = "caravan"
                   ) -> tuple[DataFrame, DataFrame]:
    """Write each extract as a JSON array file and ``meta.json``; returns (elements,
    manifest)."""
    as_of = as_of or dt.datetime.now(dt.UTC)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.UTC)
    elements = reduce(DataFrame.unionByName,
                      [json_elements(df, f) for f, df in parts.items()])
    elements = elements.checkpoint(eager=True)
    for f in parts:
        write_json_array(elements.where(F.col("file") == f), f"{out}/{f}")
    counts = elements.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    files = spark.createDataFrame([(f,) for f in parts], "file string")
    counts = files.join(counts, "file", "left").select(
        "file", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    meta = manifest(counts, as_of, source)
    stated = meta.select(F.to_json(F.struct(
        F.date_format(F.col("updated_at"), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("updated_at"),
        "row_counts", "source")).alias("value")).coalesce(1)
    write_text_file(stated, f"{out}/meta.json")
    return elements, meta


def export_all(spark: SparkSession, root: str, out: str, as_of: dt.datetime | None = None,
               source: str = "caravan") -> tuple[DataFrame, DataFrame]:
    """Export the three extracts built from the landed feeds."""
    return write_extracts(spark, extracts(spark, root), out, as_of, source)


def published_extracts(spark: SparkSession, published: str) -> dict[str, DataFrame]:
    """The extracts of the tables that have a published version below the folder ``published``; the
    others are left out, so that their files from earlier runs stay."""
    tables = {"market_summary.json": "market_summary", "weather_daily.json": "weather_daily",
              "econ.json": "stg_indicators"}
    parts = extracts_of(*[published_table(spark, published, name) for name in tables.values()])
    return {file: df for file, df in parts.items()
            if current_version(spark, f"{published}/{tables[file]}")}


def json_extract_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the three extracts and the manifest; return one row per array element."""
    elements, _ = export_all(spark, root, work_dir(spark, "exports"))
    return elements


def export_manifest(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None,
                    source: str = "caravan") -> DataFrame:
    """The manifest row of an export: ``as_of`` (UTC instant), counts per file, source."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    _, meta = export_all(spark, root, work_dir(spark, "exports"), as_of, source)
    return meta


def nightly_build(spark: SparkSession, root: str, as_of=None, home: str | None = None
                  ) -> DataFrame:
    """The scheduled whole run: land the three feeds into the raw lake, build staging from the
    lake and marts from staging behind the gates, then export the extracts and the manifest from the published
    (last good) tables. ``home`` keeps the lake, the published tables and the extracts from run
    to run; without it the run has a folder of its own. Returns the publish status of the five
    tables."""
    from caravan.plans import loads
    work = home or work_dir(spark, "nightly")
    # The three feeds load independently, as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        landed = [
            pool.submit(loads.price_range_backfill, spark, root, lake=f"{work}/raw/prices"),
            pool.submit(weather.refresh_lake, spark, root, f"{work}/raw"),
            pool.submit(indicators.load_snapshot, spark, root, f"{work}/raw/econ_indicators"),
        ]
        _, obs, indicator_values = [f.result() for f in landed]
    (tickers,) = feeds(spark, root, "tickers")
    status, _ = gates.gated_build(spark, root, f"{work}/published", as_of, staging={
        "stg_prices": lambda: market.stage_prices(
            loads.landed_bars(spark, f"{work}/raw/prices"), tickers),
        "stg_weather": lambda: weather.stage_weather(obs),
        "stg_indicators": lambda: indicator_values,
    })
    status = status.checkpoint(eager=True)
    parts = published_extracts(spark, f"{work}/published")
    if parts:
        write_extracts(spark, parts, f"{work}/exports")
    return status
