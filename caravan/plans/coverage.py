"""Coverage of a very large weather lake from one small stored summary per day, which answers any span
of days without its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from caravan import schemas
from caravan.functions.timefmt import date_label
from caravan.operators.lake import dataset_exists, overwrite_partitions
from caravan.plans.common import feeds
from caravan.session import work_dir
from caravan.sources.lake import lake_scan

# Sizes of the sketches: a relative error of 0.8 % for distinct counts, 0.5 % of the rows for ranks.
DISTINCT_SIZE, QUANTILE_SIZE = 14, 1024

SUMMARIES = schemas.struct_of(
    ("rows", schemas.L), ("last_landing", schemas.TS), ("city_hours", schemas.L),
    ("cities", BinaryType()), ("temperatures", BinaryType()), ("date", schemas.S))


def renew_summaries(readings: DataFrame, store: str) -> DataFrame:
    """Bring the stored summaries up to date with the lake's ``readings`` and return those renewed.

    A day whose number of readings or latest landing differs from its summary is summarised again;
    the others are only counted. Summaries are merged in the map tasks first, so no day's readings
    meet in one place.
    """
    spark = readings.sparkSession
    readings = readings.withColumn("date", date_label("observed_at"))
    state = ["date", "rows", "last_landing"]
    stale = readings.groupBy("date").agg(F.count("*").alias("rows"),
                                         F.max("fetched_at").alias("last_landing"))
    if dataset_exists(spark, store):
        stale = stale.exceptAll(lake_scan(spark, store, SUMMARIES).select(*state))
    stale = stale.checkpoint(eager=True)
    temperature = F.col("temperature_c").cast("double")
    fresh = readings.join(stale.select("date"), "date", "left_semi").groupBy("date").agg(
        F.count("*").alias("rows"), F.max("fetched_at").alias("last_landing"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("city", "observed_at"), DISTINCT_SIZE))
        .alias("city_hours"),
        F.hll_sketch_agg("city", DISTINCT_SIZE).alias("cities"),
        F.kll_sketch_agg_double(temperature, QUANTILE_SIZE).alias("temperatures"))
    overwrite_partitions(fresh.select(*SUMMARIES.fieldNames()), store)
    return stale.select("date")


def trailing_coverage(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per day with readings what the ``days`` days up to it hold: readings, distinct cities and
    city-hours, and the median temperature. A city seen on several days counts once."""
    day = F.col("date").cast("date")
    spans = summaries.withColumn("obs_date", F.explode(F.sequence(day, F.date_add(day, days - 1))))
    present = summaries.select(day.alias("obs_date"))
    total = spans.join(present, "obs_date", "left_semi").groupBy("obs_date").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities"),
        F.sum("city_hours").alias("city_hours"),
        F.kll_merge_agg_double("temperatures").alias("temperatures"))
    known = F.kll_sketch_get_n_double("temperatures") > 0
    return total.select("obs_date", "rows", "cities", "city_hours", F.when(
        known, F.kll_sketch_get_quantile_double("temperatures", F.lit(0.5)))
        .alias("median_temperature_c"))


def weather_coverage_trailing(spark: SparkSession, root: str, days: int = 30,
                              store: str | None = None) -> DataFrame:
    """Trailing coverage of the landed readings. ``store`` keeps the summaries from run to run, so
    that only days with new readings are summarised again."""
    (obs,) = feeds(spark, root, "weather_obs")
    store = store or f"{work_dir(spark, 'coverage')}/summaries"
    renew_summaries(obs, store)
    return trailing_coverage(lake_scan(spark, store, SUMMARIES), days)
