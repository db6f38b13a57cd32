"""Streaming weather jobs: hourly readings -> staged weather (+ daily roll-up), and stored
poll responses -> the raw weather lake with per-batch failover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caravan import schemas
from caravan.functions.timefmt import date_label, instant_to_local
from caravan.operators import payloads as P
from caravan.operators.clean import keep_best, reading_preference
from caravan.operators.lake import merge_partitions, overwrite_partitions
from caravan.operators.timeseries import daily_rollup
from caravan.plans.weather import LAKE_READINGS
from caravan.session import work_dir
from caravan.sources.lake import lake_scan, read_partitions, stream_feed
from caravan.sources.tables import read_feed

# Readings older than this, relative to their landing time, are outside the lookback.
LOOKBACK_HOURS = 72

# Staged hourly rows as the stream keeps them: the reading plus what decides the winner.
STREAM_STAGED = schemas.struct_of(
    *[(f.name, f.dataType) for f in schemas.HOURLY_READINGS.fields],
    ("provider", schemas.S), ("fetched_at", schemas.TS), ("date", schemas.S))

DAILY_LAKE = schemas.struct_of(*[(f.name, f.dataType) for f in schemas.WEATHER_DAILY.fields],
                             ("date", schemas.S))

# The hours each city reported on a day, in order.
CITY_HOURS = schemas.struct_of(("city", schemas.S), ("hours", ArrayType(schemas.NTZ)),
                               ("date", schemas.S))

READING_COLUMNS = schemas.HOURLY_READINGS.fieldNames()


def within_lookback(readings: DataFrame, hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Readings with a temperature, observed no more than ``hours`` before their landing
    (both as local wall time)."""
    landed = instant_to_local("fetched_at")
    return readings.where(
        F.col("temperature_c").isNotNull()
        & (F.col("observed_at") >= landed - F.make_dt_interval(hours=F.lit(hours))))


def upsert_hourly(batch: DataFrame, staged_root: str, daily_root: str | None = None,
                  hours_root: str | None = None) -> None:
    """Merge one micro-batch into the staged hourly table (newest landing wins per city and
    hour) and, if given, rebuild the daily roll-up and the reported hours of the dates it touched."""
    rows = within_lookback(batch).withColumn("date", date_label("observed_at"))
    merged = merge_partitions(rows, staged_root, STREAM_STAGED, ["city", "observed_at"],
                              reading_preference())
    if daily_root is not None:
        daily = daily_rollup(merged).withColumn("date", date_label("obs_date"))
        overwrite_partitions(daily.select(*DAILY_LAKE.fieldNames()), daily_root)
    if hours_root is not None:
        hours = merged.groupBy("city", "date").agg(F.sort_array(F.collect_list("observed_at"))
                                                   .alias("hours"))
        overwrite_partitions(hours.select(*CITY_HOURS.fieldNames()), hours_root)


def _run(stream: DataFrame, process, checkpoint: str, every: str | None = None) -> None:
    """Run a foreachBatch stream: by default process everything available and stop (a
    scheduled run); with ``every`` (such as "1 hour") keep running on that interval."""
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    if every:
        writer = writer.trigger(processingTime=every)
    else:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def run_weather_ingest(spark: SparkSession, source_root: str, staged_root: str,
                       checkpoint: str, daily_root: str | None = None,
                       max_files_per_trigger: int | None = None,
                       every: str | None = None, hours_root: str | None = None) -> None:
    """Process every landed weather file not yet seen, then stop; or, with ``every``, keep
    processing new files on that interval. Restartable from the checkpoint."""
    stream = stream_feed(spark, source_root, "weather_obs", max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        upsert_hourly(batch, staged_root, daily_root, hours_root)

    _run(stream, process, checkpoint, every)


def read_staged(spark: SparkSession, staged_root: str) -> DataFrame:
    return lake_scan(spark, staged_root, STREAM_STAGED).select(*READING_COLUMNS)


def read_daily(spark: SparkSession, daily_root: str) -> DataFrame:
    return lake_scan(spark, daily_root, DAILY_LAKE).drop("date")


def weather_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings as a stream, one reading per city and hour, newest landing winning."""
    work = work_dir(spark, "stream_ingest")
    run_weather_ingest(spark, root, f"{work}/stg_weather", f"{work}/_checkpoint")
    return read_staged(spark, f"{work}/stg_weather")


def weather_stream_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily roll-up kept current as hourly readings stream in."""
    work = work_dir(spark, "stream_daily")
    run_weather_ingest(spark, root, f"{work}/stg_weather", f"{work}/_checkpoint",
                       daily_root=f"{work}/weather_daily")
    return read_daily(spark, f"{work}/weather_daily")


def outages(reported: DataFrame, hours: int = 6) -> DataFrame:
    """The silences of more than ``hours`` hours of every city, from the hours reported by day:
    between two readings, or since the last one up to the latest reading of any city (an outage that
    lasts has no ``next_reading``).

    A city has one row a day here, so its whole history is a short window; a late reading changes
    its day's row, and with it the outages found next.
    """
    latest = reported.agg(F.max(F.element_at("hours", -1))).scalar()
    following = F.lead(F.get("hours", F.lit(0))).over(Window.partitionBy("city").orderBy("date"))
    times = reported.select("city", "hours", following.alias("following"), latest.alias("latest"))
    silences = F.zip_with(
        "hours", F.concat(F.slice("hours", F.lit(2), F.size("hours")), F.array("following")),
        lambda last, after: F.struct(last.alias("last_reading"), after.alias("next_reading")))
    until = F.coalesce("next_reading", "latest")
    return (times.select("city", "latest", F.inline(silences))
            .where(until > F.col("last_reading") + F.make_dt_interval(hours=F.lit(hours)))
            .select("city", "last_reading", "next_reading",
                    F.timestamp_diff("HOUR", F.col("last_reading"), until).alias("silent_hours")))


def weather_station_outages(spark: SparkSession, root: str, hours: int = 6,
                            home: str | None = None) -> DataFrame:
    """Cities that fell silent for more than ``hours`` hours, kept current as readings stream in.
    ``home`` keeps the stream's tables and progress from run to run."""
    home = home or work_dir(spark, "station_outages")
    run_weather_ingest(spark, root, f"{home}/stg_weather", f"{home}/_checkpoint",
                       hours_root=f"{home}/city_hours")
    return outages(lake_scan(spark, f"{home}/city_hours", CITY_HOURS), hours)


# ---- poll responses -> raw lake -------------------------------------------------------------

STORED_PAYLOADS = schemas.struct_of(
    *[(f.name, f.dataType) for f in schemas.WEATHER_PAYLOADS.fields if f.name != "batch_id"],
    ("batch_id", schemas.L))


def upsert_payloads(batch: DataFrame, cities: DataFrame, store_root: str,
                    readings_root: str, lake_root: str) -> None:
    """Apply one micro-batch of stored responses.

    1. Keep the responses, one per payload_id, partitioned by poll batch.
    2. Recompute the readings of every poll batch the micro-batch touched from all of its
       responses seen so far (failover decided on the whole batch).
    3. Replace those batches' readings in the per-date readings store, of which only the dates that
       their responses speak of are read.
    4. Rebuild the lake rows of the touched dates: the reading of the batch fetched last.

    A date whose every reading was withdrawn (its batch failed over once more responses
    arrived) gets a single marker row with a null city, because replacing a partition needs
    at least one row; readers skip marker rows.
    """
    spark = batch.sparkSession
    payloads = batch.select(*STORED_PAYLOADS.fieldNames())
    merged = merge_partitions(payloads, store_root, STORED_PAYLOADS, ["payload_id"],
                              [F.col("fetched_at").desc()], partition_column="batch_id")
    touched = merged.select("batch_id").distinct()
    parsed = P.parsed_payloads(merged.select(*schemas.WEATHER_PAYLOADS.fieldNames())).persist()
    new = P.batch_readings(merged, cities, parsed)
    new = new.withColumn("date", date_label("observed_at")).select(*LAKE_READINGS.fieldNames())
    labels = [r[0] for r in P.reading_dates(parsed).collect()]
    stored = live_rows(read_partitions(spark, readings_root, LAKE_READINGS, labels))
    rows = stored.join(touched, "batch_id", "left_anti").unionByName(new)
    emptied = stored.select("date").distinct().join(rows.select("date"), "date", "left_anti")
    markers = emptied.select(*[F.col("date") if f.name == "date"
                               else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in LAKE_READINGS.fields])
    rows = rows.unionByName(markers).checkpoint(eager=True)
    parsed.unpersist()
    overwrite_partitions(rows, readings_root)
    final = keep_best(live_rows(rows), ["city", "observed_at"],
                      [F.col("batch_fetched_at").desc(), F.col("batch_id").desc()])
    overwrite_partitions(final.unionByName(rows.where(F.col("city").isNull())), lake_root)


def live_rows(lake: DataFrame) -> DataFrame:
    """Lake rows without the markers of emptied dates."""
    return lake.where(F.col("city").isNotNull())


def read_weather_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """The raw weather lake written by the payload stream: one reading per city and hour
    with its provider and batch."""
    return live_rows(lake_scan(spark, lake_root, LAKE_READINGS)).select(
        *READING_COLUMNS, "provider", "batch_id")


def run_payload_stream(spark: SparkSession, source_root: str, work: str,
                       cities: DataFrame, max_files_per_trigger: int | None = None,
                       every: str | None = None) -> str:
    """Process every stored response file not yet seen into the raw weather lake (or keep
    doing so on the ``every`` interval)."""
    stream = stream_feed(spark, source_root, "weather_payloads", max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        upsert_payloads(batch, cities, f"{work}/payloads", f"{work}/readings",
                        f"{work}/weather")

    _run(stream, process, f"{work}/_checkpoint", every)
    return f"{work}/weather"


def weather_payload_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stored weather responses as a stream into the raw lake: per (city, observed_at) the
    reading of the batch fetched last, after failover, cutoff and null rules."""
    work = work_dir(spark, "payload_stream")
    lake = run_payload_stream(spark, root, work, read_feed(spark, root, "cities"))
    return read_weather_lake(spark, lake)
