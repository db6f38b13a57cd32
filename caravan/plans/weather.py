"""The weather branch: landed hourly readings -> staged weather -> daily roll-up, and the
payload side: stored responses -> readings per poll batch -> the raw weather lake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan import schemas
from caravan.functions.timefmt import date_label, instant_to_local
from caravan.operators import payloads as P
from caravan.operators import quality as Q
from caravan.operators.clean import dedup_readings, keep_best
from caravan.operators.lake import (
    merge_partitions, overwrite_partitions, read_snapshot, replace_snapshot, save_named_table,
)
from caravan.operators.serving import (
    attach_label, checked_limit, dense_grid, first_n_with_position, trailing_window,
    with_position,
)
from caravan.operators.timeseries import daily_rollup, newest_per_key
from caravan.plans.common import (
    as_local, feeds, log_checks, published_table, report_load, write_table,
)
from caravan.session import work_dir
from caravan.sources.lake import lake_scan

READING_COLUMNS = schemas.HOURLY_READINGS.fieldNames()

# What a reading measures, with the range that counts as plausible.
MEASURES = {"temperature_c": (-15, 60), "humidity_pct": (0, 100), "wind_speed_kmh": (None, None)}

# The raw weather lake written from poll batches: readings with their provider and batch.
LAKE_READINGS = schemas.struct_of(
    ("observed_at", schemas.NTZ), ("city", schemas.S), ("temperature_c", schemas.D),
    ("humidity_pct", schemas.D), ("wind_speed_kmh", schemas.D), ("provider", schemas.S),
    ("batch_id", schemas.L), ("batch_fetched_at", schemas.TS), ("date", schemas.S),
)


# ---- builders -------------------------------------------------------------------------------

def stage_weather(obs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged hourly weather: readings with a temperature, one per (city, observed_at), the
    newest landing winning (ties: greatest temperature, humidity, wind). Values pass through,
    glitches included; the checks report them. The landed columns ``keep`` stay too."""
    with_temp = obs.where(F.col("temperature_c").isNotNull())
    return dedup_readings(with_temp).select(*READING_COLUMNS, *keep)


def weather_checks(as_of: dt.datetime) -> list[Q.Check]:
    """The six checks of the staged weather table."""
    return [
        Q.not_null("observed_at"), Q.not_null("city"),
        *[Q.between(name, *MEASURES[name]) for name in ("temperature_c", "humidity_pct")],
        Q.row_count(1),
        Q.recent_data("observed_at", as_of, dt.timedelta(hours=6)),
    ]


def daily_checks() -> list[Q.Check]:
    """The three checks of the daily weather table."""
    return [Q.not_null("obs_date"), Q.not_null("city"), Q.between("hours_reported", 1, 24)]


def staged_from(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """The staged weather: that published below the folder ``published``, or built from the feed."""
    if published:
        return published_table(spark, published, "stg_weather")
    (obs,) = feeds(spark, root, "weather_obs")
    return stage_weather(obs)


def daily_from(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """The daily weather: the published one, or built from the feed."""
    if published:
        return published_table(spark, published, "weather_daily")
    return daily_rollup(staged_from(spark, root))


def trailing_from(spark: SparkSession, root: str, days: int = 7, published: str | None = None
                  ) -> DataFrame:
    return trailing_window(daily_from(spark, root, published), "obs_date", days)


def daily_order() -> list:
    return [F.col("obs_date").asc_nulls_last(), F.col("city").asc_nulls_last()]


# ---- jobs -----------------------------------------------------------------------------------

def run_weather_staging(spark: SparkSession, root: str, out: str,
                        as_of: dt.datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build, write and check the staged weather table. Returns (table, check report)."""
    table = write_table(staged_from(spark, root), out)
    return table, Q.run_checks(table, "stg_weather", weather_checks(as_local(as_of)))


def run_weather_daily(spark: SparkSession, staged: DataFrame, out: str
                      ) -> tuple[DataFrame, DataFrame]:
    """Build, write and check the daily weather table from a staged weather table."""
    table = write_table(daily_rollup(staged), out)
    return table, Q.run_checks(table, "weather_daily", daily_checks())


# ---- queries over landed readings -----------------------------------------------------------

def weather_staging_build(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Staged hourly weather, written to the job's folder with its six checks run."""
    table, report = run_weather_staging(spark, root, work_dir(spark, "stg_weather"), as_of)
    log_checks(report)
    return table


def weather_daily_build(spark: SparkSession, root: str) -> DataFrame:
    """The daily weather roll-up, written to the job's folder with its three checks run."""
    table, report = run_weather_daily(spark, staged_from(spark, root),
                                      work_dir(spark, "weather_daily"))
    log_checks(report)
    return table


def weather_obs_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One whole landed reading per (city, observed_at), the newest landing, nothing filtered
    (a newest landing with a null temperature wins here)."""
    (obs,) = feeds(spark, root, "weather_obs")
    return dedup_readings(obs).select(*schemas.WEATHER_OBS.fieldNames())


def weather_trailing_extract(spark: SparkSession, root: str, days: int = 7,
                             published: str | None = None) -> DataFrame:
    """Daily rows within ``days`` days of the latest day, by date then city."""
    return with_position(trailing_from(spark, root, days, published), "obs_date", daily_order())


def dense_series_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every city of the weather extract aligned to the extract's sorted dates, null where a
    city has no row that date."""
    return dense_grid(trailing_from(spark, root), "obs_date", "city", "avg_temperature_c")


def city_labels(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Display names of the extract's cities in ``lang``; the city itself when unlabelled."""
    (labels,) = feeds(spark, root, "display_labels")
    cities = trailing_from(spark, root).select("city").distinct()
    return attach_label(cities, labels, "city", lang, "city", "label").select("city", "label")


def city_history(spark: SparkSession, root: str, city: str | None = None,
                 hours: int = 24, published: str | None = None) -> DataFrame:
    """The newest staged readings of one city (argument lower-cased), at most min(hours, 168)
    rows. Without a city, the first catalog city in binary order, given in upper case."""
    n = checked_limit(hours, 168, "hours")
    if city is None:
        (cities,) = feeds(spark, root, "cities")
        city = cities.agg(F.min("city")).first()[0].upper()
    one = staged_from(spark, root, published).where(F.col("city") == F.lower(F.lit(city)))
    return first_n_with_position(one, [F.col("observed_at").desc()], n).select(
        "position", *READING_COLUMNS)


def city_history_batch(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """The newest ``n`` staged readings of every city, ranked 1..n; the hot city too."""
    if not 0 <= n <= 168:
        raise ValueError("n must be between 0 and 168")
    ranked = newest_per_key(staged_from(spark, root), "city", "observed_at", n)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "observed_at",
                         "temperature_c", "humidity_pct", "wind_speed_kmh")


def weather_hourly_coverage_approx(spark: SparkSession, root: str,
                                   distinct_error: float = 0.01,
                                   quantile_accuracy: int = 10_000) -> DataFrame:
    """Per landed date: exact rows, approximate distinct cities and city-hours, and an
    approximate median temperature, for monitoring lakes too large for exact distincts.

    Distinct counts are HyperLogLog++ sketches with relative standard deviation
    ``distinct_error``; the median comes from a quantile summary whose rank error is at most
    1 / ``quantile_accuracy`` of the date's rows. Sketches are merged across tasks, so no
    date's rows ever meet in one place.
    """
    (obs,) = feeds(spark, root, "weather_obs")
    return obs.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("city", rsd=distinct_error).alias("cities"),
        F.approx_count_distinct(F.struct("city", "observed_at"), rsd=distinct_error)
        .alias("city_hours"),
        F.percentile_approx("temperature_c", 0.5, quantile_accuracy).alias("median_temperature_c"))


def materialize_table(spark: SparkSession, root: str, name: str = "stg_weather") -> DataFrame:
    """Save the staged weather as the catalog table ``name`` and read it back by name."""
    return save_named_table(staged_from(spark, root), name, work_dir(spark, "tables"))


# ---- payload side ---------------------------------------------------------------------------

def _classified(spark: SparkSession, root: str) -> DataFrame:
    (payloads,) = feeds(spark, root, "weather_payloads")
    return P.classify(P.distinct_payloads(payloads))


def zip_arrays_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One reading per hourly position of every usable primary response (future hours kept,
    null temperatures dropped)."""
    rows = P.primary_readings(_classified(spark, root))
    return rows.where(F.col("temperature_c").isNotNull()).select(
        "payload_id", "city", *[c for c in READING_COLUMNS if c != "city"])


def nested_series_to_rows(spark: SparkSession, root: str, max_hours: int = 3) -> DataFrame:
    """The current hours of every usable fallback response."""
    rows = P.fallback_readings(_classified(spark, root), max_hours)
    return rows.select("payload_id", "city", *[c for c in READING_COLUMNS if c != "city"])


def provider_failover(spark: SparkSession, root: str) -> DataFrame:
    """Per poll batch: failed primary calls, the provider used and the outcome."""
    return P.failover_decisions(_classified(spark, root)).drop("batch_fetched_at")


def observed_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Primary readings observed no later than their response's fetch time (local)."""
    rows = P.primary_readings(_classified(spark, root)).where(
        F.col("temperature_c").isNotNull())
    return P.not_after_fetch(rows).select(
        "payload_id", "city", *[c for c in READING_COLUMNS if c != "city"])


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Primary and fallback readings stacked by column name, duplicates kept."""
    grid = zip_arrays_to_rows(spark, root).withColumn("provider", F.lit(P.PRIMARY))
    point = nested_series_to_rows(spark, root).withColumn("provider", F.lit(P.FALLBACK))
    cols = ["provider", "payload_id", "city", "observed_at", "temperature_c", "humidity_pct",
            "wind_speed_kmh"]
    return grid.select(*cols).unionByName(point.select(*cols))


def readings_from(spark: SparkSession, root: str) -> DataFrame:
    payloads, cities = feeds(spark, root, "weather_payloads", "cities")
    return P.batch_readings(payloads, cities)


def latest_batch_wins(readings: DataFrame) -> DataFrame:
    """One reading per (city, observed_at): the one of the batch fetched last (ties: the
    larger batch_id). Equal to applying the batches one after another in fetch order."""
    order = [F.col("batch_fetched_at").desc(), F.col("batch_id").desc()]
    return keep_best(readings, ["city", "observed_at"], order)


def lake_rows(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", date_label("observed_at")).select(
        *LAKE_READINGS.fieldNames())


def quarantine_failed_batches(classified: DataFrame, path: str) -> None:
    """Keep aside the poll batches that yield nothing, with the reason, and beside them the
    responses of those batches that failed (one row per response, not a list per batch). Both
    are partitioned by batch: loading a batch again replaces its rows, and others stay."""
    batches = (P.failover_decisions(classified).where(F.col("outcome") == "failed")
               .withColumn("reason", F.lit("primary failed and no usable fallback")))
    overwrite_partitions(batches, f"{path}/batches", "batch_id")
    overwrite_partitions(
        classified.where(~F.col("ok")).join(batches.select("batch_id"), "batch_id", "left_semi")
        .select("batch_id", "payload_id", "city", "provider", "status", "fetched_at", "reason"),
        f"{path}/responses", "batch_id")


def load_readings(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The readings of all stored responses, checkpointed. Failed batches go to a quarantine table
    with their reason; where no batch yields a reading, the load fails."""
    payloads, cities = feeds(spark, root, "weather_payloads", "cities")
    classified = P.parsed_payloads(payloads).persist()
    quarantine_failed_batches(classified, f"{out}/_quarantine_batches")
    readings = report_load(
        "weather_payload_load", P.batch_readings(payloads, cities, classified),
        lambda rows: rows.checkpoint(eager=True), path=f"{out}/weather",
        measures={"cities": ("distinct", "city"), "latest_observation": ("max", "observed_at"),
                  **{f"{p}_rows": ("count", F.when(F.col("provider") == p, 1))
                     for p in (P.PRIMARY, P.FALLBACK)}})
    classified.unpersist()
    if readings.isEmpty():
        raise RuntimeError("weather load: no poll batch yielded a reading")
    return readings


def weather_payload_load(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Hourly readings per poll batch after failover, cutoff and null rules, merged into the date
    partitions of the raw weather lake: later batches win, hours of other batches stay."""
    out = lake or work_dir(spark, "weather_lake")
    readings = load_readings(spark, root, out)
    merge_partitions(lake_rows(readings), f"{out}/weather", LAKE_READINGS,
                     ["city", "observed_at"],
                     [F.col("batch_fetched_at").desc(), F.col("batch_id").desc()])
    return readings.drop("fetched_at", "batch_fetched_at")


def refresh_lake(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Land the hourly feed and the readings of the stored responses side by side in the raw
    weather lake below ``out``, and return the lake.

    Every landing of an hour is kept, each once, for staging to choose from; so loading the same
    rows again, or in another order, changes nothing.
    """
    lake = f"{out}/weather"
    columns = schemas.WEATHER_OBS.fieldNames()
    (obs,) = feeds(spark, root, "weather_obs")
    readings = load_readings(spark, root, out).withColumn("date", date_label("observed_at"))
    merge_partitions(obs.select(*columns).unionByName(readings.select(*columns)), lake,
                     schemas.WEATHER_OBS, ["city", *columns], [F.col("fetched_at")])
    return lake_scan(spark, lake, schemas.WEATHER_OBS)


def weather_refresh(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Daily weather brought up to date from stored responses: the raw lake takes their readings
    beside the earlier ones, staging is built again from the lake, and rolled up by city and day."""
    home = home or work_dir(spark, "weather_refresh")
    staged = replace_snapshot(stage_weather(refresh_lake(spark, root, f"{home}/raw")),
                              f"{home}/stg_weather")
    staged = spark.read.schema(schemas.STG_WEATHER).parquet(staged)
    replace_snapshot(daily_rollup(staged), f"{home}/weather_daily")
    return read_snapshot(spark, f"{home}/weather_daily", schemas.WEATHER_DAILY)


def weather_lake_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """The raw weather lake after every poll batch was merged into its date partitions: per
    (city, observed_at) the reading of the last batch that produced it.

    Merging all batches at once gives the lake that merging them one by one in fetch order
    gives, since the newest batch wins each hour either way.
    """
    out = work_dir(spark, "weather_lake")
    merged = merge_partitions(
        lake_rows(load_readings(spark, root, out)), f"{out}/weather", LAKE_READINGS,
        ["city", "observed_at"],
        [F.col("batch_fetched_at").desc(), F.col("batch_id").desc()])
    return merged.select(*READING_COLUMNS, "provider", "batch_id")


def weather_load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each poll batch: rows, cities, provider used and latest observation."""
    decisions = P.failover_decisions(_classified(spark, root))
    stats = readings_from(spark, root).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("city").alias("cities"),
        F.max("observed_at").alias("latest_observation"))
    return (decisions.join(stats, "batch_id", "left")
            .select("batch_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
                    "provider", "latest_observation"))


def weather_failover_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per local day of polling: poll batches, batches served by the fallback provider,
    failed batches, and the share of batches not served by the primary provider.

    A monitoring view of provider health; one partial aggregate per task over one row per
    response, then one row per batch and day.
    """
    decisions = P.failover_decisions(_classified(spark, root))
    per_day = decisions.withColumn("poll_date", F.to_date(instant_to_local("batch_fetched_at")))
    return per_day.groupBy("poll_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("provider") == P.FALLBACK).alias("fallback_batches"),
        F.count_if(F.col("outcome") == "failed").alias("failed_batches"),
    ).withColumn("failover_share", F.round(
        (F.col("fallback_batches") + F.col("failed_batches")) / F.col("batches"), 4))


def weather_city_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per city of the staged weather: first and last hour with a reading, hours with a
    reading, and the hours in between without one, to find stations that stop reporting.

    One partial aggregate per task, so the hot city costs one row per task.
    """
    staged = staged_from(spark, root)
    spans = staged.groupBy("city").agg(
        F.min("observed_at").alias("first_hour"), F.max("observed_at").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_reported"))
    span_hours = F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1
    return spans.select("city", "first_hour", "last_hour",
                        F.col("hours_reported").cast("long"),
                        (span_hours - F.col("hours_reported")).cast("long").alias("missing_hours"))


def provider_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per city and hour that both providers reported: each provider's newest landed reading
    and the differences (fallback minus primary), to judge the fallback's quality.

    Readings are first reduced to one per (city, hour, provider) (newest landing wins), then
    the two providers meet in one hash aggregate per (city, hour): no join, no pairs.
    """
    (obs,) = feeds(spark, root, "weather_obs")
    newest = keep_best(obs, ["city", "observed_at", "provider"],
                       [F.col("fetched_at").desc_nulls_last(),
                        F.col("temperature_c").desc_nulls_last(),
                        F.col("humidity_pct").desc_nulls_last(),
                        F.col("wind_speed_kmh").desc_nulls_last()])

    def of(provider: str, column: str):
        return F.max(F.when(F.col("provider") == provider, F.col(column)))

    both = newest.groupBy("city", "observed_at").agg(
        F.count_if(F.col("provider") == P.PRIMARY).alias("_grid"),
        F.count_if(F.col("provider") == P.FALLBACK).alias("_point"),
        *[of(p, c).alias(f"{p}_{c}") for p in (P.PRIMARY, P.FALLBACK)
          for c in ("temperature_c", "humidity_pct", "wind_speed_kmh")])
    both = both.where((F.col("_grid") > 0) & (F.col("_point") > 0))
    return both.select(
        "city", "observed_at", "grid_temperature_c", "point_temperature_c",
        (F.col("point_temperature_c") - F.col("grid_temperature_c")).alias("temperature_diff"),
        (F.col("point_humidity_pct") - F.col("grid_humidity_pct")).alias("humidity_diff"),
        (F.col("point_wind_speed_kmh") - F.col("grid_wind_speed_kmh")).alias("wind_diff"))


def weather_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far the forecast hours of stored responses, which loads discard, were from the staged
    readings of the same city and hour, by hours ahead and measure. Values that are missing or out
    of the range the checks allow don't count. One join on (city, hour), then partial aggregates."""
    responses = P.primary_readings(_classified(spark, root)).where(F.col("temperature_c").isNotNull())
    fetched = instant_to_local("fetched_at")
    ahead = F.timestamp_diff("SECOND", fetched, F.col("observed_at"))
    pairs = responses.where(F.col("observed_at") > fetched).select(
        "city", "observed_at", F.ceil(ahead / 3600).alias("lead_hours"),
        F.struct(*MEASURES).alias("forecast")).join(
        staged_from(spark, root).select("city", "observed_at", F.struct(*MEASURES).alias("reading")),
        ["city", "observed_at"])
    values = F.explode(F.array(*[F.struct(
        F.lit(name).alias("measure"), F.lit(low).cast("double").alias("low"),
        F.lit(high).cast("double").alias("high"), F.col(f"forecast.{name}").alias("forecast"),
        F.col(f"reading.{name}").alias("reading")) for name, (low, high) in MEASURES.items()]))
    both = pairs.select("lead_hours", values.alias("v")).select("lead_hours", "v.*")
    for value in ("forecast", "reading"):
        both = both.where(F.col(value).isNotNull() & ~F.isnan(value)
                          & F.coalesce(F.col(value) >= F.col("low"), F.lit(True))
                          & F.coalesce(F.col(value) <= F.col("high"), F.lit(True)))
    return both.groupBy("lead_hours", "measure").agg(
        F.count("*").alias("forecasts"), F.avg("forecast").alias("mean_forecast"),
        F.avg("reading").alias("mean_reading"),
        F.avg(F.abs(F.col("forecast") - F.col("reading"))).alias("mean_abs_error"))
