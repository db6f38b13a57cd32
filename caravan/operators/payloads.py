"""Stored HTTP responses: usability, provider failover per poll batch, and readings.

A response is usable when its status is 200 and its body parses as JSON. The weather feed
polls every city in a batch from the primary (``grid``) provider; if any primary call of a
batch fails, the whole batch comes from the fallback (``point``) provider, and if that fails
too the batch yields nothing. Providers are never mixed within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caravan.functions import jsonpath as J
from caravan.functions.timefmt import date_label, instant_to_local
from caravan.operators.normalize import nested_series, zip_hourly_arrays

PRIMARY, FALLBACK = "grid", "point"


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Responses stored twice (same ``payload_id``, identical row) count once."""
    return payloads.dropDuplicates(["payload_id"])


def classify(payloads: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed body), ``reason`` ('status', 'unparseable' or 'ok') and
    ``ok``. A parseable error envelope is 'ok' here; its records are judged later.

    JSON may repeat a key, and the last value then counts. Spark reads such bodies only with a
    setting of the session, which is therefore switched on."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = J.parse("body")
    return (payloads.withColumn("doc", doc)
            .withColumn("reason", F.when(F.col("status") != 200, F.lit("status"))
                        .when(F.col("doc").isNull(), F.lit("unparseable"))
                        .otherwise(F.lit("ok")))
            .withColumn("ok", F.col("reason") == "ok"))


def failover_decisions(classified: DataFrame) -> DataFrame:
    """One row per ``batch_id``: ``failed_primary``, the chosen ``provider`` and ``outcome``.

    A partial aggregate per task, then one small shuffle of one row per batch and task.
    """
    is_primary = F.col("provider") == PRIMARY
    is_fallback = F.col("provider") == FALLBACK
    agg = classified.groupBy("batch_id").agg(
        F.count_if(is_primary & ~F.col("ok")).alias("failed_primary"),
        F.count_if(is_fallback).alias("_fallbacks"),
        F.count_if(is_fallback & ~F.col("ok")).alias("_failed_fallbacks"),
        F.max("fetched_at").alias("batch_fetched_at"))
    provider = (F.when(F.col("failed_primary") == 0, F.lit(PRIMARY))
                .when((F.col("_fallbacks") > 0) & (F.col("_failed_fallbacks") == 0),
                      F.lit(FALLBACK)))
    return (agg.withColumn("provider", provider)
            .withColumn("outcome", F.when(F.col("provider").isNotNull(), F.lit("ok"))
                        .otherwise(F.lit("failed")))
            .select("batch_id", "failed_primary", "provider", "outcome", "batch_fetched_at"))


def primary_readings(classified: DataFrame) -> DataFrame:
    """Every position of every usable primary response, future hours included."""
    usable = classified.where((F.col("provider") == PRIMARY) & F.col("ok"))
    return zip_hourly_arrays(usable)


def fallback_readings(classified: DataFrame, max_hours: int = 3) -> DataFrame:
    """The current hours of every usable fallback response."""
    usable = classified.where((F.col("provider") == FALLBACK) & F.col("ok"))
    return nested_series(usable, max_hours)


def not_after_fetch(readings: DataFrame) -> DataFrame:
    """Drops forecast hours: keeps readings observed at or before their response's fetch time,
    expressed as local wall time (a poll at 10:05 keeps 10:00)."""
    return readings.where(F.col("observed_at") <= instant_to_local("fetched_at"))


def reading_dates(classified: DataFrame) -> DataFrame:
    """The date labels of all readings that the usable responses of either provider could give."""
    readings = [f(classified).select("observed_at", "fetched_at")
                for f in (primary_readings, fallback_readings)]
    return not_after_fetch(readings[0].unionByName(readings[1])).select(
        date_label("observed_at").alias("date")).distinct()


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct responses with their parsed document and usability, without the raw body.

    Persist this when both the per-batch decisions and the readings are needed, so each body
    is parsed once."""
    return classify(distinct_payloads(payloads)).drop("body")


def batch_readings(payloads: DataFrame, cities: DataFrame | None,
                   classified: DataFrame | None = None) -> DataFrame:
    """Hourly readings per poll batch after failover, cutoff and null rules.

    Columns: batch_id, provider, observed_at, city, temperature_c, humidity_pct,
    wind_speed_kmh, plus fetched_at (of the response) and batch_fetched_at (the batch's latest
    fetch, its order in the lake).
    The join to the per-batch decisions is planned by adaptive execution: the decisions
    table has one row per batch, so it is broadcast when its measured size allows.
    """
    if classified is None:
        classified = parsed_payloads(payloads)
    decisions = failover_decisions(classified).where(F.col("outcome") == "ok")
    cols = ["batch_id", "provider", "city", "fetched_at", "observed_at", "temperature_c",
            "humidity_pct", "wind_speed_kmh"]
    readings = (primary_readings(classified).select(*cols)
                .unionByName(fallback_readings(classified).select(*cols)))
    chosen = readings.join(decisions.select("batch_id", "provider", "batch_fetched_at"),
                           ["batch_id", "provider"], "inner")
    kept = not_after_fetch(chosen.where(F.col("temperature_c").isNotNull()))
    if cities is not None:
        kept = kept.join(cities.select("city"), "city", "left_semi")
    return kept.select("batch_id", "provider", "observed_at", "city", "temperature_c",
                       "humidity_pct", "wind_speed_kmh", "fetched_at", "batch_fetched_at")
