"""Payload normalisation: wide frames, parallel arrays, nested series and record envelopes
become long, typed tables. Each works on a whole table of payloads at once; there is no
per-payload Python code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caravan.functions import jsonpath as J
from caravan.functions.numeric import is_missing, round_half_away, whole_number
from caravan.functions.timefmt import iso_local, iso_utc_to_local
from caravan.schemas import RAW_PRICES

PRICE_FIELDS = ("Open", "High", "Low", "Close", "Volume")


def wide_columns(columns: Iterable[str]) -> dict[str, list[str]]:
    """Tickers of a wide frame mapped to the fields they have columns for.

    Columns are named ``<Field>_<ticker>``, such as ``Close_2222.SR``.
    """
    found: dict[str, list[str]] = {}
    for c in columns:
        field, sep, ticker = c.partition("_")
        if sep and field in PRICE_FIELDS and ticker:
            found.setdefault(ticker, []).append(field)
    return found


def wide_to_long(wide: DataFrame, catalog: DataFrame, date_column: str = "Date") -> DataFrame:
    """One row per date and catalog ticker from a frame with a column per field and ticker.

    Field names are lower-cased, company and sector come from the catalog (inner join, so
    tickers missing on either side are skipped), rows whose close is null or NaN are dropped
    and volume becomes a whole number. The reshape is a projection (``stack``), not a shuffle;
    only the small catalog join remains. A field without a column for a ticker is null. An empty or single-level frame gives an empty
    nine-column result.
    """
    columns = set(wide.columns)
    tickers = sorted(wide_columns(columns))
    empty = wide.sparkSession.createDataFrame([], RAW_PRICES)
    if not tickers:
        return empty

    def value(field: str, ticker: str) -> str:
        name = f"{field}_{ticker}"
        return f"cast({f'`{name}`' if name in columns else 'null'} as double)"

    stack_args = ", ".join(
        f"'{t}', " + ", ".join(value(f, t) for f in PRICE_FIELDS)
        for t in tickers)
    long = wide.select(
        F.col(date_column).cast("date").alias("trade_date"),
        F.expr(f"stack({len(tickers)}, {stack_args}) as (ticker, open, high, low, close, volume)"))
    long = long.where(~is_missing("close"))
    joined = long.join(catalog.select("ticker", "company", "sector"), "ticker", "inner")
    return joined.select("trade_date", "ticker", "company", "sector", "open", "high", "low",
                         "close", whole_number("volume").alias("volume"))


def zip_hourly_arrays(payloads: DataFrame, doc: str = "doc") -> DataFrame:
    """One reading per position of the primary provider's parallel hourly arrays.

    ``hourly.time`` (local wall time, ``YYYY-MM-DDTHH:MM``) is zipped by position with
    ``temperature_2m``, ``relative_humidity_2m`` and ``wind_speed_10m``. Arrays of unequal
    length fail the job, since a shifted zip would attach readings to the wrong hours. Rows
    keep all payload columns except the body and document.
    """
    time = J.get(doc, "$.hourly.time", "array<string>")
    temp = J.get(doc, "$.hourly.temperature_2m", "array<double>")
    hum = J.get(doc, "$.hourly.relative_humidity_2m", "array<double>")
    wind = J.get(doc, "$.hourly.wind_speed_10m", "array<double>")
    keep = [c for c in payloads.columns if c not in ("body", doc)]
    sized = payloads.select(*keep, time.alias("t"), temp.alias("tc"), hum.alias("h"),
                            wind.alias("w"))
    n = [F.coalesce(F.size(c), F.lit(0)) for c in ("t", "tc", "h", "w")]
    same = (n[0] == n[1]) & (n[0] == n[2]) & (n[0] == n[3])
    checked = sized.withColumn(
        "t", F.when(same, F.col("t")).otherwise(F.raise_error(F.concat(
            F.lit("hourly arrays differ in length in payload "),
            F.col("payload_id").cast("string")))))
    zipped = checked.select(*keep, F.inline(F.arrays_zip(
        F.col("t").alias("time"), F.col("tc").alias("temperature_c"),
        F.col("h").alias("humidity_pct"), F.col("w").alias("wind_speed_kmh"))))
    return zipped.select(
        *keep, iso_local("time").alias("observed_at"), "temperature_c", "humidity_pct",
        "wind_speed_kmh")


def nested_series(payloads: DataFrame, max_hours: int = 3, doc: str = "doc") -> DataFrame:
    """The current hours of the fallback provider's nested time series.

    Takes the first ``max_hours`` entries of ``properties.timeseries`` and only then skips
    entries whose ``data.instant.details`` has no ``air_temperature`` key. Time is UTC and
    becomes local wall time; a missing humidity is null; wind is m/s converted to km/h and
    rounded to 1 decimal, 0.0 when the key is absent or null.
    """
    keep = [c for c in payloads.columns if c not in ("body", doc)]
    entries = F.slice(F.coalesce(J.get(doc, "$.properties.timeseries", "array<variant>"),
                                 F.array().cast("array<variant>")), 1, max_hours)
    exploded = payloads.select(*keep, F.explode(entries).alias("e"))
    details = "$.data.instant.details"
    wind_ms = J.get("e", f"{details}.wind_speed", "double")
    return (exploded.where(J.has("e", f"{details}.air_temperature"))
            .select(*keep,
                    iso_utc_to_local(J.get("e", "$.time", "string")).alias("observed_at"),
                    J.get("e", f"{details}.air_temperature", "double").alias("temperature_c"),
                    J.get("e", f"{details}.relative_humidity", "double").alias("humidity_pct"),
                    round_half_away(F.coalesce(wind_ms, F.lit(0.0)) * F.lit(3.6), 1)
                    .alias("wind_speed_kmh")))


def envelope_records(payloads: DataFrame, doc: str = "doc") -> DataFrame:
    """One row per record of ``[meta, records]`` envelopes with a value and a numeric year.

    An absent or null element 1 (an error envelope, ``[meta]`` or ``[meta, null]``) gives
    nothing. A record is kept when its value is not null and its date is non-empty and only
    ASCII digits; ``year`` is that number. Repeats are kept.
    """
    keep = [c for c in payloads.columns if c not in ("body", doc)]
    records = J.get(doc, "$[1]", "array<variant>")
    exploded = payloads.select(*keep, F.explode(records).alias("r"))
    date = J.get("r", "$.date", "string")
    value = J.get("r", "$.value", "double")
    return (exploded.select(*keep, date.alias("_date"), value.alias("value"))
            .where(F.col("value").isNotNull() & F.col("_date").rlike(r"\A[0-9]+\z"))
            .withColumn("year", F.col("_date").try_cast("int"))
            .where(F.col("year").isNotNull())
            .drop("_date"))
