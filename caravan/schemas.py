"""Declared schemas of the landed feeds, the raw lake and the built tables.

Every read names its schema, so a file that disagrees fails loudly instead of drifting.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def struct_of(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, DT, TS, NTZ, B = (
    StringType(), DoubleType(), LongType(), IntegerType(), DateType(), TimestampType(),
    TimestampNTZType(), BooleanType(),
)

TICKERS = struct_of(("ticker", S), ("company", S), ("sector", S))

PRICE_BARS = struct_of(
    ("date", S), ("trade_date", DT), ("ticker", S), ("company", S), ("sector", S),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D), ("fetched_at", TS),
)

CITIES = struct_of(("city", S), ("lat", D), ("lon", D))

WEATHER_OBS = struct_of(
    ("observed_at", NTZ), ("city", S), ("temperature_c", D), ("humidity_pct", D),
    ("wind_speed_kmh", D), ("provider", S), ("fetched_at", TS), ("date", S),
)

WEATHER_PAYLOADS = struct_of(
    ("payload_id", L), ("batch_id", L), ("city", S), ("provider", S), ("status", I),
    ("fetched_at", TS), ("body", S),
)

INDICATORS = struct_of(("indicator_code", S), ("indicator_name", S))

INDICATOR_PAYLOADS = struct_of(
    ("payload_id", L), ("run_id", L), ("indicator_code", S), ("status", I), ("fetched_at", TS),
    ("body", S),
)

DISPLAY_LABELS = struct_of(("kind", S), ("key", S), ("lang", S), ("label", S))

FEEDS = {
    "tickers": TICKERS,
    "price_bars": PRICE_BARS,
    "cities": CITIES,
    "weather_obs": WEATHER_OBS,
    "weather_payloads": WEATHER_PAYLOADS,
    "indicators": INDICATORS,
    "indicator_payloads": INDICATOR_PAYLOADS,
    "display_labels": DISPLAY_LABELS,
}

# Raw lake rows of one price load: the nine columns a daily load lands.
RAW_PRICES = struct_of(
    ("trade_date", DT), ("ticker", S), ("company", S), ("sector", S), ("open", D), ("high", D),
    ("low", D), ("close", D), ("volume", L),
)

STG_PRICES = struct_of(
    ("trade_date", DT), ("ticker", S), ("company", S), ("sector", S), ("open_price", D),
    ("high_price", D), ("low_price", D), ("close_price", D), ("volume", L),
)

HOURLY_READINGS = struct_of(
    ("observed_at", NTZ), ("city", S), ("temperature_c", D), ("humidity_pct", D),
    ("wind_speed_kmh", D),
)

STG_WEATHER = HOURLY_READINGS

STG_INDICATORS = struct_of(
    ("indicator_code", S), ("indicator_name", S), ("year", I), ("value", D),
)

MARKET_SUMMARY = struct_of(
    ("trade_date", DT), ("sector", S), ("tickers", L), ("total_volume", L),
    ("avg_change_pct", D), ("top_gainer", S), ("top_gainer_change_pct", D), ("top_loser", S),
    ("top_loser_change_pct", D),
)

WEATHER_DAILY = struct_of(
    ("obs_date", DT), ("city", S), ("min_temperature_c", D), ("max_temperature_c", D),
    ("avg_temperature_c", D), ("avg_humidity_pct", D), ("max_wind_speed_kmh", D),
    ("hours_reported", L),
)

# The built tables that are published, and the columns that lookups in them filter and sort by.
PUBLISHED = {
    "stg_prices": (STG_PRICES, ["ticker", "trade_date"]),
    "stg_weather": (STG_WEATHER, ["city", "observed_at"]),
    "stg_indicators": (STG_INDICATORS, ["indicator_code", "year"]),
    "market_summary": (MARKET_SUMMARY, ["trade_date", "sector"]),
    "weather_daily": (WEATHER_DAILY, ["obs_date", "city"]),
}
