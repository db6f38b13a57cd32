"""caravan: a PySpark lakehouse for daily market prices, hourly weather and annual indicators.

Raw feeds are normalised into typed tables, landed idempotently in a date-partitioned Parquet
lake, deduplicated, checked, rolled up into marts and served as lookups and JSON extracts.
Every job is a DataFrame plan; Catalyst and adaptive execution choose the physical strategy.

Layout:
    sources/    reading the landed tables and the raw lake with declared schemas
    functions/  column expressions (rounding, time zones, JSON, display text)
    operators/  DataFrame -> DataFrame building blocks (normalise, clean, time series, checks,
                serving, lake writes)
    plans/      the jobs: staging builds, marts, loads, gates, extracts, the nightly run
    streaming/  Structured Streaming versions of the hourly weather jobs
"""

__version__ = "0.1.0"
