"""The landed feeds: one Parquet dataset per feed under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caravan import schemas


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` below ``root`` with its declared schema.

    The scan keeps Parquet's column pruning and filter pushdown: callers select and filter
    on the returned DataFrame and Catalyst pushes both into the reader.
    """
    return spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(root, name))
