"""The raw lake: date-partitioned Parquet datasets, read by their root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caravan import schemas
from caravan.sources.tables import read_feed


def lake_scan(spark: SparkSession, dataset_root: str, schema: StructType,
              partition_column: str = "date") -> DataFrame:
    """Every row of every partition of a raw dataset, with the partition label as text.

    The dataset root is read as a directory (not a file glob), so the ``date=...`` folder
    name comes back as a column. Declaring the label as a string keeps ``2025-01-05`` exactly
    as written instead of letting partition inference turn it into a date. Filters on the
    label prune whole folders before any file is opened.
    """
    data_fields = [f for f in schema.fields if f.name != partition_column]
    read_schema = StructType(data_fields + [f for f in schema.fields if f.name == partition_column])
    df = spark.read.schema(read_schema).parquet(dataset_root)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_partitions(spark: SparkSession, dataset_root: str, schema: StructType,
                    labels: Iterable, partition_column: str = "date") -> DataFrame:
    """The rows of the partitions with the given labels; those that don't exist have none. Only their
    folders are listed, however many the dataset has."""
    folders = [f"{dataset_root.rstrip('/')}/{partition_column}={label}" for label in labels]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    data = StructType([f for f in schema.fields if f.name != partition_column]
                      + [f for f in schema.fields if f.name == partition_column])
    return (spark.read.schema(data).option("basePath", dataset_root).parquet(*folders)
            .select(*schema.fieldNames()))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def price_range_source(spark: SparkSession, root: str, start: str, end: str,
                       catalog: DataFrame | None = None) -> DataFrame:
    """Every delivered bar of catalog tickers with ``start <= trade_date <= end``.

    Nothing is cleaned here: repeats, missing closes and non-positive prices are kept for
    staging to judge. The range filter reaches the Parquet reader as a pushed filter.
    """
    bars = read_feed(spark, root, "price_bars").where(
        F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    tickers = catalog if catalog is not None else read_feed(spark, root, "tickers")
    return bars.join(tickers.select("ticker").distinct(), "ticker", "left_semi").select(
        *schemas.PRICE_BARS.fieldNames())


def stream_feed(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed read as a stream of files. Files named like the feed, and part files in folders
    named like it, arrive as new micro-batches."""
    reader = spark.readStream.schema(schemas.FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
