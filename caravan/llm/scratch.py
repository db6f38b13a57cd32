"""Intermediate tables of one run of a job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caravan.session import work_dir


class Scratch:
    """Writes tables below ``spark.checkpoint.dir`` and removes them when the run ends.

    A written table cuts the lineage, survives lost executors and has a size that the planner
    knows, so small ones are broadcast and large ones are not. ``result`` writes a table that
    outlives the block; everything else goes when it is left.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.root = work_dir(spark, job)
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._delete(self.root)

    def table(self, df: DataFrame) -> DataFrame:
        self._tables.append(_written(df, f"{self.root}/{len(self._tables)}"))
        return self._tables[-1]

    def drop(self, table: DataFrame) -> None:
        """Remove a table of this run that nothing reads any more."""
        self._delete(f"{self.root}/{[t is table for t in self._tables].index(True)}")

    def _delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def result(self, df: DataFrame) -> DataFrame:
        return _written(df, work_dir(self.spark, f"{self.job}-result"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
