"""Writing the lake: partition overwrite and merge, full snapshots, named tables and
versioned publishing. Plain Parquet has no transactions, so every replacement either swaps
whole partitions (dynamic partition overwrite) or writes a new folder and moves a pointer."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caravan.operators.clean import keep_best
from caravan.sources.lake import path_exists, read_partitions


def overwrite_partitions(df: DataFrame, dataset_root: str, partition_column: str = "date") -> None:
    """Replace exactly the partitions present in ``df``; all others stay. Rerunning the same
    batch gives the same dataset, and an empty batch changes nothing.

    Rows are rebalanced by the partition value before the write: each partition is written by
    one task (one file) when it is of ordinary size, adaptive execution coalesces small ones,
    and a partition that holds a large share of the rows is split across several tasks
    instead of landing on one. Unlike a range repartition, this needs no sampling pass over
    the input.
    """
    (df.hint("rebalance", partition_column)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column)
     .parquet(dataset_root))


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """True when something has been written at ``path``. No partition is listed for it."""
    return path_exists(spark, path)


def merge_partitions(batch: DataFrame, dataset_root: str, schema: StructType,
                     keys: Sequence[str], order: Sequence[Column],
                     partition_column: str = "date") -> DataFrame:
    """Merge ``batch`` into the partitions it touches: per partition and key, the first row under
    ``order`` among the stored rows and the batch wins. Untouched partitions are not written.

    Only the folders of the touched partitions are listed and read, so that a small batch costs the
    same in a lake of any size. When stored rows take part, the merged rows are checkpointed before
    the overwrite, which cuts the lineage and lets the job replace the folders it just read. Rows
    are shuffled by partition and the first key, so this should have many values. Returns the rows of
    the touched partitions, read back.
    """
    spark = batch.sparkSession
    batch = batch.select(*schema.fieldNames())
    together = [keys[0], partition_column]
    keys = list(dict.fromkeys([*keys, partition_column]))
    labels = [r[0] for r in batch.select(partition_column).distinct().collect() if r[0] is not None]

    def in_lake() -> DataFrame:
        return read_partitions(spark, dataset_root, schema, labels, partition_column)

    if not labels:
        return batch.limit(0)
    if dataset_exists(spark, dataset_root):
        merged = keep_best(in_lake().unionByName(batch), keys, order, together).checkpoint(eager=True)
    else:
        merged = keep_best(batch, keys, order, together)
    overwrite_partitions(merged, dataset_root, partition_column)
    return in_lake()


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_snapshot(df: DataFrame, snapshot_root: str) -> str:
    """Write a full snapshot into a new version folder, then publish it.

    Readers that go through :func:`read_snapshot` see either the old or the new version,
    never a mix; rows missing from the new snapshot disappear.
    """
    spark = df.sparkSession
    version = new_version_name()
    df.write.mode("errorifexists").parquet(f"{snapshot_root}/{version}")
    publish_version(spark, snapshot_root, version)
    return f"{snapshot_root}/{version}"


POINTER_SCHEMA = "published_ns long, version string"


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Point readers of ``root`` at the version folder ``version``.

    Publishing appends one record to the ``_published`` log; nothing is overwritten or
    deleted, so a reader never finds the pointer missing, and the newest record wins.
    """
    record = spark.createDataFrame([(time.time_ns(), version)], POINTER_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root}/_published")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version folder most recently published under ``root``, or None before the first."""
    try:
        log = spark.read.schema(POINTER_SCHEMA).json(f"{root}/_published")
        latest = log.orderBy(F.desc("published_ns"), F.desc("version")).take(1)
    except AnalysisException:
        return None
    return f"{root}/{latest[0]['version']}" if latest and latest[0]["version"] else None


def read_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """The currently published version of a snapshot, or None."""
    path = current_version(spark, root)
    return spark.read.schema(schema).parquet(path) if path else None


def write_for_lookups(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a table for lookups by the first of ``keys``: rows with one value of it lie together, in
    the order of ``keys``, and every row group has a bloom filter of its values. A lookup then skips
    nearly all row groups. Adaptive execution splits a value that holds an outsized share of the
    rows over several files."""
    (df.hint("rebalance", keys[0]).sortWithinPartitions(*keys)
     .write.mode("errorifexists").option(f"parquet.bloom.filter.enabled#{keys[0]}", "true")
     .parquet(path))


def save_named_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Save ``df`` as the catalog table ``name``, readable by name without this job.

    Each save writes a new folder under ``root``; the table is then created on it, or its
    location is switched to it in one catalog update, so readers never see two versions
    mixed. Returns the table read back by name.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{name}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def write_json_array(elements: DataFrame, path: str, element: str = "element",
                     position: str = "position") -> None:
    """Write JSON object texts as one UTF-8 JSON array, in ``position`` order.

    For bounded extracts: the array is one file, so one task writes it, streaming the sorted
    rows (the sort spills to disk if needed) rather than building the text in memory.
    """
    spark = elements.sparkSession
    n = elements.count()
    lines = elements.select(
        F.col(position),
        F.concat(F.when(F.col(position) == 1, F.lit("[")).otherwise(F.lit(",")),
                 F.col(element),
                 F.when(F.col(position) == n, F.lit("]")).otherwise(F.lit(""))).alias("value"))
    if n == 0:
        lines = spark.createDataFrame([(0, "[]")], "position long, value string")
    write_text_file(lines.repartition(1).sortWithinPartitions(position).select("value"), path)


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write the lines of one partition as a single file named ``path``, in place of an older
    one. The file is written beside it first and renamed when complete, so that readers never
    see half of it."""
    spark = lines.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    parts = f"{path}-{uuid.uuid4().hex[:12]}"
    lines.write.text(parts)
    fs = hadoop.Path(parts).getFileSystem(spark._jsc.hadoopConfiguration())
    (part,) = fs.globStatus(hadoop.Path(f"{parts}/part-*"))
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = getattr(hadoop.Options, "Rename").OVERWRITE
    target = fs.makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(
        part.getPath(), target, replace)
    fs.delete(hadoop.Path(parts), True)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as UTF-8 JSON Lines, one object per row with all columns in order, nulls
    kept and dates as YYYY-MM-DD. Every task writes its own part, so this suits extracts of
    any size; use :func:`write_json_array` only for bounded ones."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8").json(path))
