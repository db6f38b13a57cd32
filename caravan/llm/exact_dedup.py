"""Exact deduplication of texts by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caravan.llm.scratch import Scratch

PREFIX_CHARS = 256


def normalized(text: str = "text") -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose normalised text occurs more than once, as ``(id, keep_id,
    group_size)``; ``keep_id`` is the smallest id of the group.

    Texts are compared by length, then by a hash of length and prefix, and only documents that
    still share both have their whole text hashed. Every step passes on ids and hashes, counted
    in the map tasks first, so a group of any size costs one row per task. Rows without an id
    take no part, and rows that repeat an id count as one document.
    """
    with Scratch(docs.sparkSession, "exact-duplicates") as scratch:
        rows = docs.where(F.col(id).isNotNull()).select(
            F.col(id).alias("id"), normalized(text).alias("text"))
        keys = scratch.table(rows.select(
            "id", F.length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix")))
        by_length = _shared(keys, "length")
        by_prefix = _shared(keys.join(by_length, "length", "left_semi"), "length", "prefix")
        candidates = scratch.table(
            keys.join(by_prefix, ["length", "prefix"], "left_semi").select("id").distinct())
        hashed = scratch.table(
            rows.join(candidates, "id", "left_semi")
            .select("id", F.unhex(F.sha2("text", 256)).alias("digest")).dropDuplicates(["id"]))
        groups = (hashed.groupBy("digest")
                  .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
                  .where("group_size > 1"))
        return scratch.result(
            hashed.join(groups, "digest").select(F.col("id").alias(id), "keep_id", "group_size"))


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose text an earlier id already has. Rows without an id
    stay."""
    groups = duplicate_groups(docs, id, text)
    dropped = groups.where(F.col(id) != F.col("keep_id")).select(F.col(id).alias("dropped_id"))
    return docs.join(dropped, docs[id] == dropped["dropped_id"], "left_anti")


def _shared(keys: DataFrame, *columns: str) -> DataFrame:
    return keys.groupBy(*columns).count().where("count > 1").drop("count")
