"""A text corpus on its way to training: judge quality, drop exact and near duplicates, mix the
sources and pack what remains into sequences.

Every stage takes ``(spark, docs, root)``: the documents its predecessor kept and the folder of
the tables. Its result is written before the next stage reads it, so a lost executor costs a
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan.llm import exact_dedup, mixing, near_duplicates, packing, quality
from caravan.llm.queries import QUALITY_CUT, token_ranks
from caravan.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    score = quality.fit_quality_model(docs, labels).column(spark)
    return docs.where(score(quality.tokens("text")) >= QUALITY_CUT)


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packing.pack(packing.pieces(docs, token_ranks()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_first_copies),
    ("near duplicates", keep_one_of_each_class),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
