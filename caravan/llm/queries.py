"""The corpus jobs over tables in one folder. Each takes a session and the folder, runs over the
whole of its tables and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan.llm import byte_pairs, exact_dedup, language, licences, mixing, near_duplicates
from caravan.llm import packing, passages, quality, topk, warc
from caravan.session import work_dir

QUALITY_CUT = 0.7


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int, id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the one that stays of all with the same text, and the text's hash."""
    docs = _read(spark, root, "documents")
    groups = exact_dedup.duplicate_groups(docs)
    return (docs.select("doc_id", F.sha2(exact_dedup.normalized(), 256).alias("text_sha256"))
            .join(groups, "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
                    "text_sha256"))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and report each capture."""
    archives = f"{work_dir(spark, 'page-archives')}/warc"
    warc.write_warc(_read(spark, root, "pages"), archives)
    captures = warc.transactions(warc.read_warc(spark, archives, payloads=False))
    revisit = F.col("record_type") == "revisit"
    return captures.select(
        warc.metadata_field("sourceId").cast("long").alias("page_id"),
        F.when(revisit, warc.metadata_field("payloadBytes").cast("long"))
        .otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), "record_type",
        F.when(revisit, F.regexp_extract("refers_to", r"capture:(\d+):", 1).cast("long"))
        .alias("refers_to"), "url")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passages of at least fifty words that documents share."""
    return passages.repeated_passages(_read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is good, learned from the labels of three quarters."""
    docs = _read(spark, root, "documents")
    model = quality.fit_quality_model(docs, _read(spark, root, "labels").where(~_held_out(4, 2)))
    return (docs.select("doc_id", _held_out(4, 2).alias("held_out"),
                        model.column(spark)(quality.tokens("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its sampling probability under the target mixture, and whether the
    sample has it."""
    docs = _read(spark, root, "documents")
    return mixing.sampled(docs, mixing.mixture(docs))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its class of near duplicates and the number it is linked to; one without
    any is a class of its own."""
    docs = _read(spark, root, "documents").select("doc_id")
    classes = near_duplicates.near_duplicate_classes(_read(spark, root, "documents"))
    return docs.join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text, learned from two thirds of the documents."""
    docs = _read(spark, root, "documents")
    model = language.fit_language_model(docs.where(~_held_out(3, 1)))
    return (docs.select("doc_id", _held_out(3, 1).alias("held_out"),
                        model.column(spark)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def licence_findings(spark: SparkSession, root: str) -> DataFrame:
    """The licence statements and texts in documents."""
    return licences.find_licences(_read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding the ten others with the largest inner product."""
    vectors = _read(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantized("embedding").alias("vector"))
    return topk.top_k(vectors.where(F.col("id") % 100 == 0), vectors)


def token_ranks() -> str:
    """The tokenizer's file of ranked tokens in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.pieces(_read(spark, root, "documents"), token_ranks())
    return packing.pack(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each text in the multilingual vocabulary, with digests of their ids
    and of the bytes that these decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = _read(spark, root, "documents").select("doc_id", "text")
    listed = F.array_join(F.transform("ids", lambda i: i.cast("string")), ",")
    return byte_pairs.encode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode("ids", ranks), 256).alias("decoded_sha256"))
