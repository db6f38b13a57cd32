"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
BLOCK = 1 << 19  # characters handled at once


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, starts, buckets)`` block by block: the hashed n-grams of the lower-cased texts
    ``rows``, those of each beginning at ``starts``. A text longer than a block comes in several
    blocks that overlap, so that every n-gram is there once."""
    overlap = max(LENGTHS) - 1
    rows, pieces, size = [], [], 0
    for row, text in enumerate(pc.utf8_lower(texts.cast(pa.string()).fill_null(""))):
        text = text.as_py()
        for at in range(0, len(text), BLOCK):
            piece = text[at:at + BLOCK + overlap]
            if size + len(piece) > BLOCK and pieces:
                yield _hashed(rows, pieces)
                rows, pieces, size = [], [], 0
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield _hashed(rows, pieces)


def _hashed(rows: list[int], pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pad = "\0" * (max(LENGTHS) - 1)
    codes = np.frombuffer((pad.join(pieces) + pad).encode("utf-32-le", "replace"), np.uint32)
    lengths = np.array([len(piece) for piece in pieces]) + len(pad)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    total = len(codes) - len(pad)
    key = np.zeros(total, np.uint64)
    buckets = np.empty((total + len(pad), len(LENGTHS)), np.int32)
    buckets[total:] = 0
    for n in range(1, max(LENGTHS) + 1):
        key = (key + codes[n - 1:n - 1 + total] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        if n in LENGTHS:
            buckets[:total, LENGTHS.index(n)] = key >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.array(rows), starts * len(LENGTHS), buckets.reshape(-1)


@dataclass
class LanguageModel:
    """Log probabilities of n-gram buckets by language, and of the languages themselves."""

    languages: list[str]
    prior: np.ndarray
    grams: np.ndarray  # (BUCKETS, languages)

    def column(self, spark):
        """A function of a text column: ``struct<lang, score>`` with the likeliest language and
        its posterior probability. Null texts and texts without a letter are ``und`` with
        score 0, as is every text if no language was learned."""
        model = spark.sparkContext.broadcast(self)

        @arrow_udf("struct<lang:string, score:double>")
        def identify(texts: pa.Array) -> pa.Array:
            m = model.value
            total = np.tile(m.prior, (len(texts), 1))
            for rows, starts, buckets in grams(texts) if m.languages else ():
                for k in range(len(m.languages)):
                    found = np.add.reduceat(m.grams[:, k][buckets], starts, dtype=np.float64)
                    np.add.at(total[:, k], rows, found)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
            known = known.to_numpy(zero_copy_only=False) & bool(m.languages)
            lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            if known.any():
                total = total[known]
                best = total.argmax(axis=1)
                lang[known] = np.array(m.languages, object)[best]
                score[known] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)],
                                              ["lang", "score"])

        return identify


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang",
                       smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows with a text and a language.

    Each task counts its own n-grams by language and passes on one row per language and bucket,
    so the counts that are added up, and the model, depend on the number of languages only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = {}, {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for name in set(langs):
                own = np.flatnonzero(langs == name)
                total = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                seen[name] = seen.get(name, 0) + len(own)
                for _, _, buckets in grams(batch["text"].take(pa.array(own))):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for name, total in counts.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(some) + 1), pa.string()),
                 pa.array(np.append(some, -1)), pa.array(np.append(total[some], seen[name]))],
                ["lang", "bucket", "n"])

    counted = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
               .where("text is not null and lang is not null")
               .mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counted["bucket"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    texts, table = table[-1], table[:-1] + smoothing
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())),
                         np.log(table / table.sum(axis=0)).astype(np.float32))
