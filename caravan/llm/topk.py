"""Exact top-k search by inner product: every query against every vector, term at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES = 512
ROWS = 8192


def quantized(vector: str, scale: int = 1024) -> F.Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null
    or not finite."""
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(parts, lambda x: F.floor(x * scale)))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the largest
    inner product, ties to the smaller id. Both tables have ``(id, vector)`` with whole numbers;
    a vector with the query's own id is no candidate, and rows with a null id or vector take no
    part. Vectors may differ in length; missing components count as zero.

    Both tables are dealt into blocks of bounded size by a hash of the id. Each pair of blocks is
    one task's work; it passes on ``k`` rows per query, which are merged by query.
    """
    queries, vectors = (df.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
                        .select("id", F.col("vector").cast("array<bigint>").alias("vector"))
                        for df in (queries, vectors))
    q_blocks = max(1, -(-queries.count() // QUERIES))
    v_blocks = max(1, -(-vectors.count() // ROWS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    asked = dealt(queries, "q_block", q_blocks, "v_block", v_blocks)
    found = dealt(vectors, "v_block", v_blocks, "q_block", q_blocks)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        ids, scores = _scores(asked, found)
        out = [_best(q, ids, row, k) for q, row in zip(asked["id"].to_numpy(), scores)]
        columns = [np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*out)]
        return pa.table(columns or [[], [], []], schema=schema)

    best = (asked.groupBy("q_block", "v_block").cogroup(found.groupBy("q_block", "v_block"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _terms(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and weight of everything that isn't zero, by component."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(terms, kind="stable")
    order = order[weights[order] != 0]
    return rows[order], terms[order], weights[order]


def _scores(asked: pa.Table, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the vectors, and their dense score arrays, one for each query."""
    scores = np.zeros((asked.num_rows, found.num_rows), np.int64)
    if scores.size:
        q_rows, q_terms, q_weights = _terms(asked)
        rows, terms, weights = _terms(found)
        for term in np.unique(q_terms):
            a, b = np.searchsorted(q_terms, [term, term + 1])
            c, d = np.searchsorted(terms, [term, term + 1])
            where = slice(None) if d - c == found.num_rows else rows[c:d]
            for query, weight in zip(q_rows[a:b], q_weights[a:b]):
                scores[query, where] += weight * weights[c:d]
    return found["id"].to_numpy(), scores


def _best(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    others = ids != query
    ids, scores = ids[others], scores[others]
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        high = scores >= least
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:k]
    return np.full(len(order), query), ids[order], scores[order]
