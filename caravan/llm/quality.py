"""A text quality classifier: random-indexing word vectors pooled per document, a small network
and calibrated probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BUCKETS = 1 << 13
DIMENSIONS = 64
WINDOW = 2
HIDDEN = 32
FIT_ROWS = 6000
BLOCK = 1 << 17  # words handled at once
REPEAT = BUCKETS  # stands for a word that repeats the one before it
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def tokens(text: str) -> Column:
    """The words and runs of signs of a text, in order, as numbers of hash buckets."""
    found = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0))
    return F.transform(found, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def index_vectors() -> np.ndarray:
    """One sparse random vector per word: an eighth of its components are 1 or -1."""
    return np.random.Generator(np.random.PCG64(7)).choice(
        np.array([-1, 0, 1], np.float32), (BUCKETS + 1, DIMENSIONS), p=[1 / 16, 7 / 8, 1 / 16])


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each document and where each document starts (one entry more than
    documents). A word equal to the one before it becomes the word ``REPEAT``, so that pooling,
    which forgets the order of words, keeps repetition."""
    first = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
    words = lists.flatten().to_numpy()
    repeated = np.append(False, words[1:] == words[:-1])[:len(words)]
    repeated[first[first < len(words)]] = False
    return np.where(repeated, REPEAT, words), first


def pool(lists: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each document; zeros for one without words."""
    words, first = _flat(lists)
    out = np.zeros((len(lists), vectors.shape[1]), np.float32)
    for i in range(len(lists)):
        if first[i + 1] > first[i]:
            found, counts = np.unique(words[first[i]:first[i + 1]], return_counts=True)
            out[i] = counts @ vectors[found] / counts.sum()
    return out


def _add(total: np.ndarray, words: np.ndarray, vectors: np.ndarray, around: np.ndarray) -> None:
    """Adds the index vector of the word around it to each word's row."""
    if len(words):
        order = np.argsort(words, kind="stable")
        found, first = np.unique(words[order], return_index=True)
        total[found] += np.add.reduceat(vectors[around[order]], first)


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of the hidden layer, then of the last
    mean: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum((pooled - self.mean) / self.scale @ w1 + b1, 0)
        return (hidden @ w2 + b2) / self.temperature

    def column(self, spark):
        """A function of a column of :func:`tokens`: the probability that the text is good."""
        model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score(lists: pa.Array) -> pa.Array:
            logits = model.value.logits(pool(lists, model.value.vectors)).astype(np.float64)
            return pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

        return score.asNondeterministic()  # else a filter on the score computes it again


def fit_quality_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                      label: str = "quality", rows: int = FIT_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their id.

    Word vectors are the summed index vectors of the words around each word. A fifth of the
    documents is kept from training to set the temperature that calibrates the probabilities.
    With no usable labels every text scores 0.5. Repeated ids and null labels or ids are allowed;
    rows with a null label or id aren't learned from.
    """
    chosen = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(id).alias("labelled")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(rows))
    sample = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
              .select("id", "label", tokens("text").alias("tokens")))
    index = docs.sparkSession.sparkContext.broadcast(index_vectors())

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS + 1, DIMENSIONS), np.float32)
        for batch in batches:
            words, first = _flat(batch["tokens"])
            document = np.repeat(np.arange(len(batch)), np.diff(first))
            for step in range(1, WINDOW + 1):
                near = np.flatnonzero(document[step:] == document[:-step])
                for at in np.array_split(near, len(near) // BLOCK + 1):
                    _add(total, words[at], index.value, words[at + step])
                    _add(total, words[at + step], index.value, words[at])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = sample.select("tokens").coalesce(8).mapInArrow(contexts, "total binary")
    total = sum((np.frombuffer(r.total, np.float32) for r in parts.toLocalIterator()),
                np.zeros(index.value.size, np.float32)).reshape(index.value.shape)
    total = total + index.value
    vectors = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @arrow_udf("array<float>")
    def pooled(lists: pa.Array) -> pa.Array:
        return pa.array(list(pool(lists, shared.value)), pa.list_(pa.float32()))

    fitted = sample.select("id", "label", pooled("tokens").alias("x")).toPandas()
    fitted = fitted.sort_values("id", kind="stable")
    x = np.array(fitted["x"].tolist(), np.float32).reshape(-1, DIMENSIONS)
    return _train(vectors, x, fitted["label"].to_numpy(np.float32))


def _train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, epochs: int = 60,
           rate: float = 3e-3) -> QualityModel:
    random = np.random.Generator(np.random.PCG64(11))
    order = random.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    layers = [random.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
              np.zeros(HIDDEN), np.zeros(())]
    if not len(used):
        return QualityModel(vectors, layers, np.zeros(DIMENSIONS), np.ones(DIMENSIONS))
    layers[2] = random.normal(0, HIDDEN ** -0.5, HIDDEN)
    model = QualityModel(vectors, layers, x[used].mean(axis=0), x[used].std(axis=0) + 1e-3)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 64)):
            step += 1
            inputs = (x[batch] - model.mean) / model.scale
            hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
            error = (_sigmoid(hidden @ layers[2] + layers[3]) - y[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [inputs.T @ back + 1e-3 * layers[0], back.sum(axis=0),
                      hidden.T @ error + 1e-3 * layers[2], error.sum()]
            for i, slope in enumerate(slopes):
                first, second = moments[i]
                first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
                moments[i] = first, second
                layers[i] = layers[i] - rate * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = model.logits(x[held])
        grid = np.geomspace(0.25, 8, 60)
        model.temperature = float(min(grid, key=lambda t: _loss(logits / t, y[held])))
    return model


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))
