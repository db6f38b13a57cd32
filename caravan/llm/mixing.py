"""Mixing sources to target weights: iterative proportional fitting and calibrated sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caravan.llm.scratch import Scratch

TEMPER = 0.7
KEEP = 0.8
ROUNDS = 20
TOLERANCE = 0.01
MARGINS = ("source", "lang", "topic")


def topic(text: str = "text") -> Column:
    """A coarse topic told by plain marks in the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (F.when(body.rlike(r"(?i)licen[cs]ed? |copyright"), "legal")
            .when(body.rlike(r"[\w.]@\w|\d{3}[ .-]\d{3,4}"), "contact")
            .when(body.rlike(r"\|[^|\n]*\|"), "table")
            .otherwise("prose"))


def _cells(docs: DataFrame, source: str, lang: str, text: str) -> list[Column]:
    return [F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
            F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
            topic(text).alias("topic")]


def tempered(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """``(margin, share)``: today's token shares raised to ``power`` and scaled to one, which
    draws large sources, languages and topics down and small ones up."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("p"))
    return sums.select(margin, (F.col("p") / sums.agg(F.sum("p")).scalar()).alias("share"))


def fitted_rates(cells: DataFrame, targets: Mapping[str, DataFrame], scratch: Scratch,
                 keep: float = KEEP, rounds: int = ROUNDS,
                 tolerance: float = TOLERANCE) -> DataFrame:
    """The cells ``(source, lang, topic, tokens)`` with ``weight``, the tokens that each should
    have, and ``probability``, with which to keep its documents.

    Weights start as the tokens and are scaled to one marginal after the other until every
    marginal is within ``tolerance`` of its target, or for ``rounds`` rounds. Probabilities are
    in proportion to weight over tokens, at most one, and as high as they can be with ``keep`` of
    all tokens expected to stay.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    targets = {name: scratch.table(target) for name, target in targets.items()}
    fitted = scratch.table(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(rounds):
        off = F.lit(0.0)
        for margin, target in targets.items():
            factors = (fitted.groupBy(margin).agg(F.sum("weight").alias("now")).join(target, margin)
                       .select(margin, (F.col("share") * total / F.col("now")).alias("factor")))
            fitted = (fitted.withColumn("off", off).join(factors, margin)
                      .withColumn("weight", F.col("weight") * F.col("factor"))
                      .withColumn("off", F.greatest("off", F.abs(F.col("factor") - 1)))
                      .drop("factor"))
            off = F.col("off")
        fitted = scratch.table(fitted.select(*cells.columns, "weight", "off"))
        worst = fitted.agg(F.max("off")).first()[0]
        fitted = fitted.drop("off")
        if worst is None or worst < tolerance:
            break
    rate = F.col("weight") / F.col("tokens")
    steps = fitted.withColumn("scale", F.explode(F.expr(
        "transform(sequence(-160, 160), i -> pow(double(2), i / 16))")))
    scale = (steps.groupBy("scale")
             .agg(F.sum(F.least(F.lit(1.0), rate * F.col("scale")) * F.col("tokens")).alias("kept"))
             .where(F.col("kept") <= keep * total).agg(F.max("scale")).first()[0] or 1.0)
    return fitted.withColumn("probability", F.least(F.lit(1.0), rate * scale))


def mixture(docs: DataFrame, source: str = "source", lang: str = "lang", text: str = "text",
            targets: Mapping[str, DataFrame] | None = None, **options) -> DataFrame:
    """The fitted cells of a corpus, one row per source, language and topic.

    ``targets`` gives ``(margin, share)`` for ``source``, ``lang`` and ``topic``; a margin without
    one gets its tempered shares. A token is a run of anything but white space. Null sources and
    languages count as empty; a document without tokens weighs as one token, so that it has a
    probability too.
    """
    with Scratch(docs.sparkSession, "mixture") as scratch:
        tokens = F.greatest(F.lit(1), F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")),
                                                 F.lit(1)))
        cells = scratch.table(docs.select(*_cells(docs, source, lang, text), tokens.alias("n"))
                              .groupBy(*MARGINS).agg(F.sum("n").alias("tokens")))
        wanted = {m: (targets or {}).get(m) or tempered(cells, m) for m in MARGINS}
        return scratch.result(fitted_rates(cells, wanted, scratch, **options))


def draw(id: str = "doc_id", seed: int = 0) -> Column:
    """A number from 0 to 1 that depends on the id and the seed alone, so that a document that
    is read again after a failure gets the same one."""
    return F.pmod(F.xxhash64(F.col(id), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def sampled(docs: DataFrame, cells: DataFrame, id: str = "doc_id", source: str = "source",
            lang: str = "lang", text: str = "text", seed: int = 0) -> DataFrame:
    """The columns id, source, lang, topic and probability of every document, and ``kept``."""
    keyed = docs.select(F.col(id).alias(id), *_cells(docs, source, lang, text))
    return (keyed.join(cells.select(*MARGINS, "probability"), list(MARGINS))
            .select(id, *MARGINS, "probability",
                    (draw(id, seed) < F.col("probability")).alias("kept")))


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", lang: str = "lang",
        text: str = "text", seed: int = 0, **options) -> DataFrame:
    """A sample of the documents whose tokens are mixed to the target weights."""
    cells = mixture(docs, source, lang, text, **options).select(
        *(F.col(m).alias(f"cell_{m}") for m in MARGINS), "probability")
    same = [own == cells[f"cell_{m}"] for m, own in zip(MARGINS, (
        F.coalesce(docs[source].cast("string"), F.lit("")),
        F.coalesce(docs[lang].cast("string"), F.lit("")), topic(text)))]
    return docs.join(cells, same[0] & same[1] & same[2] & (draw(id, seed) < cells["probability"]),
                     "left_semi")
