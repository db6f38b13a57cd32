"""JSON expressions over response bodies, built on Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; invalid or truncated JSON and HTML error pages
give null instead of failing the job. Fields are then read with ``try_variant_get``, which
returns null for an absent path or a value of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caravan.functions.numeric import col_


def parse(body: Column | str) -> Column:
    """The parsed document, or null when the text is null or not one valid JSON value.

    The parser stops after the first value and ignores what follows, so the text is parsed as
    the only member of an object and as the only element of an array: text that closes the one
    early cannot close the other. Objects that repeat a key parse only when the session has
    ``spark.sql.variant.allowDuplicateKeys`` set; the last value then counts.
    """
    text = col_(body)
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(element.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def get(doc: Column | str, path: str, type_: str) -> Column:
    """The value at ``path`` cast to ``type_``; null when absent, JSON null or not castable."""
    return F.try_variant_get(col_(doc), path, type_)


def has(doc: Column | str, path: str) -> Column:
    """True when ``path`` exists, even if its value is JSON null."""
    return F.try_variant_get(col_(doc), path, "variant").isNotNull()
