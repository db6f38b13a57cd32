"""What JSON responses consist of: the path and type of every value, and since when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEEPER = "deeper"  # stands for the type of a value below the levels looked at


def value_types(responses: DataFrame, keys: Sequence[str], doc: str = "doc", levels: int = 8
                ) -> DataFrame:
    """``(*keys, path, type)``: each kind of value that a parsed response holds, once.

    ``$`` is the whole response; ``.name`` leads to an object's value and ``[]`` to any element of an
    array. Types are object, array, string, number, boolean and null. Each level replaces the
    objects and arrays reached so far by themselves and their members, so a response is parsed once
    and stays within its task; where some go deeper than ``levels``, twice as many are looked at.
    """
    found = responses.select(*keys, F.lit("$").alias("path"), F.lit(None).cast("string").alias("type"),
                             F.col(doc).alias("value")).where(F.col("value").isNotNull())
    for _ in range(levels):
        found = found.select(*keys, F.inline(F.when(F.col("type").isNull(), _opened()).otherwise(
            F.array(F.struct("path", "type", "value")))))
    found = (found.select(*keys, "path", F.coalesce("type", F.lit(DEEPER)).alias("type")).distinct()
             .checkpoint(eager=True))
    if found.where(F.col("type") == DEEPER).isEmpty():
        return found
    return value_types(responses, keys, doc, 2 * levels)


def _opened() -> Column:
    """A value with its type, and its members, whose types are still open."""
    value = F.col("value")
    members = F.try_variant_get(value, "$", "map<string,variant>")
    elements = F.try_variant_get(value, "$", "array<variant>")
    scalar = F.schema_of_variant(value)
    kind = (F.when(F.is_variant_null(value), "null").when(members.isNotNull(), "object")
            .when(elements.isNotNull(), "array").when(scalar == "STRING", "string")
            .when(scalar == "BOOLEAN", "boolean").otherwise("number"))
    no_type, done = F.lit(None).cast("string"), F.lit(None).cast("variant")

    def member(path: Column, of: Column) -> Column:
        return F.struct(path.alias("path"), no_type.alias("type"), of.alias("value"))

    inside = (F.when(members.isNotNull(), F.transform(F.map_entries(members), lambda e: member(
        F.concat("path", F.lit("."), e["key"]), e["value"])))
        .when(elements.isNotNull(), F.transform(elements, lambda e: member(
            F.concat("path", F.lit("[]")), e))).otherwise(F.array()))
    return F.concat(F.array(F.struct("path", kind.alias("type"), done.alias("value"))), inside)
