"""Display text for dashboards: signed percentages, directions and indicator values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caravan.functions.numeric import col_, round_half_away

# Unit printed after an indicator total in millions, by display language.
MILLIONS_SUFFIX = {"en": "M", "ar": " مليون"}


def normalize_lang(lang: str | None) -> str:
    """'en' or 'ar'; anything else means English."""
    return lang if lang in ("en", "ar") else "en"


def fixed(c: Column | str, digits: int) -> Column:
    """The value rounded half away from zero and printed with exactly ``digits`` decimals,
    ASCII digits, '.' as separator and no grouping."""
    return F.format_string(f"%.{digits}f", round_half_away(c, digits))


def signed_percent(c: Column | str, digits: int = 2) -> Column:
    """'+10.00%' or '-2.00%': a leading '+' for zero or more, a trailing '%'."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(round_half_away(c, digits) >= 0, F.lit("+")).otherwise(F.lit("")),
                 fixed(c, digits), F.lit("%")))


def direction(c: Column | str) -> Column:
    """'up' for a change of zero or more, else 'down'."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None)).when(c >= 0, F.lit("up")).otherwise(F.lit("down"))


def indicator_display(code: Column | str, value: Column | str, lang: str = "en") -> Column:
    """Display text of an indicator value by the last dotted part of its code.

    ZG (growth rates): 2 decimals and '%'; ZS (shares): 1 decimal and '%'; TOTL (totals): the
    value in millions with 1 decimal and a unit; anything else: 2 decimals, no unit.
    """
    kind = F.element_at(F.split(col_(code), r"\."), -1)
    v = col_(value)
    suffix = MILLIONS_SUFFIX[normalize_lang(lang)]
    return (F.when(v.isNull(), F.lit(None))
            .when(kind == "ZG", F.concat(fixed(v, 2), F.lit("%")))
            .when(kind == "ZS", F.concat(fixed(v, 1), F.lit("%")))
            .when(kind == "TOTL", F.concat(
                fixed(v.cast("decimal(38,6)") / F.lit(1_000_000).cast("decimal(38,0)"), 1),
                F.lit(suffix)))
            .otherwise(fixed(v, 2)))
