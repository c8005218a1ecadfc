"""Text, blank, key and money expressions (``Column -> Column``, all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character as Python's str.split() sees it: ASCII white space,
# the separators of Unicode (non-breaking and other wide spaces, line and paragraph
# separators), NEL and the four information separators.
WS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
# The same characters spelled out, for trimming by character set: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, NEL, no-break space, ogham space mark, en quad .. hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A number with an exponent: sign, digits before and after the point, exponent.
EXPONENT_FORM = r"^([+-]?)(?=\.?\d)(\d*)\.?(\d*)[eE]([+-]?\d+)$"

MONEY_TYPE = "decimal(18,2)"

# Placeholder parcel ids that can never be a lookup key (compared lower-cased, trimmed).
UNUSABLE_PARCEL_IDS = ("property appraiser", "timeshare", "", "multiple parcels", "multiple parcel", "nan")
# Street lines that can never be searched (compared lower-cased, trimmed).
UNUSABLE_STREETS = ("nan", "", "null, null null")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (Unicode included) from both ends.

    Trimming by character set looks only at the ends of the text, where a
    pattern would scan all of it.
    """
    return F.trim(col(c), F.lit(WS_CHARS))


def squish(c: Column | str) -> Column:
    """Every run of white space becomes one space; ends trimmed."""
    return F.trim(F.regexp_replace(col(c), f"{WS}+", " "))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value; NULL when empty or the text ``nan`` in any case."""
    v = strip_ws(c)
    return F.when((v == "") | (F.lower(v) == "nan"), F.lit(None).cast("string")).otherwise(v)


def is_blank(c: Column | str) -> Column:
    return blank_to_null(c).isNull()


def is_known(c: Column | str) -> Column:
    return blank_to_null(c).isNotNull()


def zero_fill(c: Column | str) -> Column:
    """Delivery form of a blank: ``'0'``; other values unchanged."""
    return F.when(is_blank(c), F.lit("0")).otherwise(col(c))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col(c), "[^0-9]", "")


def money(c: Column | str) -> Column:
    """Money text to ``decimal(18,2)``: keep digits and dots; anything else gives NULL.

    The sign is dropped with the other characters, so ``-$5.00`` reads as 5.00.
    """
    kept = F.regexp_replace(col(c), "[^0-9.]", "")
    return F.nullif(kept, F.lit("")).try_cast(MONEY_TYPE)


def repair_exponent(c: Column | str) -> Column:
    """Parcel id written in exponent form by a spreadsheet -> plain integer digits."""
    t = strip_ws(c)
    sign, whole, fraction = (F.regexp_extract(t, EXPONENT_FORM, i) for i in (1, 2, 3))
    shift = F.regexp_extract(t, EXPONENT_FORM, 4).try_cast("int")
    # The point moves right by ``shift``: digits it passes stay, missing ones are zeros.
    moved = F.rpad(F.concat(whole, fraction), F.greatest(F.length(whole) + shift, F.lit(0)), "0")
    digits = F.regexp_replace(moved, "^0+(?=.)", "")
    digits = F.when(digits == "", "0").otherwise(F.concat(F.when(digits != "0", F.replace(sign, F.lit("+"))).otherwise(""), digits))
    # Most ids have no 'e'; the patterns run only on those that do.
    readable = F.lower(t).contains("e") & t.rlike(EXPONENT_FORM) & (F.abs(t.try_cast("double")) < float("inf"))
    return F.when(readable, digits).otherwise(col(c))


def relabel_auction_type(c: Column | str) -> Column:
    """Raw auction type code to its display label; other values unchanged."""
    c = col(c)
    return F.when(c == "FORECLOSURE", "Foreclosure").when(c == "TAXDEED", "Tax Deed").otherwise(c)


def usable_parcel_key(c: Column | str) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.lower(strip_ws(c)).isin(*UNUSABLE_PARCEL_IDS)


def usable_street(c: Column | str) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.lower(strip_ws(c)).isin(*UNUSABLE_STREETS)


def clean_list(arr: Column) -> Column:
    """Trim every item of a text array and drop the blank ones, order kept."""
    return F.filter(F.transform(arr, lambda x: strip_ws(x)), lambda x: x != "")


def markup_clean(c: Column | str) -> Column:
    """Decode line-break tags, ``&amp;`` and ``&nbsp;`` in owner text."""
    c = F.replace(col(c), F.lit("<br/>"), F.lit("\n"))
    c = F.replace(c, F.lit("<br>"), F.lit("\n"))
    c = F.replace(c, F.lit("&amp;"), F.lit("&"))
    return F.replace(c, F.lit("&nbsp;"), F.lit(" "))
