"""Owner-name expressions: token and comma splits, list splits, first-three spread."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.text import clean_list, col, is_blank, squish, strip_ws

# Separators of several owners in one text, as the lookup sources write them:
# '&', the word AND in any case (also inside a word, as those sources split it), or a line break.
OWNER_SPLIT_COMPAT = r"(?i)&|AND|\n"
# The same separators with AND taken as a whole word only.
OWNER_SPLIT_WORD = r"(?i)&|\bAND\b|\n"


def name_by_space(name: Column | str) -> tuple[Column, Column]:
    """First white-space token (commas removed) and the rest joined by one space."""
    tokens = F.split(squish(name), " ")
    first = F.replace(F.element_at(tokens, 1), F.lit(","), F.lit(""))
    rest = F.array_join(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), " ")
    return first, rest


def name_by_comma(name: Column | str, trim: bool = True, on_missing: str = "empty") -> tuple[Column, Column]:
    """``LAST, FIRST`` -> (last, first).

    Without a comma, ``on_missing="empty"`` gives two empty texts and
    ``on_missing="whole"`` gives the whole text as last name and an empty first name.
    """
    n = col(name)
    has = F.instr(n, ",") > 0
    last = F.substring_index(n, ",", 1)
    first = F.substring(n, F.instr(n, ",") + 1, F.length(n))
    if trim:
        last, first = strip_ws(last), strip_ws(first)
    if on_missing == "whole":
        return F.when(has, last).otherwise(n), F.when(has, first).otherwise(F.lit(""))
    return F.when(has, last).otherwise(F.lit("")), F.when(has, first).otherwise(F.lit(""))


def name_by_comma_reversed(name: Column | str) -> tuple[Column, Column]:
    """``FIRST, REST...`` -> (first, rest): first part trimmed, other parts trimmed and
    joined by one space."""
    parts = F.split(col(name), ",")
    first = strip_ws(F.element_at(parts, 1))
    rest = F.array_join(
        F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: strip_ws(x)), " "
    )
    return first, rest


def split_names(text: Column | str, pattern: str) -> Column:
    """Split owner text on ``pattern`` (regex), trim, drop blanks."""
    return clean_list(F.split(col(text), pattern))


def split_names_two_level(text: Column | str, pattern: str = OWNER_SPLIT_COMPAT) -> Column:
    """Split on ``pattern``, then every part on ',', flattened; pieces untrimmed."""
    return F.flatten(F.transform(F.split(col(text), pattern), lambda p: F.split(p, ",")))


def first_three(names: Column) -> tuple[Column, Column, Column]:
    """full name and the two alternates from a name list (NULL when absent)."""
    return tuple(F.try_element_at(names, F.lit(i)) for i in (1, 2, 3))


def final_name_split(full: Column | str, first: Column | str, last: Column | str,
                     alt1: Column | str, alt2: Column | str) -> dict[str, Column]:
    """Last pass over delivered names.

    Exactly two comma parts give first and last name (full name kept); three or
    more give full name and both alternates; otherwise all values stay.
    """
    full, first, last, alt1, alt2 = (col(c) for c in (full, first, last, alt1, alt2))
    parts = F.split(full, ",")
    n = F.when(is_blank(full), F.lit(0)).otherwise(F.size(parts))
    p = [strip_ws(F.try_element_at(parts, F.lit(i))) for i in (1, 2, 3)]
    two, many = n == 2, n >= 3
    return {
        "full_name": F.when(many, p[0]).otherwise(full),
        "first_name": F.when(two, p[0]).otherwise(first),
        "last_name": F.when(two, p[1]).otherwise(last),
        "alternate_defendant_1": F.when(many, p[1]).otherwise(alt1),
        "alternate_defendant_2": F.when(many, p[2]).otherwise(alt2),
    }
