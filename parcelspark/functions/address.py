"""Address expressions: street/city/state/zip from listing lines, mailing-line joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.text import clean_list, col, strip_ws

DEFAULT_STATE = "FL"


def _state_zip(line: Column) -> tuple[Column, Column, Column]:
    city = strip_ws(F.substring_index(line, ",", 1))
    state = strip_ws(F.substring_index(F.substring_index(line, ",", -1), "-", 1))
    zip_ = strip_ws(
        F.when(F.instr(line, "-") > 0, F.substring_index(line, "-", -1)).otherwise(
            F.substring_index(line, ",", -1)
        )
    )
    return city, state, zip_


def address_two_part(street_line: Column | str, city_line: Column | str) -> dict[str, Column]:
    """Street line plus ``CITY, ST- ZIP`` line.

    zip is the text after the last '-' (so a zip+4 gives only the 4 digits), or
    after the last ',' when there is no '-'; an all-digit state becomes FL.
    """
    p1, p2 = col(street_line), col(city_line)
    city, state, zip_ = _state_zip(p2)
    state = F.when(state.rlike("^[0-9]+$"), F.lit(DEFAULT_STATE)).otherwise(state)
    return {
        "address": strip_ws(F.concat_ws(" ", p1, p2)),
        "street": strip_ws(p1),
        "city": city,
        "state": state,
        "zip": zip_,
    }


def address_one_part(line: Column | str) -> dict[str, Column]:
    """A single line: parts only when it has both ',' and '-'; street stays empty."""
    p1 = col(line)
    city, state, zip_ = _state_zip(p1)
    full = (F.instr(p1, ",") > 0) & (F.instr(p1, "-") > 0)
    empty = F.lit("")
    return {
        "address": strip_ws(p1),
        "street": empty,
        "city": F.when(full, city).otherwise(empty),
        "state": F.when(full, state).otherwise(empty),
        "zip": F.when(full, zip_).otherwise(empty),
    }


def mailing_lines(text: Column | str, sep: str = "<br>") -> Column:
    """Lines of a mailing address text: split on ``sep``, trimmed, blanks dropped."""
    return clean_list(F.split(col(text), sep))


def join_lines(lines: Column, sep: Column | str = " ") -> Column:
    """Address lines joined by ``sep`` (a column when the separator comes per rule)."""
    if isinstance(sep, str):
        return F.array_join(lines, sep)
    return F.reduce(
        lines,
        F.lit(None).cast("string"),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(F.concat(acc, sep, x)),
    )


def last_two(lines: Column) -> Column:
    """The last two lines, or NULL when there are fewer than two."""
    return F.when(F.size(lines) >= 2, F.slice(lines, -2, 2))
