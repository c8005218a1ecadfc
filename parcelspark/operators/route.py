"""Routing of handed-off records and the corrections taken from the second source.

Branches (a plain ``when`` chain, no UDF):

* ``b1`` assessed and judgment present and the parcel id usable as a key;
* ``b2`` not b1, both amounts present and the street usable;
* ``b3`` not b1/b2 and the assessed value missing (recover it);
* ``b4`` everything else (passed through).

For b1/b2 the cleaned amounts are compared: ``lt``, ``gt``, ``eq``, or
``unparsed`` when either amount does not clean to a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.address import join_lines, mailing_lines
from parcelspark.functions.names import final_name_split, split_names_two_level
from parcelspark.functions.text import is_blank, is_known, money, strip_ws, usable_parcel_key, usable_street

# Routes whose records consult the second source.
LOOKUP_ROUTES = ("lt", "gt", "b3")


def route_columns(df: DataFrame) -> DataFrame:
    """Add ``branch``, ``route``, ``assessed_amount`` and ``judgment_amount``."""
    a, j = F.col("assessed_value"), F.col("final_judgment_amount")
    both = ~is_blank(a) & ~is_blank(j)
    b1 = both & usable_parcel_key("parcel_id")
    b2 = ~b1 & both & usable_street("property_street")
    b3 = ~b1 & ~b2 & is_blank(a)
    branch = F.when(b1, "b1").when(b2, "b2").when(b3, "b3").otherwise("b4")
    am, jm = money(a), money(j)
    compared = (
        F.when(am.isNull() | jm.isNull(), "unparsed")
        .when(am < jm, "lt")
        .when(am > jm, "gt")
        .otherwise("eq")
    )
    route = F.when(b1 | b2, compared).when(b3, "b3").otherwise("b4")
    return df.withColumns(
        {"branch": branch, "route": route, "assessed_amount": am, "judgment_amount": jm}
    )


def missing_owner(df: DataFrame) -> DataFrame:
    """Owner lookup wanted unless both name and address are known."""
    return df.withColumn(
        "missing_owner", ~(is_known("full_name") & is_known("current_address"))
    )


def owner_from_match(prefix: str = "match_") -> dict[str, F.Column]:
    """Owner fields derived from the matched second-source row."""
    pieces = split_names_two_level(F.col(f"{prefix}owner_name"))
    n = F.size(pieces)
    return {
        "m_full_name": F.when(n >= 2, F.element_at(pieces, 1)).otherwise(F.col(f"{prefix}owner_name")),
        "m_alt1": F.when(n >= 2, F.element_at(pieces, 2)),
        "m_alt2": F.when(n >= 3, F.element_at(pieces, 3)),
        "m_address": F.when(
            F.col(f"{prefix}mailing_address").isNotNull(),
            join_lines(mailing_lines(F.col(f"{prefix}mailing_address")), " "),
        ),
    }


def decide(df: DataFrame) -> DataFrame:
    """Add ``matched``, ``take_value``, ``take_owner`` and ``take_recovered``.

    Expects the columns of :func:`route_columns`, :func:`missing_owner` and the
    ``match_*`` columns of the prioritised match.
    """
    route, miss = F.col("route"), F.col("missing_owner")
    matched = F.col("match_lookup_id").isNotNull()
    return df.withColumns(
        {
            "matched": matched,
            "take_value": (route == "lt") | ((route == "gt") & miss),
            "take_owner": miss & route.isin("lt", "gt"),
        }
    )


def reconcile(df: DataFrame) -> DataFrame:
    """Apply value and owner corrections, then the final name split.

    ``lt``: assessed := just value (when it cleans); owner refilled when missing.
    ``gt``: only when the owner is missing, owner refilled and assessed := just value.
    ``b3``: assessed := the matched assessed value; owner refilled when missing.
    ``eq``, ``unparsed``, ``b4`` and unmatched records keep their values.
    """
    df = decide(df).withColumns(owner_from_match())
    route, matched = F.col("route"), F.col("matched")
    just = money("match_just_value")
    recovered = money("match_assessed_value")
    refill = matched & F.col("missing_owner") & route.isin(*LOOKUP_ROUTES)
    assessed = (
        F.when(F.col("take_value") & just.isNotNull(), just)
        .when((route == "b3") & matched, recovered)
        .otherwise(F.col("assessed_amount"))
    )
    named = refill & is_known("match_owner_name")
    names = final_name_split(
        F.when(named, F.col("m_full_name")).otherwise(F.col("full_name")),
        "first_name",
        "last_name",
        F.when(named, F.col("m_alt1")).otherwise(F.col("alternate_defendant_1")),
        F.when(named, F.col("m_alt2")).otherwise(F.col("alternate_defendant_2")),
    )
    addressed = refill & is_known("match_mailing_address")
    return df.withColumns(
        {
            "new_assessed": assessed,
            **{f"new_{k}": v for k, v in names.items()},
            "new_current_address": F.when(addressed, F.col("m_address")).otherwise(F.col("current_address")),
            "matched_lookup_id": F.col("match_lookup_id"),
        }
    )
