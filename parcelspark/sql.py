"""Text pieces shared by the DuckDB reference SQL of the queries.

Each query module states its reference SQL as a top-level constant next to the
query; these helpers only spell the common expressions once so that every
constant reads the same way the Spark expressions do.
"""

from __future__ import annotations

# One white-space character (see parcelspark.functions.text.WS), RE2 spelling.
WS_RE2 = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


def squish(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS_RE2}+', ' ', 'g'))"


def blank_to_null(x: str) -> str:
    v = strip_ws(x)
    return f"(CASE WHEN {v} = '' OR lower({v}) = 'nan' THEN NULL ELSE {v} END)"


def is_blank(x: str) -> str:
    return f"({blank_to_null(x)} IS NULL)"


def money(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,2))"


def usable_parcel_key(x: str) -> str:
    return (
        f"({x} IS NOT NULL AND lower({strip_ws(x)}) NOT IN "
        "('property appraiser', 'timeshare', '', 'multiple parcels', 'multiple parcel', 'nan'))"
    )


def usable_street(x: str) -> str:
    return f"({x} IS NOT NULL AND lower({strip_ws(x)}) NOT IN ('nan', '', 'null, null null'))"


def url_host(x: str) -> str:
    return f"(CASE WHEN strpos({x}, '://') > 0 THEN regexp_extract({x}, '://([^/?#]*)', 1) END)"


def clean_list(arr: str) -> str:
    return f"list_filter(list_transform({arr}, lambda x: {strip_ws('x')}), lambda x: x <> '')"


def lines_br(x: str) -> str:
    return clean_list(f"string_split({x}, '<br>')")


def route(a: str, j: str, pid: str, street: str) -> tuple[str, str]:
    """(branch, route) of a record from its assessed and judgment texts, id and street."""
    both = f"(NOT {is_blank(a)} AND NOT {is_blank(j)})"
    b1 = f"({both} AND {usable_parcel_key(pid)})"
    b2 = f"(NOT {b1} AND {both} AND {usable_street(street)})"
    b3 = f"(NOT {b1} AND NOT {b2} AND {is_blank(a)})"
    branch = f"CASE WHEN {b1} THEN 'b1' WHEN {b2} THEN 'b2' WHEN {b3} THEN 'b3' ELSE 'b4' END"
    compared = (
        f"CASE WHEN {money(a)} IS NULL OR {money(j)} IS NULL THEN 'unparsed' "
        f"WHEN {money(a)} < {money(j)} THEN 'lt' WHEN {money(a)} > {money(j)} THEN 'gt' ELSE 'eq' END"
    )
    return branch, f"CASE WHEN {b1} OR {b2} THEN {compared} WHEN {b3} THEN 'b3' ELSE 'b4' END"


def repair_exponent(x: str) -> str:
    t = strip_ws(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '[eE]') AND TRY_CAST({t} AS DOUBLE) IS NOT NULL "
        f"THEN CAST(CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) AS VARCHAR) ELSE {x} END)"
    )


def relabel_auction_type(x: str) -> str:
    return f"(CASE WHEN {x} = 'FORECLOSURE' THEN 'Foreclosure' WHEN {x} = 'TAXDEED' THEN 'Tax Deed' ELSE {x} END)"


def delivery_value(x: str) -> str:
    return f"coalesce({blank_to_null(x)}, '0')"
