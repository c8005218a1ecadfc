"""Jobs over handed-off records (``auction_items``): cleaning, keys, names, routes.

Every job reads only the columns it needs (the scan prunes the rest) and is a
narrow select, or one aggregation on a near-unique key, so each scales linearly
with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark import sql as S
from parcelspark.functions import names as N
from parcelspark.functions.text import (
    blank_to_null,
    is_blank,
    money,
    relabel_auction_type,
    repair_exponent,
    strip_ws,
    usable_parcel_key,
    usable_street,
    zero_fill,
)
from parcelspark.functions.urls import listing_link, url_host
from parcelspark.operators.lookup import with_alias
from parcelspark.operators.route import LOOKUP_ROUTES, missing_owner, route_columns
from parcelspark.schema import ITEM_COLUMNS
from parcelspark.sources.headed_csv import read_by_header
from parcelspark.sources.tables import read_table


def _items(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "auction_items", columns)


def import_handoff_csv(spark: SparkSession, path: str) -> DataFrame:
    """Handed-off CSV files of any column layouts at ``path`` as one all-text record table.

    Blank texts become NULL; all others stay as written. See ``read_by_header``.
    """
    rows = read_by_header(spark, path, ITEM_COLUMNS)
    return rows.select(*[F.when(~is_blank(c), F.col(c)).alias(c) for c in ITEM_COLUMNS])


def auction_type_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label and row count of every raw auction type value."""
    df = _items(spark, tables_dir, ["auction_state"])
    return df.groupBy("auction_state").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "auction_state", relabel_auction_type("auction_state").alias("label"), "n_rows"
    )


AUCTION_TYPE_RELABEL_SQL = """
SELECT auction_state,
       CASE WHEN auction_state = 'FORECLOSURE' THEN 'Foreclosure'
            WHEN auction_state = 'TAXDEED' THEN 'Tax Deed' ELSE auction_state END AS label,
       count(*) AS n_rows
FROM auction_items GROUP BY auction_state
"""

BLANK_COLUMNS = ("property_address", "full_name", "current_address", "parcel_id", "assessed_value")


def blank_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank text (white space only, or ``nan``) becomes NULL; counts the blanks."""
    df = _items(spark, tables_dir, ["auction_link", *BLANK_COLUMNS])
    cleaned = df.select("auction_link", *[blank_to_null(c).alias(c) for c in BLANK_COLUMNS])
    n_blank = sum(F.col(c).isNull().cast("int") for c in BLANK_COLUMNS)
    return cleaned.withColumn("n_blank", n_blank.cast("int"))


BLANK_NORMALIZE_SQL = f"""
SELECT auction_link,
       {', '.join(f'{S.blank_to_null(c)} AS {c}' for c in BLANK_COLUMNS)},
       CAST({' + '.join(f'CAST({S.is_blank(c)} AS INTEGER)' for c in BLANK_COLUMNS)} AS INTEGER) AS n_blank
FROM auction_items
"""


def money_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of every distinct money text (digits and dots kept; sign lost)."""
    df = _items(spark, tables_dir, ["final_judgment_amount"]).filter(F.col("final_judgment_amount").isNotNull())
    return df.distinct().select("final_judgment_amount", money("final_judgment_amount").alias("amount"))


MONEY_CLEAN_SQL = f"""
SELECT final_judgment_amount, {S.money('final_judgment_amount')} AS amount
FROM (SELECT DISTINCT final_judgment_amount FROM auction_items WHERE final_judgment_amount IS NOT NULL)
"""


def exponent_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel ids in exponent form back to plain digits; others unchanged."""
    df = _items(spark, tables_dir, ["parcel_id"]).filter(F.col("parcel_id").isNotNull()).distinct()
    return df.select("parcel_id", repair_exponent("parcel_id").alias("repaired"))


EXPONENT_ID_REPAIR_SQL = f"""
SELECT parcel_id,
       CASE WHEN regexp_matches({S.strip_ws('parcel_id')}, '[eE]')
                 AND TRY_CAST({S.strip_ws('parcel_id')} AS DOUBLE) IS NOT NULL
            THEN CAST(CAST(trunc(TRY_CAST({S.strip_ws('parcel_id')} AS DOUBLE)) AS BIGINT) AS VARCHAR)
            ELSE parcel_id END AS repaired
FROM (SELECT DISTINCT parcel_id FROM auction_items WHERE parcel_id IS NOT NULL)
"""


def name_by_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First token and the rest of every distinct known full name."""
    df = _items(spark, tables_dir, ["full_name"]).filter(~is_blank("full_name")).distinct()
    first, rest = N.name_by_space("full_name")
    return df.select("full_name", first.alias("first"), rest.alias("rest"))


def final_name_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final pass over delivered names (two comma parts / three or more)."""
    cols = ["full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2"]
    df = _items(spark, tables_dir, ["auction_link", *cols])
    out = N.final_name_split(*cols)
    return df.select("auction_link", *[out[c].alias(c) for c in cols])


def missing_owner_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a record needs an owner lookup (name or address unknown)."""
    df = _items(spark, tables_dir, ["auction_link", "case_number", "full_name", "current_address"])
    return missing_owner(df).select("auction_link", "case_number", "missing_owner")


MISSING_OWNER_FLAG_SQL = f"""
SELECT auction_link, case_number,
       NOT ({S.blank_to_null('full_name')} IS NOT NULL AND {S.blank_to_null('current_address')} IS NOT NULL)
         AS missing_owner
FROM auction_items
"""

ZERO_FILL_COLUMNS = ("full_name", "assessed_value", "parcel_id", "sale_amount", "grantor")


def zero_fill_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values become the text '0' for delivery; other values unchanged."""
    df = _items(spark, tables_dir, ["auction_link", *ZERO_FILL_COLUMNS])
    return df.select("auction_link", *[zero_fill(c).alias(c) for c in ZERO_FILL_COLUMNS])


ZERO_FILL_DELIVERY_SQL = f"""
SELECT auction_link,
       {', '.join(f"CASE WHEN {S.is_blank(c)} THEN '0' ELSE {c} END AS {c}" for c in ZERO_FILL_COLUMNS)}
FROM auction_items
"""


def usable_parcel_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each distinct parcel id (NULL included) can be a lookup key."""
    df = _items(spark, tables_dir, ["parcel_id"]).distinct()
    return df.select("parcel_id", usable_parcel_key("parcel_id").alias("usable"))


USABLE_PARCEL_KEY_SQL = f"""
SELECT parcel_id, {S.usable_parcel_key('parcel_id')} AS usable
FROM (SELECT DISTINCT parcel_id FROM auction_items)
"""


def usable_street_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each distinct street line (NULL included) can be searched."""
    df = _items(spark, tables_dir, ["property_street"]).distinct()
    return df.select("property_street", usable_street("property_street").alias("usable"))


USABLE_STREET_SQL = f"""
SELECT property_street, {S.usable_street('property_street')} AS usable
FROM (SELECT DISTINCT property_street FROM auction_items)
"""


def row_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row de-duplication (all 24 columns, NULL equals NULL) with copy counts."""
    df = _items(spark, tables_dir)
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies")).select(
        "auction_link", "case_number", "parcel_id", "appended_at", "n_copies"
    )


ROW_DISTINCT_SQL = f"""
SELECT auction_link, case_number, parcel_id, appended_at, count(*) AS n_copies
FROM auction_items GROUP BY ALL_COLUMNS
""".replace("ALL_COLUMNS", ", ".join([*ITEM_COLUMNS, "appended_at"]))


def normalize_handoff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, trimmed records: real NULLs, repaired ids, decimal money, dates."""
    cols = [
        "auction_link", "case_number", "county", "auction_date", "auction_state", "auction_status",
        "parcel_id", "final_judgment_amount", "assessed_value", "sale_amount", "property_street",
        "full_name", "current_address", "appended_at",
    ]
    df = _items(spark, tables_dir, cols)
    t = {c: blank_to_null(c) for c in cols if c != "appended_at"}
    return df.select(
        t["auction_link"].alias("auction_link"),
        t["case_number"].alias("case_number"),
        t["county"].alias("county"),
        F.try_to_date(t["auction_date"], "MM/dd/yyyy").alias("auction_date"),
        relabel_auction_type(t["auction_state"]).alias("auction_state"),
        t["auction_status"].alias("auction_status"),
        repair_exponent(t["parcel_id"]).alias("parcel_id"),
        money(t["final_judgment_amount"]).alias("final_judgment_amount"),
        money(t["assessed_value"]).alias("assessed_value"),
        money(t["sale_amount"]).alias("sale_amount"),
        t["property_street"].alias("property_street"),
        t["full_name"].alias("full_name"),
        t["current_address"].alias("current_address"),
        "appended_at",
    )


def _typed(c: str) -> str:
    return S.blank_to_null(c)


NORMALIZE_HANDOFF_ROWS_SQL = f"""
SELECT {_typed('auction_link')} AS auction_link, {_typed('case_number')} AS case_number,
       {_typed('county')} AS county,
       CAST(try_strptime({_typed('auction_date')}, '%m/%d/%Y') AS DATE) AS auction_date,
       {S.relabel_auction_type(_typed('auction_state'))} AS auction_state,
       {_typed('auction_status')} AS auction_status,
       {S.repair_exponent(_typed('parcel_id'))} AS parcel_id,
       {S.money(_typed('final_judgment_amount'))} AS final_judgment_amount,
       {S.money(_typed('assessed_value'))} AS assessed_value,
       {S.money(_typed('sale_amount'))} AS sale_amount,
       {_typed('property_street')} AS property_street, {_typed('full_name')} AS full_name,
       {_typed('current_address')} AS current_address, appended_at
FROM auction_items
"""


def build_auction_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing link of every (host, auction date) and whether a record carries it."""
    df = _items(spark, tables_dir, ["auction_link", "auction_date"])
    df = df.select(
        url_host("auction_link").alias("host"), strip_ws("auction_date").alias("auction_date"), "auction_link"
    ).filter((F.col("host").isNotNull()) & (F.col("host") != "") & (F.col("auction_date") != ""))
    df = df.withColumn("link", listing_link("host", "auction_date"))
    return df.groupBy("host", "auction_date", "link").agg(
        F.max(F.coalesce(F.col("auction_link") == F.col("link"), F.lit(False))).alias("same_as_given")
    )


BUILD_AUCTION_LINK_SQL = f"""
WITH t AS (
  SELECT {S.url_host('auction_link')} AS host, {S.strip_ws('auction_date')} AS auction_date, auction_link
  FROM auction_items)
SELECT host, auction_date,
       'https://' || host || '/index.cfm?zaction=AUCTION&Zmethod=PREVIEW&AUCTIONDATE=' || auction_date AS link,
       bool_or(coalesce(auction_link = 'https://' || host
               || '/index.cfm?zaction=AUCTION&Zmethod=PREVIEW&AUCTIONDATE=' || auction_date, false)) AS same_as_given
FROM t WHERE host IS NOT NULL AND host <> '' AND auction_date IS NOT NULL AND auction_date <> ''
GROUP BY host, auction_date
"""


def county_alias_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-source county spelling of every distinct record county."""
    df = _items(spark, tables_dir, ["county"]).select(strip_ws("county").alias("county")).distinct()
    aliases = read_table(spark, tables_dir, "county_alias")
    return with_alias(df, "county", aliases, "lookup", "lookup_county")


COUNTY_ALIAS_LOOKUP_SQL = f"""
WITH c AS (SELECT DISTINCT {S.strip_ws('county')} AS county FROM auction_items),
     a AS (SELECT lower(county) AS k, min(alias) AS alias FROM county_alias WHERE target = 'lookup' GROUP BY 1)
SELECT c.county, coalesce(a.alias, c.county) AS lookup_county FROM c LEFT JOIN a ON lower(c.county) = a.k
"""


def route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation route of every record from its amounts, parcel id and street."""
    cols = ["auction_link", "case_number", "assessed_value", "final_judgment_amount", "parcel_id", "property_street"]
    df = route_columns(_items(spark, tables_dir, cols))
    return df.select("auction_link", "case_number", "branch", "route", "assessed_amount", "judgment_amount")


_A, _J = "assessed_value", "final_judgment_amount"
_BRANCH, _ROUTE = S.route(_A, _J, "parcel_id", "property_street")
ROUTE_ROWS_SQL = f"""
SELECT auction_link, case_number, {_BRANCH} AS branch, {_ROUTE} AS route,
       {S.money(_A)} AS assessed_amount, {S.money(_J)} AS judgment_amount
FROM auction_items
"""


def county_route_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per county and route, and how many of them need the second source."""
    cols = ["county", "assessed_value", "final_judgment_amount", "parcel_id", "property_street"]
    df = route_columns(_items(spark, tables_dir, cols)).withColumn("county", strip_ws("county"))
    return df.groupBy("county", "route").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("route").isin(*LOOKUP_ROUTES), 1)).alias("n_lookup"),
    )


COUNTY_ROUTE_BREAKDOWN_SQL = f"""
WITH r AS ({ROUTE_ROWS_SQL.replace('SELECT auction_link, case_number,', f'SELECT {S.strip_ws("county")} AS county,')})
SELECT county, route, count(*) AS n_rows, count(*) FILTER (WHERE route IN ('lt', 'gt', 'b3')) AS n_lookup
FROM r GROUP BY county, route
"""
