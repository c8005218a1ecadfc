"""Second-source jobs: candidate lookups, the prioritised match, routing decisions
and the reconciled record table.

Matching works on distinct record keys (see operators.match); the chosen match is
joined back to every record once, so repeats of a record cost one hash-join probe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark import sql as S
from parcelspark.functions.text import blank_to_null, is_blank, money, strip_ws
from parcelspark.operators import match as M
from parcelspark.operators.route import decide, missing_owner, owner_from_match, reconcile, route_columns
from parcelspark.session import run_path
from parcelspark.sources.tables import read_table

ROUTE_INPUT = [
    "auction_link", "case_number", "county", "assessed_value", "final_judgment_amount", "parcel_id",
    "property_street", "full_name", "first_name", "last_name", "alternate_defendant_1",
    "alternate_defendant_2", "current_address",
]


def _inputs(spark: SparkSession, tables_dir: str, item_cols: list[str] | None = None):
    items = read_table(spark, tables_dir, "auction_items", item_cols)
    parcels = read_table(spark, tables_dir, "parcel_records")
    aliases = read_table(spark, tables_dir, "county_alias")
    return items, parcels, aliases


def parcel_county_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-source candidates by parcel id within the record's county."""
    items, parcels, aliases = _inputs(spark, tables_dir, ["parcel_id", "county"])
    return M.county_lookup(items, parcels, aliases)


def all_counties_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates in any county for records whose county search found nothing."""
    items, parcels, aliases = _inputs(spark, tables_dir, ["parcel_id", "county"])
    return M.all_counties_fallback(items, parcels, aliases)


def digits_key_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel ids matched to second-source rows by their digits only."""
    items, parcels, _ = _inputs(spark, tables_dir, ["parcel_id"])
    return M.digits_match(items, parcels)


def street_county_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records matched by normalised street line and county."""
    items, parcels, aliases = _inputs(spark, tables_dir, ["property_street", "county"])
    return M.street_match(items, parcels, aliases)


def matched_items(spark: SparkSession, tables_dir: str, item_cols: list[str]) -> DataFrame:
    """Records with their chosen match."""
    return M.prioritized_match(*_inputs(spark, tables_dir, item_cols))


def prioritized_parcel_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chosen second-source row per record (parcel key, digits, street)."""
    cols = ["auction_link", "case_number", "parcel_id", "county", "property_street"]
    df = matched_items(spark, tables_dir, cols)
    return df.select(
        "auction_link", "case_number",
        F.col("match_priority").alias("priority"),
        F.col("match_lookup_id").alias("lookup_id"),
        F.col("match_owner_name").alias("owner_name"),
        F.col("match_mailing_address").alias("mailing_address"),
        F.col("match_just_value").alias("just_value"),
        F.col("match_assessed_value").alias("assessed_value"),
    )


# Name of each match priority, lowest first.
MATCH_KINDS = ("parcel", "digits", "street")


def second_source_match_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per county by the key that found their second-source row.

    ``match_kind`` is ``parcel`` (same parcel id), ``digits`` (same digits only),
    ``street`` (same street and county) or ``none``. A county with many ``digits``
    or ``none`` records writes its parcel ids differently from the second source.
    """
    df = matched_items(spark, tables_dir, ["parcel_id", "county", "property_street"])
    priority = F.col("match_priority")
    kind = F.lit("none")
    for rank in range(len(MATCH_KINDS), 0, -1):
        kind = F.when(priority == rank, F.lit(MATCH_KINDS[rank - 1])).otherwise(kind)
    return df.groupBy(strip_ws("county").alias("county"), kind.alias("match_kind")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def routed_matches(spark: SparkSession, tables_dir: str, *routes: str) -> DataFrame:
    """Every record, or every one of ``routes``, with its route, owner flag and chosen match.

    Records are routed before they are matched, so the texts that only their route and
    their keys are made from aren't shuffled with them.
    """
    items, parcels, aliases = _inputs(spark, tables_dir, ROUTE_INPUT)
    items = missing_owner(route_columns(items))
    if routes:
        items = items.filter(F.col("route").isin(*routes))
    return M.prioritized_match(items, parcels, aliases)


def compare_and_act(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and new values for records whose amounts were compared."""
    df = decide(routed_matches(spark, tables_dir, "lt", "gt", "eq"))
    df = df.withColumns(owner_from_match())
    just = money("match_just_value")
    owner = F.col("take_owner") & F.col("matched")
    return df.select(
        "auction_link", "case_number", "route", "take_value", "take_owner",
        F.when(F.col("take_value") & just.isNotNull(), just).otherwise(F.col("assessed_amount")).alias("new_assessed"),
        F.when(owner, F.col("m_full_name")).otherwise(strip_ws("full_name")).alias("new_full_name"),
        F.when(owner, F.col("m_address")).otherwise(strip_ws("current_address")).alias("new_current_address"),
    )


def recover_missing_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed value (and owner, when unknown) recovered for records without a value."""
    df = decide(routed_matches(spark, tables_dir, "b3"))
    df = df.withColumns(owner_from_match())
    owner = F.col("missing_owner") & F.col("matched")
    return df.select(
        "auction_link", "case_number", "matched",
        F.when(F.col("matched"), money("match_assessed_value")).alias("recovered"),
        F.when(owner, F.col("m_full_name")).otherwise(strip_ws("full_name")).alias("new_full_name"),
        F.when(owner, F.col("m_address")).otherwise(strip_ws("current_address")).alias("new_current_address"),
    )


RECONCILED_COLUMNS = [
    "auction_link", "case_number", "county", "route", "assessed_value", "final_judgment_amount", "full_name",
    "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2", "current_address",
    "matched_lookup_id",
]


def reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reconcile(routed_matches(spark, tables_dir))
    return df.select(
        "auction_link", "case_number", "county", "route",
        F.col("new_assessed").alias("assessed_value"),
        F.col("judgment_amount").alias("final_judgment_amount"),
        *[F.col(f"new_{c}").alias(c) for c in OWNER_COLUMNS],
        "matched_lookup_id",
    )


def reconcile_with_parcel_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route, match and correct every record; written as the reconciled table."""
    path = run_path(spark, "reconciled")
    reconciled(spark, tables_dir).write.mode("errorifexists").partitionBy("route").parquet(path)
    return spark.read.parquet(path).select(*RECONCILED_COLUMNS)


def unmatched_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records still without an owner address after reconciliation: case, county, link."""
    df = reconciled(spark, tables_dir).filter(is_blank("current_address"))
    out = df.select(strip_ws("case_number").alias("case_number"), strip_ws("county").alias("county"),
                    strip_ws("auction_link").alias("auction_link"))
    all_blank = is_blank("case_number") & is_blank("county") & is_blank("auction_link")
    return out.filter(~all_blank).distinct()


OWNER_COLUMNS = (
    "full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2", "current_address",
)


def changed_values(df: DataFrame) -> DataFrame:
    """One row for each value that reconciliation changed in ``df``, a result of ``reconcile``.

    Such rows hold the old values beside the new ones, so nothing is joined back and
    repeated records keep their own changes. Texts are compared trimmed, amounts as numbers.
    """
    def change(field: str, before: Column, after: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), before.alias("before"), after.alias("after"))

    amounts = [F.col(c).cast("string") for c in ("assessed_amount", "new_assessed")]
    changes = [change("assessed_value", *amounts)]
    changes += [change(c, blank_to_null(c), blank_to_null(f"new_{c}")) for c in OWNER_COLUMNS]
    differing = F.filter(F.array(*changes), lambda c: ~c["before"].eqNullSafe(c["after"]))
    return df.select("auction_link", "case_number", "county", "route", "matched_lookup_id", F.inline(differing))


def reconcile_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that reconciliation changed, before and after, for review before delivery."""
    return changed_values(reconcile(routed_matches(spark, tables_dir)))


_PARCELS = f"""
  SELECT lookup_id, {S.strip_ws('parcel_id')} AS p_pid, lower(county) AS p_county,
         lower({S.squish('street')}) AS p_street, regexp_replace(parcel_id, '[^0-9]', '', 'g') AS p_digits,
         owner_name, mailing_address, just_value, assessed_value
  FROM parcel_records"""
_ALIAS = "SELECT lower(county) AS k, min(alias) AS alias FROM county_alias WHERE target = 'lookup' GROUP BY 1"

PARCEL_COUNTY_LOOKUP_SQL = f"""
WITH k AS (
  SELECT DISTINCT {S.strip_ws('parcel_id')} AS parcel_id, {S.strip_ws('county')} AS county FROM auction_items
  WHERE {S.usable_parcel_key('parcel_id')}),
a AS ({_ALIAS}),
km AS (SELECT k.*, coalesce(a.alias, k.county) AS lc FROM k LEFT JOIN a ON lower(k.county) = a.k),
p AS ({_PARCELS}),
hit AS (SELECT km.parcel_id, km.county, p.lookup_id FROM km JOIN p ON km.parcel_id = p.p_pid AND lower(km.lc) = p.p_county)
SELECT * FROM hit
UNION ALL
SELECT parcel_id, county, NULL::BIGINT FROM km
WHERE NOT EXISTS (SELECT 1 FROM hit h WHERE h.parcel_id = km.parcel_id AND h.county = km.county)
"""

ALL_COUNTIES_FALLBACK_SQL = f"""
WITH lookup AS ({PARCEL_COUNTY_LOOKUP_SQL}),
need AS (SELECT parcel_id, county FROM lookup GROUP BY 1, 2 HAVING count(lookup_id) = 0),
p AS ({_PARCELS})
SELECT need.parcel_id, need.county, p.lookup_id FROM need LEFT JOIN p ON need.parcel_id = p.p_pid
"""

DIGITS_KEY_MATCH_SQL = f"""
WITH k AS (SELECT DISTINCT parcel_id FROM auction_items WHERE {S.usable_parcel_key('parcel_id')}),
p AS ({_PARCELS})
SELECT k.parcel_id, p.lookup_id FROM k JOIN p
  ON regexp_replace(k.parcel_id, '[^0-9]', '', 'g') = p.p_digits AND p.p_digits <> ''
"""

STREET_COUNTY_MATCH_SQL = f"""
WITH k AS (SELECT DISTINCT property_street, county FROM auction_items WHERE {S.usable_street('property_street')}),
a AS ({_ALIAS}),
km AS (SELECT k.*, coalesce(a.alias, {S.strip_ws('k.county')}) AS lc FROM k
       LEFT JOIN a ON lower({S.strip_ws('k.county')}) = a.k),
p AS ({_PARCELS})
SELECT km.property_street, km.county, p.lookup_id FROM km JOIN p
  ON lower({S.squish('km.property_street')}) = p.p_street AND lower(km.lc) = p.p_county
"""

_PRIORITIZED_CANDIDATES = f"""
WITH r AS (
  SELECT *, {S.strip_ws('parcel_id')} AS pid, {S.strip_ws('county')} AS cty,
         {S.strip_ws('property_street')} AS street FROM auction_items),
a AS ({_ALIAS}),
rm AS (SELECT r.*, coalesce(a.alias, r.cty) AS lc FROM r LEFT JOIN a ON lower(r.cty) = a.k),
p AS ({_PARCELS}),
c AS (
  SELECT rm.auction_link, rm.case_number, rm.pid, rm.cty, rm.street, 1 AS priority,
         CASE WHEN lower(rm.lc) = p.p_county THEN 0 ELSE 1 END AS sub, p.*
  FROM rm JOIN p ON rm.pid = p.p_pid WHERE {S.usable_parcel_key('rm.pid')}
  UNION ALL
  SELECT rm.auction_link, rm.case_number, rm.pid, rm.cty, rm.street, 2, 0, p.*
  FROM rm JOIN p ON regexp_replace(rm.pid, '[^0-9]', '', 'g') = p.p_digits
  WHERE {S.usable_parcel_key('rm.pid')} AND p.p_digits <> ''
  UNION ALL
  SELECT rm.auction_link, rm.case_number, rm.pid, rm.cty, rm.street, 3, 0, p.*
  FROM rm JOIN p ON lower({S.squish('rm.street')}) = p.p_street AND lower(rm.lc) = p.p_county
  WHERE {S.usable_street('rm.street')}),
best AS (
  SELECT pid, cty, street, arg_min(struct_pack(priority, lookup_id, owner_name, mailing_address, just_value,
                                               assessed_value), (priority, sub, lookup_id)) AS b
  FROM (SELECT DISTINCT pid, cty, street, priority, sub, lookup_id, owner_name, mailing_address, just_value,
                        assessed_value FROM c)
  GROUP BY pid, cty, street)"""

_BEST_OF_RECORD = """
FROM r LEFT JOIN best ON r.pid IS NOT DISTINCT FROM best.pid AND r.cty IS NOT DISTINCT FROM best.cty
                     AND r.street IS NOT DISTINCT FROM best.street
"""

PRIORITIZED_PARCEL_MATCH_SQL = _PRIORITIZED_CANDIDATES + """
SELECT r.auction_link, r.case_number, best.b.priority::INTEGER AS priority, best.b.lookup_id AS lookup_id,
       best.b.owner_name AS owner_name, best.b.mailing_address AS mailing_address,
       best.b.just_value AS just_value, best.b.assessed_value AS assessed_value""" + _BEST_OF_RECORD

SECOND_SOURCE_MATCH_MIX_SQL = _PRIORITIZED_CANDIDATES + """
SELECT r.cty AS county,
       CASE best.b.priority WHEN 1 THEN 'parcel' WHEN 2 THEN 'digits' WHEN 3 THEN 'street' ELSE 'none' END
         AS match_kind,
       count(*) AS n_records""" + _BEST_OF_RECORD + """GROUP BY 1, 2
"""


# Every record with its chosen match, route, owner flag and the owner fields
# derived from the match (names split in two levels, mailing lines joined).
_BRANCH, _ROUTE = S.route("assessed_value", "final_judgment_amount", "parcel_id", "property_street")
_ROUTED_MATCHES = _PRIORITIZED_CANDIDATES + """,
m AS (
  SELECT r.*, best.b.lookup_id AS mid, best.b.owner_name AS mo, best.b.mailing_address AS mm,
         best.b.just_value AS mj, best.b.assessed_value AS ma""" + _BEST_OF_RECORD + f"""),
x AS (
  SELECT m.*, {_ROUTE} AS route, {S.money('assessed_value')} AS am, {S.money('final_judgment_amount')} AS jm,
         NOT ({S.blank_to_null('full_name')} IS NOT NULL AND {S.blank_to_null('current_address')} IS NOT NULL)
           AS miss,
         mid IS NOT NULL AS matched,
         flatten(list_transform(regexp_split_to_array(mo, '(?i)&|AND|\\n'), lambda q: string_split(q, ',')))
           AS pc,
         CASE WHEN mm IS NOT NULL THEN array_to_string({S.lines_br('mm')}, ' ') END AS m_address
  FROM m),
o AS (
  SELECT x.*,
         CASE WHEN len(pc) >= 2 THEN pc[1] ELSE mo END AS m_full,
         CASE WHEN len(pc) >= 2 THEN pc[2] END AS m_alt1,
         CASE WHEN len(pc) >= 3 THEN pc[3] END AS m_alt2,
         route = 'lt' OR (route = 'gt' AND miss) AS take_value,
         miss AND route IN ('lt', 'gt') AS take_owner,
         matched AND miss AND route IN ('lt', 'gt', 'b3') AS refill
  FROM x)"""

COMPARE_AND_ACT_SQL = _ROUTED_MATCHES + f"""
SELECT auction_link, case_number, route, take_value, take_owner,
       CASE WHEN take_value AND {S.money('mj')} IS NOT NULL THEN {S.money('mj')} ELSE am END AS new_assessed,
       CASE WHEN take_owner AND matched THEN m_full ELSE {S.strip_ws('full_name')} END AS new_full_name,
       CASE WHEN take_owner AND matched THEN m_address ELSE {S.strip_ws('current_address')} END
         AS new_current_address
FROM o WHERE route IN ('lt', 'gt', 'eq')
"""

RECOVER_MISSING_VALUE_SQL = _ROUTED_MATCHES + f"""
SELECT auction_link, case_number, matched,
       CASE WHEN matched THEN {S.money('ma')} END AS recovered,
       CASE WHEN miss AND matched THEN m_full ELSE {S.strip_ws('full_name')} END AS new_full_name,
       CASE WHEN miss AND matched THEN m_address ELSE {S.strip_ws('current_address')} END AS new_current_address
FROM o WHERE route = 'b3'
"""

_NAMED = f"refill AND {S.blank_to_null('mo')} IS NOT NULL"
_FULL = f"CASE WHEN {_NAMED} THEN m_full ELSE full_name END"
_RECONCILED = _ROUTED_MATCHES + f""",
n AS (
  SELECT o.*, {_FULL} AS f_full, string_split({_FULL}, ',') AS parts,
         CASE WHEN {S.is_blank(_FULL)} THEN 0 ELSE len(string_split({_FULL}, ',')) END AS np
  FROM o)
SELECT auction_link, case_number, county, route,
       CASE WHEN take_value AND {S.money('mj')} IS NOT NULL THEN {S.money('mj')}
            WHEN route = 'b3' AND matched THEN {S.money('ma')} ELSE am END AS assessed_value,
       jm AS final_judgment_amount,
       CASE WHEN np >= 3 THEN {S.strip_ws('parts[1]')} ELSE f_full END AS full_name,
       CASE WHEN np = 2 THEN {S.strip_ws('parts[1]')} ELSE first_name END AS first_name,
       CASE WHEN np = 2 THEN {S.strip_ws('parts[2]')} ELSE last_name END AS last_name,
       CASE WHEN np >= 3 THEN {S.strip_ws('parts[2]')}
            WHEN {_NAMED} THEN m_alt1 ELSE alternate_defendant_1 END AS alternate_defendant_1,
       CASE WHEN np >= 3 THEN {S.strip_ws('parts[3]')}
            WHEN {_NAMED} THEN m_alt2 ELSE alternate_defendant_2 END AS alternate_defendant_2,
       CASE WHEN refill AND {S.blank_to_null('mm')} IS NOT NULL THEN m_address ELSE current_address END AS current_address,
       mid AS matched_lookup_id
FROM n"""

RECONCILE_WITH_PARCEL_SOURCE_SQL = _RECONCILED + "\n"

_OWNER_CHANGES = "".join(
    f" UNION ALL SELECT *, '{c}', {S.blank_to_null(f'old_{c}')}, {S.blank_to_null(c)} FROM rec" for c in OWNER_COLUMNS
)
RECONCILE_CHANGE_LOG_SQL = f"""
WITH rec AS ({_RECONCILED.removesuffix("FROM n")}, am AS old_assessed,
             {', '.join(f'n.{c} AS old_{c}' for c in OWNER_COLUMNS)} FROM n),
changes AS (
  SELECT *, 'assessed_value' AS field, CAST(old_assessed AS VARCHAR) AS before, CAST(assessed_value AS VARCHAR) AS after
  FROM rec{_OWNER_CHANGES})
SELECT auction_link, case_number, county, route, matched_lookup_id, field, before, after
FROM changes WHERE before IS DISTINCT FROM after
"""

UNMATCHED_REPORT_SQL = f"""
WITH rec AS ({_RECONCILED})
SELECT DISTINCT {S.strip_ws('case_number')} AS case_number, {S.strip_ws('county')} AS county,
       {S.strip_ws('auction_link')} AS auction_link
FROM rec
WHERE {S.is_blank('current_address')}
  AND NOT ({S.is_blank('case_number')} AND {S.is_blank('county')} AND {S.is_blank('auction_link')})
"""
