"""Jobs over second-source search results (``parcel_records``): owner-name splits,
mailing-address lines and format-free parcel keys. All are narrow selects (or one
distinct on the owner name), so they scale with the table and never shuffle rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark import sql as S
from parcelspark.functions import names as N
from parcelspark.functions.address import join_lines, last_two, mailing_lines
from parcelspark.functions.text import digits_only, markup_clean, squish, strip_ws
from parcelspark.sources.tables import read_table


def _parcels(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, tables_dir, "parcel_records", columns)


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names with every white-space run made one space."""
    df = _parcels(spark, tables_dir, ["lookup_id", "owner_name"]).filter(F.col("owner_name").isNotNull())
    return df.select("lookup_id", squish("owner_name").alias("name"))


COLLAPSE_WHITESPACE_SQL = f"""
SELECT lookup_id, {S.squish('owner_name')} AS name FROM parcel_records WHERE owner_name IS NOT NULL
"""


def digits_only_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digits-only form of every second-source parcel id."""
    df = _parcels(spark, tables_dir, ["lookup_id", "parcel_id"])
    return df.select("lookup_id", F.coalesce(digits_only("parcel_id"), F.lit("")).alias("digits"))


DIGITS_ONLY_KEY_SQL = """
SELECT lookup_id, coalesce(regexp_replace(parcel_id, '[^0-9]', '', 'g'), '') AS digits FROM parcel_records
"""


def first_three_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names split on '&' spread into full name and two alternates."""
    df = _parcels(spark, tables_dir, ["lookup_id", "owner_name"]).filter(F.col("owner_name").isNotNull())
    full, alt1, alt2 = N.first_three(N.split_names("owner_name", "&"))
    return df.select(
        "lookup_id",
        full.alias("full_name"),
        alt1.alias("alternate_defendant_1"),
        alt2.alias("alternate_defendant_2"),
    )


_NAMES_AMP = S.clean_list("string_split(owner_name, '&')")
FIRST_THREE_NAMES_SQL = f"""
SELECT lookup_id, n[1] AS full_name, n[2] AS alternate_defendant_1, n[3] AS alternate_defendant_2
FROM (SELECT lookup_id, {_NAMES_AMP} AS n FROM parcel_records WHERE owner_name IS NOT NULL)
"""


def name_by_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``LAST, FIRST`` split of every distinct owner name; no comma gives two ''."""
    df = _parcels(spark, tables_dir, ["owner_name"]).filter(F.col("owner_name").isNotNull()).distinct()
    last, first = N.name_by_comma("owner_name")
    return df.select("owner_name", last.alias("last_name"), first.alias("first_name"))


NAME_BY_COMMA_SQL = f"""
SELECT owner_name,
       CASE WHEN strpos(owner_name, ',') > 0 THEN {S.strip_ws("split_part(owner_name, ',', 1)")} ELSE '' END
         AS last_name,
       CASE WHEN strpos(owner_name, ',') > 0
            THEN {S.strip_ws("substr(owner_name, strpos(owner_name, ',') + 1)")} ELSE '' END AS first_name
FROM (SELECT DISTINCT owner_name FROM parcel_records WHERE owner_name IS NOT NULL)
"""


def name_by_comma_reversed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``FIRST, REST`` split of every distinct owner name that has a comma."""
    df = _parcels(spark, tables_dir, ["owner_name"]).filter(F.instr("owner_name", ",") > 0).distinct()
    first, last = N.name_by_comma_reversed("owner_name")
    return df.select("owner_name", first.alias("first_name"), last.alias("last_name"))


NAME_BY_COMMA_REVERSED_SQL = f"""
SELECT owner_name,
       {S.strip_ws("p[1]")} AS first_name,
       array_to_string(list_transform(p[2:], lambda x: {S.strip_ws('x')}), ' ') AS last_name
FROM (SELECT owner_name, string_split(owner_name, ',') AS p
      FROM (SELECT DISTINCT owner_name FROM parcel_records WHERE strpos(owner_name, ',') > 0))
"""


def split_at_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner name before its first '-', parcel id after its first ':'."""
    df = _parcels(spark, tables_dir, ["lookup_id", "owner_name", "parcel_id"])
    pid = F.col("parcel_id")
    return df.select(
        "lookup_id",
        strip_ws(F.substring_index("owner_name", "-", 1)).alias("before_dash"),
        F.when(F.instr(pid, ":") > 0, F.substring(pid, F.instr(pid, ":") + 1, F.length(pid))).alias("after_colon"),
    )


SPLIT_AT_MARKER_SQL = f"""
SELECT lookup_id,
       {S.strip_ws("split_part(owner_name, '-', 1)")} AS before_dash,
       CASE WHEN strpos(parcel_id, ':') > 0 THEN substr(parcel_id, strpos(parcel_id, ':') + 1) END AS after_colon
FROM parcel_records
"""


def strip_name_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names without '&', without '+', and without a leading care-of '%'."""
    df = _parcels(spark, tables_dir, ["lookup_id", "owner_name"]).filter(F.col("owner_name").isNotNull())
    t = strip_ws("owner_name")
    return df.select(
        "lookup_id",
        strip_ws(F.replace(F.col("owner_name"), F.lit("&"), F.lit(""))).alias("no_amp"),
        strip_ws(F.replace(F.col("owner_name"), F.lit("+"), F.lit(""))).alias("no_plus"),
        F.when(t.startswith("%"), strip_ws(F.substring(t, F.lit(2), F.length(t)))).otherwise(t).alias("no_care_of"),
    )


_T = S.strip_ws("owner_name")
STRIP_NAME_SYMBOLS_SQL = f"""
SELECT lookup_id,
       {S.strip_ws("replace(owner_name, '&', '')")} AS no_amp,
       {S.strip_ws("replace(owner_name, '+', '')")} AS no_plus,
       CASE WHEN starts_with({_T}, '%') THEN {S.strip_ws(f"substr({_T}, 2)")} ELSE {_T} END AS no_care_of
FROM parcel_records WHERE owner_name IS NOT NULL
"""


def markup_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing text with line-break tags, ``&amp;`` and ``&nbsp;`` decoded."""
    df = _parcels(spark, tables_dir, ["lookup_id", "mailing_address"])
    return df.select("lookup_id", markup_clean("mailing_address").alias("address"))


MARKUP_TEXT_CLEAN_SQL = """
SELECT lookup_id,
       replace(replace(replace(replace(mailing_address, '<br/>', chr(10)), '<br>', chr(10)), '&amp;', '&'),
               '&nbsp;', ' ') AS address
FROM parcel_records
"""


def last_two_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last two mailing lines joined by a space (NULL with fewer lines)."""
    df = _parcels(spark, tables_dir, ["lookup_id", "mailing_address"]).filter(F.col("mailing_address").isNotNull())
    return df.select("lookup_id", F.array_join(last_two(mailing_lines("mailing_address")), " ").alias("address"))


LAST_TWO_LINES_SQL = f"""
SELECT lookup_id, CASE WHEN len(l) >= 2 THEN l[len(l) - 1] || ' ' || l[len(l)] END AS address
FROM (SELECT lookup_id, {S.lines_br('mailing_address')} AS l FROM parcel_records WHERE mailing_address IS NOT NULL)
"""


def address_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing lines joined by a space, and joined with nothing (tight style)."""
    df = _parcels(spark, tables_dir, ["lookup_id", "mailing_address"]).filter(F.col("mailing_address").isNotNull())
    lines = mailing_lines("mailing_address")
    return df.select(
        "lookup_id", join_lines(lines, " ").alias("address"), join_lines(lines, "").alias("address_tight")
    )


ADDRESS_ASSEMBLE_SQL = f"""
SELECT lookup_id, array_to_string(l, ' ') AS address, array_to_string(l, '') AS address_tight
FROM (SELECT lookup_id, {S.lines_br('mailing_address')} AS l FROM parcel_records WHERE mailing_address IS NOT NULL)
"""


def owner_two_level_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names split on '&', AND or newline, then on commas; first three pieces."""
    df = _parcels(spark, tables_dir, ["lookup_id", "owner_name"]).filter(F.col("owner_name").isNotNull())
    pieces = N.split_names_two_level("owner_name")
    n = F.size(pieces)
    return df.select(
        "lookup_id",
        F.when(n >= 2, F.element_at(pieces, 1)).otherwise(F.col("owner_name")).alias("full_name"),
        F.when(n >= 2, F.element_at(pieces, 2)).alias("alternate_defendant_1"),
        F.when(n >= 3, F.element_at(pieces, 3)).alias("alternate_defendant_2"),
    )


OWNER_TWO_LEVEL_SPLIT_SQL = """
WITH p AS (
  SELECT lookup_id, owner_name,
         flatten(list_transform(regexp_split_to_array(owner_name, '(?i)&|AND|\\n'), lambda x: string_split(x, ',')))
           AS pc
  FROM parcel_records WHERE owner_name IS NOT NULL)
SELECT lookup_id,
       CASE WHEN len(pc) >= 2 THEN pc[1] ELSE owner_name END AS full_name,
       CASE WHEN len(pc) >= 2 THEN pc[2] END AS alternate_defendant_1,
       CASE WHEN len(pc) >= 3 THEN pc[3] END AS alternate_defendant_2
FROM p
"""
