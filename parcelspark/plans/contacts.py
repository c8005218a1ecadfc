"""Property owners as contacts, merged over all records that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark import sql as S
from parcelspark.functions.names import final_name_split
from parcelspark.functions.text import is_blank, squish, strip_ws
from parcelspark.sources.tables import read_table

PERSONS = ("full_name", "alternate_defendant_1", "alternate_defendant_2")


def named_persons(items: DataFrame) -> DataFrame:
    """``(owner_name, address, auction_link, case_number, county, auction_date)`` for each
    person that a record names with an address."""
    names = final_name_split("full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2")
    persons = items.filter(~is_blank("current_address")).select(
        F.explode(F.array(*[names[c] for c in PERSONS])).alias("person"),
        F.upper(squish("current_address")).alias("address"),
        *[strip_ws(c).alias(c) for c in ("auction_link", "case_number", "county")],
        F.try_to_date(strip_ws("auction_date"), "MM/dd/yyyy").alias("auction_date"),
    )
    return persons.filter(~is_blank("person")).withColumn("owner_name", F.upper(squish("person"))).drop("person")


def merged_contacts(persons: DataFrame) -> DataFrame:
    """One row per (owner_name, address) with its auctions, cases, counties and dates.

    Repeats are merged by auction first, which spreads an owner of very many cases, such
    as a bank, over all tasks; the second step then counts rows instead of distinct pairs
    and only meets each case once.
    """
    contact = ["owner_name", "address"]
    auctions = persons.groupBy(*contact, "auction_link", "case_number").agg(
        F.collect_set("county").alias("counties"),
        F.min("auction_date").alias("first_date"),
        F.max("auction_date").alias("last_date"),
    )
    return auctions.groupBy(*contact).agg(
        F.count(F.lit(1)).alias("n_auctions"),
        F.sort_array(F.collect_set("case_number")).alias("case_numbers"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.sort_array("counties"))))).alias("counties"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def owner_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contact per property owner over all counties, with every case of theirs."""
    columns = [*PERSONS, "first_name", "last_name", "current_address", "auction_link", "case_number", "county", "auction_date"]
    return merged_contacts(named_persons(read_table(spark, tables_dir, "auction_items", columns)))


_PARTS = "string_split(full_name, ',')"
_MANY = f"(NOT {S.is_blank('full_name')} AND len({_PARTS}) >= 3)"
OWNER_CONTACT_LIST_SQL = f"""
WITH split AS (
  SELECT CASE WHEN {_MANY} THEN {_PARTS}[1] ELSE full_name END AS p1,
         CASE WHEN {_MANY} THEN {_PARTS}[2] ELSE alternate_defendant_1 END AS p2,
         CASE WHEN {_MANY} THEN {_PARTS}[3] ELSE alternate_defendant_2 END AS p3,
         current_address, {S.strip_ws('auction_link')} AS link, {S.strip_ws('case_number')} AS case_no,
         {S.strip_ws('county')} AS cty,
         CAST(try_strptime({S.strip_ws('auction_date')}, '%m/%d/%Y') AS DATE) AS day
  FROM auction_items),
persons AS (
  SELECT unnest([p1, p2, p3]) AS person, * FROM split)
SELECT upper({S.squish('person')}) AS owner_name, upper({S.squish('current_address')}) AS address,
       count(DISTINCT (link, case_no)) AS n_auctions,
       coalesce(list_sort(list(DISTINCT case_no) FILTER (WHERE case_no IS NOT NULL)), []) AS case_numbers,
       coalesce(list_sort(list(DISTINCT cty) FILTER (WHERE cty IS NOT NULL)), []) AS counties,
       min(day) AS first_date, max(day) AS last_date
FROM persons WHERE NOT {S.is_blank('person')} AND NOT {S.is_blank('current_address')}
GROUP BY 1, 2
"""
