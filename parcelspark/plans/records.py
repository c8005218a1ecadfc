"""The flagship job: delivered records built from raw pages.

listing pages -> blocks -> owner enrichment -> item records -> route and
second-source match -> corrections and final name split -> delivery values and
JSON payload. Pages are parsed inside their scan tasks; the shuffles are the
owner join (by owner link), the second-source candidate joins (by parcel id,
digits and street, on distinct keys) and the join of the chosen match back to
the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.address import address_one_part, address_two_part
from parcelspark.functions.urls import host_slug, listing_link
from parcelspark.operators import match as M
from parcelspark.operators.lookup import with_alias
from parcelspark.operators.route import missing_owner, reconcile, route_columns
from parcelspark.plans.owners import enriched_blocks
from parcelspark.schema import ITEM_COLUMNS
from parcelspark.session import run_path
from parcelspark.sources import sinks
from parcelspark.sources.tables import read_table


def item_records(enriched: DataFrame, county_alias: DataFrame) -> DataFrame:
    """Enriched listing blocks in the all-string item layout."""
    two = address_two_part("property_street", "city_line")
    one = address_one_part("property_street")
    has_two = F.col("city_line").isNotNull()
    part = {k: F.when(has_two, two[k]).otherwise(one[k]) for k in two}
    date_text = F.date_format("auction_date", "MM/dd/yyyy")
    df = enriched.select(
        "page_id", "block_pos",
        part["address"].alias("property_address"),
        part["street"].alias("property_street"),
        part["state"].alias("property_state"),
        part["city"].alias("property_city"),
        part["zip"].alias("property_zip"),
        "case_number",
        "auction_status",
        F.lit(None).cast("string").alias("sale_amount"),
        F.col("auction_type").alias("auction_state"),
        F.lit(None).cast("string").alias("sold_to"),
        "current_address", "full_name", "first_name", "last_name",
        "alternate_defendant_1", "alternate_defendant_2",
        F.lit(None).cast("string").alias("grantor"),
        listing_link("host", date_text).alias("auction_link"),
        date_text.alias("auction_date"),
        F.col("final_judgment_amount").cast("string").alias("final_judgment_amount"),
        "parcel_id",
        F.col("assessed_value").cast("string").alias("assessed_value"),
        host_slug("host").alias("slug"),
    )
    return with_alias(df, "slug", county_alias, "output", "county").drop("slug")


def build_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled item records (typed) for every good listing block."""
    aliases = read_table(spark, tables_dir, "county_alias")
    enriched = enriched_blocks(spark, tables_dir)
    # The records are the hand-off between page extraction and reconciliation:
    # written once, so the match (which reads its input twice) never re-parses pages.
    path = run_path(spark, "built_items")
    item_records(enriched, aliases).write.mode("errorifexists").parquet(path)
    items = spark.read.parquet(path)
    matched = M.prioritized_match(items, read_table(spark, tables_dir, "parcel_records"), aliases)
    done = reconcile(missing_owner(route_columns(matched)))
    corrected = {
        "assessed_value": F.col("new_assessed").cast("string"),
        "final_judgment_amount": F.col("judgment_amount").cast("string"),
        **{c: F.col(f"new_{c}") for c in (
            "full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2",
            "current_address",
        )},
    }
    return done.select(
        "page_id", "block_pos", "route", "matched_lookup_id",
        *[corrected.get(c, F.col(c)).alias(c) for c in ITEM_COLUMNS],
    )


def record_build_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records from raw pages: delivery values of the 23 item columns and
    the JSON payload of each record."""
    records = build_records(spark, tables_dir)
    return records.select(
        "page_id", "block_pos", "route", "matched_lookup_id",
        *[sinks.delivery_value(c).alias(c) for c in ITEM_COLUMNS],
        sinks.payload().alias("payload"),
    )
