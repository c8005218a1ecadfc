"""Owner-page jobs: per-layout owner fields, page values, label clean-up, and the
enrichment of listing records with owner records.

Owner pages are parsed in one pass; each per-layout job filters to its layout
before parsing. Enrichment joins listing blocks to the latest owner record per
url. Both sides are written tables, so Spark can split a link that very many blocks
share over several tasks, and blocks that are never looked up get a spread-out dummy
key so they cannot skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import html as H
from parcelspark.operators import owners as O
from parcelspark.operators.lookup import skip_keys, spread_key
from parcelspark.operators.shred import shred_pages
from parcelspark.plans.listing import good_blocks
from parcelspark.sources.sinks import stored
from parcelspark.sources.tables import read_table

NAME_COLS = ["full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2"]
# Labels removed from owner text blocks.
OWNER_TEXT_LABELS = ("Name(s):", "Mailing Address On File:", "Incorrect Mailing Address?", "Property Owners")


def owner_records_of(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...] = O.KINDS) -> DataFrame:
    """Owner records of the owner pages whose layout is one of ``kinds``."""
    pages = read_table(spark, tables_dir, "owner_pages", ["page_id", "url", "fetched_at", "html"])
    return O.owner_records(pages, read_table(spark, tables_dir, "owner_rules"), kinds)


def latest_pages(pages: DataFrame) -> DataFrame:
    """The page of each url with the latest ``fetched_at``, then the larger ``page_id``,
    chosen by these columns alone: older pages are never parsed."""
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("latest"))
    latest = latest.select(F.col("url").alias("latest_url"), "latest")
    chosen = (F.col("url") == F.col("latest_url")) & F.struct("fetched_at", "page_id").eqNullSafe(F.col("latest"))
    return pages.join(latest, chosen, "left_semi")


def linked_owner_records(spark: SparkSession, tables_dir: str, blocks: DataFrame) -> DataFrame:
    """Owner records of the latest page of each url that ``blocks`` link to; no other page is parsed."""
    pages = read_table(spark, tables_dir, "owner_pages", ["page_id", "url", "fetched_at", "html"])
    links = blocks.select("parcel_url").distinct()
    pages = pages.join(links, pages["url"] == links["parcel_url"], "left_semi")
    return O.owner_records(latest_pages(pages), read_table(spark, tables_dir, "owner_rules"))


def extract_owner_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner fields of every owner page by the layout rule of its county."""
    return owner_records_of(spark, tables_dir).select(
        "page_id", "url", "county_slug", "kind", *O.OWNER_FIELDS, "parcel_id", "assessed_value", "just_value"
    )


def _kind_job(kind: str, columns: list[str]):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return owner_records_of(spark, tables_dir, (kind,)).select("page_id", *columns)

    job.__name__ = f"owner_{kind}"
    job.__doc__ = f"Owner fields of the pages whose county rule is ``{kind}``."
    return job


_FIVE = [*NAME_COLS, "current_address"]
owner_one_per_node = _kind_job("one_per_node", _FIVE)
owner_symbol_split = _kind_job("symbol_split", _FIVE)
owner_regex_split = _kind_job("regex_split", _FIVE)
owner_tail_address = _kind_job("tail_address", _FIVE)
owner_plus_continuation = _kind_job("plus_continuation", _FIVE)
owner_newline_list = _kind_job("newline_list", _FIVE)
owner_line_count = _kind_job("line_count", ["full_name", "first_name", "last_name", "alternate_defendant_1", "current_address"])


def owner_plain_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, address, parcel id and assessed value read straight from labelled cells
    (pages of plain-layout counties and of counties without a rule)."""
    return owner_records_of(spark, tables_dir, ("plain_fields",)).select(
        "page_id", "full_name", "current_address", "parcel_id", "assessed_value"
    )


def owner_section_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner and assessed value from titled sections, the last qualifying row winning."""
    return owner_records_of(spark, tables_dir, ("section_rows",)).select(
        "page_id", "full_name", "current_address", F.col("section_assessed").alias("assessed_value")
    )


def owner_page_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Just value, assessed value and parcel id of every owner page."""
    pages = read_table(spark, tables_dir, "owner_pages", ["page_id", "html"])
    shredded = shred_pages(pages).withColumn("cells", H.tagged("nodes", "td", "th"))
    return shredded.select("page_id", *[v.alias(k) for k, v in O.page_values().items()])


def strip_owner_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible body text of every owner page without the fixed labels, newlines as spaces."""
    pages = shred_pages(read_table(spark, tables_dir, "owner_pages", ["page_id", "html"]))
    body = F.coalesce(H.first(H.tagged("nodes", "body"))["text"], F.lit(""))
    cleaned = body
    for label in OWNER_TEXT_LABELS:
        cleaned = F.replace(cleaned, F.lit(label), F.lit(""))
    return pages.select("page_id", F.replace(cleaned, F.lit("\n"), F.lit(" ")).alias("cleaned"))


def latest_owner_per_url(owners: DataFrame) -> DataFrame:
    """One owner record per url: latest ``fetched_at`` wins, then the larger ``page_id``."""
    fields = [*O.OWNER_FIELDS, "parcel_id", "assessed_value"]
    if "section_assessed" in owners.columns:
        # Pages in sections state the value there.
        by_kind = F.when(F.col("kind") == "section_rows", F.col("section_assessed")).otherwise(F.col("assessed_value"))
        owners = owners.withColumn("assessed_value", by_kind)
    return owners.groupBy("url").agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", "page_id")).alias("o")
    ).select(F.col("url").alias("owner_url"), *[F.col(f"o.{f}").alias(f"owner_{f}") for f in fields])


def enrich(blocks: DataFrame, owners: DataFrame, owner_rules: DataFrame, skip_urls: DataFrame) -> DataFrame:
    """Left-join listing blocks to ``owners`` (one row per url) by owner link, with the host policies.

    A block is looked up only when it has a link, its host has a rule and the link
    is not on the host's skip list. Every block stays exactly once.
    """
    rules = owner_rules.select(F.col("host").alias("rule_host"), "assessed_policy", "parcel_policy")
    skip = skip_keys(skip_urls).withColumn("skipped", F.lit(True))
    b = blocks.join(rules, blocks["host"] == rules["rule_host"], "left")
    b = b.join(skip, (b["host"] == skip["skip_host"]) & (b["parcel_url"] == skip["skip_url"]), "left")
    eligible = F.col("parcel_url").isNotNull() & F.col("rule_host").isNotNull() & F.col("skipped").isNull()
    b = b.withColumn("join_key", spread_key(F.when(eligible, F.col("parcel_url")), "page_id", "block_pos"))
    j = b.join(owners, b["join_key"] == owners["owner_url"], "left")
    matched = F.col("owner_url").isNotNull()

    def by_policy(policy: str, record: str, owner: str):
        p = F.col(policy)
        return (
            F.when(p == "fill_missing", F.coalesce(F.col(record), F.col(owner)))
            .when(p == "override", F.coalesce(F.col(owner), F.col(record)))
            .otherwise(F.col(record))
        )

    replaced = {"parcel_id", "assessed_value", *NAME_COLS, "current_address"}
    carried = [c for c in blocks.columns if c not in replaced and c not in ("page_id", "block_pos", "host", "parcel_url")]
    return j.select(
        "page_id", "block_pos", "host", "parcel_url", *carried,
        *[F.when(matched, F.col(f"owner_{c}")).alias(c) for c in (*NAME_COLS, "current_address")],
        F.when(matched, by_policy("parcel_policy", "parcel_id", "owner_parcel_id"))
        .otherwise(F.col("parcel_id")).alias("parcel_id"),
        F.when(matched, by_policy("assessed_policy", "assessed_value", "owner_assessed_value"))
        .otherwise(F.col("assessed_value")).alias("assessed_value"),
        matched.alias("enriched"),
        "assessed_policy", "parcel_policy",
        F.col("parcel_id").alias("record_parcel_id"),
        F.col("assessed_value").alias("record_assessed_value"),
        F.when(matched, F.col("owner_parcel_id")).alias("owner_parcel_id"),
        F.when(matched, F.col("owner_assessed_value")).alias("owner_assessed_value"),
    )


def enriched_blocks(spark: SparkSession, tables_dir: str, policy: Column | None = None) -> DataFrame:
    """Good listing blocks with owner fields; with ``policy``, only those of hosts whose rule meets it."""
    rules = read_table(spark, tables_dir, "owner_rules")
    hosts = None if policy is None else rules.filter(policy).select("host").distinct()
    blocks = stored(good_blocks(spark, tables_dir, hosts), "enrichment_blocks")
    owners = stored(latest_owner_per_url(linked_owner_records(spark, tables_dir, blocks)), "enrichment_owners")
    return enrich(blocks, owners, rules, read_table(spark, tables_dir, "skip_urls"))


def enrich_items_with_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing records with owner names, address and policy-driven parcel id / value."""
    return enriched_blocks(spark, tables_dir).select(
        "page_id", "block_pos", "parcel_url", *NAME_COLS, "current_address", "parcel_id", "assessed_value", "enriched"
    )


def fill_when_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed value of fill-missing hosts: the block's, else the owner page's."""
    df = enriched_blocks(spark, tables_dir, F.col("assessed_policy") == "fill_missing")
    return df.select("page_id", "block_pos", "assessed_value")


def override_when_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel id and assessed value of override hosts: the owner page's when present."""
    either = (F.col("assessed_policy") == "override") | (F.col("parcel_policy") == "override")
    df = enriched_blocks(spark, tables_dir, either)

    def field(policy: str, name: str):
        owner, record = F.col(f"owner_{name}"), F.col(f"record_{name}")
        return F.when(F.col(policy) == "override", F.coalesce(owner, record)).otherwise(record).alias(name)

    return df.select(
        "page_id", "block_pos", field("parcel_policy", "parcel_id"), field("assessed_policy", "assessed_value")
    )


def owner_enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, how far listing blocks get on the way to an owner record.

    Counts good listing blocks, those with an owner link, those whose host has an
    owner rule, those whose link is on the skip list, and those that are looked up
    and find a fetched owner page (``n_enriched``, the blocks that enrichment fills).
    A host with a low share shows a fetch gap (links without pages) or a rule gap
    (no rule for the host). Only owner-page urls are read, never their text; the
    per-host counts are combined map-side, so a host with most of the blocks costs
    no more than any other.
    """
    blocks = good_blocks(spark, tables_dir).select("page_id", "block_pos", "host", "parcel_url")
    owner_rules = read_table(spark, tables_dir, "owner_rules")
    skip_urls = read_table(spark, tables_dir, "skip_urls")
    rules = owner_rules.select("host").distinct().withColumnRenamed("host", "rule_host")
    skip = skip_keys(skip_urls).withColumn("skipped", F.lit(True))
    fetched = read_table(spark, tables_dir, "owner_pages", ["url"]).distinct().withColumn("fetched", F.lit(True))
    b = blocks.join(rules, blocks["host"] == rules["rule_host"], "left")
    b = b.join(skip, (b["host"] == skip["skip_host"]) & (b["parcel_url"] == skip["skip_url"]), "left")
    linked = F.col("parcel_url").isNotNull()
    ruled = F.col("rule_host").isNotNull()
    skipped = F.coalesce(F.col("skipped"), F.lit(False))
    looked_up = linked & ruled & ~skipped
    b = b.withColumn("join_key", spread_key(F.when(looked_up, F.col("parcel_url")), "page_id", "block_pos"))
    j = b.join(fetched, b["join_key"] == fetched["url"], "left")
    found = F.coalesce(F.col("fetched"), F.lit(False))
    counts = j.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_if(linked).alias("n_linked"),
        F.count_if(ruled).alias("n_ruled"),
        F.count_if(linked & skipped).alias("n_skipped"),
        F.count_if(looked_up & found).alias("n_enriched"),
    )
    return counts.withColumn("share_enriched", F.col("n_enriched") / F.col("n_blocks"))
