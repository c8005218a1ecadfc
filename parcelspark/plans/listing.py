"""Jobs over fetched listing pages: calendar days, listing records, quarantine,
pager completeness, positions and run metrics.

Pages are shredded and their blocks computed inside the scan's tasks; the only
shuffles are the ones a job's result needs (a group by host and day, a window per
host and day, a join with the skip list or the owner pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark import sql as S
from parcelspark.functions import html as H
from parcelspark.functions.address import address_one_part as one_part
from parcelspark.functions.address import address_two_part as two_part
from parcelspark.functions.urls import host_slug, listing_link, url_host
from parcelspark.operators import listing as L
from parcelspark.operators.lookup import drop_skipped, with_alias
from parcelspark.operators.positions import row_number_within
from parcelspark.operators.shred import shred_pages
from parcelspark.plans.seeds import read_seeds, seed_table
from parcelspark.session import run_path
from parcelspark.sources import sinks
from parcelspark.sources.tables import read_table, table_path

RECORD_COLUMNS = [
    "page_id", "block_pos", "host", "auction_date", "auction_status", "auction_type", "case_number",
    "final_judgment_amount", "parcel_id", "parcel_url", "property_street", "city_line", "assessed_value",
]
DRIFT_FIELDS = (
    "auction_status", "auction_type", "case_number", "final_judgment_amount", "parcel_id", "parcel_url",
    "property_street", "city_line", "assessed_value",
)
# Page numbers generated in one array.
PAGE_NUMBER_RUN = 1 << 16


def _pages(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages", ["page_id", "url", "html", *more])


def preview_blocks(
    spark: SparkSession, tables_dir: str, hosts: DataFrame | None = None, more: tuple[str, ...] = ()
) -> DataFrame:
    """Shredded preview pages with their ``blocks`` array (good and bad blocks).

    With ``hosts`` (one column, host) only pages of these hosts are parsed. ``more``
    names further page columns to keep.
    """
    rules = read_table(spark, tables_dir, "owner_rules")
    pages = _pages(spark, tables_dir, *more)
    if hosts is not None:
        pages = pages.join(hosts, url_host(pages["url"]) == hosts["host"], "left_semi")
    return L.with_blocks(L.preview_pages(pages, rules))


def all_blocks(
    spark: SparkSession, tables_dir: str, hosts: DataFrame | None = None, more: tuple[str, ...] = ()
) -> DataFrame:
    """One row per block of every preview page, with the page url and the bad reason."""
    pages = preview_blocks(spark, tables_dir, hosts, more)
    return L.explode_blocks(pages, ["page_id", "url", "host", "auction_date", *more])


def good_blocks(
    spark: SparkSession, tables_dir: str, hosts: DataFrame | None = None, more: tuple[str, ...] = ()
) -> DataFrame:
    return all_blocks(spark, tables_dir, hosts, more).filter(F.col("reason").isNull())


def write_listing_blocks(spark: SparkSession, tables_dir: str) -> str:
    """Extract every block once and write it, partitioned by outcome, host and day.

    Good blocks land under ``outcome=record``, bad ones under ``outcome=quarantine``,
    so one parse of the pages serves both tables and readers prune to their half.
    The write is rebalanced on the partition columns (see ``sinks.write_partitioned``):
    few files per folder, and a hot host-day is split over several tasks.
    """
    path = run_path(spark, "listing_blocks")
    blocks = all_blocks(spark, tables_dir).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "record").otherwise("quarantine")
    )
    sinks.write_partitioned(blocks, path, ["outcome", "host", "auction_date"])
    return path


def _read_blocks(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    schema = (
        "page_id bigint, url string, block_pos int, auction_status string, auction_type string, "
        "case_number string, final_judgment_amount decimal(18,2), parcel_id string, parcel_url string, "
        "parcel_id_href string, property_street string, city_line string, assessed_value decimal(18,2), "
        "layout string, reason string, outcome string, host string, auction_date date"
    )
    return spark.read.schema(schema).parquet(path).filter(F.col("outcome") == outcome)


def extract_listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat listing record of every good auction block (written, then read back)."""
    path = write_listing_blocks(spark, tables_dir)
    return _read_blocks(spark, path, "record").select(*RECORD_COLUMNS)


def quarantine_bad_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks that cannot be extracted, with page url and reason (written, then read back)."""
    bad = all_blocks(spark, tables_dir).filter(F.col("reason").isNotNull())
    return sinks.stored(bad.select("page_id", "block_pos", "url", "reason"), "quarantined_blocks")


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, blocks and failed blocks per host and day, host totals and the run total.

    Block counts come from each page's block array, so nothing is exploded; the
    rollup adds the true host and run totals. A page without a readable date has no
    day row and one without a host no host row: they count in the totals above. The
    table is written per run.
    """
    pages = preview_blocks(spark, tables_dir).select(
        F.nullif("host", F.lit("")).alias("host"),
        "auction_date",
        "page_id",
        F.size("blocks").alias("nb"),
        F.size(F.filter("blocks", lambda b: b["reason"].isNotNull())).alias("nf"),
    )
    metrics = pages.rollup("host", "auction_date").agg(
        F.count("page_id").alias("n_pages"),
        F.sum("nb").cast("bigint").alias("n_blocks"),
        F.sum("nf").cast("bigint").alias("n_failed"),
        F.grouping_id().alias("level"),
    )
    day, host, run = (F.col("level") == level for level in (0, 1, 3))
    named = F.col("host").isNotNull()
    metrics = metrics.filter(run | (host & named) | (day & named & F.col("auction_date").isNotNull())).drop("level")
    return sinks.stored(metrics, "run_metrics")


def page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-days whose fetched pages do (not) cover every page the pager announces.

    Repeated fetches are merged first, so a host-day is only as large as its number of
    different pages. Pages with numbers beyond the announced ones change nothing.
    """
    pages = L.with_pager(L.preview_pages(_pages(spark, tables_dir)))
    numbers = pages.groupBy("host", "auction_date", "page_no").agg(F.max("total").alias("total"))
    total = F.max("total").over(Window.partitionBy("host", "auction_date"))
    numbers = numbers.withColumn("pages_total", total)
    days = numbers.groupBy("host", "auction_date").agg(
        F.count("page_no").alias("pages_seen"),
        F.max("pages_total").alias("pages_total"),
        F.count_if(F.col("page_no").between(1, F.col("pages_total"))).alias("covered"),
    )
    complete = F.coalesce(F.col("covered") == F.greatest("pages_total", F.lit(0)), F.lit(False))
    return days.select(
        "host", "auction_date", "pages_seen", "pages_total",
        (F.col("pages_total").isNotNull() & complete).alias("complete"),
    )


def page_numbers(days: DataFrame) -> DataFrame:
    """``(host, auction_date, page_no)`` for 1 to ``pages_total`` of each row of ``days``.

    Numbers are made in runs, so a pager that announces a billion pages costs rows,
    never one huge array.
    """
    total = F.col("pages_total").cast("bigint")
    one, step = (F.lit(n).cast("bigint") for n in (1, PAGE_NUMBER_RUN))
    runs = days.filter(total >= 1).withColumn("first", F.explode(F.sequence(one, total, step)))
    run = F.sequence(F.col("first"), F.least(F.col("first") + step - one, total)).cast("array<int>")
    return runs.select("host", "auction_date", F.explode(run).alias("page_no"))


def preview_fetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result pages still to fetch.

    ``day_not_fetched``: an active calendar day of a seeded host without any preview
    page; its first page is listed. ``page_missing``: a page number that the pager of a
    fetched day announces and no fetched page has. Fetched pages are parsed once and
    written; the rest works on their page numbers.
    """
    pages = L.with_pager(L.preview_pages(_pages(spark, tables_dir))).select(
        F.lower("host").alias("host"), "auction_date", "page_no", "total"
    )
    pages = sinks.stored(pages.filter((F.col("host") != "") & F.col("auction_date").isNotNull()), "result_pages")
    fetched = pages.groupBy("host", "auction_date").agg(F.max("total").alias("pages_total"))
    day = ["host", "auction_date"]
    unseen = expand_calendar_days(spark, tables_dir).join(fetched, day, "left_anti")
    unseen = unseen.select(*day, F.lit(1).alias("page_no"), F.lit("day_not_fetched").alias("reason"))
    missing = page_numbers(fetched).join(pages, [*day, "page_no"], "left_anti")
    queue = unseen.unionByName(missing.withColumn("reason", F.lit("page_missing")))
    return queue.withColumn("auction_link", listing_link("host", F.date_format("auction_date", "MM/dd/yyyy")))


def joined_page_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All value cells of each preview page as one comma list and as one text."""
    pages = L.preview_pages(_pages(spark, tables_dir))
    values = F.filter("nodes", lambda n: H.has_class(n, L.VALUE_CLASS))
    return pages.select("page_id", values.alias("found")).select(
        "page_id",
        H.values_joined(F.col("found"), ", ").alias("values_comma"),
        H.values_joined(F.col("found"), " ").alias("values_space"),
        F.size("found").alias("n_values"),
    )


def layout_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each field could be read, per site and month, beside the month before.

    Fields are counted within each page, so blocks are never made rows. A site whose
    blocks are no longer found keeps its row for the field ``block``.
    """
    pages = preview_blocks(spark, tables_dir, more=("fetched_at",)).filter(F.col("host") != "")
    filled = {f: F.size(F.array_compact(F.col(f"blocks.{f}"))) for f in DRIFT_FIELDS}
    pages = pages.select(
        F.lower("host").alias("host"), F.trunc("fetched_at", "month").alias("month"), F.size("blocks").alias("blocks"),
        *[n.alias(f) for f, n in filled.items()],
    )
    months = pages.groupBy("host", "month").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("blocks") > 0).alias("with_blocks"),
        *[F.sum(c).alias(c) for c in ("blocks", *DRIFT_FIELDS)],
    )
    counts = [("block", "pages", "with_blocks"), *[(f, "blocks", f) for f in DRIFT_FIELDS]]
    rows = [F.struct(F.lit(f).alias("field"), F.col(total).alias("n_total"), F.col(n).alias("n_filled")) for f, total, n in counts]
    shares = months.select("host", "month", F.inline(F.array(*rows)))
    shares = shares.withColumn("filled_share", F.when(F.col("n_total") > 0, F.col("n_filled") / F.col("n_total")))
    before = Window.partitionBy("host", "field").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return shares.withColumn("previous_share", F.last("filled_share", ignorenulls=True).over(before))


def running_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every listing block within its host and day (page, then block order).

    The block keys are written once (so numbering never parses pages twice) and
    numbered with ``operators.positions.row_number_within``: a host-day with a
    large share of the blocks is spread over several tasks instead of one.
    """
    pages = L.with_pager(preview_blocks(spark, tables_dir))
    blocks = L.explode_blocks(pages, ["page_id", "host", "auction_date", "page_no"]).filter(
        F.col("reason").isNull()
    ).select("page_id", "block_pos", "host", "auction_date", "page_no")
    path = run_path(spark, "block_keys")
    blocks.write.mode("errorifexists").parquet(path)
    keys = spark.read.parquet(path)
    order = [F.col("page_no").asc_nulls_last(), F.col("page_id").asc(), F.col("block_pos").asc()]
    numbered = row_number_within(keys, ["host", "auction_date"], order)
    return numbered.select("page_id", "block_pos", "position")


def block_parcel_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel-ID links of every preview page in document order."""
    pages = preview_blocks(spark, tables_dir)
    links = F.filter(F.transform("blocks", lambda b: b["parcel_id_href"]), lambda x: x.isNotNull())
    return pages.select("page_id", links.alias("links")).withColumn("n_links", F.size("links"))


def rule_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner rule of each listing block's host (NULL fields for hosts without a rule)."""
    owner_rules = read_table(spark, tables_dir, "owner_rules")
    rules = owner_rules.select("host", "split_kind", "assessed_policy", "parcel_policy")
    blocks = good_blocks(spark, tables_dir).select("page_id", "block_pos", "host")
    return blocks.join(rules, "host", "left").select(
        "page_id", "block_pos", "host", "split_kind", "assessed_policy", "parcel_policy"
    )


def skip_list_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks with an owner link that is not on their host's skip list."""
    blocks = good_blocks(spark, tables_dir).filter(F.col("parcel_url").isNotNull())
    kept = drop_skipped(blocks, read_table(spark, tables_dir, "skip_urls"))
    return kept.select("page_id", "block_pos", "parcel_url")


def address_two_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address parts of blocks that carry a street line and a city line."""
    blocks = good_blocks(spark, tables_dir).filter(
        F.col("property_street").isNotNull() & F.col("city_line").isNotNull()
    )
    parts = two_part("property_street", "city_line")
    return blocks.select("page_id", "block_pos", *[v.alias(k) for k, v in parts.items()])


def address_one_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address parts of blocks whose address is a single line."""
    blocks = good_blocks(spark, tables_dir).filter(
        F.col("property_street").isNotNull() & F.col("city_line").isNull()
    )
    parts = one_part("property_street")
    return blocks.select("page_id", "block_pos", *[v.alias(k) for k, v in parts.items()])


def _active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    boxes = L.day_boxes(L.calendar_pages(_pages(spark, tables_dir)))
    return boxes.filter(F.coalesce(F.col("n_active") != "0", F.lit(True)))


def active_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active day box of each calendar page; a day on two pages appears twice."""
    return _active_days(spark, tables_dir).select("page_id", "dayid", "n_active")


def expand_calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active auction days of every seeded host with the listing link of each day.

    Seed lists and pages write hosts in any case, so they are compared and returned in
    lower case.
    """
    seeds = seed_table(read_seeds(spark, table_path(tables_dir, "auction_seeds")))
    hosts = seeds.select(F.lower("host").alias("host")).distinct()
    days = _active_days(spark, tables_dir).select(
        F.lower("host").alias("host"), F.try_to_date("dayid", "MM/dd/yyyy").alias("auction_date"), "dayid"
    )
    days = days.filter(F.col("auction_date").isNotNull()).join(hosts, "host", "left_semi")
    return days.groupBy("host", "auction_date").agg(F.min("dayid").alias("dayid")).select(
        "host", "auction_date", listing_link("host", "dayid").alias("auction_link")
    )


def url_host_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host part of every fetched page url."""
    df = read_table(spark, tables_dir, "listing_pages", ["page_id", "url"])
    return df.select("page_id", url_host("url").alias("host"))


URL_HOST_SQL = f"SELECT page_id, {S.url_host('url')} AS host FROM listing_pages"


def host_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County slug of every page with output aliases applied."""
    df = read_table(spark, tables_dir, "listing_pages", ["page_id", "url"])
    df = df.select("page_id", host_slug(url_host("url")).alias("slug"))
    aliases = read_table(spark, tables_dir, "county_alias")
    return with_alias(df, "slug", aliases, "output", "county").select("page_id", "slug", "county")


HOST_COUNTY_SQL = f"""
WITH p AS (SELECT page_id, split_part({S.url_host('url')}, '.', 1) AS slug FROM listing_pages),
a AS (SELECT lower(county) AS k, min(alias) AS alias FROM county_alias WHERE target = 'output' GROUP BY 1)
SELECT page_id, slug, coalesce(a.alias, {S.strip_ws('slug')}) AS county
FROM p LEFT JOIN a ON lower({S.strip_ws('slug')}) = a.k
"""


def eastern_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch time of every page in US Eastern 12-hour form (``dd-MM-yyyy hh:mm AM``)."""
    df = read_table(spark, tables_dir, "listing_pages", ["page_id", "fetched_at"])
    wall = F.convert_timezone(F.lit("UTC"), F.lit("US/Eastern"), F.col("fetched_at").cast("timestamp_ntz"))
    return df.select("page_id", F.date_format(wall, "dd-MM-yyyy hh:mm a").alias("stamp"))


def _both_page_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["page_id", "url", "html"]
    return read_table(spark, tables_dir, "listing_pages", cols).unionByName(
        read_table(spark, tables_dir, "owner_pages", cols)
    )


def page_title_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First title text of every listing and owner page ('' when none)."""
    nodes = shred_pages(_both_page_tables(spark, tables_dir).select("page_id", "html"))
    return nodes.select("page_id", H.title_text("nodes").alias("title"))


def shred_page_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long element table of every listing and owner page."""
    nodes = shred_pages(_both_page_tables(spark, tables_dir))
    return nodes.select("page_id", "url", "shred_error", F.explode_outer("nodes").alias("n")).select(
        "page_id", "url", "n.*", "shred_error"
    )


def owner_fetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct owner links of listing blocks that still lack a fetched owner page."""
    blocks = good_blocks(spark, tables_dir).filter(F.col("parcel_url").isNotNull())
    owner_rules = read_table(spark, tables_dir, "owner_rules")
    rules = owner_rules.select("host").distinct()
    blocks = blocks.join(rules, "host", "left_semi")
    blocks = drop_skipped(blocks, read_table(spark, tables_dir, "skip_urls"))
    links = blocks.groupBy("host", "parcel_url").agg(F.count(F.lit(1)).alias("n_blocks"))
    fetched = read_table(spark, tables_dir, "owner_pages", ["url"]).distinct()
    return links.join(fetched, links["parcel_url"] == fetched["url"], "left_anti")
