"""Listing pages: calendar day boxes, pager fields and auction blocks.

Per preview page the auction blocks are computed as an array of structs straight
from the page's node array (higher-order functions, no shuffle); pages keep one
row each until a job explodes the blocks. A block's cells are:

* table layout: the ``th``/``td`` cells inside the block; label cells are ``th`` with
  class ``AD_LBL``;
* div layout (hosts listed in ``DIV_LAYOUT_SLUGS``): the block's child ``div``
  elements other than the status line; any of them may be a label.

A value is the text of the cell right after its label cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import html as H
from parcelspark.functions.memo import built_once
from parcelspark.functions.text import money, relabel_auction_type, strip_ws
from parcelspark.functions.urls import host_slug, is_calendar_url, is_preview_url, url_auction_date, url_host
from parcelspark.operators.shred import shred_pages

BLOCK_CLASS = "AUCTION_ITEM PREVIEW"
STATUS_CLASS = "ASTAT_MSGB"
LABEL_CLASS = "AD_LBL"
VALUE_CLASS = "AD_DTA"
# Host slugs whose blocks use the div layout (label div, value div).
DIV_LAYOUT_SLUGS = ("myorangeclerk",)
# Labels a div-layout block must carry, else it is quarantined.
DIV_REQUIRED_LABELS = ("Case #:", "Final Judgment Amount:", "Parcel ID:", "Property Address:")
JUDGMENT_LABELS = ("Final Judgment Amount:", "Opening Bid:")
DEFAULT_URL_LABEL = "Parcel ID:"

BLOCK_FIELDS = (
    "block_pos", "auction_status", "auction_type", "case_number", "final_judgment_amount", "parcel_id",
    "parcel_url", "parcel_id_href", "property_street", "city_line", "assessed_value", "layout", "reason",
)


def shredded_pages(pages: DataFrame) -> DataFrame:
    """Page rows with ``host``, ``auction_date`` and the node array."""
    carried = [c for c in ("owner_url_label", "fetched_at") if c in pages.columns]
    pages = pages.select("page_id", "url", "html", *carried)
    return shred_pages(pages).withColumns(
        {"host": url_host("url"), "auction_date": url_auction_date("url")}
    )


def preview_pages(pages: DataFrame, owner_rules: DataFrame | None = None) -> DataFrame:
    """Shredded preview pages (url contains ``Zmethod=PREVIEW``, any case).

    ``owner_rules``, needed for blocks, supplies the per-host label whose link is the owner-page url
    (``Parcel ID:`` unless the rule says otherwise). It is joined before the pages
    are parsed, so that parsed pages are never shuffled.
    """
    pages = pages.filter(is_preview_url("url"))
    if owner_rules is None:
        return shredded_pages(pages)
    rules = owner_rules.select(F.col("host").alias("rule_host"), "owner_url_label")
    return shredded_pages(pages.join(rules, url_host("url") == F.col("rule_host"), "left").drop("rule_host"))


def calendar_pages(pages: DataFrame) -> DataFrame:
    return shredded_pages(pages.filter(is_calendar_url("url")))


def _cell(nodes: Column, c: Column, label_capable: Column) -> Column:
    href = H.first(F.filter(H.descendants(nodes, c), lambda a: a["tag"] == "a"))
    return F.struct(
        c["pos"].alias("pos"),
        label_capable.alias("lbl"),
        H.text_of(c).alias("text"),
        H.attr(href, "href").alias("href"),
    )


def _block_cells(nodes: Column, inner: Column, b: Column, div_layout: Column) -> Column:
    table_cells = F.transform(
        F.filter(inner, lambda n: n["tag"].isin("th", "td")),
        lambda c: _cell(nodes, c, (c["tag"] == "th") & H.has_class(c, LABEL_CLASS)),
    )
    div_cells = F.transform(
        F.filter(
            inner,
            lambda n: (n["parent"] == b["pos"]) & (n["tag"] == "div") & ~H.has_class(n, STATUS_CLASS),
        ),
        lambda c: _cell(nodes, c, F.lit(True)),
    )
    return F.when(div_layout, div_cells).otherwise(table_cells)


def _value_at(cells: Column, idx: Column, step: int = 1) -> Column:
    return H.after(cells, idx, step)


def _fields(x: Column, div_layout: Column, url_label: Column) -> Column:
    cells = x["cells"]
    # Label text of every label-capable cell (NULL elsewhere), searched natively.
    labels = F.transform(cells, lambda c: F.when(c["lbl"], c["text"]))
    texts = F.transform(cells, lambda c: c["text"])

    def idx(label) -> Column:
        return F.array_position(labels, label if isinstance(label, Column) else F.lit(label))

    def value(label) -> Column:
        return F.nullif(_value_at(cells, idx(label))["text"], F.lit(""))

    addr = idx("Property Address:")
    next_label = _value_at(cells, addr, 2)
    city = F.when(
        next_label["lbl"] & (next_label["text"] == ""),
        F.nullif(_value_at(cells, addr, 3)["text"], F.lit("")),
    )
    j1, j2 = idx(JUDGMENT_LABELS[0]), idx(JUDGMENT_LABELS[1])
    judgment_idx = F.when((j1 > 0) & ((j2 == 0) | (j1 < j2)), j1).otherwise(j2)
    case = value("Case #:")
    missing_field = F.greatest(
        *[F.array_position(texts, F.lit(lab)) == 0 for lab in DIV_REQUIRED_LABELS]
    )
    reason = F.when(div_layout & missing_field, F.lit("missing_field")).when(
        case.isNull(), F.lit("missing_case_number")
    )
    return F.struct(
        x["block_pos"].alias("block_pos"),
        x["status"].alias("auction_status"),
        relabel_auction_type(value("Auction Type:")).alias("auction_type"),
        case.alias("case_number"),
        money(F.nullif(_value_at(cells, judgment_idx)["text"], F.lit(""))).alias("final_judgment_amount"),
        value("Parcel ID:").alias("parcel_id"),
        _value_at(cells, idx(url_label))["href"].alias("parcel_url"),
        _value_at(cells, idx("Parcel ID:"))["href"].alias("parcel_id_href"),
        value("Property Address:").alias("property_street"),
        city.alias("city_line"),
        money(value("Assessed Value:")).alias("assessed_value"),
        F.when(div_layout, F.lit("div")).otherwise(F.lit("table")).alias("layout"),
        reason.alias("reason"),
    )


def with_blocks(pages: DataFrame) -> DataFrame:
    """Add ``blocks array<struct>`` (every block, good or bad) to shredded preview pages.

    Each block reads only its own slice of the node array, so the work per page is
    linear in its size.
    """
    return pages.withColumn("blocks", blocks_of_page())


@built_once
def blocks_of_page() -> Column:
    """``blocks`` of a shredded page row with its host's ``owner_url_label``."""
    url_label = F.coalesce(F.nullif(F.col("owner_url_label"), F.lit("")), F.lit(DEFAULT_URL_LABEL))
    div_layout = F.coalesce(host_slug("host").isin(*DIV_LAYOUT_SLUGS), F.lit(False))
    nodes = F.col("nodes")

    def block(b: Column, i: Column) -> Column:
        inner = H.descendants(nodes, b)
        status = H.first(F.filter(inner, lambda n: H.has_class(n, STATUS_CLASS)))
        return F.struct(
            (i + 1).alias("block_pos"),
            H.text_of(status).alias("status"),
            _block_cells(nodes, inner, b, div_layout).alias("cells"),
        )

    raw = F.transform(F.filter(nodes, lambda n: H.has_class(n, BLOCK_CLASS)), block)
    return F.transform(raw, lambda x: _fields(x, div_layout, url_label))


def with_pager(pages: DataFrame) -> DataFrame:
    """Add ``page_no`` (``curpg`` attribute of the pager input) and ``total`` (``maxWA`` text)."""
    curpg = H.first(F.filter(F.col("nodes"), lambda n: (n["tag"] == "input") & H.attr(n, "curpg").isNotNull()))
    total = H.by_id("nodes", "maxWA")
    return pages.withColumns(
        {
            "page_no": strip_ws(H.attr(curpg, "curpg")).try_cast("int"),
            "total": H.text_of(total).try_cast("int"),
        }
    )


def explode_blocks(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per block: ``keep`` page columns plus the block fields."""
    b = pages.select(*keep, F.explode("blocks").alias("b"))
    return b.select(*keep, *[F.col(f"b.{f}").alias(f) for f in BLOCK_FIELDS])


def day_boxes(pages: DataFrame) -> DataFrame:
    """Every ``dayid`` element of calendar pages with its trimmed ``CALACT`` text."""
    nodes = F.col("nodes")
    boxes = F.transform(
        H.with_attr(nodes, "dayid"),
        lambda d: F.struct(
            H.attr(d, "dayid").alias("dayid"),
            strip_ws(H.first(F.filter(H.descendants(nodes, d), lambda n: H.has_class(n, "CALACT")))["text"]).alias(
                "n_active"
            ),
        ),
    )
    df = pages.select("page_id", "host", F.explode(boxes).alias("d"))
    return df.select("page_id", "host", "d.dayid", "d.n_active")
