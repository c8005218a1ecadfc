"""Owner pages: names, mailing address, parcel id and values by the rule of the county.

The county of an owner page is the ``<county>`` of its ``pa.<county>.example`` host;
the county's row of ``owner_rules`` (both hosts of a county share one) picks the
layout through ``split_kind``. Every kind is a struct of Spark expressions over the
page's node array; one ``CASE`` on ``split_kind`` evaluates only the matching kind,
so all owner pages are read and parsed in one pass with no Python beyond the
shredder. Counties without a rule use the plain labelled-cell layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import html as H
from parcelspark.functions import names as N
from parcelspark.functions.address import join_lines
from parcelspark.functions.memo import built_once
from parcelspark.functions.text import money, strip_ws
from parcelspark.functions.urls import url_host
from parcelspark.operators.lookup import county_rules
from parcelspark.operators.shred import shred_pages

NAME_FIELDS = ("full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2")
OWNER_FIELDS = (*NAME_FIELDS, "current_address")
KINDS = (
    "one_per_node", "symbol_split", "regex_split", "tail_address", "plus_continuation",
    "newline_list", "line_count", "section_rows", "plain_fields",
)
# County slugs whose symbol-split rule keeps only the first two names.
FIRST_TWO_ONLY_SLUGS = ("putnam", "baker")
# Section headings of the section layout (compared lower-cased and trimmed).
OWNER_SECTION = "owner information"
# Labels that pages of the newline layout may carry, whatever their rule lists.
NEWLINE_LIST_LABELS = ("Property Owners", "Mailing Address On File:", "Incorrect Mailing Address?")
VALUES_SECTION = "assessed & taxable values"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
NBSP = "\u00a0"


def owner_county(url: Column | str) -> Column:
    """``<county>`` of a ``pa.<county>.example`` owner-page url."""
    return F.substring_index(F.substring_index(url_host(url), ".", 2), ".", -1)


def value_text(c: Column) -> Column:
    """Cell value: ``&nbsp;`` as a space, trimmed."""
    return strip_ws(F.replace(c, F.lit(NBSP), F.lit(" ")))


def one_line(c: Column) -> Column:
    """Value with its line breaks made spaces, trimmed."""
    return strip_ws(F.replace(F.replace(c, F.lit(NBSP), F.lit(" ")), F.lit("\n"), F.lit(" ")))


def text_lines(c: Column) -> Column:
    return H.lines(F.replace(c, F.lit(NBSP), F.lit(" ")))


def _cells() -> Column:
    """The page's table cells in document order (the ``cells`` column, made once per page)."""
    return F.col("cells")


def _within(n: Column) -> Column:
    """Descendants of ``n``; an empty list when ``n`` is missing."""
    return F.coalesce(H.descendants(F.col("nodes"), n), F.filter("nodes", lambda x: F.lit(False)))


def _cell_after(label: str) -> Column:
    """Raw text of the table cell after the first cell whose text is ``label``."""
    cells = _cells()
    idx = H.index_where(cells, lambda c: H.text_of(c) == label)
    return H.after(cells, idx)["text"]


def _element_after(marker_tags: tuple[str, ...], text: str, tag: str) -> Column:
    """First ``tag`` element after the first ``marker_tags`` element whose text is ``text``."""
    nodes = F.col("nodes")
    mark = H.first(F.filter(nodes, lambda n: n["tag"].isin(*marker_tags) & (H.text_of(n) == text)))
    return H.first(F.filter(nodes, lambda n: (n["tag"] == tag) & (n["pos"] > mark["pos"])))


def _owner_block() -> Column:
    return H.first(F.filter("nodes", lambda n: (n["tag"] == "div") & H.has_class(n, "owner")))


def _names_struct(names: Column, first: Column, last: Column, address: Column) -> Column:
    full, alt1, alt2 = N.first_three(names)
    return F.struct(
        full.alias("full_name"),
        first.alias("first_name"),
        last.alias("last_name"),
        alt1.alias("alternate_defendant_1"),
        alt2.alias("alternate_defendant_2"),
        address.alias("current_address"),
    )


def _by_space(names: Column, address: Column) -> Column:
    first, rest = N.name_by_space(F.try_element_at(names, F.lit(1)))
    return _names_struct(names, first, rest, address)


@built_once
def page_values() -> dict[str, Column]:
    """Just value, assessed value and parcel id from the cells after their labels."""
    return {
        "just_value": money(_cell_after("Just Value:")),
        "assessed_value": money(_cell_after("Assessed Value:")),
        "parcel_id": F.nullif(value_text(_cell_after("Parcel ID:")), F.lit("")),
    }


def plain_fields() -> Column:
    """Name and mailing address straight from the ``Name`` / ``Mailing Address`` cells."""
    full = F.nullif(value_text(_cell_after("Name")), F.lit(""))
    addr = F.nullif(one_line(_cell_after("Mailing Address")), F.lit(""))
    return _names_struct(F.array(full), F.lit(None).cast("string"), F.lit(None).cast("string"), addr)


def one_per_node() -> Column:
    """One name per cell of the table after the ``Owners`` heading."""
    table = _element_after(HEADING_TAGS, "Owners", "table")
    cells = F.filter(_within(table), lambda n: n["tag"] == "td")
    names = H.nonblank(F.transform(cells, lambda c: value_text(c["text"])))
    strip = F.col("strip_pattern")
    names = F.transform(
        names,
        lambda x: F.when(strip == "", x).otherwise(
            strip_ws(F.regexp_replace(x, F.concat(F.lit("[\\Q"), strip, F.lit("\\E]")), ""))
        ),
    )
    names = F.transform(
        names, lambda x: F.when(F.col("split_pattern") == "-", strip_ws(F.substring_index(x, "-", 1))).otherwise(x)
    )
    addr_div = _element_after(HEADING_TAGS, "Mailing Address", "div")
    address = join_lines(H.nonblank(text_lines(addr_div["text"])), F.col("address_sep"))
    return _by_space(names, address)


def symbol_split() -> Column:
    """Names in the ``Owner Name:`` cell joined by the rule's symbol."""
    text = value_text(_cell_after("Owner Name:"))
    parts = F.split(text, F.concat(F.lit("\\Q"), F.col("split_pattern"), F.lit("\\E")))
    names = H.nonblank(F.transform(parts, lambda x: strip_ws(x)))
    slug = F.col("county_slug")
    names = F.when(slug.isin(*FIRST_TWO_ONLY_SLUGS), F.slice(names, 1, 2)).otherwise(names)
    full = F.try_element_at(names, F.lit(1))
    fl_first, fl_last = N.name_by_comma_reversed(full)
    lf_last, lf_first = N.name_by_comma(full, trim=True, on_missing="whole")
    sp_first, sp_rest = N.name_by_space(full)
    order = F.col("name_order")
    first = F.when(order == "first_last", fl_first).when(order == "last_first", lf_first).otherwise(sp_first)
    last = F.when(order == "first_last", fl_last).when(order == "last_first", lf_last).otherwise(sp_rest)
    address = join_lines(H.nonblank(text_lines(_cell_after("Mailing Address:"))), F.col("address_sep"))
    return _names_struct(names, first, last, address)


def regex_split() -> Column:
    """``Owner`` cell split on '&', AND (any case, inside words too) or a line break."""
    text = F.replace(_cell_after("Owner"), F.lit(NBSP), F.lit(" "))
    names = H.nonblank(F.transform(F.split(text, N.OWNER_SPLIT_COMPAT), lambda x: strip_ws(x)))
    last, first = N.name_by_comma(F.try_element_at(names, F.lit(1)), trim=True, on_missing="empty")
    address = F.array_join(H.nonblank(text_lines(_cell_after("Mailing Address"))), " ")
    return _names_struct(names, first, last, F.nullif(address, F.lit("")))


def tail_address() -> Column:
    """Owner block lines: names first, the last two lines the mailing address."""
    lines = H.nonblank(text_lines(_owner_block()["text"]))
    n = F.size(lines)
    name_lines = F.when(n >= 3, F.slice(lines, 1, F.greatest(n - 2, F.lit(1)))).otherwise(lines)
    split = F.flatten(
        F.transform(name_lines, lambda x: H.nonblank(F.transform(F.split(x, "&"), lambda y: strip_ws(y))))
    )
    split = F.transform(split, lambda x: F.when(x.startswith("%"), strip_ws(F.substring(x, F.lit(2), F.length(x)))).otherwise(x))
    names = F.when(n >= 3, split).otherwise(lines)
    address = F.when(n >= 3, F.array_join(F.slice(lines, -2, 2), " "))
    return _by_space(names, address)


def plus_continuation() -> Column:
    """A trailing '+' means another name follows; the lines after the names are address."""
    lines = H.nonblank(text_lines(_owner_block()["text"]))
    n = F.size(lines)
    k = H.index_where(lines, lambda x: ~x.endswith("+"))
    n_names = F.when(k > 0, k).otherwise(n)
    names = F.transform(
        F.slice(lines, 1, F.greatest(n_names, F.lit(1))), lambda x: strip_ws(F.replace(x, F.lit("+"), F.lit("")))
    )
    rest = F.slice(lines, n_names + 1, F.greatest(n - n_names, F.lit(0)))
    address = F.when(F.size(rest) > 0, F.array_join(rest, " "))
    return _by_space(F.when(n > 0, names).otherwise(F.array()), address)


def newline_list() -> Column:
    """Labelled name and address blocks; the rule's labels and those of the layout removed."""
    nodes = F.col("nodes")

    def block(marker: str) -> Column:
        divs = F.filter(nodes, lambda n: (n["tag"] == "div") & (F.instr(n["text"], marker) > 0))
        return F.try_element_at(divs, F.lit(-1))["text"]

    labels = F.concat(F.split(F.col("strip_pattern"), "\\|"), F.array(*[F.lit(x) for x in NEWLINE_LIST_LABELS]))
    labels = F.filter(labels, lambda x: x != "")

    def unlabel(text: Column) -> Column:
        return F.aggregate(labels, text, lambda acc, lab: F.replace(acc, lab, F.lit("")))

    names = H.nonblank(text_lines(unlabel(block("Property Owners"))))
    full = F.try_element_at(names, F.lit(1))
    last, first = N.name_by_comma(full, trim=False, on_missing="whole")
    first = F.when(F.instr(full, ",") > 0, first)
    address = F.array_join(H.nonblank(text_lines(unlabel(block("Mailing Address On File:")))), " ")
    return _names_struct(names, first, last, F.nullif(address, F.lit("")))


def line_count() -> Column:
    """Four lines hold two names and two address lines; otherwise one name."""
    lines = text_lines(_owner_block()["text"])
    n = F.size(lines)
    four = n == 4
    names = F.when(four, F.slice(lines, 1, 2)).otherwise(F.slice(lines, 1, 1))
    addr = F.when(four, F.slice(lines, 3, 2)).otherwise(F.slice(lines, 2, F.greatest(n - 1, F.lit(0))))
    address = F.when(F.size(addr) > 0, F.array_join(addr, " "))
    return _by_space(F.when(n > 0, names).otherwise(F.array()), address)


def _section_row(title: str) -> Column:
    """Cells of the last row with at least two cells in the table after heading ``title``."""
    nodes = F.col("nodes")
    head = H.first(
        F.filter(nodes, lambda n: n["tag"].isin(*HEADING_TAGS) & (F.lower(H.text_of(n)) == title))
    )
    table = H.first(F.filter(nodes, lambda n: (n["tag"] == "table") & (n["pos"] > head["pos"])))
    rows = F.transform(
        F.filter(_within(table), lambda n: n["tag"] == "tr"),
        lambda r: F.filter(_within(r), lambda c: c["tag"].isin("td", "th") & (c["parent"] == r["pos"])),
    )
    return F.try_element_at(F.filter(rows, lambda r: F.size(r) >= 2), F.lit(-1))


def section_rows() -> Column:
    """Owner and assessed value from the titled sections, last qualifying row winning."""
    owner = _section_row(OWNER_SECTION)
    full = F.nullif(value_text(F.try_element_at(owner, F.lit(1))["text"]), F.lit(""))
    address = F.nullif(one_line(F.try_element_at(owner, F.lit(3))["text"]), F.lit(""))
    return _names_struct(F.array(full), F.lit(None).cast("string"), F.lit(None).cast("string"), address)


@built_once
def section_assessed() -> Column:
    values = _section_row(VALUES_SECTION)
    return money(F.try_element_at(values, F.lit(3))["text"])


BUILDERS = {
    "one_per_node": one_per_node,
    "symbol_split": symbol_split,
    "regex_split": regex_split,
    "tail_address": tail_address,
    "plus_continuation": plus_continuation,
    "newline_list": newline_list,
    "line_count": line_count,
    "section_rows": section_rows,
    "plain_fields": plain_fields,
}


def with_rule(owner_pages: DataFrame, owner_rules: DataFrame) -> DataFrame:
    """Owner pages with their county slug and the county's rule columns (NULL: no rule)."""
    pages = owner_pages.withColumn("county_slug", owner_county("url"))
    rules = county_rules(owner_rules)
    return pages.join(rules, "county_slug", "left").withColumn(
        "kind", F.coalesce(F.col("split_kind"), F.lit("plain_fields"))
    )


@built_once
def owner_fields(kinds: tuple[str, ...] = KINDS) -> Column:
    """Struct of the owner fields, computed by the builder of each row's ``kind``."""
    expr = None
    for kind in kinds:
        built = BUILDERS[kind]()
        expr = F.when(F.col("kind") == kind, built) if expr is None else expr.when(F.col("kind") == kind, built)
    return expr


def owner_records(owner_pages: DataFrame, owner_rules: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """One row per owner page of the given kinds: owner fields and page values.

    Pages are filtered by kind before they are parsed, so a job for one layout
    parses only the pages of that layout.
    """
    pages = with_rule(owner_pages.select("page_id", "url", "fetched_at", "html"), owner_rules)
    pages = pages.filter(F.col("kind").isin(*kinds))
    shredded = shred_pages(pages).withColumn("cells", H.tagged("nodes", "td", "th"))
    out = shredded.withColumn("o", owner_fields(kinds)).withColumns(page_values())
    if "section_rows" in kinds:
        out = out.withColumn(
            "section_assessed", F.when(F.col("kind") == "section_rows", section_assessed())
        )
    return out.select(
        "page_id", "url", "fetched_at", "county_slug", "kind",
        *[F.col(f"o.{f}").alias(f) for f in OWNER_FIELDS],
        "parcel_id", "assessed_value", "just_value",
        *(["section_assessed"] if "section_rows" in kinds else []),
    )
