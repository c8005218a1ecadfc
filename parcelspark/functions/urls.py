"""Url expressions: calendar url of a seed, host, county slug and listing link."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.text import col, strip_ws

CALENDAR_QUERY = "?zaction=USER&zmethod=CALENDAR"
PREVIEW_PATH = "/index.cfm?zaction=AUCTION&Zmethod=PREVIEW&AUCTIONDATE="


def calendar_url(url: Column | str) -> Column:
    """Trim, drop trailing '/', cut at the first '?', add the calendar query.

    Stripping comes before the cut, so a '/' just before '?' survives.
    """
    t = F.regexp_replace(strip_ws(url), "/+$", "")
    return F.concat(F.substring_index(t, "?", 1), F.lit(CALENDAR_QUERY))


def url_host(url: Column | str) -> Column:
    """Network location: text after '://' up to '/', '?' or '#', case kept."""
    u = col(url)
    return F.when(F.instr(u, "://") > 0, F.regexp_extract(u, r"://([^/?#]*)", 1))


def host_slug(host: Column | str) -> Column:
    """County slug: the host text before its first dot."""
    return F.substring_index(col(host), ".", 1)


def listing_link(host: Column | str, auction_date_text: Column | str) -> Column:
    """Preview (listing) link of one host and one ``MM/DD/YYYY`` auction date."""
    return F.concat(F.lit("https://"), col(host), F.lit(PREVIEW_PATH), col(auction_date_text))


def url_auction_date(url: Column | str) -> Column:
    """The ``AUCTIONDATE=MM/DD/YYYY`` parameter of a preview url, as a date."""
    txt = F.regexp_extract(col(url), r"(?i)AUCTIONDATE=([0-9]{2}/[0-9]{2}/[0-9]{4})", 1)
    return F.try_to_date(F.nullif(txt, F.lit("")), "MM/dd/yyyy")


def is_calendar_url(url: Column | str) -> Column:
    return F.lower(col(url)).contains("zmethod=calendar")


def is_preview_url(url: Column | str) -> Column:
    return F.lower(col(url)).contains("zmethod=preview")
