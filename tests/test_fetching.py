"""Which result pages are still to fetch, page completeness, metrics of undated pages
and joined page values, on small pages made up for the tests."""

import datetime as dt

import pandas as pd
import pytest

from parcelspark.plans import listing
from tests.fixtures import RULE_COLUMNS, rule, write

ALPHA, BETA = "alpha.forecloseauction.example", "beta.forecloseauction.example"
BLOCK = '<div class="AUCTION_ITEM PREVIEW"><table><tr><th class="AD_LBL">Case #:</th><td class="AD_DTA">C-1</td></tr>' \
        '<tr><th class="AD_LBL"></th><td class="AD_DTA"> &nbsp; </td></tr>' \
        '<tr><th class="AD_LBL">Parcel ID:</th><td class="AD_DTA"><a href="x">P\n 1</a><script>no</script></td></tr></table></div>'


def preview(host, day, page, total, body=""):
    pager = (f'<input curpg="{page}">' if page is not None else "") + (f'<span id="maxWA">{total}</span>' if total is not None else "")
    return f"https://{host}/index.cfm?zaction=AUCTION&Zmethod=PREVIEW&AUCTIONDATE={day}", f"<html><body>{pager}{body}</body></html>"


def calendar(host, *days):
    boxes = "".join(f'<div dayid="{d}"><span class="CALACT">{n}</span></div>' for d, n in days)
    return f"https://{host}/index.cfm?zaction=USER&zmethod=CALENDAR", f"<html><body>{boxes}</body></html>"


def put_pages(folder, pages):
    write(folder, "listing_pages", pd.DataFrame(
        [(i, url, dt.datetime(2030, 1, 1), html) for i, (url, html) in enumerate(pages)],
        columns=["page_id", "url", "fetched_at", "html"],
    ))


PAGES = [
    calendar(ALPHA.upper(), ("01/02/2030", "3"), ("01/03/2030", "0"), ("01/04/2030", "1"), ("x", "1")),
    calendar("unseeded.example", ("01/02/2030", "3")),
    preview(ALPHA, "01/02/2030", 2, 4), preview(ALPHA.upper(), "01/02/2030", 2, 3), preview(ALPHA, "01/02/2030", None, None),
    preview(BETA, "01/05/2030", 1, 2, BLOCK), preview(BETA, "01/05/2030", 2, 2), preview(BETA, "01/05/2030", 3, 2),
    preview(BETA, "01/06/2030", 3, 3), preview(BETA, "01/07/2030", 1, None), preview(BETA, "2030", 1, 9, BLOCK),
    ("Zmethod=PREVIEW", BLOCK),
]


@pytest.fixture
def tables(tmp_path):
    folder = str(tmp_path)
    write(folder, "auction_seeds", pd.DataFrame(
        {"seed_pos": [1, 2], "url": [f"https://{ALPHA.title()}/", f"https://{BETA}"], "mapwise": [True, None]}
    ))
    write(folder, "owner_rules", pd.DataFrame([rule("alpha", "plain_fields")], columns=RULE_COLUMNS))
    put_pages(folder, PAGES)
    return folder


def queue(spark, tables):
    return {(r.host.split(".")[0], r.auction_date.day, r.page_no, r.reason) for r in listing.preview_fetch_queue(spark, tables).collect()}


def test_hosts_are_compared_ignoring_case(spark, tables):
    rows = listing.expand_calendar_days(spark, tables).collect()
    assert {(r.host, r.auction_date.day) for r in rows} == {(ALPHA, 2), (ALPHA, 4)}
    assert all(r.auction_link.startswith(f"https://{ALPHA}/") for r in rows)


def test_queue_shrinks_as_pages_are_fetched(spark, tables):
    want = {("alpha", 4, 1, "day_not_fetched"), ("beta", 6, 1, "page_missing"), ("beta", 6, 2, "page_missing")}
    want |= {("alpha", 2, n, "page_missing") for n in (1, 3, 4)}
    assert queue(spark, tables) == want
    more = [preview(ALPHA, "01/04/2030", 1, 1), preview(ALPHA, "01/02/2030", 3, 4), preview(ALPHA, "01/02/2030", 3, 4)]
    put_pages(tables, PAGES + more)
    assert queue(spark, tables) == want - {("alpha", 4, 1, "day_not_fetched"), ("alpha", 2, 3, "page_missing")}


def test_page_numbers_of_a_huge_total(spark):
    days = spark.createDataFrame([("h", dt.date(2030, 1, 1), 200_001), ("i", dt.date(2030, 1, 1), 0)], "host string, auction_date date, pages_total int")
    numbers = listing.page_numbers(days)
    assert numbers.selectExpr("count(*)", "count(distinct page_no)", "min(page_no)", "max(page_no)").first() == (200_001, 200_001, 1, 200_001)


def test_completeness_ignores_pages_beyond_the_total(spark, tables):
    days = {(r.host, r.auction_date and r.auction_date.day): (r.pages_seen, r.pages_total, r.complete) for r in listing.page_completeness(spark, tables).collect()}
    assert days[BETA, 5] == (3, 2, True)
    assert days[BETA, 6] == (1, 3, False)
    assert days[BETA, 7] == (1, None, False)


def test_pages_without_date_or_host_count_in_totals_only(spark, tables):
    rows = listing.run_metrics(spark, tables).collect()
    counts = {(r.host, r.auction_date): (r.n_pages, r.n_blocks) for r in rows}
    assert len(counts) == len(rows)
    assert counts[BETA, None] == (6, 2)
    assert counts[None, None] == (10, 3)
    assert (BETA, dt.date(2030, 1, 5)) in counts


def test_joined_values_keep_blanks(spark, tables):
    rows = {r.page_id: tuple(r)[1:] for r in listing.joined_page_values(spark, tables).collect()}
    assert rows[5] == ("C-1, , P 1", "C-1 P 1", 3)
    assert rows[6] == ("", "", 0)
    assert set(rows) == set(range(2, 12))


def test_only_bad_blocks_are_quarantined(spark, tables):
    put_pages(tables, [preview(BETA, "01/05/2030", 1, 1, BLOCK + BLOCK.replace("C-1", ""))])
    [row] = listing.quarantine_bad_blocks(spark, tables).collect()
    assert (row.page_id, row.block_pos, row.reason) == (0, 2, "missing_case_number")
