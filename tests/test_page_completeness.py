"""Pager completeness checked against a plain-Python reading of the pager fields."""

from collections import defaultdict

import pytest

from parcelspark.operators import listing as L
from parcelspark.plans import listing


def brute(pages):
    groups = defaultdict(lambda: {"seen": set(), "totals": []})
    for r in pages:
        g = groups[(r["host"], r["auction_date"])]
        if r["page_no"] is not None:
            g["seen"].add(r["page_no"])
        if r["total"] is not None:
            g["totals"].append(r["total"])
    out = {}
    for key, g in groups.items():
        total = max(g["totals"]) if g["totals"] else None
        complete = total is not None and g["seen"] >= set(range(1, total + 1))
        out[key] = (len(g["seen"]), total, complete)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_completeness_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    pages = L.with_pager(L.preview_pages(listing._pages(spark, tables)))
    want = brute(pages.select("host", "auction_date", "page_no", "total").collect())
    got = {
        (r["host"], r["auction_date"]): (r["pages_seen"], r["pages_total"], r["complete"])
        for r in listing.page_completeness(spark, tables).collect()
    }
    assert got == want
    assert any(v[2] for v in want.values()) or which == "odd"
