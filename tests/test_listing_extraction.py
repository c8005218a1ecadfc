"""Listing extraction checked against a plain-Python reading of the same node lists.

The brute-force reader walks the parser output with loops; the library does the
same with Spark expressions. Both run over every preview page of the test tables
and of the small copy with odd rows.
"""

import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from parcelspark.operators.shred import shred_html
from parcelspark.plans import listing

LABELS_REQUIRED = ("Case #:", "Final Judgment Amount:", "Parcel ID:", "Property Address:")


def squish(s):
    return " ".join(s.split()) if s is not None else None


def money(s):
    if s is None:
        return None
    kept = re.sub(r"[^0-9.]", "", s)
    try:
        return Decimal(kept).quantize(Decimal("0.01")) if kept and kept.count(".") <= 1 and kept != "." else None
    except Exception:
        return None


def host_of(url):
    return url.split("://", 1)[1].split("/")[0].split("?")[0].split("#")[0]


def brute_blocks(page_id, url, html, url_labels):
    nodes, _ = shred_html(html)
    host = host_of(url)
    div_layout = host.split(".")[0] == "myorangeclerk"
    url_label = url_labels.get(host) or "Parcel ID:"
    blocks = [n for n in nodes if "AUCTION_ITEM PREVIEW" in dict(n["attrs"]).get("class", "")]
    out = []
    for i, b in enumerate(blocks, 1):
        inner = [n for n in nodes if b["pos"] < n["pos"] <= b["end_pos"]]
        status = next((n for n in inner if "ASTAT_MSGB" in dict(n["attrs"]).get("class", "")), None)
        if div_layout:
            cells = [n for n in inner if n["parent"] == b["pos"] and n["tag"] == "div"
                     and "ASTAT_MSGB" not in dict(n["attrs"]).get("class", "")]
            is_label = [True] * len(cells)
        else:
            cells = [n for n in inner if n["tag"] in ("th", "td")]
            is_label = [c["tag"] == "th" and "AD_LBL" in dict(c["attrs"]).get("class", "") for c in cells]
        texts = [squish(c["text"]) for c in cells]

        def href(c):
            a = next((n for n in nodes if n["tag"] == "a" and c["pos"] < n["pos"] <= c["end_pos"]), None)
            return dict(a["attrs"]).get("href") if a else None

        def find(label):
            for k, (t, lab) in enumerate(zip(texts, is_label)):
                if lab and t == label:
                    return k
            return None

        def value(label):
            k = find(label)
            return (texts[k + 1] or None) if k is not None and k + 1 < len(cells) else None

        k = find("Property Address:")
        city = None
        if k is not None and k + 3 < len(cells) and is_label[k + 2] and texts[k + 2] == "":
            city = texts[k + 3] or None
        j = [x for x in (find("Final Judgment Amount:"), find("Opening Bid:")) if x is not None]
        judgment = (texts[min(j) + 1] or None) if j and min(j) + 1 < len(cells) else None
        ku = find(url_label)
        parcel_url = href(cells[ku + 1]) if ku is not None and ku + 1 < len(cells) else None
        case = value("Case #:")
        auction_type = value("Auction Type:")
        auction_type = {"FORECLOSURE": "Foreclosure", "TAXDEED": "Tax Deed"}.get(auction_type, auction_type)
        missing = any(lab not in texts for lab in LABELS_REQUIRED)
        reason = "missing_field" if div_layout and missing else ("missing_case_number" if case is None else None)
        out.append({
            "page_id": page_id, "block_pos": i, "auction_status": squish(status["text"]) if status else None,
            "auction_type": auction_type, "case_number": case, "final_judgment_amount": money(judgment),
            "parcel_id": value("Parcel ID:"), "parcel_url": parcel_url, "property_street": value("Property Address:"),
            "city_line": city, "assessed_value": money(value("Assessed Value:")), "reason": reason,
        })
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_blocks_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    pages = pd.read_parquet(os.path.join(tables_dir, "listing_pages.parquet"))
    rules = pd.read_parquet(os.path.join(tables_dir, "owner_rules.parquet"))
    url_labels = dict(zip(rules["host"], rules["owner_url_label"]))
    want = []
    for r in pages.itertuples():
        if "zmethod=preview" in r.url.lower():
            want.extend(brute_blocks(r.page_id, r.url, r.html, url_labels))
    got = listing.all_blocks(spark, tables_dir).toPandas()
    cols = [c for c in want[0].keys()]
    want_df = pd.DataFrame(want)[cols].sort_values(["page_id", "block_pos"]).reset_index(drop=True)
    got_df = got[cols].sort_values(["page_id", "block_pos"]).reset_index(drop=True)
    assert len(got_df) == len(want_df)
    for c in cols:
        g = got_df[c].where(got_df[c].notna(), None).tolist()
        w = want_df[c].where(want_df[c].notna(), None).tolist()
        assert g == w, c


def test_records_and_quarantine_partition_the_blocks(spark, sf001):
    blocks = listing.all_blocks(spark, sf001)
    records = listing.extract_listing_records(spark, sf001)
    bad = listing.quarantine_bad_blocks(spark, sf001)
    assert records.count() + bad.count() == blocks.count()
    assert records.join(bad, ["page_id", "block_pos"]).count() == 0
    assert set(records.columns) == set(listing.RECORD_COLUMNS)
