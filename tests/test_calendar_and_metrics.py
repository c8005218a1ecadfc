"""Calendar days, run metrics, the owner fetch queue and the skip list, each
checked against a plain-Python reading of the same tables."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pandas as pd
import pytest

from parcelspark.operators.shred import shred_html
from parcelspark.plans import listing, seeds
from tests.test_listing_extraction import brute_blocks, host_of


def _pages(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "listing_pages.parquet"))


def brute_active_days(tables_dir):
    out = []
    for r in _pages(tables_dir).itertuples():
        if "zmethod=calendar" not in r.url.lower():
            continue
        nodes, _ = shred_html(r.html)
        for d in nodes:
            attrs = dict(d["attrs"])
            if "dayid" not in attrs:
                continue
            act = next((n for n in nodes if d["pos"] < n["pos"] <= d["end_pos"]
                        and "CALACT" in dict(n["attrs"]).get("class", "")), None)
            count = act["text"].strip() if act is not None else None
            if count != "0":
                out.append((r.page_id, host_of(r.url), attrs["dayid"], count))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_active_days_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    want = Counter((p, d, n) for p, _, d, n in brute_active_days(tables))
    got = Counter(tuple(r) for r in listing.active_calendar_days(spark, tables).collect())
    assert got == want


def test_expanded_days_match_brute_force(spark, sf001):
    seed_hosts = {r["host"].lower() for r in seeds.ingest_seed_list(spark, sf001).collect()}
    want = {}
    for _, host, dayid, _ in brute_active_days(sf001):
        try:
            day = datetime.strptime(dayid, "%m/%d/%Y").date()
        except ValueError:
            continue
        if host.lower() in seed_hosts:
            want.setdefault((host.lower(), day), set()).add(dayid)
    got = {(r["host"], r["auction_date"]): r["auction_link"]
           for r in listing.expand_calendar_days(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, link in got.items():
        assert link.startswith(f"https://{key[0]}/index.cfm?zaction=AUCTION&Zmethod=PREVIEW&AUCTIONDATE=")
        assert link.rsplit("=", 1)[1] in want[key]


def _brute_blocks_per_page(tables_dir):
    rules = pd.read_parquet(os.path.join(tables_dir, "owner_rules.parquet"))
    labels = dict(zip(rules["host"], rules["owner_url_label"]))
    for r in _pages(tables_dir).itertuples():
        if "zmethod=preview" in r.url.lower():
            yield r, brute_blocks(r.page_id, r.url, r.html, labels)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_metrics_are_true_sums(spark, request, which):
    tables = request.getfixturevalue(which)
    day_of = {r["page_id"]: r["auction_date"] for r in listing.preview_blocks(spark, tables).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for page, blocks in _brute_blocks_per_page(tables):
        host = host_of(page.url)
        failed = sum(b["reason"] is not None for b in blocks)
        for key in ((host, day_of[page.page_id]), (host, None), (None, None)):
            want[key][0] += 1
            want[key][1] += len(blocks)
            want[key][2] += failed
    got = {(r["host"], r["auction_date"]): [r["n_pages"], r["n_blocks"], r["n_failed"]]
           for r in listing.run_metrics(spark, tables).collect()}
    assert got == dict(want)


def test_fetch_queue_and_skip_list_match_brute_force(spark, sf001):
    rules = set(pd.read_parquet(os.path.join(sf001, "owner_rules.parquet"))["host"])
    skip = set(map(tuple, pd.read_parquet(os.path.join(sf001, "skip_urls.parquet"))[["host", "url"]].values))
    fetched = set(pd.read_parquet(os.path.join(sf001, "owner_pages.parquet"))["url"])
    queue, kept = Counter(), set()
    for page, blocks in _brute_blocks_per_page(sf001):
        host = host_of(page.url)
        for b in blocks:
            url = b["parcel_url"]
            if b["reason"] is not None or url is None:
                continue
            if (host, url) not in skip:
                kept.add((b["page_id"], b["block_pos"], url))
                if host in rules and url not in fetched:
                    queue[(host, url)] += 1
    got_queue = {(r["host"], r["parcel_url"]): r["n_blocks"]
                 for r in listing.owner_fetch_queue(spark, sf001).collect()}
    assert got_queue == dict(queue)
    got_kept = {tuple(r) for r in listing.skip_list_anti(spark, sf001).collect()}
    assert got_kept == kept


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_block_parcel_links_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for r in _pages(tables).itertuples():
        if "zmethod=preview" in r.url.lower():
            blocks = brute_blocks(r.page_id, r.url, r.html, {})
            want[r.page_id] = [b["parcel_url"] for b in blocks if b["parcel_url"] is not None]
    got = {r["page_id"]: (list(r["links"]), r["n_links"]) for r in listing.block_parcel_links(spark, tables).collect()}
    assert got == {k: (v, len(v)) for k, v in want.items()}
