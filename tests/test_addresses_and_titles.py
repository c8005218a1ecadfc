"""Address splits and page titles, checked against plain-Python readings."""

import os

import pandas as pd
import pytest

from parcelspark.operators.shred import shred_html
from parcelspark.plans import listing


def state_zip(line):
    city = line.split(",", 1)[0].strip()
    state = line.rsplit(",", 1)[-1].split("-", 1)[0].strip()
    zip_ = (line.rsplit("-", 1)[-1] if "-" in line else line.rsplit(",", 1)[-1]).strip()
    return city, state, zip_


def two_part(p1, p2):
    city, state, zip_ = state_zip(p2)
    if state and all("0" <= ch <= "9" for ch in state):
        state = "FL"
    return ((p1 + " " + p2).strip(), p1.strip(), city, state, zip_)


def one_part(p1):
    if "," in p1 and "-" in p1:
        city, state, zip_ = state_zip(p1)
        return (p1.strip(), "", city, state, zip_)
    return (p1.strip(), "", "", "", "")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_address_parts_match_python(spark, request, which):
    tables = request.getfixturevalue(which)
    blocks = listing.good_blocks(spark, tables).select("page_id", "block_pos", "property_street", "city_line")
    rows = blocks.collect()
    want_two = {(r.page_id, r.block_pos): two_part(r.property_street, r.city_line)
                for r in rows if r.property_street is not None and r.city_line is not None}
    want_one = {(r.page_id, r.block_pos): one_part(r.property_street)
                for r in rows if r.property_street is not None and r.city_line is None}
    cols = ["address", "street", "city", "state", "zip"]
    got_two = {(r.page_id, r.block_pos): tuple(r[c] for c in cols)
               for r in listing.address_two_part(spark, tables).collect()}
    got_one = {(r.page_id, r.block_pos): tuple(r[c] for c in cols)
               for r in listing.address_one_part(spark, tables).collect()}
    assert got_two == want_two
    assert got_one == want_one
    assert want_two


def test_titles_match_python(spark, sf001):
    want = {}
    for table in ("listing_pages", "owner_pages"):
        for r in pd.read_parquet(os.path.join(sf001, f"{table}.parquet")).itertuples():
            nodes, _ = shred_html(r.html)
            title = next((n for n in nodes if n["tag"] == "title"), None)
            want[r.page_id] = " ".join(title["text"].split()) if title is not None else ""
    got = {r["page_id"]: r["title"] for r in listing.page_title_first(spark, sf001).collect()}
    assert got == want
