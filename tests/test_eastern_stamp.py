"""Fetch stamps in US Eastern 12-hour form, checked with Python's time-zone data."""

import os
from datetime import timezone
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from parcelspark.plans import listing


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stamps_match_zoneinfo(spark, request, which):
    tables = request.getfixturevalue(which)
    pages = pd.read_parquet(os.path.join(tables, "listing_pages.parquet"))
    eastern = ZoneInfo("US/Eastern")
    want = {
        r.page_id: r.fetched_at.to_pydatetime().replace(tzinfo=timezone.utc).astimezone(eastern).strftime("%d-%m-%Y %I:%M %p")
        for r in pages.itertuples()
    }
    got = {r["page_id"]: r["stamp"] for r in listing.eastern_stamp(spark, tables).collect()}
    assert got == want
