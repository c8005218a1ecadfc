"""Owner enrichment and its host policies, checked against a pandas rebuild of the
join from the extracted records, the owner records and the rule tables."""

import os

import pandas as pd
import pytest

from parcelspark.plans import listing, owners

NAMES = ["full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2", "current_address"]


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def expected(spark, tables_dir):
    recs = listing.extract_listing_records(spark, tables_dir).toPandas()
    own = owners.owner_records_of(spark, tables_dir).toPandas()
    rules = pd.read_parquet(os.path.join(tables_dir, "owner_rules.parquet")).set_index("host")
    skip = set(map(tuple, pd.read_parquet(os.path.join(tables_dir, "skip_urls.parquet"))[["host", "url"]].values))
    latest = {}
    for o in own.sort_values(["fetched_at", "page_id"]).itertuples():
        latest[o.url] = o
    out = {}
    for r in recs.itertuples():
        rule = rules.loc[r.host] if r.host in rules.index else None
        url = _none(r.parcel_url)
        o = None
        if url is not None and rule is not None and (r.host, url) not in skip:
            o = latest.get(url)
        row = {c: (_none(getattr(o, c)) if o is not None else None) for c in NAMES}

        def policy(name, record, owner):
            p = rule[name] if rule is not None else "none"
            if o is None or p not in ("fill_missing", "override"):
                return record
            if p == "fill_missing":
                return record if record is not None else owner
            return owner if owner is not None else record

        row["parcel_id"] = policy("parcel_policy", _none(r.parcel_id), _none(o.parcel_id) if o is not None else None)
        row["assessed_value"] = policy(
            "assessed_policy", _none(r.assessed_value), _none(o.assessed_value) if o is not None else None
        )
        row["enriched"] = o is not None
        row["policies"] = (rule["assessed_policy"], rule["parcel_policy"]) if rule is not None else (None, None)
        row["split_kind"] = rule["split_kind"] if rule is not None else None
        out[(r.page_id, r.block_pos)] = row
    return out


@pytest.fixture(scope="module")
def want(spark, sf001):
    return expected(spark, sf001)


def test_enrichment_matches_rebuild(spark, sf001, want):
    got = owners.enrich_items_with_owners(spark, sf001).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[(r.page_id, r.block_pos)]
        for c in [*NAMES, "parcel_id", "assessed_value", "enriched"]:
            assert _none(getattr(r, c)) == w[c], (r.page_id, r.block_pos, c)
    assert got["enriched"].sum() > 0


def test_fill_and_override_policies(spark, sf001, want):
    fill = owners.fill_when_missing(spark, sf001).toPandas()
    assert len(fill) == sum(w["policies"][0] == "fill_missing" for w in want.values())
    for r in fill.itertuples():
        assert _none(r.assessed_value) == want[(r.page_id, r.block_pos)]["assessed_value"]
    over = owners.override_when_present(spark, sf001).toPandas()
    assert len(over) == sum("override" in w["policies"] for w in want.values())
    for r in over.itertuples():
        w = want[(r.page_id, r.block_pos)]
        assert _none(r.parcel_id) == w["parcel_id"]
        assert _none(r.assessed_value) == w["assessed_value"]


def test_rule_dispatch_keeps_every_block(spark, sf001, want):
    got = listing.rule_dispatch(spark, sf001).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert _none(r.split_kind) == want[(r.page_id, r.block_pos)]["split_kind"]
