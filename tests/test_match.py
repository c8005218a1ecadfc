"""One second-source row per record, also where very many rows share a key."""

from __future__ import annotations

import pandas as pd
from parcelspark.plans import reconcile
from tests.fixtures import write

ITEMS = "parcel_id string, county string, property_street string"
PARCELS = (
    "lookup_id bigint, parcel_id string, county string, street string, "
    "owner_name string, mailing_address string, just_value string, assessed_value string"
)
ALIAS = "county string, target string, alias string"


def parcel(lookup_id, parcel_id, county, street):
    return lookup_id, parcel_id, county, street, f"owner {lookup_id}", None, None, str(lookup_id)


def test_only_records_without_a_value_are_searched_for_when_recovering(spark, tmp_path, capsys):
    # Made-up records: the first has both amounts, the second lacks its assessed value.
    known = dict.fromkeys(reconcile.ROUTE_INPUT, "x") | {"parcel_id": "A-1", "assessed_value": "$5", "final_judgment_amount": "$9"}
    write(str(tmp_path), "auction_items", pd.DataFrame([known, known | {"parcel_id": "B-2", "assessed_value": None}]))
    lines = [parcel(1, "A-1", "x", "s"), parcel(2, "B-2", "x", "s")]
    parcels = pd.DataFrame(lines, columns=[c.split()[0] for c in PARCELS.split(", ")])
    write(str(tmp_path), "parcel_records", parcels.astype({"mailing_address": "str", "just_value": "str"}))
    write(str(tmp_path), "county_alias", pd.DataFrame([("y", "lookup", "z")], columns=["county", "target", "alias"]))
    df = reconcile.recover_missing_value(spark, str(tmp_path))
    df.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if " Filter " in line and "assessed_value" in line]
    assert len(filters) == 2
    assert [(r.matched, str(r.recovered)) for r in df.collect()] == [(True, "2.00")]


def test_reconciled_records_shuffle_their_keys_as_numbers(spark, sf001, capsys):
    reconcile.reconciled(spark, sf001).explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert sum("k_street" in line for line in shuffled) == 1


def test_texts_that_only_route_a_record_are_not_shuffled_with_it(spark, sf001, capsys):
    reconcile.reconciled(spark, sf001).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    shuffled = [step for step in steps if "hashpartitioning(r1#" in step]
    assert len(shuffled) == 1 and "current_address#" in shuffled[0]
    assert not any(c + "#" in shuffled[0] for c in ("parcel_id", "property_street", "assessed_value", "final_judgment_amount"))
