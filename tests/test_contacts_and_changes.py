"""Merged owner contacts and the log of reconciled values. All names and ids are made up for the tests."""

import datetime as dt

import pandas as pd

from parcelspark.plans import contacts, reconcile
from tests.fixtures import write

PERSON = ["full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2", "current_address"]


def test_an_owner_of_a_third_of_all_cases_is_one_contact(spark, tmp_path):
    rows = []
    for i in range(3000):
        bank = i % 3 == 0
        name = [" First  bank", "FIRST BANK "][i % 2] if bank else f"DOE {i}"
        rows.append(("link", f"C-{i:04}", ["alpha", "beta"][i % 2], "01/02/2030" if i else "soon", name, None, None, name, None, "1 Oak rd"))
    rows += rows[:50]
    rows.append(("link", "C-9999", "alpha", "01/01/2030", "ROE SAM, POE KIM, COE ANN", None, None, None, None, "2 ELM"))
    rows.append(("link", "C-9999", "alpha", "01/01/2030", "nan", None, None, "ROE SAM", None, " nan "))
    write(str(tmp_path), "auction_items", pd.DataFrame(rows, columns=["auction_link", "case_number", "county", "auction_date", *PERSON], dtype="string"))
    got = {r.owner_name: r for r in contacts.owner_contact_list(spark, str(tmp_path)).collect()}
    bank = got["FIRST BANK"]
    assert (bank.address, bank.n_auctions, bank.counties) == ("1 OAK RD", 1000, ["alpha", "beta"])
    assert bank.case_numbers == [f"C-{i:04}" for i in range(0, 3000, 3)]
    assert (bank.first_date, bank.last_date) == (dt.date(2030, 1, 2), dt.date(2030, 1, 2))
    assert len(got) == 2001 + 3 and got["COE ANN"].case_numbers == ["C-9999"]


def test_repeated_records_log_their_own_changes(spark, tmp_path):
    folder = str(tmp_path)
    columns = ["auction_link", "case_number", "county", "assessed_value", "final_judgment_amount", "parcel_id", "property_street", *PERSON]
    known = ["DOE ALEX", "DOE", "ALEX", None, None, "1 OAK RD"]
    rows = [
        ["l", "less", "alpha", "$1,000", "2000", "P-1", None, None, None, None, None, None, "nan"],
        ["l", "less", "alpha", "$1,000", "2000", "P-1", None, None, None, None, None, None, "nan"],
        ["l", "equal", "alpha", "1,000", "$1000.00", "P-1", None, *known],
        ["l", "same value", "alpha", "$1,500.00", "2000", "P-2", None, *known],
        ["l", "split", "alpha", "5", "4", "none", None, " DOE , ALEX ", "DOE", None, None, None, "1 OAK RD"],
    ]
    write(folder, "auction_items", pd.DataFrame(rows, columns=columns, dtype="string"))
    write(folder, "parcel_records", pd.DataFrame(
        [(1, "P-1", "Alpha", None, "ROE SAM & POE KIM", "2 ELM<br>SAMPLETON", "$3,000", "1"), (2, "P-2", "Alpha", None, None, None, "1500", "1")],
        columns=["lookup_id", "parcel_id", "county", "street", "owner_name", "mailing_address", "just_value", "assessed_value"],
    ).astype({"street": "string"}))
    write(folder, "county_alias", pd.DataFrame([("x", "y", "lookup")], columns=["county", "alias", "target"]))
    log = reconcile.reconcile_change_log(spark, folder).collect()
    changes = sorted((r.case_number, r.field, r.before, r.after) for r in log if r.case_number == "less")
    once = [("assessed_value", "1000.00", "3000.00"), ("full_name", None, "ROE SAM"), ("alternate_defendant_1", None, "POE KIM"),
            ("current_address", None, "2 ELM SAMPLETON")]
    assert changes == sorted(("less", *c) for c in once * 2)
    assert {(r.case_number, r.field, r.before, r.after) for r in log if r.case_number != "less"} == {("split", "last_name", None, "ALEX")}
    assert {r.matched_lookup_id for r in log if r.case_number == "less"} == {1}
