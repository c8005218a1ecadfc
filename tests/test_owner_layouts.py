"""Owner-page layouts on invented pages (names and addresses are made up)."""

import pandas as pd
import pytest

from parcelspark.plans import owners
from tests.fixtures import RULE_COLUMNS, owner_page, rule, write

RULES = [
    rule("alpha", "one_per_node", strip=","),
    rule("beta", "symbol_split", split=";", order="first_last"),
    rule("gamma", "symbol_split", split="&"),
    rule("delta", "regex_split", split=r"(?i)&|AND|\n", order="last_first"),
    rule("eps", "tail_address", split="&", strip="%"),
    rule("zeta", "plus_continuation", split="+", strip="+"),
    rule("eta", "newline_list", split=r"\n", strip="Property Owners", order="last_first"),
    rule("theta", "line_count", split=r"\n"),
    rule("iota", "section_rows", assessed="override"),
    rule("kappa", "symbol_split", split="&", sep=""),
]

PAGES = [
    owner_page(1, "alpha", "<h4>Owners</h4><table><tbody><tr><td> DOE, ALEX </td></tr><tr><td> ROE SAM </td></tr>"
                           "<tr><td> </td></tr><tr><td>POE KIM</td></tr></tbody></table>"
                           "<h4>Mailing Address</h4><div>1 OAK RD<br>SAMPLETON FL 30001</div>"),
    owner_page(2, "beta", "<table><tr><td>Owner Name:</td><td>DOE,ALEX; ROE,SAM</td></tr>"
                          "<tr><td>Mailing Address:</td><td>1 OAK RD<br>SAMPLETON FL</td></tr></table>"),
    owner_page(3, "gamma", "<table><tr><td>Owner Name:</td><td>DOE ALEX &amp; ROE SAM</td></tr>"
                           "<tr><td>Mailing Address:</td><td>1 OAK RD<br>SAMPLETON FL</td></tr></table>"),
    owner_page(4, "delta", "<table><tr><td>Owner</td><td>DOE, ALEX &amp; ROE, SAM</td></tr>"
                           "<tr><td>Mailing Address</td><td>1 OAK RD<br>SAMPLETON FL</td></tr></table>"),
    owner_page(5, "delta", "<table><tr><td>Owner</td><td>ANDERBY ALEX</td></tr></table>"),
    owner_page(6, "eps", "<div class=\"owner\">DOE ALEX &amp; ROE SAM<br>% POE KIM<br>1 OAK RD<br>SAMPLETON FL</div>"),
    owner_page(7, "zeta", "<div class=\"owner\">DOE ALEX +<br>ROE SAM<br>1 OAK RD<br>SAMPLETON FL</div>"),
    owner_page(8, "eta", "<div>Property Owners<br>DOE, ALEX<br>ROE SAM</div>"
                         "<div>Mailing Address On File:<br>1 OAK RD<br>SAMPLETON FL</div>"),
    owner_page(9, "theta", "<div class=\"owner\">DOE ALEX<br>ROE SAM<br>1 OAK RD<br>SAMPLETON FL</div>"),
    owner_page(10, "theta", "<div class=\"owner\">DOE ALEX<br>1 OAK RD<br>SAMPLETON FL</div>"),
    owner_page(11, "iota", "<h2>Owner Information</h2><table><tr><td>OLD OWNER</td><td></td><td>9 ELM</td></tr>"
                           "<tr><td>DOE ALEX</td><td></td><td>1 OAK RD\nSAMPLETON FL</td></tr><tr><td>x</td></tr></table>"
                           "<h2>Assessed &amp; Taxable Values</h2><table><tr><td>2029</td><td></td><td>$900.00</td></tr>"
                           "<tr><td>2030</td><td></td><td>$1,000.00</td></tr></table>"),
    owner_page(12, "nolayout", "<table><tr><td>Name</td><td>DOE&nbsp;ALEX</td></tr>"
                               "<tr><td>Mailing&nbsp;Address</td><td>1 OAK RD\nSAMPLETON FL</td></tr></table>"),
    owner_page(13, "kappa", "<table><tr><td>Owner Name:</td><td>DOE ALEX</td></tr>"
                            "<tr><td>Mailing Address:</td><td>1 OAK RD<br>SAMPLETON FL</td></tr></table>"),
    # A broken page: the owner block's tag is garbled, so no owner block is found.
    owner_page(14, "eps", "<div&nbsp;class=\"owner\">DOE ALEX<br>1 OAK RD<br>SAMPLETON FL</div>"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("owner_tables"))
    write(d, "owner_rules", pd.DataFrame(RULES, columns=RULE_COLUMNS))
    write(d, "owner_pages", pd.DataFrame(PAGES))
    return d


@pytest.fixture(scope="module")
def records(spark, tables):
    rows = owners.extract_owner_records(spark, tables).collect()
    return {r.page_id: r.asDict() for r in rows}


def fields(rec, *names):
    return tuple(rec[n] for n in names)


NAMES = ("full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2", "current_address")


def test_one_per_node(records):
    assert fields(records[1], *NAMES) == ("DOE ALEX", "DOE", "ALEX", "ROE SAM", "POE KIM", "1 OAK RD SAMPLETON FL 30001")


def test_symbol_split_orders(records):
    assert fields(records[2], *NAMES) == ("DOE,ALEX", "DOE", "ALEX", "ROE,SAM", None, "1 OAK RD SAMPLETON FL")
    assert fields(records[3], *NAMES) == ("DOE ALEX", "DOE", "ALEX", "ROE SAM", None, "1 OAK RD SAMPLETON FL")
    assert records[13]["current_address"] == "1 OAK RDSAMPLETON FL"


def test_regex_split_cuts_and_inside_words(records):
    assert fields(records[4], *NAMES) == ("DOE, ALEX", "ALEX", "DOE", "ROE, SAM", None, "1 OAK RD SAMPLETON FL")
    assert records[5]["full_name"] == "ERBY ALEX"
    assert (records[5]["first_name"], records[5]["last_name"]) == ("", "")


def test_tail_address_and_care_of(records):
    assert fields(records[6], *NAMES) == ("DOE ALEX", "DOE", "ALEX", "ROE SAM", "POE KIM", "1 OAK RD SAMPLETON FL")
    assert records[14]["full_name"] is None and records[14]["current_address"] is None


def test_plus_continuation(records):
    assert fields(records[7], *NAMES) == ("DOE ALEX", "DOE", "ALEX", "ROE SAM", None, "1 OAK RD SAMPLETON FL")


def test_newline_list(records):
    assert fields(records[8], *NAMES) == ("DOE, ALEX", " ALEX", "DOE", "ROE SAM", None, "1 OAK RD SAMPLETON FL")


def test_line_count(records):
    assert fields(records[9], *NAMES[:4], "current_address") == ("DOE ALEX", "DOE", "ALEX", "ROE SAM",
                                                                 "1 OAK RD SAMPLETON FL")
    assert fields(records[10], *NAMES[:4], "current_address") == ("DOE ALEX", "DOE", "ALEX", None,
                                                                  "1 OAK RD SAMPLETON FL")


def test_section_rows_last_row_wins(spark, tables):
    row = owners.owner_section_rows(spark, tables).collect()[0]
    assert (row.full_name, row.current_address, float(row.assessed_value)) == ("DOE ALEX", "1 OAK RD SAMPLETON FL",
                                                                              1000.0)


def test_plain_fields_for_counties_without_rule(spark, tables):
    row = owners.owner_plain_fields(spark, tables).collect()[0]
    assert (row.page_id, row.full_name, row.current_address, row.parcel_id, float(row.assessed_value)) == (
        12, "DOE ALEX", "1 OAK RD SAMPLETON FL", "P-12", 1500.0)


def test_page_values(spark, tables):
    rows = {r.page_id: r for r in owners.owner_page_values(spark, tables).collect()}
    assert len(rows) == len(PAGES)
    assert float(rows[3].just_value) == 2000.0 and rows[3].parcel_id == "P-3"
