"""Name splits, owner labels and page elements on small tables. All names and pages are made up for the tests."""

import pandas as pd
import pytest

from parcelspark.plans import items, listing, owners
from tests.fixtures import owner_page, write

NAMES = ["full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2"]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("names"))
    rows = [
        ("two", " DOE , ALEX ", "f", "l", "a", "b"),
        ("three", "DOE ALEX, ROE SAM , POE KIM", "f", "l", "a", "b"),
        ("four", "DOE,ROE,POE,COE", None, None, None, None),
        ("one", " DOE", "f", None, "a", None),
        ("blank", " ", "f", "l", "a", "b"),
        ("null", None, "f", "l", "a", "b"),
        ("spaces", "DOE,  ALEX\tSAM", None, None, None, None),
    ]
    write(d, "auction_items", pd.DataFrame(rows, columns=["auction_link", *NAMES]))
    body = "<div>Name(s):<br>DOE ALEX<br>name(s): Property Owners</div>"
    write(d, "owner_pages", pd.DataFrame([owner_page(1, "alpha", body)]))
    page = "<html><body><p id='x'>One <b>two</b></p><script>var a = '</td>';</script><i>three</i></body></html>"
    write(d, "listing_pages", pd.DataFrame({"page_id": [7, 8], "url": ["https://a.example/", None], "html": [page, None]}))
    return d


def test_final_name_split(spark, tables):
    got = {r[0]: tuple(r)[1:] for r in items.final_name_split(spark, tables).collect()}
    assert got == {
        "two": (" DOE , ALEX ", "DOE", "ALEX", "a", "b"),
        "three": ("DOE ALEX", "f", "l", "ROE SAM", "POE KIM"),
        "four": ("DOE", None, None, "ROE", "POE"),
        "one": (" DOE", "f", None, "a", None),
        "blank": (" ", "f", "l", "a", "b"),
        "null": (None, "f", "l", "a", "b"),
        "spaces": ("DOE,  ALEX\tSAM", "DOE", "ALEX\tSAM", None, None),
    }


def test_name_by_space(spark, tables):
    got = {r[0]: tuple(r)[1:] for r in items.name_by_space(spark, tables).collect()}
    assert got == {
        " DOE , ALEX ": ("DOE", ", ALEX"),
        "DOE ALEX, ROE SAM , POE KIM": ("DOE", "ALEX, ROE SAM , POE KIM"),
        "DOE,ROE,POE,COE": ("DOEROEPOECOE", ""),
        " DOE": ("DOE", ""),
        "DOE,  ALEX\tSAM": ("DOE", "ALEX SAM"),
    }


def test_owner_labels_are_removed_in_their_own_case_only(spark, tables):
    [row] = owners.strip_owner_labels(spark, tables).collect()
    assert "Name(s):" not in row.cleaned and "Property Owners" not in row.cleaned and "\n" not in row.cleaned
    assert row.cleaned.split()[:3] == ["DOE", "ALEX", "name(s):"]


def test_page_elements(spark, tables):
    nodes = listing.shred_page_nodes(spark, tables).filter("page_id in (7, 8)").collect()
    page = sorted((n for n in nodes if n.page_id == 7), key=lambda n: n.pos)
    assert [n.tag for n in page if n.tag != "script"] == ["html", "body", "p", "b", "i"]
    by_tag = {n.tag: n for n in page}
    assert by_tag["b"].parent == by_tag["p"].pos and by_tag["i"].parent == by_tag["body"].pos
    assert by_tag["p"].text.split() == ["One", "two"] and "var a" not in by_tag["body"].text
    assert len([n for n in nodes if n.page_id == 8]) >= 1
