"""CSV files of differing layouts, and seed lists from CSV. All values are made up for the tests."""

import pytest

from parcelspark.plans import items, seeds
from parcelspark.schema import ITEM_COLUMNS
from parcelspark.sources.headed_csv import read_by_header


def put(folder, name, *lines, mark=""):
    (folder / name).write_text(mark + "\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_layouts_are_read_by_name(spark, tmp_path):
    put(tmp_path, "a.csv", "x,y", '" 0012E3 ","a, ""b"""', mark="﻿")
    put(tmp_path, "b.csv", "Y,y,extra,x", "no,two,e,", "no,three,e,7")
    put(tmp_path, "c.csv", "y,x", '"line1\r\nline2",nan')
    rows = {tuple(r) for r in read_by_header(spark, str(tmp_path), ("x", "y")).collect()}
    assert rows == {(" 0012E3 ", 'a, "b"'), (None, "two"), ("7", "three"), ("nan", "line1\r\nline2")}


@pytest.mark.parametrize("header,problem", [("x,z", "lacks columns: y"), ("x,y,x", "repeats columns: x"), ("X,y", "lacks columns: x")])
def test_a_wrong_header_is_named(spark, tmp_path, header, problem):
    put(tmp_path, "good.csv", "x,y", "1,2")
    put(tmp_path, "wrong.csv", header, "1,2,3")
    with pytest.raises(ValueError, match=f"wrong.csv {problem}"):
        read_by_header(spark, str(tmp_path), ("x", "y"))


def test_handoff_blanks_become_null(spark, tmp_path):
    values = {c: f" {i} " for i, c in enumerate(ITEM_COLUMNS)} | {"parcel_id": " NaN ", "county": "  ", "case_number": "00007"}
    for name, columns in (("a.csv", list(ITEM_COLUMNS)), ("b.csv", list(reversed(ITEM_COLUMNS)))):
        put(tmp_path, name, ",".join(columns), ",".join(values[c] for c in columns))
    rows = items.import_handoff_csv(spark, str(tmp_path)).collect()
    want = {**values, "parcel_id": None, "county": None}
    assert [r.asDict() for r in rows] == [want, want]


def test_last_seed_line_wins_over_all_files(spark, tmp_path):
    put(tmp_path, "1.csv", "mapwise,URL,note", "true,https://A.example/,x", "TRUE,https://b.example?q=1,x", ",\t,x")
    put(tmp_path, "2.csv", "URL,mapwise", "\thttps://A.example/ ,False", "https://c.example,", "https://A.example/,maybe")
    rows = {r.url: (r.calendar_url, r.host, r.county, r.mapwise) for r in seeds.import_seed_csv(spark, str(tmp_path)).collect()}
    query = "?zaction=USER&zmethod=CALENDAR"
    assert rows == {
        "https://A.example/": (f"https://A.example{query}", "A.example", "A", None),
        "https://b.example?q=1": (f"https://b.example{query}", "b.example", "b", True),
        "https://c.example": (f"https://c.example{query}", "c.example", "c", None),
    }
    put(tmp_path, "3.csv", "url,mapwise", "https://d.example,true")
    with pytest.raises(ValueError, match="URL"):
        seeds.import_seed_csv(spark, str(tmp_path))
