"""Small invented tables written as Parquet for tests. All names, streets and ids
here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

RULE_COLUMNS = [
    "host", "split_kind", "split_pattern", "strip_pattern", "name_order", "address_sep",
    "assessed_policy", "parcel_policy", "owner_url_label",
]


def rule(county, kind, split="", strip="", order="first_rest", sep=" ", assessed="none", parcel="none",
         label="Parcel ID:"):
    return [f"{county}.forecloseauction.example", kind, split, strip, order, sep, assessed, parcel, label]


def write(tables_dir: str, name: str, df: pd.DataFrame) -> None:
    os.makedirs(tables_dir, exist_ok=True)
    df.to_parquet(os.path.join(tables_dir, f"{name}.parquet"), index=False, coerce_timestamps="us")


def owner_page(page_id: int, county: str, body: str, fetched: dt.datetime | None = None) -> dict:
    return {
        "page_id": page_id,
        "url": f"https://pa.{county}.example/parcel/detail?id={page_id}",
        "fetched_at": fetched or dt.datetime(2030, 1, 1),
        "html": f"<html><head><title>Parcel {page_id}</title></head><body>{body}"
                "<table><tr><td>Just Value:</td><td>$2,000</td></tr>"
                "<tr><td>Assessed Value:</td><td>$1,500.00</td></tr>"
                f"<tr><td>Parcel ID:</td><td>P-{page_id}</td></tr></table></body></html>",
    }
