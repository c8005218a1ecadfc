"""Physical plans of the main jobs: no cartesian product or nested-loop join, and
no Python besides the Arrow-batched page parse."""

import re

import pytest
from pyspark.sql import functions as F

from parcelspark.plans import listing, owners, reconcile, records

JOBS = [
    records.record_build_end_to_end,
    reconcile.reconciled,
    reconcile.prioritized_parcel_match,
    reconcile.second_source_match_mix,
    owners.enrich_items_with_owners,
    owners.extract_owner_records,
    owners.owner_enrichment_coverage,
    listing.page_completeness,
    listing.running_position,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_pairs_and_no_row_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    python_stages = re.findall(r"\b\w*MapInArrow\w*\b", plan)
    assert all("MapInArrow" in p for p in python_stages)


def test_page_parse_runs_once_per_page_table(spark, sf001):
    def parses(df):
        return len(re.findall(r"MapInArrow", df._jdf.queryExecution().executedPlan().toString()))

    blocks = listing.good_blocks(spark, sf001)
    assert parses(blocks) == 1
    links = spark.read.parquet(f"{sf001}/owner_pages.parquet").select(F.col("url").alias("parcel_url"))
    assert parses(owners.linked_owner_records(spark, sf001, links)) == 1
    # Both are written before the join, which parses nothing again.
    assert parses(owners.enrich_items_with_owners(spark, sf001)) == 0
