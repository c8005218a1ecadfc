"""Per-host enrichment coverage agrees with the enrichment itself, block by block."""

from pyspark.sql import functions as F

from parcelspark.plans import owners


def test_coverage_counts_match_enrichment(spark, sf001):
    cov = {r["host"]: r for r in owners.owner_enrichment_coverage(spark, sf001).collect()}
    enriched = owners.enriched_blocks(spark, sf001).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("enriched").alias("n_enriched"),
        F.count("parcel_url").alias("n_linked"),
    )
    want = {r["host"]: r for r in enriched.collect()}
    assert set(cov) == set(want)
    for host, r in want.items():
        c = cov[host]
        assert c["n_blocks"] == r["n"]
        assert c["n_enriched"] == r["n_enriched"]
        assert c["n_linked"] == r["n_linked"]
        assert c["n_skipped"] <= c["n_linked"]
        assert c["n_enriched"] <= min(c["n_linked"] - c["n_skipped"], c["n_ruled"])
        assert abs(c["share_enriched"] - r["n_enriched"] / r["n"]) < 1e-12
    assert sum(c["n_enriched"] for c in cov.values()) > 0


def test_coverage_on_odd_tables(spark, odd):
    rows = owners.owner_enrichment_coverage(spark, odd).collect()
    assert all(0.0 <= r["share_enriched"] <= 1.0 for r in rows)
