"""URL filter: rules where they apply, and trust spread over the link graph elsewhere.

Hosts with pages that a rule allows are trusted seeds, hosts with blocked pages are
distrusted ones. Trust follows links (a good host links to good ones), distrust runs
against them (a host that links to bad ones is suspect); both are personalised
PageRank. A host is linked with the hosts its pages link to, and with the domain it
is part of. Both are counted in pages. A host whose distrust outweighs its trust is blocked.

All of it is DataFrame code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import free_name, written
from parcelspark.sources.tables import read_table

# (verdict, host and path); the longest that fits a url decides.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
DAMPING = 0.85
# Rank, in pages, that may still be on its way when the ranks are taken as settled.
TOLERANCE = 1e-4
STEPS_WRITTEN = 10
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.when(F.octet_length(host) == F.char_length(host), F.lower(host)).otherwise(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(verdict, rule)``; null if none does."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        found = F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: Column, html: Column) -> DataFrame:
    """``(src, dst, n)``: links between different hosts, and from each host to its parent domain and back."""
    linked = pages.select(host.alias("src"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("dst")).withColumn("dst", F.lower("dst"))
    parent = F.regexp_extract("src", r"^[^.]+\.(.+\..+)$", 1)
    up = pages.select(host.alias("src")).distinct().withColumn("dst", parent).filter("dst != ''")
    links = linked.unionAll(up).unionAll(up.select("dst", "src")).filter("src != dst and src != ''")
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``(side, host, rank)`` along ``links`` (side, src, dst, n) from ``seeds`` (side, host, rank).

    Each side is a graph of its own. Of the seeds' rank a part stays where it is and the
    rest moves on, step by step, until less than ``tolerance`` is still moving: no rank
    can change by more than that.
    """
    out = links.groupBy("side", "src").agg(F.sum("n").alias("total"))
    moves = links.join(out, ["side", "src"]).select("side", "src", "dst", (F.col("n") / F.col("total") * damping).alias("share"), F.lit(0.0).alias("stays"))
    hosts = links.select("side", "src").unionAll(links.select("side", "dst")).unionAll(seeds.select("side", "host")).distinct()
    moves = written(moves.unionAll(hosts.select("side", "src", "src", F.lit(0.0), F.lit(1.0))), "rank-moves")
    ranks = seeds.select("side", F.col("host").alias("src"), (F.col("rank") * (1 - damping)).alias("rank"), F.col("rank").alias("moving"))
    moving = ranks.agg(F.sum("moving")).first()[0] or 0.0
    while moving > tolerance:
        # As many steps as are surely needed, but no more than a plan should hold.
        for _ in range(min(STEPS_WRITTEN, math.ceil(math.log(tolerance / moving, damping)))):
            moved = F.col("share") * F.col("moving")
            step = moves.join(ranks, ["side", "src"]).select("side", "dst", (F.col("stays") * F.col("rank") + (1 - damping) * moved).alias("rank"), moved.alias("moving"))
            ranks = step.groupBy("side", F.col("dst").alias("src")).agg(F.sum("rank").alias("rank"), F.sum("moving").alias("moving"))
        ranks = written(ranks, "moving-ranks")
        moving = ranks.agg(F.sum("moving")).first()[0] or 0.0
    return ranks.select("side", F.col("src").alias("host"), "rank")


def judge_urls(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", rules: list[tuple[str, str]] = RULES, least_trust: float = 0.0
) -> DataFrame:
    """``pages`` with ``url_verdict``: a struct of host, path, rule and verdict.

    A rule fits a host and its subdomains where the path starts with the rule's
    path. Elsewhere ``verdict`` is that of the host: block if its trust less its
    distrust is below ``least_trust`` by more than ``TOLERANCE``. Both are 0 for hosts that no seed leads to,
    and for urls without a host. Every row comes back once.
    """
    host, path = url_host(F.col(url_col).cast("string")), url_path(F.col(url_col).cast("string"))
    judged = pages.select(host.alias("host"), fitting_rule(host, path, rules)["verdict"].alias("verdict"))
    seeds = judged.filter("verdict is not null").groupBy("host", "verdict").agg(F.count(F.lit(1)).cast("double").alias("rank"))
    seeds = written(seeds, "seed-hosts")
    links = written(host_links(pages, host, F.col(html_col).cast("string")), "host-links")
    both = links.select(F.lit("allow").alias("side"), "src", "dst", "n").unionAll(links.select(F.lit("block"), "dst", "src", "n"))
    standing = F.when(F.col("side") == "allow", F.col("rank")).otherwise(-F.col("rank"))
    ranks = spread(both, seeds.withColumnRenamed("verdict", "side")).groupBy("host").agg(F.sum(standing).alias("rank"))
    ranks = written(ranks, "host-ranks")

    ranked, rank, out = free_name(pages, "ranked_host"), free_name(pages, "host_rank"), free_name(pages, "url_verdict")
    joined = pages.join(ranks.select(F.col("host").alias(ranked), F.col("rank").alias(rank)), host == F.col(ranked), "left")
    rule = fitting_rule(host, path, rules)
    by_host = F.when(F.coalesce(F.col(rank), F.lit(0.0)) < least_trust - TOLERANCE, "block").otherwise("allow")
    verdict = F.struct(host.alias("host"), path.alias("path"), rule["rule"].alias("rule"), F.coalesce(rule["verdict"], by_host).alias("verdict"))
    return joined.withColumn(out, verdict).drop(ranked, rank)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each fetched page, by the url rules or the standing of its host."""
    return judge_urls(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])).select("page_id", "url_verdict.*")
