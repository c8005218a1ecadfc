"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.sources.sinks import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Each round gives a node the smallest name among its neighbours and itself, then
    the name that this one has by now, so names cross a chain in doubling steps.
    Every round is written, and minima are combined before each shuffle, so a node
    with very many links is no special case. Rows with a null end are ignored.
    """
    links = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    both = links.select(F.col(a).alias("node"), F.col(b).alias("near")).unionAll(links.select(F.col(b), F.col(a)))
    both = stored(both, "links")
    names = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "component-names")
    while True:
        near = names.select(F.col("node").alias("near"), "component")
        heard = both.join(near, "near").select("node", "component").unionAll(names).groupBy("node").agg(F.min("component").alias("heard"))
        step = heard.join(names.select(F.col("node").alias("heard"), "component"), "heard").select("node", "component")
        after = stored(step, "component-names")
        changed = after.join(names, ["node", "component"], "left_anti").limit(1).count()
        names = after
        if not changed:
            return names
