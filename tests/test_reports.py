"""Market totals and layout drift against plain Python."""

import itertools
from collections import defaultdict

import pytest

from parcelspark.plans import listing


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_layout_drift_matches_plain_python(spark, request, which):
    tables = request.getfixturevalue(which)
    totals = defaultdict(lambda: [0, 0])
    for p in listing.preview_blocks(spark, tables, more=("fetched_at",)).select("host", "fetched_at", "blocks").collect():
        month = p.fetched_at.date().replace(day=1)
        for field, filled in [("block", [p.blocks])] + [(f, [b[f] is not None for b in p.blocks]) for f in listing.DRIFT_FIELDS]:
            total = totals[p.host.lower(), field, month]
            total[0] += len(filled)
            total[1] += sum(map(bool, filled))
    want, before = {}, {}
    for (host, field, month), (n, filled) in sorted(totals.items()):
        share = filled / n if n else None
        want[host, month, field] = (n, filled, share, before.get((host, field)))
        if share is not None:
            before[host, field] = share
    got = listing.layout_drift_report(spark, tables).collect()
    assert {(r.host, r.month, r.field): (r.n_total, r.n_filled, r.filled_share, r.previous_share) for r in got} == want
