"""Two-stage top-k per group against sorting every group in Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchlake.plans.trends import top_per_group


def _built_rows():
    # One hot group with many accounts and many tied counts, plus small groups.
    rows = [(1, a, (a * 7919) % 13) for a in range(3000)]
    rows += [(2, 5, 1), (2, 6, 1), (2, 4, 1)]
    rows += [(3, 9, 4)]
    return rows


@pytest.mark.parametrize("k,buckets", [(1, 8), (5, 64), (7, 3)])
def test_top_per_group_equals_sorting(spark, k, buckets):
    rows = _built_rows()
    df = spark.createDataFrame(rows, "g INT, account_id BIGINT, n BIGINT")
    got = top_per_group(df, ["g"], [F.col("n").desc(), F.col("account_id").asc()], k, "account_id", buckets)
    got_by_group = defaultdict(set)
    for r in got.collect():
        got_by_group[r.g].add((r.account_id, r.n))
    by_group = defaultdict(list)
    for g, a, n in rows:
        by_group[g].append((-n, a))
    want = {g: {(a, -m) for m, a in sorted(v)[:k]} for g, v in by_group.items()}
    assert dict(got_by_group) == want
