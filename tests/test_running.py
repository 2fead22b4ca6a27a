"""Balanced running sums against a brute-force computation on built rows."""

from collections import defaultdict

import pytest

from matchlake.operators.running import sums_before

SCHEMA = "k BIGINT, t BIGINT, a INT, b INT"


def _built_rows():
    rows = []
    # One hot key holding most rows, with repeated order values that must not see each other.
    for i in range(400):
        rows.append((1, i // 4, i % 3, 1))
    rows += [(2, 10, 5, 0), (2, 10, 1, 1), (2, 3, 2, 2), (3, 7, 0, 0)]
    # NULL keys, orders and values.
    rows += [(None, 1, 1, 1), (4, None, 1, 1), (4, 2, None, 1), (4, 5, 3, None)]
    return rows


def _expected(rows):
    by_key = defaultdict(list)
    for k, t, a, b in rows:
        if k is not None and t is not None:
            by_key[k].append((t, a, b))
    out = {}
    for k, pts in by_key.items():
        for t in {p[0] for p in pts}:
            earlier = [p for p in pts if p[0] < t]
            out[(k, t)] = (sum(p[1] or 0 for p in earlier), sum(p[2] or 0 for p in earlier))
    return out


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_sums_before_equal_brute_force(spark, partitions):
    rows = _built_rows()
    # Keep every sort partition, so the hot key really spans several of them.
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sums_before(spark.createDataFrame(rows, SCHEMA), "k", "t", ["a", "b"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {(r.k, r.t): (r.a_before, r.b_before) for r in got} == _expected(rows)
    assert len(got) == len(_expected(rows))
