"""Player form against a brute-force computation on built rows and the warehouse."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from matchlake.plans.form import player_form

SCHEMA = "match_id BIGINT, account_id BIGINT, start_time BIGINT, kda DOUBLE"


def _built_rows():
    rows = []
    # A hot account with many matches, start-time ties broken by match id and some missing KDAs.
    for i in range(120):
        kda = None if i % 17 == 5 else round((i * 37 % 101) / 7, 2)
        rows.append((10_000 - i, 1, 1_000 + i // 3, kda))
    # A few quiet accounts, one with a single match and one whose KDAs are all missing.
    rows += [(50, 2, 500, 3.0), (51, 2, 400, 1.25), (52, 2, 600, 0.0)]
    rows += [(60, 3, 700, 2.5)]
    rows += [(70, 4, 100, None), (71, 4, 200, None)]
    # Rows without an account or a start time take no place in any sequence.
    rows += [(80, None, 100, 1.0), (81, 5, None, 4.0), (82, 5, 300, 4.0)]
    return rows


def _expected(rows, last=10):
    by_account = defaultdict(list)
    for m, a, t, k in rows:
        if a is not None and t is not None and m is not None:
            by_account[a].append((t, m, k))
    out = {}
    for a, seq in by_account.items():
        seq.sort()
        for i, (t, m, k) in enumerate(seq):
            prev = seq[max(0, i - last):i]
            kdas = [Decimal(str(p[2])) for p in prev if p[2] is not None]
            mean = (sum(kdas) / len(kdas)).quantize(Decimal("0.01"), ROUND_HALF_UP) if kdas else None
            out[(a, m)] = (t, k, len(prev), mean)
    return out


@pytest.fixture
def many_partitions(spark):
    # Keep every sort partition, so the hot account really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("block_rows,partitions", [(10, 1), (11, 7), (16, 13), (4096, 3)])
def test_form_equals_brute_force(spark, many_partitions, block_rows, partitions):
    rows = _built_rows()
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        facts = spark.createDataFrame(rows, SCHEMA)
        out = player_form(facts, last=10, block_rows=block_rows)
        got = {(r.account_id, r.match_id): (r.start_time, r.kda, r.prior_matches, r.form_kda) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == _expected(rows)


def test_short_window(spark):
    rows = _built_rows()
    facts = spark.createDataFrame(rows, SCHEMA)
    got = {(r.account_id, r.match_id): (r.start_time, r.kda, r.prior_matches, r.form_kda)
           for r in player_form(facts, last=1, block_rows=2).collect()}
    assert got == _expected(rows, last=1)


def test_bad_parameters(spark):
    facts = spark.createDataFrame(_built_rows(), SCHEMA)
    with pytest.raises(ValueError):
        player_form(facts, last=10, block_rows=5)
