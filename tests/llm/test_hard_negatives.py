"""Hard negatives against a comparison of all pairs, on made-up vectors with ties, copies and odd rows among them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor string, window string"


def plain_version(rows):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in usable:
        if i % 5:
            continue
        scored = sorted((-dot(v, w), j, other) for j, other, w in usable if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            for rank, (negative, k, _) in enumerate(fitting[:10], 1):
                yield i, j, rank, k, -positive, -negative


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    vector = lambda: [r.gauss(0, 0.3) for _ in range(6)]
    common = [0.5, 0.25, 0.0, 0.0, 0.125, -0.5]
    found = [(i, common if i % 3 == 0 else vector(), r.randrange(4)) for i in range(300)]
    found += [(300, None, 1), (305, vector(), None), (310, [0.1, None, 0.2, 0.0, 0.0, 0.0], 1), (315, [float("nan")] * 6, 1), (320, [float("inf")] + [0.0] * 5, 2),
              (325, [0.5, 0.5], 1), (330, [], 1), (335, vector(), 9), (None, vector(), 1), (-5, vector(), 2)]
    return found


@pytest.mark.parametrize("bits, group", [(10, 8 << 20), (3, 1000)])
def test_equals_a_comparison_of_all_pairs(spark, rows, monkeypatch, bits, group):
    monkeypatch.setattr(hn, "BLOCK_BITS", bits)
    monkeypatch.setattr(hn, "GROUP_BYTES", group)
    given = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA).repartition(3)
    found = hn.mine_hard_negatives(given, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_version(rows))


def test_empty_tables_and_large_components(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.mine_hard_negatives(none, F.col("vec_id") % 5 == 0).count() == 0
    alone = spark.createDataFrame([(5, [1.0], 1, "x", "x", "x")], SCHEMA)
    assert hn.mine_hard_negatives(alone, F.col("vec_id") % 5 == 0).count() == 0
    with pytest.raises(ValueError):
        hn.mine_hard_negatives(spark.createDataFrame([(5, [1e9], 1, "x", "x", "x")], SCHEMA), F.lit(True))


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    bits = hn.curve_positions(cells, 2)
    order = np.argsort(bits @ (1 << np.arange(bits.shape[1])[::-1]))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
