"""Compaction folds a table's segments into one without changing any version's rows."""

import os
from collections import Counter

from matchlake.plans.load import full_load, load_documents
from matchlake.plans.warehouse import Warehouse
from matchlake.session import scratch_path


def _freeze(v):
    if isinstance(v, (list, tuple)):
        return tuple(_freeze(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    return v


def _rows(df):
    return Counter(_freeze(tuple(r)) for r in df.collect())


def test_documents_are_sorted_only_when_compacted(spark):
    wh = Warehouse(spark, scratch_path(spark, "compact")).create_tables()
    for ids in ([3, 1, 5], [4, 2]):
        tx = wh.begin()
        tx.append("stg_matches", spark.createDataFrame([(i, "{}", 1) for i in ids], "match_id long, raw_json string, _ingest_seq long").coalesce(1))
        tx.commit()
        assert [r.match_id for r in wh.read_paths("stg_matches", wh.manifest["stg_matches"][-1:]).collect()] == ids
    wh.compact(["stg_matches"])
    assert [r.match_id for r in wh.table("stg_matches").coalesce(1).collect()] == [1, 2, 3, 4, 5]
