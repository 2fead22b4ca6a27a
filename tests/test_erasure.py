"""Clearing accounts from many documents at once."""

import tracemalloc

import pyarrow as pa

from matchlake.operators import erasure


def test_few_documents_are_held_while_they_are_cleared(monkeypatch):
    monkeypatch.setattr(erasure.F, "arrow_udf", lambda function, kind: function)
    texts = pa.array([f'{{"match_id":{i},"players":[],"note":"{"x" * 10_000}"}}' for i in range(1000)] + [None, "no document"])
    tracemalloc.start()
    cleared = erasure.without_accounts(texts, [1])
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cleared.to_pylist() == texts.to_pylist()[:1000] + [None, None]
    assert most < 5_000_000
    assert erasure.without_accounts(texts[:0], [1]).to_pylist() == []
