"""Documents are attached to named matches alike however the rows arrive, also after a stop and a replay."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from matchlake.sources.landed import read_landed
from matchlake.streaming import attach
from tests.landing import write_landing


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    matches = [(1, {"match_id": 1}), (1, {"match_id": 1}), (5, {"match_id": 1, "again": True}), (6, {"match_id": 2}), (20, {"match_id": 3}),
               (2, '{"match_id": 4'), (30, {"match_id": 9})]  # one document is deliberately broken
    history = [(1, 10, 3, [{"match_id": 1}, {"match_id": 2}, {"match_id": 3}, {"match_id": None}]), (2, 10, 4, []), (3, 20, 5, [{"match_id": 4}, {"match_id": 1}]),
               (4, 20, 28, [{"match_id": 5}])]
    return write_landing(spark, str(tmp_path_factory.mktemp("attach")), matches=matches, history=history)


EXPECTED = {1: ("attached", '{"match_id":1}'), 2: ("attached", '{"match_id":2}'), 3: ("late", None), 4: ("missing", None), 5: ("waiting", None)}


def states(found):
    return {r.match_id: (r.status, r.raw_json) for r in found.collect()}


def test_stream_equals_batch(spark, landing, tmp_path):
    docs = {name: read_landed(spark, landing, name) for name in ("history_docs", "match_docs")}
    assert states(attach.attached_details(attach.sightings(**docs))) == EXPECTED
    # lists and documents arrive in opposite orders, one row at a time
    for name, order in (("history_docs", F.col("fetch_id")), ("match_docs", F.desc("landed_at"))):
        for row in docs[name].orderBy(order).collect():
            spark.createDataFrame([row], docs[name].schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    places = [str(tmp_path / p) for p in ("history_docs", "match_docs", "sightings")]
    for checkpoint in ("first", "first", "replayed"):
        query = attach.stream_details(spark, *places, str(tmp_path / checkpoint), max_files_per_trigger=3)
        query.awaitTermination()
        assert states(attach.attached_details(attach.read_sightings(spark, places[2]))) == EXPECTED


def test_a_longer_wait_attaches_late_documents(spark, landing):
    seen = attach.sightings(read_landed(spark, landing, "history_docs"), read_landed(spark, landing, "match_docs"))
    assert states(attach.attached_details(seen, timedelta(days=40)))[3] == ("attached", '{"match_id":3}')
