"""Laws of loading: order, idempotence, atomic publish, streaming and reruns."""

import pytest
from pyspark.sql import functions as F
from matchlake.plans import load
from matchlake.plans.warehouse import Warehouse
from matchlake.schemas import CORE_TABLES
from matchlake.session import scratch_path
from matchlake.sources.documents import read_match_documents
from matchlake.sources.landed import DOCUMENT_KINDS, Landed
from matchlake.streaming.ingest import WarehouseSink, ingest_available
from tests.landing import write_landing

HEROES = [{"id": h, "localized_name": f"H{h}", "primary_attr": "int"} for h in range(1, 4)]
TABLES = CORE_TABLES + ["quarantine", "rejected_documents", "parsed_matches", "team_stat_totals"]


def m(mid, start, batch_players, radiant=10, dire=20, **extra):
    doc = {"match_id": mid, "start_time": start, "duration": 2000, "radiant_team_id": radiant, "dire_team_id": dire,
           "radiant_win": mid % 2 == 0, "radiant_score": mid % 40, "dire_score": mid % 30,
           "players": [{"account_id": a, "hero_id": 1 + a % 3, "player_slot": s, "kills": a % 9, "deaths": a % 4,
                        "assists": a % 7, "total_gold": 1000 + a, "total_xp": 900 + a, **({"personaname": f"p{a}"} if a % 2 else {})}
                       for a, s in batch_players]}
    doc.update(extra)
    return doc


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("laws"))
    matches = [
        (1, m(1, 1700000000, [(1, 0), (2, 128)])),
        (2, m(2, 1700100000, [(2, 0), (3, 128)], dire=30)),
        (2, m(3, 1700050000, [(4, 0), (1, 129)])),
        (3, m(2, 1700100000, [(2, 0)], duration=1)),
        (3, m(4, 1700200000, [(5, 0), (6, 128)], radiant=30, dire=30)),
        (4, m(5, 1700300000, [(6, 0), (7, 128)], radiant=40)),
        (4, '{"broken": '),
        (5, m(6, 1699000000, [(8, 0), (1, 128)])),
    ]
    players = [
        (3, {"profile": {"account_id": 3, "personaname": "three"}}),
        (1, {"profile": {"account_id": 7, "personaname": "seven", "loccountrycode": "pl"}}),
        (5, {"profile": {"account_id": 8, "personaname": "eight"}}),
        (2, {"profile": {"account_id": 1, "personaname": "one-late"}}),
    ]
    teams = [(1, {"team_id": 10, "name": "Ten"}), (4, {"team_id": 40, "name": "Forty"}), (5, {"team_id": 30, "name": "Thirty"})]
    return write_landing(spark, root, matches=matches, players=players, teams=teams, heroes=[(1, HEROES)])


def contents(wh):
    return {t: sorted(map(str, (tuple(r) for r in wh.table(t).collect()))) for t in TABLES}


def test_batch_by_batch_equals_one_run(spark, landing):
    docs = Landed.read(spark, landing)
    one = load.full_load(Warehouse(spark, scratch_path(spark, "law")), docs)
    each = load.full_load(Warehouse(spark, scratch_path(spark, "law")), docs, batches_per_run=1)
    assert contents(one) == contents(each)
    assert each.version > one.version


def test_rerun_changes_nothing(spark, landing):
    docs = Landed.read(spark, landing)
    wh = load.full_load(Warehouse(spark, scratch_path(spark, "law")), docs)
    before = contents(wh)
    result = load.load_documents(wh, docs.where_batch(lambda b: b > 0))
    assert result.new_matches.count() == 0 and result.new_players.count() == 0
    assert contents(wh) == before


def test_failed_load_leaves_previous_version(spark, landing, monkeypatch):
    docs = Landed.read(spark, landing)
    wh = load.full_load(Warehouse(spark, scratch_path(spark, "law")), docs.upto(2))
    before, version = contents(wh), wh.version

    def boom(tx, new):
        raise load.IntegrityError("made-up failure for the test")

    monkeypatch.setattr(load, "_check_before_publish", boom)
    with pytest.raises(load.IntegrityError):
        load.load_documents(wh, docs.between(3, 5))
    reopened = Warehouse(spark, wh.root)
    assert reopened.version == version
    assert contents(reopened) == before


def test_stream_equals_batch_and_replays_are_skipped(spark, landing, tmp_path):
    docs = Landed.read(spark, landing)
    batch = load.full_load(Warehouse(spark, scratch_path(spark, "law")), docs)
    feed = {k: str(tmp_path / k) for k in DOCUMENT_KINDS}
    wh_root, checkpoint = scratch_path(spark, "law"), str(tmp_path / "checkpoint")
    for first, last in [(1, 2), (3, 3), (4, 5)]:
        for kind in DOCUMENT_KINDS:
            getattr(docs, kind).where(F.col("batch_seq").between(first, last)).coalesce(1).write.mode("append").parquet(feed[kind])
        streamed = ingest_available(spark, feed, wh_root, checkpoint)
    got = contents(streamed)
    assert got == contents(batch)
    # A micro-batch replayed after its publish changes nothing.
    sink = WarehouseSink(wh_root, streamed.table("stream_commits").first().stream)
    replay = spark.read.parquet(feed["match_docs"]).select(
        F.lit("match_docs").alias("kind"), "batch_seq", "landed_at", F.col("match_id").alias("doc_id"), "raw_json"
    )
    sink(replay, 0)
    assert contents(Warehouse(spark, wh_root)) == got


def test_load_after_an_interrupted_publish(spark, landing):
    docs = Landed.read(spark, landing)
    wh = load.full_load(Warehouse(spark, scratch_path(spark, "law")), docs.upto(2))
    # a writer that died while publishing leaves a version folder without a readable file
    spark.range(0).write.json(f"{wh.root}/_manifest/v{wh.version + 1:010d}")
    assert Warehouse(spark, wh.root).version == wh.version
    load.full_load(wh, docs.where_batch(lambda b: b > 2))
    whole = load.full_load(Warehouse(spark, scratch_path(spark, "law")), docs)
    assert contents(Warehouse(spark, wh.root)) == contents(whole)


def test_only_whole_json_objects_count(spark):
    # deliberately broken documents, and one whose roster has an unexpected shape
    texts = ('{"match_id":1} trailing', '{"match_id":1},{}', "{'match_id': 1}", """{"match_id":1,"a":'x'}""", '{"match_id":1}', '{"match_id":[1]}')
    rows = spark.createDataFrame([(1, t) for t in texts], "batch_seq long, raw_json string")
    assert [r.is_json for r in read_match_documents(rows).collect()] == [False, False, False, False, True, True]
