"""Several writers on one warehouse, and landed files that are written again."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from matchlake.plans import load
from matchlake.plans.warehouse import Warehouse
from matchlake.session import scratch_path
from matchlake.sources.landed import Landed
from tests.landing import write_landing
from tests.test_laws import HEROES, contents, m

HERO_ROWS = "hero_id INT, hero_name STRING, hero_main_role STRING"


def test_two_loads_at_once_lose_nothing(spark, tmp_path, monkeypatch):
    matches = [(1 + i % 2, m(i, 1700000000 + i, [(i, 0), (i + 1, 128)])) for i in range(1, 9)]
    landing = write_landing(spark, str(tmp_path), matches=matches, teams=[(1, {"team_id": 10, "name": "Ten"})], heroes=[(1, HEROES)])
    docs = Landed.read(spark, landing)
    feeds = [docs.__class__(docs.match_docs.where(F.col("match_id") % 4 < 2 if low else F.col("match_id") % 4 >= 2), docs.player_docs, docs.team_docs, docs.hero_docs)
             for low in (True, False)]
    # both first runs read the same version before either publishes
    both, started, work = Barrier(2), [], load.load_into

    def together(tx, *args):
        started.append(tx.base)
        if len(started) <= 2:
            both.wait(120)
        return work(tx, *args)

    monkeypatch.setattr(load, "load_into", together)
    wh = load.load_feeds(spark, scratch_path(spark, "writers"), feeds, batches_per_run=1)
    assert len(started) > 4 and wh.version == 5
    monkeypatch.undo()
    whole = load.full_load(Warehouse(spark, scratch_path(spark, "writers")), docs)
    found, wanted = contents(wh), contents(whole)
    # which match a player was discovered in depends on the load that came first
    accounts = [sorted(r.account_id for r in w.table("stg_players").collect()) for w in (wh, whole)]
    assert accounts[0] == accounts[1]
    assert {**found, "stg_players": None} == {**wanted, "stg_players": None}
