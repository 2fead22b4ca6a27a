"""A retracted delivery leaves the warehouse as if it had never landed."""

import pytest

from matchlake.plans import load, retraction
from matchlake.plans.warehouse import Warehouse
from matchlake.session import scratch_path
from matchlake.sources.landed import Landed
from tests.landing import write_landing
from tests.test_laws import HEROES, contents, m


def built(spark, docs):
    return load.full_load(Warehouse(spark, scratch_path(spark, "retracted")), docs)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    players = [(1, 0), (2, 128)]
    matches = [
        (1, m(1, 1700000100, players)), (2, m(1, 1700000100, players, duration=9)),  # stays as it is
        (2, m(2, 1700000200, [(3, 0), (4, 128)], dire=77)), (4, m(2, 1700000200, [(5, 0)], dire=20)),  # replaced
        (2, m(3, 1700000300, [(6, 0), (1, 128)], radiant=88)),  # goes with its team
        (3, m(4, 1700000400, [(7, 0), (7, 128)])), (5, m(4, 1700000400, [(7, 0)])),  # leaves quarantine
        (1, m(5, 1700000500, [(8, 0), (8, 128)])), (3, '{"broken": '), (1, '{"broken": '),
        (5, m(6, 1700000600, [(3, 0), (5, 128)], players=[{"account_id": 3, "hero_id": 9, "player_slot": 0}])), (5, m(7, 1700000700, [(3, 0)])),
        (2, m(2, 1700000200, [(3, 0), (4, 128)], dire=77)),  # an exact repeat
    ]
    profiles = [(b, {"profile": {"account_id": a, "personaname": f"{a} of {b}"}}) for a, b in [(1, 1), (2, 3), (3, 2), (3, 6), (5, 3), (9, 3), (9, 4), (10, 2)]]
    teams = [(b, {"team_id": t, "name": f"{t} of {b}"}) for t, b in [(10, 2), (10, 4), (20, 3), (77, 1), (20, 3)]]
    heroes = [(2, HEROES), (4, HEROES[:2] + [{"id": 9, "localized_name": "H9", "primary_attr": "str"}])]
    return write_landing(spark, str(tmp_path_factory.mktemp("faulty")), matches=matches, players=profiles, teams=teams, heroes=heroes)


@pytest.mark.parametrize("first, last", [(2, 3), (3, 3), (1, 9)])
def test_as_if_never_landed(spark, landing, first, last):
    docs = Landed.read(spark, landing)
    kept = docs.where_batch(lambda b: ~b.between(first, last))
    wh, expected = built(spark, docs), built(spark, kept)

    def staged(wh):
        return {(e, str(r[k]) if k else None): r._ingest_seq for e, name, k in retraction.STAGED for r in wh.table(name).collect()}

    old, new = staged(wh), staged(expected)
    changed = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {tuple(r) for r in retraction.retract_batches(wh, docs, first, last).collect()} == changed
    after = contents(expected)
    assert contents(wh) == after
    assert retraction.retract_batches(wh, docs, first, last).count() == 0
    load.full_load(wh, docs)
    assert contents(wh) == after


def test_batches_without_documents_and_new_landings(spark, landing):
    docs = Landed.read(spark, landing)
    wh = built(spark, docs.upto(3))
    before = contents(wh)
    assert retraction.retract_batches(wh, docs.upto(3), 50, 60).count() == 0
    assert contents(wh) == before
    retraction.retract_batches(wh, docs.upto(3), 3, 3)
    again = docs.only(3)
    shifted = Landed(*(d.selectExpr("* except (batch_seq)", "batch_seq + 4 as batch_seq") for d in (again.match_docs, again.player_docs, again.team_docs, again.hero_docs)))
    load.load_documents(wh, shifted)
    assert {r.match_id for r in wh.table("stg_matches").collect()} == {1, 2, 3, 4, 5}
