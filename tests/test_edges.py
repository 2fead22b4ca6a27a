"""Edge cases of parsing, staging, validity and the model formulas, on rows built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from matchlake.functions.casts import bad_int, int_of
from matchlake.functions.numeric import round_ratio
from tests.landing import write_landing

HEROES = [{"id": h, "localized_name": f"H{h}", "primary_attr": "str"} for h in range(1, 6)]


def match(mid, start, radiant=10, dire=20, players=None, **extra):
    m = {"match_id": mid, "start_time": start, "duration": 1800, "radiant_team_id": radiant, "dire_team_id": dire,
         "radiant_win": True, "radiant_score": 10, "dire_score": 5}
    if players is not None:
        m["players"] = players
    m.update(extra)
    return m


def player(acc, slot, hero=1, **extra):
    p = {"account_id": acc, "hero_id": hero, "player_slot": slot, "kills": 1, "deaths": 1, "assists": 1,
         "total_gold": 100, "total_xp": 100}
    p.update(extra)
    return p


def test_integer_text_casts(spark):
    values = ["1800", " 12 ", "+5", "-7", "\t9", "x", "1.5", "1e3", "2147483648", "", None, "0012", "true"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.s: (r.v, r.bad) for r in df.select("s", int_of(F.col("s")).alias("v"), bad_int(F.col("s")).alias("bad")).collect()}
    assert got["1800"] == (1800, False)
    assert got[" 12 "] == (12, False)
    assert got["+5"] == (5, False)
    assert got["-7"] == (-7, False)
    assert got["\t9"] == (9, False)
    assert got["0012"] == (12, False)
    for bad in ["x", "1.5", "1e3", "2147483648", "", "true"]:
        assert got[bad] == (None, True), bad
    assert got[None] == (None, False)


def test_half_up_rounding(spark):
    cases = [(41, 40, 2, 103), (-41, 40, 2, -103), (1, 3, 2, 33), (2, 3, 2, 67), (10495, 1000, 2, 1050), (1, 2, 0, 1), (0, 5, 2, 0)]
    df = spark.createDataFrame([c[:3] for c in cases], "n bigint, d bigint, p int")
    for (n, d, p, want), r in zip(cases, df.collect()):
        got = spark.range(1).select(round_ratio(F.lit(n), F.lit(d), p).alias("u")).first().u
        assert got == want, (n, d, p)
    assert spark.range(1).select(round_ratio(F.lit(1), F.lit(0), 2).alias("u")).first().u is None


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edges"))
    matches = [
        # 201: integer strings are accepted; teamfights [] counts 0.
        (1, match(201, 1700000000, duration="1800", teamfights=[], players=[player(11, 0, kills="5"), player(12, 128)])),
        # 202: a bad value; quarantined.
        (1, match(202, 1700000100, duration="x", players=[player(13, 0)])),
        # 203: one account twice; quarantined.
        (2, match(203, 1700000200, players=[player(14, 0), player(14, 1)])),
        # 204: one team on both sides; quarantined.
        (2, match(204, 1700000300, radiant=30, dire=30, players=[player(15, 0)])),
        # 205: unknown hero for an identified player; quarantined.  Anonymous unknown heroes do not count.
        (3, match(205, 1700000400, players=[player(16, 0, hero=99)])),
        (3, match(206, 1700000500, teamfights=None, players=[player(4294967295, 0, hero=99, assists=7), player(17, 128)])),
        # 207 lands twice: the first landing wins, the changed re-landing is ignored.
        (3, match(207, 1700000600, players=[player(18, 0)])),
        (5, match(207, 1700000600, duration=999, players=[player(18, 0)])),
        # 208: exact repeat in one batch; team ids 0 and NULL; no roster.
        (4, match(208, 1700000700, radiant=0, dire=None)),
        (4, match(208, 1700000700, radiant=0, dire=None)),
        # Malformed and keyless documents are never staged.
        (4, '{"match_id": 209, "players": ['),
        (4, {"start_time": 5}),
        # 210: names absent / null / present; NULL deaths; NULL slot.
        (6, match(210, 1700000800, players=[
            player(21, 0), player(22, 1, personaname=None, name=None), player(23, 2, personaname="bo", deaths=None),
            player(24, None, personaname=" Cy\t"), player(0, 3), player(None, 4),
        ])),
    ]
    players = [
        # 11: a valid profile landing before the first sighting wins.
        (1, {"profile": {"account_id": 11, "personaname": "Eleven", "is_pro": True, "last_login": 1700000000, "loccountrycode": "se"}}),
        # 12: lands after the first sighting: the discovered profile is kept.
        (2, {"profile": {"account_id": "12", "personaname": "Twelve"}}),
        # 17: a three-letter country code makes it invalid.
        (1, {"profile": {"account_id": 17, "personaname": "Seventeen", "loccountrycode": "SWE"}}),
        (1, '{"profile": {"account_id": 19'),
    ]
    teams = [(1, {"team_id": 10, "name": " Red "}), (1, {"team_id": "20", "name": None}), (2, {"team_id": 10, "name": "Later"})]
    return write_landing(spark, root, matches=matches, players=players, teams=teams, heroes=[(1, HEROES), (200, HEROES[:2])])
