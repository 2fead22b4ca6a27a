"""Reports whose result no reference SQL states: team ratings, and the five reports of a published warehouse."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchlake.operators.graph import connected_components
from matchlake.operators.running import placed, with_neighbour
from matchlake.plans import outliers
from matchlake.plans.ratings import team_strength_ratings

MATCH = "match_id long, radiant_team_id int, dire_team_id int, radiant_win boolean"


def gaps(games, ratings):
    """Wins + 1 less the expected score of every team."""
    expected = lambda a, b: 1 / (1 + 10 ** ((b - a) / 400))
    gap = {team: 1 - 2 * expected(rating, 1500) for team, rating in ratings.items()}
    for a, b, won in games:
        gap[a] += won - expected(ratings[a], ratings[b])
        gap[b] += (not won) - expected(ratings[b], ratings[a])
    return gap


def test_ratings_explain_the_results(spark):
    r = random.Random(3)
    strength = {team: r.gauss(0, 1) for team in range(1, 41)}
    games = []
    for _ in range(900):
        # one team plays a third of all games
        a, b = (1, r.randrange(2, 41)) if r.random() < 0.33 else r.sample(range(1, 41), 2)
        games.append((a, b, r.random() < 1 / (1 + math.exp(strength[b] - strength[a]))))
    games += [(50, 51, True)] * 30 + [(52, 1, False)]
    odd = [(1, 0, True), (None, 2, True), (1, 2, None)]
    rows = [(i, *g) for i, g in enumerate(games + odd)]
    found = team_strength_ratings(spark.createDataFrame(rows, MATCH), error=0.1).collect()
    played, won = defaultdict(int), defaultdict(int)
    for a, b, w in games:
        played[a] += 1
        played[b] += 1
        won[a if w else b] += 1
    assert {f.team_id: (f.games, f.wins) for f in found} == {t: (n, won[t]) for t, n in played.items()}
    ratings = {f.team_id: f.rating for f in found}
    assert max(map(abs, gaps(games, ratings).values())) < 1e-3
    turned = spark.createDataFrame([(i, b, a, None if w is None else not w) for i, a, b, w in rows], MATCH)
    again = {f.team_id: f.rating for f in team_strength_ratings(turned).collect()}
    assert all(abs(again[t] - rating) < 0.6 for t, rating in ratings.items())
    assert team_strength_ratings(spark.createDataFrame([], MATCH)).count() == 0


@pytest.fixture
def many_partitions(spark):
    """Small partitions stay apart, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_neighbours_across_partitions(spark, many_partitions):
    # one key holds most rows, so that its rows span partitions
    rows = [(1, i, i % 7) for i in range(5000)] + [(k, i, None) for k in (0, 2) for i in range(3)]
    given = spark.createDataFrame(rows, "key int, at int, value int").repartition(8)
    spread = placed(given, "key", "at")
    assert spread.where("key = 1").select("_part").distinct().count() > 1
    found = with_neighbour(with_neighbour(spread, "key", "value", "before"), "key", "at", "next", after=True)
    got = {(r.key, r.at): (r.before, r.next) for r in found.collect()}
    known = {(k, i): v for k, i, v in rows}
    assert got == {(k, i): (known.get((k, i - 1)), i + 1 if (k, i + 1) in known else None) for k, i in known}


@pytest.mark.parametrize("size", [0, 1, 60])
def test_components_of_chains_and_stars(spark, size):
    chain = [(i, i + 1) for i in range(100, 100 + size)]
    star = [(7, 1000 + i) for i in range(3 * size)]
    links = spark.createDataFrame([*chain, *star, *star[:5], (5, 5)], "a long, b long")
    expected = {node: 100 for link in chain for node in link} | {node: 7 for link in star for node in link}
    assert {r.node: r.root for r in connected_components(links).collect()} == expected


def test_planted_outliers_stand_out(spark):
    r = random.Random(9)
    rows = [(i, i % 50, 1 + i % 2, float(r.randrange(200, 500)) / 100, r.randrange(9000, 12000), None) for i in range(4000)]
    rows += [(9001, 1, 1, 90.0, 100, 7), (9002, 1, None, 900.0, 1, 1)]
    facts = spark.createDataFrame(rows, "match_id long, account_id long, hero_id int, kda double, total_gold int, total_xp int")
    found = outliers.match_outliers(facts.withColumn("extra", F.lit(1))).collect()
    assert sorted(tuple(f) for f in found) == [(9001, 1, 1, "kda", 90.0, "high"), (9001, 1, 1, "total_gold", 100.0, "low")]
