"""Team ratings from results and the strength of the opponents.

A team rated a is expected to score E(a, b) = 1 / (1 + 10^((b - a) / 400)) against one rated b.  The ratings
sought are the only ones with which every team's wins equal its expected score, where each team also won and lost a game
against a fixed 1500.  They are the maximum of a concave function, found by accelerated gradient
steps: each is one join of the games per pair of teams with the ratings so far, and the last table written is the next
step's input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchlake.session import scratch_path

MIDDLE = 1500.0
#: Rating points for each unit of the logistic scale.
POINTS = 400 / math.log(10)


def _written(frame: DataFrame) -> DataFrame:
    path = scratch_path(frame.sparkSession, "ratings")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def decided_games(fact_matches: DataFrame) -> DataFrame:
    """team_id, opponent_id, games and wins of every two teams that met in a match with a result, from both sides."""
    decided = fact_matches.where("radiant_win IS NOT NULL AND radiant_team_id > 0 AND dire_team_id > 0")
    sides = F.array(
        F.struct(F.col("radiant_team_id").alias("team_id"), F.col("dire_team_id").alias("opponent_id"), F.col("radiant_win").alias("won")),
        F.struct(F.col("dire_team_id").alias("team_id"), F.col("radiant_team_id").alias("opponent_id"), (~F.col("radiant_win")).alias("won")),
    )
    return decided.select(F.inline(sides)).groupBy("team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("won")).alias("wins")
    )


def _expected(ahead: Column) -> Column:
    return 1 / (1 + F.exp(-ahead))


def _momentum() -> Iterator[float]:
    t = 1.0
    while True:
        following = (1 + math.sqrt(1 + 4 * t * t)) / 2
        yield (t - 1) / following
        t = following


def team_strength_ratings(fact_matches: DataFrame, error: float = 0.5) -> DataFrame:
    """team_id, games, wins and rating of every team with a decided game; ratings are within ``error`` points.

    The games against 1500 bound a rating's error by the largest gap between a team's score and its expected one, so
    the steps end when that bound is small enough.
    """
    pairs = _written(decided_games(fact_matches))
    teams = pairs.groupBy("team_id").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    state = _written(teams.select("team_id", "games", "wins", F.lit(0.0).alias("before"), F.lit(0.0).alias("now")))
    speeds = _momentum()
    speed = next(speeds)
    while True:
        at = state.select("team_id", "games", "wins", "now", (F.col("now") + speed * (F.col("now") - F.col("before"))).alias("at"))
        met = pairs.select("team_id", "opponent_id", F.col("games").alias("n")).join(
            at.select(F.col("team_id").alias("opponent_id"), F.col("at").alias("theirs")), "opponent_id"
        )
        scores = met.join(at.select("team_id", "at"), "team_id").groupBy("team_id").agg(F.sum(F.col("n") * _expected(F.col("at") - F.col("theirs"))).alias("score"))
        fixed = _expected(F.col("at"))
        gap = F.col("wins") + 1 - F.col("score") - 2 * fixed
        # half the number of games bounds the curvature of the team's part
        step = at.join(scores, "team_id").withColumn("gap", gap).withColumn("next", F.col("at") + F.col("gap") / ((F.col("games") + 2) / 2))
        seen = Observation()
        step = step.observe(
            seen,
            F.max(F.abs("gap")).alias("gap"),
            F.min(2 * fixed * (1 - fixed)).alias("hold"),
            F.sum((F.col("at") - F.col("next")) * (F.col("next") - F.col("now"))).alias("overshoot"),
        )
        state = _written(step.select("team_id", "games", "wins", F.col("now").alias("before"), F.col("next").alias("now"), "at"))
        found = seen.get
        if found["gap"] is None or found["gap"] * POINTS <= error * found["hold"]:
            return state.select("team_id", "games", "wins", (MIDDLE + POINTS * F.col("at")).alias("rating"))
        if found["overshoot"] > 0:
            speeds = _momentum()
        speed = next(speeds)
        state = state.drop("at")
