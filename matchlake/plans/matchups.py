"""How heroes fare together and against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.plans.analytics import win_rate


def hero_matchups(valid_matches: DataFrame, dim_heroes: DataFrame) -> DataFrame:
    """relation, hero_id < other_hero_id, pairings, wins and win_rate of every two heroes that met.

    ``relation`` is 'with' on one side and 'against' on opposite sides; a win is one of the side that played ``hero_id``.
    The pairs are made inside each match row, so nothing is joined or shuffled before they are counted.
    """
    def entry(e: Column) -> Column:
        return F.struct(e["hero_id"].alias("hero"), (e["player_slot"] < 128).alias("radiant"))

    def pairing(a: Column, b: Column) -> Column:
        first = F.when(a["hero"] < b["hero"], a).otherwise(b)
        return F.struct(
            F.when(a["radiant"] == b["radiant"], F.lit("with")).otherwise(F.lit("against")).alias("relation"),
            F.least(a["hero"], b["hero"]).alias("hero_id"),
            F.greatest(a["hero"], b["hero"]).alias("other_hero_id"),
            (first["radiant"] == F.col("radiant_win")).alias("won"),
        )

    playing = F.filter("roster", lambda e: e["hero_id"].isNotNull() & e["player_slot"].isNotNull())
    entries = valid_matches.select("radiant_win", F.transform(playing, entry).alias("entries"))

    def pairs_from(a: Column, i: Column) -> Column:
        later = F.slice("entries", i + 2, F.size("entries"))
        return F.transform(F.filter(later, lambda b: b["hero"] != a["hero"]), lambda b: pairing(a, b))

    pairs = entries.select("radiant_win", F.inline(F.flatten(F.transform("entries", pairs_from))))
    counted = pairs.groupBy("relation", "hero_id", "other_hero_id").agg(
        F.count(F.lit(1)).alias("pairings"), F.count_if(F.col("won")).alias("wins")
    )
    heroes = dim_heroes.select("hero_id")
    return (
        counted.join(heroes, "hero_id", "left_semi")
        .join(heroes.withColumnRenamed("hero_id", "other_hero_id"), "other_hero_id", "left_semi")
        .select("relation", "hero_id", "other_hero_id", "pairings", "wins", win_rate(F.col("wins"), F.col("pairings")).alias("win_rate"))
    )
