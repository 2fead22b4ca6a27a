"""The names that players used over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.timefmt import instant_seconds
from matchlake.operators.matches import identified
from matchlake.operators.running import placed, with_neighbour
from matchlake.sources.documents import player_profiles


def name_sightings(valid_matches: DataFrame, player_docs: DataFrame) -> DataFrame:
    """account_id, seen_at and player_name wherever a roster or a landed profile names an identified account."""
    e = F.col("e")
    rosters = valid_matches.select(F.col("start_time").alias("seen_at"), F.explode("roster").alias("e")).select(
        e["account_id"].alias("account_id"), "seen_at", e["personaname"].alias("player_name")
    )
    profiles = player_profiles(player_docs).select(
        F.col("profile_account_id").alias("account_id"),
        instant_seconds(F.col("landed_at")).alias("seen_at"),
        F.col("profile.personaname").alias("player_name"),
    )
    return rosters.unionByName(profiles).where(
        identified(F.col("account_id")) & F.col("seen_at").isNotNull() & F.col("player_name").isNotNull()
    )


def player_name_history(valid_matches: DataFrame, player_docs: DataFrame) -> DataFrame:
    """account_id, valid_from, valid_to and player_name: one row per period in which an account kept a name.

    Of several names at one second the greatest counts.  Sightings are sorted over all partitions, so an account
    with very many of them is worked on by many tasks.
    """
    sightings = name_sightings(valid_matches, player_docs).groupBy("account_id", "seen_at").agg(F.max("player_name").alias("player_name"))
    ordered = with_neighbour(placed(sightings, "account_id", "seen_at"), "account_id", "player_name", "name_before")
    starts = ordered.where(~F.col("player_name").eqNullSafe(F.col("name_before")))
    return with_neighbour(starts, "account_id", "seen_at", "valid_to", after=True).select(
        "account_id", F.col("seen_at").alias("valid_from"), "valid_to", "player_name"
    )
