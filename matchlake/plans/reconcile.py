"""Comparing what the teams' history lists say about matches with the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.casts import bigint_of, bool_of, int_of
from matchlake.sources.documents import listed

CLAIMS_DDL = (
    "STRUCT<match_id: STRING, start_time: STRING, radiant: VARIANT, radiant_win: VARIANT, opposing_team_id: STRING>"
)


def latest_claims(history_docs: DataFrame) -> DataFrame:
    """The newest list entry of every team and match: team_id, match_id and the claims of that entry."""
    entries = history_docs.select(
        "team_id", "fetched_at", "fetch_id", F.posexplode(listed(F.col("raw_json"), CLAIMS_DDL)).alias("pos", "e")
    )
    e = F.col("e")
    typed = entries.select(
        "team_id",
        bigint_of(e["match_id"]).alias("match_id"),
        F.struct(
            "fetched_at",
            "fetch_id",
            (-F.col("pos")).alias("place"),
            bigint_of(e["start_time"]).alias("start_time"),
            bool_of(e["radiant"]).alias("radiant"),
            bool_of(e["radiant_win"]).alias("radiant_win"),
            int_of(e["opposing_team_id"]).alias("opponent"),
        ).alias("claim"),
    )
    return typed.where("match_id IS NOT NULL").groupBy("team_id", "match_id").agg(F.max("claim").alias("claim"))


def _differ(claimed: Column, known: Column) -> Column:
    """Whether two known values differ; an unknown one contradicts nothing."""
    return F.coalesce(claimed != known, F.lit(False))


def reconcile_match_history(history_docs: DataFrame, stg_matches: DataFrame, quarantine: DataFrame, fact_matches: DataFrame) -> DataFrame:
    """team_id, match_id, status and differences for every match that a team's lists name.

    ``status`` is 'not staged', 'quarantined', 'differs' or 'agrees'.  ``differences`` names the claims that
    contradict the match fact; it is NULL where there is none to compare with.
    """
    claim = F.col("claim")
    side = F.when(claim["radiant"], F.col("radiant_team_id")).when(~claim["radiant"], F.col("dire_team_id"))
    other = F.when(claim["radiant"], F.col("dire_team_id")).when(~claim["radiant"], F.col("radiant_team_id"))
    known = lambda team: F.nullif(team.cast("bigint"), F.lit(0).cast("bigint"))
    contradictions = {
        "start_time": _differ(claim["start_time"], F.col("start_time")),
        "radiant_win": _differ(claim["radiant_win"], F.col("radiant_win")),
        "team": _differ(known(F.col("team_id")), known(side)),
        "opponent": _differ(known(claim["opponent"]), known(other)),
    }
    differences = F.array_join(F.array_compact(F.array(*(F.when(c, F.lit(name)) for name, c in contradictions.items()))), ",")
    facts = fact_matches.select("match_id", "start_time", "radiant_win", "radiant_team_id", "dire_team_id", F.lit(True).alias("loaded"))
    held = stg_matches.select("match_id", F.lit(True).alias("staged")).join(
        quarantine.select("match_id", F.lit(True).alias("held")), "match_id", "left"
    )
    compared = latest_claims(history_docs).join(held, "match_id", "left").join(facts, "match_id", "left")
    found = compared.select("team_id", "match_id", "staged", "held", F.when(F.col("loaded"), differences).alias("differences"))
    status = (
        F.when(F.col("staged").isNull(), F.lit("not staged"))
        .when(F.col("held"), F.lit("quarantined"))
        .when(F.col("differences") != "", F.lit("differs"))
        .otherwise(F.lit("agrees"))
    )
    return found.select("team_id", "match_id", status.alias("status"), "differences")
