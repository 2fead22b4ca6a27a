"""Taking faulty deliveries back out of a warehouse, as if their batches had never landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import models
from matchlake.operators.matches import classify_matches, parse_matches
from matchlake.operators.staging import (
    discover_players,
    first_hero_list,
    landed_profile_candidates,
    match_candidates,
    player_candidates,
    team_candidates,
)
from matchlake.plans.load import retained
from matchlake.plans.revisions import check_integrity, replace_matches
from matchlake.plans.warehouse import Transaction, Warehouse
from matchlake.sources.landed import Landed

#: Entity, staging table and key of everything that is staged.
STAGED = [
    ("match", "stg_matches", "match_id"),
    ("player", "stg_players", "account_id"),
    ("team", "stg_teams", "team_key"),
    ("hero_list", "stg_heroes", None),
]


def _restage_matches(tx: Transaction, landed: Landed, gone: DataFrame, judge_all: bool) -> DataFrame:
    """Stage the next landing of matches taken out, and make all facts that depend on them anew."""
    staged = tx.append("stg_matches", match_candidates(landed.match_docs).join(gone, "match_id", "left_semi"))
    others = tx.table("parsed_matches").drop("problem").join(gone, "match_id", "left_anti").where(F.lit(judge_all))
    typed = others.unionByName(parse_matches(staged).select(others.columns))
    return replace_matches(tx, classify_matches(typed, tx.table("dim_heroes")), removed=gone)


def _restage_players(tx: Transaction, landed: Landed, accounts: DataFrame) -> None:
    """Choose the profiles of some accounts again, from landed ones and first sightings."""
    accounts = tx.materialize(accounts.distinct(), "accounts")
    for name in ("stg_players", "dim_players"):
        tx.remove(name, accounts)
    profiles = landed_profile_candidates(landed.player_docs).join(accounts, "account_id", "left_semi")
    sightings = discover_players(models.valid(tx.table("parsed_matches"))).join(accounts, "account_id", "left_semi")
    tx.append("dim_players", models.dim_players(tx.append("stg_players", player_candidates(profiles, sightings))))


def retract_batches(wh: Warehouse, landed: Landed, first: int, last: int) -> DataFrame:
    """Undo everything that the batches ``first`` to ``last`` brought, and keep them out of later loads.

    ``landed`` holds the documents that the warehouse was loaded from.  A staged document of these batches gives way to the one
    that would have been staged without them, if there is one.  If the hero list goes, every match is judged again.
    Returns entity, entity_id, old_batch and new_batch of each staged item whose batch changed; NULL where it is not staged.
    Running again changes nothing, and the same documents are taken when they land in a new batch.
    """
    def retract(tx: Transaction) -> dict[str, list[str]]:
        before = dict(tx.tables)
        if not tx.table("retracted_batches").where((F.col("first_batch") <= first) & (F.col("last_batch") >= last)).isEmpty():
            return before
        tx.append("retracted_batches", wh.spark.createDataFrame([(first, last)], "first_batch BIGINT, last_batch BIGINT"))
        kept = landed.where_batch(retained(tx))

        def take_out(name: str, batch: str = "_ingest_seq") -> DataFrame:
            return tx.remove(name, tx.table(name).where(F.col(batch).between(first, last)).select(batch))

        take_out("stg_documents")
        take_out("rejected_documents", "batch_seq")
        new_heroes = not take_out("stg_heroes").isEmpty()
        if new_heroes:
            tx.append("stg_heroes", first_hero_list(kept.hero_docs))
            tx.replace("dim_heroes", models.dim_heroes(tx.table("stg_heroes")))
        teams = take_out("stg_teams").select("team_key")
        tx.append("stg_teams", team_candidates(kept.team_docs).join(teams, "team_key", "left_semi"))
        players = tx.table("stg_players").where(F.col("_ingest_seq").between(first, last) | F.lit(new_heroes)).select("account_id")
        gone = tx.materialize(take_out("stg_matches").select("match_id"), "retracted")
        facts = _restage_matches(tx, kept, gone, new_heroes)
        sighted = tx.table("fact_player_match_stats").join(facts.select("match_id"), "match_id", "left_semi")
        _restage_players(tx, kept, players.unionByName(sighted.select("account_id")))
        # names may go back to those of earlier documents, or to none
        named = models.dim_teams(tx.table("fact_matches"), tx.table("stg_teams"))
        tx.replace("dim_teams", models.with_stats(named, models.stats_from_totals(tx.table("team_stat_totals"))))
        check_integrity(tx)
        return before

    before = wh.change(retract)

    def moved(entity: str, name: str, key: str | None) -> DataFrame:
        """Staged items of the segments that only one of the two versions has."""
        old, new = before[name], wh.manifest.get(name, [])
        item = (F.col(key) if key else F.lit(None)).cast("string").alias("entity_id")
        batch, none = F.col("_ingest_seq"), F.lit(None).cast("bigint")
        left = wh.read_paths(name, [p for p in old if p not in new]).select(item, batch.alias("old_batch"), none.alias("new_batch"))
        came = wh.read_paths(name, [p for p in new if p not in old]).select(item, none.alias("old_batch"), batch.alias("new_batch"))
        both = left.unionByName(came).groupBy("entity_id").agg(F.max("old_batch").alias("old_batch"), F.max("new_batch").alias("new_batch"))
        return both.where(~F.col("old_batch").eqNullSafe(F.col("new_batch"))).select(F.lit(entity).alias("entity"), "*")

    return reduce(DataFrame.unionByName, (moved(*staged) for staged in STAGED))
