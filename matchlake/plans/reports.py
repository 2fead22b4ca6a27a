"""Operational reports over landed documents and the loaded warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.incremental import pending_matches
from matchlake.plans.warehouse import Warehouse
from matchlake.schemas import PLAYER_FACT_COLUMNS
from matchlake.sources.documents import match_documents, player_profiles, team_documents


def audit_counts(wh: Warehouse) -> DataFrame:
    """metric, value: row counts of the three fact tables and of matches still lacking team facts."""
    def count(df: DataFrame, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(metric).alias("metric"), "value")

    fm, tf = wh.table("fact_matches"), wh.table("fact_team_match_stats")
    parts = [
        count(fm, "fact_matches"),
        count(tf, "fact_team_match_stats"),
        count(wh.table("fact_player_match_stats"), "fact_player_match_stats"),
        count(pending_matches(fm, tf), "pending_team_facts"),
    ]
    return reduce(DataFrame.unionByName, parts)


def preview_player_facts(player_facts: DataFrame, n: int = 10) -> DataFrame:
    """The n player facts with the smallest (match_id, account_id), all columns."""
    return player_facts.orderBy("match_id", "account_id").limit(n).select(*PLAYER_FACT_COLUMNS)


def _latest_per_key(docs: DataFrame, entity: str) -> DataFrame:
    """entity, entity_key, batch_seq, raw_json of the newest landing per key, and its number of versions."""
    newest = F.max(F.struct("batch_seq", "raw_json")).alias("w")
    return docs.groupBy("entity_key").agg(newest, F.countDistinct(F.sha2("raw_json", 256)).alias("versions")).select(
        F.lit(entity).alias("entity"),
        "entity_key",
        F.col("w.batch_seq").alias("batch_seq"),
        F.col("w.raw_json").alias("raw_json"),
        "versions",
    )


def latest_staged_documents(player_docs: DataFrame, team_docs: DataFrame) -> DataFrame:
    """The most recent landed document of each player and team, next to how many versions landed."""
    players = (
        player_profiles(player_docs)
        .where(F.col("is_json") & F.col("profile_account_id").isNotNull())
        .select(F.col("profile_account_id").cast("string").alias("entity_key"), "batch_seq", "raw_json")
    )
    teams = (
        team_documents(team_docs)
        .where(F.col("is_json") & F.col("team_key").isNotNull())
        .select(F.col("team_key").alias("entity_key"), "batch_seq", "raw_json")
    )
    return _latest_per_key(players, "player").unionByName(_latest_per_key(teams, "team"))


def relanded_match_changes(match_docs: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Matches that landed again with different content after being staged.

    match_id, staged_batch (batch of the staged document), last_batch,
    versions (distinct raw documents).  Exact repeats alone do not count.
    """
    docs = match_documents(match_docs).where(F.col("doc_match_id").isNotNull())
    per = (
        docs.select(F.col("doc_match_id").alias("match_id"), "batch_seq", "raw_json")
        .groupBy("match_id")
        .agg(F.max("batch_seq").alias("last_batch"), F.countDistinct(F.sha2("raw_json", 256)).alias("versions"))
        .where(F.col("versions") > 1)
    )
    return per.join(stg_matches.select("match_id", F.col("_ingest_seq").alias("staged_batch")), "match_id").select(
        "match_id", "staged_batch", "last_batch", "versions"
    )


def late_match_report(valid_matches: DataFrame) -> DataFrame:
    """Valid matches that start no later than the mark of everything staged in earlier batches.

    mark_before is the running maximum start time over batches before the
    match's staged batch.  The running maximum is taken over one row per
    batch, so its window never holds more than the number of batches.
    """
    m = valid_matches.select("match_id", "batch_seq", "start_time").where(F.col("start_time").isNotNull())
    per_batch = m.groupBy("batch_seq").agg(F.max("start_time").alias("batch_max"))
    w = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_seq", F.coalesce(F.max("batch_max").over(w), F.lit(0).cast("bigint")).alias("mark_before"))
    # Batches are landing days, so the marks table stays small as matches grow.
    return (
        m.join(marks, "batch_seq")
        .where(F.col("start_time") <= F.col("mark_before"))
        .select(
            "match_id",
            "start_time",
            F.col("batch_seq").alias("staged_batch"),
            "mark_before",
            (F.col("mark_before") - F.col("start_time")).alias("lag_seconds"),
        )
    )
