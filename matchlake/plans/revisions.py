"""Changing matches that are loaded already: corrections, recovered matches and erased players.

A loaded match is known by its staged document, its parsed row and its facts.  ``replace_matches`` makes all of
these anew for some matches and leaves the others alone.  Team statistics follow by subtracting the old facts from
the running totals and adding the new ones.  Every change is published as one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators import models
from matchlake.operators.erasure import anonymous_entries, names_account, without_accounts
from matchlake.operators.matches import PARSED_COLUMNS, classify_matches, parse_match_documents
from matchlake.operators.quality import integrity_counts, quarantine_rows
from matchlake.operators.staging import discover_players, player_candidates, unseen
from matchlake.plans.load import refresh_teams, retained, stage_heroes
from matchlake.plans.warehouse import IntegrityError, Transaction, Warehouse, concurrently
from matchlake.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from matchlake.sources.documents import match_documents

FACTS = ["fact_matches", "fact_team_match_stats", "fact_player_match_stats"]


def check_integrity(tx: Transaction) -> None:
    """Raise when a key or reference of the whole warehouse does not hold."""
    names = {*PRIMARY_KEYS, *(child for _, child, *_ in FOREIGN_KEYS)}
    bad = [r for r in integrity_counts({name: tx.table(name) for name in names}).collect() if r.violations]
    if bad:
        raise IntegrityError(", ".join(f"{r.check_name}={r.violations}" for r in bad))


def _forget_teams(tx: Transaction, old_matches: DataFrame) -> None:
    """Remove teams that played in the old matches and are in no match any more."""
    old = models.team_ids_of_matches(old_matches)
    sides = tx.table("fact_matches").select(F.explode(F.array("radiant_team_id", "dire_team_id")).alias("team_id"))
    left = sides.join(old, "team_id", "left_semi").distinct()
    tx.remove("dim_teams", tx.materialize(old.join(left, "team_id", "left_anti"), "forgotten_teams"))


def replace_matches(
    tx: Transaction, classified: DataFrame, staged: DataFrame | None = None, removed: DataFrame | None = None
) -> DataFrame:
    """Make everything that depends on some staged matches anew; returns their new match facts.

    ``classified`` has one row in the form of ``parsed_matches`` for each of these matches, and
    ``staged`` their new staged documents, if these change.  ``removed`` has the ids of matches that go, or
    are among the classified ones.
    """
    classified = tx.materialize(classified, "revised")
    ids = classified.select("match_id")
    if removed is not None:
        ids = ids.unionByName(removed).distinct()
    names = ["parsed_matches", "quarantine", *FACTS]
    if staged is not None:
        tx.remove("stg_matches", ids)
        tx.append("stg_matches", staged)
    old = dict(zip(names, concurrently(*(lambda n=n: tx.remove(n, ids) for n in names))))
    valid = models.valid(classified)
    # Written first: Spark then knows how few they are, and leaves the other documents where they are.
    held = tx.materialize(quarantine_rows(classified), "held")
    raw = tx.table("stg_matches").select("match_id", "raw_json")
    no_profiles = tx.table("stg_players").where(F.lit(False))
    new_players = unseen(player_candidates(no_profiles, discover_players(valid)), tx.table("stg_players"), "account_id")
    _, _, facts, team_facts, _, players = concurrently(
        lambda: tx.append("parsed_matches", classified),
        lambda: tx.append("quarantine", held.join(raw, "match_id")),
        lambda: tx.append("fact_matches", models.fact_matches(valid)),
        lambda: tx.append("fact_team_match_stats", models.fact_team_match_stats(valid)),
        lambda: tx.append("fact_player_match_stats", models.fact_player_match_stats(valid)),
        lambda: tx.append("stg_players", new_players),
    )
    tx.append("dim_players", models.dim_players(players))
    totals = models.merge_totals(tx.table("team_stat_totals"), models.team_stat_totals(team_facts))
    totals = tx.replace("team_stat_totals", models.subtract_totals(totals, models.team_stat_totals(old["fact_team_match_stats"])))
    _forget_teams(tx, old["fact_matches"])
    refresh_teams(tx, facts, tx.table("stg_teams").where(F.lit(False)), totals)
    return facts


# ---------------------------------------------------------------- corrections


def newest_documents(tx: Transaction, match_docs: DataFrame) -> DataFrame:
    """The newest valid landed document of each staged match, where it differs from the staged one.

    Columns of ``parsed_matches`` and raw_json.  Landings are compared by digests first; only matches
    that landed with different content are parsed whole.
    """
    landed = match_documents(match_docs.select("batch_seq", "raw_json")).where("is_json AND doc_match_id IS NOT NULL")
    landed = landed.select(F.col("doc_match_id").alias("match_id"), "batch_seq", "raw_json")
    staged = tx.table("stg_matches")
    differing = (
        landed.select("match_id", F.sha2("raw_json", 256).alias("landed"))
        .join(staged.select("match_id", F.sha2("raw_json", 256).alias("staged")), "match_id")
        .where("landed != staged")
        .select("match_id")
        .distinct()
    )
    differing = tx.materialize(differing, "relanded")
    candidates = landed.join(differing, "match_id", "left_semi").groupBy("match_id", "raw_json").agg(F.max("batch_seq").alias("batch_seq"))
    typed = parse_match_documents(candidates)
    typed = tx.materialize(typed.select("match_id", "batch_seq", "raw_json", "is_json", *PARSED_COLUMNS), "candidates")
    newest_first = Window.partitionBy("match_id").orderBy(F.desc("batch_seq"), F.desc("raw_json"))
    newest = (
        models.valid(classify_matches(typed, tx.table("dim_heroes")))
        .withColumn("place", F.row_number().over(newest_first))
        .where("place = 1")
        .drop("place")
    )
    kept = staged.join(differing, "match_id", "left_semi").select("match_id", F.col("raw_json").alias("staged"))
    return newest.join(kept, "match_id").where("raw_json != staged").drop("staged")


def apply_match_corrections(wh: Warehouse, match_docs: DataFrame) -> DataFrame:
    """Replace staged matches that landed again with valid changed content, and publish the result.

    Returns match_id with the batch, result and duration before and after; old values are NULL for a match that
    was in quarantine.  A second run finds nothing to replace.
    """
    def correct(tx: Transaction) -> tuple[dict[str, DataFrame], DataFrame]:
        before = tx.wh.tables("stg_matches", "fact_matches")
        newest = tx.materialize(newest_documents(tx, match_docs.where(retained(tx)(F.col("batch_seq")))), "corrections")
        if newest.isEmpty():
            return before, tx.table("fact_matches").where(F.lit(False))
        staged = newest.select("match_id", "raw_json", F.col("batch_seq").alias("_ingest_seq"))
        facts = replace_matches(tx, newest.drop("raw_json"), staged)
        check_integrity(tx)
        return before, facts

    before, facts = wh.change(correct)

    def values(stage: str, matches: DataFrame, staged: DataFrame) -> DataFrame:
        return staged.select("match_id", F.col("_ingest_seq").alias(f"{stage}_batch")).join(
            matches.select("match_id", F.col("radiant_win").alias(f"{stage}_radiant_win"), F.col("duration").alias(f"{stage}_duration")), "match_id", "left"
        )

    changed = facts.select("match_id")
    old = values("old", before["fact_matches"], before["stg_matches"].join(changed, "match_id", "left_semi"))
    new = values("new", facts, wh.table("stg_matches").join(changed, "match_id", "left_semi"))
    return old.join(new, "match_id").select(
        "match_id", "old_batch", "new_batch", "old_radiant_win", "new_radiant_win", "old_duration", "new_duration"
    )


# ---------------------------------------------------------------- quarantine


def recover_quarantined_matches(wh: Warehouse, hero_docs: DataFrame) -> DataFrame:
    """Stage the first hero list if none is staged, and load the matches held for an unknown hero that are valid now.

    Returns match_id, batch_seq, team_facts and player_facts of every match that left quarantine.
    """
    def recover(tx: Transaction) -> DataFrame:
        stage_heroes(tx, hero_docs.where(retained(tx)(F.col("batch_seq"))))
        held = tx.table("parsed_matches").where(F.col("problem") == "unknown_hero").drop("problem")
        valid = tx.materialize(models.valid(classify_matches(held, tx.table("dim_heroes"))), "recovered")
        if valid.isEmpty():
            return tx.table("fact_matches").where(F.lit(False))
        facts = replace_matches(tx, valid)
        check_integrity(tx)
        return facts

    recovered = wh.change(recover).select("match_id")

    def counts(name: str, column: str) -> DataFrame:
        return wh.table(name).join(recovered, "match_id", "left_semi").groupBy("match_id").agg(F.count(F.lit(1)).alias(column))

    return (
        wh.table("stg_matches").join(recovered, "match_id", "left_semi").select("match_id", F.col("_ingest_seq").alias("batch_seq"))
        .join(counts("fact_team_match_stats", "team_facts"), "match_id", "left")
        .join(counts("fact_player_match_stats", "player_facts"), "match_id", "left")
        .fillna(0, ["team_facts", "player_facts"])
    )


# ---------------------------------------------------------------- erasure


def erase_players(wh: Warehouse, account_ids: list[int]) -> DataFrame:
    """Erase players from staged documents, dimension and facts; earlier versions cannot be read afterwards.

    Their roster entries become anonymous and lose their names; everything else in a match document keeps its
    text.  Copies in ``quarantine`` and ``stg_documents`` are cleared too, and rejected documents that name them lose their text.
    Returns removed, changed and remaining rows of the tables that hold players.  Files of withdrawn versions stay
    until the owner of the warehouse deletes the folders that ``Warehouse.unused_segments`` names.  Landed
    files are not touched.
    """
    ids = sorted(set(account_ids))

    def erase(tx: Transaction) -> dict[str, tuple[int, int]]:
        accounts = tx.materialize(wh.spark.createDataFrame([(i,) for i in ids], "account_id BIGINT"), "erased")
        done = {name: (tx.remove(name, accounts).count(), 0) for name in ("stg_players", "dim_players", "fact_player_match_stats")}
        named = tx.table("parsed_matches").where(F.exists("roster", lambda e: e["account_id"].isin(ids)))
        named = tx.materialize(named, "named")
        matches = named.select("match_id")
        documents = tx.materialize(tx.remove("stg_matches", matches), "documents")
        tx.append("stg_matches", documents.withColumn("raw_json", without_accounts(F.col("raw_json"), ids)))
        tx.remove("parsed_matches", matches)
        tx.append("parsed_matches", named.withColumn("roster", anonymous_entries(F.col("roster"), ids)))
        for name in ("quarantine", "stg_documents", "rejected_documents"):
            text = F.col("raw_json")
            hit = names_account(text, ids)
            if not tx.table(name).where(hit).isEmpty():
                # rejected documents may be broken or hold a whole profile
                cleared = without_accounts(text, ids) if name != "rejected_documents" else F.lit(None)
                tx.replace(name, tx.table(name).withColumn("raw_json", F.when(hit, cleared).otherwise(text)))
        return {"stg_matches": (0, documents.count()), **done}

    done = wh.change(erase, withdraw=True)
    rows = [(name, removed, changed, wh.table(name).count()) for name, (removed, changed) in done.items()]
    return wh.spark.createDataFrame(rows, "table_name STRING, removed BIGINT, changed BIGINT, remaining BIGINT")
