"""Loading landed documents into the warehouse.

``load_documents`` is one load: it stages what is new, parses the new
matches once, quarantines invalid ones, builds dimensions before facts,
refreshes team statistics after team facts, checks keys and references of
everything it is about to add, and publishes all tables as one new version.

The staging rules decide precedence by each row's ``batch_seq``, not by the
order of runs, so loading many batches in one run gives the same warehouse
as loading them one at a time in ascending order.  Facts are appended for
newly staged matches only: a staged match is never replaced, so earlier
facts stay right.  The one exception are matches quarantined because no hero
list had landed yet: the load that stages the list judges them again.  A
profile landed between such a match and the hero list is then staged as
landed, while a single run over all batches stages the sighting in the match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import models
from matchlake.operators.matches import PARSED_COLUMNS, classify_matches, parse_match_documents, spread
from matchlake.operators.merge import upsert_by_key
from matchlake.operators.quality import CHECK_TYPES_COLUMNS, check_types, integrity_counts, quarantine_rows
from matchlake.operators.staging import (
    discover_players,
    first_hero_list,
    first_match_rows,
    landed_profile_candidates,
    player_candidates,
    settled_rows,
    team_candidates,
    unseen,
)
from matchlake.plans import warehouse
from matchlake.plans.warehouse import IntegrityError, Transaction, Warehouse, concurrently
from matchlake.sources.landed import Landed


@dataclass
class LoadResult:
    """What one load added, as written (empty DataFrames when nothing was new)."""

    version: int
    new_matches: DataFrame
    new_players: DataFrame
    new_teams: DataFrame
    new_hero_lists: DataFrame
    new_fact_matches: DataFrame
    quarantined: DataFrame


def retained(tx: Transaction) -> Callable[[Column], Column]:
    """The condition on a batch column that keeps out retracted batches."""
    ranges = tx.table("retracted_batches").collect()
    return lambda batch: reduce(
        Column.__and__, (batch.isNull() | ~batch.between(r.first_batch, r.last_batch) for r in ranges), F.lit(True)
    )


def stage_heroes(tx: Transaction, hero_docs: DataFrame) -> DataFrame:
    if not tx.table("stg_heroes").isEmpty():
        return tx.table("stg_heroes").limit(0)
    staged = tx.append("stg_heroes", first_hero_list(hero_docs))
    heroes = models.dim_heroes(staged)
    tx.replace(
        "dim_heroes", upsert_by_key(tx.table("dim_heroes"), heroes, ["hero_id"], ["hero_name", "hero_main_role"])
    )
    return staged


def refresh_teams(tx: Transaction, new_fact_matches: DataFrame, new_teams: DataFrame, totals: DataFrame) -> None:
    """Name new teams, rename teams whose document was staged in this load, attach statistics.

    Only documents of this load and documents of newly seen team ids are
    parsed; names of known teams change only when their first document is
    staged, since a staged document is never replaced.
    """
    known = tx.table("dim_teams").select("team_id", "team_name", "region")
    new_ids = models.team_ids_of_matches(new_fact_matches).join(known.select("team_id"), "team_id", "left_anti")
    docs_of_new = tx.table("stg_teams").join(
        new_ids.select(F.col("team_id").cast("string").alias("team_key")), "team_key", "left_semi"
    )
    named_new = models.name_teams(new_ids, docs_of_new)
    renames = models.team_names(new_teams).where(F.col("name").isNotNull())
    renamed = known.join(renames, known["team_id"].cast("string") == renames["team_key"], "left").select(
        "team_id", F.coalesce(F.col("name"), F.col("team_name")).alias("team_name"), "region"
    )
    teams = renamed.unionByName(named_new)
    tx.replace("dim_teams", models.with_stats(teams, models.stats_from_totals(totals)))


def _check_before_publish(tx: Transaction, new: dict[str, DataFrame]) -> None:
    """Keys of the new rows must be unique and new, and their references must resolve.

    Appended tables are checked on their new rows only (plus a semi-join of
    the published keys with the new ones), so the cost of a load follows the
    batch, not the warehouse.  Dimensions rewritten by the load are checked
    whole.
    """
    whole = {name: tx.table(name) for name in ("dim_players", "dim_heroes", "dim_teams", "fact_matches")}
    tables = {**new, "dim_heroes": whole["dim_heroes"], "dim_teams": whole["dim_teams"]}
    published = {name: tx.wh.table(name) for name in new}
    bad = [r for r in integrity_counts(tables, parents=whole, existing=published).collect() if r.violations]
    if bad:
        raise IntegrityError(", ".join(f"{r.check_name}={r.violations}" for r in bad))


def rows_numbered(tx: Transaction, parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The parsed documents whose ``row`` is among the chosen ones.

    Most landed documents are chosen in a large load, and few in a repeated one.  So the numbers of either the chosen or the
    other documents are usually few enough to send to every task, and the documents stay where they are.
    """
    if chosen.count() <= warehouse.MANY_ROWS:
        return parsed.join(F.broadcast(chosen), "row", "left_semi")
    others = tx.materialize(parsed.select("row").join(chosen, "row", "left_anti"), "others")
    if others.count() <= warehouse.MANY_ROWS:
        return parsed.join(F.broadcast(others), "row", "left_anti")
    # The numbers are hashed, so whole documents are moved once and never sorted.
    return tx.materialize(parsed.join(chosen.hint("shuffle_hash"), "row", "left_semi"), "new_matches")


def load_documents(
    wh: Warehouse,
    landed: Landed,
    check: bool = True,
    record_rejected: bool = True,
    stream_commit: DataFrame | None = None,
) -> LoadResult:
    """Load landed documents into ``wh`` and publish the result as its next version.

    When another load publishes first, this one runs again on the newer version: what both bring is staged once.
    ``record_rejected`` and ``stream_commit`` are explained at ``load_into``.
    """
    wh.create_tables()
    result = wh.change(lambda tx: load_into(tx, landed, check, record_rejected, stream_commit))
    result.version = wh.version
    return result


def load_into(
    tx: Transaction, landed: Landed, check: bool, record_rejected: bool, stream_commit: DataFrame | None
) -> LoadResult:
    """Load landed documents within a transaction, those of retracted batches excepted.

    ``record_rejected`` appends every landed document failing its types to
    ``rejected_documents``; ``stream_commit`` (stream, epoch) is published in
    the same version, for exactly-once streaming.  Steps that do not depend
    on each other run concurrently; each wave below needs the ones before it.
    """
    landed = landed.where_batch(retained(tx))

    # Wave 1: every landed match is parsed once; type problems, staging keys
    # and typed staged matches all come from this parse.  Teams and the hero
    # list are staged meanwhile.
    parsed, new_teams, new_heroes = concurrently(
        lambda: tx.materialize(
            parse_match_documents(spread(landed.match_docs).select("batch_seq", "raw_json")).withColumn(
                "row", F.monotonically_increasing_id()
            ),
            "landed_matches",
        ),
        lambda: tx.append("stg_teams", unseen(team_candidates(landed.team_docs), tx.table("stg_teams"), "team_key")),
        lambda: stage_heroes(tx, landed.hero_docs),
    )

    # Wave 2: the new matches (first landing of each unseen id), and rejected documents.
    def rejected() -> None:
        if record_rejected:
            found = check_types(landed.match_docs, landed.player_docs, landed.team_docs, landed.hero_docs, parsed)
            batches = found.select("batch_seq").distinct()
            known = tx.table("rejected_documents").join(batches, "batch_seq", "left_semi").select(CHECK_TYPES_COLUMNS)
            # A rerun over the same documents records nothing again, and genuine repeats stay repeated.
            # A stream delivers each row once, so all of its rows are new.
            found = found.select(CHECK_TYPES_COLUMNS)
            tx.append("rejected_documents", found if stream_commit is not None else found.exceptAll(known))

    def first_landings() -> DataFrame:
        first = tx.materialize(unseen(first_match_rows(parsed), tx.table("stg_matches"), "match_id"), "first_rows")
        differing = tx.materialize(first.where("differ"), "differing")
        chosen = rows_numbered(tx, parsed, tx.materialize(settled_rows(parsed, first, differing), "chosen"))
        return chosen.select(
            F.col("doc_match_id").alias("match_id"), "raw_json", F.col("batch_seq").alias("_ingest_seq"), "is_json", *PARSED_COLUMNS
        )

    new, _ = concurrently(first_landings, rejected)

    # Wave 3: stage them, and classify them against the hero dimension.
    typed = new.select("match_id", F.col("_ingest_seq").alias("batch_seq"), "is_json", *PARSED_COLUMNS)
    waiting = tx.table("parsed_matches").where(F.col("problem") == "unknown_hero")
    judge_again = not new_heroes.isEmpty() and not waiting.isEmpty()
    if judge_again:
        typed = typed.unionByName(waiting.select(typed.columns))
        for name in ("parsed_matches", "quarantine"):
            tx.replace(name, tx.table(name).where(~F.col("problem").eqNullSafe("unknown_hero")))
    new_matches, classified = concurrently(
        lambda: tx.append("stg_matches", new.select("match_id", "raw_json", "_ingest_seq")),
        lambda: tx.append("parsed_matches", classify_matches(typed, tx.table("dim_heroes"))),
    )
    valid = models.valid(classified)

    # Wave 4: quarantine, players (landed profiles and first sightings) and the facts.
    cands = player_candidates(landed_profile_candidates(landed.player_docs), discover_players(valid))

    def quarantine() -> DataFrame:
        if not judge_again:
            # Judged again beside their texts: without a hero list all matches are kept out, and a join would move and sort them.
            judged = classify_matches(new.withColumn("batch_seq", F.col("_ingest_seq")), tx.table("dim_heroes"))
            return tx.append("quarantine", judged.where(F.col("problem").isNotNull()))
        # Written first: Spark then knows how few they are, and leaves the other documents where they are.
        problems = tx.materialize(quarantine_rows(classified), "problems")
        return tx.append("quarantine", problems.join(tx.table("stg_matches").select("match_id", "raw_json"), "match_id"))

    quarantined, new_players, new_fact_matches, new_team_facts, new_player_facts = concurrently(
        quarantine,
        lambda: tx.append("stg_players", unseen(cands, tx.table("stg_players"), "account_id")),
        lambda: tx.append("fact_matches", models.fact_matches(valid)),
        lambda: tx.append("fact_team_match_stats", models.fact_team_match_stats(valid)),
        lambda: tx.append("fact_player_match_stats", models.fact_player_match_stats(valid)),
    )

    # Wave 5 and 6: the player dimension, team statistics, the team dimension.
    new_dim_players, totals = concurrently(
        lambda: tx.append("dim_players", models.dim_players(new_players)),
        lambda: tx.replace(
            "team_stat_totals",
            models.merge_totals(tx.table("team_stat_totals"), models.team_stat_totals(new_team_facts)),
        ),
    )
    refresh_teams(tx, new_fact_matches, new_teams, totals)

    if check:
        _check_before_publish(
            tx,
            {
                "stg_matches": new_matches,
                "fact_matches": new_fact_matches,
                "dim_players": new_dim_players,
                "fact_team_match_stats": new_team_facts,
                "fact_player_match_stats": new_player_facts,
            },
        )
    if stream_commit is not None:
        tx.append("stream_commits", stream_commit)
    return LoadResult(tx.base + 1, new_matches, new_players, new_teams, new_heroes, new_fact_matches, quarantined)


FULL_LOAD_TABLES = [
    "stg_matches",
    "stg_players",
    "stg_teams",
    "stg_heroes",
    "dim_players",
    "dim_heroes",
    "dim_teams",
    "fact_matches",
    "fact_team_match_stats",
    "fact_player_match_stats",
    "quarantine",
]


def table_counts(wh: Warehouse, names: list[str] = FULL_LOAD_TABLES) -> DataFrame:
    """table_name, row_count for the given tables of a warehouse version."""
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def batch_numbers(landed: Landed) -> list[int]:
    """Distinct landing batches present in the document tables, ascending."""
    seqs = None
    for df in (landed.match_docs, landed.player_docs, landed.team_docs, landed.hero_docs):
        s = df.select("batch_seq")
        seqs = s if seqs is None else seqs.unionByName(s)
    return [r.batch_seq for r in seqs.distinct().orderBy("batch_seq").collect()]


def full_load(wh: Warehouse, landed: Landed, batches_per_run: int | None = None) -> Warehouse:
    """Load every landed document in ascending batch order.

    With ``batches_per_run=None`` everything is loaded in one run, which
    gives the same warehouse as loading batch by batch; a positive value
    publishes a version after each group of that many batches.
    """
    if batches_per_run is None:
        load_documents(wh, landed)
        return wh
    nums = batch_numbers(landed)
    for i in range(0, len(nums), batches_per_run):
        group = nums[i : i + batches_per_run]
        load_documents(wh, landed.between(group[0], group[-1]))
    return wh


def load_feeds(spark: SparkSession, root: str, feeds: list[Landed], batches_per_run: int | None = None) -> Warehouse:
    """Load several feeds into one warehouse at the same time, each in ascending batch order.

    Every load publishes while the others run.  One that finds a newer version repeats its run on that, so
    documents that several feeds bring are staged once and nothing published is lost.
    """
    concurrently(*(lambda f=feed: full_load(Warehouse(spark, root).create_tables(), f, batches_per_run) for feed in feeds))
    return Warehouse(spark, root)
