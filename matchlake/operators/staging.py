"""Staging: choosing which landed documents enter the staging tables.

A document is staged once, under a key lifted from its JSON, and is never
replaced by a later landing.  Batches are staged in ascending ``batch_seq``:
for each key the row of the lowest batch wins, ties broken by the greatest
``raw_json`` in binary order.  The same rule applied to many batches at once
gives the same rows as applying it batch by batch, which is what lets a full
load run in one pass.

"First per key" is a grouped ``max(struct(-batch_seq, raw_json))``, so
repeated documents collapse in the map-side partial aggregate before any
shuffle, however many copies one key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.casts import any_true, bad_bigint, bad_bool
from matchlake.operators.matches import identified
from matchlake.schemas import ANONYMOUS_ACCOUNT
from matchlake.sources.documents import match_documents, player_profiles, team_documents


def first_landing_per_key(docs: DataFrame, key: Column, key_name: str, payload: list[str] = ()) -> DataFrame:
    """key_name, raw_json, _ingest_seq (+ payload): the lowest-batch landing of each key.

    Ties within a batch go to the greatest raw_json; ``payload`` columns
    travel with the winning row.
    """
    pick = F.max(F.struct((-F.col("batch_seq")).alias("nb"), F.col("raw_json"), *payload)).alias("w")
    return (
        docs.where(key.isNotNull())
        .groupBy(key.alias(key_name))
        .agg(pick)
        .select(
            key_name,
            F.col("w.raw_json").alias("raw_json"),
            (-F.col("w.nb")).alias("_ingest_seq"),
            *(F.col(f"w.{c}").alias(c) for c in payload),
        )
    )


def unseen(candidates: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Candidates whose key is not staged yet.

    The staged key column is semi-joined with the candidates' keys first, so
    the large side is only scanned (the batch's keys can be broadcast) and
    the anti-join runs between two batch-sized inputs.
    """
    keys = candidates.select(key).where(F.col(key).isNotNull()).distinct()
    already = staged.select(key).join(keys, key, "left_semi").distinct()
    return candidates.join(already, key, "left_anti")


def stage_append(staged: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows to append unchanged: every landed row as (raw_json, _ingest_seq)."""
    return docs.select("raw_json", F.col("batch_seq").alias("_ingest_seq"))


def match_candidates(match_docs: DataFrame) -> DataFrame:
    """match_id, raw_json, _ingest_seq: one parsed landing per JSON match id."""
    docs = match_documents(match_docs).where(F.col("is_json"))
    return first_landing_per_key(docs, F.col("doc_match_id"), "match_id")


def first_match_rows(parsed: DataFrame) -> DataFrame:
    """match_id, row of the landing that ``match_candidates`` would take, and whether that is still open (``differ``).

    ``parsed`` numbers its documents in ``row``.  No document is moved: a landing is chosen by its batch, and copies
    landed in one batch are told apart by a hash.  Where they differ, ``settled_rows`` has to read them.
    """
    rows = parsed.where(F.col("is_json") & F.col("doc_match_id").isNotNull()).select(
        F.col("doc_match_id").alias("match_id"), "batch_seq", "row", F.xxhash64("raw_json").alias("hash")
    )
    landings = rows.groupBy("match_id", "batch_seq").agg(
        F.min("row").alias("row"), (F.min("hash") != F.max("hash")).alias("differ")
    )
    first = landings.groupBy("match_id").agg(F.min(F.struct("batch_seq", "row", "differ")).alias("f"))
    return first.select("match_id", "f.batch_seq", "f.row", "f.differ")


def settled_rows(parsed: DataFrame, first: DataFrame, differing: DataFrame) -> DataFrame:
    """The row numbers chosen in ``first``; among differing documents of one batch the greatest text wins.

    ``differing`` holds the open rows of ``first``, written on its own so that Spark knows how few they are.
    """
    texts = parsed.where("is_json").select(F.col("doc_match_id").alias("match_id"), "batch_seq", "row", "raw_json")
    greatest = (
        texts.join(differing.select("match_id", F.col("batch_seq").alias("b")), "match_id")
        .where(F.col("batch_seq").eqNullSafe(F.col("b")))
        .groupBy("match_id")
        .agg(F.max(F.struct("raw_json", "row")).alias("w"))
    )
    return first.where("not differ").select("row").unionByName(greatest.select("w.row"))


def stage_new_matches(stg_matches: DataFrame, match_docs: DataFrame) -> DataFrame:
    """Match documents to append: first landing of each JSON match id not staged yet."""
    return unseen(match_candidates(match_docs), stg_matches, "match_id")


def team_candidates(team_docs: DataFrame) -> DataFrame:
    """team_key, raw_json, _ingest_seq: one parsed landing per team id text."""
    docs = team_documents(team_docs).where(F.col("is_json"))
    return first_landing_per_key(docs, F.col("team_key"), "team_key")


def stage_new_teams(stg_teams: DataFrame, team_docs: DataFrame) -> DataFrame:
    return unseen(team_candidates(team_docs), stg_teams, "team_key")


def first_hero_list(hero_docs: DataFrame) -> DataFrame:
    """raw_json, _ingest_seq of the hero list with the lowest batch_seq (no row if none landed)."""
    w = hero_docs.agg(F.min(F.struct("batch_seq", "raw_json")).alias("w"))
    return w.where(F.col("w").isNotNull()).select(
        F.col("w.raw_json").alias("raw_json"), F.col("w.batch_seq").alias("_ingest_seq")
    )


def stage_heroes_once(stg_heroes: DataFrame, hero_docs: DataFrame) -> DataFrame:
    """The first landed hero list, or nothing when a hero list is already staged."""
    if not stg_heroes.isEmpty():
        return first_hero_list(hero_docs).limit(0)
    return first_hero_list(hero_docs)


# ---------------------------------------------------------------- players


def profile_problem(profiles: DataFrame) -> Column:
    """check_types problem of a parsed player document (see ``quality.check_types``)."""
    p = F.col("profile")
    bad = any_true(
        *(bad_bigint(p[f]) for f in ["account_id", "last_login", "full_history_time", "last_match_time"]),
        bad_bool(p["is_pro"]),
    )
    return (
        F.when(~F.col("is_json"), F.lit("malformed"))
        .when(bad, F.lit("bad_value"))
        .when(F.coalesce(F.length(p["loccountrycode"]) > 2, F.lit(False)), F.lit("too_long"))
    )


def landed_profile_candidates(player_docs: DataFrame) -> DataFrame:
    """account_id, raw_json, _ingest_seq: each account's first valid landed profile."""
    profiles = player_profiles(player_docs)
    good = profiles.withColumn("_problem", profile_problem(profiles)).where(
        F.col("_problem").isNull() & identified(F.col("profile_account_id"))
    )
    return first_landing_per_key(good, F.col("profile_account_id"), "account_id")


def discover_players(valid_matches: DataFrame) -> DataFrame:
    """Each identified account's first sighting in a roster and the profile it implies.

    First sighting: smallest (staged batch, start_time with NULL last,
    match_id, roster position).  personaname is 'Unknown' when the key is
    absent and NULL when it is JSON null; name falls back to the emitted
    personaname when absent.  Output: account_id, personaname, name,
    first_match_id, batch_seq.
    """
    e = F.col("e")
    entries = valid_matches.select("match_id", "batch_seq", "start_time", F.explode("roster").alias("e")).where(
        identified(e["account_id"])
    )
    first = F.min(
        F.struct(
            F.col("batch_seq"),
            F.col("start_time").isNull().alias("st_null"),
            F.col("start_time"),
            F.col("match_id"),
            e["pos"].alias("pos"),
            e["personaname_state"].alias("ps"),
            e["personaname"].alias("personaname"),
            e["name_state"].alias("ns"),
            e["name"].alias("name"),
        )
    ).alias("f")
    firsts = entries.groupBy(e["account_id"].alias("account_id")).agg(first)
    personaname = F.when(F.col("f.ps") == "absent", F.lit("Unknown")).otherwise(F.col("f.personaname"))
    name = F.when(F.col("f.ns") == "absent", personaname).otherwise(F.col("f.name"))
    return firsts.select(
        "account_id",
        personaname.alias("personaname"),
        name.alias("name"),
        F.col("f.match_id").alias("first_match_id"),
        F.col("f.batch_seq").alias("batch_seq"),
    )


def discovered_profile_json(discovered: DataFrame) -> Column:
    """The profile document the loader stages for a discovered account, nulls kept."""
    profile = F.struct(
        F.col("account_id").alias("account_id"),
        F.col("personaname").alias("personaname"),
        F.col("name").alias("name"),
    )
    return F.to_json(F.struct(profile.alias("profile")), {"ignoreNullFields": "false"})


def player_candidates(landed: DataFrame, discovered: DataFrame) -> DataFrame:
    """account_id, origin, raw_json, _ingest_seq: one profile per account.

    A valid landed profile wins if it landed no later than the account's
    first sighting; otherwise the discovered profile is staged.
    """
    lnd = landed.select(
        "account_id", F.col("raw_json").alias("l_raw"), F.col("_ingest_seq").alias("l_seq")
    )
    dsc = discovered.select(
        "account_id", discovered_profile_json(discovered).alias("d_raw"), F.col("batch_seq").alias("d_seq")
    )
    both = lnd.join(dsc, "account_id", "full_outer")
    use_landed = F.col("l_seq").isNotNull() & (F.col("d_seq").isNull() | (F.col("l_seq") <= F.col("d_seq")))
    return both.select(
        "account_id",
        F.when(use_landed, F.lit("landed")).otherwise(F.lit("discovered")).alias("origin"),
        F.when(use_landed, F.col("l_raw")).otherwise(F.col("d_raw")).alias("raw_json"),
        F.when(use_landed, F.col("l_seq")).otherwise(F.col("d_seq")).alias("_ingest_seq"),
    ).where(identified(F.col("account_id")) & (F.col("account_id") != F.lit(ANONYMOUS_ACCOUNT)))


def stage_new_players(stg_players: DataFrame, player_docs: DataFrame, valid_matches: DataFrame) -> DataFrame:
    """Profiles to append for accounts not staged yet."""
    cands = player_candidates(landed_profile_candidates(player_docs), discover_players(valid_matches))
    return unseen(cands, stg_players, "account_id")
