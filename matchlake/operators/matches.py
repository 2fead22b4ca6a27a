"""The single parse of a match document, and match validity.

``parse_match_documents`` turns ``(batch_seq, raw_json)`` rows into typed
match rows whose roster is an array of typed entries.  Every landed match is
parsed once: the same rows give the type problems of landed documents, the
staging key, and the typed staged matches.  Everything the facts need is
then computed from this parse with array functions, so a roster is never
exploded and re-grouped to get team sums.

``classify_matches`` adds ``problem``: why a staged match is kept out of all
facts, in this order of precedence:

* ``bad_value``: a used field is present, not null and not castable;
* ``duplicate_account``: one identified account appears twice in the roster;
* ``same_team``: both sides name the same positive team id;
* ``unknown_hero``: an identified player has a hero id missing from the hero dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.casts import (
    any_true,
    bad_bool,
    bigint_of,
    bool_of,
    int_of,
    text_of,
    text_state,
)
from matchlake.schemas import (
    ANONYMOUS_ACCOUNT,
    MATCH_BIGINT_FIELDS,
    MATCH_DOC_DDL,
    MATCH_INT_FIELDS,
    ROSTER_ENTRY_DDL,
    ROSTER_INT_FIELDS,
)
from matchlake.sources.documents import STRICT, all_elements, is_object

ROSTER_TYPE = (
    "struct<pos: INT, account_id: BIGINT, personaname_state: STRING, personaname: STRING, "
    "name_state: STRING, name: STRING, " + ", ".join(f"{f}: INT" for f in ROSTER_INT_FIELDS) + ">"
)


def identified(account: Column) -> Column:
    """A roster account that names a real player: not NULL, not 0, not the anonymous id."""
    return account.isNotNull() & (account != F.lit(0)) & (account != F.lit(ANONYMOUS_ACCOUNT))


def _count_present(cols: list[Column]) -> Column:
    return sum((c.isNotNull().cast("int") for c in cols), F.lit(0))


def _typed_entry(p: Column, i: Column) -> Column:
    fields = [
        i.cast("int").alias("pos"),
        bigint_of(p["account_id"]).alias("account_id"),
        text_state(p["personaname"]).alias("personaname_state"),
        text_of(p["personaname"]).alias("personaname"),
        text_state(p["name"]).alias("name_state"),
        text_of(p["name"]).alias("name"),
    ]
    fields += [int_of(p[f]).alias(f) for f in ROSTER_INT_FIELDS]
    texts = [p["account_id"]] + [p[f] for f in ROSTER_INT_FIELDS]
    return F.struct(*fields, _count_present(texts).alias("_n_text"))


def _entry_is_bad(e: Column) -> Column:
    """Some leaf was present and not null but its typed value is NULL."""
    return e["_n_text"] != _count_present([e["account_id"]] + [e[f] for f in ROSTER_INT_FIELDS])


def spread(docs: DataFrame) -> DataFrame:
    """Spread documents over all cores when they come from fewer files than that.

    Large landings have many files and are left alone; a small landing in one
    file would otherwise be parsed by a single task.  They are dealt by their hash, since Spark
    sorts rows that it deals in turn, and a task may read more documents than its memory holds.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(cores, F.xxhash64(*docs.columns)) if len(docs.inputFiles()) < cores else docs


def parse_match_documents(docs: DataFrame) -> DataFrame:
    """Parse match documents (batch_seq, raw_json, ...) once, with typed fields.

    Adds is_json, doc_match_id, start_time, the INT match fields,
    radiant_win, team_fights, roster (typed entries with ``pos``) and
    ``bad_value`` (a used field present, not null and not castable); other
    input columns are kept.
    """
    j = F.col("_j")
    texts = [j[f] for f in MATCH_BIGINT_FIELDS + MATCH_INT_FIELDS]
    values = [F.col("doc_match_id"), F.col("start_time")] + [F.col(f) for f in MATCH_INT_FIELDS]
    keep = [c for c in docs.columns if c != "raw_json"]
    players = all_elements(
        j["players"], F.from_json(F.col("raw_json"), "players ARRAY<STRING>", STRICT)["players"], ROSTER_ENTRY_DDL
    )
    parsed = docs.withColumn("_j", F.from_json(F.col("raw_json"), MATCH_DOC_DDL, STRICT)).select(
        *keep,
        "raw_json",
        is_object(j, F.col("raw_json")).alias("is_json"),
        bigint_of(j["match_id"]).alias("doc_match_id"),
        bigint_of(j["start_time"]).alias("start_time"),
        *(int_of(j[f]).alias(f) for f in MATCH_INT_FIELDS),
        bool_of(j["radiant_win"]).alias("radiant_win"),
        bad_bool(j["radiant_win"]).alias("_bad_win"),
        F.json_array_length(j["teamfights"]).cast("int").alias("team_fights"),
        F.transform(players, _typed_entry).alias("_roster"),
        _count_present(texts).alias("_n_text"),
    )
    bad = any_true(
        F.col("_n_text") != _count_present(values),
        F.col("_bad_win"),
        F.exists(F.col("_roster"), _entry_is_bad),
    )
    roster = F.coalesce(
        F.transform(F.col("_roster"), lambda e: e.dropFields("_n_text")),
        F.array().cast(f"array<{ROSTER_TYPE}>"),
    )
    return (
        parsed.withColumn("bad_value", F.col("is_json") & bad)
        .withColumn("roster", roster)
        .drop("_roster", "_n_text", "_bad_win")
    )


PARSED_COLUMNS = ["start_time", *MATCH_INT_FIELDS, "radiant_win", "team_fights", "roster", "bad_value"]


def typed_matches(parsed: DataFrame) -> DataFrame:
    """Parsed documents in the shape of the parsed_matches table (keyed by match_id)."""
    return parsed.select(F.col("doc_match_id").alias("match_id"), "batch_seq", "is_json", *PARSED_COLUMNS)


def parse_matches(staged: DataFrame) -> DataFrame:
    """Typed rows of staged matches (match_id, raw_json, _ingest_seq)."""
    docs = staged.select(F.col("_ingest_seq").alias("batch_seq"), "raw_json")
    return typed_matches(parse_match_documents(docs))


def _identified_ids(roster: Column) -> Column:
    return F.transform(F.filter(roster, lambda e: identified(e["account_id"])), lambda e: e["account_id"])


def classify_matches(parsed: DataFrame, dim_heroes: DataFrame) -> DataFrame:
    """Add ``problem`` (NULL for a valid match) to parsed matches.

    The ids of the hero dimension, some hundred at most, go to every task as one array, so no match is moved.
    """
    roster = F.col("roster")
    ids = _identified_ids(roster)
    duplicate = F.size(ids) != F.size(F.array_distinct(ids))
    same_team = (F.col("radiant_team_id") == F.col("dire_team_id")) & (F.col("radiant_team_id") > 0)

    known = dim_heroes.agg(F.collect_set("hero_id").alias("_heroes"))
    unknown = F.exists(
        roster,
        lambda e: identified(e["account_id"]) & e["hero_id"].isNotNull() & ~F.array_contains(F.col("_heroes"), e["hero_id"]),
    )

    problem = (
        F.when(F.col("bad_value"), F.lit("bad_value"))
        .when(duplicate, F.lit("duplicate_account"))
        .when(F.coalesce(same_team, F.lit(False)), F.lit("same_team"))
        .when(unknown, F.lit("unknown_hero"))
    )
    return parsed.crossJoin(F.broadcast(known)).withColumn("problem", problem).drop("_heroes")
