"""Declared schemas: landed document tables, JSON documents and warehouse tables.

Nothing is inferred.  JSON documents are parsed with the DDL strings below:
scalar leaves as STRING (cast later, see ``functions.casts``), boolean and
name leaves as VARIANT (to tell JSON true from "true", and absent from null).
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed tables

LANDED = {
    "match_docs": T.StructType(
        [
            T.StructField("match_id", T.LongType()),
            T.StructField("feed_team_id", T.LongType()),
            T.StructField("batch_seq", T.LongType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("raw_json", T.StringType()),
        ]
    ),
    "history_docs": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("team_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("raw_json", T.StringType()),
        ]
    ),
    "player_docs": T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("batch_seq", T.LongType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("raw_json", T.StringType()),
        ]
    ),
    "team_docs": T.StructType(
        [
            T.StructField("team_id", T.LongType()),
            T.StructField("batch_seq", T.LongType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("raw_json", T.StringType()),
        ]
    ),
    "hero_docs": T.StructType(
        [
            T.StructField("batch_seq", T.LongType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("raw_json", T.StringType()),
        ]
    ),
}

# ---------------------------------------------------------------- JSON documents

# Integer leaves of a match document and their SQL types.
MATCH_BIGINT_FIELDS = ["match_id", "start_time"]
MATCH_INT_FIELDS = [
    "duration",
    "game_mode",
    "radiant_team_id",
    "dire_team_id",
    "first_blood_time",
    "version",
    "patch",
    "radiant_score",
    "dire_score",
    "tower_status_radiant",
    "tower_status_dire",
    "barracks_status_radiant",
    "barracks_status_dire",
]
# Integer leaves of a roster entry (account_id is BIGINT, the rest INT).
ROSTER_INT_FIELDS = [
    "hero_id",
    "player_slot",
    "kills",
    "deaths",
    "assists",
    "total_gold",
    "total_xp",
    "tower_kills",
    "ancient_kills",
    "roshan_kills",
    "hero_damage",
    "actions_per_min",
    "item_0",
    "item_1",
    "item_2",
    "item_3",
    "item_4",
    "item_5",
]

ROSTER_ENTRY_DDL = (
    "STRUCT<account_id: STRING, personaname: VARIANT, name: VARIANT, "
    + ", ".join(f"{f}: STRING" for f in ROSTER_INT_FIELDS)
    + ">"
)

MATCH_DOC_DDL = (
    ", ".join(f"{f} STRING" for f in MATCH_BIGINT_FIELDS + MATCH_INT_FIELDS)
    + ", radiant_win VARIANT, teamfights STRING"
    + f", players ARRAY<{ROSTER_ENTRY_DDL}>"
    + ", _corrupt_record STRING"
)

MATCH_ID_DDL = "match_id STRING, _corrupt_record STRING"

PROFILE_BIGINT_FIELDS = ["account_id", "last_login", "full_history_time", "last_match_time"]
PLAYER_DOC_DDL = (
    "profile STRUCT<account_id: STRING, personaname: STRING, name: STRING, is_pro: VARIANT, "
    "last_login: STRING, full_history_time: STRING, last_match_time: STRING, "
    "loccountrycode: STRING, profileurl: STRING>, _corrupt_record STRING"
)

TEAM_DOC_DDL = "team_id STRING, name STRING, _corrupt_record STRING"

HERO_DDL = "STRUCT<id: STRING, localized_name: STRING, primary_attr: STRING>"

HISTORY_ENTRY_DDL = "STRUCT<match_id: STRING, start_time: STRING>"

# Account id the feed uses for anonymous players.
ANONYMOUS_ACCOUNT = 4294967295

# ---------------------------------------------------------------- warehouse tables


STAT_COLUMNS = [
    "total_matches",
    "win_count",
    "loss_count",
    "avg_match_gold",
    "avg_match_xp",
    "avg_match_kills",
    "avg_match_deaths",
    "avg_match_kda",
]

PLAYER_FACT_COLUMNS = [
    "match_id",
    "account_id",
    "hero_id",
    "start_time",
    "team_id",
    "win_flag",
    "kda",
    "kills",
    "deaths",
    "assists",
    "total_gold",
    "total_xp",
    "objectives",
    "tower_kills",
    "ancient_kills",
    "hero_kills",
    "hero_damage",
    "actions_per_minute",
    "item_0",
    "item_1",
    "item_2",
    "item_3",
    "item_4",
    "item_5",
]

TABLE_DDL = {
    "stg_matches": "match_id BIGINT, raw_json STRING, _ingest_seq BIGINT",
    "stg_players": "account_id BIGINT, origin STRING, raw_json STRING, _ingest_seq BIGINT",
    "stg_teams": "team_key STRING, raw_json STRING, _ingest_seq BIGINT",
    "stg_heroes": "raw_json STRING, _ingest_seq BIGINT",
    "dim_players": (
        "account_id BIGINT, player_name STRING, is_pro BOOLEAN, last_login TIMESTAMP_NTZ, "
        "full_history_time TIMESTAMP_NTZ, country_code STRING, last_match_time TIMESTAMP_NTZ, profileurl STRING"
    ),
    "dim_heroes": "hero_id INT, hero_name STRING, hero_main_role STRING",
    "dim_teams": (
        "team_id INT, team_name STRING, region STRING, total_matches INT, win_count INT, loss_count INT, "
        "avg_match_gold INT, avg_match_xp INT, avg_match_kills INT, avg_match_deaths INT, avg_match_kda DOUBLE"
    ),
    "fact_matches": (
        "match_id BIGINT, start_time BIGINT, duration INT, game_mode INT, radiant_team_id INT, dire_team_id INT, "
        "first_blood_time INT, team_fights INT, radiant_win BOOLEAN, version INT, patch INT"
    ),
    "fact_team_match_stats": (
        "match_id BIGINT, team_id INT, total_kills INT, total_deaths INT, total_assists INT, gold_earned INT, "
        "gold_spent INT, xp_earned INT, tower_kills INT, roshan_kills INT, win_flag BOOLEAN"
    ),
    "fact_player_match_stats": (
        "match_id BIGINT, account_id BIGINT, hero_id INT, start_time BIGINT, team_id INT, win_flag BOOLEAN, "
        "kda DOUBLE, kills INT, deaths INT, assists INT, total_gold INT, total_xp INT, objectives INT, "
        "tower_kills INT, ancient_kills INT, hero_kills INT, hero_damage INT, actions_per_minute INT, "
        "item_0 INT, item_1 INT, item_2 INT, item_3 INT, item_4 INT, item_5 INT"
    ),
    # Matches kept out of every fact, with the raw document kept for repair.
    "quarantine": "match_id BIGINT, batch_seq BIGINT, problem STRING, raw_json STRING",
    # Landed documents that fail their types, as found by check_types.
    "rejected_documents": "source STRING, batch_seq BIGINT, raw_json STRING, problem STRING",
    # Every staged match parsed once and typed, with its problem (NULL when valid).
    "parsed_matches": (
        "match_id BIGINT, batch_seq BIGINT, is_json BOOLEAN, start_time BIGINT, "
        + ", ".join(f"{f} INT" for f in MATCH_INT_FIELDS)
        + ", radiant_win BOOLEAN, team_fights INT, roster ARRAY<STRUCT<pos: INT, account_id: BIGINT, "
        + "personaname_state: STRING, personaname: STRING, name_state: STRING, name: STRING, "
        + ", ".join(f"{f}: INT" for f in ROSTER_INT_FIELDS)
        + ">>, bad_value BOOLEAN, problem STRING"
    ),
    # Micro-batches of a stream already published, for exactly-once replays.
    "stream_commits": "stream STRING, epoch BIGINT",
    # Ranges of landing batches taken back out; loads skip them.
    "retracted_batches": "first_batch BIGINT, last_batch BIGINT",
    # Landed documents appended verbatim, in landing order.
    "stg_documents": "raw_json STRING, _ingest_seq BIGINT",
    # Running per-team sums behind the rounded statistics of dim_teams.
    "team_stat_totals": (
        "team_id INT, n BIGINT, wins BIGINT, losses BIGINT, gold_sum BIGINT, gold_n BIGINT, xp_sum BIGINT, "
        "xp_n BIGINT, kills_sum BIGINT, kills_n BIGINT, deaths_sum BIGINT, deaths_n BIGINT, "
        "assists_sum BIGINT, assists_n BIGINT"
    ),
}

# The ten tables of the star schema and its staging area.
CORE_TABLES = [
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
]

# Sort order of rows inside each compacted file, so Parquet min/max statistics
# let scans that filter on a team or account skip row groups.
TABLE_SORT = {
    "stg_matches": ["match_id"],
    "stg_players": ["account_id"],
    "parsed_matches": ["match_id"],
    "fact_team_match_stats": ["team_id", "match_id"],
    "fact_player_match_stats": ["team_id", "account_id"],
    "fact_matches": ["match_id"],
    "dim_players": ["account_id"],
}

PRIMARY_KEYS = {
    "stg_matches": ["match_id"],
    "dim_players": ["account_id"],
    "dim_heroes": ["hero_id"],
    "dim_teams": ["team_id"],
    "fact_matches": ["match_id"],
    "fact_team_match_stats": ["match_id", "team_id"],
    "fact_player_match_stats": ["match_id", "account_id"],
}

# (check name, child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("fk_team_facts_match", "fact_team_match_stats", "match_id", "fact_matches", "match_id"),
    ("fk_team_facts_team", "fact_team_match_stats", "team_id", "dim_teams", "team_id"),
    ("fk_player_facts_match", "fact_player_match_stats", "match_id", "fact_matches", "match_id"),
    ("fk_player_facts_player", "fact_player_match_stats", "account_id", "dim_players", "account_id"),
    ("fk_player_facts_hero", "fact_player_match_stats", "hero_id", "dim_heroes", "hero_id"),
    ("fk_player_facts_team", "fact_player_match_stats", "team_id", "dim_teams", "team_id"),
]


def table_schema(name: str) -> T.StructType:
    """StructType of a warehouse table (needs an active Spark session to parse the DDL)."""
    return T.StructType.fromDDL(TABLE_DDL[name])
