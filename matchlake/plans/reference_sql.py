"""Reference SQL (DuckDB) stating what the core queries return.

Each query is written directly over the landed tables (``match_docs``,
``player_docs``, ``team_docs``, ``hero_docs``, ``history_docs``) with DuckDB's
JSON functions: a second, independent statement of the warehouse rules, used
by the tests to check the Spark jobs.  The shared ``WITH`` chain below stages,
parses and validates the matches; each query adds its final ``SELECT``.
Parameters are the jobs' defaults.
"""

from __future__ import annotations

from matchlake.schemas import MATCH_INT_FIELDS, ROSTER_INT_FIELDS

# White space allowed around integer text, and the characters trimmed off it.
_WS = r"[\t\n\x0B\f\r ]*"
_TRIM = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _int(text: str, sql_type: str = "INTEGER") -> str:
    """Integer text rule: optional white space and sign, decimal digits, within range."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_WS}[+-]?[0-9]+{_WS}') "
        f"THEN TRY_CAST(trim({text}, {_TRIM}) AS {sql_type}) END)"
    )


def _field(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '$.{path}')"


def _bad(doc: str, path: str, sql_type: str = "INTEGER") -> str:
    t = _field(doc, path)
    return f"({t} IS NOT NULL AND {_int(t, sql_type)} IS NULL)"


_MATCH_TYPED = ",\n    ".join(f"{_int(_field('raw_json', f))} AS {f}" for f in MATCH_INT_FIELDS)
_MATCH_BAD = " OR ".join(
    [_bad("raw_json", "match_id", "BIGINT"), _bad("raw_json", "start_time", "BIGINT")]
    + [_bad("raw_json", f) for f in MATCH_INT_FIELDS]
    + ["coalesce(json_type(raw_json, '$.radiant_win') NOT IN ('BOOLEAN', 'NULL'), false)"]
)
_ENTRY_TYPED = ",\n    ".join(f"{_int(_field('p', f))} AS {f}" for f in ROSTER_INT_FIELDS)
_ENTRY_BAD = " OR ".join([_bad("p", "account_id", "BIGINT")] + [_bad("p", f) for f in ROSTER_INT_FIELDS])

WAREHOUSE_CTES = f"""
md AS (
  SELECT match_id AS landed_match_id, batch_seq, raw_json,
    CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_json
  FROM landed_matches
),
md_keyed AS (
  SELECT *, CASE WHEN is_json THEN {_int(_field('raw_json', 'match_id'), 'BIGINT')} END AS doc_match_id FROM md
),
stg_matches AS (
  SELECT doc_match_id AS match_id, raw_json, batch_seq AS _ingest_seq
  FROM md_keyed WHERE is_json AND doc_match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_match_id ORDER BY batch_seq, raw_json DESC) = 1
),
hero_list AS (
  SELECT raw_json, batch_seq AS _ingest_seq FROM landed_heroes ORDER BY batch_seq LIMIT 1
),
hero_elements AS (
  SELECT unnest(json_extract(raw_json, '$[*]')) AS h, generate_subscripts(json_extract(raw_json, '$[*]'), 1) - 1 AS pos
  FROM hero_list
),
dim_heroes AS (
  SELECT hero_id, hero_name, hero_main_role FROM (
    SELECT {_int(_field('h', 'id'))} AS hero_id, {_field('h', 'localized_name')} AS hero_name,
      {_field('h', 'primary_attr')} AS hero_main_role, pos
    FROM hero_elements)
  WHERE hero_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY pos) = 1
),
sm AS (
  SELECT match_id, _ingest_seq AS batch_seq, raw_json,
    {_int(_field('raw_json', 'start_time'), 'BIGINT')} AS start_time,
    {_MATCH_TYPED},
    CASE WHEN json_type(raw_json, '$.radiant_win') = 'BOOLEAN' THEN {_field('raw_json', 'radiant_win')} = 'true' END AS radiant_win,
    CASE WHEN json_type(raw_json, '$.teamfights') = 'ARRAY' THEN json_array_length(raw_json, '$.teamfights')::INTEGER END AS team_fights,
    ({_MATCH_BAD}) AS scalar_bad
  FROM stg_matches
),
entries AS (
  SELECT match_id, batch_seq, start_time, unnest(ps) AS p, (generate_subscripts(ps, 1) - 1)::INTEGER AS pos
  FROM (SELECT match_id, batch_seq, start_time, json_extract(raw_json, '$.players[*]') AS ps FROM sm)
),
entries_typed AS (
  SELECT match_id, batch_seq, start_time, pos,
    {_int(_field('p', 'account_id'), 'BIGINT')} AS account_id,
    CASE WHEN json_type(p, '$.personaname') IS NULL THEN 'absent' WHEN json_type(p, '$.personaname') = 'NULL' THEN 'null' ELSE 'value' END AS ps,
    {_field('p', 'personaname')} AS personaname,
    CASE WHEN json_type(p, '$.name') IS NULL THEN 'absent' WHEN json_type(p, '$.name') = 'NULL' THEN 'null' ELSE 'value' END AS ns,
    {_field('p', 'name')} AS name,
    {_ENTRY_TYPED},
    ({_ENTRY_BAD}) AS entry_bad
  FROM entries
),
entries_flagged AS (
  SELECT e.*,
    (account_id IS NOT NULL AND account_id <> 0 AND account_id <> 4294967295) AS ident,
    (e.hero_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_heroes h WHERE h.hero_id = e.hero_id)) AS hero_unknown
  FROM entries_typed e
),
roster_checks AS (
  SELECT match_id,
    bool_or(entry_bad) AS roster_bad,
    count(account_id) FILTER (WHERE ident) AS n_ident,
    count(DISTINCT account_id) FILTER (WHERE ident) AS n_distinct,
    coalesce(bool_or(ident AND hero_unknown), false) AS unknown_hero,
    sum(coalesce(assists, 0)) FILTER (WHERE player_slot < 128) AS r_assists,
    sum(coalesce(total_gold, 0)) FILTER (WHERE player_slot < 128) AS r_gold,
    sum(coalesce(total_xp, 0)) FILTER (WHERE player_slot < 128) AS r_xp,
    sum(coalesce(assists, 0)) FILTER (WHERE player_slot >= 128) AS d_assists,
    sum(coalesce(total_gold, 0)) FILTER (WHERE player_slot >= 128) AS d_gold,
    sum(coalesce(total_xp, 0)) FILTER (WHERE player_slot >= 128) AS d_xp
  FROM entries_flagged GROUP BY match_id
),
classified AS (
  SELECT sm.*, rc.r_assists, rc.r_gold, rc.r_xp, rc.d_assists, rc.d_gold, rc.d_xp,
    CASE
      WHEN sm.scalar_bad OR coalesce(rc.roster_bad, false) THEN 'bad_value'
      WHEN coalesce(rc.n_ident > rc.n_distinct, false) THEN 'duplicate_account'
      WHEN sm.radiant_team_id = sm.dire_team_id AND sm.radiant_team_id > 0 THEN 'same_team'
      WHEN coalesce(rc.unknown_hero, false) THEN 'unknown_hero'
    END AS problem
  FROM sm LEFT JOIN roster_checks rc USING (match_id)
),
valid AS (SELECT * FROM classified WHERE problem IS NULL),
fact_matches AS (
  SELECT match_id, start_time, duration, game_mode, radiant_team_id, dire_team_id, first_blood_time,
    team_fights, radiant_win, version, patch
  FROM valid
),
fact_team_match_stats AS (
  SELECT match_id, radiant_team_id AS team_id, radiant_score AS total_kills, dire_score AS total_deaths,
    coalesce(r_assists, 0)::INTEGER AS total_assists, coalesce(r_gold, 0)::INTEGER AS gold_earned,
    floor(coalesce(r_gold, 0) * 85 / 100)::INTEGER AS gold_spent, coalesce(r_xp, 0)::INTEGER AS xp_earned,
    tower_status_radiant AS tower_kills, barracks_status_radiant AS roshan_kills, radiant_win AS win_flag
  FROM valid WHERE radiant_team_id > 0
  UNION ALL
  SELECT match_id, dire_team_id, dire_score, radiant_score,
    coalesce(d_assists, 0)::INTEGER, coalesce(d_gold, 0)::INTEGER,
    floor(coalesce(d_gold, 0) * 85 / 100)::INTEGER, coalesce(d_xp, 0)::INTEGER,
    tower_status_dire, barracks_status_dire, NOT radiant_win
  FROM valid WHERE dire_team_id > 0
),
valid_entries AS (
  SELECT e.*, v.radiant_team_id, v.dire_team_id, v.radiant_win
  FROM entries_flagged e JOIN valid v USING (match_id)
),
fact_player_match_stats AS (
  SELECT match_id, account_id, hero_id, start_time,
    CASE WHEN player_slot < 128 THEN radiant_team_id ELSE dire_team_id END AS team_id,
    CASE WHEN player_slot < 128 THEN radiant_win ELSE NOT radiant_win END AS win_flag,
    CASE WHEN deaths = 0 THEN (kills::BIGINT + assists)::DOUBLE
      ELSE sign((kills::BIGINT + assists) * deaths)
        * ((200 * abs(kills::BIGINT + assists) + abs(deaths)) // (2 * abs(deaths))) / 100.0 END AS kda,
    kills, deaths, assists, total_gold, total_xp,
    (coalesce(tower_kills, 0) + coalesce(ancient_kills, 0) + coalesce(roshan_kills, 0))::INTEGER AS objectives,
    coalesce(tower_kills, 0) AS tower_kills, coalesce(ancient_kills, 0) AS ancient_kills, kills AS hero_kills,
    coalesce(hero_damage, 0) AS hero_damage, coalesce(actions_per_min, 0) AS actions_per_minute,
    coalesce(item_0, 0) AS item_0, coalesce(item_1, 0) AS item_1, coalesce(item_2, 0) AS item_2,
    coalesce(item_3, 0) AS item_3, coalesce(item_4, 0) AS item_4, coalesce(item_5, 0) AS item_5
  FROM valid_entries WHERE ident
),
discovered AS (
  SELECT account_id, batch_seq,
    CASE WHEN ps = 'absent' THEN 'Unknown' ELSE personaname END AS personaname,
    CASE WHEN ns = 'absent' THEN (CASE WHEN ps = 'absent' THEN 'Unknown' ELSE personaname END) ELSE name END AS name,
    match_id AS first_match_id
  FROM valid_entries WHERE ident
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY batch_seq, start_time NULLS LAST, match_id, pos) = 1
),
pd AS (
  SELECT batch_seq, raw_json,
    CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_json
  FROM landed_players
),
pd_problems AS (
  SELECT *,
    CASE WHEN NOT is_json THEN 'malformed'
      WHEN {_bad('raw_json', 'profile.account_id', 'BIGINT')} OR {_bad('raw_json', 'profile.last_login', 'BIGINT')}
        OR {_bad('raw_json', 'profile.full_history_time', 'BIGINT')} OR {_bad('raw_json', 'profile.last_match_time', 'BIGINT')}
        OR coalesce(json_type(raw_json, '$.profile.is_pro') NOT IN ('BOOLEAN', 'NULL'), false) THEN 'bad_value'
      WHEN length({_field('raw_json', 'profile.loccountrycode')}) > 2 THEN 'too_long'
    END AS problem,
    CASE WHEN is_json THEN {_int(_field('raw_json', 'profile.account_id'), 'BIGINT')} END AS profile_account_id
  FROM pd
),
landed_profiles AS (
  SELECT profile_account_id AS account_id, batch_seq, raw_json FROM pd_problems
  WHERE problem IS NULL AND profile_account_id IS NOT NULL AND profile_account_id <> 0 AND profile_account_id <> 4294967295
  QUALIFY row_number() OVER (PARTITION BY profile_account_id ORDER BY batch_seq, raw_json DESC) = 1
),
stg_players AS (
  SELECT coalesce(l.account_id, d.account_id) AS account_id,
    CASE WHEN l.account_id IS NOT NULL AND (d.account_id IS NULL OR l.batch_seq <= d.batch_seq) THEN 'landed' ELSE 'discovered' END AS origin,
    CASE WHEN l.account_id IS NOT NULL AND (d.account_id IS NULL OR l.batch_seq <= d.batch_seq) THEN l.batch_seq ELSE d.batch_seq END AS _ingest_seq,
    l.raw_json AS landed_json, d.personaname AS d_personaname
  FROM landed_profiles l FULL OUTER JOIN discovered d USING (account_id)
),
dim_players AS (
  SELECT account_id,
    CASE WHEN origin = 'landed' THEN coalesce({_field('landed_json', 'profile.personaname')}, 'Unknown Player')
      ELSE coalesce(d_personaname, 'Unknown Player') END AS player_name,
    CASE WHEN origin = 'landed' AND json_type(landed_json, '$.profile.is_pro') = 'BOOLEAN'
      THEN {_field('landed_json', 'profile.is_pro')} = 'true' END AS is_pro,
    CASE WHEN origin = 'landed' THEN make_timestamp({_int(_field('landed_json', 'profile.last_login'), 'BIGINT')} * 1000000) END AS last_login,
    CASE WHEN origin = 'landed' THEN make_timestamp({_int(_field('landed_json', 'profile.full_history_time'), 'BIGINT')} * 1000000) END AS full_history_time,
    CASE WHEN origin = 'landed' THEN {_field('landed_json', 'profile.loccountrycode')} END AS country_code,
    CASE WHEN origin = 'landed' THEN make_timestamp({_int(_field('landed_json', 'profile.last_match_time'), 'BIGINT')} * 1000000) END AS last_match_time,
    CASE WHEN origin = 'landed' THEN {_field('landed_json', 'profile.profileurl')} END AS profileurl
  FROM stg_players
),
td AS (
  SELECT batch_seq, raw_json,
    CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_json
  FROM landed_teams
),
stg_teams AS (
  SELECT team_key, raw_json, batch_seq AS _ingest_seq FROM (
    SELECT batch_seq, raw_json, {_field('raw_json', 'team_id')} AS team_key FROM td WHERE is_json)
  WHERE team_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_key ORDER BY batch_seq, raw_json DESC) = 1
),
dim_teams AS (
  SELECT t.team_id, coalesce({_field('s.raw_json', 'name')}, 'Team ' || t.team_id::VARCHAR) AS team_name, 'unknown' AS region
  FROM (SELECT radiant_team_id AS team_id FROM fact_matches UNION SELECT dire_team_id FROM fact_matches) t
  LEFT JOIN stg_teams s ON s.team_key = t.team_id::VARCHAR
  WHERE t.team_id IS NOT NULL
),
team_means AS (
  SELECT team_id, count(*) AS n, count(*) FILTER (WHERE win_flag) AS wins, count(*) FILTER (WHERE NOT win_flag) AS losses,
    sign(sum(gold_earned)) * ((200 * abs(sum(gold_earned)) + count(gold_earned)) // (2 * count(gold_earned))) AS gold_h,
    sign(sum(xp_earned)) * ((200 * abs(sum(xp_earned)) + count(xp_earned)) // (2 * count(xp_earned))) AS xp_h,
    sign(sum(total_kills)) * ((200 * abs(sum(total_kills)) + count(total_kills)) // (2 * count(total_kills))) AS kills_h,
    sign(sum(total_deaths)) * ((200 * abs(sum(total_deaths)) + count(total_deaths)) // (2 * count(total_deaths))) AS deaths_h,
    sign(sum(total_assists)) * ((200 * abs(sum(total_assists)) + count(total_assists)) // (2 * count(total_assists))) AS assists_h
  FROM fact_team_match_stats GROUP BY team_id
),
dim_teams_stats AS (
  SELECT t.team_id, t.team_name, t.region, m.n::INTEGER AS total_matches, m.wins::INTEGER AS win_count,
    m.losses::INTEGER AS loss_count,
    (sign(m.gold_h) * ((abs(m.gold_h) * 2 + 100) // 200))::INTEGER AS avg_match_gold,
    (sign(m.xp_h) * ((abs(m.xp_h) * 2 + 100) // 200))::INTEGER AS avg_match_xp,
    (sign(m.kills_h) * ((abs(m.kills_h) * 2 + 100) // 200))::INTEGER AS avg_match_kills,
    (sign(m.deaths_h) * ((abs(m.deaths_h) * 2 + 100) // 200))::INTEGER AS avg_match_deaths,
    CASE WHEN m.deaths_h = 0 THEN m.kills_h / 100.0 ELSE (m.kills_h + m.assists_h)::DOUBLE / m.deaths_h END AS avg_match_kda
  FROM dim_teams t LEFT JOIN team_means m USING (team_id)
)
"""


def _landed(cut: int | None) -> str:
    where = "" if cut is None else f" WHERE batch_seq <= {cut}"
    return ",\n".join(
        f"{alias} AS (SELECT * FROM {table}{where})"
        for alias, table in [
            ("landed_matches", "match_docs"),
            ("landed_players", "player_docs"),
            ("landed_teams", "team_docs"),
            ("landed_heroes", "hero_docs"),
        ]
    )


def _with(select: str, cut: int | None = None) -> str:
    """The warehouse chain over the landed batches <= ``cut`` (all when None), then ``select``."""
    return "WITH " + _landed(cut) + ",\n" + WAREHOUSE_CTES.strip() + "\n" + select.strip()


def _hundredths_to_decimal(h: str) -> str:
    return f"CAST(({h}) / 100 AS DECIMAL(10, 2))"


def _mean_kda() -> str:
    n = "sum(round(kda * 100)::BIGINT)"
    d = "count(kda)"
    return _hundredths_to_decimal(f"(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) END)::DECIMAL(20, 0)")


def _win_rate(wins: str, rows: str) -> str:
    return _hundredths_to_decimal(f"((20000 * {wins} + {rows}) // (2 * {rows}))::DECIMAL(20, 0)")


# Epoch second of 2026-07-01 00:00:00 UTC, the win-rate report's reference time, minus ten weeks.
_WIN_RATE_SINCE = 1782864000 - 10 * 604800

SELECTS = {
    "stage_new_matches": "SELECT match_id, raw_json, _ingest_seq FROM stg_matches",
    "stage_new_teams": "SELECT team_key, raw_json, _ingest_seq FROM stg_teams",
    "stage_heroes_once": "SELECT raw_json, _ingest_seq FROM hero_list",
    "stage_new_players": "SELECT account_id, origin, _ingest_seq FROM stg_players",
    "quarantine_load": "SELECT match_id, batch_seq, problem FROM classified WHERE problem IS NOT NULL",
    "dim_heroes": "SELECT * FROM dim_heroes",
    "dim_players": "SELECT * FROM dim_players",
    "dim_teams": "SELECT * FROM dim_teams",
    "dim_teams_stats": "SELECT * FROM dim_teams_stats",
    "refresh_team_statistics": "SELECT * FROM dim_teams_stats",
    "fact_matches": "SELECT * FROM fact_matches",
    "fact_team_match_stats": "SELECT * FROM fact_team_match_stats",
    "fact_player_match_stats": "SELECT * FROM fact_player_match_stats",
    "discover_players": "SELECT account_id, personaname, name, first_match_id FROM discovered",
    "roster_entries": """
SELECT match_id, pos, account_id, player_slot,
  CASE WHEN player_slot < 128 THEN 'radiant' WHEN player_slot >= 128 THEN 'dire' END AS side,
  hero_id, kills, deaths, assists, total_gold, total_xp
FROM valid_entries""",
    "match_sides": """
SELECT match_id, 'radiant' AS side, radiant_team_id AS team_id, dire_team_id AS opponent_id, radiant_score AS score,
  dire_score AS opponent_score, radiant_win AS win, start_time, duration FROM valid
UNION ALL
SELECT match_id, 'dire', dire_team_id, radiant_team_id, dire_score, radiant_score, NOT radiant_win, start_time, duration FROM valid""",
    "pending_matches": """
SELECT match_id FROM fact_matches WHERE match_id NOT IN (SELECT match_id FROM fact_team_match_stats)""",
    "audit_counts": """
SELECT 'fact_matches' AS metric, count(*) AS value FROM fact_matches
UNION ALL SELECT 'fact_team_match_stats', count(*) FROM fact_team_match_stats
UNION ALL SELECT 'fact_player_match_stats', count(*) FROM fact_player_match_stats
UNION ALL SELECT 'pending_team_facts', count(*) FROM fact_matches WHERE match_id NOT IN (SELECT match_id FROM fact_team_match_stats)""",
    "preview_player_facts": "SELECT * FROM fact_player_match_stats ORDER BY match_id, account_id LIMIT 10",
    "team_stats_from_players": """
SELECT m.match_id, s.team_id, s.total_kills, s.total_deaths, s.total_assists, s.gold_earned, 0::BIGINT AS gold_spent,
  s.xp_earned, s.tower_kills, 0::BIGINT AS roshan_kills, s.win_flag
FROM (SELECT match_id, count(*) AS n, sum(kills)::BIGINT AS total_kills, sum(deaths)::BIGINT AS total_deaths,
        sum(assists)::BIGINT AS total_assists, sum(total_gold)::BIGINT AS gold_earned, sum(total_xp)::BIGINT AS xp_earned,
        sum(tower_kills)::BIGINT AS tower_kills
      FROM fact_player_match_stats GROUP BY match_id HAVING count(*) <= 5) m
JOIN LATERAL (
  SELECT f.radiant_team_id AS team_id, m.total_kills, m.total_deaths, m.total_assists, m.gold_earned, m.xp_earned, m.tower_kills, f.radiant_win AS win_flag
  FROM fact_matches f WHERE f.match_id = m.match_id
  UNION ALL
  SELECT f.dire_team_id, m.total_kills, m.total_deaths, m.total_assists, m.gold_earned, m.xp_earned, m.tower_kills, NOT f.radiant_win
  FROM fact_matches f WHERE f.match_id = m.match_id
) s ON true""",
    "team_win_rate": f"""
SELECT t.team_name, {_win_rate("count(*) FILTER (WHERE f.win_flag)", "count(*)")} AS win_rate,
  count(DISTINCT f.match_id) AS matches_played
FROM fact_team_match_stats f JOIN dim_teams t USING (team_id) JOIN fact_matches m USING (match_id)
WHERE f.team_id = 7001 AND m.start_time >= {_WIN_RATE_SINCE}
GROUP BY t.team_name""",
    "avg_match_duration": """
SELECT t.team_name,
  (CASE WHEN count(m.duration) > 0 THEN sign(sum(m.duration)) * ((2 * abs(sum(m.duration)) + 60 * count(m.duration)) // (120 * count(m.duration))) END)::BIGINT AS avg_duration_minutes
FROM fact_team_match_stats f JOIN dim_teams t USING (team_id) JOIN fact_matches m USING (match_id)
WHERE f.team_id = 7001
GROUP BY t.team_name
ORDER BY avg_duration_minutes DESC NULLS FIRST, t.team_name""",
    "top_players_by_kda": f"""
SELECT p.player_name, {_mean_kda()} AS avg_kda
FROM fact_player_match_stats f JOIN dim_players p USING (account_id)
WHERE f.team_id = 7001
GROUP BY p.player_name
ORDER BY avg_kda DESC NULLS FIRST, p.player_name
LIMIT 3""",
    "kda_leaderboard": f"""
SELECT p.player_name, {_mean_kda()} AS avg_kda, count(*) AS matches_played
FROM fact_player_match_stats f JOIN dim_players p USING (account_id)
GROUP BY p.player_name
HAVING count(*) > 5
ORDER BY avg_kda DESC NULLS FIRST, p.player_name
LIMIT 10""",
    "hero_win_rate": f"""
SELECT h.hero_name, {_win_rate("count(*) FILTER (WHERE f.win_flag)", "count(*)")} AS win_rate, count(*) AS total_matches_played
FROM fact_player_match_stats f JOIN dim_heroes h USING (hero_id)
WHERE f.team_id = 7001
GROUP BY h.hero_name
HAVING count(*) >= 5
ORDER BY win_rate DESC NULLS FIRST, h.hero_name""",
    "late_match_report": """
SELECT v.match_id, v.start_time, v.batch_seq AS staged_batch, b.mark_before, b.mark_before - v.start_time AS lag_seconds
FROM valid v JOIN (
  SELECT batch_seq, coalesce(max(batch_max) OVER (ORDER BY batch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark_before
  FROM (SELECT batch_seq, max(start_time) AS batch_max FROM valid WHERE start_time IS NOT NULL GROUP BY batch_seq)
) b USING (batch_seq)
WHERE v.start_time IS NOT NULL AND v.start_time <= b.mark_before""",
    "relanded_match_changes": """
SELECT k.doc_match_id AS match_id, s._ingest_seq AS staged_batch, max(k.batch_seq) AS last_batch, count(DISTINCT k.raw_json) AS versions
FROM md_keyed k JOIN stg_matches s ON s.match_id = k.doc_match_id
WHERE k.doc_match_id IS NOT NULL
GROUP BY k.doc_match_id, s._ingest_seq
HAVING count(DISTINCT k.raw_json) > 1""",
    "read_match_documents": "SELECT batch_seq, raw_json, is_json, doc_match_id FROM md_keyed",
    "read_hero_lists": f"""
SELECT batch_seq, (generate_subscripts(l, 1) - 1)::INTEGER AS pos,
  {_int(_field('unnest(l)', 'id'))} AS hero_id,
  {_field('unnest(l)', 'localized_name')} AS localized_name,
  {_field('unnest(l)', 'primary_attr')} AS primary_attr
FROM (SELECT batch_seq, json_extract(raw_json, '$[*]') AS l FROM hero_docs)""",
    "read_history_lists": f"""
SELECT fetch_id, team_id, pos, {_int(_field('e', 'match_id'), 'BIGINT')} AS match_id,
  {_int(_field('e', 'start_time'), 'BIGINT')} AS start_time
FROM (SELECT fetch_id, team_id, unnest(l) AS e, (generate_subscripts(l, 1) - 1)::INTEGER AS pos
      FROM (SELECT fetch_id, team_id, json_extract(raw_json, '$[*]') AS l FROM history_docs))""",
    "head_to_head": """
SELECT least(radiant_team_id, dire_team_id) AS team_a, greatest(radiant_team_id, dire_team_id) AS team_b,
  count(*) AS matches,
  count(*) FILTER (WHERE (radiant_team_id < dire_team_id) = radiant_win) AS a_wins,
  count(*) FILTER (WHERE (radiant_team_id < dire_team_id) <> radiant_win) AS b_wins,
  count(*) FILTER (WHERE radiant_win IS NULL) AS undecided,
  max(start_time) AS last_start_time
FROM valid
WHERE radiant_team_id > 0 AND dire_team_id > 0 AND radiant_team_id <> dire_team_id
GROUP BY 1, 2""",
    "hero_pick_trends": f"""
SELECT p.hero_id, h.hero_name, m.patch, date_trunc('week', make_timestamp(p.start_time * 1000000))::DATE AS week_start,
  count(*) AS picks, count(*) FILTER (WHERE p.win_flag) AS wins,
  {_win_rate("count(*) FILTER (WHERE p.win_flag)", "count(*)")} AS win_rate
FROM fact_player_match_stats p JOIN fact_matches m USING (match_id) JOIN dim_heroes h ON h.hero_id = p.hero_id
WHERE p.start_time IS NOT NULL
GROUP BY p.hero_id, h.hero_name, m.patch, week_start""",
    "team_roster_stability": """
SELECT team_id, month, matches, core_appearances,
  CAST(((20000 * core_appearances + 5 * matches) // (10 * matches))::DECIMAL(20, 0) / 100 AS DECIMAL(10, 2)) AS core_share
FROM (
  SELECT c.team_id, c.month, m.matches, sum(c.n) AS core_appearances FROM (
    SELECT team_id, month, account_id, n FROM (
      SELECT team_id, date_trunc('month', make_timestamp(start_time * 1000000))::DATE AS month, account_id, count(*) AS n
      FROM fact_player_match_stats WHERE team_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY team_id, month ORDER BY n DESC, account_id) <= 5) c
  JOIN (SELECT team_id, date_trunc('month', make_timestamp(start_time * 1000000))::DATE AS month, count(DISTINCT match_id) AS matches
        FROM fact_player_match_stats WHERE team_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2) m
    USING (team_id, month)
  GROUP BY c.team_id, c.month, m.matches)""",
    "player_hero_mastery": f"""
SELECT p.account_id, p.hero_id, h.hero_name, count(*) AS matches, count(*) FILTER (WHERE p.win_flag) AS wins,
  {_win_rate("count(*) FILTER (WHERE p.win_flag)", "count(*)")} AS win_rate,
  {_mean_kda()} AS avg_kda, min(p.start_time) AS first_start_time, max(p.start_time) AS last_start_time
FROM fact_player_match_stats p LEFT JOIN dim_heroes h ON h.hero_id = p.hero_id
WHERE p.account_id IS NOT NULL AND p.hero_id IS NOT NULL
GROUP BY p.account_id, p.hero_id, h.hero_name""",
    "player_form": f"""
SELECT account_id, match_id, start_time, kda, prior_matches,
  {_hundredths_to_decimal("(CASE WHEN d > 0 THEN sign(n) * ((2 * abs(n) + d) // (2 * d)) END)::DECIMAL(20, 0)")} AS form_kda
FROM (
  SELECT account_id, match_id, start_time, kda,
    (count(*) OVER w)::INTEGER AS prior_matches,
    sum(round(kda * 100)::BIGINT) OVER w AS n,
    count(kda) OVER w AS d
  FROM fact_player_match_stats
  WHERE account_id IS NOT NULL AND start_time IS NOT NULL AND match_id IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY start_time, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))""",
    "history_window": f"""
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY start_time DESC NULLS LAST, pos)::INTEGER AS rank,
  pos, match_id, start_time
FROM (SELECT fetch_id, pos, {_int(_field('e', 'match_id'), 'BIGINT')} AS match_id,
        {_int(_field('e', 'start_time'), 'BIGINT')} AS start_time
      FROM (SELECT fetch_id, unnest(l) AS e, (generate_subscripts(l, 1) - 1)::INTEGER AS pos
            FROM (SELECT fetch_id, json_extract(raw_json, '$[*]') AS l FROM history_docs)))
WHERE pos < 100""",
}

# Landing batch after which the rerun scenarios start, and the epoch second at
# which a landing batch's UTC day begins (batch 1 is 2025-01-06).
_CUT = 300


def _day_start(batch: int) -> int:
    return 1736121600 + (batch - 1) * 86400


_HISTORY_CTES = f"""
hist_entries AS (
  SELECT fetch_id, team_id, fetched_at, pos, {_int(_field('e', 'match_id'), 'BIGINT')} AS match_id,
    {_int(_field('e', 'start_time'), 'BIGINT')} AS start_time
  FROM (SELECT fetch_id, team_id, fetched_at, unnest(l) AS e, (generate_subscripts(l, 1) - 1)::INTEGER AS pos
        FROM (SELECT fetch_id, team_id, fetched_at, json_extract(raw_json, '$[*]') AS l FROM history_docs))
),
hist_window AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY start_time DESC NULLS LAST, pos)::INTEGER AS rank
  FROM hist_entries WHERE pos < 100
),
judged AS (
  SELECT w.*, CASE
      WHEN w.match_id IN (SELECT match_id FROM fact_matches) THEN 'Already exists'
      WHEN w.start_time IS NULL OR w.start_time <= (SELECT coalesce(max(start_time), 0) FROM fact_matches) THEN 'Too old'
    END AS reason
  FROM hist_window w
),
rerun_list AS (
  SELECT * FROM judged WHERE fetch_id = (
    SELECT arg_max(fetch_id, (fetched_at, fetch_id)) FROM history_docs
    WHERE team_id = 7001 AND epoch(fetched_at) >= {_day_start(_CUT + 1)} AND epoch(fetched_at) < {_day_start(_CUT + 2)})
),
next_list AS (
  SELECT * FROM judged WHERE fetch_id = (
    SELECT arg_max(fetch_id, (fetched_at, fetch_id)) FROM history_docs
    WHERE team_id = 7001 AND floor(epoch(fetched_at) / 86400) = (
      SELECT min(floor(epoch(fetched_at) / 86400)) FROM history_docs
      WHERE team_id = 7001 AND epoch(fetched_at) >= {_day_start(_CUT + 1)}))
)
"""


CUT_SELECTS = {
    "high_water_mark": "SELECT coalesce(max(start_time), 0)::BIGINT AS mark FROM fact_matches",
    "load_mode": """
SELECT CASE WHEN count(*) = 0 THEN 'initial' ELSE 'incremental' END AS mode,
  (CASE WHEN count(*) = 0 THEN 50 ELSE 3 END)::INTEGER AS match_limit
FROM fact_matches""",
}

HISTORY_SELECTS = {
    "history_selection_all_teams": f"""
SELECT fetch_id, rank, match_id,
  CASE WHEN reason IS NOT NULL THEN reason
    WHEN row_number() OVER (PARTITION BY fetch_id, reason IS NULL ORDER BY rank) <= 3 THEN 'selected'
    ELSE 'not reached' END AS status
FROM judged WHERE epoch(fetched_at) >= {_day_start(_CUT + 1)}""",
    "select_new_matches": """
SELECT row_number() OVER (ORDER BY rank)::INTEGER AS rank, match_id, start_time
FROM next_list WHERE reason IS NULL
QUALIFY row_number() OVER (ORDER BY rank) <= 3""",
    "skip_reasons": """
SELECT match_id, start_time, reason, strftime(make_timestamp(start_time * 1000000), '%Y-%m-%d %H:%M:%S') AS start_time_text
FROM rerun_list WHERE reason IS NOT NULL""",
}

FULL_SELECTS = {
    "check_types": f"""
, ld AS (SELECT row_number() OVER () AS rid, * FROM md),
ld_entries AS (
  SELECT rid, unnest(ps) AS p FROM (SELECT rid, json_extract(raw_json, '$.players[*]') AS ps FROM ld WHERE is_json)
),
ld_roster_bad AS (SELECT rid, bool_or({_ENTRY_BAD}) AS roster_bad FROM ld_entries GROUP BY rid),
hd AS (
  SELECT batch_seq, raw_json,
    CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END AS is_array
  FROM landed_heroes
),
hd_elements AS (
  SELECT batch_seq, raw_json, unnest(json_extract(raw_json, '$[*]')) AS h FROM hd WHERE is_array
),
hd_bad AS (
  SELECT batch_seq, raw_json, bool_or({_bad('h', 'id')}) AS bad FROM hd_elements GROUP BY batch_seq, raw_json
)
SELECT 'match_docs' AS source, ld.batch_seq, ld.raw_json,
  CASE WHEN NOT ld.is_json THEN 'malformed'
    WHEN ({_MATCH_BAD.replace('raw_json', 'ld.raw_json')}) OR coalesce(rb.roster_bad, false) THEN 'bad_value' END AS problem
FROM ld LEFT JOIN ld_roster_bad rb USING (rid)
WHERE NOT ld.is_json OR ({_MATCH_BAD.replace('raw_json', 'ld.raw_json')}) OR coalesce(rb.roster_bad, false)
UNION ALL
SELECT 'player_docs', batch_seq, raw_json, problem FROM pd_problems WHERE problem IS NOT NULL
UNION ALL
SELECT 'team_docs', batch_seq, raw_json,
  CASE WHEN NOT is_json THEN 'malformed' WHEN {_bad('raw_json', 'team_id')} THEN 'bad_value' END
FROM td WHERE NOT is_json OR {_bad('raw_json', 'team_id')}
UNION ALL
SELECT 'hero_docs', hd.batch_seq, hd.raw_json, CASE WHEN NOT hd.is_array THEN 'malformed' ELSE 'bad_value' END
FROM hd LEFT JOIN hd_bad b USING (batch_seq, raw_json)
WHERE NOT hd.is_array OR coalesce(b.bad, false)""",
    "check_primary_key": """
, cand AS (SELECT * FROM classified WHERE problem IS DISTINCT FROM 'bad_value'),
cand_team AS (
  SELECT match_id, radiant_team_id AS team_id FROM cand WHERE radiant_team_id > 0
  UNION ALL SELECT match_id, dire_team_id FROM cand WHERE dire_team_id > 0
),
cand_player AS (
  SELECT e.match_id, e.account_id FROM entries_flagged e JOIN cand USING (match_id) WHERE e.ident
)
SELECT 'fact_team_match_stats' AS table_name, match_id, team_id::BIGINT AS entity_id, count(*) AS occurrences
FROM cand_team GROUP BY match_id, team_id HAVING count(*) > 1 OR match_id IS NULL OR team_id IS NULL
UNION ALL
SELECT 'fact_player_match_stats', match_id, account_id, count(*)
FROM cand_player GROUP BY match_id, account_id HAVING count(*) > 1 OR match_id IS NULL OR account_id IS NULL""",
    "check_foreign_key": """
, cand AS (SELECT * FROM classified WHERE problem IS DISTINCT FROM 'bad_value'),
cand_player AS (
  SELECT e.match_id, e.account_id, e.hero_id,
    CASE WHEN e.player_slot < 128 THEN cand.radiant_team_id ELSE cand.dire_team_id END AS team_id
  FROM entries_flagged e JOIN cand USING (match_id) WHERE e.ident
)
SELECT 'hero' AS fk, match_id, account_id, hero_id::BIGINT AS missing_value FROM cand_player
WHERE hero_id IS NOT NULL AND hero_id NOT IN (SELECT hero_id FROM dim_heroes)
UNION ALL
SELECT 'team', match_id, account_id, team_id::BIGINT FROM cand_player
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM dim_teams)
UNION ALL
SELECT 'player', match_id, account_id, account_id FROM cand_player
WHERE account_id NOT IN (SELECT account_id FROM dim_players)
UNION ALL
SELECT 'match', match_id, account_id, match_id FROM cand_player
WHERE match_id NOT IN (SELECT match_id FROM fact_matches)""",
    "delete_cascade": """
, gone AS (SELECT match_id FROM fact_matches WHERE start_time < 1740787200)
SELECT 'fact_matches' AS table_name, count(*) FILTER (WHERE start_time < 1740787200) AS removed,
  count(*) FILTER (WHERE NOT coalesce(start_time < 1740787200, false)) AS remaining FROM fact_matches
UNION ALL
SELECT 'fact_team_match_stats', count(*) FILTER (WHERE match_id IN (SELECT match_id FROM gone) OR team_id = 7001),
  count(*) FILTER (WHERE NOT (match_id IN (SELECT match_id FROM gone) OR team_id = 7001)) FROM fact_team_match_stats
UNION ALL
SELECT 'fact_player_match_stats', count(*) FILTER (WHERE match_id IN (SELECT match_id FROM gone)),
  count(*) FILTER (WHERE match_id NOT IN (SELECT match_id FROM gone)) FROM fact_player_match_stats
UNION ALL
SELECT 'dim_teams', count(*) FILTER (WHERE team_id = 7001), count(*) FILTER (WHERE team_id <> 7001) FROM dim_teams""",
    "delete_set_null": """
SELECT match_id, account_id,
  CASE WHEN team_id = 7001 AND 7001 IN (SELECT team_id FROM dim_teams) THEN NULL ELSE team_id END AS team_id,
  CASE WHEN hero_id = (SELECT min(hero_id) FROM dim_heroes) THEN NULL ELSE hero_id END AS hero_id
FROM fact_player_match_stats
WHERE (team_id = 7001 AND 7001 IN (SELECT team_id FROM dim_teams)) OR hero_id = (SELECT min(hero_id) FROM dim_heroes)""",
    "latest_staged_documents": f"""
, player_keyed AS (
  SELECT 'player' AS entity, profile_account_id::VARCHAR AS entity_key, batch_seq, raw_json
  FROM pd_problems WHERE is_json AND profile_account_id IS NOT NULL
),
team_keyed AS (
  SELECT 'team' AS entity, {_field('raw_json', 'team_id')} AS entity_key, batch_seq, raw_json
  FROM td WHERE is_json AND {_field('raw_json', 'team_id')} IS NOT NULL
),
keyed AS (SELECT * FROM player_keyed UNION ALL SELECT * FROM team_keyed)
SELECT entity, entity_key, arg_max(batch_seq, (batch_seq, raw_json)) AS batch_seq,
  arg_max(raw_json, (batch_seq, raw_json)) AS raw_json, count(DISTINCT raw_json) AS versions
FROM keyed GROUP BY entity, entity_key""",
}

# Pairs of different known heroes in one match, told apart by the side they were on.
HERO_MATCHUPS = """
, playing AS (
  SELECT match_id, pos, hero_id, player_slot < 128 AS radiant, radiant_win FROM valid_entries
  WHERE player_slot IS NOT NULL AND hero_id IN (SELECT hero_id FROM dim_heroes)
)
SELECT CASE WHEN a.radiant = b.radiant THEN 'with' ELSE 'against' END AS relation, a.hero_id, b.hero_id AS other_hero_id,
  count(*) AS pairings, count(*) FILTER (WHERE a.radiant = a.radiant_win) AS wins,
  CAST((20000 * count(*) FILTER (WHERE a.radiant = a.radiant_win) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(10,2)) AS win_rate
FROM playing a JOIN playing b ON a.match_id = b.match_id AND a.hero_id < b.hero_id
GROUP BY ALL
"""

# Sightings of names in order of time; a period starts where the name before was another one.
PLAYER_NAME_HISTORY = f"""
, sightings AS (
  SELECT account_id, start_time AS seen_at, personaname AS player_name FROM valid_entries
  UNION ALL
  SELECT {_int(_field('raw_json', 'profile.account_id'), 'BIGINT')}, epoch_us(landed_at) // 1000000, {_field('raw_json', 'profile.personaname')}
  FROM player_docs WHERE json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
),
names AS (
  SELECT account_id, seen_at, max(player_name) AS player_name FROM sightings
  WHERE account_id NOT IN (0, 4294967295) AND seen_at IS NOT NULL AND player_name IS NOT NULL
  GROUP BY account_id, seen_at
),
starts AS (
  SELECT * FROM names
  QUALIFY lag(player_name) OVER (PARTITION BY account_id ORDER BY seen_at) IS DISTINCT FROM player_name
)
SELECT account_id, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY account_id ORDER BY seen_at) AS valid_to, player_name
FROM starts
"""

# The newest claim of each team about each match beside the match fact.
RECONCILED_HISTORY = f"""
, list_entries AS (
  SELECT team_id, fetched_at, fetch_id, unnest(es) AS e, generate_subscripts(es, 1) AS pos
  FROM (SELECT *, json_extract(raw_json, '$[*]') AS es FROM history_docs WHERE json_valid(raw_json))
),
claims AS (
  SELECT team_id, {_int(_field('e', 'match_id'), 'BIGINT')} AS match_id, {_int(_field('e', 'start_time'), 'BIGINT')} AS start_time,
    CASE WHEN json_type(e, '$.radiant') = 'BOOLEAN' THEN {_field('e', 'radiant')} = 'true' END AS radiant,
    CASE WHEN json_type(e, '$.radiant_win') = 'BOOLEAN' THEN {_field('e', 'radiant_win')} = 'true' END AS radiant_win,
    nullif({_int(_field('e', 'opposing_team_id'))}, 0) AS opponent, fetched_at, fetch_id, pos
  FROM list_entries
),
newest AS (
  SELECT * FROM claims WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_id, match_id ORDER BY fetched_at DESC, fetch_id DESC, pos) = 1
),
compared AS (
  SELECT n.team_id, n.match_id, s.match_id IS NOT NULL AS staged, c.problem IS NOT NULL AS held,
    concat_ws(',',
      CASE WHEN n.start_time <> f.start_time THEN 'start_time' END,
      CASE WHEN n.radiant_win <> f.radiant_win THEN 'radiant_win' END,
      CASE WHEN nullif(n.team_id, 0) <> nullif(CASE WHEN n.radiant THEN f.radiant_team_id WHEN NOT n.radiant THEN f.dire_team_id END, 0) THEN 'team' END,
      CASE WHEN n.opponent <> nullif(CASE WHEN n.radiant THEN f.dire_team_id WHEN NOT n.radiant THEN f.radiant_team_id END, 0) THEN 'opponent' END
    ) AS differences
  FROM newest n LEFT JOIN stg_matches s USING (match_id) LEFT JOIN classified c USING (match_id) LEFT JOIN fact_matches f USING (match_id)
)
SELECT team_id, match_id,
  CASE WHEN NOT staged THEN 'not staged' WHEN held THEN 'quarantined' WHEN differences <> '' THEN 'differs' ELSE 'agrees' END AS status,
  CASE WHEN staged AND NOT held THEN differences END AS differences
FROM compared
"""

# All accounts that a chain of regular teammates reaches from each account.
TEAMMATE_GROUPS = """
, on_side AS (
  SELECT match_id, account_id, player_slot < 128 AS radiant FROM valid_entries WHERE ident AND player_slot IS NOT NULL
),
links AS (
  SELECT a.account_id AS a, b.account_id AS b
  FROM on_side a JOIN on_side b ON a.match_id = b.match_id AND a.radiant = b.radiant AND a.account_id <> b.account_id
  GROUP BY ALL HAVING count(*) >= 5
),
reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS account_id, min(b) AS group_id, count(*) AS group_size, (SELECT count(*) FROM links l WHERE l.a = r.a) AS teammates
FROM reached r GROUP BY a
"""

# Quartiles by nearest rank; KDAs as hundredths.
MATCH_OUTLIERS = """
, stat_values AS (
  SELECT match_id, account_id, hero_id, 'kda' AS stat, round(kda * 100)::BIGINT AS units FROM fact_player_match_stats
  UNION ALL SELECT match_id, account_id, hero_id, 'total_gold', total_gold FROM fact_player_match_stats
  UNION ALL SELECT match_id, account_id, hero_id, 'total_xp', total_xp FROM fact_player_match_stats
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hero_id, stat ORDER BY units) AS place, count(*) OVER (PARTITION BY hero_id, stat) AS n
  FROM stat_values WHERE hero_id IS NOT NULL AND units IS NOT NULL
),
quartiles AS (
  SELECT hero_id, stat, max(units) FILTER (WHERE place = (n + 3) // 4) AS q1, max(units) FILTER (WHERE place = (3 * n + 3) // 4) AS q3
  FROM ranked GROUP BY hero_id, stat
)
SELECT match_id, account_id, hero_id, stat, CASE WHEN stat = 'kda' THEN units / 100.0 ELSE units END::DOUBLE AS value,
  CASE WHEN units < q1 - 3 * (q3 - q1) THEN 'low' ELSE 'high' END AS direction
FROM ranked JOIN quartiles USING (hero_id, stat)
WHERE units < q1 - 3 * (q3 - q1) OR units > q3 + 3 * (q3 - q1)
"""

# When each match was named and landed; seven days are given to a document.
ATTACHED_DETAILS = f"""
, named AS (
  SELECT {_int(_field('e', 'match_id'), 'BIGINT')} AS match_id, min(fetched_at) AS named_at
  FROM (SELECT fetched_at, unnest(json_extract(raw_json, '$[*]')) AS e FROM history_docs WHERE json_valid(raw_json)) GROUP BY 1
),
landed AS (
  SELECT {_int(_field('raw_json', 'match_id'), 'BIGINT')} AS match_id, min(landed_at) AS landed_at
  FROM match_docs WHERE json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' GROUP BY 1
),
clock AS (SELECT greatest((SELECT max(fetched_at) FROM history_docs), (SELECT max(landed_at) FROM match_docs)) AS now),
judged AS (
  SELECT match_id, named_at, landed_at,
    CASE WHEN landed_at <= named_at + INTERVAL 7 DAY THEN 'attached' WHEN landed_at IS NOT NULL THEN 'late'
      WHEN named_at + INTERVAL 7 DAY >= now THEN 'waiting' ELSE 'missing' END AS status
  FROM named LEFT JOIN landed USING (match_id), clock WHERE match_id IS NOT NULL
)
SELECT match_id, named_at, landed_at, status, CASE WHEN status = 'attached' THEN raw_json END AS raw_json
FROM judged LEFT JOIN stg_matches USING (match_id)
"""

_COUNTED = ["stg_matches", "stg_players", "stg_teams", "hero_list", "dim_players", "dim_heroes", "dim_teams",
            "fact_matches", "fact_team_match_stats", "fact_player_match_stats"]


def _counts(tables: list[str]) -> str:
    names = {"hero_list": "stg_heroes"}
    return "\nUNION ALL ".join(f"SELECT '{names.get(t, t)}' AS table_name, count(*) AS row_count FROM {t}" for t in tables)


def _sub(select: str, cut: int | None = None) -> str:
    """A warehouse-chain query usable as a subquery."""
    return "(" + _with(select, cut) + ")"


def _composed() -> dict[str, str]:
    b = _CUT + 1
    heroes_of = """
  SELECT hero_id, hero_name, hero_main_role FROM (
    SELECT {id} AS hero_id, {name} AS hero_name, {attr} AS hero_main_role, pos
    FROM (SELECT unnest(json_extract(raw_json, '$[*]')) AS h, generate_subscripts(json_extract(raw_json, '$[*]'), 1) - 1 AS pos
          FROM hero_docs WHERE batch_seq = (SELECT {pick}(batch_seq) FROM hero_docs)))
  WHERE hero_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY pos) = 1"""
    fields = dict(id=_int(_field("h", "id")), name=_field("h", "localized_name"), attr=_field("h", "primary_attr"))
    return {
        "full_load": _with(_counts(_COUNTED) + "\nUNION ALL SELECT 'quarantine', count(*) FROM classified WHERE problem IS NOT NULL"),
        "rebuild_from_staging": _with(_counts(["dim_heroes", "dim_players", "dim_teams", "fact_matches",
                                               "fact_team_match_stats", "fact_player_match_stats"])),
        "full_refresh": _with("SELECT * FROM fact_matches"),
        "stage_append": f"SELECT raw_json, batch_seq AS _ingest_seq FROM match_docs WHERE batch_seq <= {b}",
        "stage_landed_batch": _with(f"""
SELECT 'match' AS entity, match_id AS entity_id FROM stg_matches WHERE _ingest_seq = {b}
UNION ALL SELECT 'player', account_id FROM stg_players WHERE _ingest_seq = {b}
UNION ALL SELECT 'team', TRY_CAST(team_key AS BIGINT) FROM stg_teams WHERE _ingest_seq = {b}
UNION ALL SELECT 'hero_list', NULL::BIGINT FROM hero_list WHERE _ingest_seq = {b}""", b),
        "upsert_by_key": f"""
WITH t AS ({heroes_of.format(pick='min', **fields)}),
s AS ({heroes_of.format(pick='max', **fields)})
SELECT coalesce(s.hero_id, t.hero_id) AS hero_id,
  CASE WHEN s.hero_id IS NOT NULL THEN s.hero_name ELSE t.hero_name END AS hero_name,
  CASE WHEN s.hero_id IS NOT NULL THEN s.hero_main_role ELSE t.hero_main_role END AS hero_main_role
FROM t FULL OUTER JOIN s USING (hero_id)""",
        "update_from": f"""
SELECT t.team_id, t.team_name, t.region, s.total_matches, s.win_count, s.loss_count, s.avg_match_gold, s.avg_match_xp,
  s.avg_match_kills, s.avg_match_deaths, s.avg_match_kda
FROM {_sub("SELECT * FROM dim_teams", _CUT)} t
LEFT JOIN {_sub("SELECT * FROM dim_teams_stats")} s USING (team_id)""",
        "discover_teams": f"""
SELECT DISTINCT n.team_id FROM (
  SELECT team_id FROM {_sub(f"SELECT radiant_team_id AS team_id FROM valid WHERE batch_seq > {_CUT} UNION ALL SELECT dire_team_id FROM valid WHERE batch_seq > {_CUT}")}
) n
WHERE n.team_id IS NOT NULL AND n.team_id <> 0
  AND n.team_id NOT IN (SELECT team_id FROM {_sub("SELECT team_id FROM dim_teams", _CUT)})
  AND n.team_id::VARCHAR IN (SELECT team_key FROM {_sub("SELECT team_key FROM stg_teams")})""",
        "append_strict": _with("""
SELECT bad = 0 AS accepted, bad::BIGINT AS bad_keys,
  (SELECT count(*) FROM fact_team_match_stats) + CASE WHEN bad = 0 THEN n ELSE 0 END AS rows_after
FROM (
  SELECT count(*) FILTER (WHERE s.match_id IS NULL OR s.team_id IS NULL OR r.k > 1 OR t.match_id IS NOT NULL) AS bad, count(*) AS n
  FROM (SELECT f.match_id, f.team_id FROM (
          SELECT match_id FROM fact_player_match_stats GROUP BY match_id HAVING count(*) <= 5) p
        JOIN LATERAL (SELECT radiant_team_id AS team_id, match_id FROM fact_matches WHERE match_id = p.match_id
                      UNION ALL SELECT dire_team_id, match_id FROM fact_matches WHERE match_id = p.match_id) f ON true) s
  LEFT JOIN (SELECT match_id, team_id, count(*) AS k FROM (
          SELECT f.match_id, f.team_id FROM (
            SELECT match_id FROM fact_player_match_stats GROUP BY match_id HAVING count(*) <= 5) p
          JOIN LATERAL (SELECT radiant_team_id AS team_id, match_id FROM fact_matches WHERE match_id = p.match_id
                        UNION ALL SELECT dire_team_id, match_id FROM fact_matches WHERE match_id = p.match_id) f ON true)
        GROUP BY match_id, team_id) r ON r.match_id = s.match_id AND r.team_id = s.team_id
  LEFT JOIN (SELECT DISTINCT match_id, team_id FROM fact_team_match_stats) t
    ON t.match_id = s.match_id AND t.team_id = s.team_id
)"""),
        "attach_match_details": _with_extra(", " + _HISTORY_CTES.strip() + f"""
, selected AS (
  SELECT row_number() OVER (ORDER BY rank)::INTEGER AS rank, match_id FROM rerun_list WHERE reason IS NULL
  QUALIFY row_number() OVER (ORDER BY rank) <= 3
),
landed_upto AS (
  SELECT batch_seq, raw_json, {_int(_field('raw_json', 'match_id'), 'BIGINT')} AS doc_match_id
  FROM match_docs WHERE batch_seq <= {b} AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
)
SELECT s.match_id, s.rank, l.raw_json FROM selected s JOIN landed_upto l ON l.doc_match_id = s.match_id
QUALIFY row_number() OVER (PARTITION BY s.match_id ORDER BY l.batch_seq, l.raw_json DESC) = 1""", _CUT),
    }


HERO_ITEM_BUILDS = """
, games AS (
  SELECT hero_id, win_flag, list_sort(list_distinct(list_filter([item_0, item_1, item_2, item_3, item_4, item_5], lambda i: i <> 0))) AS items,
         count(*) OVER (PARTITION BY hero_id) AS hero_games
  FROM fact_player_match_stats WHERE hero_id IN (SELECT hero_id FROM dim_heroes)
),
builds AS (
  SELECT hero_id, hero_games, win_flag, [items[i] FOR i IN range(1, len(items) + 1) IF (mask >> (i - 1)) % 2 = 1] AS build
  FROM games JOIN range(1, 64) masks(mask) ON mask < 1 << len(items)
)
SELECT hero_id, array_to_string(build, ',') AS items, count(*) AS games, count(*) FILTER (WHERE win_flag) AS wins,
       CAST((20000 * count(*) FILTER (WHERE win_flag) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(10,2)) AS win_rate
FROM builds GROUP BY hero_id, hero_games, build
HAVING count(*) >= 5 AND count(*) * 1000 >= hero_games
"""


# Queries whose result does not need the warehouse chain.
_STANDALONE = {"read_hero_lists", "read_history_lists", "history_window"}


def _with_extra(extra: str, cut: int | None = None) -> str:
    """The warehouse chain, extra CTEs (text starting with a comma) and a final SELECT."""
    return "WITH " + _landed(cut) + ",\n" + WAREHOUSE_CTES.strip() + "\n" + extra.strip()


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the landed tables."""
    out = {name: (sql.strip() if name in _STANDALONE else _with(sql)) for name, sql in SELECTS.items()}
    out.update({name: _with(sql, _CUT) for name, sql in CUT_SELECTS.items()})
    out.update({name: _with_extra(", " + _HISTORY_CTES.strip() + "\n" + sql, _CUT) for name, sql in HISTORY_SELECTS.items()})
    for name, sql in FULL_SELECTS.items():
        out[name] = _with_extra(sql) if sql.lstrip().startswith(",") else _with(sql)
    out.update(_composed())
    reports = {
        "hero_matchups": HERO_MATCHUPS,
        "hero_item_builds": HERO_ITEM_BUILDS,
        "player_name_history": PLAYER_NAME_HISTORY,
        "reconcile_match_history": RECONCILED_HISTORY,
        "match_outliers": MATCH_OUTLIERS,
        "teammate_groups": TEAMMATE_GROUPS,
        "stream_attach_details": ATTACHED_DETAILS,
    }
    out.update({name: _with_extra(sql).replace("WITH", "WITH RECURSIVE", 1) for name, sql in reports.items()})
    # A stream ends in the same state as a batch load of the same documents.
    for stream, batch in STREAM_EQUIVALENTS.items():
        out[stream] = out[batch]
    return out


STREAM_EQUIVALENTS = {
    "stream_ingest": "full_load",
    "stream_player_facts": "fact_player_match_stats",
    "stream_team_statistics": "dim_teams_stats",
    "stream_quarantine_documents": "check_types",
}
