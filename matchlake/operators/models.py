"""Dimension and fact models.

All functions are pure ``DataFrame -> DataFrame`` transforms over parsed
matches (``operators.matches``) or staged documents.  The formulas follow the
warehouse definition:

* a side's roster is ``player_slot < 128`` (radiant) or ``>= 128`` (dire);
  entries with a NULL slot belong to neither side in team sums, and to dire
  in player facts;
* team ``total_kills``/``total_deaths`` are the own and opposing scores, and
  ``tower_kills``/``roshan_kills`` carry the side's tower and barracks
  status fields; ``gold_spent`` is a fixed 85 % of gold earned, floored;
* player KDA is ``kills + assists`` with no deaths, otherwise their ratio to
  deaths rounded half up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.casts import bigint_of, bool_of, int_of
from matchlake.functions.numeric import floor_div, round_ratio, units_to_double
from matchlake.functions.timefmt import epoch_to_ntz
from matchlake.operators.matches import identified
from matchlake.schemas import PLAYER_DOC_DDL, STAT_COLUMNS
from matchlake.sources.documents import hero_elements, team_documents

FACT_MATCH_COLUMNS = [
    "match_id",
    "start_time",
    "duration",
    "game_mode",
    "radiant_team_id",
    "dire_team_id",
    "first_blood_time",
    "team_fights",
    "radiant_win",
    "version",
    "patch",
]


def valid(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("problem").isNull())


# ---------------------------------------------------------------- matches


def fact_matches(valid_matches: DataFrame) -> DataFrame:
    """One row per valid match: the cast scalar fields and the number of team fights."""
    return valid_matches.select(*FACT_MATCH_COLUMNS)


def _side_sum(roster: Column, radiant: bool, field: str) -> Column:
    side = F.filter(roster, (lambda e: e["player_slot"] < 128) if radiant else (lambda e: e["player_slot"] >= 128))
    return F.aggregate(side, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e[field].cast("bigint"), F.lit(0)))


def _two_sides(matches: DataFrame, with_sums: bool) -> DataFrame:
    r = F.col("roster")
    sides = []
    for radiant in (True, False):
        own, other = ("radiant", "dire") if radiant else ("dire", "radiant")
        fields = [
            F.lit(own).alias("side"),
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.col(f"{own}_score").alias("score"),
            F.col(f"{other}_score").alias("opponent_score"),
            F.col(f"tower_status_{own}").alias("tower_status"),
            F.col(f"barracks_status_{own}").alias("barracks_status"),
            (F.col("radiant_win") if radiant else ~F.col("radiant_win")).alias("win"),
        ]
        if with_sums:
            fields += [
                _side_sum(r, radiant, "assists").alias("assists_sum"),
                _side_sum(r, radiant, "total_gold").alias("gold_sum"),
                _side_sum(r, radiant, "total_xp").alias("xp_sum"),
            ]
        sides.append(F.struct(*fields))
    return matches.select("match_id", "start_time", "duration", F.inline(F.array(*sides)))


def match_sides(valid_matches: DataFrame) -> DataFrame:
    """Two rows per valid match, one per side, with team, opponent, scores and result."""
    return _two_sides(valid_matches, with_sums=False).select(
        "match_id",
        "side",
        "team_id",
        "opponent_id",
        "score",
        "opponent_score",
        "win",
        "start_time",
        "duration",
    )


def fact_team_match_stats(valid_matches: DataFrame) -> DataFrame:
    """Up to two team facts per match, one per side whose team id is positive."""
    s = _two_sides(valid_matches, with_sums=True).where(F.col("team_id") > 0)
    return s.select(
        "match_id",
        "team_id",
        F.col("score").alias("total_kills"),
        F.col("opponent_score").alias("total_deaths"),
        F.col("assists_sum").try_cast("int").alias("total_assists"),
        F.col("gold_sum").try_cast("int").alias("gold_earned"),
        floor_div(F.col("gold_sum") * 85, 100).try_cast("int").alias("gold_spent"),
        F.col("xp_sum").try_cast("int").alias("xp_earned"),
        F.col("tower_status").alias("tower_kills"),
        F.col("barracks_status").alias("roshan_kills"),
        F.col("win").alias("win_flag"),
    )


def roster_entries(valid_matches: DataFrame) -> DataFrame:
    """One row per roster entry of each match, anonymous players included, with its side."""
    e = F.col("e")
    return valid_matches.select("match_id", F.explode("roster").alias("e")).select(
        "match_id",
        e["pos"].alias("pos"),
        e["account_id"].alias("account_id"),
        e["player_slot"].alias("player_slot"),
        F.when(e["player_slot"] < 128, F.lit("radiant"))
        .when(e["player_slot"] >= 128, F.lit("dire"))
        .alias("side"),
        *(e[f].alias(f) for f in ["hero_id", "kills", "deaths", "assists", "total_gold", "total_xp"]),
    )


def player_kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """kills + assists when deaths = 0, else (kills + assists) / deaths rounded half up to 2 places."""
    ka = kills.cast("bigint") + assists.cast("bigint")
    return F.when(deaths == 0, ka.cast("double")).otherwise(units_to_double(round_ratio(ka, deaths, 2), 2))


def fact_player_match_stats(valid_matches: DataFrame) -> DataFrame:
    """One player fact per identified roster entry."""
    e = F.col("e")
    radiant = e["player_slot"] < 128

    def zero(f: str) -> Column:
        return F.coalesce(e[f], F.lit(0))

    entries = valid_matches.select(
        "match_id", "start_time", "radiant_team_id", "dire_team_id", "radiant_win", F.explode("roster").alias("e")
    ).where(identified(e["account_id"]))
    return entries.select(
        "match_id",
        e["account_id"].alias("account_id"),
        e["hero_id"].alias("hero_id"),
        "start_time",
        F.when(radiant, F.col("radiant_team_id")).otherwise(F.col("dire_team_id")).alias("team_id"),
        F.when(radiant, F.col("radiant_win")).otherwise(~F.col("radiant_win")).alias("win_flag"),
        player_kda(e["kills"], e["deaths"], e["assists"]).alias("kda"),
        e["kills"].alias("kills"),
        e["deaths"].alias("deaths"),
        e["assists"].alias("assists"),
        e["total_gold"].alias("total_gold"),
        e["total_xp"].alias("total_xp"),
        (zero("tower_kills").cast("bigint") + zero("ancient_kills") + zero("roshan_kills"))
        .try_cast("int")
        .alias("objectives"),
        zero("tower_kills").alias("tower_kills"),
        zero("ancient_kills").alias("ancient_kills"),
        e["kills"].alias("hero_kills"),
        zero("hero_damage").alias("hero_damage"),
        zero("actions_per_min").alias("actions_per_minute"),
        *(zero(f"item_{i}").alias(f"item_{i}") for i in range(6)),
    )


def team_stats_from_players(fact_matches_df: DataFrame, player_facts: DataFrame) -> DataFrame:
    """For matches with 1 to 5 player facts, total their stats and credit both teams with the totals."""
    per_match = player_facts.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.sum(c).alias(c) for c in ["kills", "deaths", "assists", "total_gold", "total_xp", "tower_kills"]),
    ).where(F.col("_n") <= 5)
    joined = fact_matches_df.select("match_id", "radiant_team_id", "dire_team_id", "radiant_win").join(
        per_match, "match_id"
    )
    totals = [
        F.col("kills").alias("total_kills"),
        F.col("deaths").alias("total_deaths"),
        F.col("assists").alias("total_assists"),
        F.col("total_gold").alias("gold_earned"),
        F.lit(0).cast("bigint").alias("gold_spent"),
        F.col("total_xp").alias("xp_earned"),
        F.col("tower_kills").cast("bigint").alias("tower_kills"),
        F.lit(0).cast("bigint").alias("roshan_kills"),
    ]
    sides = F.array(
        F.struct(F.col("radiant_team_id").alias("team_id"), *totals, F.col("radiant_win").alias("win_flag")),
        F.struct(F.col("dire_team_id").alias("team_id"), *totals, (~F.col("radiant_win")).alias("win_flag")),
    )
    return joined.select("match_id", F.inline(sides))


# ---------------------------------------------------------------- dimensions


def dim_heroes(stg_heroes: DataFrame) -> DataFrame:
    """One row per hero id of the staged hero list(s); the latest staged list wins."""
    elements = hero_elements(stg_heroes, seq_col="_ingest_seq").where(F.col("hero_id").isNotNull())
    pick = F.max(
        F.struct(
            F.col("_ingest_seq"),
            (-F.col("pos")).alias("npos"),
            F.col("localized_name"),
            F.col("primary_attr"),
        )
    ).alias("w")
    return elements.groupBy("hero_id").agg(pick).select(
        "hero_id", F.col("w.localized_name").alias("hero_name"), F.col("w.primary_attr").alias("hero_main_role")
    )


def dim_players(stg_players: DataFrame) -> DataFrame:
    """One row per staged profile: name defaulted, epoch times as UTC timestamps."""
    p = F.col("_j.profile")
    return stg_players.select("account_id", F.from_json(F.col("raw_json"), PLAYER_DOC_DDL).alias("_j")).select(
        "account_id",
        F.coalesce(p["personaname"], F.lit("Unknown Player")).alias("player_name"),
        bool_of(p["is_pro"]).alias("is_pro"),
        epoch_to_ntz(bigint_of(p["last_login"])).alias("last_login"),
        epoch_to_ntz(bigint_of(p["full_history_time"])).alias("full_history_time"),
        p["loccountrycode"].alias("country_code"),
        epoch_to_ntz(bigint_of(p["last_match_time"])).alias("last_match_time"),
        p["profileurl"].alias("profileurl"),
    )


def team_ids_of_matches(fact_matches_df: DataFrame) -> DataFrame:
    """Distinct non-NULL team ids on either side of the matches, 0 included."""
    return (
        fact_matches_df.select(F.explode(F.array("radiant_team_id", "dire_team_id")).alias("team_id"))
        .where(F.col("team_id").isNotNull())
        .distinct()
    )


def team_names(stg_teams: DataFrame) -> DataFrame:
    """team_key and name of each staged team document."""
    return team_documents(stg_teams.select("raw_json")).select("team_key", "name").where(
        F.col("team_key").isNotNull()
    )


def name_teams(team_ids: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """team_id, team_name, region for team ids, named from staged team documents."""
    names = team_names(stg_teams)
    return (
        team_ids.withColumn("team_key", F.col("team_id").cast("string"))
        .join(names, "team_key", "left")
        .select(
            F.col("team_id").cast("int").alias("team_id"),
            F.coalesce(F.col("name"), F.concat(F.lit("Team "), F.col("team_id").cast("string"))).alias("team_name"),
            F.lit("unknown").alias("region"),
        )
    )


def dim_teams(fact_matches_df: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """One row per team id seen in a match, with its staged name or 'Team <id>'."""
    return name_teams(team_ids_of_matches(fact_matches_df), stg_teams)


# ---------------------------------------------------------------- team statistics


def team_stat_totals(team_facts: DataFrame) -> DataFrame:
    """Per-team sums and counts behind the rounded statistics; they add up across batches."""
    def sn(col: str, name: str) -> list[Column]:
        return [F.sum(F.col(col).cast("bigint")).alias(f"{name}_sum"), F.count(col).alias(f"{name}_n")]

    return team_facts.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("win_flag")).alias("wins"),
        F.count_if(~F.col("win_flag")).alias("losses"),
        *sn("gold_earned", "gold"),
        *sn("xp_earned", "xp"),
        *sn("total_kills", "kills"),
        *sn("total_deaths", "deaths"),
        *sn("total_assists", "assists"),
    )


def merge_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Add two per-team totals tables."""
    cols = [c for c in a.columns if c != "team_id"]
    return a.unionByName(b).groupBy("team_id").agg(*(_sum_keep_null(c) for c in cols))


def subtract_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per-team totals ``a`` without the facts that ``b`` sums up; teams left without a fact are dropped."""
    less = b.select("team_id", *((-F.col(c)).alias(c) for c in b.columns if c != "team_id"))
    left = merge_totals(a, less).where(F.col("n") > 0)
    # a sum over no value is NULL
    return left.select(*(
        F.when(F.col(c.replace("_sum", "_n")) > 0, F.col(c)).alias(c) if c.endswith("_sum") else F.col(c) for c in a.columns
    ))


def _sum_keep_null(c: str) -> Column:
    return F.sum(c).alias(c)


def stats_from_totals(totals: DataFrame) -> DataFrame:
    """The eight dim_teams statistics from per-team totals.

    Averages are exact means rounded half up to 2 places, then half up to an
    integer; the team KDA is (kills + assists) / deaths on the 2-place means,
    or the kills mean alone when the deaths mean is 0.
    """
    def mean_units(name: str) -> Column:
        return round_ratio(F.col(f"{name}_sum"), F.col(f"{name}_n"), 2)

    def as_int(units: Column) -> Column:
        return round_ratio(units, F.lit(100), 0).try_cast("int")

    ak, ad, aa = mean_units("kills"), mean_units("deaths"), mean_units("assists")
    kda = F.when(ad == 0, ak.cast("double") / F.lit(100.0)).otherwise((ak + aa).cast("double") / ad.cast("double"))
    return totals.select(
        "team_id",
        F.col("n").try_cast("int").alias("total_matches"),
        F.col("wins").try_cast("int").alias("win_count"),
        F.col("losses").try_cast("int").alias("loss_count"),
        as_int(mean_units("gold")).alias("avg_match_gold"),
        as_int(mean_units("xp")).alias("avg_match_xp"),
        as_int(ak).alias("avg_match_kills"),
        as_int(ad).alias("avg_match_deaths"),
        kda.alias("avg_match_kda"),
    )


def with_stats(teams: DataFrame, stats: DataFrame) -> DataFrame:
    """dim_teams rows (team_id, team_name, region) with statistics; teams without facts get NULLs."""
    return teams.select("team_id", "team_name", "region").join(stats, "team_id", "left").select(
        "team_id", "team_name", "region", *STAT_COLUMNS
    )


def dim_teams_stats(teams: DataFrame, team_facts: DataFrame) -> DataFrame:
    """dim_teams with statistics recomputed from all team facts."""
    return with_stats(teams, stats_from_totals(team_stat_totals(team_facts)))
