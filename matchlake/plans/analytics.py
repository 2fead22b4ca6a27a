"""Analytical queries over the warehouse.

Every query groups by *name*, so namesake teams, players and heroes merge.
Rates and means are computed from integer sums and counts and rounded half
up exactly (``functions.numeric``).  Orderings that SQL leaves open get a
total order here: NULLs first on descending keys, then the name in binary
order.  ``team_id=None`` means all teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.numeric import double_to_units, round_ratio, units_to_decimal
from matchlake.functions.timefmt import SECONDS_PER_WEEK


def _team_filter(df: DataFrame, team_id: int | None, col: str = "team_id") -> DataFrame:
    return df if team_id is None else df.where(F.col(col) == F.lit(team_id))


def win_rate(wins: Column, rows: Column) -> Column:
    """100 * wins / rows, rounded half up to 2 places, as DECIMAL(10,2)."""
    return units_to_decimal(round_ratio(wins * 100, rows, 2), 2)


def team_win_rate(
    dim_teams: DataFrame,
    team_facts: DataFrame,
    fact_matches: DataFrame,
    as_of_epoch: int,
    team_id: int | None = None,
    weeks: int = 10,
) -> DataFrame:
    """team_name, win_rate, matches_played over matches starting at or after as_of - weeks."""
    since = as_of_epoch - weeks * SECONDS_PER_WEEK
    m = fact_matches.select("match_id", "start_time").where(F.col("start_time") >= F.lit(since))
    t = _team_filter(dim_teams.select("team_id", "team_name"), team_id)
    f = _team_filter(team_facts.select("match_id", "team_id", "win_flag"), team_id)
    rows = f.join(t, "team_id").join(m, "match_id")
    return rows.groupBy("team_name").agg(
        win_rate(F.count_if(F.col("win_flag")), F.count(F.lit(1))).alias("win_rate"),
        F.countDistinct("match_id").alias("matches_played"),
    )


def avg_match_duration(
    dim_teams: DataFrame, team_facts: DataFrame, fact_matches: DataFrame, team_id: int | None = None
) -> DataFrame:
    """team_name, avg_duration_minutes (mean duration / 60, rounded half up), longest first."""
    t = _team_filter(dim_teams.select("team_id", "team_name"), team_id)
    f = _team_filter(team_facts.select("match_id", "team_id"), team_id)
    rows = f.join(t, "team_id").join(fact_matches.select("match_id", "duration"), "match_id")
    out = rows.groupBy("team_name").agg(
        round_ratio(F.sum(F.col("duration").cast("bigint")), F.count("duration") * 60, 0).alias("avg_duration_minutes")
    )
    return out.orderBy(F.col("avg_duration_minutes").desc_nulls_first(), F.col("team_name").asc())


def mean_kda(kda: Column) -> Column:
    """Exact mean of stored 2-place KDAs, rounded half up to 2 places, as DECIMAL(10,2)."""
    return units_to_decimal(round_ratio(F.sum(double_to_units(kda)), F.count(kda), 0), 2)


def top_players_by_kda(
    dim_players: DataFrame, player_facts: DataFrame, team_id: int | None = None, k: int = 3
) -> DataFrame:
    """The k player names with the highest mean per-match KDA while playing for the team."""
    f = _team_filter(player_facts.select("account_id", "team_id", "kda"), team_id)
    rows = f.join(dim_players.select("account_id", "player_name"), "account_id")
    out = rows.groupBy("player_name").agg(mean_kda(F.col("kda")).alias("avg_kda"))
    return out.orderBy(F.col("avg_kda").desc_nulls_first(), F.col("player_name").asc()).limit(k)


def kda_leaderboard(
    dim_players: DataFrame, player_facts: DataFrame, more_than: int = 5, k: int = 10
) -> DataFrame:
    """Top k player names by mean KDA among names with more than ``more_than`` player facts."""
    rows = player_facts.select("account_id", "kda").join(
        dim_players.select("account_id", "player_name"), "account_id"
    )
    out = (
        rows.groupBy("player_name")
        .agg(mean_kda(F.col("kda")).alias("avg_kda"), F.count(F.lit(1)).alias("matches_played"))
        .where(F.col("matches_played") > F.lit(more_than))
    )
    return out.orderBy(F.col("avg_kda").desc_nulls_first(), F.col("player_name").asc()).limit(k)


def hero_win_rate(
    dim_heroes: DataFrame, player_facts: DataFrame, team_id: int | None = None, min_picks: int = 5
) -> DataFrame:
    """hero_name, win_rate, total_matches_played for heroes picked at least min_picks times, best first."""
    f = _team_filter(player_facts.select("hero_id", "team_id", "win_flag"), team_id)
    rows = f.join(dim_heroes.select("hero_id", "hero_name"), "hero_id")
    out = (
        rows.groupBy("hero_name")
        .agg(
            win_rate(F.count_if(F.col("win_flag")), F.count(F.lit(1))).alias("win_rate"),
            F.count(F.lit(1)).alias("total_matches_played"),
        )
        .where(F.col("total_matches_played") >= F.lit(min_picks))
    )
    return out.orderBy(F.col("win_rate").desc_nulls_first(), F.col("hero_name").asc())


def approx_distinct_players_per_team(player_facts: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """team_id, players: distinct identified players per team, approximately.

    HyperLogLog++ sketches are merged map-side, so no (team, account) pair is
    shuffled.  Teams whose estimate is small are recounted exactly from the
    distinct pairs of those teams only, which keeps small counts exact.
    """
    facts = player_facts.select("team_id", "account_id").where(F.col("team_id").isNotNull())
    approx = facts.groupBy("team_id").agg(F.approx_count_distinct("account_id", rsd).alias("approx"))
    small = approx.where(F.col("approx") < F.lit(exact_below)).select("team_id")
    exact = (
        facts.join(small, "team_id", "left_semi")
        .groupBy("team_id")
        .agg(F.countDistinct("account_id").alias("exact"))
    )
    return approx.join(exact, "team_id", "left").select(
        F.col("team_id").cast("int").alias("team_id"),
        F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("players"),
    )


def kda_quantiles_by_hero(dim_heroes: DataFrame, player_facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """hero_id, hero_name, picks, approximate median and 90th percentile of per-match KDA."""
    f = player_facts.select("hero_id", "kda").where(F.col("kda").isNotNull() & F.col("hero_id").isNotNull())
    q = f.groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("picks"),
        F.percentile_approx("kda", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.join(dim_heroes.select("hero_id", "hero_name"), "hero_id").select(
        "hero_id",
        "hero_name",
        "picks",
        F.col("q")[0].alias("kda_p50"),
        F.col("q")[1].alias("kda_p90"),
    )
