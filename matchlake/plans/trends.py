"""Team and hero trend reports over the warehouse.

* ``head_to_head``: the record between every pair of teams that met.
* ``hero_pick_trends``: picks and win rate per hero, patch and week.
* ``team_roster_stability``: how much of a team's month its five most
  frequent players carried.
* ``player_hero_mastery``: each player's record on each hero they played.

All are grouped aggregations with map-side partial aggregation; the one
ranking (a team's most frequent accounts in a month) is taken in two stages
so a team with very many accounts is not ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.numeric import round_ratio, units_to_decimal
from matchlake.functions.timefmt import epoch_to_ntz
from matchlake.plans.analytics import mean_kda, win_rate


def head_to_head(sides: DataFrame) -> DataFrame:
    """team_a < team_b, matches, a_wins, b_wins, undecided, last_start_time for every pair that met."""
    r = sides.where(
        (F.col("side") == "radiant")
        & (F.col("team_id") > 0)
        & (F.col("opponent_id") > 0)
        & (F.col("team_id") != F.col("opponent_id"))
    )
    a = F.least("team_id", "opponent_id")
    a_won = F.when(F.col("team_id") == a, F.col("win")).otherwise(~F.col("win"))
    pairs = r.select(
        a.alias("team_a"), F.greatest("team_id", "opponent_id").alias("team_b"), a_won.alias("a_won"), "start_time"
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("a_won")).alias("a_wins"),
        F.count_if(~F.col("a_won")).alias("b_wins"),
        F.count_if(F.col("a_won").isNull()).alias("undecided"),
        F.max("start_time").alias("last_start_time"),
    )


def week_start(start_time) -> F.Column:
    """Monday (UTC) of the week a match started in."""
    return F.date_trunc("week", epoch_to_ntz(start_time)).cast("date")


def hero_pick_trends(player_facts: DataFrame, fact_matches: DataFrame, dim_heroes: DataFrame) -> DataFrame:
    """hero_id, hero_name, patch, week_start, picks, wins, win_rate per hero, patch and UTC week."""
    picks = player_facts.where(F.col("hero_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "match_id", "hero_id", "win_flag", week_start(F.col("start_time")).alias("week_start")
    )
    with_patch = picks.join(fact_matches.select("match_id", "patch"), "match_id")
    agg = with_patch.groupBy("hero_id", "patch", "week_start").agg(
        F.count(F.lit(1)).alias("picks"), F.count_if(F.col("win_flag")).alias("wins")
    )
    return agg.join(dim_heroes.select("hero_id", "hero_name"), "hero_id").select(
        "hero_id", "hero_name", "patch", "week_start", "picks", "wins",
        win_rate(F.col("wins"), F.col("picks")).alias("win_rate"),
    )


def top_per_group(rows: DataFrame, group: list[str], order: list, k: int, spread_by: str, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, which must be a total order.

    The top k are taken first inside (group, hash bucket of ``spread_by``) and
    then among those candidates, so a group with very many rows is ranked by
    many tasks and the final window holds at most ``k * buckets`` rows.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") <= k)
        .drop("_bucket", "_rank")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("_rank", F.row_number().over(final)).where(F.col("_rank") <= k).drop("_rank")


def team_roster_stability(player_facts: DataFrame, core: int = 5) -> DataFrame:
    """team_id, month, matches, core_appearances, core_share (percent of the team's player slots).

    The core is the ``core`` accounts with most matches for the team that
    month (ties by account id); core_share = 100 * core appearances /
    (core * matches), rounded half up to 2 places.
    """
    f = player_facts.where(F.col("team_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "team_id", "account_id", "match_id",
        F.date_trunc("month", epoch_to_ntz(F.col("start_time"))).cast("date").alias("month"),
    )
    per_account = f.groupBy("team_id", "month", "account_id").agg(F.count(F.lit(1)).alias("n"))
    core_rows = top_per_group(per_account, ["team_id", "month"], [F.col("n").desc(), F.col("account_id").asc()], core, "account_id")
    core_sum = core_rows.groupBy("team_id", "month").agg(F.sum("n").alias("core_appearances"))
    matches = f.groupBy("team_id", "month").agg(F.countDistinct("match_id").alias("matches"))
    return matches.join(core_sum, ["team_id", "month"]).select(
        "team_id", "month", "matches", "core_appearances",
        units_to_decimal(round_ratio(F.col("core_appearances") * 100, F.col("matches") * core, 2), 2).alias("core_share"),
    )


def player_hero_mastery(player_facts: DataFrame, dim_heroes: DataFrame) -> DataFrame:
    """account_id, hero_id, hero_name, matches, wins, win_rate, avg_kda, first_start_time, last_start_time.

    One row per account and hero it played.  win_rate is 100 * wins /
    matches and avg_kda the mean KDA, both half up to 2 places; a hero
    missing from the hero dimension keeps its row with a NULL name.
    """
    f = player_facts.where(F.col("account_id").isNotNull() & F.col("hero_id").isNotNull())
    agg = f.groupBy("account_id", "hero_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("win_flag")).alias("wins"),
        mean_kda(F.col("kda")).alias("avg_kda"),
        F.min("start_time").alias("first_start_time"),
        F.max("start_time").alias("last_start_time"),
    )
    names = dim_heroes.select("hero_id", "hero_name")
    return agg.join(names, "hero_id", "left").select(
        "account_id",
        "hero_id",
        "hero_name",
        "matches",
        "wins",
        win_rate(F.col("wins"), F.col("matches")).alias("win_rate"),
        "avg_kda",
        "first_start_time",
        "last_start_time",
    )
