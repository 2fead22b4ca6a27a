"""Items and combinations of items that players carry on each hero, and how often they win with them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.plans.analytics import win_rate

ITEM_SLOTS = [f"item_{i}" for i in range(6)]


def _subsets(items: Column) -> Column:
    """Every set of one or more of at most six sorted items, each in order."""
    chosen = lambda mask: F.filter(items, lambda item, i: F.getbit(mask, i) == 1)
    masks = F.sequence(F.lit(1), F.call_function("shiftleft", F.lit(1), F.size(items)) - 1)
    return F.when(F.size(items) > 0, F.transform(masks, chosen))


def hero_item_builds(player_facts: DataFrame, dim_heroes: DataFrame, min_games: int = 5, min_share: Decimal = Decimal("0.1")) -> DataFrame:
    """hero_id, items, games, wins and win_rate of every set of items that enough games of the hero have.

    Enough are ``min_games`` and ``min_share`` percent of the hero's games; other items may be carried beside the set.
    A set is never more frequent than one of its items, so items that are too rare alone are taken out before a
    game's sets are made.  Sets are counted within each task first.
    """
    slots = F.array(*(F.col(slot) for slot in ITEM_SLOTS))
    games = player_facts.join(dim_heroes.select("hero_id"), "hero_id", "left_semi").select(
        "hero_id", F.coalesce("win_flag", F.lit(False)).alias("won"), F.array_sort(F.array_distinct(F.filter(slots, lambda i: i != 0))).alias("items")
    )
    played = games.groupBy("hero_id").agg(F.count(F.lit(1)).alias("hero_games"))
    often = (F.col("games") >= min_games) & (F.col("games") * 100 >= F.col("hero_games") * F.lit(min_share))

    single = games.select("hero_id", F.explode("items").alias("item")).groupBy("hero_id", "item").agg(F.count(F.lit(1)).alias("games"))
    common = single.join(played, "hero_id").where(often).groupBy("hero_id", "hero_games").agg(F.collect_list("item").alias("common"))
    kept = games.join(common, "hero_id").select("hero_id", "hero_games", "won", F.array_intersect("items", "common").alias("items"))
    builds = kept.select("hero_id", "hero_games", "won", F.explode(_subsets(F.col("items"))).alias("build"))
    counted = builds.groupBy("hero_id", "hero_games", "build").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    return counted.where(often).select(
        "hero_id", F.array_join(F.col("build").cast("array<string>"), ",").alias("items"), "games", "wins",
        win_rate(F.col("wins"), F.col("games")).alias("win_rate"),
    )
