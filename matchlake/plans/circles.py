"""Circles of players who regularly play on the same side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.graph import connected_components
from matchlake.operators.matches import identified


def regular_teammates(valid_matches: DataFrame, min_matches: int) -> DataFrame:
    """a < b: accounts that were on the same side of at least ``min_matches`` matches; pairs are made inside each match."""
    def accounts(radiant: bool) -> Column:
        on_side = lambda e: (e["player_slot"] < 128) if radiant else (e["player_slot"] >= 128)
        return F.array_sort(F.array_distinct(F.transform(F.filter("roster", lambda e: on_side(e) & identified(e["account_id"])), lambda e: e["account_id"])))

    sides = valid_matches.select(F.explode(F.array(accounts(True), accounts(False))).alias("side"))
    later = lambda i: F.slice("side", i + 2, F.size("side"))
    pairs = F.flatten(F.transform("side", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return sides.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_matches).select("a", "b")


def teammate_groups(valid_matches: DataFrame, min_matches: int = 5) -> DataFrame:
    """account_id, group_id, group_size and teammates of every account with a regular teammate.

    A group holds all accounts that such links connect; its id is the smallest account in it.
    """
    links = regular_teammates(valid_matches, min_matches)
    groups = connected_components(links)
    direct = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("teammates"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").join(direct, "node").select(
        F.col("node").alias("account_id"), F.col("root").alias("group_id"), "group_size", "teammates"
    )
