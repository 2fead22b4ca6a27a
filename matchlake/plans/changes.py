"""The rows that differ between two states of a warehouse, so that copies elsewhere can follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.plans.warehouse import Warehouse, concurrently
from matchlake.schemas import PRIMARY_KEYS

TABLES = ["dim_heroes", "dim_players", "dim_teams", "fact_matches", "fact_team_match_stats", "fact_player_match_stats"]


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` that were inserted or updated, and the keys of deleted rows, with a column ``change``.

    NULL equals NULL, and text is compared exactly.
    """
    rest = [c for c in new.columns if c not in keys]
    before = old.select(*keys, F.struct(*rest).alias("_old"))
    after = new.select(*keys, F.struct(*rest).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("updated"))
    )
    both = before.join(after, keys, "full_outer").withColumn("change", change).where("change IS NOT NULL")
    return both.select("change", *(F.col(c) if c in keys else F.col(f"_new.{c}").alias(c) for c in new.columns))


def export_changes(old: Warehouse, new: Warehouse, folder: str) -> DataFrame:
    """Write the changed rows of every table to ``folder``/<table>; returns table_name, row_key and change.

    Both warehouses are only read.  Segments that both states share are not told apart, so the cost follows the tables.
    """
    def export(name: str) -> DataFrame:
        rows = changed_rows(old.table(name), new.table(name), PRIMARY_KEYS[name])
        rows.write.parquet(f"{folder}/{name}")
        key = F.concat_ws(":", *(F.col(k).cast("string") for k in PRIMARY_KEYS[name]))
        return new.spark.read.schema(rows.schema).parquet(f"{folder}/{name}").select(F.lit(name).alias("table_name"), key.alias("row_key"), "change")

    return reduce(DataFrame.unionByName, concurrently(*(lambda n=name: export(n) for name in TABLES)))
