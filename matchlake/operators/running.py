"""Running sums per key that stay balanced when one key holds most rows.

A window partitioned by the key alone puts every row of a hot key into one
task.  Here the rows are sorted globally instead: range partitioning samples
the whole sort key, so a hot key spreads over many partitions.  Each row
gets a position id (checkpointed, so ids stay fixed when tasks are retried);
a key's sum over its rows in earlier partitions comes from one row per
(key, partition), and the sum inside a partition from a window that holds at
most that partition's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import scratch_root

# Bits below the partition index in monotonically_increasing_id.
_ROW_BITS = 33


def sums_before(rows: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """key, order and, for each value column v, ``v_before``: the sum of v over the key's rows with a smaller order.

    Rows sharing a key and an order value are summed first, so they do not
    see each other.  Rows with a NULL key or order are left out.
    """
    spark = rows.sparkSession
    scratch_root(spark)
    points = (
        rows.where(F.col(key).isNotNull() & F.col(order).isNotNull())
        .groupBy(key, order)
        .agg(*(F.sum(v).alias(v) for v in values))
    )
    placed = (
        points.orderBy(key, order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_pos", _ROW_BITS))
    )
    earlier_parts = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_base = (
        placed.groupBy(key, "_part")
        .agg(*(F.sum(v).alias(v) for v in values))
        .select(key, "_part", *(F.coalesce(F.sum(v).over(earlier_parts), F.lit(0)).alias(f"_base_{v}") for v in values))
    )
    earlier_rows = Window.partitionBy(key, "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.select(
        key, order, "_part", *(F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)).alias(f"_in_{v}") for v in values)
    )
    return inside.join(part_base, [key, "_part"]).select(
        key, order, *((F.col(f"_base_{v}") + F.col(f"_in_{v}")).alias(f"{v}_before") for v in values)
    )


def placed(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The rows sorted by key and order over all partitions, with their place, for ``with_neighbour``."""
    scratch_root(rows.sparkSession)
    sorted_rows = rows.orderBy(key, order).withColumn("_pos", F.monotonically_increasing_id())
    return sorted_rows.checkpoint(eager=True).withColumn("_part", F.shiftright("_pos", _ROW_BITS))


def with_neighbour(rows: DataFrame, key: str, value: str, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: the value of the row before (or after) each row of the same key, NULL for the first (or last).

    ``rows`` comes from ``placed`` and may have lost rows since.  Only one row per key and partition crosses partitions.
    """
    place = F.col("_pos") if not after else -F.col("_pos")
    inside = Window.partitionBy(key, "_part").orderBy(place)
    held = F.struct(F.col(value).alias("v"))
    edge = F.max_by(held, place).alias("_edge")
    parts = Window.partitionBy(key).orderBy(F.desc("_part") if after else F.asc("_part"))
    beyond = rows.groupBy(key, "_part").agg(edge).select(key, "_part", F.lag("_edge").over(parts).alias("_beyond"))
    return (
        rows.withColumn("_near", F.lag(held).over(inside))
        .join(beyond, [key, "_part"])
        .withColumn(name, F.coalesce("_near", "_beyond")["v"])
        .drop("_near", "_beyond")
    )
