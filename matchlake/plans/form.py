"""Player form: mean KDA over each player's previous matches.

For every player fact, ``form_kda`` is the mean KDA of the same account's
``last`` previous matches, ordered by start time and then match id.  Tracking
form this way needs no scan of a player's whole history per match.

A plain window partitioned by account would put every match of one account
into one task, so an account holding a large share of all facts would stall
the job.  Instead:

1. The narrow (account, start time, match, KDA) projection is sorted
   globally.  Range partitioning samples the whole sort key, so a hot account
   is spread over many partitions.  Each row gets a position id, and the
   result is checkpointed so ids stay fixed when tasks are retried.
2. Per (account, partition) row counts, summed over earlier partitions with a
   window holding at most one row per partition, turn positions into each
   account's match ordinal.
3. Ordinals are cut into blocks of ``block_rows``; the last ``last`` rows of
   each block are also copied into the next block, so a window partitioned by
   (account, block) sees every row's predecessors while holding at most
   ``block_rows + last`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.numeric import double_to_units, round_ratio, units_to_decimal
from matchlake.session import scratch_root

# Bits below the partition index in monotonically_increasing_id.
_ROW_BITS = 33


def player_form(player_facts: DataFrame, last: int = 10, block_rows: int = 4096) -> DataFrame:
    """account_id, match_id, start_time, kda, prior_matches, form_kda for every identified player fact.

    ``prior_matches`` counts the previous matches the mean covers (at most
    ``last``); ``form_kda`` is their mean KDA, half up to 2 places, as
    DECIMAL(10,2), and NULL when none of them has a KDA.  Facts without a
    start time have no place in a player's sequence and are left out.
    """
    if last < 1 or block_rows < last:
        raise ValueError("need 1 <= last <= block_rows")
    spark = player_facts.sparkSession
    scratch_root(spark)
    rows = player_facts.select("account_id", "match_id", "start_time", "kda").where(
        F.col("account_id").isNotNull() & F.col("start_time").isNotNull() & F.col("match_id").isNotNull()
    )
    positioned = (
        rows.orderBy("account_id", "start_time", "match_id")
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_pos", _ROW_BITS))
    )

    # Rows of one account are contiguous inside a sorted partition, so an
    # account's ordinal is the rows it has in earlier partitions plus the
    # distance from its first position in this one.
    runs = positioned.groupBy("account_id", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("account_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "account_id", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    ordered = positioned.join(runs, ["account_id", "_part"]).select(
        "account_id",
        "match_id",
        "start_time",
        "kda",
        (F.col("_before") + F.col("_pos") - F.col("_first")).alias("_ord"),
    )

    home = F.floor(F.col("_ord") / F.lit(block_rows)).cast("bigint")
    tail = (F.col("_ord") % F.lit(block_rows)) >= F.lit(block_rows - last)
    blocks = F.when(tail, F.array(home, home + 1)).otherwise(F.array(home))
    spread = ordered.select("*", home.alias("_home"), F.explode(blocks).alias("_block"))

    before = Window.partitionBy("account_id", "_block").orderBy("_ord").rowsBetween(-last, -1)
    units = double_to_units(F.col("kda"))
    framed = spread.select(
        "account_id",
        "match_id",
        "start_time",
        "kda",
        "_home",
        "_block",
        F.count(F.lit(1)).over(before).cast("int").alias("prior_matches"),
        F.sum(units).over(before).alias("_sum"),
        F.count(units).over(before).alias("_cnt"),
    )
    return framed.where(F.col("_block") == F.col("_home")).select(
        "account_id",
        "match_id",
        "start_time",
        "kda",
        "prior_matches",
        units_to_decimal(round_ratio(F.col("_sum"), F.col("_cnt"), 0), 2).alias("form_kda"),
    )
