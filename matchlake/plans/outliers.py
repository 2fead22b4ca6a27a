"""Player performances far outside what is usual for the hero played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.numeric import double_to_units, units_to_double

STATS = ["kda", "total_gold", "total_xp"]
#: Quartiles are off by at most one rank in this number, far less than a thousandth.
ACCURACY = 20_000


def match_outliers(player_facts: DataFrame, spreads: int = 3) -> DataFrame:
    """match_id, account_id, hero_id, stat, value and direction of every value that lies far out.

    Far out is more than ``spreads`` times the distance of the quartiles below the first or above the third, for
    the same hero and stat.  Quartiles come from sketches that tasks merge, so a popular hero is no burden on one.
    Values are compared as integers; KDAs count in hundredths.
    """
    unit = lambda stat: double_to_units(F.col(stat)) if stat == "kda" else F.col(stat).cast("bigint")
    stats = F.array(*(F.struct(F.lit(stat).alias("stat"), unit(stat).alias("units")) for stat in STATS))
    values = player_facts.where("hero_id IS NOT NULL").select("match_id", "account_id", "hero_id", F.inline(stats)).where("units IS NOT NULL")
    quartiles = values.groupBy("hero_id", "stat").agg(F.percentile_approx("units", [0.25, 0.75], ACCURACY).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    reach = spreads * (high - low)
    direction = F.when(F.col("units") < low - reach, F.lit("low")).when(F.col("units") > high + reach, F.lit("high"))
    value = F.when(F.col("stat") == "kda", units_to_double(F.col("units"))).otherwise(F.col("units").cast("double"))
    return (
        values.join(quartiles, ["hero_id", "stat"])
        .select("match_id", "account_id", "hero_id", "stat", value.alias("value"), direction.alias("direction"))
        .where("direction IS NOT NULL")
    )
