"""Predicting the radiant result of a match from both teams' records before it.

Features come from ``match_sides``: for each side, the team's decided
matches and wins that started strictly before the match.  The running record
comes from ``operators.running.sums_before``, so no task holds one team's
whole history, however many matches that team has.

A logistic regression is trained on matches before a time cut (by default
the 80th percentile of start times) and scores every match; the later ones
are the held-out set.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.running import sums_before
from matchlake.session import scratch_root

FEATURES = ["radiant_prior_rate", "dire_prior_rate", "radiant_prior_games", "dire_prior_games", "rate_gap"]


def prior_records(sides: DataFrame) -> DataFrame:
    """match_id, side, prior_games, prior_wins: the team's decided matches before this one.

    Matches starting at the same second do not see each other.
    """
    s = sides.where(F.col("team_id").isNotNull() & (F.col("team_id") > 0) & F.col("start_time").isNotNull())
    s = s.select(
        "match_id",
        "side",
        "team_id",
        "start_time",
        F.col("win").isNotNull().cast("int").alias("decided"),
        F.coalesce(F.col("win").cast("int"), F.lit(0)).alias("won"),
    )
    before = sums_before(s, "team_id", "start_time", ["decided", "won"])
    return s.join(before, ["team_id", "start_time"]).select(
        "match_id",
        "side",
        F.col("decided_before").cast("bigint").alias("prior_games"),
        F.col("won_before").cast("bigint").alias("prior_wins"),
    )


def match_features(sides: DataFrame) -> DataFrame:
    """One row per match with both sides' prior records and the radiant result."""
    rec = prior_records(sides)
    rate = F.when(F.col("prior_games") > 0, F.col("prior_wins") / F.col("prior_games")).otherwise(F.lit(0.5))
    rec = rec.withColumn("rate", rate)
    wide = rec.groupBy("match_id").pivot("side", ["radiant", "dire"]).agg(
        F.first("rate").alias("rate"), F.first("prior_games").alias("games")
    )
    radiant = sides.where(F.col("side") == "radiant").select(
        "match_id", "start_time", F.col("win").alias("radiant_win")
    )
    out = radiant.join(wide, "match_id", "left").select(
        "match_id",
        "start_time",
        "radiant_win",
        F.coalesce(F.col("radiant_rate"), F.lit(0.5)).alias("radiant_prior_rate"),
        F.coalesce(F.col("dire_rate"), F.lit(0.5)).alias("dire_prior_rate"),
        F.coalesce(F.col("radiant_games"), F.lit(0)).cast("bigint").alias("radiant_prior_games"),
        F.coalesce(F.col("dire_games"), F.lit(0)).cast("bigint").alias("dire_prior_games"),
    )
    return out.withColumn("rate_gap", F.col("radiant_prior_rate") - F.col("dire_prior_rate"))


def match_outcome_model(sides: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Train on early matches, score all; split says which matches were held out."""
    scratch_root(sides.sparkSession)
    # read by the quantile, every pass of the fit and the scoring
    feats = match_features(sides).where(F.col("start_time").isNotNull()).checkpoint()
    cut = feats.approxQuantile("start_time", [train_fraction], 0.001)[0]
    split = F.when(F.col("start_time") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    feats = feats.withColumn("split", split)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        feats.withColumn("radiant_prior_games", F.col("radiant_prior_games").cast("double")).withColumn(
            "dire_prior_games", F.col("dire_prior_games").cast("double")
        )
    )
    labelled = assembled.withColumn("label", F.col("radiant_win").cast("double"))
    train = labelled.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(labelled)
    return scored.select(
        "match_id",
        "start_time",
        "split",
        "radiant_prior_rate",
        "dire_prior_rate",
        F.col("radiant_prior_games").cast("bigint").alias("radiant_prior_games"),
        F.col("dire_prior_games").cast("bigint").alias("dire_prior_games"),
        "radiant_win",
        vector_to_array("probability")[1].alias("p_radiant_win"),
        (F.col("prediction") == 1.0).alias("predicted_radiant_win"),
    )


def held_out_accuracy(scored: DataFrame) -> tuple[float | None, float | None]:
    """(model accuracy, majority-class accuracy) on held-out matches with a known result."""
    test = scored.where((F.col("split") == "test") & F.col("radiant_win").isNotNull())
    r = test.agg(
        F.avg((F.col("predicted_radiant_win") == F.col("radiant_win")).cast("double")).alias("acc"),
        F.avg(F.col("radiant_win").cast("double")).alias("p"),
    ).first()
    if r.acc is None:
        return None, None
    return r.acc, max(r.p, 1 - r.p)
