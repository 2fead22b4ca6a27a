"""Landed document tables.

A landing area is a folder holding one Parquet dataset per document kind
(``match_docs``, ``player_docs``, ``team_docs``, ``hero_docs`` and
``history_docs``), each read with its declared schema.  ``Landed`` bundles
them and restricts them to batches, which is how loads take their input.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.timefmt import batch_day_start, instant_seconds
from matchlake.schemas import LANDED

DOCUMENT_KINDS = ("match_docs", "player_docs", "team_docs", "hero_docs")


def landed_path(landing_dir: str, name: str) -> str:
    base = landing_dir.rstrip("/")
    return f"{base}/{name}.parquet"


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(landed_path(landing_dir, name))


@dataclass(frozen=True)
class Landed:
    """The landed documents a load works on."""

    match_docs: DataFrame
    player_docs: DataFrame
    team_docs: DataFrame
    hero_docs: DataFrame
    history_docs: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, landing_dir: str) -> "Landed":
        return cls(
            *(read_landed(spark, landing_dir, k) for k in DOCUMENT_KINDS),
            history_docs=read_landed(spark, landing_dir, "history_docs"),
        )

    def where_batch(self, cond) -> "Landed":
        """Keep the document rows whose ``batch_seq`` satisfies ``cond(batch_col)``."""
        return replace(
            self,
            match_docs=self.match_docs.where(cond(F.col("batch_seq"))),
            player_docs=self.player_docs.where(cond(F.col("batch_seq"))),
            team_docs=self.team_docs.where(cond(F.col("batch_seq"))),
            hero_docs=self.hero_docs.where(cond(F.col("batch_seq"))),
        )

    def upto(self, batch: int) -> "Landed":
        return self.where_batch(lambda b: b <= F.lit(batch))

    def only(self, batch: int) -> "Landed":
        return self.where_batch(lambda b: b == F.lit(batch))

    def between(self, first: int, last: int) -> "Landed":
        return self.where_batch(lambda b: (b >= F.lit(first)) & (b <= F.lit(last)))


def history_fetched_in_batch(history_docs: DataFrame, batch: int) -> DataFrame:
    """History fetches made during the UTC day of landing batch ``batch``."""
    t = instant_seconds(F.col("fetched_at"))
    return history_docs.where((t >= F.lit(batch_day_start(batch))) & (t < F.lit(batch_day_start(batch + 1))))


def history_fetched_after_batch(history_docs: DataFrame, batch: int) -> DataFrame:
    """History fetches made after the end of landing batch ``batch``'s day."""
    return history_docs.where(instant_seconds(F.col("fetched_at")) >= F.lit(batch_day_start(batch + 1)))
