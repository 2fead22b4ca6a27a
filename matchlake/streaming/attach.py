"""Attaching match documents to the matches that history lists name, while both stream in.

A list may name a match before or after its document lands.  Each micro-batch adds what it saw of every match to a
table of sightings: when a list first named it, when a document first landed, and the document itself.  These are
minima and maxima, so it doesn't matter how rows are divided into micro-batches, and one that is replayed after a
stop changes nothing.  A match waits a limited time for its document; what comes later is reported as late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.casts import bigint_of
from matchlake.schemas import HISTORY_ENTRY_DDL, LANDED
from matchlake.sources.documents import listed, match_documents

SIGHTINGS_DDL = (
    "match_id BIGINT, named_at TIMESTAMP, landed_at TIMESTAMP, document STRUCT<earlier: BIGINT, raw_json: STRING>, clock TIMESTAMP"
)
WAIT = timedelta(days=7)


def sightings(history_docs: DataFrame, match_docs: DataFrame) -> DataFrame:
    """One row per list entry and landed document; rows that name no match only move the clock."""
    entries = history_docs.select("fetched_at", F.explode_outer(listed(F.col("raw_json"), HISTORY_ENTRY_DDL)).alias("e"))
    never, no_document = F.lit(None).cast("timestamp"), F.lit(None).cast("struct<earlier: bigint, raw_json: string>")
    named = entries.select(
        bigint_of(F.col("e.match_id")).alias("match_id"), F.col("fetched_at").alias("named_at"), never.alias("landed_at"),
        no_document.alias("document"), F.col("fetched_at").alias("clock"),
    )
    document = F.when(F.col("doc_match_id").isNotNull(), F.struct((-F.col("batch_seq")).alias("earlier"), "raw_json"))
    landed = match_documents(match_docs).select(
        F.col("doc_match_id").alias("match_id"), never.alias("named_at"), "landed_at", document.alias("document"), F.col("landed_at").alias("clock")
    )
    return named.unionByName(landed)


def merged(seen: DataFrame) -> DataFrame:
    """What all sightings of each match say together: the earliest times, and the document that is staged for it."""
    return seen.groupBy("match_id").agg(
        F.min("named_at").alias("named_at"), F.min("landed_at").alias("landed_at"), F.max("document").alias("document"), F.max("clock").alias("clock")
    )


def attached_details(seen: DataFrame, wait: timedelta = WAIT) -> DataFrame:
    """match_id, named_at, landed_at, status and raw_json of every match that a list names.

    ``status`` is 'attached' if a document landed before the wait was over, 'late' if after it, 'waiting' if none has
    landed and time is left, else 'missing'.  Only attached matches have a document.
    """
    matches = merged(seen)
    now = matches.agg(F.max("clock").alias("now"))
    until = F.col("named_at") + F.lit(wait)
    status = (
        F.when(F.col("landed_at") <= until, F.lit("attached"))
        .when(F.col("landed_at").isNotNull(), F.lit("late"))
        .when(until >= F.col("now"), F.lit("waiting"))
        .otherwise(F.lit("missing"))
    )
    named = matches.where("match_id IS NOT NULL AND named_at IS NOT NULL").crossJoin(now).withColumn("status", status)
    return named.select(
        "match_id", "named_at", "landed_at", "status", F.when(F.col("status") == "attached", F.col("document.raw_json")).alias("raw_json")
    )


def read_sightings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SIGHTINGS_DDL).parquet(table)


def stream_details(
    spark: SparkSession, history_dir: str, match_dir: str, table: str, checkpoint: str,
    available_now: bool = True, processing_time: str = "1 minute", max_files_per_trigger: int | None = None,
):
    """Start adding the sightings in newly landed files to ``table``; ``attached_details`` reads the state from it."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}

    def landing(kind: str, path: str) -> DataFrame:
        return spark.readStream.schema(LANDED[kind]).options(**limit).parquet(path)

    def add(batch: DataFrame, _: int) -> None:
        merged(batch).write.mode("append").parquet(table)

    seen = sightings(landing("history_docs", history_dir), landing("match_docs", match_dir))
    writer = seen.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
