"""Streaming ingestion of landed documents.

Landed files of the four document kinds are read as file streams with their
declared schemas, unioned into one stream of ``(kind, batch_seq, landed_at,
doc_id, raw_json)`` and handed micro-batch by micro-batch to the same load
as batch ingestion (``plans.load.load_documents``).  The load decides
precedence by each row's ``batch_seq``, so a micro-batch may hold any number
of landing batches; rows must only arrive in ascending batch order.

Exactly once: each micro-batch publishes its warehouse version together with
its epoch id in ``stream_commits``.  A replayed epoch (after a failure between
the publish and the checkpoint commit) is recognised and skipped, so it
changes nothing.  Progress through the landed files lives in the Structured
Streaming checkpoint, so a stopped stream resumes where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.load import load_documents
from matchlake.plans.warehouse import Warehouse
from matchlake.schemas import LANDED
from matchlake.sources.landed import DOCUMENT_KINDS, Landed

FEED_COLUMNS = ["kind", "batch_seq", "landed_at", "doc_id", "raw_json"]


def document_stream(spark: SparkSession, landing: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One streaming DataFrame over the landed files of every document kind in ``landing``.

    ``max_files_per_trigger`` bounds the files of each kind in a micro-batch; later micro-batches carry the rest.
    """
    parts = []
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    for kind, path in landing.items():
        s = spark.readStream.schema(LANDED[kind]).options(**limit).parquet(path)
        doc_id = {
            "match_docs": F.col("match_id"),
            "player_docs": F.col("account_id"),
            "team_docs": F.col("team_id"),
        }.get(kind, F.lit(None).cast("bigint"))
        parts.append(
            s.select(
                F.lit(kind).alias("kind"),
                "batch_seq",
                "landed_at",
                doc_id.alias("doc_id"),
                "raw_json",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def feed_to_landed(feed: DataFrame) -> Landed:
    """Split a micro-batch of the unified feed back into landed tables."""
    def kind(k: str) -> DataFrame:
        return feed.where(F.col("kind") == F.lit(k))

    return Landed(
        match_docs=kind("match_docs").select(
            F.col("doc_id").alias("match_id"), F.lit(None).cast("bigint").alias("feed_team_id"),
            "batch_seq", "landed_at", "raw_json",
        ),
        player_docs=kind("player_docs").select(F.col("doc_id").alias("account_id"), "batch_seq", "landed_at", "raw_json"),
        team_docs=kind("team_docs").select(F.col("doc_id").alias("team_id"), "batch_seq", "landed_at", "raw_json"),
        hero_docs=kind("hero_docs").select("batch_seq", "landed_at", "raw_json"),
    )


def last_epoch(wh: Warehouse, stream: str) -> int:
    """The last micro-batch of ``stream`` published into ``wh``, -1 if none."""
    row = (
        wh.table("stream_commits")
        .where(F.col("stream") == F.lit(stream))
        .agg(F.max("epoch").alias("e"))
        .collect()[0]
    )
    return -1 if row.e is None else int(row.e)


class WarehouseSink:
    """foreachBatch target that loads each micro-batch into a warehouse exactly once.

    Micro-batches are remembered by the id of the streaming query, which lives in its checkpoint: a
    restart continues, and another feed into the same warehouse counts its own.
    """

    def __init__(self, warehouse_root: str, stream: str | None = None):
        self.warehouse_root = warehouse_root
        self.stream = stream

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        wh = Warehouse(spark, self.warehouse_root).create_tables()
        stream = self.stream or spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not stream:
            raise ValueError("name the stream when the sink is called outside a streaming query")
        if epoch_id <= last_epoch(wh, stream):
            return
        # Parse once per micro-batch: the rows are persisted for the many jobs of one load.
        feed = batch.persist()
        try:
            marker = spark.createDataFrame([(stream, int(epoch_id))], "stream STRING, epoch BIGINT")
            load_documents(wh, feed_to_landed(feed), stream_commit=marker)
        finally:
            feed.unpersist()


def start_stream(
    spark: SparkSession,
    landing: dict[str, str],
    warehouse_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Start ingesting ``landing`` (kind -> folder of landed Parquet files) into a warehouse.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps polling every ``processing_time``.  A large backlog is
    loaded in several micro-batches when ``max_files_per_trigger`` is set.
    """
    unknown = set(landing) - set(DOCUMENT_KINDS)
    if unknown:
        raise ValueError(f"unknown document kinds: {sorted(unknown)}")
    writer = (
        document_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(WarehouseSink(warehouse_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, landing: dict[str, str], warehouse_root: str, checkpoint: str) -> Warehouse:
    """Process everything landed so far, then stop; returns the warehouse as published."""
    q = start_stream(spark, landing, warehouse_root, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return Warehouse(spark, warehouse_root)
