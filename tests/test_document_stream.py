"""The stream of landed documents, without a warehouse behind it."""

from matchlake.schemas import LANDED
from matchlake.streaming.ingest import document_stream


def test_a_backlog_is_spread_over_micro_batches(spark, tmp_path):
    folder = str(tmp_path / "team_docs")
    for team in (1, 2, 3):
        spark.createDataFrame([(team, 1, None, "{}")], LANDED["team_docs"]).coalesce(1).write.mode("append").parquet(folder)
    seen = []
    query = (
        document_stream(spark, {"team_docs": folder}, max_files_per_trigger=1)
        .writeStream.foreachBatch(lambda batch, epoch: seen.append([row.doc_id for row in batch.collect()]))
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert [len(batch) for batch in seen] == [1, 1, 1]
    assert sorted(team for batch in seen for team in batch) == [1, 2, 3]
