"""Small tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def written(frame: DataFrame, tag: str) -> DataFrame:
    """Write the frame to the session's shared scratch folder and return it read back.

    The copy survives lost executors, is computed once however often it is
    used, and has a known size, so that Spark broadcasts it only when it is small.
    """
    path = scratch_path(frame.sparkSession, tag)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
