"""Remove passages that an earlier document holds already, by windows of 13 words.

A first pass counts all windows in a count-min sketch, which may overestimate but never
underestimates.  A second pass sends only the windows estimated repeated through an exact
grouping by their 64-bit hashes, and every word covered by a window that also starts in a
document with a smaller id is removed.  The smallest id of a window is found by partial
aggregation, so a window that stands in a third of all documents is no burden on one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .buffers import range_hashes, sequence_hashes, text_slices, word_ranges
from .count_sketch import repeated_items
from .packed import packed, unpack

WINDOW_WORDS = 13


def _windows(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, row and position of the first word of every window, for a slice of documents at a time."""
    for part in text_slices(column):
        starts, ends, firsts = word_ranges(part.data, part.bounds)
        hashes = sequence_hashes(range_hashes(part.data, starts, ends), length)
        document = np.repeat(np.arange(part.last - part.first), np.diff(firsts))
        whole = np.flatnonzero(document[: len(hashes)] == document[length - 1 :])
        document = document[whole]
        yield hashes[whole], (document + part.first).astype(np.int32), (whole - firsts[document]).astype(np.int32)


def _without_windows(texts: pa.Array, covered: pa.Array, length: int) -> pa.Array:
    """Number of words, number removed, and the words left, joined by one space."""
    rows = []
    for text, positions in zip(texts, covered):
        words = unpack(text.as_py()).split()
        if positions.is_valid:
            change = np.zeros(len(words) + 1, dtype=np.int64)
            at = np.asarray(positions.values)
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            left = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        else:
            left = words
        rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
    columns = list(zip(*rows)) or [[], [], []]
    return pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
        ["n_words", "n_removed", "text"],
    )


def remove_repeated_windows(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = WINDOW_WORDS
) -> DataFrame:
    """Id, number of words, number removed and remaining text of every document, one row per input row.

    Rows that share an id must share their text.  A row with a NULL id removes nothing and
    loses nothing, a NULL text is empty, and a text shorter than a window stays whole.  The words that are
    left are joined by one space.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = rows.where(F.col("id").isNotNull())
    sketch = repeated_items(known, lambda batch: (hashes for hashes, _, _ in _windows(batch["text"], length)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (hashes, row, position), found in sketch.value.answers(_windows(batch["text"], length)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[found].view(np.int64)), batch["id"].take(pa.array(row[found])), pa.array(position[found])],
                    ["window", "id", "position"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    windows = known.mapInArrow(candidates, f"window long, id {kind}, position int")
    earliest = windows.groupBy("window").agg(F.min("id").alias("earliest"))
    covered = (
        windows.join(earliest, "window")
        .where(F.col("id") > F.col("earliest"))
        .groupBy("id")
        .agg(F.collect_set("position").alias("positions"))
    )
    clean = F.arrow_udf(lambda t, p: _without_windows(t, p, length), "struct<n_words:long,n_removed:long,text:string>")
    return (
        rows.select("id", packed(F.col("text")).alias("text"))
        .join(covered, "id", "left")
        .select(F.col("id").alias(id_column), clean("text", "positions").alias("c"))
        .select(id_column, "c.*")
    )


def deduplicated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of a folder's ``documents`` table, as counts and a digest of the text."""
    left = remove_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
