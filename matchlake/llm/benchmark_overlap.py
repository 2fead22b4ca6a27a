"""Find the passages of benchmark items that stand in training documents.

An item is cut into windows of ten words.  A window occurs in a document only if each of its shingles of five words
does, so its rarest shingle is a sufficient prefix to look it up by.  One pass over the documents counts the shingles
that items hold; a second one takes out the places of the rarest shingles with the words around them.  A place and a
window that share a shingle are joined, must leave room for the whole window inside the document, and are
then compared word by word.

Both passes skip other shingles with a filter of fixed size (at most 16 MB, whatever the number of items).  Spark
broadcasts the windows themselves only where the table is small, and splits hot shingles where it is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .buffers import range_hashes, sequence_hashes, text_slices, word_ranges
from .scratch import written

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
_FILTER_BITS = 27
#: Shingles that a task gathers before it sends their counts on.
_HELD = 1 << 20
#: Capital letters become small ones; what is no letter, digit or character beyond ASCII becomes a space.
_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


class Words(NamedTuple):
    """The words of some consecutive documents: folded text, word bounds, word hashes, each document's first word."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    def text(self, first: int, last: int) -> bytes:
        """The words from ``first`` up to ``last``, joined by one space."""
        return b" ".join(self.data[self.starts[first] : self.ends[last - 1]].tobytes().split())


def _words(column: pa.Array) -> Iterator[Words]:
    for part in text_slices(column):
        data = _FOLD[part.data]
        starts, ends, firsts = word_ranges(data, part.bounds)
        yield Words(part.first, part.last, data, starts, ends, range_hashes(data, starts, ends), firsts)


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and document of every run of ``length`` words inside one document."""
    hashes = sequence_hashes(words.hashes, length)
    document = np.repeat(np.arange(words.last - words.first), np.diff(words.firsts))
    whole = np.flatnonzero(document[: len(hashes)] == document[length - 1 :]) if len(hashes) else np.empty(0, dtype=np.int64)
    return hashes[whole], whole, document[whole]


def _cut_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item with the hashes of its shingles; an item of fewer words is one window."""
    for batch in batches:
        for words in _words(batch["text"]):
            rows = []
            for i, (first, last) in enumerate(zip(words.firsts[:-1], words.firsts[1:])):
                size = min(WINDOW_WORDS, last - first)
                for at in range(first, last - size + 1) if size else ():
                    shingles = sequence_hashes(words.hashes[at : at + size], min(SHINGLE_WORDS, size))
                    rows.append((words.first + i, words.text(at, at + size), shingles.view(np.int64)))
            if rows:
                item, text, shingles = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["item"].take(pa.array(item)), pa.array(text, pa.binary()), pa.array(shingles, pa.list_(pa.int64()))],
                    ["item", "window", "shingles"],
                )


def _filter(shingles: DataFrame) -> Broadcast:
    """One bit for each value that the upper bits of the shingle hashes take."""
    cell = F.shiftrightunsigned("shingle", 64 - _FILTER_BITS) + 1
    blocks = shingles.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bits = np.zeros(1 << (_FILTER_BITS - 3), dtype=np.uint8)
    for block in blocks.toArrow().to_pylist():
        found = np.frombuffer(block["bits"], dtype=np.uint8)
        at = (block["block"] - 1) * len(found)
        bits[at : at + len(found)] = found
    return shingles.sparkSession.sparkContext.broadcast(bits)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes >> np.uint64(64 - _FILTER_BITS)
    return (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _shingle_counts(documents: DataFrame, wanted: Broadcast, lengths: list[int]) -> DataFrame:
    """How often each shingle that passes the filter occurs in all documents."""
    def totals(held: list[np.ndarray]) -> pa.RecordBatch:
        shingle, count = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(count)], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in _words(batch["text"]):
                for length in lengths:
                    hashes = _shingles(words, length)[0]
                    held.append(hashes[_passes(wanted.value, hashes)])
                    size += len(held[-1])
                if size > _HELD:
                    yield totals(held)
                    held, size = [], 0
        if size:
            yield totals(held)

    return documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _places(documents: DataFrame, wanted: Broadcast, lengths: list[int]) -> DataFrame:
    """A row with the number of words for each document, and one for each of its shingles that pass the filter.

    A shingle comes with the words around it, as far as a window that holds it can reach inside the document.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch["text"]):
                counts = np.diff(words.firsts)
                whole = [(np.arange(len(counts)), counts, None, None, None, None)]
                for length in lengths:
                    hashes, at, document = _shingles(words, length)
                    found = np.flatnonzero(_passes(wanted.value, hashes))
                    if not len(found):
                        continue
                    at, document = at[found], document[found]
                    left = np.maximum(at - (WINDOW_WORDS - length), words.firsts[document])
                    right = np.minimum(at + WINDOW_WORDS, words.firsts[document + 1])
                    around = [words.text(a, b) for a, b in zip(left, right)]
                    whole.append((document, None, hashes[found].view(np.int64), at - words.firsts[document], at - left, around))
                for document, count, shingle, position, before, around in whole:
                    rows = pa.array(document + words.first)
                    nothing = pa.nulls(len(rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(rows), batch["digest"].take(rows)]
                        + [nothing.cast(kind) if values is None else pa.array(values, kind) for values, kind in (
                            (count, pa.int64()), (shingle, pa.int64()), (position, pa.int32()), (before, pa.int32()), (around, pa.binary()))],
                        ["id", "digest", "n_words", "shingle", "position", "before", "around"],
                    )

    kind = documents.schema["id"].dataType.simpleString()
    rows = documents.withColumn("digest", F.xxhash64("text"))
    return rows.mapInArrow(find, f"id {kind}, digest long, n_words long, shingle long, position int, before int, around binary")


def _covered(spans: Column) -> Column:
    """Number of words in the union of an array of spans (start, length)."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(so_far, span):
        end = F.greatest(so_far["end"], span["start"] + span["length"])
        return F.struct((so_far["words"] + end - F.greatest(so_far["end"], span["start"])).alias("words"), end.alias("end"))

    return F.aggregate(F.sort_array(spans), start, add, lambda total: total["words"].cast("long"))


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Id, ``n_words``, ``n_hit`` and ``items`` of every document, one row per input row.

    ``n_hit`` counts the words inside any occurrence of a window, and ``items`` holds the ids of the items that the
    windows come from, as sorted text.  NULL texts have no words, items without words no window.  Rows of the
    benchmark that share an id are one item; the words of an item without an id are hit, but no id is listed for them.
    Documents that share an id are judged each by its own text.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    windows = written(items.mapInArrow(_cut_items, "item string, window binary, shingles array<long>"), "windows")
    shingles = windows.groupBy("window").agg(F.any_value("shingles").alias("s")).select("window", F.posexplode("s").alias("offset", "shingle"))
    sizes = windows.select(F.least(F.size(F.split(F.col("window").cast("string"), " ")), F.lit(SHINGLE_WORDS)).alias("n")).distinct()
    lengths = sorted(row.n for row in sizes.collect())
    counts = _shingle_counts(rows, _filter(shingles), lengths)
    # a window with a shingle that no document holds cannot occur
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("r"))
        .where("r.n > 0")
    )
    keys = written(rarest.select("window", "r.shingle", "r.offset"), "rarest")
    places = written(_places(rows, _filter(keys), lengths), "places")

    window, around = (F.split(F.col(c).cast("string"), " ") for c in ("window", "around"))
    hits = (
        places.where(F.col("shingle").isNotNull())
        .join(keys, "shingle")
        .withColumns({"words": window, "near": around, "skipped": F.col("before") - F.col("offset")})
        .where((F.col("skipped") >= 0) & (F.col("skipped") + F.size("words") <= F.size("near")))
        .where(F.slice("near", F.greatest("skipped", F.lit(0)) + 1, F.size("words")) == F.col("words"))
        .select("id", "digest", "window", F.struct((F.col("position") - F.col("offset")).alias("start"), F.size("words").alias("length")).alias("span"))
    )
    hits = written(hits, "hits")
    spans = hits.groupBy("id", "digest").agg(F.collect_set("span").alias("spans"))
    origins = (
        hits.select("id", "digest", "window").distinct()
        .join(windows.select("window", "item").distinct(), "window")
        .groupBy("id", "digest")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    found = spans.join(origins, spans["id"].eqNullSafe(origins["id"]) & (spans["digest"] == origins["digest"]), "left").select(
        spans["id"].alias("hit_id"), spans["digest"].alias("hit_digest"), _covered(F.col("spans")).alias("n_hit"), "items"
    )
    whole = places.where(F.col("n_words").isNotNull())
    return whole.join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest")), "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of a folder's ``documents`` table stands in its ``benchmark`` table."""
    found = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
