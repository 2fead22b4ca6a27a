"""Remove every byte string of a given length that also starts elsewhere.

Equal strings must meet in one task without sending every suffix of the corpus.  Each window of
200 bytes has an anchor, the 64 bytes in it with the smallest hash; equal windows have
equal anchors.  Windows that follow one another mostly share theirs, so a document
becomes a row of stretches, each with its anchor.  A count-min sketch drops the anchors that occur once, which
leaves the stretches that can hold a repeated window.

Stretches that are equal as a whole are repeated as a whole, which hashes and positions tell.  The
different stretches of one anchor are cut out of the texts, once each, and go to a shard, which builds
a suffix array and common prefixes over them: windows that share all their bytes with a neighbour are
repeated.  An anchor with very many different stretches is dealt over several shards.  Each of these then
publishes the hash of every distinct window, and a window found in two of them is repeated as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .buffers import range_hashes, text_slices
from .count_sketch import repeated_items
from .packed import packed, unpack
from .scratch import written
from .suffixes import common_prefixes, suffix_array

LENGTH = 200
ANCHOR = 64
#: Different stretches of one anchor that share a shard, and bytes for which one suffix array is built.
SHARD = 4096
ARRAY_BYTES = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)


def _stretches(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, row, start and end in the document, and start in the slice's bytes, for runs of windows with one anchor."""
    for part in text_slices(column):
        windows = len(part.data) - length + 1
        if windows <= 0:
            continue
        at = np.arange(len(part.data) - ANCHOR + 1)
        hashes = range_hashes(part.data, at, at + ANCHOR)
        least = (hashes & ~_LOW) | at.astype(np.uint64)
        width, reach = 1, length - ANCHOR + 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:windows], least[reach - width : reach - width + windows])
        row = np.repeat(np.arange(part.last - part.first), np.diff(part.bounds))
        whole = row[:windows] == row[length - 1 :]
        changed = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:windows] != row[: windows - 1])])
        first = np.flatnonzero(changed & whole)
        if not len(first):
            continue
        stops = np.append(np.flatnonzero(np.diff(whole.astype(np.int8)) < 0) + 1, windows)
        last = np.minimum(np.append(first[1:], windows), stops[np.searchsorted(stops, first, side="right")])
        begin = part.bounds[row[first]]
        yield hashes[(least[first] & _LOW).astype(np.int64)], row[first] + part.first, first - begin, last - begin + length - 1, first, part.data


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches that each packed text has to show, with their bytes, about ``ARRAY_BYTES`` at a time."""
    names = ["anchor", "digest", "size", "shards", "shard"]
    for batch in batches:
        first, held, texts = 0, 0, []
        for row, (text, places) in enumerate(zip(batch["text"], batch["places"]), 1):
            data = unpack(text.as_py())
            for start, size in zip(places.values.field("start").to_pylist(), places.values.field("size").to_pylist()):
                texts.append(data[start : start + size])
                held += size
            if held >= ARRAY_BYTES or row == batch.num_rows:
                shown = batch["places"].slice(first, row - first).flatten()
                yield pa.RecordBatch.from_arrays([*(shown.field(name) for name in names), pa.array(texts, pa.binary())], [*names, "text"])
                first, held, texts = row, 0, []


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges inside the different stretches of each anchor, and the windows to compare between shards."""
    names = ["anchor", "digest", "begin", "end", "window"]

    def solve(rows: pa.Table) -> pa.RecordBatch:
        texts = rows["text"].combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        sizes = np.array([len(t.as_buffer()) for t in texts])
        data = np.frombuffer(b"".join(t.as_py() for t in texts), dtype=np.uint8)
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(data)) - begins[owner]
        window = offset <= sizes[owner] - length
        order = suffix_array(data)
        group = np.cumsum(common_prefixes(data, order, length) < length)
        order, group = order[window[order]], group[window[order]]
        repeated = np.zeros(len(data) + 1, dtype=bool)
        repeated[order] = np.bincount(group)[group] > 1
        edge = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
        first = np.flatnonzero(repeated[:-1] & (edge[:-1] | ~np.concatenate([[False], repeated[:-2]])))
        last = np.flatnonzero(repeated[:-1] & (edge[1:] | ~repeated[1:]))
        split = rows["shards"].to_numpy()[owner[order]] > 1
        single = order[split & np.concatenate([[True], group[1:] != group[:-1]])]
        source = np.concatenate([owner[first], owner[single]])
        hashes = range_hashes(data, single, single + length).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [
                rows["anchor"].combine_chunks().take(pa.array(source)) if len(rows) else rows["anchor"],
                rows["digest"].combine_chunks().take(pa.array(source)),
                pa.array(np.concatenate([offset[first], offset[single]])),
                pa.array(np.concatenate([offset[last], offset[single]]) + length),
                pa.array(np.concatenate([np.zeros(len(first), dtype=np.int64), hashes]), mask=np.arange(len(source)) < len(first)),
            ],
            names,
        )

    held: list[pa.RecordBatch] = []
    size, current = 0, None
    for batch in batches:
        keys = np.stack([batch["anchor"].to_numpy(), batch["shard"].to_numpy()], axis=1)
        edges = np.append(np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=keys[:1] + 1), axis=1)), len(keys))
        for first, last in zip(edges[:-1], edges[1:]):
            if size >= ARRAY_BYTES and tuple(keys[first]) != current:
                yield solve(pa.Table.from_batches(held).combine_chunks())
                held, size = [], 0
            part = batch.slice(first, last - first)
            held.append(part)
            size += int(part["size"].to_numpy().sum())
            current = tuple(keys[first])
    if held:
        yield solve(pa.Table.from_batches(held).combine_chunks())


def _without_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Bytes of each text, bytes removed, removed runs, and the bytes left."""
    rows = []
    for text, covered in zip(texts, ranges):
        data = unpack(text.as_py())
        if not covered.is_valid:
            rows.append((len(data), 0, 0, data))
            continue
        change = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(change, covered.values.field("begin").to_numpy(), 1)
        np.add.at(change, covered.values.field("end").to_numpy(), -1)
        removed = np.cumsum(change)[:-1] > 0
        runs = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].sum())
        rows.append((len(data), int(removed.sum()), int(runs), np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()))
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_bytes", "n_removed", "n_spans", "left"])


def remove_repeated_bytes(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH
) -> DataFrame:
    """Id, number of bytes, number removed, number of removed runs and bytes left of every document, one row per input row.

    A byte goes when it is covered by a string of ``length`` UTF-8 bytes that also starts anywhere else, in the same
    document or another; strings are judged on the input.  What is left may cut a character.  Rows that share an id must share their
    text, and each counts as an occurrence.  A row with a NULL id takes no part and stays whole; a NULL text is empty.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = rows.where(F.col("id").isNotNull())
    kind = rows.schema["id"].dataType.simpleString()
    sketch = repeated_items(known, lambda batch: (found[0] for found in _stretches(batch["text"], length)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (anchors, row, begin, end, first, data), repeated in sketch.value.answers(_stretches(batch["text"], length), 1 << 18):
                kept = np.flatnonzero(repeated)
                size = (end - begin)[kept]
                digests = range_hashes(data, first[kept], first[kept] + size)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row[kept])), pa.array(begin[kept]), pa.array(size), pa.array(anchors[kept].view(np.int64)), pa.array(digests.view(np.int64))],
                    ["id", "start", "size", "anchor", "digest"],
                )

    stretches = written(known.mapInArrow(candidates, f"id {kind}, start long, size long, anchor long, digest long"), "stretches")
    kinds = written(
        stretches.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"), F.min(F.struct("id", "start")).alias("at")), "kinds"
    )
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    shards = F.ceil(F.col("different") / SHARD)
    place = F.struct(F.col("at.start").alias("start"), "size", "anchor", "digest", shards.alias("shards"), F.pmod("digest", shards).alias("shard"))
    wanted = kinds.join(mixed, "anchor").groupBy(F.col("at.id").alias("id")).agg(F.collect_list(place).alias("places"))
    stretch_texts = (
        known.select("id", packed(F.col("text")).alias("text"))
        .join(wanted, "id")
        .select("text", "places")
        .mapInArrow(_cut_out, "anchor long, digest long, size long, shards long, shard long, text binary")
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard")
    )
    found = written(
        stretch_texts.mapInArrow(
            lambda batches: _repeats(batches, length), "anchor long, digest long, begin long, end long, window long"
        ),
        "repeats",
    )
    between = found.where("window is not null")
    shared = between.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    ranges = (
        kinds.where("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))
        .union(found.where("window is null").drop("window"))
        .union(between.join(shared, "window", "left_semi").select("anchor", "digest", "begin", "end"))
    )
    covered = (
        stretches.select("id", "start", "anchor", "digest")
        .join(ranges, ["anchor", "digest"])
        .groupBy("id")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("ranges"))
    )
    clean = F.arrow_udf(_without_ranges, "struct<n_bytes:long,n_removed:long,n_spans:long,left:binary>")
    texts = rows.select("id", packed(F.col("text")).alias("text"))
    return texts.join(covered, "id", "left").select(F.col("id").alias(id_column), clean("text", "ranges").alias("c")).select(id_column, "c.*")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of a folder's ``documents`` table, as counts and a digest of the bytes."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
