"""Mine hard negatives: for each anchor and positive, similar rows of other labels that are not too similar.

Vectors are scaled to integers, so that scores are exact.  They are laid along a Hilbert curve inside each label and
written as Parquet blocks of neighbours, with the least and greatest value of every dimension as zone map.
Interval arithmetic on a zone map bounds all scores between an anchor and a block.  Only blocks whose bounds
touch one of the anchor's score windows are read and scored, and a window narrows when a task finds better rows.

Anchors are taken in groups of bounded size, each compared with the blocks in one scan.  A first look at one
block in sixteen tells how good a row must at least be, so that tasks return few rows that are dropped later.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import written

#: Rows of a block, as a power of two.
BLOCK_BITS = 10
#: Memory for the vectors of the anchors that are compared in one scan.
GROUP_BYTES = 8 << 20
_CURVE_BITS = 4
_LOOK = 16
#: Scores held at a time.
_SCORES = 1 << 21
_NONE = np.iinfo(np.int64).min


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of integer coordinates on a Hilbert curve, as the bits of a big-endian number."""
    x = cells.astype(np.int64).T.copy()
    for plane in range(bits - 1, 0, -1):
        below = (1 << plane) - 1
        for axis in x:
            upper = (axis >> plane) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for plane in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> plane) & 1 == 1, (1 << plane) - 1, 0)
    x ^= turned
    return np.stack([(axis >> plane) & 1 for plane in range(bits - 1, -1, -1) for axis in x], axis=1)


def _integers(column: pa.Array, scale: int, size: int) -> np.ndarray:
    """Vectors as rows of integers, filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    found = np.zeros((len(column), size))
    found[np.arange(size) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return found


def _vectors(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(vector.as_buffer(), dtype=np.int32) for vector in column]).astype(np.float64)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Block, label, ids and vectors of the blocks in a batch; a block that spans two labels or batches comes in pieces."""
    block, label = batch["block"].to_numpy(), batch["label"].to_numpy()
    edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(label) != 0)) + 1
    for first, last in zip([0, *edges], [*edges, len(block)]):
        if last > first:
            part = batch.slice(first, last - first)
            yield block[first], label[first], part["id"].to_numpy(), _vectors(part["vector"])


@dataclass(frozen=True)
class Anchors:
    """A group of anchors, the score windows of each, and whether they look for rows of their own label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool

    @cached_property
    def signs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)

    def reading(self, label: int, least: np.ndarray, greatest: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The anchors for which a block with this label and zone map may hold a score in a window."""
        up, down = self.signs
        highest, lowest = up @ greatest + down @ least, up @ least + down @ greatest
        touched = (highest[:, None] >= low) & (lowest[:, None] <= self.high) & (low <= self.high)
        return np.flatnonzero(((self.labels == label) == self.own_label) & touched.any(axis=1))


class Best:
    """The best ``keep`` rows that a task has found for each window of each anchor: higher scores, then smaller ids."""

    def __init__(self, anchors: Anchors, keep: int):
        self.anchors, self.keep, self.low = anchors, keep, anchors.low.copy()
        self.scores = np.full((*anchors.low.shape, keep), _NONE)
        self.ids = np.zeros_like(self.scores)

    def add(self, label: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        readers = self.anchors.reading(label, vectors.min(axis=0), vectors.max(axis=0), self.low)
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        step = max(1, _SCORES // len(ids))
        for first in range(0, len(readers), step):
            some = readers[first : first + step]
            scores = (self.anchors.vectors[some] @ vectors.T).astype(np.int64)
            if self.anchors.own_label:
                scores[self.anchors.ids[some][:, None] == ids] = _NONE
            for window in range(self.low.shape[1]):
                self._merge(some, window, scores, ids)

    def _merge(self, some: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low[some, window][:, None]) & (scores <= self.anchors.high[some, window][:, None])
        hit = np.flatnonzero(inside.any(axis=1))
        if not len(hit):
            return
        # equal scores rank by their place, as ids ascend
        ranked = np.where(inside[hit], scores[hit] * len(ids) + np.arange(len(ids))[::-1], _NONE)
        top = np.argpartition(ranked, -self.keep, axis=1)[:, -self.keep :] if len(ids) > self.keep else np.tile(np.arange(len(ids)), (len(hit), 1))
        some = some[hit]
        found = np.where(np.take_along_axis(ranked, top, axis=1) == _NONE, _NONE, np.take_along_axis(scores[hit], top, axis=1))
        found = np.concatenate([self.scores[some, window], found], axis=1)
        their = np.concatenate([self.ids[some, window], ids[top]], axis=1)
        order = np.lexsort((their, -np.maximum(found, _NONE + 1)), axis=-1)[:, : self.keep]
        self.scores[some, window] = found = np.take_along_axis(found, order, axis=1)
        self.ids[some, window] = np.take_along_axis(their, order, axis=1)
        self.low[some, window] = np.maximum(self.low[some, window], found[:, -1])

    def result(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores != _NONE)
        columns = [self.anchors.ids[anchor], window.astype(np.int32), self.ids[anchor, window, place], self.scores[anchor, window, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "id", "score"])


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The best rows of each window over all tasks, with their rank from 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _search(blocks: DataFrame, zones: DataFrame, anchors: Anchors, keep: int) -> DataFrame:
    """anchor, window, id, score and rank of the best ``keep`` rows in every window of every anchor."""
    def look(part: Column, anchors: Anchors) -> DataFrame:
        shared = blocks.sparkSession.sparkContext.broadcast(anchors)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                zone = zip(batch["label"].to_pylist(), _vectors(batch["least"]), _vectors(batch["greatest"])) if len(batch) else ()
                read = [len(shared.value.reading(*z, shared.value.low)) > 0 for z in zone]
                yield pa.RecordBatch.from_arrays([batch["block"].filter(pa.array(read, pa.bool_()))], ["block"])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(shared.value, keep)
            for batch in batches:
                for _, label, ids, vectors in _pieces(batch):
                    best.add(label, ids, vectors)
            yield best.result()

        chosen = written(zones.where(part).mapInArrow(choose, "block long").distinct(), "chosen")
        read = blocks.where(part).join(chosen, "block", "left_semi")
        return read.mapInArrow(score, "anchor long, window int, id long, score long")

    sample = F.pmod(F.xxhash64("block"), F.lit(_LOOK)) == 0
    seen = written(_first(look(sample, anchors), keep), "seen")
    worst = seen.where(F.col("rank") == keep).select("anchor", "window", "score").toArrow()
    low = anchors.low.copy()
    order = np.argsort(anchors.ids)
    place = order[np.searchsorted(anchors.ids[order], worst["anchor"].to_numpy())]
    low[place, worst["window"].to_numpy()] = worst["score"].to_numpy()
    rest = look(~sample, replace(anchors, low=low))
    return written(_first(seen.drop("rank").unionByName(rest), keep), "best")


def _anchor_group(rows: pa.Table, windows: int) -> Anchors:
    vectors = _vectors(rows["vector"].combine_chunks())
    low = np.full((len(vectors), windows), _NONE + 1)
    return Anchors(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, low, -low, True)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A component counts as floor(``scale`` * component), and a score is an inner product.  An anchor's positives are the
    ``positives`` best other rows with its label.  For each of them the ``negatives`` best rows of other labels are
    returned whose score is from ``least`` to ``most`` percent of the positive's.  Equal scores rank by smaller id.

    Rows without an id or label and rows whose vector is NULL or has a NULL or non-finite component take no part.
    Shorter vectors are filled up with zeros.  Ids should be unique: of anchors that share one, that with the smallest label and
    vector counts, and other rows that share an id count each.  Scaled components must stay below 2**20, else
    the job fails.  Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    given = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                        F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    given = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    range_of = given.agg(F.max(F.size("vector")).alias("size"), F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))).alias("reach"))
    size, reach = range_of.first()
    size, reach = max(size or 0, 1), scale * (reach or 0) + 1
    if reach >= 1 << 20:
        raise ValueError("vector components are too large for exact scores")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _integers(batch["vector"], scale, size)
                cells = np.clip((vectors / reach + 1) * (1 << (_CURVE_BITS - 1)), 0, (1 << _CURVE_BITS) - 1)
                curve = np.packbits(curve_positions(cells, _CURVE_BITS).astype(bool), axis=1)
                binary = [pa.array([row.tobytes() for row in data], pa.binary()) for data in (curve, vectors.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["anchor"], *binary], ["id", "label", "anchor", "curve", "vector"])

    # the id spreads many equal vectors over several partitions
    order = ["label", "curve", "id"]
    laid = given.mapInArrow(place, "id long, label long, anchor boolean, curve binary, vector binary").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = written(laid.select(F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"), "label", "id", "anchor", "vector"), "blocks")

    def map_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, label, _, vectors in _pieces(batch):
                zone = [vectors.min(axis=0).astype(np.int32).tobytes(), vectors.max(axis=0).astype(np.int32).tobytes()]
                yield pa.RecordBatch.from_pylist([{"block": block, "label": label, "least": zone[0], "greatest": zone[1]}])

    zones = written(blocks.drop("anchor").mapInArrow(map_zones, "block long, label long, least binary, greatest binary"), "zones")
    anchors = blocks.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    groups = -(-anchors.count() * size * 8 // GROUP_BYTES)
    anchors = written(anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(groups, 1)))), "anchors")

    found = []
    for part in range(groups):
        group = anchors.where(F.col("part") == part).toArrow()
        if not len(group):
            continue
        near = _search(blocks, zones, _anchor_group(group, 1), positives)
        wanted = _anchor_group(group, positives)
        score = np.full(wanted.low.shape, -1)
        order = np.argsort(wanted.ids)
        pairs = near.select("anchor", "rank", "score").toArrow()
        score[order[np.searchsorted(wanted.ids[order], pairs["anchor"].to_numpy())], pairs["rank"].to_numpy() - 1] = pairs["score"].to_numpy()
        # a negative score leaves an empty window
        wanted = replace(wanted, low=-(-least * score // 100), high=most * score // 100, own_label=False)
        far = _search(blocks, zones, wanted, negatives)
        positive = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(far.join(positive, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], schema)
