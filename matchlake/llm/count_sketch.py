"""A count-min sketch of hashed items, built per partition and merged by Spark.

The sketch has one row of 2**30 saturating counters.  A partition sends only the
counters it has touched, in blocks, and the blocks are summed in parallel.  The merged
result is one bit for each counter: whether at least two items fell on it.  An item that
occurs twice always has its bit set; an item that occurs once has it set when another item
shares its counter, which gets more frequent as the corpus grows.  Users treat the bit as
a filter before an exact step, so a full sketch costs time and never a result.

Further limits give one more bit each: whether the counter exceeds that limit too.  A partition counts an item at
most twice in one sending, so these tell common items from rare ones and are no exact counts.  The limit 0 tells
whether an item occurs at all.

The merged sketch is broadcast.  It takes at most 128 MB for each limit, whatever the input, and is sent compressed, as few
of its bits are set until it fills up.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

CELL_BITS = 30
_BLOCK_BITS = 16
_BLOCKS = 1 << (CELL_BITS - _BLOCK_BITS)
#: Blocks that are unpacked at a time.
_OPEN = 64
#: Counters that a task gathers before it sends them on.
_HELD = 4 << 20


class Sketch:
    """The merged bits by limit and block, unpacked only while they are looked at."""

    def __init__(self, blocks: dict[tuple[int, int], bytes], limits: int = 1):
        self.blocks = blocks
        self.limits = limits

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each item may occur more than once; never false for one that does.

        With several limits, the number of them that its counter exceeds.  Every call unpacks the blocks that it needs, so many items should be looked up at once (see ``answers``).
        """
        cells = _cells(hashes)
        order = np.argsort(cells)
        cells = cells[order]
        repeated = np.zeros(len(cells), dtype=bool if self.limits == 1 else np.uint8)
        cuts = np.searchsorted(cells, np.arange(0, _BLOCKS + 1, _OPEN, dtype=np.uint32) << np.uint32(_BLOCK_BITS))
        bits = np.empty((_OPEN, 1 << (_BLOCK_BITS - 3)), dtype=np.uint8)
        for i in np.flatnonzero(np.diff(cuts)):
            inside = cells[cuts[i] : cuts[i + 1]] & np.uint32((_OPEN << _BLOCK_BITS) - 1)
            for limit in range(self.limits):
                for j in range(_OPEN):
                    packed = self.blocks.get((limit, int(i) * _OPEN + j))
                    bits[j] = np.frombuffer(zlib.decompress(packed), dtype=np.uint8) if packed else 0
                repeated[order[cuts[i] : cuts[i + 1]]] += (bits.reshape(-1)[inside >> np.uint32(3)] << (inside & np.uint32(7)).astype(np.uint8)) & np.uint8(128) != 0
        return repeated

    def answers(self, parts: Iterable[tuple], most: int = 1 << 20) -> Iterator[tuple[tuple, np.ndarray]]:
        """Each part, a tuple that starts with hashes, and the answers for them.

        Parts are held back until there are ``most`` items to look up at once.
        """
        held: list[tuple] = []
        size = 0

        def looked_up() -> Iterator[tuple[tuple, np.ndarray]]:
            repeated = self.maybe_repeated(np.concatenate([part[0] for part in held]))
            return zip(held, np.split(repeated, np.cumsum([len(part[0]) for part in held])[:-1]))

        for part in parts:
            held.append(part)
            size += len(part[0])
            if size >= most:
                yield from looked_up()
                held, size = [], 0
        if held:
            yield from looked_up()


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _sent(held: list[np.ndarray]) -> pa.RecordBatch:
    """Touched counters by block, each at most twice.  Empties ``held``, so that they are in memory once."""
    cells = np.concatenate(held)
    held.clear()
    cells.sort()
    if len(cells) > 2:
        cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])]
    cuts = np.searchsorted(cells, np.arange(_BLOCKS + 1, dtype=np.uint32) << np.uint32(_BLOCK_BITS)).astype(np.int32)
    used = np.flatnonzero(np.diff(cuts))
    offsets = np.append(cuts[used], cuts[-1]) * np.int32(2)
    data = (cells & np.uint32((1 << _BLOCK_BITS) - 1)).astype(np.uint16)
    values = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), values], ["block", "cells"])


def _merge(batches: Iterator[pa.RecordBatch], limits: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Sum the counters of each block; the rows of a block follow one another."""
    current, counts = -1, np.zeros(1 << _BLOCK_BITS, dtype=np.int64)

    def result() -> pa.RecordBatch:
        above = [(i, counts > limit) for i, limit in enumerate(limits)]
        packed = [(i, zlib.compress(np.packbits(bits).tobytes(), 1)) for i, bits in above if bits.any()]
        columns = [pa.array([i for i, _ in packed], pa.int32()), pa.array([current] * len(packed), pa.int32()), pa.array([b for _, b in packed], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["limit", "block", "bits"])

    for batch in batches:
        blocks = batch["block"].to_numpy()
        edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
        for first, last in zip(edges[:-1], edges[1:]):
            if blocks[first] != current:
                if current >= 0:
                    yield result()
                current, counts = int(blocks[first]), np.zeros(1 << _BLOCK_BITS, dtype=np.int64)
            for cells in batch["cells"].slice(first, last - first):
                counts += np.bincount(np.frombuffer(cells.as_buffer(), dtype=np.uint16), minlength=1 << _BLOCK_BITS)
    if current >= 0:
        yield result()


def repeated_items(frame: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], limits: tuple[int, ...] = (1,)) -> Broadcast:
    """Broadcast the merged sketch of the items that ``hashes`` finds in each batch of the frame."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in hashes(batch):
                held.append(_cells(found))
                size += len(found)
                if size > _HELD:
                    yield _sent(held)
                    size = 0
        if size:
            yield _sent(held)

    counted = frame.mapInArrow(count, "block int, cells binary")
    merged = counted.repartition("block").sortWithinPartitions("block").mapInArrow(lambda b: _merge(b, limits), "limit int, block int, bits binary").toArrow()
    blocks = dict(zip(zip(merged["limit"].to_pylist(), merged["block"].to_pylist()), merged["bits"].to_pylist()))
    return frame.sparkSession.sparkContext.broadcast(Sketch(blocks, len(limits)))
