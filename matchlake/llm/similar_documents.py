"""Groups of documents whose word shingles have a high Jaccard similarity.

The join is exact.  All shingles have one order: those that a count-min sketch knows to stand in
a single document come first, and common ones last, so that documents do not meet through phrases that many share.  A document with n shingles can only be linked with one that
shares c = ceil(threshold * n) of them, so two linked documents share at least k of their first n - c + k
shingles, for every k.  A document whose first n - c + 1 shingles are all its own is done.  The others meet
through this shortest prefix.  The more repeated shingles it has, the more candidates it meets, so
the longer a prefix is tested where they meet (k grows), and the more of its shingles must be shared before
the whole sets are compared.

No pair is ever a row.  Every shingle of a shortest prefix names the most central document that has it there, and all
documents that share the shingle meet in that document's family.  Families are compared with
matrix products inside tasks; a large one is cut into blocks, and every two blocks meet in a task of their own.
The work inside one family grows with the square of its number of different texts; equal
sets of shingles are compared once.  Of equal texts only the one with the smallest id is cut into shingles, so
copies neither make shingles common nor add to what is moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .buffers import mix, range_hashes, sequence_hashes, text_slices, word_ranges
from .components import smallest_reachable
from .count_sketch import repeated_items
from .scratch import written

SHINGLE_WORDS = 4
PERCENT = 85
#: Documents of a family that are compared in one task, at most twice as many.
BLOCK = 1536
_CODES = 1024
#: Rows of a table of pairs that are worked on at a time.
_STRIP = 256
#: Shingles that a task describes before it sends them on.
_HELD = 1 << 18
#: Texts that are copied at a time when they are picked from a batch.
_ROWS = 512
#: Counts in the sketch that tell repeated shingles from common ones.
_LIMITS = (1, 4, 16)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in text_slices(column):
        data = _LOWER[part.data]
        starts, ends, firsts = word_ranges(data, part.bounds)
        words = range_hashes(data, starts, ends)
        shingles = sequence_hashes(words, length)
        for first, last in zip(firsts[:-1], firsts[1:]):
            if last - first >= length:
                yield np.unique(shingles[first : last - length + 1])
            else:
                yield sequence_hashes(words[first:last], last - first) if last > first else words[:0]


def _marked_sets(column: pa.Array, marked: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The shingle sets of the marked texts; only a few texts are copied at a time."""
    for start in range(0, len(column), _ROWS):
        yield from _shingle_sets(column.slice(start, _ROWS).filter(marked.slice(start, _ROWS)), length)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _describe(shingles: np.ndarray, commonness: np.ndarray, percent: int) -> tuple:
    """Size, digest, and what the document publishes: required matches, prefix length, and its repeated shingles."""
    n = len(shingles)
    digest = [int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]
    own = n - int(np.count_nonzero(commonness))
    needed = -(-percent * n // 100)
    cost = n - needed + 1 - own
    if n == 0 or cost <= 0:
        return n, *digest, own, None, None, None
    matches = min(1 + cost // 4, needed)
    return n, *digest, own, matches, n - needed + matches - own, shingles[np.argsort(commonness, kind="stable")[own:]].view(np.int64)


def _strips(documents: int) -> list[slice]:
    return [slice(start, start + _STRIP) for start in range(0, documents, _STRIP)]


def _shared(owner: np.ndarray, code: np.ndarray, documents: int) -> np.ndarray:
    """How many codes every two documents have in common, as whole numbers in single precision."""
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((documents, documents), dtype=np.float32)
    width = int(code[-1]) + 1 if len(code) else 0
    present = np.empty((documents, min(_CODES, width)), dtype=np.float32)
    for start in range(0, width, _CODES):
        first, last = np.searchsorted(code, [start, start + _CODES])
        present.fill(0)
        present[owner[first:last], code[first:last] - start] = 1
        for strip in _strips(documents):
            total[strip] += present[strip] @ present.T
    return total


def _family_links(members: pa.StructArray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each member that reaches a smaller one within the family, and the smallest one it reaches."""
    ids = members.field("id").to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    members, ids = members.take(pa.array(order)), ids[order]
    n, matches, published = (members.field(c).to_numpy() for c in ("n", "matches", "published"))
    shingles = members.field("shingles")
    lengths = shingles.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(ids)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    _, code, count = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = count > 1
    kept = common[code]
    renumbered = np.cumsum(common) - 1
    owner, code, place = owner[kept], renumbered[code[kept]], place[kept]
    prefix = place < published[owner]
    strips = _strips(len(ids))
    both = _shared(owner[prefix], code[prefix], len(ids))
    linked = np.concatenate([both[s] >= np.minimum.outer(matches[s], matches) for s in strips])
    np.fill_diagonal(linked, False)
    if linked.any():
        del both
        both = _shared(owner, code, len(ids))
        for s in strips:
            shared = both[s].astype(np.int64)
            linked[s] &= 100 * shared >= percent * (np.add.outer(n[s], n) - shared)
    del both
    root = np.arange(len(ids))
    while True:
        near = np.minimum(root, np.concatenate([np.where(linked[s], root, len(ids)).min(axis=1) for s in strips]))
        near = near[near]
        if (near == root).all():
            break
        root = near
    moved = np.flatnonzero(root < np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def similar_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Id, number of distinct shingles and component of every document, one row per input row.

    Two documents are linked when 100 * shared >= percent * all of their distinct shingles; the component is the
    smallest id reachable by links, itself included.  A text with fewer words than a shingle is one shingle; one without
    words (or NULL) is linked with nothing.  Letters A to Z count as lower case.  A NULL id takes no part
    and has a NULL component.  Other columns are ignored.
    """
    keys = ["text_hash", "text_check"]
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select(
        "id", "text", F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("text_check")
    )
    kind = rows.schema["id"].dataType.simpleString()
    texts = written(rows.select("id", *keys), "texts")
    firsts_of_texts = texts.groupBy(*keys).agg(F.min("id").alias("id")).select(F.xxhash64("id", *keys).alias("row"))
    chosen = repeated_items(firsts_of_texts, lambda batch: iter([_unsigned(batch["row"])]), (0,))
    rows = rows.withColumn("row", F.xxhash64("id", *keys))

    def firsts_in(batch: pa.RecordBatch) -> pa.Array:
        """Marks the rows that stand for their text, and rarely a copy, which does no harm."""
        return pa.array(chosen.value.maybe_repeated(_unsigned(batch["row"])))

    sketch = repeated_items(
        rows.where(F.col("id").isNotNull()), lambda batch: _marked_sets(batch["text"], firsts_in(batch), shingle_words), _LIMITS
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 6 + [pa.list_(pa.int64())]
        names = ["id", *keys, "n", "digest", "check", "own", "matches", "published", "shingles"]
        for batch in batches:
            firsts = firsts_in(batch)
            sets = ((s,) for s in _marked_sets(batch["text"], firsts, shingle_words))
            batch = batch.select(["id", *keys]).filter(firsts)
            found, size, start = [], 0, 0
            for (shingles,), commonness in sketch.value.answers(sets):
                found.append(_describe(shingles, commonness, percent))
                size += len(shingles)
                if size >= _HELD or start + len(found) == len(batch):
                    part = batch.slice(start, len(found))
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in ("id", *keys)), *columns], names)
                    found, size, start = [], 0, start + len(found)

    described = written(
        rows.mapInArrow(
            describe,
            f"id {kind}, text_hash long, text_check long, n long, digest long, check long, own long, matches long, published long, shingles array<long>",
        ),
        "shingles",
    )
    sets = written(
        described.where("id is not null and n > 0").groupBy("digest", "check").agg(F.min("id").alias("first"), F.count_if(F.col("matches").isNotNull()).alias("open")),
        "sets",
    )
    firsts = sets.where("open > 0").select(F.col("first").alias("id"))
    shortest = (F.col("published") - F.col("matches") + 1).cast("int")
    prefixes = described.where("matches is not null").select(
        "id", (F.col("own") / F.col("n")).alias("own"), F.slice("shingles", F.lit(1), shortest).alias("prefix")
    )
    # An inner join moves the prefixes only; below a semi join Spark would move the whole sets.
    postings = prefixes.join(firsts, "id").select("id", "own", F.explode("prefix").alias("shingle"))
    centres = postings.groupBy("shingle").agg(F.min(F.struct("own", "id")).alias("c"), F.max("id").alias("last"), F.min("id").alias("least"))
    centres = centres.where("least < last").select("shingle", F.col("c.id").alias("family"))
    members = written(postings.select("id", "shingle").join(centres, "shingle").select("family", "id").distinct(), "families")
    sizes = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = written(
        members.join(sizes, "family")
        .withColumn("own_block", own_block)
        .select("family", "id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own_block", "blocks")
        .where("blocks = 1 or other != own_block")
        .select("family", "id", F.least("own_block", "other").alias("i"), F.greatest("own_block", "other").alias("j")),
        "cells",
    )
    grouped = (
        cells.join(described.where("matches is not null").select("id", "n", "matches", "published", "shingles"), "id")
        .groupBy("family", "i", "j")
        .agg(F.collect_list(F.struct("id", "n", "matches", "published", "shingles")).alias("members"))
    )

    def link(families: pa.Array) -> pa.Array:
        found = [_family_links(family.values, percent) for family in families]
        offsets = np.cumsum([0, *[len(a) for a, _ in found]], dtype=np.int32)
        a, b = (pa.array(np.concatenate(side)) for side in zip(*found))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([a, b], ["a", "b"]))

    links = grouped.select(F.explode(F.arrow_udf(link, f"array<struct<a:{kind},b:{kind}>>")("members")).alias("l")).select("l.*")
    roots = smallest_reachable(links)
    by_text = (
        described.select(*keys, "n", "digest", "check")
        .join(sets.select("digest", "check", "first").join(roots, F.col("first") == F.col("node"), "left"), ["digest", "check"], "left")
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), F.min(F.coalesce("root", "first")).alias("component"))
    )
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return texts.join(by_text, keys, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id")
    )


def keep_representatives(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """The documents with the smallest id of their group, with their columns unchanged.  Rows with a NULL id stay."""
    groups = similar_components(documents, id_column, text_column, shingle_words, percent)
    dropped = written(groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("dropped")).distinct(), "duplicates")
    return documents.join(dropped, documents[id_column] == dropped["dropped"], "left_anti")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of every document of a folder's ``documents`` table."""
    return similar_components(spark.read.parquet(f"{folder}/documents.parquet"))
