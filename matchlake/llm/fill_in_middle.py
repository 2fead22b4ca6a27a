"""Turn documents into fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

Cuts fall between units: runs of letters and single other characters, or plain characters.  They are drawn from
a hash of the document's id, so that reruns agree.  Texts are handled as UTF-8 bytes.  A sparse index holds only
the characters longer than one byte, and turns positions in characters into positions in bytes and back by binary
search; stretches of ASCII take no memory and no look-up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .buffers import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class WideCharacters:
    """The characters of a UTF-8 text that take more than one byte, and the bytes that they have in excess."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.at_character = self.at_byte - self.excess[:-1]

    def characters(self, cuts: np.ndarray) -> np.ndarray:
        """Number of characters before each cut given in bytes."""
        return cuts - self.excess[np.searchsorted(self.at_byte, cuts)]

    def bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Number of bytes before each cut given in characters."""
        return cuts + self.excess[np.searchsorted(self.at_character, cuts)]


def _unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions at which a run of letters or another single character starts, and the end of the data."""
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.append(np.flatnonzero(starts), len(data))


def _cut_texts(batch: pa.RecordBatch, words: bool, percent: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    draws = np.stack([batch[f"draw_{i}"].to_numpy() for i in range(4)])
    for part in text_slices(batch["text"]):
        wide = WideCharacters(part.data)
        starts = wide.characters(part.bounds)
        if words:
            units = _unit_starts(part.data, part.bounds)
            firsts = np.searchsorted(units, part.bounds)
        else:
            firsts = starts
        count = np.diff(firsts)
        first, second, share, order = draws[:, part.first : part.last]
        cuts = firsts[:-1] + np.sort([first % (count + 1), second % (count + 1)], axis=0)
        cuts = units[cuts] if words else wide.bytes(cuts)
        lengths = np.diff(np.vstack([starts[:-1], wide.characters(cuts)]), axis=0)
        rows = []
        for i, (a, b) in enumerate(cuts.T):
            text = part.data[part.bounds[i] : part.bounds[i + 1]].tobytes()
            a, b = a - part.bounds[i], b - part.bounds[i]
            if not text or share[i] % 100 >= percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
                rows.append(("plain", None, None, text))
            elif order[i] % 100 < suffix_first:
                rows.append(("spm", *lengths[:, i], b"".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]])))
            else:
                rows.append(("psm", *lengths[:, i], b"".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]])))
        form, prefix, middle, output = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch["id"].slice(part.first, part.last - part.first), pa.array(count.astype(np.int64)), pa.array(form),
             pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
            ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    unit: str = "word", seed: int = 1, percent: int = 90, suffix_first: int = 20,
) -> DataFrame:
    """Id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``percent`` of the texts are rearranged, of these ``suffix_first`` percent as suffix, prefix, middle (``spm``), the
    others as prefix, suffix, middle (``psm``).  Texts that are empty or NULL or hold one of the three marks stay
    ``plain``, whole and without lengths.  ``unit`` is ``word`` or ``character``.  Rows that share an id are cut by the
    same draws, also those whose id is NULL.  Other columns are ignored.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit is word or character, not {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *draws)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut_texts(batch, unit == "word", percent, suffix_first)

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(cut, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_column)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, b"|".join([PREFIX, SUFFIX, MIDDLE]).decode(), 4)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """The form, lengths and digests of every document of a folder's ``documents`` table, cut between words."""
    found = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
