"""Threshold-scaled fingerprints of documents.

Every run of five words is hashed to 32 bits, and a fingerprint keeps all
hashes below a fixed fraction of the range.  What is kept depends on the
shingle alone, so fingerprints can be merged by union, and the share of one
fingerprint found in another estimates how much of a short document a long one
contains, however unequal they are.

A text of fewer than five words is one shingle.  Where no hash lies below the
fraction, the smallest one is kept, so that only texts without words have an
empty fingerprint.  Fingerprints of longer texts do not hold such a hash, so whether
they contain the short text is not known from them; a larger fraction makes this rarer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One hash in so many is kept.
KEEP_ONE_IN = 8


def with_fingerprint(frame: DataFrame, text: Column, name: str, keep_one_in: int = KEEP_ONE_IN) -> DataFrame:
    """Add the sorted array of kept hashes of a text under the given column name, in place of a column that has it.

    A NULL text counts as empty; repeated rows and all other columns stay.
    """
    taken = {c.lower() for c in (*frame.columns, name)}
    words, hashed = [f"{name}_{i}" for i in range(len(taken) + 2) if f"{name}_{i}".lower() not in taken][:2]
    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")
    frame = frame.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
    w, n = F.col(words), F.size(words)
    runs = F.transform(
        F.slice(w, F.lit(1), n - (SHINGLE_WORDS - 1)),
        lambda first, i: F.shiftrightunsigned(F.xxhash64(first, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]), 32),
    )
    short = F.when(n > 0, F.array(F.shiftrightunsigned(F.xxhash64(w), 32))).otherwise(F.array().cast("array<bigint>"))
    frame = frame.withColumn(hashed, F.when(n >= SHINGLE_WORDS, runs).otherwise(short))
    h = F.col(hashed)
    below = F.filter(h, lambda x: x < (1 << 32) // keep_one_in)
    frame = frame.withColumn(name, below)
    kept = F.when(F.size(name) > 0, F.array_sort(F.array_distinct(name))).when(F.size(h) > 0, F.array(F.array_min(h))).otherwise(h)
    return frame.withColumn(name, kept).drop(words, hashed)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles of two documents; two without words are alike."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, F.lit(1.0)).otherwise(common / union)


def containment(a: Column, b: Column, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """Estimated share of the first document's shingles that the second one holds; 1 if the first has none.

    NULL (not known) if the first fingerprint has only a hash above the kept fraction and the second one
    does not reach up to it.  Both must be made with the given ``keep_one_in``.
    """
    unknown = (F.array_min(a) >= (1 << 32) // keep_one_in) & (F.array_min(a) > F.array_max(b))
    share = F.size(F.array_intersect(a, b)) / F.size(a)
    return F.when(F.size(a) == 0, F.lit(1.0)).when(unknown, F.lit(None).cast("double")).otherwise(share)
