"""Keyed writes expressed as joins: upsert, update-from and strict append.

Each returns the full new content of the target; the warehouse writes it as
a new segment (``plans.warehouse``), so a table is never overwritten while it
is being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.quality import key_violations


class DuplicateSourceKey(ValueError):
    """The source of a keyed write holds one key more than once."""


def require_unique(source: DataFrame, keys: list[str]) -> None:
    """Raise when a key repeats (or has a NULL part) in ``source``."""
    if not key_violations(source, keys).isEmpty():
        raise DuplicateSourceKey(f"source repeats a key among {keys}")


def _presence(df: DataFrame, keys: list[str], flag: str, prefix: str) -> DataFrame:
    return df.select(
        *keys, *(F.col(c).alias(prefix + c) for c in df.columns if c not in keys), F.lit(True).alias(flag)
    )


def upsert_by_key(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Insert source rows with new keys; for matched keys overwrite only ``update_cols``, NULLs included.

    Other rows and columns of the target are kept as they were.
    """
    t = _presence(target, keys, "_t", "t_")
    s = _presence(source, keys, "_s", "s_")
    j = t.join(s, keys, "full_outer")
    out: list[Column] = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        src = F.col("s_" + c) if c in source.columns else F.lit(None).cast(target.schema[c].dataType)
        matched_value = src if c in update_cols else F.col("t_" + c)
        out.append(
            F.when(F.col("_t") & F.col("_s"), matched_value)
            .when(F.col("_s"), src)
            .otherwise(F.col("t_" + c))
            .alias(c)
        )
    return j.select(*out)


def update_from(target: DataFrame, source: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of target rows whose key is in source; never inserts rows."""
    s = _presence(source.select(*keys, *cols), keys, "_s", "s_")
    j = target.join(s, keys, "left")
    return j.select(
        *(
            F.when(F.col("_s"), F.col("s_" + c)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in target.columns
        )
    )


def strict_append_audit(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows flagged ``_bad`` when a key part is NULL, the key repeats in source, or is in target."""
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    repeats = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    in_target = target.select(*keys).distinct().withColumn("_in_t", F.lit(True))
    flagged = (
        source.join(repeats, keys, "left")
        .join(in_target, keys, "left")
        .withColumn("_bad", null_part | F.col("_n").isNotNull() | F.coalesce(F.col("_in_t"), F.lit(False)))
    )
    return flagged.drop("_n", "_in_t")


def append_strict(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[bool, int, DataFrame]:
    """Append ``source`` to ``target`` only if no key is NULL, repeated or already present.

    Returns (accepted, number of violating source rows, new content).  A
    rejected batch leaves the target as it was.
    """
    bad = strict_append_audit(target, source, keys).where(F.col("_bad")).count()
    if bad:
        return False, bad, target
    return True, 0, target.unionByName(source.select(*target.columns))


def full_refresh(source: DataFrame) -> DataFrame:
    """The new content of a fully refreshed table: exactly ``source``."""
    return source
