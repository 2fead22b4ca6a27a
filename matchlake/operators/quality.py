"""Integrity checks, quarantine and deletes with referential actions.

Parquet cannot declare keys, so the warehouse's primary and foreign keys are
checked by Spark jobs that return the violations, and the ``ON DELETE``
rules are applied as anti-joins (cascade) or conditional columns (set NULL).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.casts import any_true, bad_int
from matchlake.operators.matches import parse_match_documents, spread
from matchlake.operators.staging import profile_problem
from matchlake.schemas import FOREIGN_KEYS, HERO_DDL, PRIMARY_KEYS
from matchlake.sources.documents import listed, player_profiles, team_documents

CHECK_TYPES_COLUMNS = ["source", "batch_seq", "raw_json", "problem"]


def _problems(df: DataFrame, source: str, problem) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"), "batch_seq", "raw_json", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def match_problems(parsed: DataFrame) -> DataFrame:
    """Problem rows of match documents already parsed by ``parse_match_documents``."""
    problem = F.when(~F.col("is_json"), F.lit("malformed")).when(F.col("bad_value"), F.lit("bad_value"))
    return _problems(parsed, "match_docs", problem)


def match_doc_problems(match_docs: DataFrame) -> DataFrame:
    return match_problems(parse_match_documents(spread(match_docs).select("batch_seq", "raw_json")))


def player_doc_problems(player_docs: DataFrame) -> DataFrame:
    profiles = player_profiles(player_docs)
    return _problems(profiles, "player_docs", profile_problem(profiles))


def team_doc_problems(team_docs: DataFrame) -> DataFrame:
    teams = team_documents(team_docs)
    problem = F.when(~F.col("is_json"), F.lit("malformed")).when(
        bad_int(F.col("_team_id_text")), F.lit("bad_value")
    )
    return _problems(teams, "team_docs", problem)


def hero_doc_problems(hero_docs: DataFrame) -> DataFrame:
    heroes = hero_docs.withColumn("_a", listed(F.col("raw_json"), HERO_DDL))
    is_array = F.json_array_length(F.col("raw_json")).isNotNull() & F.try_parse_json(F.col("raw_json")).isNotNull()
    bad = F.exists(F.col("_a"), lambda e: any_true(bad_int(e["id"])))
    problem = F.when(~is_array, F.lit("malformed")).when(F.coalesce(bad, F.lit(False)), F.lit("bad_value"))
    return _problems(heroes, "hero_docs", problem)


def check_types(
    match_docs: DataFrame,
    player_docs: DataFrame,
    team_docs: DataFrame,
    hero_docs: DataFrame,
    parsed_matches: DataFrame | None = None,
) -> DataFrame:
    """Landed documents that are malformed, hold a value failing its type, or exceed a length limit.

    One row per problem document, repeats included, with the first problem
    that applies: 'malformed', 'bad_value' or 'too_long' (country codes).
    ``parsed_matches`` may pass the match documents already parsed.
    """
    return reduce(
        DataFrame.unionByName,
        [
            match_problems(parsed_matches) if parsed_matches is not None else match_doc_problems(match_docs),
            player_doc_problems(player_docs),
            team_doc_problems(team_docs),
            hero_doc_problems(hero_docs),
        ],
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """match_id, batch_seq, problem of the matches kept out of all facts."""
    return classified.where(F.col("problem").isNotNull()).select("match_id", "batch_seq", "problem")


# ---------------------------------------------------------------- keys


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL in some part or occur more than once, with their counts."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | any_null)
    )


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return key_violations(df, keys)


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    Parent keys are first reduced to those the child refers to (a semi-join
    whose small side can be broadcast), so checking a new batch against a
    large parent scans the parent's key column without shuffling it.
    """
    refs = child.select(F.col(child_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    found = parent.select(F.col(parent_col).alias("_pk")).join(refs, "_pk", "left_semi").distinct()
    return child.where(F.col(child_col).isNotNull()).join(found, F.col(child_col) == F.col("_pk"), "left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str | None = None) -> DataFrame:
    return orphans(child, parent, child_col, parent_col or child_col)


def key_collisions(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` whose key is also a key of ``new``.

    The existing table is only scanned for its key columns and semi-joined
    with the new keys, so appending a batch never shuffles the whole table.
    """
    return existing.select(*keys).join(new.select(*keys).distinct(), keys, "left_semi")


def integrity_counts(
    tables: dict[str, DataFrame],
    parents: dict[str, DataFrame] | None = None,
    existing: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """check_name, violations for every primary and foreign key whose tables are given.

    pk_<table>: rows of ``tables`` whose key is NULL or repeated.  fk_*: rows
    of a child in ``tables`` with a non-NULL reference missing from the
    parent, looked up in ``parents`` first.  new_<table>: when ``tables``
    holds only rows about to be appended and ``existing`` the table before
    them, existing rows with a key among the new ones.
    """
    parents = parents or {}
    existing = existing or {}
    parts = []

    def add(check: str, rows: DataFrame) -> None:
        parts.append(rows.select(F.lit(check).alias("check_name"), F.col("v").cast("bigint").alias("violations")))

    for name, keys in PRIMARY_KEYS.items():
        if name in tables:
            add(f"pk_{name}", key_violations(tables[name], keys).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("v")))
            if name in existing:
                add(f"new_{name}", key_collisions(existing[name], tables[name], keys).agg(F.count(F.lit(1)).alias("v")))
    for check, child, ccol, parent, pcol in FOREIGN_KEYS:
        parent_rows = parents.get(parent, tables.get(parent))
        if child in tables and parent_rows is not None:
            add(check, orphans(tables[child], parent_rows, ccol, pcol).agg(F.count(F.lit(1)).alias("v")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- deletes


def delete_cascade(child: DataFrame, deleted_keys: DataFrame, keys: list[str] | str) -> DataFrame:
    """Child rows that survive the deletion of the parents in ``deleted_keys``."""
    keys = [keys] if isinstance(keys, str) else keys
    return child.join(deleted_keys.select(*keys).distinct(), keys, "left_anti")


def delete_set_null(child: DataFrame, deleted_keys: DataFrame, col: str, parent_col: str | None = None) -> DataFrame:
    """Child rows with ``col`` set to NULL where it referred to a deleted parent."""
    gone = (
        deleted_keys.select(F.col(parent_col or col).alias("_gone"))
        .where(F.col("_gone").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    out = child.join(gone, F.col(col) == F.col("_gone"), "left")
    return out.withColumn(
        col, F.when(F.col("_hit"), F.lit(None).cast(child.schema[col].dataType)).otherwise(F.col(col))
    ).drop("_gone", "_hit")
