"""Reading landed JSON documents.

Each reader keeps the raw text verbatim and lifts the key the loader compares
on.  A document *parses* when it is a JSON object (hero and history lists:
an array).  Keys follow text-to-integer cast rules (``functions.casts``), so
``7016`` and ``"7016"`` are the same id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.casts import bigint_of, int_of
from matchlake.schemas import (
    HERO_DDL,
    HISTORY_ENTRY_DDL,
    MATCH_ID_DDL,
    PLAYER_DOC_DDL,
    TEAM_DOC_DDL,
)


#: Spark's parser would also take names and text in single quotes, which is not JSON.
STRICT = {"allowSingleQuotes": "false"}


def is_object(parsed: Column, raw: Column) -> Column:
    """True when ``raw`` is a JSON object; ``parsed`` is read from it with ``STRICT``.

    ``_corrupt_record`` is set on a syntax error and, with partial results,
    when a nested field has the wrong shape; only the second kind still has
    top-level keys.  The parser stops at the closing brace, so text after it
    shows only when the document stands as the one element of an array.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1, F.lit(False))
    return F.when(parsed.isNull(), F.lit(False)).when(
        parsed["_corrupt_record"].isNull(), alone
    ).otherwise(F.json_object_keys(raw).isNotNull() & F.try_parse_json(raw).isNotNull() & alone)


def all_elements(parsed: Column, texts: Column, element_ddl: str) -> Column:
    """A parsed array of objects that keeps its good elements beside odd ones.

    Spark drops the whole array when one element is not an object.  Only then are
    the elements parsed one by one from ``texts``; an odd one has only NULL fields.
    """
    return F.coalesce(parsed, F.transform(texts, lambda text: F.from_json(text, element_ddl, STRICT)))


def listed(raw: Column, element_ddl: str) -> Column:
    """The elements of a document that is a JSON array."""
    return all_elements(F.from_json(raw, f"ARRAY<{element_ddl}>", STRICT), F.from_json(raw, "ARRAY<STRING>", STRICT), element_ddl)


def match_documents(match_docs: DataFrame) -> DataFrame:
    """Landed match rows with ``is_json`` and ``doc_match_id`` (the JSON match id as BIGINT)."""
    j = F.from_json(F.col("raw_json"), MATCH_ID_DDL, STRICT)
    return (
        match_docs.withColumn("_j", j)
        .withColumn("is_json", is_object(F.col("_j"), F.col("raw_json")))
        .withColumn("doc_match_id", F.when(F.col("is_json"), bigint_of(F.col("_j.match_id"))))
        .drop("_j")
    )


def read_match_documents(match_docs: DataFrame) -> DataFrame:
    """batch_seq, raw_json, is_json, doc_match_id for every landed match row, repeats included."""
    return match_documents(match_docs).select("batch_seq", "raw_json", "is_json", "doc_match_id")


def player_profiles(player_docs: DataFrame) -> DataFrame:
    """Landed player rows with ``is_json``, the parsed ``profile`` and ``profile_account_id``."""
    j = F.from_json(F.col("raw_json"), PLAYER_DOC_DDL, STRICT)
    return (
        player_docs.withColumn("_j", j)
        .withColumn("is_json", is_object(F.col("_j"), F.col("raw_json")))
        .withColumn("profile", F.when(F.col("is_json"), F.col("_j.profile")))
        .withColumn("profile_account_id", bigint_of(F.col("profile.account_id")))
        .drop("_j")
    )


def read_player_profiles(player_docs: DataFrame) -> DataFrame:
    return player_profiles(player_docs).select(
        "account_id", "batch_seq", "raw_json", "is_json", "profile_account_id"
    )


def team_documents(team_docs: DataFrame) -> DataFrame:
    """Landed team rows with ``is_json``, ``team_key`` (the JSON team id as text) and ``name``."""
    j = F.from_json(F.col("raw_json"), TEAM_DOC_DDL, STRICT)
    return (
        team_docs.withColumn("_j", j)
        .withColumn("is_json", is_object(F.col("_j"), F.col("raw_json")))
        .withColumn("team_key", F.when(F.col("is_json"), F.col("_j.team_id")))
        .withColumn("name", F.when(F.col("is_json"), F.col("_j.name")))
        .withColumn("_team_id_text", F.col("_j.team_id"))
        .drop("_j")
    )


def read_team_documents(team_docs: DataFrame) -> DataFrame:
    return team_documents(team_docs).select("team_id", "batch_seq", "raw_json", "team_key", "name")


def hero_elements(hero_lists: DataFrame, seq_col: str = "batch_seq") -> DataFrame:
    """One row per element of each hero list: seq_col, pos, hero_id, localized_name, primary_attr, id_text."""
    parsed = hero_lists.select(seq_col, listed(F.col("raw_json"), HERO_DDL).alias("_a"))
    return parsed.select(seq_col, F.posexplode("_a").alias("pos", "_e")).select(
        seq_col,
        F.col("pos").cast("int").alias("pos"),
        int_of(F.col("_e.id")).alias("hero_id"),
        F.col("_e.localized_name").alias("localized_name"),
        F.col("_e.primary_attr").alias("primary_attr"),
        F.col("_e.id").alias("id_text"),
    )


def read_hero_lists(hero_docs: DataFrame) -> DataFrame:
    return hero_elements(hero_docs).select("batch_seq", "pos", "hero_id", "localized_name", "primary_attr")


def read_history_lists(history_docs: DataFrame) -> DataFrame:
    """One row per entry of each landed history list, with its 0-based position as landed."""
    parsed = history_docs.select(
        "fetch_id", "team_id", listed(F.col("raw_json"), HISTORY_ENTRY_DDL).alias("_a")
    )
    return parsed.select("fetch_id", "team_id", F.posexplode("_a").alias("pos", "_e")).select(
        "fetch_id",
        "team_id",
        F.col("pos").cast("int").alias("pos"),
        bigint_of(F.col("_e.match_id")).alias("match_id"),
        bigint_of(F.col("_e.start_time")).alias("start_time"),
    )
