"""Plan shape and warehouse invariants on the test tables."""

import os

from pyspark.sql import functions as F

from matchlake.operators.matches import classify_matches, parse_match_documents, parse_matches
from matchlake.operators.staging import first_match_rows, settled_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classifying_matches_moves_none_of_them(spark):
    staged = spark.createDataFrame([(1, '{"match_id":1}', 1)], "match_id long, raw_json string, _ingest_seq long")
    heroes = spark.createDataFrame([(1,)], "hero_id int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning" not in _plan(classify_matches(parse_matches(staged), heroes))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_first_landings_are_chosen_without_moving_documents(spark):
    """Made-up landings: a later one, copies in one batch, and different texts in one batch."""
    landings = [(2, 1, "a"), (1, 1, "b"), (1, 2, "c"), (1, 2, "c"), (3, 3, "d"), (3, 3, "f"), (3, 3, "e"), (4, 3, "g")]
    rows = [(batch, f'{{"match_id":{match},"x":"{text}"}}') for batch, match, text in landings]
    parsed = parse_match_documents(spark.createDataFrame(rows, "batch_seq long, raw_json string").coalesce(1))
    parsed = parsed.withColumn("row", F.monotonically_increasing_id())
    first = first_match_rows(parsed)
    assert {(r.match_id, r.differ) for r in first.collect()} == {(1, False), (2, False), (3, True)}
    chosen = settled_rows(parsed, first, first.where("differ"))
    texts = parsed.join(chosen, "row", "left_semi").select("raw_json").collect()
    assert sorted(r.raw_json[-3] for r in texts) == ["b", "c", "f"]
