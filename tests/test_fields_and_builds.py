"""Profiles of document fields, and item builds, on small rows made for the tests."""

import json
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from matchlake.plans.builds import ITEM_SLOTS, hero_item_builds
from matchlake.plans.fields import document_field_profile, field_types


def test_fields_of_one_document():
    text = '{"a": [1, 2.5, {"b": null}], "A ": true, "é.x": {"": "t"}, "n": 1e999, "a": []}'
    assert field_types(text) == {
        ("$", "object"), ("$.a", "array"), ("$.A ", "boolean"), ("$.é.x", "object"), ("$.é.x.", "string"), ("$.n", "number"),
    }
    assert field_types(" [[]] ") == {("$", "array"), ("$[]", "array")}
    for odd in ("", "{'a': 1}", '{"a": NaN}', '{"a": 1} x', "[" * 200_000, "[01]"):
        assert field_types(odd) == set()
    assert field_types("9" * 100_000) == {("$", "number")}


def test_field_profile_counts_documents_and_batches(spark):
    rows = [(3, '{"a": [1, 2]}'), (1, '{"a": [null]}'), (3, '{"a": [1, 2]}'), (9, "broken"), (2, '{"\\ud800": 1}')]
    documents = spark.createDataFrame(rows, "batch_seq int, raw_json string").withColumn("path", F.lit("x"))
    lists = spark.sql("SELECT timestamp '2025-01-07 23:59:59Z' AS fetched_at, '[7]' AS raw_json")
    found = {tuple(r) for r in document_field_profile({"docs": documents, "lists": lists}).collect()}
    assert found == {
        ("docs", "$", "object", 4, 1, 3), ("docs", "$.a", "array", 3, 1, 3), ("docs", "$.a[]", "number", 2, 3, 3),
        ("docs", "$.a[]", "null", 1, 1, 1), ("docs", "$.?", "number", 1, 2, 2),
        ("lists", "$", "array", 1, 2, 2), ("lists", "$[]", "number", 1, 2, 2),
    }
    assert document_field_profile({"docs": documents.limit(0)}).count() == 0


def test_builds_equal_counting_every_combination(spark):
    r = random.Random(5)
    # one hero has most games; hero 9 is not in the dimension
    rows = [(r.choice([1, 1, 1, 2, 9, None]), r.choice([True, False, None]), *(r.choice([0, None, 1, 2, 3, 10, 11, r.randrange(50)]) for _ in range(6))) for _ in range(1500)]
    facts = spark.createDataFrame(rows, "hero_id int, win_flag boolean, " + ", ".join(f"{s} int" for s in ITEM_SLOTS))
    heroes = spark.createDataFrame([(1,), (2,)], "hero_id int")
    games, wins, played = Counter(), Counter(), Counter()
    for hero, won, *slots in rows:
        played[hero] += 1
        items = sorted({i for i in slots if i})
        for n in range(1, len(items) + 1):
            for build in combinations(items, n):
                games[hero, build] += 1
                wins[hero, build] += won is True
    want = {
        (hero, ",".join(map(str, build)), n, wins[hero, build])
        for (hero, build), n in games.items()
        if hero in (1, 2) and n >= 5 and 100 * n >= 2 * played[hero]
    }
    found = hero_item_builds(facts, heroes, min_share=2).collect()
    assert {tuple(r)[:4] for r in found} == want and len(found) == len(want) > 50
    assert hero_item_builds(facts.limit(0), heroes).count() == 0
