"""Benchmark passages in documents against a plain search for every window, on made-up rows with odd ones among them."""

import random
import re

import pytest

from matchlake.llm.benchmark_overlap import benchmark_overlap

SCHEMA = "doc_id long, text string, item_id string, window string, shingle string, id string"


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain_version(documents, items):
    windows: dict = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    for doc, text in documents:
        w = words(text)
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                items_here = windows.get(tuple(w[k : k + size]))
                if items_here:
                    hit |= set(range(k, k + size))
                    found |= items_here
        yield doc, len(w), len(hit), sorted(str(i) for i in found - {None})


@pytest.fixture(scope="module")
def rows():
    """Made-up items and documents; the words repeat often, so that many windows share their shingles."""
    r = random.Random(8)
    text = lambda n, size=60: " ".join(f"w{r.randrange(size)}é" if r.random() < 0.1 else f"Word{r.randrange(size)}" for _ in range(n))
    passage = text(30)
    items = [(i, text(n)) for i, n in enumerate([10, 11, 25, 40, 9, 4])]
    items += [(10, passage), (9, passage + " " + text(12)), (11, None), (12, ""), (13, " ,. "), (14, "Unique"), (15, "two, WORDS!"), (None, "an item without an id " + text(9)),
              (16, text(14)), (16, text(12)), (17, "same " * 14), (18, "漢字 かな 12")]
    documents = [(i, text(20) + "; " + (items[i % len(items)][1] or "") + "\n" + text(15)) for i in range(40)]
    documents += [(100, None), (101, ""), (102, "?!"), (103, " ".join(passage.split()[3:12])), (104, passage.upper().replace("É", "é")), (105, "unique"),
                  (106, "same " * 300), (107, text(6000, 40) + passage), (108, "..".join(passage.split())), (109, "a" * 5000), (None, passage), (None, "clean"),
                  (110, passage), (110, passage), (110, "another text with the same id"), (111, passage.split(" ", 1)[1] + " " + passage)]
    return documents, items


def test_equals_a_search_for_every_window(spark, rows):
    documents, items = rows
    docs = spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in documents], SCHEMA).repartition(4)
    bench = spark.createDataFrame([(i, t, "x", "x") for i, t in items], "item_id long, text string, doc_id string, shingles string").repartition(2)
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, bench).collect()]
    expected = list(plain_version(documents, items))
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert sum(r[2] > 0 for r in expected) > 30 and any(r[2] == 0 and r[1] > 0 for r in expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert benchmark_overlap(docs.limit(0), bench).count() == 0
    assert [tuple(r) for r in benchmark_overlap(docs, bench.limit(0)).collect()] == [(1, 2, 0, [])]
