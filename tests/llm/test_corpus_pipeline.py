"""The stages of the corpus pipeline, one after another, on a small made-up corpus and on an empty table."""

import os
import random

import corpus_pipeline
from matchlake.llm import byte_bpe

SCHEMA = "doc_id long, source string, text string, url string"


def test_stages_drop_and_change_only_what_they_should(spark):
    r = random.Random(8)
    words = [f"word{i}" for i in range(3000)]
    clean = {i: " ".join(r.choices(words, k=150)) for i in range(60)}
    # made-up address, short text and copies
    texts = clean | {60: clean[3] + " more", 61: clean[3], 62: "too short", 63: None, 64: " ".join(r.choices(words, k=150)) + " jo@example.com"}
    rows = [(i, "ab"[i % 2], text, f"https://host{i % 4}.example/{i}") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)

    good = stages["quality rules"](spark, docs, "")
    assert good.columns == docs.columns
    assert {d.doc_id for d in good.collect()} == texts.keys() - {62, 63}
    different = stages["near duplicates"](spark, good, "")
    assert different.columns == docs.columns
    assert {d.doc_id: d.text for d in different.collect()} == clean | {64: texts[64]}
    safe = stages["pseudonyms"](spark, different, "")
    changed = {d.doc_id: d.text for d in safe.collect()}
    assert safe.columns == docs.columns and "jo@example.com" not in changed.pop(64) and changed == clean
    mixed = stages["source mix"](spark, safe, "")
    taken = [d.doc_id for d in mixed.collect()]
    assert mixed.columns == docs.columns and len(clean) < len(taken) and max(map(taken.count, taken)) <= 2
    tokenizer = byte_bpe.Tokenizer(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    tokens = {d.doc_id: d.tokens for d in stages["tokens"](spark, safe, "").collect()}
    assert all(tokenizer.decode([tokens[i]]) == [text.encode()] for i, text in clean.items())


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "source", "tokens"] and found.count() == 0
