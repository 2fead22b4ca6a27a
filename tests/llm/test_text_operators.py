"""Text operators against brute-force versions and exact round trips, on small made-up rows with odd ones among them."""

import gc
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from matchlake.llm import byte_bpe, chat_format, count_sketch, fingerprints, main_text, mixing, pseudonyms, quality_rules, similar_documents
from matchlake.llm.repeated_bytes import remove_repeated_bytes
from matchlake.llm.repeated_windows import remove_repeated_windows
from matchlake.llm.scratch import written
from matchlake.llm.similar_documents import keep_representatives, similar_components

SCHEMA = "doc_id long, text string, source string, id string, n_words string, window string"


def corpus() -> dict[int, str | None]:
    """Made-up texts: words at random, exact and near copies, a shared passage, and odd rows."""
    r = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(900)]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage, first = text(60), text(120)
    texts: list[str | None] = [first, first, None, "", " \n\t ", "one", "ONE", "a" * 900, "two words", passage + " " + text(40), text(30) + "\n" + passage]
    for i in range(12):
        edited = first.split()
        edited[7 * i] = "changed"
        if i % 2:
            edited[7 * i + 3 : 7 * i + 9] = ["also", "changed", str(i)]
        texts.append(" ".join(edited))
    return dict(enumerate(texts + [text(3000)]))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else f"host{i % 3}", "x", "x", "x") for i, t in corpus().items()]
    return spark.createDataFrame([*rows, (None, "no id", "host1", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_windows_of_earlier_documents_are_removed(documents, none):
    words = {i: (t or "").encode().split() for i, t in corpus().items()}
    earliest: dict = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            earliest.setdefault(tuple(w[k : k + 13]), i)
    expected = {None: "no id"}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if earliest[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected[i] = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
    assert {r.doc_id: r.text for r in remove_repeated_windows(documents).collect()} == expected
    assert remove_repeated_windows(none).count() == 0


@pytest.mark.parametrize("shard", [4096, 1])
def test_repeated_bytes_are_removed(documents, none, monkeypatch, shard):
    monkeypatch.setattr("matchlake.llm.repeated_bytes.SHARD", shard)
    texts = {i: (t or "").encode() for i, t in corpus().items()}
    counts = Counter(b[k : k + 200] for b in texts.values() for k in range(len(b) - 199))
    expected = {None: b"no id"}
    for i, b in texts.items():
        gone = {j for k in range(len(b) - 199) if counts[b[k : k + 200]] > 1 for j in range(k, k + 200)}
        expected[i] = bytes(x for j, x in enumerate(b) if j not in gone)
    assert {r.doc_id: bytes(r.left) for r in remove_repeated_bytes(documents).collect()} == expected
    assert remove_repeated_bytes(none).count() == 0


@pytest.mark.parametrize("block", [1536, 3])
def test_components_of_similar_documents(documents, none, monkeypatch, block):
    monkeypatch.setattr("matchlake.llm.similar_documents.BLOCK", block)
    sets = {}
    for i, t in corpus().items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(documents).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets} | {None: (1, None)}
    assert similar_components(none).count() == 0


def test_documents_do_not_meet_through_a_common_phrase(spark, monkeypatch):
    """Pairs of equal random words, made up for the test, each with one more word and the phrase that all share."""
    r = random.Random(5)
    phrase = " ".join(f"phrase{i}" for i in range(40))
    pairs = [" ".join(f"w{r.randrange(10**6)}" for _ in range(100)) for _ in range(40)]
    rows = [(2 * i + k, f"{words} {'again ' * k}{phrase}") for i, words in enumerate(pairs) for k in (0, 1)]
    tables = {}
    monkeypatch.setattr(similar_documents, "written", lambda frame, tag: tables.setdefault(tag, written(frame, tag)))
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {x.doc_id: x.component_id for x in found} == {i: i - i % 2 for i in range(80)}
    assert {x["count"] for x in tables["families"].groupBy("family").count().collect()} == {2}


def test_copies_are_not_cut_into_shingles(spark, monkeypatch):
    """Texts of random words, made up for the test, five copies each."""
    r = random.Random(6)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(60)) for _ in range(20)]
    tables = {}
    monkeypatch.setattr(similar_documents, "written", lambda frame, tag: tables.setdefault(tag, written(frame, tag)))
    rows = spark.createDataFrame([(20 * k + i, t) for i, t in enumerate(texts) for k in range(5)], "doc_id long, text string")
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in similar_components(rows).collect()} == {(i, 57, i % 20) for i in range(100)}
    assert tables["shingles"].count() == 20
    assert tables["shingles"].where("shingles is not null").isEmpty()


def test_one_document_of_each_group_stays(documents):
    kept = keep_representatives(documents, shingle_words=5, percent=80)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 2, 3, 5, None} <= ids and not ids & {1, 6, 11}


def test_token_ids_equal_tiktoken_and_decode(spark, documents, none):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.Tokenizer(ranks).ranks, special_tokens={})
    odd = spark.createDataFrame([(100, "\x00 I'll  go\r\n\n 12345 漢字　\U0001f600 <|endoftext|>")], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(odd)
    encoded = rows.select("text", byte_bpe.encode_column(F.col("text"), ranks).alias("ids"))
    for r in encoded.select("text", "ids", byte_bpe.decode_column(F.col("ids"), ranks).alias("back")).collect():
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_workers_keep_no_tokenizer_after_encoding(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    # A made-up token that only this tokenizer has tells it from those that other operators keep.
    ranks += b"/////w== 60000\n"
    texts = spark.range(0, 8, 1, 8).select(F.col("id").cast("string").alias("text"))
    assert all(r.ids for r in texts.select(byte_bpe.encode_column(F.col("text"), ranks).alias("ids")).collect())

    def tokenizers(texts: pa.Array) -> pa.Array:
        held = [o for o in gc.get_objects() if type(o).__name__ == "Tokenizer" and 60000 in o.ranks.values()]
        return pa.array([len(held)] * len(texts), pa.int32())

    assert {r.n for r in texts.select(F.arrow_udf(tokenizers, "int")("text").alias("n")).collect()} == {0}


def test_a_large_family_is_compared_in_little_memory():
    # Made-up sets: 2,000 documents in pairs that share 19 of 20 shingles, and one shingle that all have.
    count = 2000
    shingles = [[0, *range(20 * (i // 2) + 1, 20 * (i // 2) + 19), -i - 1] for i in range(count)]
    members = pa.array(
        [{"id": i, "n": 20, "matches": 1, "published": 20, "shingles": s} for i, s in enumerate(shingles)],
        pa.struct([("id", pa.int64()), ("n", pa.int64()), ("matches", pa.int64()), ("published", pa.int64()), ("shingles", pa.list_(pa.int64()))]),
    )
    tracemalloc.start()
    moved, roots = similar_documents._family_links(members, 85)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert moved.tolist() == list(range(1, count, 2)) and roots.tolist() == list(range(0, count, 2))
    assert peak < 60 << 20


def test_long_unbroken_runs_are_encoded():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    tokenizer = byte_bpe.Tokenizer(ranks)
    known = tiktoken.Encoding("own", pat_str=r"\p{L}+|\P{L}+", mergeable_ranks=tokenizer.ranks, special_tokens={})
    r = random.Random(2)
    texts = ["a" * 100_001, "ab" * 5000 + "a", "aab" * 999, "=" * 777, "".join(r.choice("abcdeé") for _ in range(6000))]
    texts += ["".join(r.choice("aehnst") for _ in range(n)) for n in range(1, 400)]
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [known.encode_ordinary(text) for text in texts]


def test_numbers_and_dates_get_reversible_pseudonyms(spark, none):
    # made-up values; the second card number fails its check digit
    text = "card 4111 1111 1111 1111, not 4111111111111112, ip 10.0.255.3, 999.1.1.1, +1 (555) 555-0100, 1984-02-29, 1985-02-29, a.b@example.com"
    rows = spark.createDataFrame([(1, text, "x"), (2, "10.0.255.3", "x"), (3, None, "x"), (4, "", "x")], "doc_id long, text string, found_0 string")
    made = pseudonyms.pseudonymise(rows, "key", count_column="n")
    got = {r.doc_id: r for r in made.collect()}
    assert got[1].n == 5 and got[3].text is None and got[4].text == "" and got[1].found_0 == "x"
    assert got[2].text in got[1].text and got[2].text != "10.0.255.3"
    for kept in ("4111111111111112", "999.1.1.1", "1985-02-29"):
        assert kept in got[1].text
    for gone in ("4111 1111 1111 1111", "555-0100", "1984-02-29", "a.b@example.com"):
        assert gone not in got[1].text
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymise(made, "key", reverse=True).collect()}
    assert back[1].rsplit(",", 1)[0] == text.rsplit(",", 1)[0]
    assert pseudonyms.pseudonymise(none, "key").count() == 0


def test_cards_beside_other_numbers_get_pseudonyms(spark):
    # made-up texts around card numbers that are published for trials
    card, amex, long = "4111 1111 1111 1111", "3782 822463 10005", "6304 0000 0000 0000 000"
    texts = [
        f"{card} 12/27", f"{card} 123", f"12 {card}", f"2024 {card}", f"{card} 2027", f"{card} 2027-01-10", f"{card} 212-555-0100",
        f"{card} 5500-0000-0000-0004 123", f"7 {amex} 12/27", f"2024 2025 2026 {amex}", "12 4111111111111111 123", long, "411111 1111111111",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    made = pseudonyms.pseudonymise(rows, "key", count_column="n")
    got = {texts[r.doc_id]: r for r in made.collect()}
    assert [got[t].n for t in texts] == [1, 1, 1, 1, 1, 2, 2, 2, 1, 1, 1, 1, 1]
    new = got[f"{card} 12/27"].text.removesuffix(" 12/27")
    assert new != card and len(new) == len(card)
    for text in texts[:5]:
        assert got[text].text == text.replace(card, new)
    assert got[f"{card} 5500-0000-0000-0004 123"].text.startswith(new) and "0004" not in got[f"{card} 5500-0000-0000-0004 123"].text
    assert "10005" not in got[f"7 {amex} 12/27"].text + got[f"2024 2025 2026 {amex}"].text
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymise(made, "key", reverse=True).collect()}
    assert back == dict(enumerate(texts))


def test_phone_numbers_get_pseudonyms_wherever_they_start(spark):
    # made-up phone numbers
    text = "212-555-0100\n212-555-0100\t212-555-0100 Tel:212-555-0100 \"212-555-0100\" [212.555.0100] +1 212 555 0100"
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    made = pseudonyms.pseudonymise(rows, "key", count_column="n")
    got = made.first()
    assert got.n == 7 and "555" not in got.text and "+1 " in got.text
    assert pseudonyms.pseudonymise(made, "key", reverse=True).first().text == text


def test_personal_values_of_other_kinds_get_pseudonyms(spark):
    # made-up secrets, addresses and numbers; the bank accounts are published examples
    reversible = [
        "12/31/1984", "31/12/1984", "+44 20 7946 0958", "+442079460958", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000",
        "PL61 1090 1014 0000 0712 1981 2874", "ID42 4111 1111 1111 1111",
    ]
    one_way = [
        '"password": "correct-horse1"', "Password: correcthorsebattery", "password\t=correcthorse99", "API-Key='abc@def!1234'",
        "2001:db8::ff00:42:8329", "2001:0db8:0000:0000:0000:ff00:0042:8329",
    ]
    clean = ["13/13/2001", "GB83 WEST 1234 5698 7654 32", "std::vector 12:34:56", "+1 2 3", "Password: wrong", "token ring"]
    texts = [f"{x}{end}" for x in reversible + one_way + clean for end in ("", " FROM there")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    made = pseudonyms.pseudonymise(rows, "key", count_column="n")
    got = {texts[r.doc_id]: r for r in made.collect()}
    for x in reversible + one_way:
        assert got[x].n == 1 and got[x].text != x, x
        assert got[f"{x} FROM there"].text == got[x].text + " FROM there"
    assert all(got[x].text == x and got[x].n == 0 for x in clean)
    assert int(got["31/12/1984"].text[:2]) > 12
    back = {texts[r.doc_id]: r.text for r in pseudonyms.pseudonymise(made, "key", reverse=True).collect()}
    assert all(back[x] == x for x in reversible)


def test_endless_addresses_do_not_end_the_process(spark):
    # made-up text: an address with 30,000 labels
    rows = spark.createDataFrame([("a@" + "b." * 30000 + "com",), ("x@" + "y" * 100000,)], "text string")
    found = [r.text for r in pseudonyms.pseudonymise(rows, "key").collect()]
    assert found[0].endswith(".example") and len(found[0]) < 40 and found[1] == "x@" + "y" * 100000


def test_feistel_network_is_a_permutation(spark):
    moved = spark.range(17 * 31).select(pseudonyms.permute(F.col("id"), 17, 31, "key", "test").alias("p"))
    assert sorted(r.p for r in moved.collect()) == list(range(17 * 31))


def test_fingerprints(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:400])), (3, "few words"), (4, None), (5, "few  words")]
    made = fingerprints.with_fingerprint(spark.createDataFrame(rows, "i int, t string"), F.col("t"), "f")
    f = {r.i: r.f for r in made.collect()}
    assert f[4] == [] and f[3] == f[5] and len(f[3]) == 1 and 400 < len(f[1]) < 600
    both = made.where("i = 2").select(F.col("f").alias("a")).crossJoin(made.where("i = 1").select(F.col("f").alias("b")))
    share, alike = both.select(fingerprints.containment(F.col("a"), F.col("b")), fingerprints.resemblance(F.col("a"), F.col("b"))).first()
    assert share == 1.0 and 0.05 < alike < 0.16


def test_fingerprints_equal_hashing_every_shingle(spark, documents):
    def hashes(values, seed=42):
        for value in values:
            seed = xxhash.xxh64_intdigest(value, seed)
        return seed

    def fingerprint(text):
        words = [hashes([w]).to_bytes(8, "little") for w in re.split("[ \t-\r]+", text or "") if w]
        runs = [words[i : i + 5] for i in range(max(1, len(words) - 4))] if words else []
        found = {hashes(run) >> 32 for run in runs}
        return sorted(h for h in found if h < 2**32 // fingerprints.KEEP_ONE_IN) or sorted(found)[:1]

    rows = documents.withColumns({"f_0": F.lit("kept"), "F_1": F.lit("kept"), "f_words": F.lit("kept")})
    made = fingerprints.with_fingerprint(rows, F.col("text"), "f")
    assert made.columns == [*rows.columns, "f"]
    for r in made.collect():
        assert r.f == fingerprint(r.text) and r.f_0 == r.f_words == "kept"


def test_tag_costs_come_from_different_pages(spark):
    article = "<aside></aside><article><p>a</p></article><hr>"
    pages = spark.createDataFrame([(1, article)] * 5 + [(2, article), (3, "<p>none</p>"), (4, None)], "page_id int, html string")
    costs = main_text.learn_costs(pages)
    assert costs["p"] < costs["hr"] and costs == main_text.learn_costs(pages.distinct())
    texts = main_text.extract_text(pages.withColumn("url", F.lit("u")), costs).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in texts) == [(1, "a", 1)] * 5 + [(2, "a", 1), (3, "none", 4), (4, "", 0)]
    assert main_text.learn_costs(pages.limit(0)).keys() == {"part left out"}


def test_short_texts_are_held_or_not_known(spark):
    words = [f"w{i}" for i in range(400)]
    short = [" ".join(words[i : i + 8]) for i in range(0, 400, 8)]
    rows = spark.createDataFrame([(s, b) for s in short for b in (" ".join(words), s, "")], "s string, b string")
    made = fingerprints.with_fingerprint(fingerprints.with_fingerprint(rows, F.col("s"), "f"), F.col("b"), "g")
    found = made.select("s", "b", "f", fingerprints.containment(F.col("f"), F.col("g")).alias("share")).collect()
    unkept = {r.s for r in found if r.f[0] >= 2**32 // fingerprints.KEEP_ONE_IN}
    assert 0 < len(unkept) < len(short)
    for r in found:
        assert r.share == (0.0 if not r.b else 1.0 if r.b == r.s or r.s not in unkept else None)


def test_mix_reaches_its_targets(spark, none):
    rows = [(i, "w " * (1 + i % 9), [None, "a", "b", "b", "b"][i % 5]) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    sources = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert sum(s.target for s in sources) == pytest.approx(1.5 * sum(s["size"] for s in sources))
    for s in sources:
        assert s.target <= 2 * s["size"] + 1e-6 and abs(s.taken - s.target) < 10
    assert mixed.where("taken > 2 * size").count() == 0
    assert mixing.mix_sources(none).count() == 0


def test_mixed_documents_stay_where_they_are(spark):
    # Made-up rows: 40 ids are shared by unlike documents, and two rows have none.
    rows = [(i if i < 4000 else i - 4000, "w " * (1 + i % 9), [None, "a", "b", "b", "b"][i % 7 % 5]) for i in range(4040)] + [(None, "w w", "a"), (None, "w", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    epochs = {}
    for r in mixing.mix_sources(documents).collect():
        epochs[r.doc_id] = max(epochs.get(r.doc_id, 0), r.epochs)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        repeated = mixing.repeat_documents(documents)
        found = Counter(map(tuple, repeated.collect()))
        assert "hashpartitioning" not in repeated._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == Counter(row for row in rows for _ in range(epochs[row[0]]))


@pytest.mark.parametrize("quality", [1.0, 0.1])
def test_no_key_range_holds_many_documents(spark, quality):
    keys = spark.range(100000).select(mixing.sampling_key(F.col("id"), F.lit(quality)).alias("key"))
    ranges = keys.groupBy(mixing.key_range(F.col("key")).alias("range")).agg(F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    found = ranges.orderBy("range").collect()
    assert max(r.n for r in found) < 100
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_chat_examples_read_back(spark):
    # made-up turns with the control strings of several templates
    marked = "</s>[INST] ok [/INST] <|end|> <\\|end|> <<SYS>>"
    rows = [(1, 0, "user", marked), (1, 1, "assistant", marked), (1, 2, "user", None), (2, None, None, "x"), (1, 3, "assistant", "done")]
    examples = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.example): r for r in examples.collect()}
    assert set(found) == {(1, 0), (1, 1), (2, 0)}
    last = found[1, 1]
    assert chat_format.read_turns(last.formatted) == [("user", marked), ("assistant", marked), ("user", ""), ("assistant", "done")]
    assert last.formatted[last.train_start : last.train_end] == "done"
    assert found[2, 0].train_start == found[2, 0].train_end


def test_quality_rules(documents, none):
    assert quality_rules.measure_text("a b c\n\na b c\n#x a b c".encode()) == {
        "n_words": 10, "word_chars": 11, "n_symbols": 1, "n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 9}
    judged = {r.doc_id: r for r in quality_rules.judge_documents(documents).collect()}
    assert judged[2].base_failed and judged[2].n_words == 0 and judged[0].kept and judged[0].host_rate is None
    assert quality_rules.keep_accepted(documents).columns == documents.columns
    assert quality_rules.judge_documents(none).count() == 0


def test_main_text():
    costs = {"nav left out": 50.0}
    page = (
        "<title>T</title><nav><li>Home</nav><div class=content><h1>A&amp;B</h1><p>First  one<br>here<div class='ad'>Buy</div><p>Second"
        "<script>if (a<b) '</p>'</script></div><section id=comments>Nice</section><footer>End"
    )
    assert main_text.main_text(page, costs) == "A&B\n\nFirst one here\n\nSecond"
    assert main_text.main_text(None, costs) == main_text.main_text("<p>", costs) == ""


def test_parts_left_out_end_without_an_end_tag():
    pages = {
        "<article><p class=notice>x<p>a</p><p>b</p></article>": "a\n\nb",
        "<article><p class=notice>x<div>a</div></article>": "a",
        "<article><div><p class=notice>x</div>a</article>": "a",
        "<article><ul><li class=ad>x<ul><li>x</ul><li>a</ul>b</article>": "a\n\nb",
        "<table><tr><td class=ad>x<table><tr><td>x</table><td>a<tr class=ad><td>x<tr><td>b</table>": "a\n\nb",
        "<dl><dt class=ad>x<dd>a</dl>": "a",
        "<article><div class=ad>x<p>x</p><b>x</article>a": "a",
        "<head><meta name=x><title>x</title><p>a": "a",
    }
    assert {page: main_text.main_text(page, {}) for page in pages} == pages


@pytest.mark.parametrize("wrapper", [
    "div class=content-sidebar-wrap", "div class='site right-sidebar'", "div class='post category-cookies'", "div class='w-full hidden lg:block'", "form",
])
def test_wrappers_around_a_page_keep_its_text(wrapper):
    text = " ".join(f"word{i}" for i in range(60))
    beside = "<aside>x y</aside><div class=sidebar>x y</div><div class=ad>x</div>"
    readers = f"<div class=comments>{'nice ' * 100}</div>"
    page = f"<body><nav>Home</nav><{wrapper}><h1>Title</h1><p>{text}</p>{beside}</{wrapper.split()[0]}><footer>End</footer></body>"
    assert main_text.main_text(page, {}) == f"Title\n\n{text}"
    assert main_text.main_text(f"<p>{text}</p>{readers}", {}) == text
    assert main_text.main_text(readers, {}) == ""


def test_boxes_with_general_names_are_scored():
    box = '<div class="elementor-widget elementor-widget-text-editor"><p>the text of the page</p></div>'
    assert main_text.main_text(f"<article>{box}</article>", {}) == main_text.main_text(box, {}) == "the text of the page"
    beside = '<p>the text of the page</p><div class="widget">two words</div>'
    assert main_text.main_text(beside, {"named box": 9.0}) == "the text of the page"
    within, around = main_text.count_tags(f"<article>{box}</article><div class=side>x</div>")
    assert within["named box"] == around["named box"] == 1


def test_counting_and_picking_texts_take_little_memory():
    def peak(work, size):
        tracemalloc.start()
        try:
            work()
            return tracemalloc.get_traced_memory()[1] / size
        finally:
            tracemalloc.stop()

    cells = lambda n: [np.random.default_rng(i).integers(0, 1 << 30, 1 << 17, dtype=np.uint32) for i in range(n)]
    count_sketch._sent(cells(1))
    assert peak(lambda: count_sketch._sent(cells(32)), 32 << 19) < 3.5
    texts = pa.array([f"text {i} " * 400 for i in range(4000)])
    marked = pa.array([i % 2 == 0 for i in range(4000)])
    before = pa.total_allocated_bytes()
    sets = similar_documents._marked_sets(texts, marked, 4)
    first = next(sets)
    assert pa.total_allocated_bytes() - before < texts.nbytes / 4
    assert len(first) == 2 and 1 + sum(1 for _ in sets) == 2000
