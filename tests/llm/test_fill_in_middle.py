"""Fill-in-the-middle examples against a plain version with a regular expression, on made-up rows with odd ones among them."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, id string, n string, output string, draw_0 string"
# made-up texts: mixed scripts, marks of the format inside a text, parts of marks at possible cuts
TEXTS = [None, "", "a", "é", "12", "ab", "one two, three", "naïve café 漢字 und 😀 more\nlines", "a <S> mark", "<M>", "<<S <P M> <", "S>P>M>",
         "a" * 5000, "é" * 3000, "x é" * 2000, "one two, three"]


def plain_version(i, text, unit):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return i, n, "plain", None, None, text
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 20:
        return i, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_equals_the_plain_version(spark, unit):
    given = [(k * len(TEXTS) + i, t) for k in range(12) for i, t in enumerate(TEXTS)] + [(3, "a repeated id"), (None, "no id"), (None, None)]
    rows = spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in given], SCHEMA).repartition(3)
    found = fim.fill_in_middle(rows, unit=unit)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = found.withColumn("back", fim.original_text(F.col("output"), F.col("form"))).collect()
    expected = [plain_version(i, t, unit) for i, t in given]
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(map(repr, expected))
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in given)
    assert fim.fill_in_middle(rows.limit(0), unit=unit).count() == 0


def test_positions_in_characters_and_bytes():
    text = "aé漢😀z" * 3
    wide = fim.WideCharacters(np.frombuffer(text.encode(), dtype=np.uint8))
    characters = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in characters])
    assert (wide.bytes(characters) == in_bytes).all() and (wide.characters(in_bytes) == characters).all()
    ascii_only = fim.WideCharacters(np.frombuffer(b"plain text", dtype=np.uint8))
    assert len(ascii_only.at_byte) == 0 and ascii_only.bytes(np.array([4])) == [4]


def test_an_unknown_unit_is_refused(spark):
    with pytest.raises(ValueError):
        fim.fill_in_middle(spark.range(1).selectExpr("id as doc_id", "'a' as text"), unit="line")
