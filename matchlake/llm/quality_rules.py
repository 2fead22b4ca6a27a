"""Quality rules per document and per host.

Every document is measured by simple rules.  The share of a host's documents
that fail a rule is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so a host with three documents is not judged
as firmly as one with a million.  A host whose shrunken rate is too high for
any rule is rejected, and that verdict is joined back to its documents.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import written

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
SYMBOLS = b"#*$%&|<>"
#: A host is rejected when the shrunken share of its documents that fail one rule is above this.
MAX_HOST_RATE = 0.5


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that stand at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_text(text: bytes | None) -> dict[str, int]:
    """The rule measures of one UTF-8 text; a missing text measures like an empty one."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _repeated_words(words),
    }


def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure_text(text) for text in texts.cast(pa.binary()).to_pylist()]
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pa.StructArray.from_arrays([pa.array([row[n] for row in rows], pa.int64()) for n in names], names)


def text_measures(text: Column) -> Column:
    """A struct of the measures of a text column."""
    return F.arrow_udf(_measures, f"struct<{MEASURES.replace(' ', ':')}>".replace(",:", ","))(text)


def base_failed(m: Column) -> Column:
    """Whether a document fails on its own: fewer than 50 words, or over half of them repeated."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def rule_failures(m: Column) -> dict[str, Column]:
    """The rules whose failures are counted by host."""
    return {
        "short_or_repetitive": base_failed(m),
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "duplicate_lines": 10 * m["n_dup_lines"] > 3 * m["n_lines"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    }


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: its documents, its worst shrunken failure rate, and whether it is rejected.

    ``measured`` has columns ``host`` and ``m`` (the struct of measures).
    Documents without a host belong to no host and get no verdict.  The prior
    of each rule is a beta distribution with the mean and variance of the
    hosts' rates beyond what sampling explains.
    """
    rules = rule_failures(F.col("m"))
    hosts = written(
        measured.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c.cast("long")).alias(r) for r, c in rules.items()]),
        "hosts",
    )
    moments = [F.sum("n").alias("n"), F.count(F.lit(1)).alias("hosts")]
    for r in rules:
        rate = F.col(r) / F.col("n")
        moments += [F.sum(r).alias(r), F.var_pop(rate).alias(f"{r}_var"), F.avg(1 / F.col("n")).alias(f"{r}_inverse")]
    total = hosts.agg(*moments).first()
    shrunk = []
    for r in rules:
        mean = (total[r] or 0) / max(total["n"] or 0, 1)
        spread = mean * (1 - mean)
        between = max((total[f"{r}_var"] or 0.0) - spread * (total[f"{r}_inverse"] or 0.0), spread / 1000, 1e-9)
        strength = max(spread / between - 1, 1.0)
        shrunk.append((F.col(r) + mean * strength) / (F.col("n") + strength))
    return hosts.select("host", "n", F.greatest(*shrunk).alias("host_rate")).withColumn(
        "host_rejected", F.col("host_rate") > max_rate
    )


def judge_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Returns the id, the measures, ``base_failed``, ``host_rate`` and ``kept``.
    A NULL or empty text has no words and fails; other columns are ignored.
    """
    measured = written(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(host_column).alias("host"),
            text_measures(F.col(text_column)).alias("m"),
        ),
        "measures",
    )
    judged = measured.join(host_verdicts(measured), "host", "left")
    failed = base_failed(F.col("m"))
    return judged.select(
        F.col("id").alias(id_column),
        "m.*",
        failed.alias("base_failed"),
        "host_rate",
        (~failed & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
    )


def keep_accepted(
    documents: DataFrame, text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """The rows that pass the rules and whose host is not rejected, with their columns unchanged."""
    measured = documents.select(F.col(host_column).alias("host"), text_measures(F.col(text_column)).alias("m"))
    rejected = written(host_verdicts(measured).where("host_rejected").select("host"), "rejected_hosts")
    passed = documents.where(~base_failed(text_measures(F.col(text_column))))
    return passed.join(rejected, passed[host_column] == rejected["host"], "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures, host failure rate and verdict of every document of a folder's ``documents`` table."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
