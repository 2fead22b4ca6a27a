"""A corpus pipeline: filter, deduplicate, pseudonymise, mix and tokenize a ``documents`` table.

Each stage takes the session, the documents that the stage before it kept and the folder of
input tables, and returns a DataFrame; ``run`` writes every stage's result to the session's
scratch folder and hands the reread table to the next stage.  All but the last stage keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import byte_bpe, mixing, pseudonyms, quality_rules, similar_documents
from matchlake.llm.scratch import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host is not rejected."""
    return quality_rules.keep_accepted(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Two documents are near duplicates when the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return similar_documents.keep_representatives(docs, shingle_words=5, percent=80)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal numbers, dates, addresses and keys replaced."""
    return pseudonyms.pseudonymise(docs, pseudonyms.DEFAULT_KEY)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    return mixing.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return docs.select("doc_id", "source", byte_bpe.encode_column(F.col("text"), ranks).alias("tokens"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymise),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
