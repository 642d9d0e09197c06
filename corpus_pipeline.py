"""From raw documents to token-ready training data, one stage after the other.

Each stage takes the documents that the stage before it kept, and its decisions take
effect: what it rejects is gone for the next one.  Tables between stages are Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe, language, leaked_passages, repeated_lines, similar_texts
from basketlens.session import Staging
from basketlens.sources.tables import read_table

#: Documents whose most likely language has a smaller share of their text are rejected.
MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are in one of the corpus's languages."""
    found = language.with_language(docs, language.fit_network(docs))
    sure = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(sure).select(docs.columns)


def no_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many sources share; all documents stay."""
    clean = repeated_lines.remove_boilerplate(docs).select(docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar_texts.one_of_each(docs)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    return leaked_passages.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    codec = bpe.BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = docs.select("doc_id", "lang", "source", bpe.encode(F.coalesce("text", F.lit("")), codec).alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("boilerplate lines", no_boilerplate),
    ("near duplicates", no_near_copies),
    ("benchmark leaks", no_benchmark_leaks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the tokenised corpus."""
    docs = read_table(spark, data_dir, "documents")
    with Staging(spark, "corpus") as staging:
        for i, (name, stage) in enumerate(STAGES):
            docs = staging.add(stage(spark, docs, data_dir), name.replace(" ", "-"), keep=i == len(STAGES) - 1)
            if i:
                staging.drop(STAGES[i - 1][0].replace(" ", "-"))
    return docs
