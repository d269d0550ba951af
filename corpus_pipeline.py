"""A training corpus from raw documents, stage by stage.

Each stage takes what the one before it kept and returns a table; every result is written
as Parquet and read again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelsight.llm import bpe, decontamination, language_id, simhash, substring_dedup
from parcelsight.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, and fill in the language where none is given."""
    found = language_id.identify_languages(docs, language_id.fit_profiles(docs))
    return (found.where(F.col("lang_pred") != language_id.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go."""
    cut = substring_dedup.remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    text = F.col("kept_text")
    return cut.withColumn("text", text).withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_path()).drop("text")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; returns the encoded corpus."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
