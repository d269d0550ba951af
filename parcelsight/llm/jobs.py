"""Training-data jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from . import (bpe, decontamination, fill_in_middle, filter_audit, language_id, sharding, simhash, substring_dedup,
               token_files, url_filter, vantage_tree, warc)

SHARDS = 8
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document. One document in five, by a checksum of its id, is
    held out: the profiles learn from the others, so its label can test them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = table(spark, base_dir, "documents").withColumn("held_out", held_out)
    profiles = language_id.fit_profiles(docs.where("not held_out"))
    return language_id.identify_languages(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier passage, and a digest of the rest."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return substring_dedup.kept_digest(substring_dedup.remove_repeats(docs)).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its score and its overlap."""
    return decontamination.find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal size in bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    docs = table(spark, base_dir, "documents").select(
        "doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard_by_size(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    return warc.round_trip(table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files it was written to."""
    return token_files.round_trip(table(spark, base_dir, "documents"), bpe.tokenizer_path())


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vantage_tree.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    return bpe.round_trip_digests(table(spark, base_dir, "documents").select("doc_id", "text"), bpe.tokenizer_path())


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path and the verdict of the rule that fits its url best."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and how much of it was
    labelled good or toxic. A: short texts. B: few different words. C: many capitals. D: characters
    of code and tables. E: texts that an earlier document has too."""
    counted = table(spark, base_dir, "documents").select(
        "doc_id", "source", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), filter_audit.text_counts("text").alias("n"))
    found = stored(counted.select("doc_id", "source", "digest", "n.*"), "text-counts")
    labels = table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.with_later_copies(found, "doc_id", "digest", "copy").join(labels, "doc_id", "left")
    filters = {"A": "words < 200", "B": "100 * different < 50 * words", "C": "100 * capitals > 2 * chars", "D": "symbols > 0", "E": "copy"}
    return filter_audit.audit_filters(rows, {name: F.expr(fails) for name, fails in filters.items()}, F.col("source"),
                                      {"good": F.col("good"), "toxic": F.col("toxic")})


def middles_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document was cut for fill-in-the-middle training, with digests of the output and
    of the text restored from it."""
    made = fill_in_middle.with_middles(table(spark, base_dir, "documents").select("doc_id", "text"))
    text = fill_in_middle.restored(F.col("fim_text"), F.col("form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("fim_text", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
