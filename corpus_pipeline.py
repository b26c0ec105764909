"""From raw documents to token ids: five stages, each written as Parquet before the next reads it.

Rejected documents go first, then repeated passages, near copies and documents that hold
benchmark items; what is left is encoded for training.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm import benchmark_leaks, byte_pairs, line_dedup, near_copies, quality_rules
from tiercast.llm.sides import sent_if_small
from tiercast.session import materialize
from tiercast.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts fail them; rows equal in id and
    text share a verdict, whatever their other columns."""
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
    verdicts = quality_rules.judge_quality(keyed.select(F.col("key").alias("doc_id"), "text", "lang"))
    rejected = verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("key"))
    return keyed.join(rejected, "key", "left_anti").select(*COLUMNS)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of passages; those that were nothing else are dropped. Copies in
    documents without an id count as the earliest; rows equal in id and text keep the same lines."""
    left = line_dedup.delete_repeated_lines(docs.select(*COLUMNS))
    emptied = (F.col("n_deleted") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (left.where(F.coalesce(~emptied, F.lit(True)))
            .withColumn("n_chars", F.when(F.col("n_deleted") > 0, F.length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType))
            .select(*COLUMNS))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any if none has an id."""
    # rows without an id come last; those of equal id and text share a key
    keyed = docs.select(*COLUMNS, F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id",
                                           F.xxhash64("text").alias("hash")).alias("key"))
    groups = near_copies.group_near_copies(keyed.select(F.col("key").alias("doc_id"), "text"))
    several = materialize(groups.groupBy(F.col("doc_id").alias("key"))
                          .agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
                          .where("first != key or n > 1"), "near_copy_keys")
    repeated = materialize(several.where("first = key").select("key"), "repeated_rows")
    once = keyed.join(sent_if_small(repeated), "key", "left_semi").dropDuplicates(["key"])
    return keyed.join(several, "key", "left_anti").unionByName(once.select(keyed.columns)).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Each text is judged by itself, also where ids are
    missing or shared; null texts hold nothing and stay."""
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
    leaks = benchmark_leaks.find_leaks(keyed.select(F.col("key").alias("doc_id"), "text"),
                                       read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("key"))
    return keyed.join(leaks.distinct(), "key", "left_anti").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; the tokenizer lies in the folder TOKENIZER_DIR names. A null text
    has none; every row is encoded, repeated ones too."""
    coded = byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)
    return coded.select("doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", delete_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
