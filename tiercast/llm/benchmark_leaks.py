"""Find benchmark items inside documents, even with single words replaced.

Spaced seeds are hashes of a few words at fixed distances; the words between them don't matter.
Every document position gives one seed for each mask, and an equal seed in a benchmark item is
a hit. Around each hit the item is laid over the document, word by word, and counts as leaked
where a stretch of it agrees in most words. All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.sides import sent_if_small
from tiercast.session import materialize
from tiercast.sources.tables import read_table

# Places of the words that a seed looks at, among SPAN words. Whichever words a leaked stretch has
# replaced, some mask at some position looks at none of them.
MASKS = ((0, 1, 2, 5, 6), (0, 1, 3, 4, 6), (0, 2, 4, 5, 6), (1, 2, 3, 4, 5))
SPAN = 7
STRETCH, AGREEING = 13, 0.8


def word_hashes(text: str) -> Column:
    """A number for each word, lower-cased and without punctuation."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seed_rows(texts: DataFrame, name: str, span: int = SPAN, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """One row for each position and mask of texts (`name`, words): the seed and its position."""
    # the words side by side: column k holds the word k places further on
    beside = F.arrays_zip(*[F.slice("words", k + 1, F.greatest(F.size("words") - span + 1, F.lit(0))).alias(f"w{k}")
                            for k in range(span)])
    at = f"{name}_at"
    rows = texts.select(name, F.posexplode(beside).alias(at, "w"))
    masked = [F.xxhash64(F.lit(SPAN * span + n), *[F.col("w").getField(f"w{k}") for k in mask])
              for n, mask in enumerate(masks)]
    return rows.select(name, at, F.explode(F.array(*masked)).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 3) -> DataFrame:
    """Documents (doc_id, text) that hold a stretch of a benchmark item (item_id, text).

    Returns one row for each document and item: doc_id, item_id, the document's word where the
    item would begin (`start`, below 0 if its beginning is missing), and how many of the item's
    words agree there. A stretch has 13 words, or the whole item if that is shorter, of which 80 %
    agree. An item of fewer than seven words has to stand there word for word, and one of fewer than
    `min_words` is no evidence of a leak and never matches. Rows without an id, and null or empty
    texts, never match. Repeated rows of a document count once.
    """
    items = materialize(benchmark.where(F.col("item_id").isNotNull()).dropDuplicates(["item_id", "text"])
                        .select("item_id", word_hashes("text").alias("words")), "benchmark_words")
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", word_hashes("text").alias("words"))
    item_seeds, text_seeds = seed_rows(items, "item_id"), seed_rows(texts, "doc_id")
    size = F.size("words")
    # at most SPAN - 1 lengths; each gives one more seed a position, of all its words
    short = items.where((size >= max(min_words, 1)) & (size < SPAN)).select(size.alias("n")).distinct().collect()
    for (n,) in short:
        item_seeds = item_seeds.unionByName(seed_rows(items.where(size == n), "item_id", n, (tuple(range(n)),)))
        text_seeds = text_seeds.unionByName(seed_rows(texts, "doc_id", n, (tuple(range(n)),)))
    item_seeds = materialize(item_seeds.distinct(), "benchmark_seeds")
    hits = (text_seeds.join(sent_if_small(item_seeds), "seed")
            .select("doc_id", "item_id", (F.col("doc_id_at") - F.col("item_id_at")).alias("start")).distinct())
    hits = materialize(hits, "benchmark_hits")

    hit_docs = materialize(hits.select("doc_id").distinct(), "benchmark_hit_documents")
    near = docs.join(sent_if_small(hit_docs), "doc_id", "left_semi").select("doc_id", word_hashes("text").alias("said"))
    agree = F.transform("words", lambda w, i: F.coalesce(
        (w == F.get("said", F.greatest(i + F.col("start"), F.lit(0)))) & (i + F.col("start") >= 0), F.lit(False)))
    length = F.least(F.size("words"), F.lit(STRETCH))
    dense = F.exists(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.size(F.filter(
        F.slice("agree", i, length), lambda x: x)) >= F.when(length < SPAN, length).otherwise(AGREEING * length))
    return (near.join(hits, "doc_id").join(items, "item_id").withColumn("agree", agree).where(dense)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(F.size(F.filter("agree", lambda x: x)).alias("n"), -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.n").alias("n_agreeing")))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaks of the benchmark into all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
