"""Keep or reject documents by simple rules and by how far their histograms stray from the language.

Besides length and repetition rules, each text's histogram of character classes and of common
words is compared with the mean histograms of every language by Jensen-Shannon distance. A text
far from all languages is no running prose: shouting, tables, symbol noise. Short texts give
poor histograms, so their classes may stray further and their common words don't reject.

All of it is column expressions; per-document counts are written once, and the references and
verdicts come from those few numbers, not from the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.session import materialize
from tiercast.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Very common words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in"),
    "fr": ("de", "la", "le", "et", "les"),
    "de": ("der", "die", "und", "den", "von"),
    "es": ("de", "la", "que", "el", "en"),
}
ALL_WORDS = tuple(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words))
CLASSES = ("small", "capital", "digit", "symbol", "other")

MIN_WORDS = 50
# From which distance the classes reject, in texts of LONG words or more and in shorter ones.
LONG, CLASS_DISTANCE, SHORT_CLASS_DISTANCE = 150, 0.22, 0.28
# From how many words on the common words may reject.
# The words' distance is a share of what a text without any common word has.
WORD_GUARD, WORD_SHARE = 100, 0.84


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts of each text and its two histograms; `keep` names columns to carry along."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(*keep, text.alias("_text"), F.array_remove(F.split(text, SPACES), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = split.select(*keep, F.array_join("_words", "").alias("_letters"),
                          (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                          F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    plain = F.col("_letters")
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    digits = F.length(F.regexp_replace("_rest", r"\D+", ""))
    # one number for each run of three words
    runs = F.transform(F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)))
    counted = hashed.select(
        *keep, "n_dup_lines", runs.alias("_runs"), F.size("_hashes").cast("long").alias("n_words"),
        F.length("_letters").cast("long").alias("word_chars"),
        (F.octet_length("_letters") - F.octet_length(plain)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("_letters", r"\P{Lu}+", "")).alias("c_capital"),
        F.regexp_replace("_letters", r"\p{L}+", "").alias("_rest"),
        *[(F.size("_hashes") - F.size(F.array_remove("_hashes", F.xxhash64(F.lit(w))))).alias(f"w_{w}")
          for w in ALL_WORDS])
    return repeated_words(counted).select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") - F.length("_rest") - F.col("c_capital")).alias("c_small"), "c_capital",
        digits.alias("c_digit"), F.col("n_symbols").alias("c_symbol"),
        (F.length("_rest") - digits - F.col("n_symbols")).alias("c_other"), *[f"w_{w}" for w in ALL_WORDS])


def repeated_words(texts: DataFrame) -> DataFrame:
    """Add n_repeat_words: how many words stand in a run of three that occurs twice or more.

    The hashes of a text's runs (`_runs`) are sorted with their positions in the low bits, so
    equal runs become neighbours, in time that grows hardly faster than the text.
    """
    shift = lambda x, n: F.call_function("shiftleft", x, n)
    bits = F.length(F.bin(F.size("_runs")))
    packed = F.sort_array(F.transform("_runs", lambda h, i: shift(h, bits).bitwiseOR(i.cast("long"))))
    some = F.size(F.array_distinct("_runs")) < F.size("_runs")
    texts = texts.withColumns({"_packed": F.when(some, packed), "_mask": shift(F.lit(1).cast("long"), bits) - 1})
    run = lambda x: F.get("_runs", x.bitwiseAND(F.col("_mask")).cast("int"))
    again = F.filter("_packed", lambda x, k: (run(x) == run(F.get("_packed", k + 1)))
                     | (run(x) == run(F.get("_packed", k - 1))))
    texts = texts.withColumn("_places", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.col("_mask")))))
    # a run covers three words, or as many as there are before the next repeated run
    three = F.lit(3).cast("long")
    covered = F.aggregate(
        F.transform("_places", lambda x, k: F.least(three, F.coalesce(F.get("_places", k + 1) - x, three))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return texts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a text's histogram from a reference, both as shares."""
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    terms = F.zip_with(shares, F.lit(reference), lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def references(counts: DataFrame) -> dict[str, tuple[list[float], dict[str, float]]]:
    """Mean shares of character classes and of common words for each known language.

    Every document of MIN_WORDS words or more weighs the same, whatever its length.
    """
    long = counts.where((F.col("n_words") >= MIN_WORDS) & F.col("lang").isin(*COMMON_WORDS))
    means = long.groupBy("lang").agg(*[F.avg(F.col(f"c_{c}") / F.col("word_chars")).alias(f"c_{c}") for c in CLASSES],
                                     *[F.avg(F.col(f"w_{w}") / F.col("n_words")).alias(f"w_{w}") for w in ALL_WORDS])
    # one row for each known language at most
    return {m["lang"]: ([m[f"c_{c}"] for c in CLASSES], {w: m[f"w_{w}"] for w in COMMON_WORDS[m["lang"]]})
            for m in means.collect()}


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, rule results and distances of every document (doc_id, text, lang).

    Returns for each row, repeated and null ids included: doc_id, n_words, word_chars, n_symbols
    (in words), n_dup_lines, n_repeat_words, base_failed, kept, and the distances to the nearest
    language reference: class_distance and word_distance. References are the mean histograms of
    the documents of each known language; the documents' own `lang` is used for nothing else. A
    null or empty text has counts of 0 and fails.
    """
    counts = materialize(text_counts(docs, ["doc_id", "lang"]), "quality_counts")
    share = lambda names, of: F.transform(
        F.array(*names), lambda n: F.greatest(F.coalesce(F.try_divide(n, F.col(of)), F.lit(0.0)), F.lit(0.0)))
    by_class, by_word, wordless = ([F.lit(None).cast("double")] * 2 for _ in range(3))
    for classes, words in references(counts).values():
        by_class.append(distance(share([f"c_{c}" for c in CLASSES], "word_chars"), classes))
        rest = F.col("n_words") - sum(F.col(f"w_{w}") for w in words)
        usual = [*words.values(), 1 - sum(words.values())]
        by_word.append(distance(share([*(f"w_{w}" for w in words), rest], "n_words"), usual))
        wordless.append(distance(F.lit([0.0] * len(words) + [1.0]), usual))
    nearest = {"class_distance": F.least(*by_class), "word_distance": F.least(*by_word)}
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    allowed = F.when(F.col("n_words") >= LONG, CLASS_DISTANCE).otherwise(SHORT_CLASS_DISTANCE)
    strange = ((F.col("class_distance") > allowed)
               | ((F.col("n_words") >= WORD_GUARD) & (F.col("word_distance") > WORD_SHARE * F.least(*wordless))))
    return (counts.withColumns(nearest | {"base_failed": failed})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"),
                    "class_distance", "word_distance"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
