"""Delete repeated runs of lines across documents, keeping the first copy of each.

Documents are sequences of line ids. Prefix doubling ranks the suffixes of all of them at once:
from the ranks by 2^k lines, a join with the suffix 2^k lines further on gives the ranks by
2^(k+1) lines, and only suffixes that still share a rank with another one go on. Two ranks that
overlap name a run of any length, so suffixes with the same name form the interval that has the
run as its common prefix. A run counts from `min_words` words on; since such a run never needs
more lines than words, a few rounds are enough at any size of corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm import text_blocks
from tiercast.session import materialize
from tiercast.sources.tables import read_table


def line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """A row for each line with a word: key and id of the document, place among those lines,
    line number, line id, and in how many lines from here on (`ahead`) and up to here (`back`)
    there are at least `min_words` words (0 if there are fewer)."""

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.blocks(batches):
            data, offsets = text_blocks.raw_bytes(text_blocks.texts_of(block))
            if not len(data):
                continue
            letter = ~text_blocks.SPACE[data]
            word = letter.copy()
            word[1:] &= ~letter[:-1]
            breaks = np.flatnonzero(data == 10)
            filled = offsets[:-1][offsets[:-1] < offsets[1:]]
            starts = np.unique(np.concatenate([filled, breaks[breaks + 1 < len(data)] + 1]))
            # a line ends before its line break, or where the next text begins
            ends = np.append(starts[1:], len(data))
            ends = ends - (data[ends - 1] == 10)
            # a word after a text's last byte belongs to the next text
            word[filled] = letter[filled]
            words = np.concatenate([[0], np.cumsum(word)])
            doc = np.searchsorted(offsets, starts, side="right") - 1
            number = np.arange(len(starts)) - np.searchsorted(doc, doc)
            used = words[ends] > words[starts]
            starts, ends, doc, number = starts[used], ends[used], doc[used], number[used]
            first, last = np.searchsorted(doc, doc), np.searchsorted(doc, doc, side="right")
            sums = np.concatenate([[0], np.cumsum(words[ends] - words[starts])])
            at = np.arange(len(doc))
            stop = np.searchsorted(sums, sums[at] + min_words)
            begin = np.searchsorted(sums, sums[at + 1] - min_words, side="right") - 1
            keys = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [block.column("key").take(keys), block.column("doc_id").take(keys), pa.array(at - first),
                 pa.array(number), pa.array(text_blocks.span_hashes(data, starts, ends).view(np.int64)),
                 pa.array(np.where(stop <= last, stop - at, 0)), pa.array(np.where(begin >= first, at + 1 - begin, 0))],
                ["key", "doc_id", "place", "number", "rank", "ahead", "back"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("key", "doc_id", "text").mapInArrow(
        lines, f"key long, doc_id {kind}, place long, number long, rank long, ahead long, back long")


def shared(ranks: DataFrame) -> DataFrame:
    """The rows whose rank another row has too."""
    return ranks.join(ranks.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "rank", "left_semi")


def later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """Key and line number of every line in a run of `min_words` words that stands earlier too.

    Earlier means a smaller document id, or an earlier line of the same document. Where copies
    overlap, as in a line repeated many times, the lines of the first copy are not named.
    """
    # rows that are equal in id and text are one document
    live = materialize(shared(lines.dropDuplicates(["key", "place"])), "line_ranks")
    runs = live.select("key", "doc_id", "place", F.explode(F.array(
        F.struct(F.col("place").alias("start"), F.col("ahead").alias("size")),
        F.struct((F.col("place") - F.col("back") + 1).alias("start"), F.col("back").alias("size")))).alias("run")
    ).where("run.size > 0").select("key", "doc_id", "run.start", "run.size").distinct()
    ranks, named, span = live.select("key", "place", "rank"), None, 1
    while True:
        # runs of `span` to 2 * span - 1 lines: named by the ranks of their first and last `span` lines
        some = runs.where((F.col("size") >= span) & (F.col("size") < 2 * span))
        head = ranks.withColumnsRenamed({"place": "start", "rank": "head"})
        tail = ranks.select("key", (F.col("place") + span).alias("end"), F.col("rank").alias("tail"))
        found = (some.join(head, ["key", "start"]).withColumn("end", F.col("start") + F.col("size"))
                 .join(tail, ["key", "end"]).select("key", "doc_id", "start", "size", "head", "tail"))
        named = found if named is None else named.unionByName(found)
        if 2 * span > min_words:
            break
        following = ranks.select("key", (F.col("place") - span).alias("place"), F.col("rank").alias("next"))
        ranks = materialize(shared(ranks.join(following, ["key", "place"])
                                   .select("key", "place", F.xxhash64("rank", "next").alias("rank"))), "line_ranks")
        span *= 2
    named = materialize(named, "line_runs")
    same = ["size", "head", "tail"]
    where = F.struct("doc_id", "key", "start")
    first = named.groupBy(*same).agg(F.min(where).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (named.join(first, same).where(where > F.col("first"))
            .select("key", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place"),
                    F.when(F.col("first.key") == F.col("key"), F.col("first.start") + F.col("size")).alias("kept"))
            .where(F.coalesce(F.col("place") >= F.col("kept"), F.lit(True))).select("key", "place").distinct()
            .join(live.select("key", "place", "number"), ["key", "place"]).select("key", "number"))


def delete_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """`docs` with later copies of repeated line runs taken out of `text`, and `n_deleted` lines.

    A run is deleted if it has `min_words` words or more and all its lines stand, in this order,
    in a document with a smaller doc_id or further up in the same one (null ids come first). The
    first copy stays whole, also where a later one overlaps it. Only lines with a word count; others
    stay. All rows and columns come back (a column `n_deleted` is replaced); a text that was nothing
    but copies is left empty, a null text stays null. Rows equal in id and text are one document,
    and each of them gets the same result.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    lines = line_table(keyed.select("key", "row.doc_id", F.col("row.text").cast("string").alias("text")), min_words)
    gone = (later_copies(lines, min_words).groupBy("key")
            .agg(F.collect_set(F.col("number").cast("int")).alias("gone")))
    split = keyed.join(gone, "key", "left").withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return split.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c)
                          for c in docs.columns if c != "n_deleted"], F.coalesce(F.size("gone"), F.lit(0)).alias("n_deleted"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated passages, and the number of lines deleted."""
    return delete_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_deleted")
