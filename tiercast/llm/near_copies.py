"""Group near copies: an exact Jaccard join on word shingles by partitioning their universe.

Shingles are hashed into segments, as many as the texts' size band needs: if two texts are
similar enough, their sets differ in so few shingles that more segments agree than the band can
spare (pigeonhole); one that is empty in both agrees too. Each text leaves out its most frequent
segments, as many as the band can spare, which drops those that common passages fill. Texts that
still meet in a segment are compared exactly.

Texts with equal shingle sets are one class and are compared once. Within a group of texts that
meet, only the links needed to connect them are returned, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiercast.llm import text_blocks
from tiercast.llm.sides import sent_if_small
from tiercast.session import materialize
from tiercast.sources.tables import read_table

SHINGLE = 5
# Similarity from which texts link: 80 shared of 100.
SHARED, OF = 80, 100
BAND = 1.7
SPARE, SPARE_SHARE = 12, 0.2
# Rows of a group that are compared in one task; larger groups are cut into parts of this size.
PART = 1024


def band_of(size: np.ndarray) -> np.ndarray:
    """Size band of a set: band k holds sizes from BAND ** k up to, but not with, BAND ** (k + 1)."""
    return np.floor(np.log(np.maximum(size, 1)) / math.log(BAND) + 1e-9).astype(np.int64)


def band_start(band: np.ndarray) -> np.ndarray:
    return np.ceil(BAND ** (band - 1e-9 / math.log(BAND)) - 1e-9).astype(np.int64)


def most_different(largest: int) -> int:
    """In how many shingles two linked sets differ at most, if the larger has up to `largest`."""
    return (OF - SHARED) * 2 * largest // (OF + SHARED)


def spare(band: int) -> int:
    """How many segments each text of a band may leave out."""
    return SPARE + int(SPARE_SHARE * most_different(int(band_start(np.array(band + 1))) - 1))


def segments_of(band: int) -> int:
    """Number of segments of a band: one more than linked texts can differ in and leave out."""
    return most_different(int(band_start(np.array(band + 1))) - 1) + 1 + spare(band)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each text, and the text each is from."""
    words = text_blocks.lower_words(texts)
    n = len(words.doc)
    if not n:
        return words.doc, words.hash
    factor = np.uint64(0x9E3779B97F4A7C15)
    hashes = np.zeros(n, np.uint64)
    left = np.searchsorted(words.doc, words.doc, side="right") - np.arange(n)
    for k in range(SHINGLE):
        there = np.flatnonzero(left > k)
        hashes[there] = text_blocks.mix(hashes[there] * factor + words.hash[there + k])
    first = np.arange(n) == np.searchsorted(words.doc, words.doc)
    # a text of fewer words is one shingle
    used = (left >= SHINGLE) | first
    doc, hashes = words.doc[used], hashes[used]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def set_keys(doc: np.ndarray, hashes: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a number that equal sets share (0 for an empty one)."""
    sizes = np.bincount(doc, minlength=n_texts)
    keys = np.zeros(n_texts, np.uint64)
    if len(doc):
        starts = np.flatnonzero(np.diff(doc, prepend=-1))
        sums = np.add.reduceat(text_blocks.mix(hashes + np.uint64(1)), starts)
        keys[doc[starts]] = text_blocks.mix(sums + sizes[doc[starts]].astype(np.uint64))
    return sizes, keys.view(np.int64)


def classes(docs: DataFrame) -> DataFrame:
    """doc_id, size of the shingle set and key of the class of equal sets, for every row."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.blocks(batches):
            sizes, keys = set_keys(*shingle_sets(text_blocks.texts_of(block)), block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sizes), pa.array(keys)],
                                             ["doc_id", "n_shingles", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, key long")


def segment_index(docs: DataFrame) -> DataFrame:
    """The index: signature of a segment, key of the class, and the band (negative: an empty segment).

    A text appears in its own size band, and in the next one if it may link to larger texts there.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.blocks(batches):
            doc, hashes = shingle_sets(text_blocks.texts_of(block))
            sizes, keys = set_keys(doc, hashes, block.num_rows)
            # equal sets of a block are indexed once
            once = np.zeros(block.num_rows, bool)
            once[np.unique(keys, return_index=True)[1]] = True
            own = band_of(sizes)
            for step in (0, 1):
                reaches = once & (sizes > 0) & ((step == 0) | (sizes * OF >= band_start(own + 1) * SHARED))
                for band in np.unique(own[reaches]):
                    texts = reaches & (own == band)
                    mine = texts[doc]
                    signatures, owners, empty = segment_signatures(
                        doc[mine], hashes[mine], np.flatnonzero(texts), segments_of(int(band) + step), int(band) + step)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signatures.view(np.int64)), pa.array(keys[owners]),
                         pa.array(np.where(empty, -1, 1) * (int(band) + step + 1))], ["signature", "key", "band"])

    return docs.select("text").mapInArrow(index, "signature long, key long, band long")


def segment_signatures(doc: np.ndarray, hashes: np.ndarray, texts: np.ndarray, segments: int,
                       band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all segments of some texts, the text each is from, and which are empty."""
    mixed = text_blocks.mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    # segments are ranges of the hash, so the shingles of each stand together already
    segment = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    slot = np.searchsorted(texts, doc) * segments + segment
    sums = np.zeros(len(texts) * segments, np.uint64)
    if len(slot):
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        sums[slot[starts]] = np.add.reduceat(mixed, starts)
    place = np.arange(len(sums)) % segments
    label = text_blocks.mix(np.arange(segments, dtype=np.uint64) + np.uint64((band + 1) << 32))
    whole = text_blocks.mix(sums ^ label[place])
    return whole, np.repeat(texts, segments), sums == 0


def meetings(index: DataFrame) -> DataFrame:
    """Groups of classes that may link: (group, key), each class with all it has to be compared to."""
    # bands are counted from 1 here; the last one holds sets larger than any text
    spared = [0] + [spare(band) for band in range(40)]
    same = Window.partitionBy("signature")
    met = (index.withColumns({"group": F.min("key").over(same), "last": F.max("key").over(same),
                              "n": F.count("*").over(same)}).where(F.col("group") < F.col("last")))
    common = Window.partitionBy("key", F.abs("band")).orderBy(F.col("band") > 0, F.desc("n"), "signature")
    return (met.withColumn("rank", F.row_number().over(common))
            .where(F.col("rank") > F.get(F.lit(spared), F.abs("band")))
            .select("group", "key").distinct())


def merged(groups: DataFrame) -> DataFrame:
    """The groups with each put into the first group that the text it is named after is in.

    Near copies meet in many segments under a few names; this way most of them stand in one group
    and their texts travel once. A group only gains members, so no link is lost.
    """
    into = groups.groupBy(F.col("key").alias("group")).agg(F.min("group").alias("into"))
    return (groups.join(into, "group", "left").select(F.least("group", "into").alias("group"), "key").distinct())


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of shingle sets link, as a matrix."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(element)
    kept = often[element] > 1
    _, element = np.unique(element[kept], return_inverse=True)
    owner = owner[kept]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = element[-1] + 1 if len(element) else 0
    for start in range(0, width, 4096):
        a, b = np.searchsorted(element, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, width - start)), np.float32)
        has[owner[a:b], element[a:b] - start] = 1
        shared += has @ has.T
    return OF * shared >= SHARED * (sizes[:, None] + sizes - shared)


def forest(links: np.ndarray) -> list[tuple[int, int]]:
    """For each row the first row of its component, without those that are alone or first."""
    found, left = [], np.ones(len(links), bool)
    for root in range(len(links)):
        if not left[root]:
            continue
        left[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(links[front].any(axis=0) & left)
            left[front] = False
            found += [(root, int(i)) for i in front]
    return found


def group_links(docs: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that connect all linked classes of each group: (a, b), both keys of classes.

    Groups over PART are cut into parts and every two parts are compared in a task of their own.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    one_text = members.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    units = materialize(groups.join(sizes, "group").join(one_text, "key").withColumn("part", part)
                        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                        .select("doc_id", "key", "group", F.least("part", "other").alias("i"),
                                F.greatest("part", "other").alias("j")), "shingle_units")

    def compare(table: pa.Table) -> pa.Table:
        keys, sets = [], []
        for block in text_blocks.blocks(table.to_batches()):
            doc, hashes = shingle_sets(text_blocks.texts_of(block))
            keys += block.column("key").to_pylist()
            sets += np.split(hashes, np.searchsorted(doc, np.arange(1, block.num_rows)))
        pairs = forest(linked(sets))
        return pa.table({"a": pa.array([keys[a] for a, _ in pairs], pa.int64()),
                         "b": pa.array([keys[b] for _, b in pairs], pa.int64())})

    return (docs.select("doc_id", "text").join(sent_if_small(units), "doc_id").groupBy("group", "i", "j")
            .applyInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """Component of every node of some links (a, b): (key, component), the smallest node's key.

    Each round links all neighbours of a node to the smallest one around it, first for larger
    neighbours, then for smaller ones, which shortens long chains fast; it ends when nothing moves.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "component_links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = materialize(small, "component_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("component"))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Near-copy group of every document (doc_id, text): doc_id, n_shingles, component_id.

    Words are lower-cased (A-Z) and split at white space; two documents link if they share at
    least 80 of 100 of their distinct five-word shingles. component_id is the smallest doc_id that
    links lead to. A text of fewer than five words is one shingle; a null or empty one has none and
    is a group of its own. Every row comes back; rows that repeat a doc_id should repeat its text. A
    row without a doc_id joins only rows of equal shingles.
    """
    members = materialize(classes(docs), "shingle_classes")
    met = materialize(meetings(segment_index(docs)), "shingle_meetings")
    groups = materialize(merged(merged(met)), "shingle_groups")
    found = components(group_links(docs, members, groups))
    placed = (members.join(found, "key", "left")
              .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "key"))))
    first = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return (placed.join(first, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return group_near_copies(read_table(spark, data_dir, "documents"))
