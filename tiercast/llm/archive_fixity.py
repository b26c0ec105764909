"""Find damaged records by comparing hash trees of two replicas of web archive files.

Each record is hashed where it is read. The hashes of a file's records, in order of their
offsets, are combined into hashes of offset ranges, those into hashes of wider ranges, and so
on up to one root per file. Replicas are compared from the roots down: only ranges that differ
are opened, so equal files cost one comparison and no record is ever sent anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiercast.session import materialize

# Bytes of a file under one node of the lowest level, and the ranges that a node above holds.
RANGE_BYTES = 1 << 18
FAN_OUT = 16


def response_record(url: Column, body: Column) -> Column:
    """A WARC/1.1 response record with its header, as bytes; null values count as empty."""
    url, body = (F.coalesce(c.cast("string"), F.lit("")) for c in (url, body))
    size = F.octet_length(body).cast("string")
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), size, F.lit("\r\n\r\n"), body,
                    F.lit("\r\n\r\n")).cast("binary")


def lay_out(records: DataFrame, order: str) -> DataFrame:
    """Give each record (file, record, and a column to order by) the offset at which it starts."""
    before = Window.partitionBy("file").orderBy(order, "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0)))


def record_hashes(replica: DataFrame) -> DataFrame:
    """Offset, length and SHA-256 of every record of a replica (file, offset, record)."""
    return replica.select("file", F.col("offset").cast("long").alias("offset"),
                          F.length("record").cast("long").alias("length"), F.sha2("record", 256).alias("hash"))


def hash_tree(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes above the records: file, level, place among the level's ranges, hash."""
    described = F.concat_ws(":", "offset", F.coalesce("length", F.lit(-1)), F.coalesce("hash", F.lit("")))
    node = leaves.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("place")).agg(
        F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list(F.struct("offset", described.alias("d"))))["d"]),
               256).alias("hash")).withColumn("level", F.lit(0))
    tree = node
    for level in range(1, levels + 1):
        node = node.groupBy("file", F.floor(F.col("place") / FAN_OUT).alias("up")).agg(
            F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list(F.struct(
                "place", F.concat_ws(":", "place", "hash").alias("d"))))["d"]), 256).alias("hash")
        ).select("file", F.col("up").alias("place"), "hash", F.lit(level).alias("level"))
        tree = tree.unionByName(node)
    return tree


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas (file, offset, record), each file read once.

    Returns file, offset, both lengths and hashes, and fault: `changed`, `missing` (only in the
    first) or `added` (only in the second). Equal replicas, and empty ones, give no rows. Rows
    without a file or offset can't be placed and are left out; a null record has a null hash and
    equals only another null. Records that share an offset are compared in order of their hashes.
    """
    leaves = []
    for name, replica in (("first", first), ("second", second)):
        placed = record_hashes(replica.where(F.col("file").isNotNull() & F.col("offset").isNotNull()))
        leaves.append(materialize(placed, f"fixity_{name}"))
    furthest = max(leaf.agg(F.max("offset")).first()[0] or 0 for leaf in leaves)
    levels = 0
    while furthest // RANGE_BYTES // FAN_OUT ** levels:
        levels += 1
    trees = [materialize(hash_tree(leaf, levels), "fixity_tree", ["level"]) for leaf in leaves]

    differing = None
    for level in range(levels, -1, -1):
        a, b = (tree.where(F.col("level") == level).select("file", "place", F.col("hash").alias(name))
                for tree, name in zip(trees, ("a", "b")))
        if differing is not None:
            above = differing.select("file", F.col("place").alias("up"))
            a, b = (side.withColumn("up", F.floor(F.col("place") / FAN_OUT)).join(above, ["file", "up"], "left_semi")
                    .drop("up") for side in (a, b))
        differing = a.join(b, ["file", "place"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
    nth = Window.partitionBy("file", "offset").orderBy("hash", "length")
    sides = [leaf.withColumn("place", F.floor(F.col("offset") / RANGE_BYTES))
             .join(differing.select("file", "place"), ["file", "place"], "left_semi")
             .select("file", "offset", F.row_number().over(nth).alias("nth"), F.col("length").alias(f"{name}_length"),
                     F.col("hash").alias(f"{name}_hash"), F.lit(True).alias(f"in_{name}"))
             for leaf, name in zip(leaves, ("first", "second"))]
    fault = (F.when(F.col("in_second").isNull(), "missing").when(F.col("in_first").isNull(), "added")
             .otherwise("changed"))
    return (sides[0].join(sides[1], ["file", "offset", "nth"], "full")
            .where(F.col("in_first").isNull() | F.col("in_second").isNull()
                   | ~F.col("first_hash").eqNullSafe(F.col("second_hash")))
            .select("file", "offset", "first_length", "second_length", "first_hash", "second_hash",
                    fault.alias("fault")))
