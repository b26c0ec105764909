"""Deal the rows of a table into shards in a random order that can be computed both ways.

Rows get numbers, and a keyed Feistel network permutes the numbers: each round mixes one half of a
number's bits into the other, which is one-to-one whatever the mixing function does. The network
works on a power of four at least as large as the table; a result past the end of the table goes
through it again (cycle walking) until it falls inside, less than four times on average. The
shuffled number gives the shard and the slot, and the same rounds backwards tell which row lies in a
slot, so a reader can find any row, or resume anywhere, without an index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.row_numbers import number_rows
from tiercast.llm.text_blocks import mix
from tiercast.session import materialize
from tiercast.sources.tables import read_table

ROUNDS = 6


def _walk(x: np.ndarray, n: int, step: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Apply `step` once, then again to whatever is not below `n` yet."""
    x = step(np.asarray(x, dtype=np.uint64))
    while len(outside := np.flatnonzero(x >= n)):
        x[outside] = step(x[outside])
    return x.astype(np.int64)


def _network(n: int, seed: int) -> tuple[np.uint64, np.uint64, list[np.uint64]]:
    """Bits of each half, the mask of a half, and the key of each round."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    keys = mix((np.arange(1, ROUNDS + 1, dtype=np.uint64) << np.uint64(32)) ^ np.uint64(seed % (1 << 64)))
    return np.uint64(half), np.uint64((1 << half) - 1), list(keys)


def shuffle_numbers(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Where each of the numbers 0 to n - 1 goes in the permutation that `seed` names."""
    half, mask, keys = _network(n, seed)

    def forward(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        return (left << half) | right

    return _walk(numbers, n, forward)


def unshuffle_numbers(places: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The inverse of `shuffle_numbers`."""
    half, mask, keys = _network(n, seed)

    def backward(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in reversed(keys):
            left, right = right ^ (mix(left ^ key) & mask), left
        return (left << half) | right

    return _walk(places, n, backward)


def row_in_slot(shard: int, slot: int, n: int, shards: int, seed: int = 0) -> int:
    """The number of the row that lies in a slot of a shard, for a table of `n` rows."""
    return int(unshuffle_numbers(np.array([slot * shards + shard]), n, seed)[0])


def deal_rows(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """`rows` with `number`, `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    The numbers of rows in two shards differ by at most one. The result depends on the rows, their
    `order`, `shards` and `seed` only, not on files or partitions; rows that tie in `order` may
    change places with each other. Nulls are ordinary values and come first in the order. Columns
    of the three names are replaced. An empty table gives an empty result.
    """
    numbered = number_rows(rows.drop("shard", "slot"), order)
    n = numbered.count()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = shuffle_numbers(batch.column("number").to_numpy(), n, seed)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((place % shards).astype(np.int32)),
                                              pa.array(place // shards)], [*batch.schema.names, "shard", "slot"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    return numbered.mapInArrow(deal, f"{fields}, shard int, slot long")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its size and checksum; texts are read once, not moved."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return deal_rows(materialize(sizes, "document_sizes"), shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
