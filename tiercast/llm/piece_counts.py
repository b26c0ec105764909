"""Token counts of whole texts under a SentencePiece model, without making their ids.

A piece of such a model holds the space mark only at its front, so no piece reaches across
the start of a space-led word ("pre-token") and a text's count is the sum over its pre-tokens.
Texts are split in Arrow; every distinct pre-token of a block of documents is cut into pieces
once, and its count is joined back to all places where the pre-token stands and summed by
document. Nothing is shuffled, and a task holds one block at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tiercast.llm import text_blocks
from tiercast.sources.tables import read_table

MARK = "▁"
# Texts in which a pre-token starts with more than one space mark.
SPACE_RUNS = f"^ | $|  |{MARK}"
PRE_TOKEN = re.compile(f"{MARK}+[^{MARK}]*")


def pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Each text's pre-tokens, every one without its first space mark."""
    plain = pc.split_pattern(texts, " ")
    runs = pc.match_substring_regex(texts, SPACE_RUNS)
    if not pc.any(runs).as_py():
        return plain
    cut = [[t[1:] for t in PRE_TOKEN.findall(MARK + text.replace(" ", MARK))]
           for text in texts.filter(runs).to_pylist()]
    both = pa.concat_arrays([plain, pa.array(cut, plain.type)])
    order = np.arange(len(plain))
    order[runs.to_numpy(zero_copy_only=False)] = len(plain) + np.arange(len(cut))
    return both.take(pa.array(order))


def count_pieces(docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every row's text, and whether it has over `limit` tokens.

    One row comes back for each row of `docs`, repeated and null ids included; other columns
    are ignored. A null or empty text has 0 bytes and 0 tokens. The model file is read once by
    the caller's process and sent along, so executors need no copy of it.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        for block in text_blocks.blocks(batches):
            texts = text_blocks.texts_of(block)
            parts = pre_tokens(texts)
            words = parts.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            # a space mark that no word follows is a piece itself
            sizes = np.fromiter((len(p) if w else 1 for w, p in zip(distinct, pieces.encode(distinct, num_threads=1))),
                                np.int64, len(distinct))
            sums = np.zeros(len(words) + 1, np.int64)
            np.cumsum(sizes[words.indices.to_numpy()], out=sums[1:])
            ends = np.cumsum(pc.list_value_length(parts).to_numpy(), dtype=np.int64)
            n_bytes = pc.cast(pc.binary_length(texts), pa.int64())
            tokens = np.where(n_bytes.to_numpy() > 0, np.diff(sums[ends], prepend=0), 0)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), n_bytes, pa.array(tokens), pa.array(tokens > limit)], [id_column, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents; the model lies in the folder TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_pieces(read_table(spark, data_dir, "documents"), model)
