"""Byte-level BPE encoding and decoding by an index of pair occurrences.

Texts are cut at spaces in Arrow; only the distinct chunks of a block of documents are split
into pre-tokens, and only pre-tokens that a task has not met before are merged. Those are laid
out as one array of symbols with an index from each mergeable pair to all its positions. The
merges that occur are applied in ascending rank, each to all its positions at once, and the
lists of the neighbouring pairs are updated. Ids are then joined back to every place where
their chunk stands.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tiercast.llm import text_blocks
from tiercast.sources.tables import read_table

# The pre-token pattern of byte-level BPE vocabularies of this kind.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between two visible characters always starts a pre-token.
SAFE_CUT = regex.compile(r"(?<=\S)(?= \S)")
# White space next to a space: the cut at that space depends on what surrounds it.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
UNSAFE = rf"^ |{SPACE} {SPACE}|  | $|\x00"
BLOCK_BYTES = 8 << 20
KNOWN_CHUNKS = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte value in the vocabulary: printable Latin-1
    characters for themselves, all others for the next free code point from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class Vocabulary(NamedTuple):
    """A vocabulary as plain arrays: merge r turns the symbols `pairs[r]` into `merged[r]`."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    token_bytes: dict[int, bytes]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        to_byte = {c: b for b, c in enumerate(letters)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes = {i: bytes(to_byte[c] for c in t) for t, i in ids.items() if t not in special}
        token_bytes |= {i: t.encode() for t, i in special.items()}
        return cls(np.array([ids[c] for c in letters], np.int64),
                   np.array([[ids[a], ids[b]] for a, b in merges], np.int64),
                   np.array([ids[a + b] for a, b in merges], np.int64), token_bytes, special)


class PairIndex:
    """Merges many words at once; `ranks` finds the merge of a pair of symbols."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        keys = vocabulary.pairs[:, 0] << 32 | vocabulary.pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, -1 where there is none (word ends are negative)."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # one slot for each byte, and one that ends each word
        first = np.concatenate([[0], np.cumsum(sizes + 1)])
        symbols = np.full(first[-1] + 1, -1, np.int64)
        inside = np.ones(first[-1], bool)
        inside[first[1:] - 1] = False
        slots = np.flatnonzero(inside)
        symbols[slots] = self.vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)  # the slot before the first is the last one, an end

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            found = self.ranks(symbols[at], symbols[after[at]])
            at, found = at[found >= 0], found[found >= 0]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            found = found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, part in zip(found[np.concatenate([[0], cuts])].tolist(), np.split(at[order], cuts)):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(part)

        add(slots)
        while active:
            rank = heapq.heappop(active)
            at = np.concatenate(places.pop(rank))
            left, right = self.vocabulary.pairs[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:
                at = without_overlaps(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.vocabulary.merged[rank]
            symbols[gone] = -2
            after[at] = after[gone]
            before[after[at]] = at
            add(np.concatenate([at, before[at][symbols[before[at]] >= 0]]))
        kept = symbols[:-1] >= 0
        counts = np.add.reduceat(kept, first[:-1], dtype=np.int64) if len(words) else sizes
        return symbols[:-1][kept], counts


def without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions of a pair of equal symbols, those that a scan from the left merges."""
    kept, taken = [], -1
    for i, j in zip(at.tolist(), after[at].tolist()):
        if i != taken:
            kept.append(i)
            taken = j
    return np.array(kept, np.int64)


class Codec:
    """Encodes and decodes texts; remembers the pieces it has met, up to a number of them."""

    def __init__(self, vocabulary: Vocabulary):
        self.index = PairIndex(vocabulary)
        self.vocabulary = vocabulary
        # by piece, its place in the three lists: number of ids, ids joined by commas, decoded text
        self.known: dict[str, int] = {}
        self.n_ids: list[int] = []
        self.ids: list[bytes] = []
        self.decoded: list[bytes] = []
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Cut texts where a pre-token surely starts; a special token is a chunk of its own."""
        cut = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        odd = pc.match_substring_regex(texts, UNSAFE)
        for name in self.vocabulary.special:
            odd = pc.or_(odd, pc.match_substring(texts, name))
        if not pc.any(odd).as_py():
            return cut
        careful = []
        for text in texts.filter(odd).to_pylist():
            parts = self.special.split(text) if self.special else [text]
            careful.append([c for p in parts for c in ([p] if p in self.vocabulary.special else SAFE_CUT.split(p))])
        both = pa.concat_arrays([cut, pa.array(careful, cut.type)])
        order = np.arange(len(cut))
        order[odd.to_numpy(zero_copy_only=False)] = len(cut) + np.arange(len(careful))
        return both.take(pa.array(order))

    def encode_chunks(self, chunks: list[str]) -> list[int]:
        """Places of the distinct chunks in the lists of known pieces."""
        known = self.known
        if len(known) > KNOWN_CHUNKS:
            for seen in (known, self.n_ids, self.ids, self.decoded):
                seen.clear()
        for name, number in self.vocabulary.special.items():
            if name not in known:
                self.add([name], [number], [1])
        fresh = [c for c in chunks if c not in known]
        split = list(map(PRE_TOKENS.findall, fresh))
        tokens = list({t for parts in split for t in parts} - known.keys())
        ids, counts = self.index.encode([t.encode() for t in tokens])
        self.add(tokens, ids.tolist(), counts.tolist())
        for chunk, parts in zip(fresh, split):
            if len(parts) != 1:
                at = [known[t] for t in parts]
                known[chunk] = len(self.n_ids)
                self.n_ids.append(sum([self.n_ids[i] for i in at]))
                self.ids.append(b",".join([self.ids[i] for i in at]))
                self.decoded.append(b"".join([self.decoded[i] for i in at]))
        return [known[c] for c in chunks]

    def add(self, tokens: list[str], ids: list[int], counts: list[int]) -> None:
        """Take note of tokens, given the ids of all of them and how many each has."""
        self.known.update(zip(tokens, range(len(self.n_ids), len(self.n_ids) + len(tokens))))
        self.n_ids += counts
        names, pieces, at = list(map(str, ids)), [self.vocabulary.token_bytes[i] for i in ids], 0
        for n in counts:
            self.ids.append(",".join(names[at:at + n]).encode())
            self.decoded.append(b"".join(pieces[at:at + n]))
            at += n


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Encode every row's whole text and decode it again.

    Returns, for each row of `docs`, the id column, the number of ids, the SHA-256 of the
    decimal ids joined by commas and the SHA-256 of the decoded text; with `with_ids` also the
    ids themselves (`ids`, an array) and the decoded text (`decoded`). A null text is an empty
    one, with no ids. Texts are never cut short, and strings of special tokens inside a text
    become those tokens. Repeated and null ids are kept; other columns are ignored.
    """
    vocabulary = Vocabulary.load(tokenizer_file)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for block in text_blocks.blocks(batches, max_bytes=BLOCK_BYTES):
            cut = codec.chunks(text_blocks.texts_of(block))
            flat = cut.flatten().dictionary_encode()
            known = codec.encode_chunks(flat.dictionary.to_pylist())
            counts = np.array([codec.n_ids[i] for i in known], np.int64)

            def joined(parts: list[bytes], by: bytes) -> pa.Array:
                """The parts of each text put together, parts of no ids left out."""
                return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(parts, pa.binary()).take(kept)), by)

            places = flat.indices.to_numpy()
            filled = counts[places] > 0
            kept = pa.array(places[filled])
            ends = np.cumsum(pc.list_value_length(cut).to_numpy(), dtype=np.int64)
            sums = np.concatenate([[0], np.cumsum(counts[places])])
            offsets = pa.array(np.concatenate([[0], np.concatenate([[0], np.cumsum(filled)])[ends]]).astype(np.int32))
            id_texts = joined([codec.ids[i] for i in known], b",")
            decoded = joined([codec.decoded[i] for i in known], b"")
            columns = {id_column: block.column("id"), "n_tokens": pa.array(np.diff(sums[ends], prepend=0)),
                       "ids_sha256": sha256(id_texts), "decoded_sha256": sha256(decoded)}
            if with_ids:
                numbers = np.fromstring(b",".join(codec.ids[i] for i, n in zip(known, counts) if n), np.int32, sep=",")
                pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                                  pa.array(numbers))
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], sums[ends]]).astype(np.int32)), pieces.take(kept).flatten())
                columns["decoded"] = pa.array([t.decode("utf-8", "replace") for t in decoded.to_pylist()])
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(code, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                           + ", ids array<int>, decoded string" * with_ids)


def sha256(texts: pa.Array) -> pa.Array:
    """Lower-case hex digests of binary values."""
    data = memoryview(texts.buffers()[2] or b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].tolist()
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])], pa.string())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded; the tokenizer lies in the folder TOKENIZER_DIR names."""
    return encode_texts(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
