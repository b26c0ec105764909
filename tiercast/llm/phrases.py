"""Find phrases of two and three words that occur far more often than their parts would by chance.

Every block of texts is counted into automata, one for each language and range of beginnings (a hash of
a sequence's first two words deals sequences into ranges, so that no frequent word holds a range alone).
The automata of a range are united, which adds their counts, and cut down to frequent sequences. The
parts of a phrase lie in other ranges. Each range therefore asks each other one for the counts of the
distinct parts it needs, and gets them back; a part that a thousand phrases share is asked for once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.llm import count_automata as ca
from tiercast.llm import text_blocks
from tiercast.session import materialize
from tiercast.sources.tables import read_table

BLOCK_BYTES = 8 << 20
# Automata are united whenever this many bytes of them have come in.
UNION_BYTES = 64 << 20

# Bytes that end a piece of text, and those that only part words.
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAP = PIECE_END.copy()
GAP[[0x20, 0x09]] = True


def range_of(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """The range that holds sequences which begin with these words (0: no second word)."""
    return (text_blocks.mix(first ^ text_blocks.mix(second + np.uint64(1))) % np.uint64(ranges)).astype(np.int32)


def count_sequences(ids: np.ndarray, words: np.ndarray, piece: np.ndarray) -> ca.Sequences:
    """Sequences of up to three words: `ids` names the word at each position by its place in the
    sorted hashes `words`; a sequence lies within one piece."""
    low = np.uint64((1 << 32) - 1)
    wide = np.uint64(32)
    counts = np.bincount(ids, minlength=len(words))
    starts = np.flatnonzero(piece[1:] == piece[:-1])
    code = ids.astype(np.uint64)
    pairs, pair_at, pair_counts = np.unique((code[starts] << wide) | code[starts + 1], return_inverse=True,
                                            return_counts=True)
    longer = np.flatnonzero(piece[starts] == piece[np.minimum(starts + 2, len(piece) - 1)])
    longer = longer[starts[longer] + 2 < len(piece)]
    triples, triple_counts = np.unique((pair_at[longer].astype(np.uint64) << wide) | code[starts[longer] + 2],
                                       return_counts=True)
    return ca.Sequences(words, counts, words[(pairs >> wide).astype(np.int64)], words[(pairs & low).astype(np.int64)],
                        pair_counts, (triples >> wide).astype(np.int64), words[(triples & low).astype(np.int64)],
                        triple_counts)


def by_range(s: ca.Sequences, ranges: int) -> Iterator[tuple[int, ca.Sequences, np.ndarray]]:
    """The sequences of each range, and the places of its single words among all of them."""
    word_range = range_of(s.word, np.zeros(1, np.uint64), ranges)
    pair_range = range_of(s.first, s.second, ranges)
    words, pairs = np.argsort(word_range, kind="stable"), np.argsort(pair_range, kind="stable")
    place = np.empty(len(pairs), np.int64)
    place[pairs] = np.arange(len(pairs))
    moved = place[s.pair]
    triples = np.argsort(moved, kind="stable")
    moved = moved[triples]
    edges = np.arange(ranges + 1)
    word_edges = np.searchsorted(word_range[words], edges)
    pair_edges = np.searchsorted(pair_range[pairs], edges)
    triple_edges = np.searchsorted(moved, pair_edges)
    for r in range(ranges):
        w, p = words[word_edges[r]:word_edges[r + 1]], pairs[pair_edges[r]:pair_edges[r + 1]]
        t = triples[triple_edges[r]:triple_edges[r + 1]]
        if len(w) or len(p):
            yield r, ca.Sequences(s.word[w], s.word_count[w], s.first[p], s.second[p], s.pair_count[p],
                                  moved[triple_edges[r]:triple_edges[r + 1]] - pair_edges[r], s.third[t],
                                  s.triple_count[t]), w


def count_blocks(docs: DataFrame, ranges: int) -> DataFrame:
    """(lang, part, counts, words): the automaton of each block of texts, language and range, and
    the single words that it counts, in order of their hashes."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks.blocks(batches, max_bytes=BLOCK_BYTES):
            # a line feed ends every text, so no piece reaches into the next one
            texts = pc.binary_join_element_wise(text_blocks.texts_of(block), "", "\n")
            data, offsets = text_blocks.raw_bytes(texts)
            data = text_blocks.LOWER[data]
            edges = np.flatnonzero(np.diff(~GAP[data], prepend=False))
            starts, ends = edges[::2], edges[1::2]
            hashes = text_blocks.span_hashes(data, starts, ends)
            # 0 stands for "no word"
            hashes[hashes == 0] = 1
            piece = np.cumsum(PIECE_END[data], dtype=np.int64)[starts]
            langs = pc.dictionary_encode(block.column("lang"))
            lang = langs.indices.to_numpy()[np.searchsorted(offsets, starts, side="right") - 1]
            raw = data.tobytes()
            for code, name in enumerate(langs.dictionary.to_pylist()):
                here = np.flatnonzero(lang == code)
                if not len(here):
                    continue
                words, at, ids = np.unique(hashes[here], return_index=True, return_inverse=True)
                text = [raw[a:b].decode() for a, b in zip(starts[here[at]].tolist(), ends[here[at]].tolist())]
                for part, found, places in by_range(count_sequences(ids, words, piece[here]), ranges):
                    yield pa.RecordBatch.from_pydict({
                        "lang": [name], "part": pa.array([part], pa.int32()), "counts": [ca.pack(ca.build(found))],
                        "words": [" ".join([text[i] for i in places])]})

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        count, "lang string, part int, counts binary, words string")


def frequent_sequences(blocks: DataFrame, least: int) -> DataFrame:
    """(lang, part, counts, words, total): the automaton of each language and range over all texts,
    with sequences counted `least` times or more; `total` counts all its single words."""

    def unite(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, names = [], 0, {}

        def name_words(counts: ca.Automaton, texts: list[str]) -> None:
            own = ca.sequences(counts).word
            names.update(zip(own.tolist(), texts))

        for batch in batches:
            for packed, words in zip(batch.column("counts").to_pylist(), batch.column("words").to_pylist()):
                counts = ca.unpack(packed)
                name_words(counts, words.split(" ") if words else [])
                waiting.append(counts)
                size += len(packed)
                if size > UNION_BYTES:
                    waiting, size = [ca.union(waiting)], 0
        whole = ca.union(waiting)
        total = int(whole.weight[:whole.start[1]].sum())
        kept = ca.prune(whole, least)
        yield pa.RecordBatch.from_pydict({
            "lang": [key[0].as_py()], "part": pa.array([key[1].as_py()], pa.int32()), "counts": [ca.pack(kept)],
            "words": [" ".join([names[h] for h in ca.sequences(kept).word.tolist()])], "total": [total]})

    return blocks.groupBy("lang", "part").applyInArrow(
        unite, "lang string, part int, counts binary, words string, total long")


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _hashes(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def questions(frequent: DataFrame, ranges: int) -> DataFrame:
    """(lang, part, source, first, second, longest): the distinct parts that the phrases of range
    `source` need counts of, and the largest count of a three-word phrase there that ends in the part."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, source, packed in zip(*[batch.column(c).to_pylist() for c in ("lang", "part", "counts")]):
                s = ca.sequences(ca.unpack(packed))
                # the beginning of a three-word phrase is a phrase itself, and asks for its own words
                single = np.concatenate([s.first, s.second, s.third])
                first = np.concatenate([single, s.second[s.pair]])
                second = np.concatenate([np.zeros(len(single), np.uint64), s.third])
                longest = np.concatenate([np.zeros(len(single), np.int64), s.triple_count])
                order = np.lexsort((longest, second, first))
                first, second, longest = first[order], second[order], longest[order]
                last = np.append((first[1:] != first[:-1]) | (second[1:] != second[:-1]), True)[:len(first)]
                first, second, longest = first[last], second[last], longest[last]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(first), pa.string()), "part": range_of(first, second, ranges),
                    "source": pa.array([source] * len(first), pa.int32()), "first": _signed(first),
                    "second": _signed(second), "longest": longest})

    return frequent.select("lang", "part", "counts").mapInArrow(
        ask, "lang string, part int, source int, first long, second long, longest long")


def answers(frequent: DataFrame, asked: DataFrame) -> DataFrame:
    """(lang, part, first, second, count, longest, word): counts of parts, sent back to the ranges
    that asked, with the text of single words. A pair's own range learns the largest count of a
    phrase that ends in the pair."""

    def answer(known: pa.Table, wanted: pa.Table) -> pa.Table:
        first, second = _hashes(wanted.column("first")), _hashes(wanted.column("second"))
        counts = ca.unpack(known.column("counts")[0].as_py())
        found = ca.look_up(counts, first, second)
        own, texts = ca.sequences(counts).word, np.array(known.column("words")[0].as_py().split(" "), dtype=object)
        single = second == 0
        word = np.full(len(first), None, dtype=object)
        word[single] = texts[np.searchsorted(own, first[single])]
        longest, here = wanted.column("longest").to_numpy(), known.column("part")[0].as_py()
        told = np.flatnonzero(longest)
        rows = np.concatenate([np.arange(len(first)), told])
        return pa.table({
            "lang": pa.array([known.column("lang")[0].as_py()] * len(rows), pa.string()),
            "part": pa.array(np.concatenate([wanted.column("source").to_numpy(), np.full(len(told), here)]), pa.int32()),
            "first": _signed(first[rows]), "second": _signed(second[rows]), "count": found[rows],
            "longest": np.concatenate([np.zeros(len(first), np.int64), longest[told]]),
            "word": pa.array(word[rows], pa.string())})

    return frequent.groupBy("lang", "part").cogroup(asked.groupBy("lang", "part")).applyInArrow(
        answer, "lang string, part int, first long, second long, count long, longest long, word string")


def phrases_of_ranges(frequent: DataFrame, answered: DataFrame, share: int) -> DataFrame:
    """(lang, phrase, a, left, right, left2, right2): frequent phrases, their counts, and those of
    their parts when cut after the first word and, for three words, after the second. Phrases with
    at least `share` percent of their occurrences inside one longer phrase are left out."""

    def gather(known: pa.Table, told: pa.Table) -> pa.Table:
        s = ca.sequences(ca.unpack(known.column("counts")[0].as_py()))
        first, second = _hashes(told.column("first")), _hashes(told.column("second"))
        count, longest = told.column("count").to_numpy(), told.column("longest").to_numpy()
        order = np.lexsort((second, first))
        order = order[longest[order] == 0]
        single, double = order[second[order] == 0], order[second[order] != 0]
        names = told.column("word").to_numpy()

        def word(hashes: np.ndarray) -> np.ndarray:
            return single[np.searchsorted(first[single], hashes)]

        # three-word phrases: the counts of their last two words
        pairs = count_of_pairs(first[double], second[double], count[double], s.second[s.pair], s.third)
        inside = np.zeros(len(s.first), np.int64)
        np.maximum.at(inside, s.pair, s.triple_count)
        ends = np.flatnonzero(longest)
        np.maximum.at(inside, place_of_pairs(s.first, s.second, first[ends], second[ends]), longest[ends])
        free = np.flatnonzero(100 * inside < share * s.pair_count)
        a, b = word(s.first), word(s.second)
        c = word(s.third)
        text = names[a] + " " + names[b] if len(a) else names[:0]
        longer = text[s.pair] + " " + names[c] if len(c) else names[:0]
        none = pa.nulls(len(free), pa.int64())

        def column(two: np.ndarray, three: np.ndarray | None, kind: pa.DataType = pa.int64()) -> pa.Array:
            return pa.array(np.concatenate([two[free], three]), kind)

        return pa.table({
            "lang": pa.array([known.column("lang")[0].as_py()] * (len(free) + len(c)), pa.string()),
            "phrase": column(text, longer, pa.string()), "a": column(s.pair_count, s.triple_count),
            "left": column(count[a], count[a][s.pair]), "right": column(count[b], pairs),
            "left2": pa.concat_arrays([none, pa.array(s.pair_count[s.pair])]),
            "right2": pa.concat_arrays([none, pa.array(count[c])])})

    return frequent.groupBy("lang", "part").cogroup(answered.groupBy("lang", "part")).applyInArrow(
        gather, "lang string, phrase string, a long, left long, right long, left2 long, right2 long")


def place_of_pairs(first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The place of each pair (a, b), all of them known, among sorted pairs."""
    both = np.lexsort((np.repeat([0, 1], [len(first), len(a)]), np.concatenate([second, b]), np.concatenate([first, a])))
    known = both < len(first)
    place = np.empty(len(both), np.int64)
    place[both] = np.cumsum(known) - 1
    return place[len(first):]


def count_of_pairs(first: np.ndarray, second: np.ndarray, count: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return count[place_of_pairs(first, second, a, b)]


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, share: int = 50, ranges: int | None = None) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and split into pieces at `.,;:!?` and line ends; words part at spaces and
    tabs. `a` counts the phrase, `l` and `r` its two parts, `n` all words of the language. The score is
    1,000,000 * a * a / (l * r), rounded down, for the cut that gives least (of equal ones the first).
    Phrases need `least` occurrences, and go if a longer one holds `share` percent of them. Ranks follow
    score, then `a`, then the phrase's bytes. A null language counts as `und`; null and empty texts
    hold no words; repeated rows count as often as they come; other columns play no part.

    `ranges` says into how many parts the sequences of a language are dealt, each of which has to fit a
    task's memory once; by default as many as the session has shuffle partitions. It changes no result.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = materialize(frequent_sequences(count_blocks(docs, ranges), least), "frequent_sequences")
    found = phrases_of_ranges(frequent, answers(frequent, questions(frequent, ranges)), share)

    def score(left: str, right: str) -> str:
        # exact beyond 64 bits
        return f"1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast({left} as decimal(18)) * {right})"

    cuts = F.array_compact(F.array(
        F.expr(f"struct({score('left', 'right')} as score, 1 as cut, left as l, right as r)"),
        F.expr(f"if(left2 is null, null, struct({score('left2', 'right2')} as score, 2 as cut, left2 as l, right2 as r))")))
    ranked = found.select("lang", "phrase", "a", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the first of each share of a language, then the first of those: no task sorts a whole language
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(ranges))).orderBy(*order)
    ranked = ranked.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = frequent.groupBy("lang").agg(F.sum("total").alias("n"))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
