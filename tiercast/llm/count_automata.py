"""Counts of short word sequences as weighted acyclic automata.

An automaton reads a sequence word by word from its first state; the weight of the last arc taken is
the sequence's count. Words are 64-bit hashes. States that accept the same continuations with the same
counts are stored once, which holds most of the many rare sequences in a corpus in little space.
Sequences have one to three words.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tiercast.llm.text_blocks import mix


class Sequences(NamedTuple):
    """Sequences and their counts, sorted by words: single words; pairs; and triples, as the place of
    their first two words among the pairs and their last word."""

    word: np.ndarray
    word_count: np.ndarray
    first: np.ndarray
    second: np.ndarray
    pair_count: np.ndarray
    pair: np.ndarray
    third: np.ndarray
    triple_count: np.ndarray


class Automaton(NamedTuple):
    """Arcs of state s are those from start[s] to start[s + 1], by label; state 0 reads first words."""

    start: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] to starts[i] + sizes[i] - 1 of every i, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it, first row included."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def build(s: Sequences) -> Automaton:
    """The automaton of sorted sequences. States are signed from the last word backwards, by what
    they accept, and those of equal signature become one."""

    def signed(owner_starts: np.ndarray, label: np.ndarray, weight: np.ndarray, then: np.ndarray) -> np.ndarray:
        return _sums(mix(label ^ mix(weight.astype(np.uint64) + mix(then + np.uint64(1)))), owner_starts)

    after_pair = np.zeros(len(s.first), dtype=np.uint64)
    pair_starts = _changes(s.pair)
    after_pair[s.pair[pair_starts]] = signed(pair_starts, s.third, s.triple_count, np.zeros(len(s.pair), np.uint64))
    first_starts = _changes(s.first)
    after_word = signed(first_starts, s.second, s.pair_count, after_pair)
    # first words: those counted here and those that only lead to pairs
    root = np.union1d(s.word, s.first[first_starts])
    weight, then = np.zeros(len(root), np.int64), np.zeros(len(root), np.uint64)
    weight[np.searchsorted(root, s.word)] = s.word_count
    then[np.searchsorted(root, s.first[first_starts])] = after_word
    # one pool of arcs and the stretch of it that each signature owns
    label = np.concatenate([s.second, s.third])
    pool_weight = np.concatenate([s.pair_count, s.triple_count])
    pool_then = np.concatenate([after_pair, np.zeros(len(s.third), np.uint64)])
    owner = np.concatenate([after_word, after_pair[s.pair[pair_starts]]])
    starts = np.concatenate([first_starts, len(s.second) + pair_starts])
    sizes = np.diff(np.append(starts, len(label)))
    states, chosen = np.unique(owner, return_index=True)
    arcs = spans(starts[chosen], sizes[chosen])
    ends = np.concatenate([[0, len(root)], len(root) + np.cumsum(sizes[chosen]), [len(root) + len(arcs)]])
    then = np.concatenate([then, pool_then[arcs]])
    # the last state has no arcs; sequences that go no further end there
    target = np.where(then == 0, len(states) + 1, np.searchsorted(states, then) + 1)
    return Automaton(ends, np.concatenate([root, label[arcs]]), np.concatenate([weight, pool_weight[arcs]]), target)


def sequences(a: Automaton) -> Sequences:
    """All sequences that the automaton counts."""
    root = np.arange(a.start[1])
    sizes = np.diff(a.start)
    own = a.weight[root] > 0

    def onward(arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = sizes[a.target[arcs]]
        return np.repeat(np.arange(len(arcs)), size), spans(a.start[a.target[arcs]], size)

    first, pairs = onward(root)
    pair, triples = onward(pairs)
    return Sequences(a.label[root[own]], a.weight[root[own]], a.label[first], a.label[pairs], a.weight[pairs],
                     pair, a.label[triples], a.weight[triples])


def union(automata: Iterable[Automaton]) -> Automaton:
    """One automaton that counts what all of them count, with weights added up."""
    parts = [sequences(a) for a in automata]
    offsets = np.cumsum([0] + [len(p.first) for p in parts])[:-1]
    s = Sequences(*[np.concatenate(c) for c in zip(*parts)])
    pair = s.pair + np.repeat(offsets, [len(p.pair) for p in parts])
    by_word = np.argsort(s.word, kind="stable")
    word = s.word[by_word]
    words = _changes(word)
    by_pair = np.lexsort((s.second, s.first))
    first, second = s.first[by_pair], s.second[by_pair]
    pairs = _changes(first, second)
    place = np.empty(len(by_pair), np.int64)
    place[by_pair] = np.repeat(np.arange(len(pairs)), np.diff(np.append(pairs, len(by_pair))))
    pair = place[pair]
    by_triple = np.lexsort((s.third, pair))
    pair, third = pair[by_triple], s.third[by_triple]
    triples = _changes(pair, third)
    return build(Sequences(word[words], _sums(s.word_count[by_word], words),
                           first[pairs], second[pairs], _sums(s.pair_count[by_pair], pairs),
                           pair[triples], third[triples], _sums(s.triple_count[by_triple], triples)))


def prune(a: Automaton, least: int) -> Automaton:
    """The same automaton without sequences counted less than `least` times; no sequence is
    counted more often than its own beginning."""
    s = sequences(a)
    word, pair = s.word_count >= least, s.pair_count >= least
    triple = s.triple_count >= least
    place = np.cumsum(pair) - 1
    return build(Sequences(s.word[word], s.word_count[word], s.first[pair], s.second[pair], s.pair_count[pair],
                           place[s.pair[triple]], s.third[triple], s.triple_count[triple]))


def look_up(a: Automaton, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compose a list of parts with the automaton: the count of each word, or pair where `second`
    isn't 0; 0 for parts that it doesn't count."""

    def follow(state: np.ndarray, label: np.ndarray) -> np.ndarray:
        low, end = a.start[state], a.start[state + 1]
        high = end
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (a.label[np.minimum(middle, len(a.label) - 1)] < label)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        found = (low < end) & (a.label[np.minimum(low, len(a.label) - 1)] == label)
        return np.where(found, low, -1)

    if not len(a.label):
        return np.zeros(len(first), np.int64)
    arc = follow(np.zeros(len(first), np.int64), first)
    count = np.where(arc >= 0, a.weight[arc], 0)
    last = len(a.start) - 2
    arc = follow(np.where(arc >= 0, a.target[arc], last), second)
    return np.where(second == 0, count, np.where(arc >= 0, a.weight[arc], 0))


def pack(a: Automaton) -> bytes:
    """The automaton as bytes, each array in the narrowest type that holds it."""
    out = []
    for array in a:
        kind = np.min_scalar_type(int(array.max(initial=0)))
        out.append(kind.itemsize.to_bytes(1, "little") + len(array).to_bytes(8, "little") + array.astype(kind).tobytes())
    return b"".join(out)


def unpack(data: bytes) -> Automaton:
    arrays, at = [], 0
    for field in Automaton._fields:
        width, n = data[at], int.from_bytes(data[at + 1:at + 9], "little")
        arrays.append(np.frombuffer(data, f"<u{width}", n, at + 9).astype(np.uint64 if field == "label" else np.int64))
        at += 9 + n * width
    return Automaton(*arrays)
