"""Phrase mining against a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tiercast.llm import count_automata as ca
from tiercast.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, least, top, share):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        inside = Counter()
        for k, v in f.items():
            if len(k) == 3 and v >= least:
                for part in (k[:2], k[1:]):
                    inside[part] = max(inside[part], v)
        found = []
        for k, a in f.items():
            if len(k) > 1 and a >= least and not 100 * inside[k] >= share * a:
                score, _, left, right = min((10 ** 6 * a * a // (f[k[:i]] * f[k[i:]]), i, f[k[:i]], f[k[i:]])
                                            for i in range(1, len(k)))
                found.append((-score, -a, " ".join(k).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]):
            yield lang, i + 1, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("ranges", [1, 7])
def test_phrases_equal_a_plain_count(spark, ranges):
    # invented texts: few words, so that many sequences repeat and tie
    deal = random.Random(5)
    words = ["the", "The", "of", "New", "york", "é", "漢字", "a\x00b", "x\x1fy", "w'"]
    rows = [(deal.choice(["en", "de", None]), "".join(
        deal.choice(words) + deal.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r"]) for _ in range(deal.randint(0, 40))))
        for _ in range(300)]
    rows += [("en", None), (None, ""), ("en", " \t\n"), ("fr", "rare words"), ("en", "new york city " * 30)] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, counts int").repartition(5)
    got = [tuple(r) for r in phrases.mine_phrases(docs, least=4, top=25, share=50, ranges=ranges).collect()]
    assert sorted(got) == sorted(plain_phrases(rows, 4, 25, 50))
    assert len(got) == 75


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert phrases.mine_phrases(docs, ranges=3).count() == 0
    assert phrases.mine_phrases(docs.limit(0), ranges=3).count() == 0


def test_automata_add_up_and_share_states():
    deal = random.Random(1)

    def some(n):
        at = np.array([deal.randint(0, 9) for _ in range(n)])
        words, ids = np.unique(at.astype(np.uint64) + np.uint64(1), return_inverse=True)
        return phrases.count_sequences(ids, words, np.sort(np.array([deal.randint(0, 5) for _ in range(n)])))

    def listed(s):
        pairs = [*zip(s.first.tolist(), s.second.tolist())]
        return Counter({(w,): c for w, c in zip(s.word.tolist(), s.word_count.tolist())}) + Counter(
            dict(zip(pairs, s.pair_count.tolist()))) + Counter(
            {(*pairs[p], w): c for p, w, c in zip(s.pair.tolist(), s.third.tolist(), s.triple_count.tolist())})

    parts = [some(n) for n in (0, 1, 2, 50, 200)]
    whole = ca.union([ca.unpack(ca.pack(ca.build(p))) for p in parts])
    want = sum((listed(p) for p in parts), Counter())
    assert listed(ca.sequences(whole)) == want
    assert listed(ca.sequences(ca.prune(whole, 3))) == Counter({k: v for k, v in want.items() if v >= 3})
    pairs = np.array([(a, b) for a in range(1, 12) for b in range(12)], dtype=np.uint64)
    assert ca.look_up(whole, pairs[:, 0], pairs[:, 1]).tolist() == [
        want[(a, b) if b else (a,)] for a, b in pairs.tolist()]
    # words 1 and 2 lead to the same continuations, so they share both states after them
    same = phrases.count_sequences(np.array([0, 2, 3, 1, 2, 3]), np.arange(1, 5, dtype=np.uint64), np.array([0, 0, 0, 1, 1, 1]))
    assert len(ca.build(same).start) - 1 == 5
