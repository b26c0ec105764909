"""Repeated runs of lines against a search through all earlier lines."""

import random

from tiercast.llm import line_dedup

LEAST = 8


def plain_dedup(texts):
    """Delete, in each text, runs of LEAST words that stand earlier, but for lines of their first copy."""
    sizes = [[len(line.split()) for line in t.split("\n")] for t in texts]
    filled = [[i for i, n in enumerate(s) if n] for s in sizes]
    lines = [[t.split("\n")[i] for i in f] for t, f in zip(texts, filled)]

    def runs(d):
        """The shortest runs with enough words that begin or end at each line."""
        count = [sizes[d][i] for i in filled[d]]
        for i in range(len(count)):
            yield from [(i, j) for j in range(i + 1, len(count) + 1) if sum(count[i:j]) >= LEAST][:1]
            yield from [(j, i + 1) for j in range(i, -1, -1) if sum(count[j:i + 1]) >= LEAST][:1]

    first = {}
    for d in range(len(texts)):
        for a, b in sorted(runs(d)):
            first.setdefault(tuple(lines[d][a:b]), (d, a, b))
    for d, text in enumerate(texts):
        gone = set()
        for a, b in runs(d):
            where = first[tuple(lines[d][a:b])]
            if where != (d, a, b):
                gone |= {i for i in range(a, b) if where[0] != d or i >= where[2]}
        gone = {filled[d][i] for i in gone}
        yield "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone), len(gone)


def test_later_copies_go_and_first_copies_stay_whole(spark):
    deal = random.Random(2)
    # invented lines of one to nine words; a few of them, often in a row, make up all texts
    some = [" ".join(f"{c}{i}" for i in range(n)) for c, n in zip("abcdef", (1, 3, 4, 5, 8, 9))] + ["", " "]
    texts = ["\n".join(deal.choice(some) for _ in range(deal.randint(1, 12))) for _ in range(60)]
    texts += ["\n".join(["same line of five words"] * 6), "\n".join(["w " * 9] * 3)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_deleted int, key string")
    got = {r["doc_id"]: (r["text"], r["n_deleted"]) for r in line_dedup.delete_repeated_lines(docs, LEAST).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain_dedup(texts))
    # two copies of the line make one run, and so stay
    assert got[60] == ("\n".join(["same line of five words"] * 2), 4)
