"""Sharding: every row in one slot, the same slots on any partitioning, and slots that lead back to rows."""

from collections import defaultdict

import numpy as np
import pytest

from tiercast.llm import shard_shuffle
from tiercast.llm.row_numbers import number_rows

SCHEMA = "id long, text string, shard string, part int"


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000, 4097])
def test_shuffle_is_a_permutation_that_can_be_undone(n):
    numbers = np.arange(n)
    places = shard_shuffle.shuffle_numbers(numbers, n, seed=9)
    assert sorted(places) == list(range(n))
    assert (shard_shuffle.unshuffle_numbers(places, n, seed=9) == numbers).all()
    if n > 999:
        assert (places != shard_shuffle.shuffle_numbers(numbers, n, seed=10)).mean() > 0.9
        # neighbours part
        assert np.abs(np.diff(places)).mean() > n / 5


def test_rows_are_dealt_evenly_and_reproducibly(spark):
    # ids and texts repeat and are missing; a third of the rows are equal
    rows = [(i if i % 7 else None, f"t{i % 50}" if i % 5 else None, "old", i) for i in range(400)] + [(5, "same", None, 0)] * 200
    docs = spark.createDataFrame(rows, SCHEMA)
    order = ["id", "text", "part"]
    got = shard_shuffle.deal_rows(docs.repartition(7), 9, order, seed=3).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert shard_shuffle.row_in_slot(r["shard"], r["slot"], len(rows), 9, seed=3) == r["number"]
    assert sorted(slots) == list(range(9))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    key = [*order, "shard", "slot"]
    again = shard_shuffle.deal_rows(docs.repartition(2, "part"), 9, order, seed=3)
    assert sorted(map(str, again.select(key).collect())) == sorted(str(r) for r in spark.createDataFrame(got).select(key).collect())
    assert shard_shuffle.deal_rows(docs.limit(0), 9, order).count() == 0


def test_numbers_follow_the_order(spark):
    rows = spark.createDataFrame([(i % 10 or None, str(i), "x", i) for i in range(100)], SCHEMA).repartition(6)
    numbered = number_rows(rows, ["id", "part"]).orderBy("number").collect()
    assert [r["number"] for r in numbered] == list(range(100))
    assert [(r["id"] or 0, r["part"]) for r in numbered] == sorted((i % 10, i) for i in range(100))
    assert sorted(r["number"] for r in number_rows(rows).collect()) == list(range(100))
