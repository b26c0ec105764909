"""Whitening against numpy on one machine."""

import numpy as np
import pytest

from tiercast.llm import whitening

SCHEMA = "id long, steps array<long>, row string, first int"


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1] * 20).astype(int)
    # copies of one vector, a null one, an empty one and one that is too short
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, axis=0)])
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)]
    odd = [(None, vectors[1].tolist(), None, 1), (900, None, "x", 1), (901, [], "x", 1), (902, [1], "x", 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), "steps").collect()
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    away = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / n)
    want = (vectors - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * (len(vectors) + 1)
    assert {r["n"] for r in got} == {n} and {r["row"]["row"] for r in got} == {"x", None}
    white = np.zeros((len(vectors), 4))
    for r in got:
        if r["row"]["id"] is not None:
            white[r["row"]["id"], r["component"] - 1] = r["whitened"]
            assert r["deviation"] == int(((n * vectors[r["row"]["id"]] - sums) ** 2).sum())
            assert r["explained"] == pytest.approx(values[::-1][r["component"] - 1] / values.sum())
            assert r["identity_error"] < 1e-9
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-9)


def test_vectors_that_span_little(spark):
    flat = spark.createDataFrame([(i, [i, 2 * i], "x", 1) for i in range(9)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(flat, "steps").collect()} == {1}
    for few in (flat.limit(0), flat.limit(1), spark.createDataFrame([(i, [3, 4], "x", 1) for i in range(9)], SCHEMA)):
        assert whitening.whiten(few, "steps").collect() == []


def test_deviation_past_64_bits_is_null(spark):
    huge = spark.createDataFrame([(0, [0, 0], "x", 1), (1, [1 << 40, 5], "x", 1), (2, [3, 9], "x", 1)], SCHEMA)
    assert {r["deviation"] for r in whitening.whiten(huge, "steps").collect()} == {None}
