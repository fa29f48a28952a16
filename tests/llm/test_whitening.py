"""Whitened vectors against numpy on the distinct vectors."""

import numpy as np
import pytest

from loglens.llm import whitening


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_against_numpy(spark, by_copies):
    choose = np.random.default_rng(6)
    base = (choose.normal(size=(150, 7)) @ choose.normal(size=(7, 7)) + 3).astype("f4")
    vectors = np.concatenate([base, base[:40], np.repeat(base[:1], 300, 0)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [(9000, None, 0), (9001, [float("nan")] * 7, 0), (9002, [None] * 7, 0), (9003, [1.0], 0), (9004, [], 0), (9005, [float("-inf")] * 7, 0)]
    table = spark.createDataFrame([*rows, *bad, (None, base[3].tolist(), 0), (5, base[3].tolist(), 0)], "vec_id long, embedding array<float>, weight int")
    found = whitening.whiten(table.repartition(4), by_copies=by_copies).collect()
    assert len(found) == 4 * (len(vectors) + 2)

    x = np.floor(256 * vectors.astype("f8")).astype(int)
    extra = np.repeat(x[3:4], 2, 0)
    distinct, copies = np.unique(np.concatenate([x, extra]), axis=0, return_counts=True)
    fit = np.repeat(distinct, copies, 0) if by_copies else distinct
    n, total = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, ddof=0))
    for c in range(1, 5):
        own = {r["vec_id"]: r for r in found if r["component"] == c and r["vec_id"] not in (None, 5)}
        wanted = (x - total / n) @ directions[:, -c] / np.sqrt(values[-c])
        got = np.array([own[i]["whitened"] for i in range(len(x)) if i != 5])
        wanted = np.delete(wanted, 5)
        assert np.allclose(got, wanted * np.sign(got[0] * wanted[0]), atol=1e-8)
        assert all(r["explained"] == pytest.approx(values[-c] / values.sum()) and r["n"] == n for r in own.values())
        assert all(own[i]["deviation"] == ((n * x[i] - total) ** 2).sum() for i in own)
    assert {r["identity_error"] for r in found}.pop() < 1e-9


def test_vectors_without_variance(spark):
    table = lambda *vectors: spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert whitening.whiten(table([1.0, 2.0], [1.0, 2.0])).count() == 0
    assert whitening.whiten(table(None, [])).count() == 0
    rows = whitening.whiten(table([1.0, 2.0], [3.0, 2.0])).collect()
    assert [(r["component"], r["deviation"], abs(r["whitened"]), r["explained"]) for r in rows] == [(1, 512**2, 1.0, 1.0)] * 2


def test_entries_beyond_exact_numbers(spark):
    rows = whitening.whiten(spark.createDataFrame([(0, [1e12, 0.0]), (1, [-1e12, 1.0]), (2, [0.0, 5.0])], "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["deviation"] for r in rows} == {0: None, 1: None, 2: (3 * 1280 - 1536) ** 2}
