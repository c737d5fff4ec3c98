"""Vector search, hard negatives and whitening against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import maxscore, negatives, residues, whitening

SCHEMA = "vec_id long, label int, vector array<float>, score string, query_block string, n string"
NAN, INFINITE = float("nan"), float("inf")


def table(spark, vectors, labels=None, ids=None):
    """Vectors with columns whose names the operations use themselves."""
    return spark.createDataFrame(
        [((ids or range(len(vectors)))[i], (labels or [i % 3] * (i + 1))[i], v, "s", "b", "n") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def some(spark):
    """Vectors with few different components, so that many scores tie; some are
    unusable and two are repeated whole."""
    r = np.random.default_rng(4)
    vectors = [list(map(float, v)) for v in r.integers(-4, 5, size=(300, 6))]
    vectors[7], vectors[20], vectors[21], vectors[22], vectors[23] = vectors[8], None, [1.0, None], [NAN] * 6, [INFINITE] * 6
    vectors[24] = vectors[24][:3]  # shorter than the others
    labels = [int(x) for x in r.choice(4, size=300, p=[0.5, 0.3, 0.1, 0.1])]
    labels[30] = None
    return vectors, labels


def usable(vectors):
    good = {i: v for i, v in enumerate(vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    return {i: np.array(v + [0.0] * (6 - len(v))).astype(int) for i, v in good.items()}


@pytest.mark.parametrize("bits", [4, 16, 30])
def test_products_modulo_primes_are_exact(bits):
    r = np.random.default_rng(bits)
    a, b = (r.integers(-2**bits, 2**bits, size=(5, 2500)) // 50 for _ in range(2))
    primes = residues.primes_for(float((np.abs(a) @ np.abs(b).T).max()))
    product = residues.product(*(residues.residues(m.astype(float), primes) for m in (a, b)), primes)
    assert (product == a @ b.T).all()


def test_scores_beyond_64_bits_are_refused(spark):
    with pytest.raises(ValueError, match="64 bits"):
        maxscore.nearest(table(spark, [[1e20], [1.0]]), F.col("vec_id") == 0)


def test_search_returns_the_best_rows(spark, some):
    vectors = usable(some[0])
    found = {}
    for r in maxscore.nearest(table(spark, *some), F.col("vec_id") % 10 == 0, scale=1, k=7).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {i for i in vectors if i % 10 == 0}
    for q, rows in found.items():
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:7]
        assert sorted(rows) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_an_index_leaves_out_no_row_that_can_compete():
    r = np.random.default_rng(2)
    vectors = r.normal(size=(500, 12)) ** 3 * 100
    index = maxscore.Postings(np.arange(500), vectors.astype(np.int64))
    for query in vectors[:20].astype(np.int64):
        exact = vectors.astype(np.int64) @ query
        least = np.sort(exact)[-5]
        rows, scores = index.search(query, least)
        assert set(np.flatnonzero(exact >= least)) == set(rows) and (scores == exact[rows]).all()


def test_hard_negatives_lie_in_their_window(spark, some):
    vectors, labels = usable(some[0]), some[1]
    vectors = {i: v for i, v in vectors.items() if labels[i] is not None}
    expected = set()
    for a in (i for i in vectors if i % 10 == 0):
        order = sorted((-int(v @ vectors[a]), i) for i, v in vectors.items())
        for p, positive in [(-s, i) for s, i in order if i != a and labels[i] == labels[a]][:3]:
            near = [(i, -s) for s, i in order if labels[i] != labels[a] and 80 * p <= -100 * s <= 100 * p][:4]
            expected |= {(a, positive, n + 1, i, p, s) for n, (i, s) in enumerate(near)}
    found = negatives.hard_negatives(table(spark, *some), F.col("vec_id") % 10 == 0, 1, 3, 4).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_repeated_rows_are_found_as_often_as_they_stand_there(spark):
    rows = table(spark, [[3.0], [2.0], [2.0], [3.0]], [1, 2, 2, 1], ids=[0, 5, 5, 0])
    found = maxscore.nearest(rows, F.col("vec_id") == 0, 1).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found)] == [(1, 5, 6), (2, 5, 6)]
    assert negatives.hard_negatives(rows, F.col("vec_id") == 0, 1).count() == 0


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    r = np.random.default_rng(8)
    vectors = (r.normal(size=(400, 5)) @ np.diag([100, 30, 10, 3, 1]) @ r.normal(size=(5, 8))).round()
    rows = [[*map(float, v + 1_000_000), 7.0] for v in vectors] + [None, [NAN] * 9]
    found = whitening.whiten(table(spark, rows), components=6).toPandas()
    x = np.array(rows[:400])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    places = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x - x.mean(0)) @ directions[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert places.shape == (400, 6)
    assert np.abs(np.abs(places) - np.abs(expected)).max() < 1e-6
    assert np.abs(np.cov(places.T, bias=True) - np.eye(6)).max() < 1e-9 and found.identity_error.max() < 1e-9
    whole = x.astype(int)
    deviation = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, whole.sum(0))) for v in whole]
    first = found[found.component == 1].sort_values("vec_id")
    assert [int(d) for d in first.deviation] == deviation
    assert np.allclose(first.explained, values[-1] / values.sum())


def test_factors_of_a_matrix_without_full_rank():
    r = np.random.default_rng(3)
    half = r.normal(size=(9, 4)) * [1e3, 1, 1, 1e-2]
    factor = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape == (9, 4)
    turned = whitening.one_sided_jacobi(factor)
    inner = (turned.T @ turned).astype(float)
    assert np.allclose((turned @ turned.T).astype(float), half @ half.T, rtol=1e-9, atol=1e-6)
    assert np.abs(inner - np.diag(inner.diagonal())).max() < 1e-6


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]])
def test_tables_without_anything_to_compare(spark, vectors):
    rows = table(spark, vectors)
    assert whitening.whiten(rows).count() == 0
    assert negatives.hard_negatives(rows, F.col("vec_id") == 0, 1).count() == 0
    assert maxscore.nearest(rows, F.col("vec_id") == 0, 1).count() == max(0, len(vectors) - 1)
