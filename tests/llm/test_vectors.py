"""Whitening and near-duplicate vectors on small made-up vectors, against numpy on all of them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import vector_dedup, whitening
from candlewick.llm.vectors import finite

NAN = float("nan")


def whitened(spark, vectors, components=16):
    rows = [(i, [int(e) for e in v] if v is not None else None, 1, "a") for i, v in vectors]
    df = spark.createDataFrame(rows, "vec_id long, x array<long>, n int, component string")  # clashing names
    return whitening.whiten(df, components).collect()


def test_whitening_equals_an_eigendecomposition_of_the_distinct_vectors(spark):
    draw = np.random.default_rng(3)
    x = np.floor(draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 50).astype(np.int64) + 1_000_000
    rows = [(i, v) for i, v in enumerate(x)] + [(900 + i, x[0]) for i in range(150)] + [(None, x[1]), (7, None), (8, [1, 2])]
    mean, n = x.mean(axis=0), len(x)
    variances, vectors = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    found = whitened(spark, rows, 5)
    assert len(found) == 5 * (n + 151) and {r.n for r in found} == {n}
    for r in found:
        if r.vec_id is not None and r.vec_id < n:
            value = (x[r.vec_id] - mean) @ vectors[:, -r.component] / math.sqrt(variances[-r.component])
            assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-8)
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0)))
            assert r.explained == pytest.approx(variances[-r.component] / variances.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def test_whitening_of_few_dimensions_and_equal_or_missing_vectors(spark):
    line = [(i, [i, 2 * i, 5]) for i in range(10)]
    assert {r.component for r in whitened(spark, line)} == {1}
    far = whitened(spark, [(1, [0, 2**40]), (2, [0, -2**40])])
    assert [r.deviation for r in far] == [None, None] and {abs(round(r.whitened, 9)) for r in far} == {1.0}
    assert whitened(spark, [(1, [3, 4]), (2, [3, 4])]) == [] == whitened(spark, []) == whitened(spark, [(1, None)])


def test_unsound_vectors_are_null_and_entries_are_cut_to_steps(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([NAN, 1.0],), ([float("inf"), 1.0],), ([],), (None,), ([1e300, -1e300],)]
    df = spark.createDataFrame(rows, "v array<double>").select(whitening.fixed_point(finite(F.col("v"))).alias("x"))
    assert [r.x for r in df.collect()] == [[1_000_032, 999_999], None, None, None, None, None,
                                           [2**40 + 1_000_000, 1_000_000 - 2**40]]


def groups_by_all_pairs(rows, threshold):
    """Number of partners and smallest reachable id for every row, from all cosines."""
    sound = [k for k, (_, label, v) in enumerate(rows) if label is not None and v is not None and len(v) == 16 and np.any(v)]
    points = np.array([rows[k][2] for k in sound])
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([rows[k][1] for k in sound])
    linked = (points @ points.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([rows[k][0] for k in sound])
    lowest = ids
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest, 10**9).min(axis=1))
        if (lower == lowest).all():
            break
        lowest = lower
    expected = {i: (0, i) for i, _, _ in rows}
    return expected | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), lowest)}


@pytest.mark.parametrize("border", [vector_dedup.BORDER, math.sin(math.acos(0.93))])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, border):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    draw = np.random.default_rng(9)
    centre = draw.normal(size=16)
    vectors = list(draw.normal(size=(250, 16)))
    vectors += list(centre + 0.08 * draw.normal(size=(300, 16)))  # a large group of near copies
    vectors += list(centre + 0.35 * draw.normal(size=(100, 16)))  # and others around it, some of them close enough
    vectors += [v + 0.15 * draw.normal(size=16) for v in vectors[:100]] + [vectors[3] * 1e-100] * 30 + [vectors[4]] * 30
    rows = [(i, i % 9 // 6, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None, rows[0][2]), (5001, 1, None), (5002, 1, [0.0] * 16), (5003, 1, [1.0])]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, vector array<double>, node int, cell int")
    found = vector_dedup.near_duplicates(df, cell_size=60, border=border).collect()
    expected = groups_by_all_pairs(rows, 0.93)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    total, missed = sum(n for n, _ in expected.values()), sum(expected[r.vec_id][0] - r.n_links for r in found)
    assert all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert missed <= 0.01 * total
    if border > vector_dedup.BORDER:
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert vector_dedup.near_duplicates(df.where("label is null")).first().kept
    assert vector_dedup.near_duplicates(df.limit(0)).count() == 0
