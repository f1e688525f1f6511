"""Whitening against plain whole-number and NumPy statements."""

import math
import random

import numpy as np
import pytest

from talentsieve.llm.whitening import cross_products, in_parts, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for rows, spread in ((1, 5), (63, 9), (64, 1), (1000, 40), (130, 60)):
        values = rng.integers(-(1 << spread), 1 << spread, (rows, 5))
        values[:, 2] = 7
        sums, products = cross_products(values)
        columns = [[int(x) for x in column] for column in values.T]
        assert sums == [sum(c) for c in columns]
        assert products == [[sum(x * y for x, y in zip(a, b)) for b in columns] for a in columns]
    for value in (0, 5, -5, 1 << 150, -(1 << 150) + 3):
        assert sum(part << 32 * k for k, part in enumerate(in_parts(value))) == value


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    found = []
    for k in range(500):
        hidden = [rng.gauss(0, 1) for _ in range(4)]
        found.append((k, [sum(h * ((i * 7 + j) % 5 - 2) for j, h in enumerate(hidden)) + rng.gauss(0, 0.2) for i in range(6)], "x"))
    return found


def test_equals_plain_whitening(spark, rows):
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [math.nan] * 6, "x"), (903, [math.inf] * 6, "x"), (904, [1.0, 2.0], "x"), (905, [], "x")]
    found = whiten(spark.createDataFrame(rows + odd + rows[:3], SCHEMA), 4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows + rows[:3]], dtype=np.float32).astype(float)) + 1_000_000
    n, sums = len(x), [int(s) for s in x.sum(0)]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    places = np.zeros((500, 4))
    for r in found:
        places[r.vec_id, r.component - 1] = r.whitened
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
        assert int(r.deviation) == sum((n * int(v) - s) ** 2 for v, s in zip(x[r.vec_id], sums))
    plain = (x[:500] - x.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    signs = np.sign((plain * places).sum(0))
    assert np.allclose(places * signs, plain, atol=1e-7)


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 0.5], "x"), (2, [0.5, 0.5], "x")], SCHEMA)).count() == 0
    one_way = whiten(spark.createDataFrame([(1, [0.0, 1.0], "x"), (2, [1.0, 1.0], "x"), (None, [1e30, 1.0], "x")], SCHEMA)).collect()
    assert len(one_way) == 3 and {r.component for r in one_way} == {1}
