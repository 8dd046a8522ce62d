"""Hard negatives against a comparison of all pairs in plain integers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.hard_negatives import Residues, choose_primes, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v], c) for i, v, c in rows
            if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, av, label in good:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(av, v)), i, c) for i, v, c in good)
        for p, pid, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            fit = [(-n, nid) for n, nid, c in scored if c != label and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, pid, k, nid, -p, n) for k, (n, nid) in enumerate(fit[:negatives], 1)}
    return out


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives(df, F.col("vec_id") % 5 == 0, **options).collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


def random_rows(n, dims, seed, scale=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dims))
    return [(i, [float(x) for x in scale * (centres[i % 4] + 0.7 * rng.normal(size=dims))],
             int(rng.integers(3))) for i in range(n)]


@pytest.mark.parametrize("primes, dims, size", [(None, 64, 300), (None, 3, 10 ** 6), (None, 700, 50)])
def test_scores_are_exact(primes, dims, size):
    rng = np.random.default_rng(dims)
    a, b = (rng.integers(-size, size + 1, (40, dims)).astype(float) for _ in range(2))
    primes = choose_primes(dims, dims * size * size)
    want = a.astype(np.int64) @ b.astype(np.int64).T
    assert (Residues(a, primes).scores(Residues(b, primes)).astype(np.int64) == want).all()


def test_equals_comparing_all_pairs(spark):
    rows = random_rows(400, 16, 1)
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert want and mined(spark, rows) == want
    assert mined(spark, rows, group_numbers=16 * 20) == want


def test_copies_ties_and_large_components(spark):
    rows = random_rows(60, 4, 2, scale=300.0)
    rows += [(1000 + i, rows[7][1], 2) for i in range(70)] + [(2000 + i, rows[7][1], 1) for i in range(9)]
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 5 == 0)


def test_odd_rows(spark):
    rows = random_rows(50, 4, 3) + [
        (100, None, 1), (105, [1.0, 2.0, 3.0, 4.0], None), (None, [1.0] * 4, 1), (110, [1.0, None, 1.0, 1.0], 0),
        (115, [float("nan")] * 4, 0), (120, [float("inf"), 0.0, 0.0, 0.0], 1), (125, [1.0, 1.0], 1), (130, [], 2),
        (135, [0.0] * 4, 1)]
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 5 == 0)


def test_empty_table_and_no_anchor(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == set()


def test_too_large_for_exact_scores(spark):
    with pytest.raises(ValueError):
        mined(spark, [(5, [1e30], 1), (6, [1e30], 1)])
