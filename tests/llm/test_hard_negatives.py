"""Hard negatives against every pair of rows in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from casefeed.llm.hard_negatives import hard_negatives, multiply

SCHEMA = "vec_id long, label int, embedding array<float>, score long, id string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (70, 65, 131), (128, 40, 2)])
def test_recursive_product_is_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    a, b = rng.integers(-(2**20), 2**20, (m, k)), rng.integers(-(2**20), 2**20, (k, n))
    assert (multiply(a, b) == a @ b).all()


def brute_force(rows: list[tuple], every: int, positives: int, negatives: int) -> list[tuple]:
    best: dict = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            best[i] = max(best.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in best.items()}
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(n, j) for n, j, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(near[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(-1, 4)), rng.normal(size=8).astype("float32").tolist(), 1, "x") for i in range(-40, 1500)]
    same = rows[77][2]
    # Odd rows: equal vectors, repeated ids, nulls, numbers that are not finite, short and empty vectors.
    rows += [(2000 + i, i % 3, same, 1, "x") for i in range(60)] + rows[:30] + [(10, 3, same, 1, "x"), (10, 2, same, 1, "x")]
    rows += [(3000, None, same, 1, ""), (3010, 1, None, 1, ""), (None, 1, same, 1, ""), (3020, 1, [*same[:-1], math.nan], 1, "")]
    rows += [(3030, 1, [*same[:-1], -math.inf], 1, ""), (3040, 1, [*same[:-1], None], 1, ""), (3050, 1, same[:3], 1, ""), (3060, 2, [], 1, "")]
    rows += [(3070, 99, same, 1, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), every=10, positives=3, negatives=4)
    want = brute_force(rows, 10, 3, 4)
    assert len(want) > 1000
    assert sorted(map(tuple, found.collect())) == want


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives(spark.createDataFrame([(100, None, None, 1, "")], SCHEMA)).count() == 0
