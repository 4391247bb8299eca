"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearline.llm import hard_negatives
from wearline.llm.hard_negatives import mine_hard_negatives


def all_pairs(rows: list[tuple]) -> set[tuple]:
    """Results for anchors of keys divisible by 4, from a full table of exact scores."""
    whole = {k: [int(np.floor(256 * float(x))) for x in v] for k, v, _ in rows}
    label, out = {k: one for k, _, one in rows}, set()
    for a in (k for k in whole if k % 4 == 0):
        scores = sorted((-sum(x * y for x, y in zip(whole[a], whole[k], strict=True)), k) for k in whole if k != a)
        for minus, p in [s for s in scores if label[s[1]] == label[a]][:5]:
            fits = [(-m, k) for m, k in scores if label[k] != label[a] and -50 * minus <= -100 * m <= -95 * minus]
            out |= {(a, p, r, k, -minus, s) for r, (s, k) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize(("spread", "block"), [(0.05, 16_384), (1.0, 20)])
def test_same_as_all_pairs(spark, monkeypatch, spread, block):
    """Made-up vectors in tight or loose groups, of many lengths, with copies and ties."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 16)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(12, size=400)] + spread * rng.normal(size=(400, 8))
    vectors *= rng.choice([0.1, 1, 3], size=(400, 1))
    vectors[300:320] = vectors[:20]
    vectors[320:330] = 0
    rows = [(int(k), v.tolist(), int(one)) for k, v, one in zip(rng.permutation(3000), vectors, rng.integers(4, size=400), strict=False)]
    odd = [(4000, None, 1), (4004, [1.0] * 8, None), (4008, [float("nan")] + [1.0] * 7, 1), (4012, [None] + [1.0] * 7, 2), (4016, [float("inf")] * 8, 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, v string, rank int")
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 4 == 0).collect()]
    wanted = all_pairs(rows)
    assert len(wanted) > 300 and len(found) == len(wanted) and set(found) == wanted


def test_odd_tables(spark):
    table = spark.createDataFrame([(0, [1e300, 1.0], 1), (1, [1e300], 1), (2, [1e290, 0.5], 2), (2, [1e290, 0.5], 2)], "vec_id long, embedding array<double>, label int")
    assert mine_hard_negatives(table, F.col("vec_id") == 0).collect() == []
    assert mine_hard_negatives(table.where("vec_id > 5"), F.col("vec_id") == 0).collect() == []
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).collect() == []


def test_scores_beyond_exact_floats():
    a, b = np.array([[2.0**40, 3.0]]), np.array([[2.0**20, 1.0], [2.0**40, 0.0]])
    assert hard_negatives.integer_scores(a, b).tolist() == [[2**60 + 3, 2**63 - 1]]
