"""Links between vectors against a comparison of all pairs."""

import numpy as np
import pytest

from wearline.llm.vector_neighbours import link_vectors


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(60, 32))
    vectors = np.concatenate([c + rng.normal(size=(n, 32)) * 0.12 for c, n in zip(centres, [1, 2, 5, 40] * 15, strict=True)])
    vectors = np.concatenate([vectors, vectors[:3], vectors[5:6] * 1e200, -vectors[:2]])
    keys = rng.permutation(5000)[: len(vectors)].tolist()
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] + [1.0] * 31), (9005, [float("inf")] * 32), (9006, [])]
    rows = [*zip(keys, vectors.tolist(), strict=True), *odd]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label int, block int")

    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.array(keys)
    for _ in range(len(keys)):
        new = np.minimum(group, np.where(linked, group, 10_000).min(1))
        if (new == group).all():
            break
        group = new
    found = {r.vec_id: r for r in link_vectors(table).collect()}
    assert len(found) == len(rows)
    missing = sum(linked.sum(1)) - sum(found[k].n_links for k in keys)
    assert 0 <= missing <= 0.01 * linked.sum()
    assert np.mean([found[k].component_id == g for k, g in zip(keys, group.tolist(), strict=True)]) >= 0.99
    assert all(found[k].kept and found[k].n_links == 0 and found[k].component_id == k for k, _ in odd)


@pytest.mark.parametrize("where", ["vec_id < 0", "embedding is null"])
def test_nothing_to_link(spark, where):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, None)], "vec_id long, embedding array<double>")
    assert all(r.n_links == 0 and r.kept for r in link_vectors(table.where(where)).collect())
