"""Connected components of chains, stars and random graphs."""

import random

import pytest

from wearline.llm import shared


@pytest.mark.parametrize("part", [7, 1_000_000])
def test_components(spark, monkeypatch, part):
    monkeypatch.setattr(shared, "CONTRACTED_LINKS", part)
    rng, links = random.Random(1), []
    links += [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(300, 400)] + [(7, 7), (8, 9), (9, 8), (8, 9)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    rng.shuffle(links)
    group = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    table = spark.createDataFrame(links, "a long, b long").repartition(3)
    found = shared.connected_components(table).collect()
    assert len(found) == len(group) and {r.node: r.component for r in found} == group


def test_no_links(spark):
    assert shared.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
