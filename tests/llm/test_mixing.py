"""The source mix against a plain computation of its targets."""

from collections import defaultdict

import pytest

from wearline.llm.mixing import apply_mix, mix_sources


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {s: k % 3 + 1 for k, s in enumerate(order)}, {}
    while len(full) < len(order):
        rest = [s for s in order if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        shares = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if shares[s] > 3 * sizes[s]]
        if not over:
            return full | shares
        full |= {s: 3 * sizes[s] for s in over}
    return full


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, "w " * (1 + k % 97), "hot" if k % 3 else f"s{k % 5}") for k in range(3000)]
    rows += [(5000, "w " * 40_000, None), (5001, None, "s1"), (5002, " \n", "s1"), (5003, "only", "tiny"), (5004, None, "silent"), (7, "w w", "hot"), (7, "w w", "hot")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_are_met(docs):
    rows = mix_sources(docs, block_words=64).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    targets = plain_targets(sizes)
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r["size"] and r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(7), block_words=64).collect(), key=str)


def test_documents_repeat_whole(docs):
    mixed = apply_mix(docs.withColumnRenamed("doc_id", "id").selectExpr("id", "text", "source", "1 as size", "2 as copies", "3 as _key", "4 as row"), row_key="id", block_words=64)
    copies = mixed.groupBy("id", "source").count().collect()
    assert mixed.columns == ["id", "text", "source", "size", "copies", "_key", "row"]
    assert max(r["count"] for r in copies if r.id != 7) <= 3 and not {5001, 5002, 5004} & {r.id for r in copies}


def test_empty_tables(docs):
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
    rows = mix_sources(docs.where("text is null")).collect()
    assert {(r["size"], r.target, r.taken) for r in rows} == {(0, 0.0, 0)}
