"""Near duplicates against a comparison of all pairs."""

import itertools
import random
import tracemalloc

import pytest

from wearline.llm.near_duplicates import keep_one_of_each, ngram_sets, similar_texts


def shingles(text: str | None, n: int) -> set:
    words = (text or "").lower().split()
    return set(zip(*(words[k:] for k in range(n)), strict=False)) if len(words) >= n else {tuple(words)} if words else set()


def plain_groups(texts: dict, n: int, percent: int) -> dict:
    sets, group = {k: shingles(t, n) for k, t in texts.items()}, {k: k for k in texts}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


@pytest.fixture(scope="module")
def texts():
    rng, made = random.Random(9), []
    vocabulary = [f"w{k}" for k in range(50)]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 6, 20, 60, 200]))
        for _ in range(rng.choice([1, 2, 8, 25])):
            if rng.random() < 0.7:  # each copy changes the last one, so that groups are chains
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            made.append(" ".join(words))
    made += [None, "", "  ", "W1 w2", "w1 W2", "one two three four five six", "the same line\n" * 40, "the same line\n" * 30]
    keys = rng.sample(range(1000), len(made))
    return dict(zip(keys, made, strict=True))


@pytest.mark.parametrize(("n", "percent", "common"), [(5, 80, 100), (4, 85, 100), (5, 80, 3), (4, 85, 0)])
def test_same_groups_as_all_pairs(spark, texts, n, percent, common):
    docs = spark.createDataFrame([(k, t, 1, 2, 3) for k, t in texts.items()], "doc_id long, text string, node int, size int, component long")
    rows = similar_texts(docs, n, percent, common=common).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(texts, n, percent)
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(shingles(t, n)) for k, t in texts.items()}


def test_one_of_each_group_stays(spark, texts):
    rows = [(k, t, "x") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, *rows[:20], (None, "a b c", "x")], "doc_id long, text string, component_id string")
    kept = keep_one_of_each(docs)
    groups = plain_groups(texts, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(groups.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(docs).count() == 0 and keep_one_of_each(docs).count() == 0


def test_memory_for_hashing_does_not_follow_the_texts():
    texts = [" ".join(f"w{k * j % 997}" for j in range(2000)) for k in range(500)]
    tracemalloc.start()
    sets = ngram_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sets) == 500 and sum(map(len, texts)) > 4_000_000 and peak < 50_000_000
