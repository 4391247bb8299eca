"""Benchmark passages against a plain search for every window."""

import random
import re

import pytest

from wearline.llm.decontamination import find_passages, passage_indexes, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def made():
    rng = random.Random(12)
    vocabulary = [*"abcdefg", "été", "42"]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=rng.choice([10, 12, 25])))) for k in range(40)]
    items += [("short", "Zebra, quokka!"), ("tiny", "yak"), ("none", "..."), ("null", None), (None, "lynx otter vole"), items[0], ("twin", items[1][1])]
    docs = []
    for k in range(400):
        text = rng.choices(vocabulary + ["other", "Zebra"], k=rng.randint(0, 60))
        if k % 3 == 0:
            item = words(rng.choice(items)[1])
            a = rng.randint(0, max(0, len(item) - 10))
            text[5:5] = item[a: a + rng.randint(8, 25)]
        docs.append((k, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(1000, None), (1001, ""), (1002, "zebra quokka " * 20_000), (1002, "a lynx otter vole"), (None, "YAK")]
    return docs, items


def test_same_as_a_plain_search(spark, made):
    docs, items = made
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k: k + 10]), set()).add(item)
    expected = []
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k: k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k: k + size])]
        expected.append((key, len(w), len(hit), sorted(found - {None})))
    rows = find_passages(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string"),
                         spark.createDataFrame(items, "item_id string, text string"))
    assert sorted([tuple(r) for r in rows.collect()], key=str) == sorted(expected, key=str)


def test_passages_are_cut(spark, made):
    docs, items = made
    table = spark.createDataFrame([(k, t, len(t or ""), 0) for k, t in docs], "doc_id long, text string, n_chars long, hit int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    kept = remove_passages(table, benchmark)
    before = {(r.doc_id, r.n_words): r.n_hit for r in find_passages(table, benchmark).collect()}
    rows = kept.collect()
    assert kept.columns == table.columns and find_passages(kept, benchmark).where("n_hit > 0").count() == 0
    assert {k for (k, _), n in before.items() if not n} <= {r.doc_id for r in rows}
    assert all(r.n_chars == len(r.text or "") for r in rows) and 1000 in {r.doc_id for r in rows}


def test_empty_tables(spark, made):
    docs, items = made
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    assert find_passages(table.where("doc_id < 0"), benchmark).count() == 0
    assert find_passages(table, benchmark.where("item_id = ''")).where("n_hit > 0").count() == 0


def test_several_indexes_find_and_cut_the_same(spark, made, monkeypatch):
    docs, items = made
    table = spark.createDataFrame([(k, t, len(t or "")) for k, t in docs], "doc_id long, text string, n_chars long")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    results = lambda: [sorted(map(tuple, f(table, benchmark).collect()), key=str) for f in (find_passages, remove_passages)]
    whole = results()
    monkeypatch.setattr("wearline.llm.decontamination.INDEX_WORDS", 250)
    assert len(passage_indexes(benchmark)) > 2 and results() == whole
