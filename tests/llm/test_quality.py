"""Boosted trees on made-up texts: prose is good, rows of marks and repeated words are not."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearline.llm.quality import fit_quality_model, fit_trees, held_out, score_quality


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    words = ["river", "bridge", "because", "quietly", "morning", "the", "a", "walked", "over", "again", "stone", "under"]
    rows = []
    for k in range(1200):
        good = k % 2
        text = " ".join(rng.choices(words, k=60)) + "." if good else " ".join(rng.choices(["BUY", "$$$", "!!!", "now", "###"], k=60))
        rows.append((k, text, good))
    rows += [(5000, None, None), (5001, "", 1), (5002, "x" * 500_000, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return made.select("doc_id", "text"), made.select("doc_id", "quality")


def test_held_out_accuracy(tables):
    docs, labels = tables
    scored = score_quality(docs, fit_quality_model(docs, labels)).join(labels, "doc_id")
    rows = scored.where(held_out(F.col("doc_id")) & (F.col("doc_id") < 5000)).collect()
    assert len(rows) > 200 and np.mean([(r.quality_score >= 0.7) == r.quality for r in rows]) > 0.98


def test_fit_reads_nothing_held_out(tables):
    docs, labels = tables
    turned = labels.selectExpr("doc_id", "case when crc32(string(doc_id)) % 4 = 2 then 1 - quality else quality end as quality")
    first, second = fit_quality_model(docs, labels), fit_quality_model(docs, turned)
    assert first.base == second.base and np.array_equal(first.leaf, second.leaf)


def test_odd_rows(tables):
    docs, labels = tables
    wide = docs.selectExpr("doc_id", "text", "'x' as quality_score", "array(1, null) as x")
    model = fit_quality_model(docs, labels.where("quality = 5"))  # no labels: a constant
    rows = score_quality(wide, model)
    assert rows.columns == ["doc_id", "text", "x", "quality_score"] and {r.quality_score for r in rows.collect()} == {0.5}
    assert score_quality(docs.where("doc_id < 0"), model).count() == 0


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert np.mean((model.predict(x[3000:]) > 0.5) == y[3000:]) > 0.97
