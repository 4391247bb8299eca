"""The corpus pipeline over small tables made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(13), tmp_path_factory.mktemp("corpus")
    words = [f"word{k}" for k in range(400)]
    rows, labels = [], []
    for k in range(300):
        good = k % 3 != 0
        text = " ".join(rng.choices(words, k=80)) + "." if good else "$$$ BUY !!! " * 30
        rows.append((k, text, "en", f"s{k % 4}", len(text)))
        labels.append((k, int(good), 0))
    item = " ".join(rng.choices(words, k=30))
    text = rows[1][1] + " " + item
    rows += [(1000, rows[2][1] + " more", "en", "s0", 1), (1001, text, "en", None, len(text)), (1002, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tables, tmp_path):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables)
        if name != "token_files":
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good = {k for k in range(300) if k % 3}
    assert good <= set(kept["quality"]) and not {k for k in range(300) if k % 3 == 0} & set(kept["quality"])
    assert 1000 not in kept["near_duplicates"] and good - {1} <= set(kept["near_duplicates"])
    assert set(kept["decontamination"]) == set(kept["near_duplicates"])
    assert set(kept["token_files"]) == set(kept["mixing"])
    assert corpus_pipeline.run(spark, tables).count() == docs.count()
