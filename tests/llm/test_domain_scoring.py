"""Domain scores: texts of the target's kind score higher."""

import random

from wearline.llm.domain_scoring import score_domain


def test_target_like_texts_score_higher(spark):
    rng = random.Random(8)
    sea, kitchen = ["wave", "sail", "harbour", "tide", "the", "of"], ["pan", "butter", "oven", "salt", "the", "of"]
    rows = [(k, " ".join(rng.choices(sea if k % 2 else kitchen, k=80)), 1) for k in range(400)]
    rows += [(1000, None, 1), (1001, " \n ", 1), (1002, "wave " * 50_000, 1), (7, rows[7][1], 1), (None, "wave", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target int")
    target = spark.createDataFrame([(k,) for k in range(1, 200, 2)] + [(1,), (None,)], "doc_id long")  # half of the sea texts
    found = score_domain(docs, target).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and scores[1000] == scores[1001] == 0
    assert min(scores[k] for k in range(201, 400, 2)) > 0 > max(scores[k] for k in range(0, 400, 2))
    assert score_domain(docs.where("doc_id < 0"), target).count() == 0
    assert score_domain(docs, target.where("doc_id < 0")).count() == len(rows)


def test_rare_words_are_told_apart(spark):
    """3,000 rare words of each domain beside 2,000 frequent ones that both share."""
    rng = random.Random(9)
    common = [f"c{k}" for k in range(2000)]
    rows = [(k, " ".join(rng.choices(common, k=150) + rng.choices([f"{'sea' if k % 2 else 'pan'}{n}" for n in range(3000)], k=20))) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(k,) for k in range(1, 1500, 2)], "doc_id long")
    scores = {r.doc_id: r.score for r in score_domain(docs, target).collect()}
    assert min(scores[k] for k in range(1501, 3000, 2)) > max(scores[k] for k in range(0, 3000, 2))


def test_pieces_give_the_same_scores(spark, monkeypatch):
    rng = random.Random(10)
    docs = spark.createDataFrame([(k, " ".join(rng.choices("abcdefghij", k=30))) for k in range(300)], "doc_id long, text string")
    target = docs.where("doc_id < 50").select("doc_id")
    whole = {r.doc_id: (r.n_words, round(r.score, 9)) for r in score_domain(docs, target).collect()}
    monkeypatch.setattr("wearline.llm.domain_scoring.PIECE_CHARS", 2000)
    assert {r.doc_id: (r.n_words, round(r.score, 9)) for r in score_domain(docs, target).collect()} == whole
