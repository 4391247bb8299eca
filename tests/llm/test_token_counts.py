"""Counts against every segmentation of short texts and against a tokenizer with the same vocabulary."""

import os
import random

from tokenizers import Tokenizer, models

from wearline.llm.token_counts import UnigramCounter, count_tokens, read_pieces

PIECES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -4.0, "ba": -4.5, "▁a": -4.75, "aba": -6.0, "▁ab": -6.5, "bb": -5.0}


def all_segmentations(text: str):
    if not text:
        yield 0.0, 0
    for size in range(1, 4):
        piece = text[:size]
        if len(piece) == size and piece in PIECES:
            for score, count in all_segmentations(text[size:]):
                yield PIECES[piece] + score, count + 1


def test_best_segmentation():
    rng, counter = random.Random(2), UnigramCounter(PIECES)
    for _ in range(300):
        word = "▁" + "".join(rng.choices("ab", k=rng.randint(1, 8)))
        ways = list(all_segmentations(word))
        assert counter.count_word(word) in {count for score, count in ways if score == max(ways)[0]}


def test_same_as_a_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *read_pieces(path).items()], 0, False))
    rng = random.Random(4)
    words = ["the", "river", "unbelievably", "Brücke", "x1", "42", "walking", "aaaaaaa", "", "don't", "été"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(200)]
    rows = count_tokens(spark.createDataFrame([(t, 0) for t in texts if t], "text string, n_tokens int"), path).collect()
    assert all(r.n_tokens == len(tokenizer.encode("▁" + r["text"].replace(" ", "▁")).ids) for r in rows)


def test_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    long_text = "river " * 100_000
    docs = spark.createDataFrame([(1, None), (2, ""), (3, long_text), (4, "\n\n😀"), (4, "\n\n😀")], "doc_id long, text string")
    found = [(r.doc_id, r.n_tokens) for r in count_tokens(docs, path).collect()]
    by_id = dict(found)
    assert len(found) == 5 and by_id[1] == by_id[2] == 0 and by_id[4] > 0
    assert by_id[3] == 100_000 * UnigramCounter(read_pieces(path)).count_word("▁river") + 1
    assert count_tokens(docs.where("doc_id > 9"), path).count() == 0
