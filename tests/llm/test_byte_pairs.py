"""Ids and decoded texts against the tokenizers library, and merges against a plain search for the lowest rank."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wearline.llm.byte_pairs import BytePairs, decode_ids, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pairs(path):
    return BytePairs(path)


def random_texts(count: int) -> list[str]:
    """Made-up texts that mix scripts, blanks, contractions, control characters and added tokens."""
    rng = random.Random(5)
    parts = [*"aabcst 12\n\t!'é", "  ", " the", "don't", "'LL", "’", "中文", "Ж", "́", "՘", "\U0001e4d0", "🎉", "\x00", "\xa0",
             "<|endoftext|>", "<|", "\r\n", "running"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(count)]


def test_same_as_the_library(path, pairs):
    library, texts = Tokenizer.from_file(path), random_texts(5000)
    wanted = library.encode_batch(texts, add_special_tokens=False)
    found = pairs.encode(texts)
    assert [ids.tolist() for ids in found] == [w.ids for w in wanted]
    assert [pairs.decode(ids.tolist()) for ids in found] == library.decode_batch([w.ids for w in wanted], skip_special_tokens=False)


def test_ids_in_any_order_decode_like_the_library(path, pairs):
    library, rng = Tokenizer.from_file(path), random.Random(6)
    for _ in range(2000):
        ids = rng.choices(range(50_257), k=5)
        assert pairs.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_merges_are_leftmost_and_lowest_first(pairs):
    rank = {pair: int(r) for pair, r in zip(pairs.pairs.tolist(), pairs.rank_of, strict=True)}
    rng = random.Random(7)
    for word in ["".join(rng.choices("aeinrst", k=rng.randint(1, 70))) for _ in range(300)]:
        ids = [int(pairs.of_byte[b]) for b in word.encode()]
        while True:
            ranks = [rank.get(a * pairs.width + b, 10**9) for a, b in zip(ids, ids[1:], strict=False)]
            if min(ranks, default=10**9) == 10**9:
                break
            at = ranks.index(min(ranks))
            ids[at: at + 2] = [int(pairs.merged[ranks[at]])]
        assert pairs.encode([word])[0].tolist() == ids


def test_odd_rows(spark, path):
    long_word, long_text = "ab" * 3000, "a river runs. " * 50_000
    rows = [(1, None), (2, ""), (3, long_word), (4, long_text), (4, long_text), (None, " ")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, ids string, decoded string")
    found = decode_ids(encode_texts(docs, path), path)
    assert found.columns == docs.columns
    found = found.collect()
    assert len(found) == 6 and all(r.decoded == (r["text"] or "") for r in found)
    library = Tokenizer.from_file(path)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode(r["text"] or "", add_special_tokens=False).ids for r in found)
    assert encode_texts(docs.where("doc_id > 9"), path).count() == 0


def test_other_vocabularies_are_refused(tmp_path, path):
    spec = json.load(open(path, encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec), encoding="utf-8")
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs(str(tmp_path / "other.json"))
