"""Round trips through token files."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from wearline.llm.token_files import SequenceFile, read_documents, write_token_files


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_come_back(spark):
    rng = random.Random(6)
    parts = ["River", "it's", "'S", "été", "İx", "ﬁ", "12a", "a1", "...", "!?", "<|endoftext|>", " ", " ", "\n", "\t", "我们", "😀", "x" * 300, "é", "_", "'", "don't've", "T\u0308", "W\u030a", "T\u0323\u0308"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(800)] + [None, "", "word " * 30_000]
    keys = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(keys, texts, strict=True)), "doc_id long, text string")
    index = write_token_files(docs, vocabulary(), 2, sequence=64)
    rows = {r.doc_id: r for r in read_documents(index).collect()}
    tokenizer, start = Tokenizer.from_file(vocabulary()), 0
    for key, text in sorted(zip(keys, texts, strict=True)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    for file, total in [(r["file"], r["total"]) for r in index.groupBy("file").agg({"n_tokens": "sum"}).toDF("file", "total").collect()]:
        sequences = -(-total // 64)
        masks = np.concatenate([SequenceFile(file).sequence(k)[1] for k in range(sequences)])
        assert masks.sum() == total and masks[:total].all()


def test_repeated_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (None, "c"), (1, "b")], "doc_id long, text string")
    rows = read_documents(write_token_files(docs, vocabulary(), 2)).collect()
    assert sorted(r.start for r in rows) == [0, 2, 4, 6] and next(r.start for r in rows if r.doc_id is None) == 0
    assert read_documents(write_token_files(docs.where("doc_id > 9"), vocabulary(), 2)).count() == 0
