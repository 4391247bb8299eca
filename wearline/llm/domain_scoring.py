"""Score documents by how much more a target domain's language model expects them than a general one's.

Two models are counted over every word and every pair of neighbouring words, one over the target
documents and one over all documents. A document's score is the mean over its words of the background
loss less the target loss: high scores read like the target. A document's own words are taken off both
models before it is scored, or else target documents would score high for words that only they have.

Documents are dealt into pieces. Each piece sends its distinct words and pairs with their counts to
parts of the hash range, and gets back their counts over all pieces, so no table of the whole
vocabulary is held anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.shared import broadcast_if_small
from wearline.llm.words import mix, slices, word_hashes

PIECE_CHARS = 4_000_000
LEAST_PARTS, PIECES_A_PART = 64, 8
SMOOTHING = 50.0
#: Stands before the first word of each text.
START = np.uint64(1)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


class _Grams:
    """Distinct hashes in order, the number of each occurrence's hash, and how often its own text has it."""

    def __init__(self, hashes: np.ndarray, texts: np.ndarray):
        order = np.argsort(hashes, kind="stable")  # keeps occurrences in one text together
        ordered, text = hashes[order], texts[order]
        new = np.concatenate([np.ones(min(1, len(order)), bool), ordered[1:] != ordered[:-1]])
        run = np.cumsum(new | np.concatenate([new[:1], text[1:] != text[:-1]])) - 1
        self.distinct = ordered[new]
        self.number, self.own = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        self.own[order] = np.bincount(run)[run]


def _read(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; all words with ``START`` before each text, the text of each, and where pairs end."""
    found = [word_hashes(texts[part]) for part in slices(texts)]
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(begins) for _, begins in found)])
    words = np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in found)])
    some = sizes > 0
    words = np.insert(words, (np.cumsum(sizes) - sizes)[some], START)
    return sizes, words, np.repeat(np.arange(len(sizes)), sizes + some), np.flatnonzero(words != START)


def _pairs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(words[ends - 1] * np.uint64(3) + words[ends])


def gram_counts(texts: DataFrame, parts: int) -> DataFrame:
    """Counts over all of ``texts`` (piece, text, target) of the words (``size`` 1) and pairs (2) that each piece has.

    One row for each piece, size and part of the hash range: ``counts`` holds those in all texts, then those
    in target texts, in the order of the hashes; ``n_distinct``, ``n_all`` and ``n_target`` describe the whole part.
    """
    bits = np.uint64(64 - (parts - 1).bit_length())

    def count(table: pa.Table) -> pa.Table:
        _, words, text, ends = _read(table["text"].to_pylist())
        target = np.array(table["target"].to_pylist(), bool)[text]
        rows = []
        for size, grams, chosen in ((1, _Grams(words, text), target), (2, _Grams(_pairs(words, ends), text[ends]), target[ends])):
            n = np.stack([np.bincount(x, minlength=len(grams.distinct)) for x in (grams.number, grams.number[chosen])])
            cuts = np.searchsorted(grams.distinct >> bits, np.arange(parts + 1, dtype=np.uint64))
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                steps = np.diff(grams.distinct[a:b], prepend=np.uint64(0))
                rows.append({"piece": table["piece"][0].as_py(), "size": size, "part": part, "hashes": _pack(steps), "counts": _pack(n[:, a:b].ravel())})
        return pa.Table.from_pylist(rows, pa.schema({"piece": pa.int64(), "size": pa.int32(), "part": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()}))

    def add_up(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in table["hashes"].to_pylist()]
        counts = np.concatenate([_unpack(x).reshape(2, -1) for x in table["counts"].to_pylist()], axis=1)
        distinct, number = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.stack([np.bincount(number, n, len(distinct)).astype(np.int64) for n in counts])
        upto = np.cumsum([0, *map(len, hashes)])
        packed = [_pack(total[:, number[a:b]].ravel()) for a, b in zip(upto[:-1], upto[1:], strict=True)]
        sums = {"n_distinct": len(distinct), "n_all": int(total[0].sum()), "n_target": int(total[1].sum())}
        return pa.table({"piece": table["piece"], "size": table["size"], "part": table["part"], "counts": pa.array(packed, pa.binary()),
                         **{k: pa.array([v] * len(packed), pa.int64()) for k, v in sums.items()}})

    counted = texts.groupBy("piece").applyInArrow(count, "piece long, size int, part int, hashes binary, counts binary")
    return counted.groupBy("size", "part").applyInArrow(
        add_up, "piece long, size int, part int, counts binary, n_distinct long, n_all long, n_target long")


def _score(texts: list[str | None], target: np.ndarray, sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and score of each text of a piece; ``sums`` are the piece's rows of ``gram_counts``."""
    sizes, words, text, ends = _read(texts)
    rows = sorted(sums.to_pylist(), key=lambda r: (r["size"], r["part"]))
    singles = [r for r in rows if r["size"] == 1]
    vocabulary = sum(r["n_distinct"] for r in singles)
    known = [np.concatenate([_unpack(r["counts"]).reshape(2, -1) for r in rows if r["size"] == size], axis=1) for size in (1, 2)]
    single, pair = _Grams(words, text), _Grams(_pairs(words, ends), text[ends])
    length = (sizes + (sizes > 0))[text]

    def others(k: int, own: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each word, of each pair and of all words without the text's own."""
        return (known[0][k][single.number] - single.own * own, known[1][k][pair.number] - pair.own * (own if k == 0 else own[ends]),
                sum(r["n_target" if k else "n_all"] for r in singles) - length * own)

    (n, n_pair, total), (t, t_pair, t_total) = others(0, 1), others(1, target[text].astype(np.int64))
    general = (n + 1) / (total + vocabulary)
    ratio = ((t + vocabulary * general) / (t_total + vocabulary) / general)[ends]
    expected = (n_pair + SMOOTHING * general[ends]) / (n[ends - 1] + SMOOTHING)
    # Where the target has the word before, half of its model is what follows there and half the general model, reweighed by word.
    before = t[ends - 1]
    ratio = np.where(before > 0, (t_pair / np.maximum(before, 1) / expected + ratio) / 2, ratio)
    return sizes, np.bincount(text[ends], np.log(ratio), len(sizes)) / np.maximum(sizes, 1)


def score_domain(docs: DataFrame, target: DataFrame, row_key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row_key, n_words, score) for every row of ``docs``; ``target`` lists the keys of the target documents.

    Texts without words score 0, and so do all without target documents.
    """
    keys = target.select(F.col(row_key).cast("long").alias("row_key"), F.lit(True).alias("target")).where("row_key is not null").distinct()
    pieces = 1 + (docs.agg(F.sum(F.length(text))).first()[0] or 0) // PIECE_CHARS
    parts = max(LEAST_PARTS, 1 << (pieces // PIECES_A_PART).bit_length())
    texts = (docs.select(F.col(row_key).cast("long").alias("row_key"), F.col(text).alias("text")).join(broadcast_if_small(keys), "row_key", "left")
             .select("row_key", "text", F.coalesce("target", F.lit(False)).alias("target"), F.pmod(F.xxhash64("row_key", "text"), F.lit(pieces)).alias("piece"))
             .repartition(pieces, "piece"))
    sums = gram_counts(texts, parts).repartition(pieces, "piece")

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        sizes, scores = _score(table["text"].to_pylist(), np.array(table["target"].to_pylist(), bool), counts)
        return pa.table({"row_key": table["row_key"], "n_words": pa.array(sizes, pa.int64()), "score": pa.array(scores, pa.float64())})

    return (texts.groupBy("piece").cogroup(sums.groupBy("piece")).applyInArrow(score, "row_key long, n_words long, score double")
            .withColumnRenamed("row_key", row_key))
