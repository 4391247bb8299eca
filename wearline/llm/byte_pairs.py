"""Encode texts with a byte-level byte-pair vocabulary and decode ids back to text.

A text is cut into words, and no merge spans two of them. The ranks of a word's adjacent pairs are the
leaves of a segment tree whose root names the leftmost pair of the lowest rank. That pair is merged, the
few leaves it touches are updated on their way to the root, and so on until no pair can be merged. Words
of similar length are stacked, so one array operation advances all their trees. Each distinct word is
encoded once while it is remembered.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from wearline.llm.words import slices

#: The split rule of byte-level vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Beyond these characters libraries disagree on what a letter is, so the tokenizer's own cutter is asked.
RARE = regex.compile(r"[^\x00-ԯ -⁯]")
KNOWN_WORDS = 200_000
PART_ROWS = 512
STACKED_LEAVES = 2**14
NONE = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file, mapped to the byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + k): b for k, b in enumerate(hidden)}}


class BytePairs:
    """Encoder and decoder for the vocabulary in ``path``, a byte-level JSON file of the tokenizers library.

    Files with a normalizer, added prefix blanks or added tokens that match more than their own
    characters are refused with a ValueError.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cut, model, added = spec["pre_tokenizer"] or {}, spec["model"], spec["added_tokens"]
        odd_model = any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if (spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True)
                or model["type"] != "BPE" or odd_model or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        letters, vocabulary = byte_letters(), model["vocab"]
        self.pieces = {i: bytes(letters[c] for c in piece) for piece, i in vocabulary.items() if all(c in letters for c in piece)}
        self.added = {t["content"]: t["id"] for t in added}
        self.pieces.update({i: content.encode() for content, i in self.added.items()})
        by_length = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if added else None
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.rank_of = np.append(pairs[order], NONE), np.append(order, 0)
        self.cutter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NONE`` where it can't be merged. Ids of -1 stand for no neighbour."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.rank_of[at], NONE)

    def _merge_stack(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row of ``ids`` (a power of two wide, -1 beyond a word's end) as far as it goes.

        Merged-away places turn to -1.
        """
        rows, width = ids.shape
        bits = width.bit_length() - 1
        ids = np.concatenate([ids, np.full((rows, 1), -1)], axis=1)
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        place = np.arange(width)

        def leaf(left, right, at):
            rank = self._ranks(left, right)
            return np.where(rank == NONE, NONE, (rank << bits) + at)

        tree = np.full((rows, 2 * width), NONE)
        tree[:, width:] = leaf(ids[:, :-1], ids[:, 1:], place)
        for level in range(bits - 1, -1, -1):
            a = 1 << level
            tree[:, a: 2 * a] = np.minimum(tree[:, 2 * a: 4 * a: 2], tree[:, 2 * a + 1: 4 * a: 2])

        flat, ids, after, before = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()
        live = np.arange(rows)
        while True:
            top = flat[live * 2 * width + 1]
            live, top = live[top < NONE], top[top < NONE]
            if not len(live):
                return ids.reshape(rows, -1)[:, :-1]
            row, root = live * (width + 1), live * 2 * width
            at = top & (width - 1)
            gone, left = after[row + at], before[row + at]
            right = after[row + gone]
            new = self.merged[top >> bits]
            ids[row + at], ids[row + gone] = new, -1
            after[row + at], before[row + right] = right, at
            first = left < 0
            left = np.where(first, at, left)
            here = leaf(new, ids[row + right], at)
            there = np.where(first, here, leaf(ids[row + left], new, left))
            nodes = np.concatenate([gone, at, left]) + width
            root = np.concatenate([root, root, root])
            flat[root + nodes] = np.concatenate([np.full(len(live), NONE), here, there])
            for _ in range(bits):
                nodes >>= 1
                child = root + 2 * nodes
                flat[root + nodes] = np.minimum(flat[child], flat[child + 1])

    def _learn(self, words: list[str]) -> None:
        """Encode distinct new words and remember their ids."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(r) for r in raw])
        chars, begins = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)], np.cumsum(sizes) - sizes
        counts, parts = np.zeros(len(words), np.int64), []
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            width = max(2, 1 << int(sizes[order[at]] - 1).bit_length())
            some = order[at: at + max(1, STACKED_LEAVES // width)]
            some = some[sizes[some] <= width]
            at += len(some)
            inside = np.arange(width) < sizes[some, None]
            stack = np.full(inside.shape, -1)
            stack[inside] = chars[np.repeat(begins[some], sizes[some]) + np.nonzero(inside)[1]]
            stack = self._merge_stack(stack)
            counts[some] = (stack >= 0).sum(axis=1)
            parts.append(stack[stack >= 0].astype(np.uint32))
        self.known.update(zip((words[k] for k in order), range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, *parts])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts[order])])

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not RARE.search(text):
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(text)]

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        words = [self._words(t) for t in texts]
        new = list({w for some in words for w in some if w not in self.known})
        if new:
            if self.known and len(self.known) + len(new) > KNOWN_WORDS:
                self._forget()
                return self._encode_plain(texts)
            self._learn(new)
        slots = np.array([self.known[w] for some in words for w in some], np.int64)
        begins, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])]
        return np.split(ids, upto[np.cumsum([len(some) for some in words])[:-1]])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty. An added token's characters become its id."""
        out = []
        for part in slices(texts):
            pieces = [self.special.split(t or "") if self.special else [t or ""] for t in texts[part]]
            plain = iter(self._encode_plain([p for some in pieces for p in some[::2]]))
            for some in pieces:
                ids = [np.array([self.added[p]], np.uint32) if k % 2 else next(plain) for k, p in enumerate(some)]
                out.append(ids[0] if len(ids) == 1 else np.concatenate(ids))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ``ids``. Unknown ids are left out; bytes that are no UTF-8 become U+FFFD."""
        return b"".join([self.pieces.get(i, b"") for i in ids]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _load(path: str) -> BytePairs:
    return BytePairs(path)


def _in_parts(batch: pa.Array, convert: Callable[[list], list], kind: pa.DataType) -> pa.Array:
    """``convert`` applied to a few rows at a time, so that only those are held as Python objects."""
    parts = [pa.array(convert(batch.slice(k, PART_ROWS).to_pylist()), kind) for k in range(0, len(batch), PART_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the binary column ``out``, as little-endian 32-bit integers.

    ``vocabulary`` is a file that every executor has (see :class:`BytePairs`). Null and empty texts have
    no ids. A column named ``out`` is replaced; rows stay one for one.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _load(vocabulary)
        for batch in batches:
            yield _in_parts(batch, lambda texts: [ids.astype("<u4").tobytes() for ids in pairs.encode(texts)], pa.binary())

    return docs.withColumn(out, encode(F.col(text)))


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``rows`` with the text of the binary column ``ids`` (as written by :func:`encode_texts`) in ``out``.

    Null ids give an empty text.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _load(vocabulary)
        for batch in batches:
            yield _in_parts(batch, lambda packed: [pairs.decode(np.frombuffer(b or b"", "<u4").tolist()) for b in packed], pa.string())

    return rows.withColumn(out, decode(F.col(ids)))
