"""Find and remove passages of benchmark items in training texts.

The items' words form a generalised suffix automaton. Each document's words stream through it; the length
of the longest match at each word shows where passages occur. Items too many for one automaton in every
task are dealt to several; documents are scanned with each in turn and what they find is put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.words import ALNUM, HashTable, slices, word_hashes
from wearline.session import materialize

WINDOW = 10
INDEX_WORDS = 250_000
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


class PassageIndex:
    """Suffix automaton over the word sequences of all items.

    A passage is any ``window`` consecutive words of an item, or a whole item with fewer words.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        hashes, begins = word_hashes([text for _, text in items], ALNUM)
        self.window, self.vocabulary = window, HashTable(max(10, int(2 * len(hashes) + 1).bit_length()))
        self.vocabulary.add(np.unique(hashes))
        words = self.vocabulary.find(hashes)
        sequences = [words[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)]
        self.next, self.link, self.length = [{}], [-1], [0]
        for sequence in {tuple(s) for s in sequences}:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        # The state that holds the last `window` words of a match is the first up the links short enough.
        self.anchor = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.anchor[state] = self.anchor[up] if self.length[up] >= window else state
        self.items_at: dict[int, set] = {}
        short: dict[int, list] = {}
        self.shortest = window
        for (item, _), sequence in zip(items, sequences, strict=True):
            state = 0
            for k, word in enumerate(sequence):
                state = self.next[state][word]
                if k + 1 >= window:
                    self.items_at.setdefault(self.anchor[state], set()).add(item)
            if 0 < len(sequence) < window:
                self.shortest = min(self.shortest, len(sequence))
                short.setdefault(state, []).append((len(sequence), item))
        self.short: list[tuple] = [()] * len(self.link)
        if short:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                self.short[state] = (*self.short[self.link[state]], *short.get(state, ()))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = None
        if known is None:
            state = self._state({}, 0, self.length[last] + 1)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = state
                last = self.link[last]
            if last < 0:
                return state
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[state] = known
                return state
        twin = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = twin
        if state is not None:
            self.link[state] = twin
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin if state is None else state

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words lie in a passage, and the items whose passages occur. ``words``: numbers from the vocabulary."""
        hit, items, anchors = np.zeros(len(words), bool), set(), set()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words >= 0, [False]]).astype(np.int8)))
        runs = [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b - a >= self.shortest]
        following, link, length, window, short = self.next, self.link, self.length, self.window, self.short
        for a, b in runs:
            state = matched = 0
            for at, word in enumerate(words[a:b].tolist(), a + 1):
                while word not in following[state]:
                    state = link[state]
                    matched = length[state]
                state = following[state][word]
                matched += 1
                if matched >= window:
                    hit[at - window: at] = True
                    anchors.add(self.anchor[state])
                for size, item in short[state]:
                    if size <= matched:
                        hit[at - size: at] = True
                        items.add(item)
        for anchor in anchors:
            items |= self.items_at[anchor]
        return hit, items

    def scan_texts(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, set]]:
        for part in slices(texts):
            hashes, begins = word_hashes(texts[part], ALNUM)
            words = self.vocabulary.find(hashes)
            for a, b in zip(begins[:-1], begins[1:], strict=True):
                yield self.scan(words[a:b])


def passage_indexes(benchmark: DataFrame, item_key: str = "item_id", text: str = "text", window: int = WINDOW) -> list[Broadcast]:
    """Indexes that together hold all items, each of about ``INDEX_WORDS`` words, built one after the other."""
    rows = benchmark.select(F.col(item_key).alias("item"), F.col(text).alias("text"))
    words = rows.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    parts = 1 + words // INDEX_WORDS
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts)))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(PassageIndex([(r["item"], r["text"]) for r in dealt.where(F.col("part") == part).collect()], window))
            for part in range(parts)]


def _scan(index: PassageIndex, batch: pd.DataFrame, text: str) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words of each text in passages and sorted keys of their items, with those that ``_hit`` and ``_items`` hold already."""
    for (hit, items), before, known in zip(index.scan_texts(batch[text].tolist()), batch["_hit"], batch["_items"], strict=True):
        yield hit if before is None else hit | np.frombuffer(before, bool), sorted({*known, *(str(i) for i in items if i is not None)})


def _marked(docs: DataFrame, indexes: list[Broadcast], text: str) -> DataFrame:
    """``docs`` with ``_hit``, a byte for each word that tells if it lies in a passage, and ``_items``.

    Each index has a written table of its own, so that a task holds one index at a time. Without indexes
    ``_hit`` is null.
    """
    rows = docs.withColumns({"_hit": F.lit(None).cast("binary"), "_items": F.expr("cast(array() as array<string>)")})
    for index in indexes:
        def scan(batches: Iterator[pd.DataFrame], index: Broadcast = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = list(_scan(index.value, batch, text))
                yield batch.assign(_hit=[hit.tobytes() for hit, _ in found], _items=[items for _, items in found])

        rows = materialize(rows.mapInPandas(scan, rows.schema), "passage-marks")
    return rows


def find_passages(docs: DataFrame, benchmark: DataFrame, row_key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row_key, n_words, n_hit, items) for every row of ``docs``.

    ``n_hit`` counts words inside a benchmark passage, ``items`` lists the distinct keys of the items
    concerned as sorted strings. Null texts have no words. An item with a null key counts for ``n_hit``
    but isn't listed; rows that repeat an item add nothing.
    """
    *others, index = passage_indexes(benchmark)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_scan(index.value, batch, "text"))
            yield pd.DataFrame({"row_key": batch["row_key"], "n_words": [len(hit) for hit, _ in found], "n_hit": [int(hit.sum()) for hit, _ in found],
                                "items": [items for _, items in found]})

    rows = docs.select(F.col(row_key).cast("long").alias("row_key"), F.col(text).alias("text"))
    return _marked(rows, others, "text").mapInPandas(scan, "row_key long, n_words long, n_hit long, items array<string>").withColumnRenamed("row_key", row_key)


def _cut(value: str, hit: np.ndarray) -> str:
    """``value`` without the words marked in ``hit`` and what stands between them."""
    spans = [m.span() for m in WORD.finditer(value)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    at, parts = 0, []
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        parts.append(value[at: spans[a][0]])
        at = spans[b - 1][1]
    return " ".join([*parts, value[at:]])


def _remove_in_rounds(docs: DataFrame, indexes: list[Broadcast], text: str, max_share: float) -> DataFrame:
    """``remove_passages`` for several indexes: all of them mark the texts, then passages are cut, until no text has any."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [np.frombuffer(hit, bool) for hit in batch["_hit"]]
            size = np.where(batch["_size"] < 0, [len(hit) for hit in hits], batch["_size"])
            removed = batch["_removed"] + [int(hit.sum()) for hit in hits]
            texts = pd.Series([_cut(t, hit) for t, hit in zip(batch[text], hits, strict=True)], index=batch.index, dtype=object)
            batch = batch.assign(**{text: texts, "_size": size, "_removed": removed})
            if "n_chars" in batch:
                batch["n_chars"] = texts.map(len)
            yield batch[removed <= max_share * size].drop(columns=["_hit", "_items"])

    rows = docs.withColumns({"_size": F.lit(-1).cast("long"), "_removed": F.lit(0).cast("long")})
    clean = None
    while True:
        marked, has_passage = _marked(rows, indexes, text), F.expr("contains(_hit, X'01')")
        done = marked.where(~has_passage).select(*docs.columns)
        clean = done if clean is None else clean.union(done)
        left = marked.where(has_passage)
        if left.isEmpty():
            return clean
        rows = materialize(left.mapInPandas(cut, rows.schema), "passage-cuts")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    A document with more than ``max_share`` of its words in passages is left out; of others the passages
    are cut, again until none is left, and ``n_chars``, where there is such a column, is counted anew.
    Clean documents, null texts among them, stay as they are.
    """
    indexes = passage_indexes(benchmark)
    if len(indexes) > 1:
        return _remove_in_rounds(docs, indexes, text, max_share)
    index = indexes[0]

    def clean(value: str, hit: np.ndarray) -> str | None:
        size = len(hit)
        removed = 0
        while hit.any():
            removed += int(hit.sum())
            if removed > max_share * size:
                return None
            value = _cut(value, hit)
            hit = next(index.value.scan_texts([value]))[0]
        return value

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keep = batch[text].tolist(), np.ones(len(batch), bool)
            changed = np.zeros(len(batch), bool)
            for k, (hit, _) in enumerate(index.value.scan_texts(list(texts))):
                if hit.any():
                    texts[k] = clean(texts[k], hit)
                    keep[k], changed[k] = texts[k] is not None, True
            batch[text] = pd.Series(texts, index=batch.index, dtype=object)
            if "n_chars" in batch:
                batch.loc[changed & keep, "n_chars"] = [len(t) for t, c in zip(texts, changed & keep, strict=True) if c]
            yield batch[keep]

    return docs.mapInPandas(apply, docs.schema)
