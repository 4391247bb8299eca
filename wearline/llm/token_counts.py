"""Count the tokens of texts under a unigram vocabulary without producing them.

An Aho-Corasick automaton finds all vocabulary pieces in a word; a Viterbi pass keeps, for each
position, the best score and its number of pieces. No piece spans two words, so words are counted one
by one and each distinct word once while it is remembered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wearline.llm.words import HashTable, hash_runs, join_texts, slices

BLANK = "▁"
KNOWN_WORDS = 1_200_000
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Number of pieces in the best segmentation of a text.

    ``pieces`` maps each piece, blanks written as U+2581, to its score; no piece may have a blank after
    another character. Of equal scores the one whose last piece is longest wins. A character that is no
    piece costs the lowest score less a penalty and counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self._forget()

    def _forget(self) -> None:
        self.known, self.counts = HashTable(), np.zeros(0, np.int64)

    def count_word(self, word: str) -> int:
        best: list[float | None] = [0.0] + [None] * len(word)
        count = [0] * (len(word) + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for end, match in self.automaton.iter(word):
            matches[end + 1].append(match)
        for end in range(1, len(word) + 1):
            top, single = None, False
            for size, score in matches[end]:  # longest first
                single |= size == 1
                total = best[end - size] + score
                if top is None or total > top:
                    top, count[end] = total, count[end - size] + 1
            if not single:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, count[end] = total, count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            best[end] = top
        return count[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, a blank put before it; null and empty texts have none."""
        chars, begins = join_texts([" " + t if t else t for t in texts], fold=False)
        blank = chars == 32
        first = np.flatnonzero(blank & ~np.concatenate([[False], blank[:-1]]))
        starts = np.union1d(first, begins[:-1])
        ends = np.append(starts[1:], len(chars))
        ends = ends - np.isin(ends, begins)  # without the line break between texts
        starts, ends = starts[ends > starts], ends[ends > starts]
        h = hash_runs(chars, starts, ends)
        at = self.known.find(h)
        if (at < 0).any():
            new, where = np.unique(h[at < 0], return_index=True)
            if self.known.size + len(new) > KNOWN_WORDS and self.known.size:
                self._forget()
                return self.count(texts)
            where, raw = np.flatnonzero(at < 0)[where], chars.tobytes()
            counts = [self.count_word(raw[a:b].decode().replace(" ", BLANK)) for a, b in zip(starts[where], ends[where], strict=True)]
            self.counts = np.append(self.counts, counts)
            self.known.add(new)
            at = self.known.find(h)
        upto = np.concatenate([[0], np.cumsum(self.counts[at])])
        return np.diff(upto[np.searchsorted(starts, begins)]).tolist()


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece vocabulary file, without its control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(read_pieces(path))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each ``text`` in column ``out``.

    ``vocabulary`` is a SentencePiece file that every executor has; its scores are used as unigram
    scores. An input column named ``out`` is replaced, rows stay one for one.
    """
    names = [f.name for f in docs.schema if f.name != out]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != out)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts = batch[text].tolist()
            yield batch[names].assign(**{out: [n for part in slices(texts) for n in counter.count(texts[part])]})

    return docs.select(*names).mapInPandas(count, f"{schema}, `{out}` long")
