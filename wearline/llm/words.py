"""Cut many texts into words at once and give each word a 64-bit hash, in a few array operations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Letters, digits and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(size: int) -> list[np.ndarray]:
    """The first ``size`` powers of the hash step and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_STEP, _BACK)):
            _powers[k] = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_runs(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``chars[start:end]`` that depends on its bytes only."""
    step, back = _power(len(chars) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[chars] * step[: len(chars)])])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def join_texts(texts: list[str | None], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with a line break after each, A-Z in lower case if ``fold``, and where each text begins.

    Null counts as empty.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
    chars = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    return LOWER[chars] if fold else chars, begins


def word_hashes(texts: list[str | None], letters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin (one more at the end).

    Words are runs of bytes other than white space, or of the bytes marked in ``letters``.
    """
    chars, begins = join_texts(texts)
    inside = ~SPACE[chars] if letters is None else letters[chars]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return hash_runs(chars, starts, ends), np.searchsorted(starts, begins)


def slices(texts: list[str | None], chars: int = 1_000_000) -> Iterator[slice]:
    """Cut a batch into parts of about ``chars`` characters; a longer text is a part of its own."""
    begin, held = 0, 0
    for at, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > chars:
            yield slice(begin, at)
            begin, held = at, 0
        held += size + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


def text_parts(column: pa.Array, size: int = 1_000_000) -> Iterator[tuple[slice, list[str | None]]]:
    """Parts of a column with their texts, about ``size`` bytes at a time.

    A batch of long texts takes several times its size as Python strings, so only one part is held as such.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy().astype(np.int64) + 1
    edges = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size, prepend=-1, append=-1))
    for begin, end in pairwise(edges.tolist()):
        yield slice(begin, end), column[begin:end].to_pylist()


class HashTable:
    """Numbers 0, 1, 2, ... for distinct non-zero hashes, looked up for a whole array at once."""

    def __init__(self, bits: int = 21):
        self.mask = np.uint64(2**bits - 1)
        self.keys, self.numbers, self.size = np.zeros(2**bits, np.uint64), np.zeros(2**bits, np.int32), 0

    def find(self, h: np.ndarray) -> np.ndarray:
        """The number of each hash; -1 for those not in the table."""
        slot = (h & self.mask).astype(np.int64)
        key = self.keys[slot]
        out = np.where(key == h, self.numbers[slot], -1)
        open_ = np.flatnonzero((key != h) & (key != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & int(self.mask)
            key = self.keys[slot[open_]]
            hit = key == h[open_]
            out[open_[hit]] = self.numbers[slot[open_[hit]]]
            open_ = open_[~hit & (key != 0)]
        return out

    def add(self, h: np.ndarray) -> None:
        """Number distinct hashes that are not in the table yet, in their order."""
        number = np.arange(self.size, self.size + len(h), dtype=np.int32)
        self.size += len(h)
        slot, left = (h & self.mask).astype(np.int64), np.arange(len(h))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = h[free]
            won = free[self.keys[slot[free]] == h[free]]
            self.numbers[slot[won]] = number[won]
            left = left[self.keys[slot[left]] != h[left]]
            slot[left] = (slot[left] + 1) & int(self.mask)
