"""Words, word hashes and bounded caches for code that runs inside Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Memo(dict):
    """Remember ``compute(key)`` for up to ``bound`` keys, then start afresh."""

    def __init__(self, compute: Callable[[Any], Any], bound: int = 200_000) -> None:
        super().__init__()
        self.compute, self.bound = compute, bound

    def __missing__(self, key: Hashable) -> Any:
        value = self.compute(key)
        if len(self) >= self.bound:
            self.clear()
        self[key] = value
        return value


_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, which a Python worker keeps for its next tasks until they ask for something else.

    A worker lives on from job to job, so it holds what one of them remembers
    at a time, and gives memory that earlier tasks have freed back to the system.
    """
    if key not in _kept:
        _kept.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def word_hasher() -> Memo:
    """A cache from a word to its 64-bit hash."""
    return Memo(lambda word: xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")))


def hash_words(texts: Iterable[str | None], hasher: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, end to end, and each text's word count."""
    parts = []
    for text in texts:
        words = text.split() if text else []
        parts.append(np.fromiter(map(hasher.__getitem__, words), np.uint64, len(words)))
    lengths = np.array([len(p) for p in parts], np.int64)
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), lengths


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words; entry i covers words i to i + size - 1."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size if len(out) else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return scramble(out)


def by_slices(texts: pa.Array, judge: Callable[[list[str | None]], pa.Array], size: int = 2000) -> pa.Array:
    """``judge`` applied to ``size`` texts at a time, so few texts are Python objects at once."""
    parts = [judge(texts.slice(i, size).to_pylist()) for i in range(0, max(1, len(texts)), size)]
    return pa.concat_arrays(parts)


def cuts_by_bytes(texts: pa.Array, size: int) -> list[int]:
    """Where to cut texts into runs of about ``size`` bytes (or one text), both ends included."""
    slab = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    return [0, *(np.flatnonzero(np.diff(slab)) + 1).tolist(), len(texts)]


def by_bytes(texts: pa.Array, judge: Callable[[list[bytes | None]], pa.Array], size: int) -> pa.Array:
    """``judge`` applied to the UTF-8 bytes of neighbouring texts, about ``size`` bytes (or one text) at a time."""
    cuts = cuts_by_bytes(texts, size)
    data = texts.cast(pa.binary())
    return pa.concat_arrays([judge(data[a:b].to_pylist()) for a, b in zip(cuts, cuts[1:], strict=False)])
