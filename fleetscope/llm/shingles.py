"""Hashed word shingles of whole texts, computed on UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False  # the blank and the controls from tab to carriage return
#: What each byte counts in a hash: as it is, and with A-Z like a-z.
AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = AS_IS.copy()
_LOWER[65:91] += np.uint64(32)

#: Odd multipliers: of byte places within a word, of word places within a shingle.
_BASE = 0x9E3779B97F4A7C15
_PLACE = 0xC2B2AE3D27D4EB4F

#: Texts are hashed together up to about this many bytes.
CHUNK_BYTES = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


@lru_cache(maxsize=2)
def _weights(count: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, values: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; equal words (by default, A-Z lower-cased) have equal hashes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _weights(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def texts_words(texts: list[bytes], values: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of some texts, and the number of words before each text and in all."""
    starts, words = word_hashes(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), values)
    return words, np.concatenate([[0], np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))])


def runs_of_words(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every `size` consecutive words."""
    factors = _powers(_PLACE, size)
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * factors[k]
    return mixed(total)


def _sets_of(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    words, bounds = texts_words(texts)
    factors, total = _powers(_PLACE, size), runs_of_words(words, size)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            yield _distinct(total[first : last - size + 1])
        elif last > first:
            yield mixed(np.array([(words[first:last] * factors[: last - first]).sum() + np.uint64(last - first)]))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of `size` words.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer
    words than `size` has one shingle, its whole sequence; one without words, or
    None, has none.
    """
    waiting: list[bytes] = []
    held = 0
    for text in texts:
        waiting.append(text.encode("utf-8", "surrogatepass") if text else b"")
        held += len(waiting[-1])
        if held >= CHUNK_BYTES:
            yield from _sets_of(waiting, size)
            waiting, held = [], 0
    if waiting:
        yield from _sets_of(waiting, size)
