"""Vectorised hashing of the words and word shingles of an Arrow column of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C13
# Bytes of text handled at once; a longer text is handled alone.
_SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte; A-Z share those of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_BASE))


_VALUES = _byte_values()
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word."""
    n = len(data)
    word = ~_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power("up", _BASE, n), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power("down", pow(_BASE, -1, 1 << 64), n)[starts]
    return mix(found + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z read as
    a-z.  A shorter text counts as one shingle; a text without words, or NULL,
    gives an empty set.  Hashes are 64 bits wide.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, content = texts.buffers()
    bounds = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _SLICE, "right")) - 1)
        last = min(last, len(texts))
        data = every[bounds[first] : bounds[last]]
        if len(data):
            words, at = _words(data, bounds[first : last + 1] - bounds[first])
        else:
            words, at = np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
        count = max(0, len(words) - width + 1)
        full = np.zeros(count, np.uint64)
        for k in range(width):
            full += words[k : k + count] * factors[k]
        full = mix(full).view(np.int64)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= width:
                found = np.sort(full[a : b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                whole = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole])).view(np.int64)
            else:
                yield np.zeros(0, np.int64)
        first = last


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a set of hashes; equal sets have equal keys."""
    total = mix(hashes.view(np.uint64) ^ np.uint64(_BASE)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(hashes))])).view(np.int64)[0])
