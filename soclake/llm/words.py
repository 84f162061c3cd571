"""Hashing the words of many texts at once with numpy.

Texts are UTF-8 bytes. Words are runs of bytes other than space and tab to carriage return, with A-Z
lower-cased. A word's key is a polynomial over its bytes modulo 2**64, taken from running sums over the
joined texts, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, 1 << 20), base % 2**64, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(32))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def in_blocks(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first, texts) of runs of whole texts that hold about ``size`` bytes."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > size:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(t)
    if first < len(texts):
        yield first, texts[first:]


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(keys of all words in order, bounds): text i has the words bounds[i] to bounds[i + 1]."""
    keys, bounds, _, _ = word_spans(texts)
    return keys, bounds


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_keys``, with each word's first byte and the byte after it, counted in its own text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    text_at = np.cumsum([1, *(len(t) + 1 for t in texts)])
    inside = ~IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    bounds = np.searchsorted(begin, text_at)
    if not len(begin):
        return np.zeros(0, np.uint64), bounds, begin, end
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[data]] * _power_table(_BASE, len(data)), out=sums[1:])
    keys = mixed((sums[end] - sums[begin]) * _power_table(pow(_BASE, -1, 2**64), len(data))[begin])
    shift = np.repeat(text_at[:-1], np.diff(bounds))
    return keys, bounds, begin - shift, end - shift


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct keys of ``width`` words in a row; all words as one if there are fewer."""
    keys, bounds = word_keys(texts)
    n = max(len(keys) - width + 1, 0)
    rows = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        rows = mixed(rows + np.uint64(k + 1)) + keys[k:k + n]
    rows = mixed(rows)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(rows[a:b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for key in keys[a:b]:
                whole = mixed(np.array([whole], np.uint64))[0] ^ key
            yield np.array([whole], dtype=np.uint64)
        else:
            yield rows[:0]
