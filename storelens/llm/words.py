"""Words of a text: runs of characters other than ASCII white space.

``word_count`` is a Spark expression.  ``word_hashes`` is for code that already runs in Arrow
batches: it gives every word of many texts a 64-bit number with a few vector operations on the
texts' bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 19  # bytes hashed at a time: keeps the power tables and temporaries small


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base & _MASK, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring hashes, in order."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - length + 1, dtype=np.uint64)
    at, step = 0, _BLOCK - length
    while at < len(out):  # in blocks, as the power tables end there
        part = hashes[at : at + step + length - 1]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _UP[: len(part)], out=total[1:])
        n = len(part) - length + 1
        out[at : at + n] = (total[length:] - total[:n]) * _DOWN[:n]
        at += n
    return mix(out)


def least_ahead(values: np.ndarray, length: int) -> np.ndarray:
    """Least of every ``length`` neighbouring values, in order."""
    reach = 1
    while reach * 2 <= length:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (length - reach)], values[length - reach :])


_UP = powers(_BASE, _BLOCK + 1)
_DOWN = powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in at most ``_BLOCK`` bytes."""
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _UP[: len(data)], out=total[1:])
    return start, end, mix((total[end] - total[start]) * _DOWN[start])


def _hash_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``_hash_block`` for any length, cut at white space; a longer word is hashed in parts."""
    if len(data) <= _BLOCK:
        return _hash_block(data)
    starts, ends, hashes, at = [], [], [], 0
    while at < len(data):
        part = data[at : at + _BLOCK]
        if at + len(part) < len(data):
            spaces = np.flatnonzero(_SPACE[part])
            if len(spaces):
                part = part[: spaces[-1] + 1]
        start, end, code = _hash_block(part)
        if len(start) and starts and ends[-1][-1] == at + start[0]:  # goes on with the word before
            hashes[-1][-1] = mix(hashes[-1][-1:] * np.uint64(31) + code[:1])[0]
            ends[-1][-1] = at + end[0]
            start, end, code = start[1:], end[1:], code[1:]
        if len(start):
            starts.append(start + at)
            ends.append(end + at)
            hashes.append(code)
        at += len(part)
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its bytes, and the start, end and hash of each of its words.

    ``lower`` folds the letters A-Z.  A null text has no words.  Texts are hashed together in
    blocks, so short ones cost little more than their bytes.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(offsets, offsets[i] + _BLOCK // 2, side="right")) - 1
        j = min(max(j, i + 1), len(texts))
        # One blank after each text keeps the last word of one apart from the first of the next.
        sizes = np.diff(offsets[i : j + 1])
        at = np.concatenate(([0], np.cumsum(sizes + 1)))
        joined = np.full(at[-1], 0x20, dtype=np.uint8)
        keep = np.ones(at[-1], dtype=bool)
        keep[at[1:] - 1] = False
        joined[keep] = data[offsets[i] : offsets[j]]
        if lower:
            joined = _LOWER[joined]
        start, end, code = _hash_bytes(joined)
        cuts = np.searchsorted(start, at)
        for k in range(j - i):
            own = slice(cuts[k], cuts[k + 1])
            yield data[offsets[i + k] : offsets[i + k + 1]], start[own] - at[k], end[own] - at[k], code[own]
        i = j
