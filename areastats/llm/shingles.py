"""Word-shingle sets of whole texts, hashed over Arrow buffers.

Words are runs of bytes other than the six ASCII white-space characters, with A-Z
lower-cased.  A text's set holds the 64-bit hashes of its distinct windows of a number of
words, five unless said otherwise; a text with fewer words has its whole word sequence as
the only member, and a text without words (or a null) has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at a time; few enough for a processor's cache.
SEGMENT_BYTES = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_SEED = 0xD6E8FEB86659FD93
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_SLOT = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer; different seeds give unrelated orders of the same values."""
    x = values ^ np.uint64(seed * _SEED & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, from 1 on."""
    power = np.full(n, base, np.uint64)
    power[0] = 1
    return np.multiply.accumulate(power)


_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS, _INVERSE_POWERS = _powers(_BASE, SEGMENT_BYTES), _powers(_INVERSE, SEGMENT_BYTES)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; nulls become empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and per text the index of its first word (one more entry at the end)."""
    filled = ~_SPACE[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = filled[inner]
    starts = np.flatnonzero(first)
    last = filled.copy()
    last[:-1] &= ~filled[1:]
    last[inner - 1] = filled[inner - 1]
    ends = np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT_BYTES, "right")))
        low = starts[i]
        part = data[low : ends[j - 1]]
        power, inverse = _POWERS, _INVERSE_POWERS
        if len(part) > len(power):  # one long word
            power, inverse = _powers(_BASE, len(part)), _powers(_INVERSE, 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * power[: len(part)], out=total[1:])
        # Dividing by the power at its start makes equal words equal wherever they stand.
        hashes[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return mix(hashes), bounds


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``width`` words, five at most."""
    data, offsets = text_buffers(column)
    words, bounds = word_hashes(data, offsets)
    windows = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        windows += words[k : k + len(windows)] * _SLOT[k]
    windows = mix(windows, width)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            members = np.sort(windows[a : b - width + 1])
            repeated = members[1:] == members[:-1]
            yield np.delete(members, np.flatnonzero(repeated)) if repeated.any() else members
        elif b > a:
            yield mix((words[a:b] * _SLOT[: b - a]).sum(keepdims=True), b - a)
        else:
            yield np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit signature of each set: equal sets have equal signatures, that of the empty set is 0."""
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = np.cumsum(sizes)
    total = np.zeros(sizes.sum() + 1, np.uint64)
    np.cumsum(mix(np.concatenate([*sets, total[:0]]), 11), out=total[1:])
    found = mix((total[ends] - total[ends - sizes]) ^ sizes.astype(np.uint64) * np.uint64(_SEED))
    return np.where(sizes > 0, found, np.uint64(0)).view(np.int64)


def signature(shingles: np.ndarray) -> int:
    """The signature of one set."""
    return int(signatures([shingles])[0])
