"""Hashes of the words of large text buffers, computed on whole arrays at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

#: What a byte counts as: ASCII letters in lower case, ASCII punctuation and white space as a
#: blank, and every other byte as itself.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices values[start:end]; equal slices get equal hashes wherever they stand."""
    up, down = _powers(1 << max(4, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a folded text, and where each starts; works through it in pieces."""
    hashes, places, at = [], [], 0
    while at < len(text):
        to = min(len(text), at + _CHUNK)
        while to < len(text) and (cut := text.rfind(b" ", at, to)) < 0:
            to = min(len(text), to + _CHUNK)  # one word longer than a piece
        to = to if to == len(text) else cut + 1
        part = np.frombuffer(text, np.uint8, to - at, at)
        edge = np.flatnonzero(np.diff(np.concatenate(([0], (part != 32).view(np.int8), [0])).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        hashes.append(range_hashes(part, starts, ends))
        places.append(starts + at)
        at = to
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def _slices(lengths: list[int], size: int) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for i, length in enumerate(lengths):
        if held and held + length > size:
            yield start, i
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield start, len(lengths)


def text_slices(texts: list[bytes | None], size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of a list of texts that hold about ``size`` bytes each, one text at least."""
    return _slices([len(t or b"") for t in texts], size)


def length_slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """The same for a string or binary column."""
    return _slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), size)
