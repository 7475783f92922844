"""Hashes of words and word shingles, computed on whole byte buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z.  In UTF-8 those separators never occur inside
another character, so working on bytes equals working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_CHUNK_BYTES = 1 << 20
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = (np.multiply.accumulate(up), np.multiply.accumulate(down))
    return _powers[0][:n], _powers[1][:n]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and for each text the number
    of its first word (with the total at the end)."""
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    gap = _SEPARATOR[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    up, down = base_powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.  A
    text with fewer words has one, its whole word sequence; without words, none."""
    words, first = word_hashes(texts)
    out = []
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for i in range(size):
        rolled = mix(rolled + padded[i : i + len(words)] + np.uint64(i + 1))
    for a, b in zip(first[:-1], first[1:], strict=True):
        n = b - a
        if n >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif n:
            short = np.zeros(1, np.uint64)
            for w in words[a:b]:
                short = mix(short + w + np.uint64(size + n))
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """``texts`` in order, in lists of about a megabyte; long texts stay whole."""
    part: list[bytes] = []
    held = 0
    for t in texts:
        part.append(t)
        held += len(t)
        if held >= _CHUNK_BYTES:
            yield part
            part, held = [], 0
    if part:
        yield part
