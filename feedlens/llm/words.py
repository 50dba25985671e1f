"""Hashes of all words of many texts at once, without a Python object for each word."""

from __future__ import annotations

import numpy as np

#: Bytes that are hashed together, unless a single word is longer.
_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACE = bytes(c in b"\t\n\v\f\r " for c in range(256))
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words between white space.

    A word's hash is a polynomial in its bytes modulo 2**64. All come from one running sum: the
    part that a word adds to it, divided by the power of the base at which the word begins.
    """
    up, down = (_UP, _DOWN) if len(data) <= _BLOCK else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data)))
    space = np.frombuffer(b"\1" + data.translate(_SPACE) + b"\1", np.int8)
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * up[: len(data)]))
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return starts, (hashes ^ hashes >> np.uint64(32)) * MIX


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and how many words each text has."""
    data = [t.encode("utf-8", "replace") for t in texts]
    begins = np.cumsum([0, *(len(d) + 1 for d in data)])
    whole = b"\n".join(data)
    places, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(whole):
        end = at + _BLOCK
        if end < len(whole):  # cut at white space: the last in the block, or else the next
            cut = max(whole.rfind(c, at, end) for c in (b" ", b"\n"))
            if cut <= at:
                cut = min((c for c in (whole.find(b" ", end), whole.find(b"\n", end)) if c >= 0), default=len(whole))
            end = cut + 1
        starts, found = _hash_words(whole[at:end])
        places.append(starts + at)
        hashes.append(found)
        at = end
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(places), begins))
