"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
GAPS = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


# Up to this length, sums modulo 2^64 tell any stretches apart but by chance. Texts can be made on purpose whose
# longer stretches have equal sums.
LONGEST = 200


class Rolling:
    """Hashes of any stretches of a byte string of up to :data:`LONGEST` bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            out = np.full(len(data) + 1, base % (1 << 64), np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * powers(BASE)[:-1], dtype=np.uint64)])
        # Scaled back to the first power, equal stretches have equal sums wherever they stand.
        self.scale = powers(pow(BASE, -1, 1 << 64))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.scale[starts])


def long_hashes(data: np.ndarray, starts: Iterable[int], stops: Iterable[int]) -> np.ndarray:
    """Hashes of stretches of any length, each of which is read."""
    return np.array([int.from_bytes(hashlib.blake2b(data[a:b], digest_size=8).digest(), "little") for a, b in zip(starts, stops)], np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in order, ASCII letters in lower case, and where each text's words end.

    Words are runs of anything but the space and the ASCII characters 9 to 13.
    """
    data = LOWER[np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)]
    lengths = np.array([len(t) if t.isascii() else len(t.encode()) for t in texts], np.int64)
    gap = GAPS[data]
    after_gap = np.concatenate([[True], gap[:-1]])
    starts, stops = np.flatnonzero(~gap & after_gap), np.flatnonzero(gap & ~after_gap)
    hashes = Rolling(data).hashes(starts, stops)
    long = np.flatnonzero(stops - starts > LONGEST)
    hashes[long] = long_hashes(data, starts[long], stops[long])
    return hashes, np.searchsorted(starts, np.cumsum(lengths + 1))


def shingle_sets(texts: list[str], size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle, one without words has none."""
    hashes, ends = word_hashes(texts)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = (runs + hashes[k:k + len(runs)]) * np.uint64(BASE)
    runs = mixed(runs)
    for a, b in zip([0, *ends[:-1]], ends):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for h in hashes[a:b]:
                short = mixed((short + h) * np.uint64(BASE))
            yield short
