"""Hashes of all spans of a byte string, from one pass over it."""

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Callers cut longer strings into blocks of about this many bytes, so that all arrays stay in the processor's cache.
BLOCK = 1 << 17


@functools.lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit depending on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Spans:
    """Hashes of ``data[start:stop]`` for any arrays of starts and stops."""

    def __init__(self, data: np.ndarray):
        n = 1 << max(17, len(data).bit_length())  # few different sizes, so the tables are reused
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n)[:len(data)], out=self.total[1:])
        self.inverse = powers(INVERSE, n)

    def hashed(self, start, stop) -> np.ndarray:
        return mixed((self.total[stop] - self.total[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by start."""
        return mixed((self.total[width:] - self.total[:-width]) * self.inverse[:len(self.total) - width])


def key_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A hash's bucket, then 32 more of its bits.

    With buckets in proportion to the input, few hashes share a key at any size.
    """
    return (hashes % np.uint64(buckets) << np.uint64(32) | hashes >> np.uint64(32)).view("int64")


def by_bucket(keys: np.ndarray):
    """(bucket, slice) for each bucket in sorted ``keys``."""
    bucket = keys >> 32
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    return [(int(bucket[a]), slice(a, b)) for a, b in zip(edges[:-1], edges[1:])] if len(keys) else []
