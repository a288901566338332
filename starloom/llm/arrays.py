"""Vectorised hashing of words and bytes, used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bit range is a good hash."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def hash_words(words: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, count)


def window_hashes(h: np.ndarray, size: int, second: bool = False) -> np.ndarray:
    """The hash of each run of ``size`` consecutive values, by its start.

    ``second`` gives an independent hash of the same windows.
    """
    n = len(h) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    step = _OTHER_STEP if second else _STEP
    out = h[:n].copy()
    for i in range(1, size):
        out *= step
        out += h[i : i + n]
    return mix(out)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a window of ``size`` items at one of the
    distinct ``starts``."""
    edges = np.zeros(n + 1, np.int32)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.cumsum(edges[:n]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edge = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted unsigned keys as differences, byte plane by byte plane, which
    the shuffle's compression then shrinks."""
    size = keys.dtype.itemsize
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, size).T).tobytes()


def unpack_sorted(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def sliding_minimum(h: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` consecutive values, by its start."""
    out, have = h, 1
    while have < size:
        step = min(have, size - have)
        out = np.minimum(out[: len(out) - step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def order_by(keys: np.ndarray, bits: int = 64) -> np.ndarray:
    """The order that sorts unsigned 64-bit ``keys``, of which the highest
    ``bits`` count; equal keys keep their order.

    Where key and position fit into one number, those are sorted instead,
    which is several times faster than sorting positions by key.
    """
    free = max(1, int(len(keys)).bit_length())
    if bits + free > 64:
        return np.argsort(keys >> np.uint64(64 - bits), kind="stable")
    low = np.uint64((1 << free) - 1)
    packed = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & low).astype(np.int64)


def maybe_repeated(h: np.ndarray) -> np.ndarray:
    """Positions, ascending, of all values that occur twice or more, and by
    chance of a few others."""
    free = max(1, int(len(h)).bit_length())
    low = np.uint64((1 << free) - 1)
    packed = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    packed.sort()
    same = (packed[1:] ^ packed[:-1]) <= low
    twice = np.zeros(len(h), bool)
    twice[1:] = same
    twice[:-1] |= same
    return np.sort((packed[twice] & low).astype(np.int64))
