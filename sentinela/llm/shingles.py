"""Distinct word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import string

import numpy as np

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A number for each byte; white space adds nothing to a word's hash.
BYTE = np.where(SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64)))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for way, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(n * 5 // 4, base, np.uint64)
            steps[0] = 1
            _powers[way] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one row of bytes (A-Z as a-z), where each word begins in it, and the number of its text."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]).translate(LOWER), np.uint8)
    space = SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    return data, starts, np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")


def hashes_of(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for every word."""
    if not len(starts):
        return np.array([], np.uint64)
    up, down = _powers_up_to(len(data))
    return mix(np.add.reduceat(BYTE[data] * up[:len(data)], starts) * down[starts])


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted.

    A text with fewer words has its whole word sequence as its one shingle, and one without words has none.
    """
    data, starts, of = split_words(texts)
    words = hashes_of(data, starts)
    counts = np.bincount(of, minlength=len(texts)) if len(of) else np.zeros(len(texts), int)
    begins = np.concatenate([[0], np.cumsum(counts)])
    joined = words.copy()
    for k in range(1, size):
        joined = mix(joined[:-1] * np.uint64(BASE) + words[k:]) if len(joined) > 1 else joined[:0]
    out = []
    for begin, n in zip(begins.tolist(), counts.tolist()):
        if n >= size:
            out.append(np.unique(joined[begin:begin + n - size + 1]))
        else:
            short = np.full(min(n, 1), n, np.uint64)
            for k in range(begin, begin + n):
                short = mix(short * np.uint64(BASE) + words[k:k + 1])
            out.append(short)
    return out
