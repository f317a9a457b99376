"""Word hashes and word shingles of whole batches of texts, vectorised with NumPy.

Texts are lower-cased and cut into words: runs of ASCII letters and digits
and of any non-ASCII characters; all other characters separate words. Words
become 64-bit hashes, so shingles and their sets are plain integer arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Characters hashed at once; bounds the memory of one step whatever the length of a text.
PIECE_CHARS = 1 << 20

_RNG = np.random.default_rng(20240101)
_BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(texts: Sequence[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Groups of texts, or parts of a long text cut where no word is split, with their text numbers."""
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = min(len(text), start + PIECE_CHARS)
            if end < len(text):
                cut = text.rfind(" ", start, end)
                end = cut if cut > start else (text.find(" ", end) if text.find(" ", end) >= 0 else len(text))
            parts.append(text[start:end])
            owners.append(i)
            size += end - start
            start = end
            if size >= PIECE_CHARS:
                yield parts, owners
                parts, owners, size = [], [], 0
    if parts:
        yield parts, owners


def _hash_piece(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of the joined parts, and the part each belongs to."""
    coded = [p.lower().encode("utf-8", "replace") for p in parts]
    data = np.frombuffer(b"\n".join(coded) + b"\n", dtype=np.uint8)
    word = _IS_WORD[data]
    edge = np.flatnonzero(word[1:] != word[:-1]) + 1
    if word[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = ends - starts
    inside = np.flatnonzero(word)
    first = np.cumsum(lengths) - lengths
    offset = np.arange(len(inside)) - np.repeat(first, lengths)
    table = powers(_BASE, int(lengths.max()))
    hashes = np.add.reduceat(_BYTE_CODE[data[inside]] * table[offset], first)
    limits = np.cumsum([len(c) + 1 for c in coded])
    return mix(hashes), np.searchsorted(limits, starts, side="right")


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, offsets): text i has ``hashes[offsets[i]:offsets[i + 1]]``."""
    found, counts = [], np.zeros(len(texts), dtype=np.int64)
    for parts, owners in _pieces(texts):
        hashes, part = _hash_piece(parts)
        found.append(hashes)
        np.add.at(counts, np.asarray(owners), np.bincount(part, minlength=len(parts)))
    return (np.concatenate(found) if found else np.empty(0, np.uint64),
            np.concatenate([[0], np.cumsum(counts)]))


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words with their offsets by text, repeats included.

    A text of fewer words has one shingle made of all its words; a text
    without words has none.
    """
    counts = np.diff(offsets)
    n = len(hashes)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), dtype=np.int64)
    factor = powers(np.uint64(0xD1342543DE82EF95), size)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    left = np.repeat(offsets[1:], counts) - np.arange(n)  # words from here to the end of the text
    total = np.zeros(n, np.uint64)
    for j in range(size):
        part = padded[j:j + n] * factor[j]
        part[left <= j] = 0
        total += part
    starts_here = (left >= size) | ((np.repeat(counts, counts) < size) & (left == np.repeat(counts, counts)))
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(total[starts_here]), np.concatenate([[0], np.cumsum(per_text)])


def parts(texts: Sequence[str]) -> Iterator[slice]:
    """Slices of consecutive texts with about ``PIECE_CHARS`` characters each, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= PIECE_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def shingle_sets(texts: Sequence[str], size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    found, offsets = shingles(*word_hashes(texts), size)
    return [np.unique(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
