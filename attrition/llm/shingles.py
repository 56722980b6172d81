"""Word and word-shingle hashes of whole Arrow text columns, without Python strings.

A word is a run of characters other than space, tab and line breaks, with
A-Z lower-cased. A text's shingles are its runs of ``k`` consecutive words; a
text with fewer words has one shingle, the whole sequence. All hashes have 64
bits and depend on the words alone, not on where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODE[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column between texts: (first row, UTF-8 bytes, offsets).

    A chunk holds about ``chunk_bytes``, or one longer text, which bounds the
    memory that the arrays made from it need. A null is an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the first word's index per text (one more at the end), and each word's byte range."""
    n_texts = len(offsets) - 1
    if not len(data):
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), np.zeros(n_texts + 1, np.int64), none, none
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    breaks = offsets[1:-1]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    begins[breaks] = inside[breaks]
    ends[breaks - 1] = inside[breaks - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_CODE[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[stops] - total[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets), starts, stops


def shingles(data: np.ndarray, offsets: np.ndarray, k: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in text order and the first shingle's index per text (one more at the end)."""
    hashes, firsts, _, _ = words(data, offsets)
    n_words = np.diff(firsts)
    counts = np.where(n_words >= k, n_words - k + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], counts)
    length = np.repeat(np.minimum(n_words, k), counts)
    out = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    for i in range(k):
        out *= np.uint64(_BASE)
        out += np.where(length > i, padded[at + i], np.uint64(0))
    return mix(out), bounds


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, k: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, with bounds per text."""
    found, bounds = shingles(data, offsets, k)
    for i in range(len(bounds) - 1):
        found[bounds[i] : bounds[i + 1]].sort()
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    return found[first], np.concatenate([[0], np.cumsum(first)])[bounds]


def shingle_sets(column: pa.Array, k: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """The distinct shingle hashes of every text of a column."""
    out: list[np.ndarray] = []
    for _, data, offsets in text_chunks(column):
        found, bounds = distinct_shingles(data, offsets, k)
        out += [found[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out
