"""Words and shingles of a whole Arrow column of texts at once, in numpy.

The texts of a batch lie back to back in one byte buffer, so words are found
and hashed for all of them together, without a Python step per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# An odd multiplier is a bijection on 64-bit integers; these two are the usual splitmix64 finalizer constants.
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 1


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4_000_000, max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``max_rows`` and about ``max_bytes`` of text each; a longer text comes alone."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start, size = 0, 0
    for row, n in enumerate(sizes):
        if row > start and (size + n > max_bytes or row - start >= max_rows):
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += n
    if start < len(sizes):
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end last; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that scatters close values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def word_spans(data: np.ndarray, offsets: np.ndarray, delimiters: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word (a longest run of bytes that are no delimiters) that ends with its text."""
    inside = ~delimiters[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]  # of texts that aren't empty
    begins[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    terms = (data[np.repeat(starts, lengths) + inside].astype(np.uint64) + np.uint64(1)) * powers[inside]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of ``size`` words of each text, and where each text's begin, with the end last.

    A-Z count as lower case.  A text with fewer words has them all as its one
    shingle; a text without words has none.  Hashes ascend within a text.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    first = np.searchsorted(starts, offsets)  # each text's first word
    n = np.diff(first)
    hashes = np.zeros(len(words), np.uint64)
    left = np.repeat(first[1:], n) - np.arange(len(words))  # words from here to the end of the text
    for k in range(size):
        ahead = np.zeros(len(words), np.uint64)
        ahead[: len(words) - k] = words[k:]
        hashes = mix(hashes + np.where(left > k, ahead, np.uint64(k + 1)))
    begins = (left >= size) | (np.repeat(n, n) == left) & (left < size)
    owner = np.repeat(np.arange(len(n)), n)[begins]
    hashes = hashes[begins]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(n) + 1))
