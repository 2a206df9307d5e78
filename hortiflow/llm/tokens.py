"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a longest run of word bytes of the UTF-8 text; the letters A to Z count
as lower case. Null texts have no words. Texts are taken in slices of bounded
size, so memory follows the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table, true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def unmix(x: np.ndarray) -> np.ndarray:
    """The value that ``mix`` turned into x."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0x81DADEF4BC2DD44D, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0x7FB5D329728EA185, -1, 1 << 64))
    return x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]  # A-Z as a-z
    return values


_VALUES = _byte_values()
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _POWERS = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _BASE)]))
        _INVERSES = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, inverse)]))
    return _POWERS, _INVERSES


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text (nulls are empty)."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [first, last) of about ``limit`` bytes, one row at least."""
    row = 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, last
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end in ``data[offsets[0]:]``, and for each text the index of its first word (one more at the end)."""
    bounds, data = offsets - offsets[0], data[offsets[0]:offsets[-1]]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[at] = inside[at]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[at[1:] - 1] = inside[at[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more at the end)."""
    starts, stops, first = word_spans(data, offsets, separator)
    return hash_spans(byte_values(data[offsets[0]:offsets[-1]]), starts, stops), first


def byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, the same for A to Z as for a to z."""
    return _VALUES[data]


def hash_spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of 64-bit ``values`` from ``starts`` up to ``stops``."""
    powers, inverses = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverses[starts])


def word_batches(texts: pa.Array, separator: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, word hashes, index of each row's first word) per slice of a column."""
    data, offsets = text_buffers(texts)
    for row, last in slices(offsets):
        yield row, last, *hash_words(data, offsets[row:last + 1], separator)


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words, in order (over text boundaries as well)."""
    out = words[:max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        out = mix(out * _BASE + words[k:k + len(out)])
    return out
