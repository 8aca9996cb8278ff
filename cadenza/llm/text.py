"""Words and word shingles of whole texts, hashed batch by batch with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return; the letters A-Z count as a-z. Texts are handled as UTF-8 bytes, so every
other character belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a column of texts into row ranges of about ``limit`` bytes, never inside a text.

    Yields the row range, its bytes, and the offsets of its texts in them (one more than
    texts). A null counts as an empty text. A longer text makes a range of its own, so
    memory follows the longest text, not the batch.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + 60_000)  # a text's number fits 16 bits
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of every text (and the
    number of words at the end)."""
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inside = ~blank
    starts = inside.copy()
    starts[1:] &= blank[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= blank[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal lower-cased bytes wherever they stand."""
    if not len(start):
        return np.empty(0, np.uint64)
    # sum(value * base^position), shifted to position 0 by the inverse power of the start.
    power = np.full(len(data), _BASE, np.uint64)
    power[0] = 1
    np.cumprod(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * power, out=total[1:])
    back = np.full(len(data), pow(_BASE, -1, 2**64), np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mix((total[end] - total[start]) * back[start])


def shingle_runs(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words within one text, and the text of each run.

    ``first`` holds the index of each text's first word, and the number of words at the end.
    A text of fewer than ``k`` words is one run as a whole; a text without words has none.
    """
    place = seeds(k, 23)
    counts = np.diff(first)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    before = np.cumsum(runs) - runs
    at = np.arange(len(text)) - before[text] + first[:-1][text]
    out = np.zeros(len(text), np.uint64)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    stop = first[1:][text]
    for j in range(k):
        out += np.where(at + j < stop, padded[at + j], np.uint64(j)) * place[j]
    return mix(out), text


def shingle_sets(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 48-bit shingles of each text in ascending order, and the offsets of the
    texts in them. ``first`` as in :func:`shingle_runs`, for at most 65,536 texts."""
    values, text = shingle_runs(words, first, k)
    keyed = np.sort((text.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16)))
    if len(keyed):
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])]
    offsets = np.searchsorted(keyed >> np.uint64(48), np.arange(len(first)))
    return keyed & np.uint64((1 << 48) - 1), offsets


def text_shingles(texts: pa.Array, k: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per row range: the distinct shingles of each text and the offsets of the texts."""
    for rows, data, offsets in byte_slices(texts):
        start, end, first = word_bounds(data, offsets)
        yield rows, *shingle_sets(hash_words(data, start, end), first, k)
