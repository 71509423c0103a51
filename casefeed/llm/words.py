"""Vectorised word and shingle hashing over Arrow string batches.

Words are found and hashed on the UTF-8 buffer of a whole slice of documents at
once, so the cost is a few numpy passes per byte and no Python object is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one pass; a longer document is a slice of its own.
SLICE_BYTES = 4 << 20
#: Kept powers grow by so many.
_GROWN = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection on unsigned 64-bit integers)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _byte_codes() -> np.ndarray:
    """A 64-bit code per byte value, the same for upper- and lower-case ASCII letters."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded + np.uint64(1))


def word_bytes(*, punctuation: bool) -> np.ndarray:
    """Which byte values belong to words; ASCII punctuation only if asked for."""
    inside = np.ones(256, dtype=bool)
    inside[list(_WHITE_SPACE)] = False
    if not punctuation:
        ascii_text = bytes(range(0x21, 0x7F)).decode()
        inside[[ord(c) for c in ascii_text if not c.isalnum()]] = False
    return inside


_CODES = _byte_codes()
#: Words are runs of anything but white space.
SPACED = word_bytes(punctuation=True)
#: Words are runs of letters and digits (and any non-ASCII character).
PLAIN = word_bytes(punctuation=False)
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_MULTIPLIER, _INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between calls."""
    if len(_powers[base]) < n:
        grown = np.full(-(-(n - 1) // _GROWN) * _GROWN + 1, base, dtype=np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown, out=grown)
        if n > 4 * SLICE_BYTES:  # do not keep what one huge document needed
            kept, _powers[base] = _powers[base], _powers[base][: SLICE_BYTES + 1].copy()
            return kept[:n]
    return _powers[base][:n]


@dataclass
class Words:
    """The words of some documents in text order.

    ``data`` holds the documents' bytes; word i spans ``start[i]:end[i]`` of it,
    and document d has the words ``bounds[d]:bounds[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into (first row, bytes, row offsets) of about ``limit`` bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED) -> Words:
    """Find and hash the words of documents lying one after another in ``data``."""
    n = len(data)
    member = np.zeros(n + 2, dtype=bool)
    member[1:-1] = inside[data]
    starts, ends = np.flatnonzero(member[1:] & ~member[:-1]), np.flatnonzero(member[:-1] & ~member[1:])
    # A document border inside a run of word bytes ends one word and begins another.
    borders = np.unique(offsets[(offsets > 0) & (offsets < n)])
    borders = borders[member[borders] & member[borders + 1]]
    if len(borders):
        starts = np.sort(np.concatenate([starts, borders]))
        ends = np.sort(np.concatenate([ends, borders]))
    sums = np.zeros(n + 1, dtype=np.uint64)
    body, powers = sums[1:], _powers_of(_MULTIPLIER, n)
    for a in range(0, n, 1 << 16):  # piece by piece and in place: these are the largest arrays of a task
        piece = slice(a, a + (1 << 16))
        body[piece] = _CODES[data[piece]] * powers[piece]
    np.cumsum(body, out=body)
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and their bounds per document.

    A document with fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    h, counts = words.hashes, np.diff(words.bounds)
    if not len(h):
        return h, np.zeros(len(counts) + 1, dtype=np.int64)
    rolled = h.copy()
    factor = np.uint64(_MULTIPLIER)
    for k in range(1, min(width, len(h))):
        rolled[: len(h) - k] = rolled[: len(h) - k] * factor + h[k:]
    rolled = mix(rolled)
    per_doc = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_doc)])
    take = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], per_doc)
    out = rolled[take]
    for d in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[d])
        for x in h[words.bounds[d] : words.bounds[d + 1]]:
            value = np.uint64((int(value) * _MULTIPLIER + int(x)) & (2**64 - 1))
        out[bounds[d]] = mix(np.array([value]))[0]
    return out, bounds
