"""Hashed words and word shingles of Arrow string columns, computed with numpy over the raw UTF-8 bytes.

Words are maximal runs of bytes outside ASCII white space (space, tab to carriage return), with A-Z
lower-cased. No Python string is made per word, so a batch costs a few passes over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = mix(_FOLDED + np.uint64(1))
_BYTE_VALUE[_SPACE] = 0


def slices(texts: pa.Array, max_bytes: int = 2 << 20):
    """Cut a string array into runs of about ``max_bytes``; one longer text makes a run of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word: (hashes in text order, index of each text's first word, one more at the end).

    NULL counts as the empty text.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    text_starts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), text_starts
    where = np.arange(len(data), dtype=np.int32 if len(data) < 1 << 31 else np.int64)
    place = where - np.maximum.accumulate(np.where(begins, where, 0))
    # White space adds nothing to a sum, so the place of a byte matters only inside words.
    place[~inside] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    sums = np.add.reduceat(_BYTE_VALUE[data] * powers[place], starts)
    return mix(sums), text_starts


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles.

    A text with fewer than ``width`` words has its whole word sequence as its one shingle; a text without
    words has the empty set.
    """
    words, starts = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _MULTIPLIER + words[k:k + len(rolled)]
    rolled = mix(rolled + np.uint64(width))
    out = []
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        n = end - begin
        if n >= width:
            out.append(np.unique(rolled[begin:end - width + 1]))
        elif n:
            one = np.zeros(1, np.uint64)
            for word in words[begin:end]:
                one = one * _MULTIPLIER + word
            out.append(mix(one + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
