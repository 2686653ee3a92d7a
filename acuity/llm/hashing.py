"""Word and shingle hashes of whole Arrow batches, computed with numpy.

A batch's texts lie end to end in one Arrow buffer. The functions here hash
all of its words in tiles of a few megabytes that end between words, so memory
stays bounded for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

TILE_BYTES = 2 << 20
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_codes(lower_ascii: bool) -> np.ndarray:
    """A random 64-bit code per byte value; A-Z share the codes of a-z if asked."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
    if lower_ascii:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    base = 0xD1342543DE82EF95
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(n, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's UTF-8 bytes and the offset of each text; NULL counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _tiles(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about TILE_BYTES that end at a blank or between two texts."""
    start = 0
    while start < len(raw):
        end = min(start + TILE_BYTES, len(raw))
        if end < len(raw):
            edge = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            blanks = np.flatnonzero(_BLANK[raw[start:end]])
            edge = max(edge, start + int(blanks[-1]) + 1 if len(blanks) else 0)
            while edge <= start:  # one word longer than a tile
                nxt = int(offsets[np.searchsorted(offsets, end, side="right")])
                blanks = np.flatnonzero(_BLANK[raw[end:min(nxt, end + TILE_BYTES)]])
                end = end + int(blanks[0]) + 1 if len(blanks) else min(nxt, end + TILE_BYTES)
                edge = end if len(blanks) or end == nxt else start
            end = edge
        yield start, end
        start = end


def word_hashes(raw: np.ndarray, offsets: np.ndarray,
                lower_ascii: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all blank-separated words, and each text's first word index."""
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for a, b in _tiles(raw, offsets):
        tile = raw[a:b]
        word = ~_BLANK[tile]
        cut = np.zeros(b - a + 1, dtype=bool)  # a text starts here
        inside = offsets[(offsets >= a) & (offsets <= b)] - a
        cut[inside] = True
        before = np.concatenate(([False], word))
        after = np.concatenate((word, [False]))
        first = np.flatnonzero(after & (~before | cut))
        last = np.flatnonzero(before & (~after | cut))
        up, down = _powers(1 << max(21, int(b - a).bit_length()))
        total = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(byte_codes(lower_ascii)[tile] * up[:b - a], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text each belongs to.

    A text with fewer words has its whole sequence as one shingle.
    """
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n)), n)
    keys = [int(k) | 1 for k in mix(np.arange(101, 101 + width, dtype=np.uint64))]
    out = np.zeros(len(words), dtype=np.uint64)
    left = bounds[1:][text] - np.arange(len(words))  # words from here to the text's end
    for k in range(width):
        part = words[k:] * np.uint64(keys[k])
        part[left[:len(part)] <= k] = 0
        out[:len(part)] += part
    whole = (left >= width) | ((n[text] < width) & (left == n[text]))
    return mix(out[whole]), text[whole]
