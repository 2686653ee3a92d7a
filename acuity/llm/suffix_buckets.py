"""numpy steps of the repeated-string search: bucket pointers of byte strings.

The pointer of a string names its bucket: equal strings, equal pointers. A
pointer for 2h bytes is made from the pointers for h bytes at offsets 0 and h,
so every refinement reuses the one before, and no string is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from acuity.llm.hashing import byte_codes

TILE = 1 << 17
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def refine(pointers: np.ndarray, step: int) -> np.ndarray:
    """Pointers for strings longer by ``step``, from those at offsets 0 and ``step``."""
    out = pointers[:-step] * _A
    out += pointers[step:]
    out ^= out >> np.uint64(29)
    out *= _B
    return out


def pointers(raw: np.ndarray, length: int, known: np.ndarray | None = None,
             reach: int = 1) -> np.ndarray:
    """Pointers of all strings of ``length`` bytes in ``raw``.

    ``known`` may hold the pointers for ``reach`` bytes to go on from.
    """
    now = byte_codes(False)[raw] if known is None else known
    while reach < length:
        step = min(reach, length - reach)
        if len(now) <= step:
            return now[:0]
        now, reach = refine(now, step), reach + step
    return now


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = np.minimum(values[:-step], values[step:]), reach + step
    return values


def tiles(raw: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple]:
    """(start, bytes, valid) for tiles of string starts.

    ``valid`` marks the starts whose string of ``length`` bytes ends in the
    text where it began. Tiles overlap by ``length - 1`` bytes.
    """
    for start in range(0, len(raw) - length + 1, TILE):
        part = raw[start:start + TILE + length - 1]
        n = len(part) - length + 1
        change = np.zeros(n + 1, dtype=np.int64)
        first = int(np.searchsorted(offsets, start, side="right")) - 1
        last = int(np.searchsorted(offsets, start + n, side="left")) + 1
        begin = np.clip(offsets[first:last][:-1] - start, 0, n)
        end = np.clip(offsets[first:last][1:] - length + 1 - start, 0, n)
        some = begin < end
        np.add.at(change, begin[some], 1)
        np.add.at(change, end[some], -1)
        yield start, part, np.cumsum(change[:-1]) > 0


def _named(whole: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The bucket of runs of strings: from the pointers of the first and last string."""
    out = whole[first] * _A + whole[first + n - 1] * _B + n.astype(np.uint64)
    return out ^ (out >> np.uint64(31))


def anchored_blocks(raw: np.ndarray, offsets: np.ndarray, length: int,
                    gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Split all string starts into blocks and name each block's buckets.

    Every string of ``length`` bytes has an anchor: its ``gram``-byte substring
    with the smallest pointer, leftmost of equals. Equal strings have it at the
    same offset. Consecutive strings with one anchor form a block. Yields
    (first start, number of strings, anchor, anchor's bucket, block's bucket).
    """
    for start, part, valid in tiles(raw, offsets, length):
        grams = pointers(part, gram)
        place = np.arange(len(grams), dtype=np.uint64)
        low = np.uint64((1 << 24) - 1)
        anchor = (sliding_min((grams & ~low) | place, length - gram + 1) & low).astype(np.int64)
        whole = pointers(part, length, grams, gram)
        edge = np.ones(len(valid) + 1, dtype=bool)
        edge[1:-1] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
        edges = np.flatnonzero(edge)
        first, n = edges[:-1], np.diff(edges)
        keep = valid[first]
        first, n = first[keep], n[keep]
        at = anchor[first]
        yield first + start, n, at + start, grams[at], _named(whole, first, n)


def split_runs(raw: np.ndarray, length: int, first: np.ndarray, n: np.ndarray,
               anchor: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut runs of strings into parts of ``width`` strings, counted from the anchor.

    All strings of a part have ``length - width + 1`` bytes in common; these
    make the part's shared bucket. Takes runs sorted by ``first`` and yields
    (first start, number of strings, anchor, shared bucket, part's own bucket).
    """
    reach = length - width + 1
    for start in range(0, len(raw), TILE):
        a, b = np.searchsorted(first, [start, start + TILE])
        if a == b:
            continue
        f, m, at = first[a:b], n[a:b], anchor[a:b]
        # Parts number (anchor - start of string) // width.
        high, low = (at - f) // width, (at - f - m + 1) // width
        count = high - low + 1
        row = np.repeat(np.arange(b - a), count)
        part = high[row] - (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
        begin = np.maximum(f[row], at[row] - part * width - width + 1)
        end = np.minimum((f + m)[row], at[row] - part * width + 1)
        base = int(f[0])
        piece = raw[base:int((f + m).max()) + length + width]
        common = pointers(piece, reach)
        whole = common if width == 1 else pointers(piece, length)
        yield (begin, end - begin, at[row], common[at[row] - part * width - base],
               _named(whole, begin - base, end - begin))
