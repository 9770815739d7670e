"""Words and word shingles of whole Arrow batches, as 64-bit hashes.

A word is a run of bytes other than space, tab, LF, VT, FF and CR. Those are
single bytes in UTF-8, so texts are cut and hashed as bytes, many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in stretches of about so many bytes, which bounds memory.
STRETCH = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240101)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.multiply.accumulate(np.full(64, _BASE, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and ends; null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _stretches(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes after white space or between texts, about every STRETCH bytes."""
    first, n = 0, len(data)
    while first < n:
        last = min(first + STRETCH, n)
        while last < n:
            gaps = np.flatnonzero(IS_SPACE[data[max(first, last - 4096):last]])
            if len(gaps):
                last = max(first, last - 4096) + int(gaps[-1]) + 1
                break
            k = np.searchsorted(starts, last)
            if k and first < starts[k - 1]:
                last = int(starts[k - 1])
                break
            last = min(last + 4096, n)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and how many words each text has.

    ``fold`` takes A-Z as a-z.
    """
    value = _FOLDED_VALUE if fold else _BYTE_VALUE
    starts = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    hashes, begins = [], []
    for first, last in _stretches(data, starts):
        part = data[first:last]
        inside = ~IS_SPACE[part]
        begin = inside.copy()
        begin[1:] &= ~inside[:-1]
        here = starts[np.searchsorted(starts, first):np.searchsorted(starts, last)] - first
        begin[here] = inside[here]
        at = np.flatnonzero(begin)
        if not len(at):
            continue
        last_byte = inside.copy()
        last_byte[:-1] &= ~inside[1:] | begin[1:]
        length = np.flatnonzero(last_byte) + 1 - at
        place = np.arange(at[0], len(part)) - np.repeat(at, np.diff(np.append(at, len(part))))
        powers = _PLACE if length.max() <= len(_PLACE) else np.multiply.accumulate(
            np.full(int(length.max()), _BASE, np.uint64))
        part, inside = part[at[0]:], inside[at[0]:]
        weighted = value[part] * powers[np.minimum(place, len(powers) - 1)] * inside
        hashes.append(mixed(np.add.reduceat(weighted, at - at[0]) + length.astype(np.uint64)))
        begins.append(at + first)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(begins), offsets))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, and how many runs each text has.

    A text of fewer words has its whole sequence as its only run; one without
    words has none.
    """
    ends = np.cumsum(counts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(ends - counts - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))
    end = np.repeat(ends, runs)
    padded = np.append(words, np.zeros(width, np.uint64))
    h = np.zeros(len(first), np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + np.where(first + k < end, padded[first + k], np.uint64(k + 1))
    return mixed(h), runs


def text_slices(batch: pa.RecordBatch, column: str, most: int = 8 * STRETCH) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most about ``most`` bytes of text each, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
