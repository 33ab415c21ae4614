"""Words of whole texts as 64-bit hashes, computed for a slice of an Arrow column at a time.

A word is a maximal run of bytes other than space and the control characters 0x09 to 0x0D.
Equal words have equal hashes in every process; different ones collide with a chance of
about 2**-64. Hashes of word sequences combine the word hashes in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is still handled whole.
SLICE_BYTES = 1 << 21

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """``hashes`` of all words of some texts; text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        known = _powers[base] = (both[0], both[1])
    return known[0][:n], known[1][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sums_between(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each ``values[start:end]``, the same wherever the run stands."""
    powers, inverses = _powers_of(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Word hashes of every text; a null text has no words. ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts) or offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        raw = _LOWER[raw]
    inside = ~_IS_BREAK[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:] |= ~inside
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:] = False
    edge[offsets] = True
    edge[:-1] |= ~inside
    ends = np.flatnonzero(inside & edge[1:]) + 1
    hashes = _sums_between(raw.astype(np.uint64) + np.uint64(1), _BYTE_BASE, starts, ends)
    return Words(mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets))


def sequences(words: Words, n: int) -> Words:
    """Hashes of every run of ``n`` consecutive words within one text, in order of start."""
    total = len(words.hashes)
    sizes = np.diff(words.bounds)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(sizes - n + 1, 0))])
    if not bounds[-1]:
        return Words(np.zeros(0, np.uint64), bounds)
    fits = np.ones(total, dtype=bool)
    for k in range(1, n):  # a run that starts fewer than n words before a text's end leaves it
        last = words.bounds[1:][sizes >= k] - k
        fits[last] = False
    starts = np.flatnonzero(fits)
    return Words(mixed(_sums_between(words.hashes, _WORD_BASE, starts, starts + n)), bounds)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``SLICE_BYTES`` in each piece."""
    for batch in batches:
        if not batch.num_rows:
            continue
        # Workers are reused, so what earlier batches took would add up beside the JVM's memory.
        pa.default_memory_pool().release_unused()
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed longs that Spark holds."""
    return pa.array(values.view(np.int64))


def lists_of(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list per text from a flat column and its bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)
