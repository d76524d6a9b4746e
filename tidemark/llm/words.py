"""Words of an Arrow text column as byte ranges, found and hashed for many texts at once.

Texts stay in their UTF-8 buffer; no Python object is made per word.  Working memory
is about 60 bytes per text byte, so callers go through ``slices`` first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """``starts``/``ends`` are byte offsets into ``data``; text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes; a longer text is a batch of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the offset at which each text begins (one more than texts); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def find_words(column: pa.Array, breaks: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that ``breaks`` (one flag per byte value) does not mark, none crossing two texts."""
    data, at = text_bytes(column)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    edge = np.unique(at[1:-1])
    edge = edge[(edge > 0) & (edge < len(data))]
    edge = edge[(inside[edge] == 1) & (inside[edge + 1] == 1)]  # texts that touch without a break between them
    if len(edge):
        starts, ends = np.sort(np.concatenate([starts, edge])), np.sort(np.concatenate([ends, edge]))
    return Words(data, starts, ends, np.searchsorted(starts, at))


class RangeHash:
    """64-bit hashes of any byte ranges of one buffer, each in constant time from prefix sums."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        power = np.full(n, _BASE, np.uint64)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        self._prefix = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=self._prefix[1:])
        power = np.full(n, _INVERSE, np.uint64)
        power[0] = 1
        self._back = np.cumprod(power, dtype=np.uint64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._prefix[ends] - self._prefix[starts]) * self._back[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
