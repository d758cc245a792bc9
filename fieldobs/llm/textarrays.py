"""Words and n-grams of many texts at once, as NumPy arrays over Arrow's UTF-8 buffers.

Tasks that look at every word of a corpus use these helpers instead of Python strings. Hashes are
equal in every process and on every machine, so they can be shuffled and joined on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are turned into arrays at once; bounds a task's memory (about 40 bytes for each).
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_BASE = 0xD6E8FEB86659FD93
#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: The same with every other ASCII byte that is no letter or digit.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def slices(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most ``max_bytes`` of text (or one longer row)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and the texts' ``n + 1`` offsets; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of several texts: runs of bytes other than ASCII white space, unchanged. With
    ``plain``, words are in lower case, and ASCII marks separate them as white space does.

    ``start`` and ``end`` are byte positions in ``data``, ``text`` the number of each word's text,
    ``first`` the number of the first word of each text, with the word count at the end.
    """

    def __init__(self, texts: pa.Array, plain: bool = False):
        self.data, self.offsets = utf8(pc.utf8_lower(texts) if plain else texts)
        solid = ~(_APART if plain else _SPACE)[self.data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        cuts = np.unique(self.offsets[:-1])
        cuts = cuts[cuts < len(self.data)]
        begins[cuts] = solid[cuts]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        last = cuts[cuts > 0] - 1
        ends[last] = solid[last]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.text = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self):
            return np.zeros(0, dtype=np.uint64)
        bits = max(16, int(len(self.data)).bit_length())
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, bits)[:len(self.data)],
                  out=sums[1:])
        return mixed((sums[self.end] - sums[self.start])
                     * _powers(_BASE_INVERSE, bits)[self.start])

    def grams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and the number of their first word."""
        if len(hashes) < size:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        at = np.flatnonzero(self.text[size - 1:] == self.text[:len(hashes) - size + 1])
        out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
        for i in range(size):
            out = out * np.uint64(_GRAM_BASE) + hashes[i:i + len(out)]
        return mixed(out[at]), at
