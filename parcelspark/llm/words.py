"""Words of whole Arrow text batches, found and hashed with numpy.

Every delimiter used here is an ASCII byte, so words can be found on the UTF-8
bytes of a batch without decoding them. A batch is worked through in slices of a
few MB (``text_slices``), so memory follows the slice and not the batch; a text
longer than a slice is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

WHITE = b" \t\n\x0b\x0c\r"
# Letters, digits and everything beyond ASCII.
ALNUM = np.array([c >= 0x80 or bytes([c]).isalnum() for c in range(256)])
# Everything but ASCII white space.
VISIBLE = np.array([c not in WHITE for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Texts:
    """UTF-8 bytes of some texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """Words of ``texts`` in order: byte ranges, hashes, and the text each is in.
    ``first[i]`` is the number of words before text ``i``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``n`` words inside one text."""
        m = len(self.hashes) - n + 1
        if m <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        h = np.zeros(m, np.uint64)
        for j in range(n):
            h = mix(h * _MIX2 + self.hashes[j : j + m])
        at = np.flatnonzero(self.doc[:m] == self.doc[n - 1 :])
        return at, h[at]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """``(row of the first text, texts)`` in slices of about ``size`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, Texts(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def find_words(texts: Texts, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Runs of ``word_bytes`` in each text, lower-casing A-Z first when ``lower``."""
    data, offsets = texts.data, texts.offsets
    if lower:
        data = LOWER[data]
        texts = Texts(data, offsets)
    inside = np.concatenate(([False], word_bytes[data], [False]))
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] |= inside[1:-1][edge]
    ends[edge - 1] |= inside[1:-1][edge - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    doc = np.searchsorted(offsets, starts, "right") - 1
    first = np.searchsorted(starts, offsets)
    return Words(texts, starts, stops, _hash(data, starts, stops), doc, first)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, taken eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    h = mix((ends - starts).astype(np.uint64) * _MIX2)
    live, at, left = np.arange(len(starts)), starts, ends - starts
    while live.size:
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        part = eight[at] & (~np.uint64(0) >> (np.uint64(64) - keep))
        h[live] = mix(h[live] ^ part) * _MIX2
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return mix(h)
