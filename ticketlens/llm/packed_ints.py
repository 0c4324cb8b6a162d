"""Patched frame-of-reference coding of unsigned 32-bit integers.

Values are cut into blocks of ``BLOCK``. Each block subtracts its minimum and
packs the differences at the width that a chosen percentile of them needs.
Larger differences are exceptions: their low bits are packed like the rest,
and a list holds their places and full differences. An index of block starts
lets a reader decode any range without touching what lies before it.

Layout, little-endian: number of values (u64), blocks (u64) and exceptions
(u64); per block its minimum (u32), its start in the packed words (u64), its
first exception (u64) and its width (u8); the packed words (u64); then the
exceptions' places (u8) and differences (u32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
LANES = BLOCK // 64


def pack(values: np.ndarray, percentile: float = 0.98) -> bytes:
    """Code ``values``; ``percentile`` of a block's differences fit its packing width."""
    values = np.ascontiguousarray(values, "<u4")
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.empty(blocks * BLOCK, "<u4")
    padded[:n] = values
    if n:
        padded[n:] = values[-1]
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1) if blocks else np.empty(0, "<u4")
    table = table - least[:, None]
    place = min(BLOCK - 1, int(percentile * BLOCK))
    typical = np.partition(table, place, axis=1)[:, place] if blocks else least
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint64) * LANES)]).astype("<u8")
    words = np.zeros(int(starts[-1]), "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        # One row for each of a lane's 64 places, so that every step below runs over whole rows.
        rows = np.ascontiguousarray(table[chosen].reshape(-1, 64).T).astype(np.uint64) & np.uint64((1 << width) - 1)
        packed = np.zeros((width, rows.shape[1]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            packed[word] |= rows[i] << np.uint64(shift)
            if shift + width > 64:
                packed[word + 1] |= rows[i] >> np.uint64(64 - shift)
        at = starts[chosen].astype(np.int64)[:, None] + np.arange(width * LANES)
        words[at] = packed.T.reshape(len(chosen), -1)
    block, place = np.nonzero(table >> widths[:, None].astype(np.uint32))
    first = np.searchsorted(block, np.arange(blocks)).astype("<u8")
    head = np.array([n, blocks, len(block)], "<u8")
    return b"".join(x.tobytes() for x in (
        head, least.astype("<u4"), starts[:-1], first, widths, words, place.astype(np.uint8), table[block, place]))


class PackedInts:
    """Reads what ``pack`` wrote, wholly or by range."""

    def __init__(self, data):
        view, at = memoryview(data), 24
        n, blocks, extra = np.frombuffer(view, "<u8", 3).tolist()
        self.n = n

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(view, kind, count, at)
            at += found.nbytes
            return found

        self.least, self.starts = take("<u4", blocks), take("<u8", blocks)
        self.first, self.widths = take("<u8", blocks), take("u1", blocks)
        size = int(self.starts[-1]) + int(self.widths[-1]) * LANES if blocks else 0
        self.words = take("<u8", size)
        self.places, self.differences = take("u1", extra), take("<u4", extra)

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Values ``start`` up to ``stop``; only their blocks are decoded."""
        stop = self.n if stop is None else min(stop, self.n)
        if start >= stop:
            return np.empty(0, np.uint32)
        low, high = start // BLOCK, -(-stop // BLOCK)
        widths = self.widths[low:high]
        table = np.zeros((high - low, BLOCK), np.uint32)
        for width in np.unique(widths[widths > 0]).tolist():
            chosen = np.flatnonzero(widths == width)
            at = self.starts[low + chosen].astype(np.int64)[:, None] + np.arange(width * LANES)
            packed = np.ascontiguousarray(self.words[at].reshape(-1, width).T)
            rows = np.empty((64, packed.shape[1]), np.uint32)
            for i in range(64):
                word, shift = divmod(i * width, 64)
                value = packed[word] >> np.uint64(shift)
                if shift + width > 64:
                    value = value | packed[word + 1] << np.uint64(64 - shift)
                rows[i] = value & np.uint64((1 << width) - 1)
            table[chosen] = rows.T.reshape(len(chosen), BLOCK)
        since = int(self.first[low])
        until = int(self.first[high]) if high < len(self.first) else len(self.places)
        block = np.searchsorted(self.first, np.arange(since, until), side="right") - 1 - low
        table[block, self.places[since:until]] = self.differences[since:until]
        table += self.least[low:high, None]
        return table.reshape(-1)[start - low * BLOCK:stop - low * BLOCK]
