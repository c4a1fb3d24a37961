"""Canonical Huffman codes of limited length, packed and unpacked with whole-array steps."""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol in the best prefix code with no code above ``limit`` bits.

    ``counts`` are positive. The package-merge method: at every level the symbols are merged
    with pairs of items of the level before. A symbol's length is the number of levels at
    which it is among the chosen items, 2n - 2 at the top and, below, those in chosen pairs.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    level, is_symbol = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        both = np.r_[weights, level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)]
        merged = np.argsort(both, kind="stable")
        is_symbol.append(merged < n)
        level = both[merged]
    ranked, chosen = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_symbol):
        symbols = int(flags[:chosen].sum())
        ranked[:symbols] += 1
        chosen = 2 * (chosen - symbols)
    lengths = np.empty(n, np.int64)
    lengths[order] = ranked
    return lengths


class Codebook:
    """The canonical code given by each id's length: codes count up by (length, id)."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.bits = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.limit = int(self.bits.max(initial=1))
        widths = np.int64(1) << (self.limit - self.bits)
        first = np.cumsum(widths) - widths
        size = int(self.ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        # Codes stand at the left end of 64 bits.
        self.code[self.ids] = first.astype(np.uint64) << np.uint64(64 - self.limit)
        self.length[self.ids] = self.bits
        #: For every string of ``limit`` bits the id whose code it starts with, and its length.
        self.table = np.zeros(1 << self.limit, np.uint32)
        packed = (self.ids.astype(np.uint32) << np.uint32(5)) | self.bits.astype(np.uint32)
        self.table[: int(widths.sum())] = np.repeat(packed, widths)

    def pack(self, ids: np.ndarray, every: int) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit offset of every ``every``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        code, length = self.code[ids], self.length[ids]
        ends = np.cumsum(length, dtype=np.uint64)
        starts = ends - length
        word, shift = (starts >> np.uint64(6)).astype(np.int64), starts & np.uint64(63)
        firsts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[firsts]] = np.bitwise_or.reduceat(code >> shift, firsts)
        over = np.flatnonzero(shift + length > np.uint64(64))
        out[word[over] + 1] |= code[over] << (np.uint64(64) - shift[over])
        return out.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::every].astype(np.int64)

    def unpack(self, payload: bytes, offsets: np.ndarray, every: int, n: int) -> np.ndarray:
        """The ``n`` ids of ``payload``; all stretches of ``every`` ids are read side by side."""
        data = np.frombuffer(payload + b"\0" * 8, np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at, last = offsets.astype(np.int64), len(payload) * 8
        mask, right = np.uint32((1 << self.limit) - 1), 32 - self.limit
        out = np.empty((min(every, n), len(at)), np.uint32)
        for step in range(len(out)):
            found = self.table[(window[at >> 3] >> (right - (at & 7)).astype(np.uint32)) & mask]
            out[step] = found >> np.uint32(5)
            at = np.minimum(at + (found & np.uint32(31)), last)
        return out.T.reshape(-1)[:n]
