"""Word splitting and word hashing for the operators that compare texts.

Everything works on UTF-8 bytes: ``bytes.split()`` breaks at the six ASCII white-space
bytes only and ``bytes.lower()`` changes A-Z only, which is what the operators promise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: White space that separates words, as a character class of Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], text_bytes: int = 8 << 20, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``text_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * text_bytes / max(1, batch.column(text).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class WordHashes(dict):
    """64-bit hashes of words, computed once per distinct word.

    ``limit`` bounds the number of words kept; the table starts anew beyond it.
    """

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Sequences:
    """Hashes of any run of consecutive words in constant time, from prefix sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(Sequences._powers) < n:
            size = 2 * n
            Sequences._powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)], dtype=np.uint64)
            Sequences._inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE_INVERSE, np.uint64)], dtype=np.uint64)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * self._powers[: n - 1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words in [start, end), for arrays of bounds."""
        return mixed((self.sums[end] - self.sums[start]) * self._inverses[start] + (end - start).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` words, in order."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:n]) * self._inverses[:n] + np.uint64(length))


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as the signed ones that Spark stores."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
