"""Words and word hashes of whole text columns, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). All functions work on the UTF-8
bytes of many texts at once, so no Python string is made per word. A null text
has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, so that the work arrays stay in cache.
BLOCK_BYTES = 1 << 20
#: Texts in one block at most; callers may pack a text's number into ten bits.
BLOCK_TEXTS = (1 << 10) - 1

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first n powers of a number, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
            up, down = powers(size), powers(size, pow(_BASE, -1, 1 << 64))
            if size > 8 * BLOCK_BYTES:  # one giant word: not kept
                return up, down
            self.up, self.down = up, down
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of several texts: byte spans, and where each text's words begin.

    Text t has the words ``offsets[t]:offsets[t + 1]``; word w is
    ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        first = 0
        while first < len(out):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, begin + BLOCK_BYTES, "right")))
            up, down = _POWERS.upto(int(self.ends[last - 1] - begin) + 1)
            piece = self.data[begin : self.ends[last - 1]]
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
            s, e = self.starts[first:last] - begin, ends[first:last] - begin
            out[first:last] = (sums[e] - sums[s]) * down[s]
            first = last
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of each text; null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False, blank: np.ndarray = _SPACE) -> Words:
    """Find the words of every text; ``lower`` turns A-Z, and nothing else, to lower case.

    ``blank`` says of each of the 256 byte values whether it parts words.
    """
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)  # with a blank on either side
    np.logical_not(blank[data], out=inside[1:-1])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at))


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``BLOCK_BYTES`` of text, at least one row each."""
    if not batch.num_rows:
        return
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive word hashes, by its first word; the last n - 1 are missing."""
    size = max(len(words) - n + 1, 0)
    out, factor = np.zeros(size, dtype=np.uint64), 1
    for i in range(n if size else 0):
        out += words[i : i + size] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(out)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several runs, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
