"""Hashes of all runs of consecutive words of many texts at once, by prefix sums over whole arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C17, 0xD6E8FEB86659FD93
A_BLANK = re.compile(rb"[\x20\x09-\x0D]")
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    def power(b: int) -> np.ndarray:
        factors = np.full(n, b, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return power(base), power(pow(base, -1, 1 << 64))


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair, the same wherever the run stands."""
    powers, inverse = _powers(base, 1 << max(16, int(len(values)).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers[:len(values)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of some texts in one row: where each starts and ends in ``data``, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        filled = ~BLANK[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before = np.concatenate([[False], filled[:-1]]) & ~edge[:-1]
        after = np.concatenate([filled[1:], [False]]) & ~edge[1:]
        starts = np.flatnonzero(filled & ~before)
        return cls(data, starts, np.flatnonzero(filled & ~after) + 1, np.searchsorted(starts, offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        return _run_hashes(BYTE_VALUES[self.data], self.starts, self.ends, BYTE_BASE)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the words from each start up to each end, the same wherever they stand."""
        return _run_hashes(self.hashes, starts, ends, WORD_BASE)

    def blocks(self, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut all runs of ``length`` words inside one text into blocks of runs that share their least gram.

        A gram is the hash of ``gram`` words.  Returns the first word of each
        block's first and last run, and the gram.  Texts that share a run
        share the gram at the same place in it, whatever stands around it.
        """
        sizes = np.diff(self.first)
        if not (sizes >= length).any():
            return np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0, dtype=np.uint64)
        place = np.arange(len(self.starts) - gram + 1)
        least, width, span = self.runs(place, place + gram), 1, length - gram + 1
        while width < span:
            step = min(width, span - width)
            lower = least[step:] < least[:-step]
            place = np.where(lower, place[step:], place[:-step])
            least = np.where(lower, least[step:], least[:-step])
            width += step
        room = np.repeat(self.first[1:], sizes) - np.arange(self.first[0], self.first[-1])
        inside = np.flatnonzero(room >= length)
        new = np.flatnonzero(np.diff(place[inside], prepend=-1))
        return inside[new], inside[np.append(new[1:], len(inside)) - 1], least[inside[new]]


def _cut(data: memoryview, start: int, size: int) -> int:
    """Where a piece of at least ``size`` bytes from ``start`` on may end without cutting a word."""
    found = A_BLANK.search(data, min(start + size, len(data)))
    return found.start() if found else len(data)


def word_lists(text: str, lower: bool = False) -> Iterator[list[bytes]]:
    """The words of one text in order, those of a bounded number of bytes at a time, with A-Z lower-cased if asked."""
    data, start = memoryview(text.encode("utf-8", "surrogatepass")), 0
    while start < len(data):
        end = _cut(data, start, CHUNK_BYTES)
        piece = bytes(data[start:end])
        yield (piece.lower() if lower else piece).split()
        start = end


def _pieces(data: np.ndarray, overlap: int) -> Iterator[tuple[int, Words]]:
    """One text in pieces that share ``overlap`` words, so each longer run of words lies in one of them."""
    start, before, size = 0, 0, CHUNK_BYTES
    while True:
        end = _cut(memoryview(data), start, size)
        words = Words.of(data[start:end], np.array([0, end - start]))
        if end < len(data) and len(words.starts) <= overlap:
            size *= 2
            continue
        yield before, words
        if end == len(data):
            return
        following = len(words.starts) - overlap
        start, before, size = start + int(words.ends[following - 1]), before + following, CHUNK_BYTES


def chunks(texts: pa.Array, overlap: int) -> Iterator[tuple[int, int, int, Words]]:
    """The words of the texts, a bounded number of bytes at a time.

    Yields the rows the words are from, the number of words of that text that
    come before, and the words.  Short texts come together, a long one comes in
    pieces that share ``overlap`` words: every run of one word more lies in
    exactly one piece.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        held = data[offsets[row]:offsets[end]]
        if len(held) > CHUNK_BYTES:
            for before, words in _pieces(held, overlap):
                yield row, end, before, words
        else:
            yield row, end, 0, Words.of(held, offsets[row:end + 1] - offsets[row])
        row = end
