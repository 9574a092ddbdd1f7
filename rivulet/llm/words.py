"""Words of whole texts as arrays.

The functions here take the UTF-8 bytes of many texts at once, as Arrow hands
them to a task, and find words, lines and their fingerprints with array
operations.  Words are runs of bytes of a given class; all classes used in
this package are defined by ASCII bytes, so bytes of longer characters never
split.  A fingerprint is a 64-bit hash; equal words have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts taken together where each block leaves rows of its own, and where it leaves none.
BLOCK_BYTES = 4 << 20
STEP_BYTES = 1 << 20
#: Bytes whose words are hashed together.
STRETCH_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20))
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 5
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_byte = np.arange(256)
#: Runs of anything but ASCII white space.
NOT_SPACE = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))
#: ASCII letters and digits, and every longer character.
ALPHANUMERIC = ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x41) & (_byte <= 0x5A)) \
    | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80)
NOT_NEWLINE = _byte != 0x0A


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = n + n // 4
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0], _powers[1]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


@dataclass
class Texts:
    """The bytes of some texts, one after another; text i is
    ``data[bounds[i]:bounds[i + 1]]``.  A null text is empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.fill_null("") if column.null_count else column
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
        bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(whole[bounds[0]:bounds[-1]], bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.bounds])

    def pieces(self, limit: int = STEP_BYTES) -> Iterator[tuple[int, int, Texts]]:
        """The texts ``first`` to ``end`` at a time, of ``limit`` bytes at most
        together; a longer text comes alone and whole."""
        first = 0
        while first < len(self):
            end = int(np.searchsorted(self.bounds, self.bounds[first] + limit, "right")) - 1
            end = min(max(end, first + 1), len(self))
            low, high = self.bounds[first], self.bounds[end]
            yield first, end, Texts(self.data[low:high], self.bounds[first:end + 1] - low)
            first = end

    def runs(self, kind: np.ndarray) -> Runs:
        """Longest runs of bytes whose class is ``kind``, never across texts."""
        inside = kind[self.data]
        before = np.empty(len(inside) + 1, bool)
        before[0], before[1:] = False, inside
        before[self.bounds] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.empty(len(inside) + 1, bool)
        after[-1], after[:-1] = False, inside
        after[self.bounds] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return Runs(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass
class Runs:
    """Words or lines; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each run."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.bounds))

    def codes(self, folded: bool) -> np.ndarray:
        """A fingerprint for each run; ``folded`` takes A-Z as a-z."""
        byte_codes = _FOLDED_CODES if folded else _BYTE_CODES
        out, first = np.empty(len(self.starts), np.uint64), 0
        while first < len(out):
            low = self.starts[first]
            end = max(int(np.searchsorted(self.ends, low + STRETCH_BYTES, "right")), first + 1)
            starts, ends = self.starts[first:end] - low, self.ends[first:end] - low
            powers, inverse = _power_tables(int(ends[-1]) + 1)
            terms = byte_codes[self.texts.data[low:low + ends[-1]]]
            terms *= powers[:len(terms)]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            out[first:end] = (sums[ends] - sums[starts]) * inverse[starts]
            first = end
        return mixed(out)


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of each ``width`` consecutive codes (texts are not told apart)."""
    n = max(0, len(codes) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += codes[i:i + n]
    return mixed(total)


def text_windows(runs: Runs, codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all windows within single texts, and bounds by text.

    A text of fewer words, but not none, is one window.
    """
    counts = np.diff(runs.bounds)
    full = windows(codes, width)
    keep = np.ones(len(codes), bool)
    tail = np.minimum(counts, width - 1)
    last = np.repeat(runs.bounds[1:] - tail, tail)
    keep[last + np.arange(len(last)) - np.repeat(np.cumsum(tail) - tail, tail)] = False
    short = np.flatnonzero((counts > 0) & (counts < width))
    made = np.zeros(len(codes), np.uint64)
    made[:len(full)] = full
    for i in short:
        first, end = runs.bounds[i], runs.bounds[i + 1]
        made[first] = windows(codes[first:end], int(end - first))[0]
        keep[first] = True
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return made[keep], np.concatenate([[0], np.cumsum(per_text)])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches whose texts take ``limit`` bytes at most; a longer
    text comes alone and whole."""
    for batch in batches:
        for first, end, texts in Texts.of(batch.column(column)).pieces(limit):
            yield batch.slice(first, end - first), texts


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists cut from ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
