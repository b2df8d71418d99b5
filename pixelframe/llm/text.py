"""Words and word windows of whole Arrow batches of texts, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; all of these are single bytes in UTF-8, so words are
found on the raw buffer of the batch.  Words and windows of words get 64-bit
fingerprints: polynomial hashes over random byte values, taken from running
sums, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.  Working memory is about 60 times as much and
#: should fit a core's cache: with 1 MB, line signing takes nearly twice as long.
CHUNK_BYTES = 1 << 17

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_INNER = ~_IS_SPACE
_IS_FIRST = (np.arange(256) & 0xC0) != 0x80  # of the bytes of a character in UTF-8
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(_U)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of a base and of its inverse, grown on demand and kept per worker."""

    up = down = np.ones(1, _U)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                p = np.full(size, _U(base))
                p[0] = 1
                setattr(cls, name, np.cumprod(p, dtype=_U))
        return cls.up[:n], cls.down[:n]


def _running(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``_between`` takes the hash of any span."""
    up, _ = _Powers.of(len(values) + 1)
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[:-1], dtype=_U, out=total[1:])
    return total


def _between(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = _Powers.of(len(total))
    return mix((total[ends] - total[starts]) * down[starts])


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span."""
    return _between(_running(values), starts, ends)


@dataclass
class Texts:
    """Some texts as bytes."""

    data: np.ndarray  #: the texts' bytes, end to end
    text_at: np.ndarray  #: where each text starts in data, and the end

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the texts' lines, split at line feeds, and the text of each."""
        cuts = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.text_at[:-1], cuts + 1])
        ends = np.concatenate([self.text_at[1:], cuts])
        return np.sort(starts), np.sort(ends), np.sort(np.concatenate([
            np.arange(len(self.text_at) - 1), np.searchsorted(self.text_at, cuts, "right") - 1]))

    def have_words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which spans of bytes hold something other than white space."""
        found = starts < ends
        found[found] = _IS_INNER[self.data[starts[found]]]
        left = np.flatnonzero(~found & (starts < ends))  # those that begin with white space
        if len(left):
            inner = np.r_[np.flatnonzero(_IS_INNER[self.data]), len(self.data)]
            found[left] = inner[np.searchsorted(inner, starts[left])] < ends[left]
        return found

    def span_codes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprint of the bytes of each span."""
        return _between(self._totals, starts, ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each character starts, and the fingerprint of the ``size`` characters from it on.

        Those that would pass the end of the data have no fingerprint.
        """
        at = np.flatnonzero(_IS_FIRST[self.data])
        totals = self._totals[np.r_[at, len(self.data)]]
        n = max(0, len(totals) - size)
        _, down = _Powers.of(len(self._totals))
        return at, mix((totals[size:] - totals[:n]) * down[at[:n]])

    @cached_property
    def _totals(self) -> np.ndarray:
        return _running(_BYTE_VALUE[self.data])

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=total[1:])
        return total[self.text_at[1:]] - total[self.text_at[:-1]]


@dataclass
class Words(Texts):
    """Words of some texts: text i has the words first[i] to first[i + 1]."""

    starts: np.ndarray  #: byte offsets of the words in data
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray  #: fingerprint of each word

    def windows(self, size: int) -> np.ndarray:
        """Fingerprint of the ``size`` words from each word on.

        Windows that would pass the end of the batch are left out; those that
        pass the end of their text are the caller's to skip (see ``inside``).
        """
        at = np.arange(max(0, len(self.codes) - size + 1))
        return _spans(self.codes, at, at + size)

    def whole(self) -> np.ndarray:
        """Fingerprint of each text's whole word sequence."""
        return _spans(self.codes, self.first[:-1], self.first[1:])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's kept words (a mask over all words), joined by one space."""
        at = np.flatnonzero(kept)
        owner = self.text_of_word()[at]
        # A kept word that isn't its text's last one takes the white space after it along.
        more = np.r_[owner[1:] == owner[:-1], False] if len(at) else np.zeros(0, bool)
        change = np.zeros(len(self.data) + 2, np.int8)
        change[self.starts[at]] += 1
        change[self.ends[at] + more] -= 1
        taken = np.cumsum(change, dtype=np.int8)[:len(self.data)] > 0
        out = self.data[taken]
        out[_IS_SPACE[out]] = 0x20
        offsets = np.r_[0, np.cumsum(self.per_text(taken))]
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def inside(self, size: int) -> np.ndarray:
        """Which of ``windows(size)`` lie within one text."""
        ends = np.repeat(self.first[1:], self.counts())
        n = max(0, len(self.codes) - size + 1)
        return np.arange(size, size + n) <= ends[:n]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array end to end, and where each text starts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data and at[-1] > at[0] \
        else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and fingerprint the words; ``fold_case`` treats A-Z as a-z."""
    data, at = buffers(texts)
    inner = ~_IS_SPACE[data]
    begins, stops = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1]
    stops[:-1] &= ~inner[1:]
    # Texts lie end to end: a word also starts and ends where its text does.
    full = at[:-1] < at[1:]
    heads, tails = at[:-1][full], at[1:][full] - 1
    begins[heads] = inner[heads]
    stops[tails] = inner[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data]
    return Words(data, at, starts, ends, np.searchsorted(starts, at), _spans(values, starts, ends))


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``limit`` bytes of text each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        base = total[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(total, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop
