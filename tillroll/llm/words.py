"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Two words get the same hash if they
are the same word, and differ with probability 1 - 2^-64 or so if they are not.
The hashes do not depend on the process, so executors can exchange them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

GOLDEN = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """`n` fixed odd multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(GOLDEN) + np.uint64(seed)) | np.uint64(1)


_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
_VALUE = constants(256, 11)[_LOWER]
CASED = constants(256, 11)  # byte values for words whose case counts
_IN_WORD = ~np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
IN_TERM = (_BYTE >= 128) | ((_LOWER >= 97) & (_LOWER <= 122))  # letters and everything beyond ASCII
_STEP = 0xD1342543DE82EF95
_STEP_BACK = pow(_STEP, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(base: int, n: int) -> np.ndarray:
    # One table serves every slice of the usual size; a longer single text gets its own.
    return _powers(base, SLICE_BYTES * 2)[:n] if n <= SLICE_BYTES * 2 else _powers.__wrapped__(base, n)


@dataclass
class Words:
    """The words of some texts in order: text i has those from rows[i] to rows[i + 1]."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    totals: np.ndarray

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of parts of the texts, such as words without their punctuation."""
        return _hash_spans(self.totals, starts, ends)

    def lower_case(self, which: np.ndarray) -> pa.Array:
        """The words with these numbers as text, A-Z as a-z."""
        sizes = self.ends[which] - self.starts[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(self.starts[which] - offsets[:-1], sizes)
        return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[self.data[at]].astype(np.uint8)))

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and where each begins and ends; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not wide and not pa.types.is_string(texts.type):
        texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _hash_spans(totals: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((totals[ends] - totals[starts]) * _power_table(_STEP_BACK, len(totals))[starts])


def split_words(texts: pa.Array, inside_word: np.ndarray = _IN_WORD, values: np.ndarray = _VALUE) -> Words:
    """Find and hash the words of every text; `inside_word` and `values` say what each byte counts as."""
    data, at = text_buffers(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64), none, none, data, np.zeros(1, np.uint64))
    inside = inside_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < n]
    first[begins] = inside[begins]  # a text's first word starts there, whatever the text before ends with
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    stops = at[1:][at[1:] > 0] - 1
    last[stops] = inside[stops]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_STEP, n), out=total[1:])
    return Words(_hash_spans(total, starts, ends), np.searchsorted(starts, at), starts, ends, data, total)


def window_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `k` words within a text; returns the hashes and the index of each run's first word."""
    n = len(words.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i, c in enumerate(constants(k, 77)):
        total += words.hashes[i : i + n] * c
    row = words.row_of()
    at = np.flatnonzero(row[:n] == row[k - 1 :])
    return mix(total[at]), at


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `most` bytes of text, or one longer text.

    It bounds the memory of the vectorised steps whatever the batch size is.
    """
    for batch in batches:
        texts = batch.column(column)
        _, at = text_buffers(texts)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(at, at[start] + most, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
