"""A compact trie of contexts and the words that follow them, in Elias-Fano levels.

Contexts and words are hashes. The first level lists the contexts in ascending
order, with a pointer for each beginning of a hash to where its contexts start. The
second lists the words after each context: `context number * words + word` only
grows, as do the pointers to where each context's words start, so all fit
Elias-Fano sequences. A word is found by a successor search among those of its
context. Frequencies are quantised to 8 bits on a logarithmic scale. All parts are
plain arrays in one block of bytes, which can be stored and mapped into memory.
"""

from __future__ import annotations

import io

import numpy as np

_SELECT = np.array([[([b for b in range(8) if i >> b & 1] + [0] * 8)[k] for k in range(8)] for i in range(256)], np.uint64)
_EACH, _TOP = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_U = [np.uint64(i) for i in range(65)]


def _ones_upto(x: np.ndarray) -> np.ndarray:
    """In byte i, the number of set bits in the bytes 0 to i of each number."""
    x = x - (x >> _U[1] & np.uint64(0x5555555555555555))
    x = (x & np.uint64(0x3333333333333333)) + (x >> _U[2] & np.uint64(0x3333333333333333))
    return (x + (x >> _U[4]) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _EACH


class EliasFano:
    """An ascending sequence in about 2 + log2(largest / length) bits a number."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.shift, self.length = (int(x) for x in parts["head"])
        low = parts["low"]
        self._low = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))  # the eight bytes from each byte on

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        shift = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        ones = (values >> np.uint64(shift)).astype(np.int64) + np.arange(n)
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64 if n else 64, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        before = np.concatenate([[0], np.cumsum(_ones_upto(high) >> _U[56])])[:-1].astype(np.int64)
        low = np.zeros((n, shift), np.uint8)
        for i in range(shift):
            low[:, i] = values >> _U[i] & _U[1]
        packed = np.concatenate([np.packbits(low.reshape(-1), bitorder="little"), np.zeros(9, np.uint8)])
        return cls({"head": np.array([shift, n]), "high": high, "before": before, "low": packed})

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.parts["before"], at, side="right") - 1
        rank = (at - self.parts["before"][block]).astype(np.uint64)
        bits = self.parts["high"][block]
        upto = _ones_upto(bits)
        # The byte that holds the wanted bit follows all those up to which there are too few.
        byte = ((((rank * _EACH | _TOP) - upto & _TOP) >> _U[7]) * _EACH >> _U[56]) << _U[3]
        within = rank - ((upto << _U[8]) >> byte & _U[1] * np.uint64(255))
        place = byte + _SELECT[(bits >> byte & np.uint64(255)).astype(np.int64), within.astype(np.int64)]
        high = (block << 6).astype(np.uint64) + place - at.astype(np.uint64)
        bit = at * self.shift
        low = self._low[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.shift) - 1)
        return high << np.uint64(self.shift) | low

    def find(self, wanted: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Where each wanted number stands between start and stop, or -1."""
        low, high = start.astype(np.int64), stop.astype(np.int64)
        found = np.full(len(wanted), -1)
        going = np.flatnonzero(low < high)
        while going.size:
            middle = (low[going] + high[going]) >> 1
            value = self[middle]
            same, less = value == wanted[going], value < wanted[going]
            found[going[same]] = middle[same]
            low[going] = np.where(less, middle + 1, low[going])
            high[going] = np.where(less, high[going], middle)
            going = going[~same & (low[going] < high[going])]
        return found


def _quantise(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes of counts and the count of each code; small counts are kept as they are."""
    levels = np.unique(np.round(np.geomspace(1, max(int(counts.max()), 1), 256))) if len(counts) else np.ones(1)
    return np.searchsorted((levels[1:] + levels[:-1]) / 2, counts).astype(np.uint8), levels.astype(np.int64)


class NgramTrie:
    """How often each context occurs, and each word after it."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.word_bits, self.prefix_shift = (int(x) for x in parts["head"])
        self.levels = {name: EliasFano({k.split(".")[1]: v for k, v in parts.items() if k.startswith(name + ".")}) for name in ("roots", "contexts", "pointers", "words")}

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, word_bits: int, context_bits: int) -> NgramTrie:
        """`keys` are different, ascending, and hold a context of `context_bits` before a word of `word_bits`."""
        context, word = keys >> np.uint64(word_bits), keys & np.uint64((1 << word_bits) - 1)
        first = np.flatnonzero(np.diff(context, prepend=context[:1] + np.uint64(1)))
        contexts = context[first]
        prefix_shift = max(0, context_bits - max(1, len(contexts).bit_length()))
        prefixes = np.arange((1 << context_bits - prefix_shift) + 1, dtype=np.uint64)
        number = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(first, append=len(keys)))
        parts = {"head": np.array([word_bits, prefix_shift])}
        for name, level in (("roots", np.searchsorted(contexts >> np.uint64(prefix_shift), prefixes)), ("contexts", contexts),
                            ("pointers", np.append(first, len(keys))), ("words", number << np.uint64(word_bits) | word)):
            parts |= {f"{name}.{k}": v for k, v in EliasFano.of(level).parts.items()}
        totals = np.add.reduceat(counts, first) if len(first) else counts
        parts["total"], parts["total_of"] = _quantise(totals)
        parts["count"], parts["count_of"] = _quantise(counts)
        return cls(parts)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.parts)
        return out.getvalue()

    @classmethod
    def open(cls, data: bytes) -> NgramTrie:
        with np.load(io.BytesIO(data)) as parts:
            return cls(dict(parts))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the context of each key occurs, and its word after it; 0 if never. Fastest for ascending keys."""
        context = keys >> np.uint64(self.word_bits)
        first = np.flatnonzero(np.diff(context, prepend=context[:1] + np.uint64(1)))
        wanted, of = context[first], np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
        prefix = (wanted >> np.uint64(self.prefix_shift)).astype(np.int64)
        roots, pointers = self.levels["roots"], self.levels["pointers"]
        at = self.levels["contexts"].find(wanted, roots[prefix], roots[prefix + 1])
        known = np.flatnonzero(at >= 0)
        total, start, stop = (np.zeros(len(first), np.int64) for _ in range(3))
        total[known] = self.parts["total_of"][self.parts["total"][at[known]]]
        start[known], stop[known] = pointers[at[known]], pointers[at[known] + 1]
        asked = np.flatnonzero(at[of] >= 0)
        which = of[asked]
        word = at[which].astype(np.uint64) << np.uint64(self.word_bits) | keys[asked] & np.uint64((1 << self.word_bits) - 1)
        found = self.levels["words"].find(word, start[which], stop[which])
        count = np.zeros(len(keys), np.int64)
        count[asked[found >= 0]] = self.parts["count_of"][self.parts["count"][found[found >= 0]]]
        return total[of], count
